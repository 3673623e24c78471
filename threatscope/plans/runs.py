"""Each query of the library as a function of ``(spark, data_dir)``.

``data_dir`` holds the landed tables as Parquet folders named
``<table>.parquet``: ``netlogs``, ``csv_lines``, ``log_messages``,
``serving_cells`` and ``ip_queries``. Queries that write (views, scripts,
stores, stream sinks) write under a fresh folder below the session's
checkpoint directory and return what they read back from storage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatscope.operators import classify, detectors, filters, incidents, reports, serving, sketches, timeline
from threatscope.operators import detector_quality as quality, exposure, lookup_audit as audits
from threatscope.plans import jobs, versions
from threatscope.session import run_folder
from threatscope.sources import csv_lines, inference, tables
from threatscope.sources.partitioned import ingest_partitioned, read_partitions
from threatscope.sources.schema import CLASSIFIED_COLUMNS
from threatscope.sources.views import read_view, read_with_fallback as read_first, view_row_count, write_view
from threatscope.sources.views import write_with_fallback as write_first

# The instant the active-threat views are computed for.
AS_OF = dt.datetime(2024, 6, 1, 0, 0, 0, tzinfo=dt.timezone.utc)


def _logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.netlogs(spark, data_dir)


def _classified(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify.classify_attacks(_logs(spark, data_dir))


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.load(spark, data_dir, "csv_lines")


def _store(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.load(spark, data_dir, "serving_cells")


def _stored(df: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    return read_view(spark, write_view(df, f"{run_folder(spark, name)}/{name}"))


# Signatures and filters.


def flag_sqli(spark, data_dir):
    """Every log row with ``is_sqli``."""
    return classify.flag_sqli(_logs(spark, data_dir))


def flag_xss(spark, data_dir):
    """Every log row with ``is_xss``."""
    return classify.flag_xss(_logs(spark, data_dir))


def flag_traversal(spark, data_dir):
    """Every log row with ``is_traversal``."""
    return classify.flag_traversal(_logs(spark, data_dir))


def flag_tool_scan(spark, data_dir):
    """Every log row with ``is_tool_scan``."""
    return classify.flag_tool_scan(_logs(spark, data_dir))


def classify_attacks(spark, data_dir):
    """Every log row with the four flags and its attack type."""
    return _classified(spark, data_dir)


def classified_attacks(spark, data_dir):
    """Log rows that hit any signature."""
    return classify.classified_attacks(_classified(spark, data_dir))


def filter_threats(spark, data_dir):
    """Log rows labelled exactly suspicious or malicious."""
    return filters.filter_threats(_logs(spark, data_dir))


def filter_protocol(spark, data_dir):
    """Log rows whose protocol is TCP, ignoring case but not blanks."""
    return filters.filter_protocol(_logs(spark, data_dir))


def extract_dest_port(spark, data_dir):
    """Every log row with the port token of its destination."""
    return filters.extract_dest_port(_logs(spark, data_dir))


# Reports.


def record_counts(spark, data_dir):
    """All log rows and the TCP rows among them."""
    return reports.record_counts(_logs(spark, data_dir))


def distinct_log_types(spark, data_dir):
    """Distinct log_type texts, NULL included."""
    return reports.distinct_log_types(_logs(spark, data_dir))


def attack_summary(spark, data_dir):
    """Attack rows per attack type and label: occurrences, mean and total bytes."""
    return reports.attack_summary(_classified(spark, data_dir))


def bytes_by_threat_label(spark, data_dir):
    """Byte statistics of all log rows per label."""
    return reports.bytes_by_threat_label(_logs(spark, data_dir))


def bytes_by_log_type(spark, data_dir):
    """Rows, mean bytes (two places) and total bytes per log type."""
    return reports.bytes_by_log_type(_logs(spark, data_dir))


def traffic_summary(spark, data_dir):
    """One row: records, bytes and number of log types."""
    return reports.traffic_summary(_logs(spark, data_dir))


def traffic_share(spark, data_dir):
    """Traffic per log type with its percentage of all bytes."""
    return reports.traffic_share(_logs(spark, data_dir))


def top_threat_ips(spark, data_dir):
    """The ten sources with the most suspicious or malicious rows."""
    return reports.top_threat_ips(_logs(spark, data_dir))


def top_ip_profiles(spark, data_dir):
    """The ten most threatening sources with hits per signature family."""
    return reports.top_ip_profiles(_classified(spark, data_dir))


def top_sqli_paths(spark, data_dir):
    """The twenty most frequent (path, label) pairs among SQL-injection rows."""
    return reports.top_sqli_paths(_logs(spark, data_dir))


def approx_top_threat_ips(spark, data_dir):
    """Estimated top ten sources, overcount below one thousandth of the threat rows."""
    return sketches.approx_top_threat_ips(_logs(spark, data_dir))


# Timelines.


def timeline_hourly(spark, data_dir):
    """Hourly timeline, written as a Parquet view and read back."""
    return _stored(timeline.timeline_hourly(_logs(spark, data_dir)), spark, "threat_timeline_hourly")


def timeline_daily(spark, data_dir):
    """Daily timeline, written as a Parquet view and read back."""
    return _stored(timeline.timeline_daily(_logs(spark, data_dir)), spark, "threat_timeline_daily")


def timeline_totals(spark, data_dir):
    """Events per label over the daily timeline's non-NULL buckets."""
    return timeline.timeline_totals(timeline.timeline_daily(_logs(spark, data_dir)))


def timeline_view(spark, data_dir):
    """The stored hourly timeline read back for display."""
    hourly = timeline.timeline_hourly(_logs(spark, data_dir))
    return timeline.timeline_view(_stored(hourly, spark, "threat_timeline_hourly"))


def hourly_attack_types(spark, data_dir):
    """Attack rows per UTC hour and attack type."""
    return timeline.hourly_attack_types(_classified(spark, data_dir))


def timeline_trends(spark, data_dir):
    """Events and bytes per hour and label, with changes and the trailing-day mean."""
    return timeline.timeline_trends(_logs(spark, data_dir))


def timeline_versions(spark, data_dir):
    """The hourly timeline as two readers get it while it is published anew after each month.

    The first opens it after March and reads on until May is out and old
    versions were cleaned up; the second opens it after that.
    """
    logs, stamp = _logs(spark, data_dir), F.col("timestamp")
    april, may = (F.lit(dt.datetime(2024, month, 1, tzinfo=dt.timezone.utc)) for month in (4, 5))
    run = run_folder(spark, "timeline_versions")
    root = f"{run}/timeline"
    publisher = versions.ViewPublisher(spark, root)

    def received(reader: str, held: versions.OpenVersion) -> DataFrame:
        rows = held.rows.select(F.lit(reader).alias("reader"), F.lit(held.version).alias("version"), "*")
        return read_view(spark, write_view(rows, f"{run}/{reader}"))

    publisher.publish(timeline.timeline_hourly(logs.where(stamp < april)))
    with versions.OpenVersion(spark, root) as held:
        for landed in (logs.where((stamp >= april) & (stamp < may)), logs.where((stamp >= may) | stamp.isNull())):
            with versions.OpenVersion(spark, root) as newest:
                publisher.publish(timeline.add_hourly(newest.rows, timeline.timeline_hourly(landed)))
        publisher.clean_up()
        first = received("first", held)
    publisher.clean_up()
    with versions.OpenVersion(spark, root) as held:
        return first.unionByName(received("second", held))


def attack_incidents(spark, data_dir):
    """Each source's attacks as incidents parted by half an hour of silence."""
    return incidents.attack_incidents(_classified(spark, data_dir))


def scan_followups(spark, data_dir):
    """Attacks that a source launched within a day after each of its port scans."""
    scans = detectors.port_scans(detectors.port_activity(_logs(spark, data_dir)))
    return incidents.scan_followups(scans, _classified(spark, data_dir))


def target_exposure(spark, data_dir):
    """Hosts under attack, their attackers, and the attacks let through to them."""
    return exposure.target_exposure(_classified(spark, data_dir))


def detector_quality(spark, data_dir):
    """Precision and recall of each detector against the sensor's labels."""
    return quality.detector_quality(_logs(spark, data_dir))


def lookup_audit(spark, data_dir):
    """What was known of each requested address at the moment of the request."""
    return audits.lookup_audit(tables.load(spark, data_dir, "ip_queries"), _classified(spark, data_dir))


# Detectors.


def port_activity(spark, data_dir):
    """Distinct ports and connections per source and five-minute window over TCP."""
    return detectors.port_activity(_logs(spark, data_dir))


def port_scans(spark, data_dir):
    """Port-scan alerts, written as a Parquet view and read back."""
    return _stored(detectors.port_scans(detectors.port_activity(_logs(spark, data_dir))), spark, "port_scans")


def port_scan_count(spark, data_dir):
    """Number of port-scan alerts and of distinct sources raising them."""
    return detectors.port_scan_count(detectors.port_scans(detectors.port_activity(_logs(spark, data_dir))))


def sliding_port_scans(spark, data_dir):
    """Port scans over five-minute windows sliding by one minute."""
    return detectors.sliding_port_scans(_logs(spark, data_dir))


def approx_port_activity(spark, data_dir):
    """Port activity with a theta-sketch estimate of distinct ports."""
    return sketches.approx_port_activity(_logs(spark, data_dir))


def brute_force_batch(spark, data_dir):
    """Sources with five or more blocked events in a one-minute window."""
    return detectors.brute_force(_logs(spark, data_dir))


def abnormal_volume_batch(spark, data_dir):
    """Sources moving more than ten million bytes within ten seconds."""
    return detectors.abnormal_volume(_logs(spark, data_dir))


# Serving store.


def timeline_cells(spark, data_dir):
    """The hourly timeline as store cells keyed by hour and label."""
    return serving.timeline_cells(timeline.timeline_hourly(_logs(spark, data_dir)))


def attack_pattern_cells(spark, data_dir):
    """The attack summary as store cells keyed by attack type and label."""
    return serving.attack_pattern_cells(reports.attack_summary(_classified(spark, data_dir)))


def current_cells(spark, data_dir):
    """Newest version of every cell of the serving store."""
    return serving.current_cells(_store(spark, data_dir))


def upsert_cells(spark, data_dir):
    """The threat_timeline store after a keyed put of the new hourly cells."""
    old = serving.current_cells(_store(spark, data_dir).where(F.col("table_name") == "threat_timeline"))
    new = serving.timeline_cells(timeline.timeline_hourly(_logs(spark, data_dir)))
    target = f"{run_folder(spark, 'upsert_cells')}/store"
    return read_view(spark, serving.upsert_cells(old, new, target))


def export_put_script(spark, data_dir):
    """Put commands for the hourly cells, written as text and read back."""
    cells = serving.timeline_cells(timeline.timeline_hourly(_logs(spark, data_dir)))
    path = serving.write_put_script(serving.export_put_script(cells), f"{run_folder(spark, 'put_script')}/script")
    return spark.read.text(path).withColumnRenamed("value", "line")


def ip_reputation(spark, data_dir):
    """Reputation per source IP, written clustered by IP and read back."""
    rep = serving.ip_reputation(_classified(spark, data_dir))
    keyed = rep.repartitionByRange("source_ip").sortWithinPartitions("source_ip")
    return _stored(keyed, spark, "ip_reputation")


def ip_reputation_cells(spark, data_dir):
    """Reputation cells put into the store's ``ip_reputation`` table.

    Returns the table's cells after the put: new cells plus any current
    cells of that table that were not replaced.
    """
    cells = serving.ip_reputation_cells(serving.ip_reputation(_classified(spark, data_dir)))
    old = serving.current_cells(_store(spark, data_dir).where(F.col("table_name") == "ip_reputation"))
    merged = serving.merge_cells(old, cells)
    return merged.select(F.lit("ip_reputation").alias("table_name"), *serving.CELL_COLUMNS)


def realtime_threats_batch(spark, data_dir):
    """Active threats of the last 24 hours recomputed from landed logs."""
    return serving.realtime_threats_from_logs(_classified(spark, data_dir), AS_OF)


def ip_threat_lookup(spark, data_dir):
    """Lookup requests answered from the reputation and active-threat views.

    Both views are computed only for the requested addresses: a semi join on
    the (size-checked, broadcast) set of asked IPs prunes the logs and the
    topic records before any aggregation.
    """
    from threatscope.sources.topic import decode_log_records

    requests = tables.load(spark, data_dir, "ip_queries")
    logs = serving.only_requested(_logs(spark, data_dir), requests, "source_ip")
    reputation = serving.ip_reputation(classify.classify_attacks(logs))
    records = decode_log_records(tables.load(spark, data_dir, "log_messages"))
    records = serving.only_requested(records, requests, "source_ip")
    feed = _recent_attacks_batch(records)
    active = serving.realtime_threats(feed, AS_OF)
    return serving.ip_threat_lookup(requests, reputation, active)


def _recent_attacks_batch(records: DataFrame) -> DataFrame:
    from threatscope.streaming.detectors import recent_attacks, stream_signatures

    return recent_attacks(stream_signatures(records))


# Views and layouts.


def verify_view_count(spark, data_dir):
    """Write the attack rows as a view and count what was stored."""
    rows = classify.classified_attacks(_classified(spark, data_dir)).select(*CLASSIFIED_COLUMNS)
    path = write_view(rows, f"{run_folder(spark, 'verify_view')}/classified_attacks")
    return view_row_count(spark, path)


def read_partition_slice(spark, data_dir):
    """April 2024 from the logs landed by UTC event year and month."""
    root = ingest_partitioned(_logs(spark, data_dir), f"{run_folder(spark, 'partitioned')}/logs")
    return read_partitions(spark, root, 2024, 4)


def write_with_fallback(spark, data_dir):
    """Traffic per log type written to the first writable location, read back."""
    run = run_folder(spark, "fallback_write")
    path = write_first(reports.bytes_by_log_type(_logs(spark, data_dir)), [f"{run}/primary", f"{run}/secondary"])
    return read_view(spark, path).withColumn("written_to", F.lit(path.rsplit("/", 1)[-1]))


# Raw CSV lines.


def read_logs_csv(spark, data_dir):
    """Raw CSV lines typed into the log schema by position."""
    return csv_lines.parse_csv_lines(_lines(spark, data_dir))


def read_logs_inferred(spark, data_dir):
    """Raw CSV lines with the column types that their values allow."""
    return inference.read_lines_inferred(_lines(spark, data_dir))


def parse_event_time(spark, data_dir):
    """Raw first field and parsed UTC event time of each CSV data line."""
    return csv_lines.parse_event_time(_lines(spark, data_dir))


def read_with_fallback(spark, data_dir):
    """Logs from the first readable line table: a missing primary, then csv_lines."""
    missing = f"{run_folder(spark, 'fallback_read')}/missing"
    lines, _ = read_first(spark, [missing, tables.table_path(data_dir, "csv_lines")])
    return csv_lines.read_logs_csv(lines)


def validate_csv_lines(spark, data_dir):
    """Line statuses, read back from the typed rows and the quarantine."""
    from threatscope.sources.validation import quarantine_lines

    good, bad = quarantine_lines(_lines(spark, data_dir), run_folder(spark, "validated"))
    ok = read_view(spark, good).select("file_path", "line_no", F.lit("ok").alias("status"))
    return ok.unionByName(read_view(spark, bad).select("file_path", "line_no", "status"))


# Batch jobs.


def attack_pattern_detection(spark, data_dir):
    """Attack job over raw CSV lines; returns the stored attack summary."""
    run = run_folder(spark, "attack_job")
    result = jobs.attack_pattern_detection(_lines(spark, data_dir), (f"{run}/primary", f"{run}/secondary"))
    return read_view(spark, result.views["attack_patterns"])


def port_scan_detection(spark, data_dir):
    """Port-scan job over raw CSV lines; returns the stored alerts."""
    run = run_folder(spark, "port_scan_job")
    result = jobs.port_scan_detection(_lines(spark, data_dir), (f"{run}/primary", f"{run}/secondary"))
    return read_view(spark, result.views["port_scans"])


def top10_malicious_ips(spark, data_dir):
    """Top-ten job over raw CSV lines; returns the stored view."""
    result = jobs.top10_malicious_ips(_lines(spark, data_dir), run_folder(spark, "top10_job"))
    return read_view(spark, result.views["top10_ips"])


def traffic_by_log_type(spark, data_dir):
    """Traffic job over raw CSV lines; returns traffic with shares."""
    result = jobs.traffic_by_log_type(_lines(spark, data_dir), run_folder(spark, "traffic_job"))
    return read_view(spark, result.views["traffic_share"])


def threat_timeline(spark, data_dir):
    """Timeline job over raw CSV lines and the store; returns the stored hourly view."""
    run = run_folder(spark, "timeline_job")
    writer = serving.TsvCellWriterFactory(f"{run}/bulk_cells")
    result = jobs.threat_timeline(_lines(spark, data_dir), _store(spark, data_dir), run, writer)
    return read_view(spark, result.views["threat_timeline_hourly"])


def timeline_put_export(spark, data_dir):
    """Put commands exported from the stored hourly timeline, read back."""
    result = jobs.timeline_put_export(_logs(spark, data_dir), run_folder(spark, "put_export_job"))
    return spark.read.text(result.views["put_script"]).withColumnRenamed("value", "line")


def timeline_report(spark, data_dir):
    """Events per label totalled from the stored daily timeline."""
    _, totals = jobs.timeline_report(_logs(spark, data_dir), run_folder(spark, "timeline_report_job"))
    return totals


def partitioned_ingest(spark, data_dir):
    """Raw CSV lines landed by UTC year and month; rows per partition read back."""
    result = jobs.partitioned_ingest(_lines(spark, data_dir), f"{run_folder(spark, 'ingest_job')}/logs")
    return jobs.partitions_of(spark, result).select(
        F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"), "row_count"
    )


def batch_views_refresh(spark, data_dir):
    """All nine batch views from one read of the logs; rows per stored view."""
    result = jobs.batch_views_refresh(_logs(spark, data_dir), run_folder(spark, "batch_views"))
    return jobs.view_counts(spark, result)



# Label model.


def threat_label_model(spark, data_dir):
    """Predicted labels for log rows without a trusted label.

    The model is fitted on the rows whose label is exactly benign,
    suspicious or malicious and applied to all the others.
    """
    from threatscope.operators import label_model

    logs = _logs(spark, data_dir)
    model = label_model.train_threat_label_model(logs)
    return label_model.predict_threat_labels(model, label_model.untrusted_rows(logs))


# Triage.


def source_alerts(spark, data_dir):
    """Per source IP: port-scan, brute-force and volume alert windows and attack rows."""
    from threatscope.operators.alerts import source_alerts as alerts

    return alerts(_logs(spark, data_dir))
