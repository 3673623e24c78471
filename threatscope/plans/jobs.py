"""Batch jobs: each reads raw or landed logs once and writes its views.

A job that writes several views from the same logs stores the one frame they
share in the checkpoint folder while it runs, so the logs are scanned and
parsed once, every view sees the same input and a lost executor loses none of it. Views
that derive from other views (daily from hourly, totals from daily) are
computed from the smaller aggregate, not from the logs again.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatscope.operators import reports, serving, timeline
from threatscope.operators.classify import classified_attacks, classify_attacks
from threatscope.operators.detectors import port_activity, port_scan_count, port_scans
from threatscope.session import shared_table
from threatscope.sources.csv_lines import parse_csv_lines
from threatscope.sources.partitioned import ingest_partitioned, partition_counts
from threatscope.sources.raw_files import read_logs_files
from threatscope.sources.schema import CLASSIFIED_COLUMNS, LOG_COLUMNS
from threatscope.sources.views import read_view, read_with_fallback, view_row_count, write_view, write_with_fallback

log = logging.getLogger(__name__)


def write_views_concurrently(views: dict[str, DataFrame], root: str, max_workers: int = 4) -> dict[str, str]:
    """Write independent views as concurrent Spark jobs; return their paths.

    Each write is its own job, submitted from its own thread, so small views
    do not wait for large ones and the scheduler can overlap their stages.
    """
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = {name: pool.submit(write_view, df, f"{root}/{name}") for name, df in views.items()}
        return {name: f.result() for name, f in futures.items()}


@dataclass
class JobResult:
    """Where a job wrote its views, and the figures it reports."""

    views: dict[str, str] = field(default_factory=dict)
    figures: dict[str, int | float | None] = field(default_factory=dict)


def _locations(roots: tuple[str, ...], name: str) -> list[str]:
    return [f"{r.rstrip('/')}/{name}" for r in roots]


def compact_classified(classified: DataFrame) -> DataFrame:
    """Classified logs to store for several views.

    The agent and path texts are most of a log row's bytes and only the
    attack rows' texts are ever written (in ``classified_attacks``); every
    other view reads flags, labels, times, addresses and bytes. Texts of
    ``Unknown`` rows are therefore dropped before storing.
    """
    attack = F.col("attack_type") != "Unknown"
    return classified.withColumns(
        {
            "user_agent": F.when(attack, F.col("user_agent")),
            "request_path": F.when(attack, F.col("request_path")),
        }
    )


def log_rows(source: DataFrame) -> DataFrame:
    """The typed logs of a job's input: raw CSV lines, or logs read already.

    ``read_job_logs`` gives the latter from CSV files.
    """
    return parse_csv_lines(source) if "line" in source.columns else source


def read_job_logs(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """The logs of headered CSV files at the first of ``paths`` that can be read."""
    return read_with_fallback(spark, paths, read_logs_files)[0]


def attack_pattern_detection(source: DataFrame, roots: tuple[str, ...]) -> JobResult:
    """Classify raw CSV logs and write the four attack views.

    Views: ``classified_attacks`` (attack rows, fifteen columns),
    ``attack_patterns`` (summary per attack type and label),
    ``top_malicious_ips`` (top ten profiles) and ``bytes_correlation``
    (byte statistics per label). Each view falls back to the next root on
    I/O errors.
    """
    classified = compact_classified(classify_attacks(log_rows(source).select(*LOG_COLUMNS)))
    with shared_table(classified, "classified") as classified:
        result = JobResult()
        outputs = {
            "classified_attacks": classified_attacks(classified).select(*CLASSIFIED_COLUMNS),
            "attack_patterns": reports.attack_summary(classified),
            "top_malicious_ips": reports.top_ip_profiles(classified),
            "bytes_correlation": reports.bytes_by_threat_label(classified),
        }
        for name, df in outputs.items():
            result.views[name] = write_with_fallback(df, _locations(roots, name))
        return result


def port_scan_detection(source: DataFrame, roots: tuple[str, ...], threshold: int = 20) -> JobResult:
    """Find port sweeps in raw CSV logs, report counts and write alerts.

    Reports total rows, TCP rows, alert count and distinct alerting IPs; the
    ``port_scans`` view has flat ``window_start`` and ``window_end``.
    """
    logs = log_rows(source).select("timestamp", "source_ip", "dest_ip", "protocol")
    with shared_table(logs, "connections") as logs:
        result = JobResult()
        scans = port_scans(port_activity(logs), threshold)
        result.views["port_scans"] = write_with_fallback(scans, _locations(roots, "port_scans"))
        counts = reports.record_counts(logs).first()
        alerts = port_scan_count(read_view(logs.sparkSession, result.views["port_scans"])).first()
        result.figures.update(
            total_rows=counts["total_rows"],
            tcp_rows=counts["tcp_rows"],
            alert_count=alerts["alert_count"],
            distinct_ips=alerts["distinct_ips"],
        )
        log.info("port scan job: %s", result.figures)
        return result


def top10_malicious_ips(source: DataFrame, root: str, k: int = 10) -> JobResult:
    """Store the k source IPs with the most threat rows (``top10_ips``)."""
    logs = log_rows(source).select(*LOG_COLUMNS)
    return JobResult(views={"top10_ips": write_view(reports.top_threat_ips(logs, k), f"{root}/top10_ips")})


def traffic_by_log_type(source: DataFrame, root: str) -> JobResult:
    """Traffic per log type: stored view, verified count and summary figures.

    The per-type totals (one row per log type) are computed once; the stored
    view, the share of traffic and the summary all derive from them.
    """
    logs = log_rows(source).select("log_type", "bytes_transferred")
    share = reports.traffic_share(logs).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        spark = logs.sparkSession
        result = JobResult()
        path = write_view(share.drop("percentage_of_total_traffic"), f"{root}/threat_bytes_correlation")
        result.views["threat_bytes_correlation"] = path
        result.views["traffic_share"] = write_view(share, f"{root}/traffic_share")
        result.figures["stored_rows"] = view_row_count(spark, path).first()["row_count"]
        summary = read_view(spark, path).agg(
            F.sum("occurrence_count").alias("total_records"),
            F.sum("total_bytes_transferred").alias("total_bytes"),
            F.count(F.lit(1)).alias("log_type_groups"),
        ).first()
        result.figures.update(summary.asDict())
        log.info("traffic job: %s", result.figures)
        return result
    finally:
        share.unpersist()


def threat_timeline(
    source: DataFrame,
    store: DataFrame,
    root: str,
    writer=None,
) -> JobResult:
    """Hourly and daily timelines, and the hourly cells upserted into the store.

    ``store`` is the serving store snapshot (all tables, all versions). The
    new store for ``threat_timeline`` is written as ``store_cells``; when a
    ``writer`` factory is given, the new cells are also put into an external
    store with one connection per partition.
    """
    logs = log_rows(source).select("timestamp", "threat_label")
    hourly = timeline.timeline_hourly(logs)
    result = JobResult()
    result.views["threat_timeline_hourly"] = write_view(hourly, f"{root}/threat_timeline_hourly")
    stored = read_view(logs.sparkSession, result.views["threat_timeline_hourly"])
    result.views["threat_timeline_daily"] = write_view(timeline.daily_from_hourly(stored), f"{root}/threat_timeline_daily")
    cells = serving.timeline_cells(stored)
    old = serving.current_cells(store.where(F.col("table_name") == "threat_timeline"))
    result.views["store_cells"] = serving.upsert_cells(old, cells, f"{root}/store_cells")
    if writer is not None:
        serving.put_cells(cells, writer)
    return result


def timeline_put_export(logs: DataFrame, root: str, table: str = "threat_timeline") -> JobResult:
    """Store the hourly timeline, read it back and export it as put commands."""
    spark = logs.sparkSession
    hourly_path = write_view(timeline.timeline_hourly(logs.select("timestamp", "threat_label")), f"{root}/threat_timeline_hourly")
    cells = serving.timeline_cells(read_view(spark, hourly_path))
    script = serving.write_put_script(serving.export_put_script(cells, table), f"{root}/put_script")
    # Cells that no command can hold are kept beside the script, not lost.
    rejected = f"{root}/put_rejected"
    serving.rejected_put_cells(cells).write.mode("overwrite").parquet(rejected)
    return JobResult(views={"threat_timeline_hourly": hourly_path, "put_script": script, "put_rejected": rejected})


def timeline_report(logs: DataFrame, root: str, show: bool = True) -> tuple[JobResult, DataFrame]:
    """Store both timelines, show them without NULL buckets, total per label.

    The display prints the first 30 hourly and 50 daily rows; the totals are
    summed from the stored daily view.
    """
    spark = logs.sparkSession
    hourly_path = write_view(timeline.timeline_hourly(logs.select("timestamp", "threat_label")), f"{root}/threat_timeline_hourly")
    daily_path = write_view(timeline.daily_from_hourly(read_view(spark, hourly_path)), f"{root}/threat_timeline_daily")
    result = JobResult(views={"threat_timeline_hourly": hourly_path, "threat_timeline_daily": daily_path})
    if show:
        timeline.read_timeline_view(spark, hourly_path).show(30, truncate=False)
        timeline.read_timeline_view(spark, daily_path).show(50, truncate=False)
    return result, timeline.timeline_totals(read_view(spark, daily_path))


def partitioned_ingest(source: DataFrame, root: str, grain: str = "month") -> JobResult:
    """Land raw CSV logs as Parquet partitioned by UTC event year and month."""
    logs = log_rows(source).select(*LOG_COLUMNS)
    return JobResult(views={"logs": ingest_partitioned(logs, root, grain)})


BATCH_VIEWS = (
    "classified_attacks",
    "attack_patterns",
    "top_malicious_ips",
    "bytes_correlation",
    "port_scans",
    "top10_ips",
    "threat_timeline_hourly",
    "threat_timeline_daily",
    "threat_bytes_correlation",
)


def batch_views_refresh(logs: DataFrame, root: str) -> JobResult:
    """Recompute all nine batch views from one read of the landed logs.

    The classified logs are stored once (compacted, see
    ``compact_classified``) and materialized by one scan; every view is
    computed from that snapshot, seven of them as concurrent jobs. Then the
    daily timeline is rolled up from the stored hourly view and the attack
    summary from the stored attack rows.
    """
    spark = logs.sparkSession
    classified = compact_classified(classify_attacks(logs.select(*LOG_COLUMNS)))
    with shared_table(classified, "classified") as classified:
        v = write_views_concurrently(
            {
                "classified_attacks": classified_attacks(classified).select(*CLASSIFIED_COLUMNS),
                "top_malicious_ips": reports.top_ip_profiles(classified),
                "bytes_correlation": reports.bytes_by_threat_label(classified),
                "port_scans": port_scans(port_activity(classified)),
                "top10_ips": reports.top_threat_ips(classified),
                "threat_timeline_hourly": timeline.timeline_hourly(classified),
                "threat_bytes_correlation": reports.bytes_by_log_type(classified),
            },
            root,
        )
        v.update(
            write_views_concurrently(
                {
                    "attack_patterns": reports.attack_summary(read_view(spark, v["classified_attacks"])),
                    "threat_timeline_daily": timeline.daily_from_hourly(read_view(spark, v["threat_timeline_hourly"])),
                },
                root,
            )
        )
        return JobResult(views=v)


def view_counts(spark: SparkSession, result: JobResult, names=BATCH_VIEWS) -> DataFrame:
    """One row per view: its name and the row count read back from storage."""
    parts = [view_row_count(spark, result.views[n]).select(F.lit(n).alias("view"), "row_count") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def partitions_of(spark: SparkSession, result: JobResult) -> DataFrame:
    """Rows per (year, month) partition of an ingest job's layout."""
    return partition_counts(spark, result.views["logs"])
