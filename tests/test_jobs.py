"""Batch jobs write their views, and the views hold what the queries compute."""

import glob
import os

from pyspark.sql import functions as F

from threatscope.operators import reports
from threatscope.operators.classify import classified_attacks, classify_attacks
from threatscope.operators.detectors import port_activity, port_scans
from threatscope.plans import jobs, runs
from threatscope.sources import tables
from threatscope.sources.csv_lines import parse_csv_lines


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_attack_job_falls_back_and_writes_four_views(spark, sf_dir, scratch):
    blocker = os.path.join(scratch, "blocked")
    with open(blocker, "w") as f:
        f.write("a file where the primary folder should be")
    lines = tables.load(spark, sf_dir, "csv_lines")
    result = jobs.attack_pattern_detection(lines, (blocker, f"{scratch}/secondary"))
    assert set(result.views) == {"classified_attacks", "attack_patterns", "top_malicious_ips", "bytes_correlation"}
    assert all(p.startswith(f"{scratch}/secondary") for p in result.views.values())
    logs = parse_csv_lines(lines).drop("file_path", "line_no")
    summary = spark.read.parquet(result.views["attack_patterns"])
    assert same_rows(summary, reports.attack_summary(classify_attacks(logs)))


def test_port_scan_job_figures(spark, sf_dir, scratch):
    lines = tables.load(spark, sf_dir, "csv_lines")
    result = jobs.port_scan_detection(lines, (f"{scratch}/p",))
    logs = parse_csv_lines(lines)
    f = result.figures
    assert f["total_rows"] == logs.count()
    assert f["tcp_rows"] == logs.where(F.upper("protocol") == "TCP").count()
    stored = spark.read.parquet(result.views["port_scans"])
    assert f["alert_count"] == stored.count()
    assert stored.columns == ["source_ip", "window_start", "window_end", "distinct_ports", "total_connections"]


def test_ingest_counts_every_row(spark, sf_dir):
    parts = runs.partitioned_ingest(spark, sf_dir)
    lines = tables.load(spark, sf_dir, "csv_lines")
    assert parts.agg(F.sum("row_count")).first()[0] == parse_csv_lines(lines).count()
    assert parts.where(F.col("year").isNull()).count() <= 1
