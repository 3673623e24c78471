"""Per-source triage view: how many alerts of each kind a source raised.

Blocked attempts, bytes and attack rows are summed once per source and ten
seconds and rolled up from there to minutes and sources. Only distinct ports
need a second pass over the logs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatscope.functions.timeutil import floor_utc
from threatscope.operators.classify import classify_attacks
from threatscope.operators.detectors import port_activity, port_scans

ALERT_COUNTS = ("port_scan_windows", "brute_force_windows", "volume_windows", "attack_rows")


def _window_counts(logs: DataFrame, min_attempts: int, max_bytes: int) -> DataFrame:
    """Brute-force and volume windows and attack rows of each source."""
    micros = F.unix_micros("timestamp")
    slots = (
        classify_attacks(logs)
        .where(F.col("source_ip").isNotNull())
        .groupBy("source_ip", (micros - F.pmod(micros, F.lit(10_000_000))).alias("slot"))
        .agg(
            F.count_if(F.col("action") == "blocked").alias("attempts"),
            F.sum("bytes_transferred").alias("total_bytes"),
            F.count_if(F.col("attack_type") != "Unknown").alias("attack_rows"),
        )
    )
    minutes = slots.groupBy("source_ip", floor_utc(F.timestamp_micros("slot"), "minute").alias("minute")).agg(
        F.sum("attempts").alias("attempts"),
        F.count_if(F.col("slot").isNotNull() & (F.col("total_bytes") > max_bytes)).alias("volume_windows"),
        F.sum("attack_rows").alias("attack_rows"),
    )
    return minutes.groupBy("source_ip").agg(
        F.lit(0).cast("bigint").alias("port_scan_windows"),
        F.count_if(F.col("minute").isNotNull() & (F.col("attempts") >= min_attempts)).alias("brute_force_windows"),
        F.sum("volume_windows").alias("volume_windows"),
        F.sum("attack_rows").alias("attack_rows"),
    )


def source_alerts(logs: DataFrame, min_attempts: int = 5, max_bytes: int = 10_000_000) -> DataFrame:
    """One row per source IP with any alert or attack row, with their counts."""
    none = F.lit(0).cast("bigint")
    scans = (
        port_scans(port_activity(logs))
        .where(F.col("source_ip").isNotNull())
        .groupBy("source_ip")
        .agg(F.count(F.lit(1)).alias("port_scan_windows"))
        .withColumns({c: none for c in ALERT_COUNTS[1:]})
    )
    counts = scans.unionByName(_window_counts(logs, min_attempts, max_bytes))
    summed = counts.groupBy("source_ip").agg(*[F.sum(c).alias(c) for c in ALERT_COUNTS])
    return summed.where(F.greatest(*ALERT_COUNTS) > 0)
