"""Windowed detectors: port scans, brute force and abnormal volume.

Each detector is written once for batch and streaming frames: the caller adds
a watermark for streams. Windows are epoch-aligned in UTC and half-open.

Port activity counts distinct ports exactly. Spark plans the distinct count
as two aggregation levels: rows are first reduced to distinct
(ip, window, port) triples, shuffled on all three keys, so a hot scanner IP
spreads over many tasks; only then are triples counted per (ip, window).

Sliding windows overlap, and a copy of each row for every window it lies in
would multiply what tasks hold and send. Neighbouring windows are therefore
counted side by side, as columns of one row per (ip, port).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threatscope.functions.network import dest_port, is_protocol
from threatscope.functions.timeutil import span_micros

# The most sliding windows that are counted side by side.
WINDOWS_ABREAST = 8


def _window_keys(df: DataFrame) -> DataFrame:
    return df.withColumn("window_start", F.col("window.start")).withColumn("window_end", F.col("window.end")).drop("window")


def tcp_ports(logs: DataFrame, protocol: str = "TCP") -> DataFrame:
    """TCP rows with a timestamp and their ``dest_port`` token."""
    return logs.where(is_protocol(F.col("protocol"), protocol) & F.col("timestamp").isNotNull()).select(
        "timestamp", "source_ip", dest_port(F.col("dest_ip")).alias("dest_port")
    )


def port_activity(
    logs: DataFrame, window: str = "5 minutes", slide: str | None = None, protocol: str = "TCP"
) -> DataFrame:
    """Per (source IP, window): exact ``distinct_ports`` and ``total_connections``."""
    rows = tcp_ports(logs, protocol)
    if slide:
        return _sliding_activity(rows, span_micros(window), span_micros(slide))
    agg = rows.groupBy("source_ip", F.window("timestamp", window).alias("window")).agg(
        F.count_distinct("dest_port").alias("distinct_ports"),
        F.count(F.lit(1)).alias("total_connections"),
    )
    return _window_keys(agg).select("source_ip", "window_start", "window_end", "distinct_ports", "total_connections")


def _sliding_activity(rows: DataFrame, length: int, slide: int) -> DataFrame:
    """Port activity over windows of ``length`` that start every ``slide`` microseconds.

    A stretch is a run of neighbouring window starts. A row goes to each
    stretch with a window that holds it: to two at most, unless a moment lies
    in more than ``WINDOWS_ABREAST`` windows.
    """
    abreast = min(-(-length // slide), WINDOWS_ABREAST)
    stretch = abreast * slide

    def floor(micros: Column, step: int) -> Column:
        return micros - F.pmod(micros, F.lit(step))

    at = F.unix_micros("timestamp")
    first_start = floor(at - length, slide) + slide
    placed = rows.select(
        "source_ip", "dest_port", at.alias("at"),
        F.explode(F.sequence(floor(first_start, stretch), floor(at, stretch), F.lit(stretch))).alias("stretch"),
    )
    starts = [F.col("stretch") + i * slide for i in range(abreast)]
    per_port = placed.groupBy("source_ip", "stretch", "dest_port").agg(
        *[F.count_if((F.col("at") >= start) & (F.col("at") < start + length)).alias(f"n{i}") for i, start in enumerate(starts)]
    )
    per_source = per_port.groupBy("source_ip", "stretch").agg(
        *[F.count_if((F.col(f"n{i}") > 0) & F.col("dest_port").isNotNull()).alias(f"ports{i}") for i in range(abreast)],
        *[F.sum(f"n{i}").alias(f"rows{i}") for i in range(abreast)],
    )
    windows = [
        F.struct(
            F.timestamp_micros(start).alias("window_start"),
            F.timestamp_micros(start + length).alias("window_end"),
            F.col(f"ports{i}").alias("distinct_ports"),
            F.col(f"rows{i}").alias("total_connections"),
        )
        for i, start in enumerate(starts)
    ]
    return per_source.select("source_ip", F.inline(F.array(*windows))).where("total_connections > 0")


def port_scans(activity: DataFrame, threshold: int = 20) -> DataFrame:
    """Port activity rows with strictly more than ``threshold`` distinct ports."""
    return activity.where(F.col("distinct_ports") > threshold)


def port_scan_count(scans: DataFrame) -> DataFrame:
    """One row: alert rows and distinct non-NULL source IPs raising them."""
    return scans.agg(
        F.count(F.lit(1)).alias("alert_count"),
        F.count_distinct("source_ip").alias("distinct_ips"),
    )


def sliding_port_scans(logs: DataFrame, threshold: int = 20, window: str = "5 minutes", slide: str = "1 minute") -> DataFrame:
    """Port scans over windows that start every ``slide``, catching split sweeps."""
    return port_scans(port_activity(logs, window, slide), threshold)


def brute_force(logs: DataFrame, window: str = "1 minute", min_attempts: int = 5, action: str = "blocked") -> DataFrame:
    """Source IPs with at least ``min_attempts`` blocked events in a window."""
    rows = logs.where(
        (F.col("action") == action) & F.col("timestamp").isNotNull() & F.col("source_ip").isNotNull()
    )
    agg = rows.groupBy("source_ip", F.window("timestamp", window).alias("window")).agg(
        F.count(F.lit(1)).alias("attempts")
    )
    return _window_keys(agg).where(F.col("attempts") >= min_attempts).select(
        "source_ip", "window_start", "window_end", "attempts"
    )


def abnormal_volume(logs: DataFrame, window: str = "10 seconds", max_bytes: int = 10_000_000) -> DataFrame:
    """Source IPs moving strictly more than ``max_bytes`` within a window."""
    rows = logs.where(
        F.col("timestamp").isNotNull() & F.col("source_ip").isNotNull() & F.col("bytes_transferred").isNotNull()
    )
    agg = rows.groupBy("source_ip", F.window("timestamp", window).alias("window")).agg(
        F.sum("bytes_transferred").alias("total_bytes")
    )
    return _window_keys(agg).where(F.col("total_bytes") > max_bytes).select(
        "source_ip", "window_start", "window_end", "total_bytes"
    )
