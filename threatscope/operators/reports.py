"""Counts, byte statistics and top-k reports over logs.

Every report is a hash aggregate with a map-side partial phase, so a hot key
(one scanner sending a large share of all rows) is collapsed to one partial
row per task before the shuffle. Top-k reports end in ``orderBy().limit()``,
which Spark plans as ``TakeOrderedAndProject``: each task keeps its own k best
rows and only those reach the final merge, with no global sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threatscope.functions.network import is_protocol
from threatscope.operators.classify import classified_attacks, flag_sqli
from threatscope.operators.filters import filter_threats
from threatscope.operators.rounding import round_ratio


def _rows():
    return F.count(F.lit(1))


def record_counts(logs: DataFrame) -> DataFrame:
    """One row: all rows, and rows whose protocol is TCP ignoring case."""
    return logs.agg(
        _rows().alias("total_rows"),
        F.count_if(F.coalesce(is_protocol(F.col("protocol")), F.lit(False))).alias("tcp_rows"),
    )


def distinct_log_types(logs: DataFrame) -> DataFrame:
    """Distinct ``log_type`` values as exact text, NULL included."""
    return logs.select("log_type").distinct()


def attack_summary(classified: DataFrame) -> DataFrame:
    """Attack rows per (attack type, label): occurrences, mean and total bytes."""
    return (
        classified_attacks(classified)
        .groupBy("attack_type", "threat_label")
        .agg(
            _rows().alias("occurrences"),
            F.avg("bytes_transferred").alias("avg_bytes"),
            F.sum("bytes_transferred").alias("total_bytes"),
        )
    )


def bytes_by_threat_label(logs: DataFrame) -> DataFrame:
    """Per label: rows, and mean, min, max, sum and sample deviation of bytes."""
    b = F.col("bytes_transferred")
    return logs.groupBy("threat_label").agg(
        _rows().alias("count"),
        F.avg(b).alias("avg_bytes"),
        F.min(b).alias("min_bytes"),
        F.max(b).alias("max_bytes"),
        F.sum(b).alias("total_bytes"),
        F.stddev_samp(b).alias("stddev_bytes"),
    )


def _log_type_totals(logs: DataFrame) -> DataFrame:
    b = F.col("bytes_transferred")
    return logs.groupBy("log_type").agg(
        _rows().alias("occurrence_count"),
        F.sum(b).alias("total_bytes_transferred"),
        F.count(b).alias("_byte_rows"),
    )


def _with_rounded_mean(totals: DataFrame) -> DataFrame:
    mean = round_ratio(F.col("total_bytes_transferred"), F.col("_byte_rows"), 2)
    return totals.withColumn("avg_bytes_transferred", mean)


def bytes_by_log_type(logs: DataFrame) -> DataFrame:
    """Per log type: rows, mean bytes rounded to two places, total bytes."""
    return _with_rounded_mean(_log_type_totals(logs)).select(
        "log_type", "occurrence_count", "avg_bytes_transferred", "total_bytes_transferred"
    )


def traffic_share(logs: DataFrame) -> DataFrame:
    """``bytes_by_log_type`` plus each group's percentage of all bytes.

    The grand total is a window over the already aggregated rows (one per
    log type), not a second scan of the logs and not a cross join.
    """
    totals = _with_rounded_mean(_log_type_totals(logs))
    overall = F.sum("total_bytes_transferred").over(Window.partitionBy())
    share = round_ratio(F.col("total_bytes_transferred").cast("decimal(38,0)") * 100, overall, 2)
    return totals.select(
        "log_type",
        "occurrence_count",
        "avg_bytes_transferred",
        "total_bytes_transferred",
        share.alias("percentage_of_total_traffic"),
    )


def traffic_summary(logs: DataFrame) -> DataFrame:
    """One row: all records, all non-NULL bytes, and the number of log types.

    Computed from the per-log-type totals, so the logs are aggregated once.
    """
    return _log_type_totals(logs).agg(
        F.coalesce(F.sum("occurrence_count"), F.lit(0)).cast("bigint").alias("total_records"),
        F.sum("total_bytes_transferred").alias("total_bytes"),
        _rows().alias("log_type_groups"),
    )


def _top(df: DataFrame, k: int, count_col: str, *keys: str) -> DataFrame:
    order = [F.col(count_col).desc()] + [F.col(c).asc_nulls_first() for c in keys]
    return df.orderBy(*order).limit(k)


def top_threat_ips(logs: DataFrame, k: int = 10) -> DataFrame:
    """The k source IPs with most suspicious or malicious rows.

    Ties go to the smaller address (NULL first) so the cut is deterministic.
    """
    counts = filter_threats(logs).groupBy("source_ip").agg(_rows().alias("threat_count"))
    return _top(counts, k, "threat_count", "source_ip")


def top_ip_profiles(classified: DataFrame, k: int = 10) -> DataFrame:
    """``top_threat_ips`` with per-family hit sums and mean bytes.

    Rows of every attack type count, ``Unknown`` included; the hit sums
    overlap and need not agree with attack types.
    """
    profiles = (
        filter_threats(classified)
        .groupBy("source_ip")
        .agg(
            _rows().alias("threat_count"),
            F.sum("is_sqli").cast("bigint").alias("sqli_hits"),
            F.sum("is_xss").cast("bigint").alias("xss_hits"),
            F.sum("is_traversal").cast("bigint").alias("traversal_hits"),
            F.sum("is_tool_scan").cast("bigint").alias("tool_hits"),
            F.avg("bytes_transferred").alias("avg_bytes"),
        )
    )
    return _top(profiles, k, "threat_count", "source_ip")


def top_sqli_paths(logs: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent (path, label) pairs among SQL-injection rows."""
    flagged = logs if "is_sqli" in logs.columns else flag_sqli(logs)
    counts = (
        flagged.where(F.col("is_sqli") == 1)
        .groupBy("request_path", "threat_label")
        .agg(_rows().alias("count"))
    )
    return _top(counts, k, "count", "request_path", "threat_label")
