"""Attack incidents per source, and what sources do after a port scan.

Both first sum attack rows per source and short slice of time. A source that
sends a third of all rows is summed within each task and then has one row per
slice, so the windows over its time line stay as short as the time covered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threatscope.operators.classify import classified_attacks

_MICROS = 1_000_000


def _attack_rows(classified: DataFrame) -> DataFrame:
    return classified_attacks(classified).where(F.col("source_ip").isNotNull() & F.col("timestamp").isNotNull())


def _slice(ts: Column, seconds: int) -> Column:
    """The number of the slice of ``seconds`` that an instant lies in, counted from the epoch."""
    micros = F.unix_micros(ts)
    return ((micros - F.pmod(micros, F.lit(seconds * _MICROS))) / F.lit(seconds * _MICROS)).cast("long")


def attack_incidents(classified: DataFrame, silence_minutes: int = 30) -> DataFrame:
    """Attack rows of each source, grouped where less than ``silence_minutes`` lie between neighbours.

    Rows in one slice as long as the silence belong together in any case, so
    only the first and last instants of slices decide where an incident ends.
    """
    slices = (
        _attack_rows(classified)
        .groupBy("source_ip", _slice(F.col("timestamp"), silence_minutes * 60).alias("slice"))
        .agg(
            F.min("timestamp").alias("first"),
            F.max("timestamp").alias("last"),
            F.count(F.lit(1)).alias("n"),
            F.collect_set("attack_type").alias("types"),
            F.sum("bytes_transferred").alias("bytes"),
        )
    )
    line = Window.partitionBy("source_ip").orderBy("slice")
    gap = F.unix_micros("first") - F.unix_micros(F.lag("last").over(line))
    starts = slices.withColumn("starts", F.coalesce(gap >= silence_minutes * 60 * _MICROS, F.lit(True)).cast("int"))
    return (
        starts.withColumn("incident", F.sum("starts").over(line))
        .groupBy("source_ip", "incident")
        .agg(
            F.min("first").alias("incident_start"),
            F.max("last").alias("incident_end"),
            F.sum("n").alias("attack_rows"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("types")))).alias("attack_types"),
            F.sum("bytes").alias("total_bytes"),
        )
        .drop("incident")
    )


def scan_followups(scans: DataFrame, classified: DataFrame, hours: int = 24, window_minutes: int = 5) -> DataFrame:
    """For each port-scan alert with a source, its source's attacks from the window's end on for ``hours``.

    Alerts end where a slice of ``window_minutes`` begins, so whole slices
    make up the time after them. Alerts and slices stand in one time line per
    source, and each alert sums the slices ahead of it: there is no join of
    alerts with attacks.
    """
    seconds = window_minutes * 60
    attacks = (
        _attack_rows(classified)
        .groupBy("source_ip", _slice(F.col("timestamp"), seconds).alias("slice"), "attack_type")
        .agg(F.count(F.lit(1)).alias("n"), F.min("timestamp").alias("first"))
    )
    alerts = scans.where(F.col("source_ip").isNotNull()).select(
        "source_ip", _slice(F.col("window_end"), seconds).alias("slice"), "window_start", "distinct_ports"
    )
    ahead = Window.partitionBy("source_ip").orderBy("slice").rangeBetween(0, hours * 3600 // seconds - 1)
    return (
        attacks.unionByName(alerts, allowMissingColumns=True)
        .select(
            "source_ip",
            "window_start",
            "distinct_ports",
            F.coalesce(F.sum("n").over(ahead), F.lit(0)).alias("attack_rows"),
            F.min("first").over(ahead).alias("first_attack"),
            F.array_sort(F.collect_set("attack_type").over(ahead)).alias("attack_types"),
        )
        .where(F.col("window_start").isNotNull())
    )
