"""Alerts of a stopped stream, those of windows still open included.

Append output holds a window back until the watermark has passed it, so the
last windows of a drained topic stay in the query's state. They are read from
its checkpoint, which stays as it is: a restarted query goes on counting in the
same windows and writes each once, when it closes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _held(spark: SparkSession, checkpoint: str, operator: int = 0) -> DataFrame:
    """Keys and running aggregates of one stateful operator, as of the last batch."""
    state = spark.read.format("statestore").option("operatorId", operator).load(checkpoint)
    return state.select("key.*", "value.*")


def _with_open(sink: DataFrame, held: DataFrame) -> DataFrame:
    bounds = {"window_start": F.col("window.start"), "window_end": F.col("window.end")}
    return sink.unionByName(held.withColumns(bounds).select(*sink.columns))


def brute_force_alerts(spark: SparkSession, sink: str, checkpoint: str, min_attempts: int = 5) -> DataFrame:
    """Alerts that ``stream_brute_force`` wrote to ``sink``, and those of open windows."""
    held = _held(spark, checkpoint).withColumnRenamed("count", "attempts").where(F.col("attempts") >= min_attempts)
    return _with_open(spark.read.parquet(sink), held)


def volume_alerts(spark: SparkSession, sink: str, checkpoint: str, max_bytes: int = 10_000_000) -> DataFrame:
    """Alerts that ``stream_abnormal_volume`` wrote to ``sink``, and those of open windows."""
    held = _held(spark, checkpoint).withColumnRenamed("sum", "total_bytes").where(F.col("total_bytes") > max_bytes)
    return _with_open(spark.read.parquet(sink), held)


def port_scan_alerts(spark: SparkSession, sink: str, checkpoint: str, threshold: int = 20) -> DataFrame:
    """Alerts that ``stream_port_scans`` wrote to ``sink``, and those of open windows.

    An open window is held port by port, or as counts once its ports are closed.
    """
    ports = _held(spark, checkpoint, 1).select(
        "source_ip", "window", F.col("dest_port").isNotNull().cast("long").alias("ports"), F.col("count").alias("connections")
    )
    counted = _held(spark, checkpoint, 0).select(
        "source_ip", "window", F.col("count").alias("ports"), F.col("sum").alias("connections")
    )
    held = ports.unionByName(counted).groupBy("source_ip", "window").agg(
        F.sum("ports").alias("distinct_ports"), F.sum("connections").alias("total_connections")
    )
    return _with_open(spark.read.parquet(sink), held.where(F.col("distinct_ports") > threshold))
