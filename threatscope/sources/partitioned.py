"""Date-partitioned landing layout: ``year=YYYY/month=MM[/day=DD]``.

Partitions come from each row's own UTC event time, not from the folder a file
arrived in. Rows without a timestamp land in the NULL partition. Writes use
dynamic partition overwrite, so a rerun replaces only the partitions it
touches, and reads of one slice filter on partition columns so that Spark
prunes every other folder before listing files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatscope.functions.timeutil import utc_day, utc_month, utc_year
from threatscope.sources.schema import LOG_COLUMNS

GRAINS = {"year": ("year",), "month": ("year", "month"), "day": ("year", "month", "day")}


def with_partition_columns(logs: DataFrame, grain: str = "month") -> DataFrame:
    """Add UTC ``year``/``month``/``day`` columns down to ``grain``."""
    ts = F.col("timestamp")
    cols = {"year": utc_year(ts), "month": utc_month(ts), "day": utc_day(ts)}
    keys = GRAINS[grain]
    return logs.withColumns({k: cols[k] for k in keys})


def ingest_partitioned(logs: DataFrame, root: str, grain: str = "month") -> str:
    """Land logs under ``root`` partitioned by UTC event date.

    Rows without a timestamp are scattered over all input, so each task would
    write a tiny file of them. Rebalancing by partition brings a partition's
    rows together first; adaptive execution splits those too large for one
    task, such as a busy month.
    """
    keys = list(GRAINS[grain])
    staged = with_partition_columns(logs, grain)
    (
        staged.hint("rebalance", *[F.col(k) for k in keys])
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*keys)
        .parquet(root)
    )
    return root


def read_partitions(
    spark: SparkSession, root: str, year: int, month: int | None = None, day: int | None = None
) -> DataFrame:
    """Rows of one year, month or day slice of the partitioned layout."""
    df = spark.read.parquet(root)
    cond = F.col("year") == year
    if month is not None:
        cond = cond & (F.col("month") == month)
    if day is not None:
        cond = cond & (F.col("day") == day)
    return df.where(cond).select(*LOG_COLUMNS)


def partition_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per (year, month) partition, read back from the layout."""
    return spark.read.parquet(root).groupBy("year", "month").agg(F.count(F.lit(1)).alias("row_count"))
