"""Load the landed tables of a data folder by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threatscope.sources.schema import LOG_COLUMNS


def table_path(data_dir: str, name: str) -> str:
    """Path of ``<name>.parquet`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table of ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def netlogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed network events with exactly the ten log columns."""
    return load(spark, data_dir, "netlogs").select(*LOG_COLUMNS)
