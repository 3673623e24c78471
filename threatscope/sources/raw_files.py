"""Raw CSV log files read with Spark's CSV reader."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatscope.sources.csv_lines import typed_fields
from threatscope.sources.inference import typed_by_values
from threatscope.sources.schema import LOG_COLUMNS, RAW_SCHEMA_DDL


def read_logs_files(spark: SparkSession, path: str) -> DataFrame:
    """Headered CSV files with the fixed log schema, bound by position.

    Fields are read as text and typed like those of ``read_logs_csv``.
    """
    text = spark.read.schema(RAW_SCHEMA_DDL).option("header", True).option("escape", '"').csv(path)
    return text.select(F.struct(*LOG_COLUMNS).alias("f")).select(*typed_fields(F.col("f")))


def read_logs_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Headered CSV files, columns named by the header, types inferred from the values."""
    return typed_by_values(spark.read.option("header", True).option("escape", '"').csv(path))
