"""Column expressions and staging shared by the corpus operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threatscope.session import run_folder

# ASCII white space: space, tab, line feed, vertical tab, form feed, return.
ASCII_SPACE = " \t\n\u000b\f\r"


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it is.

    Pure ASCII text takes the fast built-in ``lower``; other text is
    translated letter by letter, so that accented capitals stay capitals.
    """
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once, kept as Parquet in the shared checkpoint folder.

    The rows survive lost executors, and their known size lets Spark choose
    how to join them.
    """
    spark = df.sparkSession
    folder = run_folder(spark, name)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
