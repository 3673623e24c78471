"""Column types inferred from text: the narrowest type that fits every value.

All columns are tested in one aggregation over the rows, which returns a
single row of yes or no per column and type, whatever the size of the input.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threatscope.functions.timeutil import parse_utc
from threatscope.sources.csv_lines import data_lines, parse_bytes, raw_fields

_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Narrowest first. Each reader gives NULL for text that is not of its type.
READERS: dict[str, Callable[[Column], Column]] = {
    "boolean": lambda text: F.when(F.lower(text).isin("true", "false"), F.lower(text) == "true"),
    "bigint": parse_bytes,
    "double": lambda text: F.when(text.rlike(_NUMBER), text.try_cast("double")),
    "timestamp": lambda text: parse_utc(text, allow_fraction=True),
}


def infer_types(texts: DataFrame) -> dict[str, str]:
    """Type name per text column; ``string`` where nothing narrower fits or all is NULL."""
    tests = {
        (name, kind): F.bool_and(F.when(F.col(name).isNotNull(), read(F.col(name)).isNotNull()))
        for name in texts.columns
        for kind, read in READERS.items()
    }
    row = texts.agg(*tests.values()).first()
    fits = dict(zip(tests, row))
    return {c: next((kind for kind in READERS if fits[c, kind]), "string") for c in texts.columns}


def read_as(text: Column, kind: str) -> Column:
    """Text as a value of an inferred type."""
    return text if kind == "string" else READERS[kind](text)


def typed_by_values(texts: DataFrame) -> DataFrame:
    """Text columns of log records with the types that their values allow.

    One bad value makes a column text. The event time is always read as one,
    bad values NULL, since nothing can be done with logs without it.
    """
    kinds = infer_types(texts.drop("timestamp")) | {"timestamp": "timestamp"}
    return texts.select(*[read_as(F.col(c), kinds[c]).alias(c) for c in texts.columns])


def read_lines_inferred(lines: DataFrame) -> DataFrame:
    """Raw CSV lines with inferred column types, fields bound by position."""
    return typed_by_values(data_lines(lines).select(raw_fields(F.col("line")).alias("f")).select("f.*"))
