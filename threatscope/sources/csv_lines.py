"""Raw CSV log lines: typing by position, timestamp parsing and validation.

A line table has one row per text line of a landed CSV file
(``file_path``, ``line_no``, ``line``). Parsing is a per-row projection of
built-in expressions (``from_csv``, ``try_to_timestamp``, ``try_cast``), so it
runs inside whole-stage code generation and never shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threatscope.functions.timeutil import parse_utc
from threatscope.sources.schema import EXPECTED_HEADER, LOG_COLUMNS, RAW_SCHEMA_DDL

_CSV_OPTIONS = {"escape": '"', "mode": "PERMISSIVE"}
_KEEP_MALFORMED = {"columnNameOfCorruptRecord": "malformed"}
_INTEGER_TEXT = r"^-?[0-9]+$"


def _strip_cr(line: Column) -> Column:
    """Drop one trailing carriage return, which is line ending, not data."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def data_lines(lines: DataFrame) -> DataFrame:
    """Data lines only: header (line 1) and blank lines removed, CR stripped."""
    return (
        lines.where(F.col("line_no") > 1)
        .withColumn("line", _strip_cr(F.col("line")))
        .where(F.col("line") != "")
    )


def raw_fields(line: Column) -> Column:
    """Split a CSV line (comma, double-quote quoting) into ten text fields.

    Missing trailing fields are NULL, extra fields are ignored and empty
    fields are NULL.
    """
    return F.from_csv(line, RAW_SCHEMA_DDL, _CSV_OPTIONS)


def parse_bytes(text: Column) -> Column:
    """A 64-bit integer, else NULL (non-numeric and out-of-range text)."""
    return F.when(text.rlike(_INTEGER_TEXT), text.try_cast("bigint"))


def typed_fields(fields: Column) -> list[Column]:
    """The ten log columns typed from raw text fields, bad values NULL."""
    out = []
    for name in LOG_COLUMNS:
        raw = fields[name]
        if name == "timestamp":
            out.append(parse_utc(raw).alias(name))
        elif name == "bytes_transferred":
            out.append(parse_bytes(raw).alias(name))
        else:
            out.append(raw.alias(name))
    return out


def parse_csv_lines(lines: DataFrame) -> DataFrame:
    """Type raw CSV lines into the log schema, binding fields by position.

    The header names are ignored: a file whose header lists ``dest_ip`` first
    still binds its second field to ``source_ip``. Output keeps ``file_path``
    and ``line_no`` as the row identity.
    """
    parsed = data_lines(lines).select("file_path", "line_no", raw_fields(F.col("line")).alias("f"))
    return parsed.select("file_path", "line_no", *typed_fields(F.col("f")))


def read_logs_csv(lines: DataFrame) -> DataFrame:
    """Fixed-schema read of raw CSV lines: the ten log columns only."""
    return parse_csv_lines(lines).select(*LOG_COLUMNS)


def parse_event_time(lines: DataFrame) -> DataFrame:
    """Raw first field of every data line and its parsed UTC event time."""
    parsed = data_lines(lines).select(
        "file_path", "line_no", raw_fields(F.col("line"))["timestamp"].alias("raw_timestamp")
    )
    return parsed.withColumn("event_time", parse_utc(F.col("raw_timestamp"), allow_fraction=True))


def has_all_fields(line: Column) -> Column:
    """Whether the CSV parser finds exactly ten fields; it keeps any other line as malformed."""
    return F.from_csv(line, f"{RAW_SCHEMA_DDL}, malformed string", _CSV_OPTIONS | _KEEP_MALFORMED)["malformed"].isNull()


def header_is_valid(header_line: Column) -> Column:
    """A header matches when, without BOM and trailing CR, it is exact."""
    text = F.regexp_replace(_strip_cr(header_line), "^﻿", "")
    return text == F.lit(EXPECTED_HEADER)


def line_status(line: Column, fields: Column, header_ok: Column) -> Column:
    """First failing check of a data line, else ``ok``."""
    stamp = fields["timestamp"]
    size = fields["bytes_transferred"]
    return (
        F.when(~header_ok, F.lit("header_mismatch"))
        .when(~has_all_fields(line), F.lit("field_count"))
        .when(stamp.isNotNull() & parse_utc(stamp).isNull(), F.lit("bad_timestamp"))
        .when(size.isNotNull() & parse_bytes(size).isNull(), F.lit("bad_bytes"))
        .otherwise(F.lit("ok"))
    )
