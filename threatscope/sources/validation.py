"""Validation of raw CSV lines with a quarantine for bad ones.

The header check needs each file's first line. Rather than joining every data
line with its header (a shuffle of all lines by file), only the files whose
header is wrong form a small frame, which adaptive execution can send to the
data lines when it measures it to be small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatscope.session import shared_table
from threatscope.sources.csv_lines import data_lines, header_is_valid, line_status, raw_fields, typed_fields


def bad_header_files(lines: DataFrame) -> DataFrame:
    """Files whose first line is not the expected header."""
    headers = lines.where(F.col("line_no") == 1)
    return headers.where(~header_is_valid(F.col("line"))).select("file_path").distinct()


def validate_csv_lines(lines: DataFrame) -> DataFrame:
    """Every data line with ``status``: the first failing check, else ``ok``.

    Checks in order: ``header_mismatch``, ``field_count`` (not ten fields),
    ``bad_timestamp`` and ``bad_bytes``. Also keeps the line and its fields.
    """
    bad = bad_header_files(lines).withColumn("_bad_header", F.lit(True))
    data = data_lines(lines).select("file_path", "line_no", "line", raw_fields(F.col("line")).alias("f"))
    tagged = data.join(bad, "file_path", "left")
    status = line_status(F.col("line"), F.col("f"), F.col("_bad_header").isNull())
    return tagged.withColumn("status", status).drop("_bad_header")


def quarantine_lines(lines: DataFrame, root: str) -> tuple[str, str]:
    """Write ok lines as typed log rows and the rest, with reason, to a quarantine.

    Returns the two folders (typed logs, quarantine).
    """
    with shared_table(validate_csv_lines(lines), "checked-lines") as checked:
        good = f"{root}/logs"
        bad = f"{root}/quarantine"
        (
            checked.where(F.col("status") == "ok")
            .select("file_path", "line_no", *typed_fields(F.col("f")))
            .write.mode("overwrite")
            .parquet(good)
        )
        checked.where(F.col("status") != "ok").select("file_path", "line_no", "line", "status").write.mode(
            "overwrite"
        ).parquet(bad)
        return good, bad
