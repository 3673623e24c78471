"""Parquet views: read, replace, verify, and fall back to a second location.

Fallbacks react only to path and I/O errors (a missing or unreadable input,
an output folder that cannot be created); any other failure, such as a bad
expression, is raised as it is.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

_IO_MARKERS = (
    "PATH_NOT_FOUND",
    "FileNotFoundException",
    "FileAlreadyExistsException",
    "ParentNotDirectoryException",
    "AccessControlException",
    "IOException",
    "Mkdirs failed",
    "Not a directory",
    "UNABLE_TO_INFER_SCHEMA",
)


def is_io_error(exc: BaseException) -> bool:
    """True for path and I/O failures, the only errors that trigger a fallback."""
    if not isinstance(exc, (AnalysisException, Py4JJavaError, OSError)):
        return False
    text = str(exc)
    return isinstance(exc, OSError) or any(m in text for m in _IO_MARKERS)


def concerns(exc: BaseException, path: str) -> bool:
    """Whether an error names ``path`` or the folder it lies in."""
    place = re.sub(r"^\w+:(//[^/]*)?", "", path.rstrip("/"))
    return place.rsplit("/", 1)[0] in str(exc)


def read_view(spark: SparkSession, path: str) -> DataFrame:
    """Scan a stored Parquet view."""
    return spark.read.parquet(path)


def write_view(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    """Replace a Parquet view with the rows of ``df``; return its path."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_with_fallback(
    spark: SparkSession,
    paths: Sequence[str],
    reader: Callable[[SparkSession, str], DataFrame] = read_view,
) -> tuple[DataFrame, str]:
    """Read the first location that can be read; return the frame and its path.

    Readability is settled when the reader resolves the location (schema and
    file listing), before any data is scanned. Raise the last error when none
    of the locations can be read.
    """
    last: BaseException | None = None
    for path in paths:
        try:
            df = reader(spark, path)
            df.schema  # resolves the location
            return df, path
        except Exception as exc:
            if not is_io_error(exc):
                raise
            log.warning("cannot read %s, trying the next location: %s", path, str(exc).splitlines()[0])
            last = exc
    raise last if last is not None else ValueError("no location given")


def write_with_fallback(df: DataFrame, paths: Sequence[str], partition_by: Sequence[str] = ()) -> str:
    """Write a view to the first location that accepts it; return that path."""
    last: BaseException | None = None
    for path in paths:
        try:
            return write_view(df, path, partition_by)
        except Exception as exc:
            if not (is_io_error(exc) and concerns(exc, path)):
                raise
            log.warning("cannot write %s, trying the next location: %s", path, str(exc).splitlines()[0])
            last = exc
    raise last if last is not None else ValueError("no location given")


def view_row_count(spark: SparkSession, path: str) -> DataFrame:
    """One row, ``row_count``: the number of rows stored in a view."""
    return read_view(spark, path).agg(F.count(F.lit(1)).alias("row_count"))
