"""Row filters and per-row derived columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatscope.functions.network import dest_port, is_protocol, is_threat_label


def filter_threats(logs: DataFrame, labels=("suspicious", "malicious")) -> DataFrame:
    """Keep rows whose label is exactly one of ``labels`` (case-sensitive)."""
    return logs.where(is_threat_label(F.col("threat_label"), labels))


def filter_protocol(logs: DataFrame, protocol: str = "TCP") -> DataFrame:
    """Keep rows of one protocol, ignoring case but not blanks."""
    return logs.where(is_protocol(F.col("protocol"), protocol))


def extract_dest_port(logs: DataFrame) -> DataFrame:
    """Add ``dest_port``, the port token of ``dest_ip`` (see ``dest_port``)."""
    return logs.withColumn("dest_port", dest_port(F.col("dest_ip")))
