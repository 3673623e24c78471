"""The ten-column network log schema."""

from __future__ import annotations

from pyspark.sql import types as T

LOG_COLUMNS = (
    "timestamp",
    "source_ip",
    "dest_ip",
    "protocol",
    "action",
    "threat_label",
    "log_type",
    "bytes_transferred",
    "user_agent",
    "request_path",
)

LOG_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("source_ip", T.StringType()),
        T.StructField("dest_ip", T.StringType()),
        T.StructField("protocol", T.StringType()),
        T.StructField("action", T.StringType()),
        T.StructField("threat_label", T.StringType()),
        T.StructField("log_type", T.StringType()),
        T.StructField("bytes_transferred", T.LongType()),
        T.StructField("user_agent", T.StringType()),
        T.StructField("request_path", T.StringType()),
    ]
)

# All ten fields as text, the shape of a raw CSV record before typing.
RAW_SCHEMA_DDL = ", ".join(f"{c} string" for c in LOG_COLUMNS)

FLAG_COLUMNS = ("is_sqli", "is_xss", "is_traversal", "is_tool_scan")
CLASSIFIED_COLUMNS = LOG_COLUMNS + FLAG_COLUMNS + ("attack_type",)

# The header line every raw CSV log file should start with.
EXPECTED_HEADER = ",".join(LOG_COLUMNS)
