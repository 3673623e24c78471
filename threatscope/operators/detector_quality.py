"""How well signatures and windowed alerts agree with the sensor's threat labels.

An alert concerns the rows counted in its window. Instead of joining rows with
alerts, rows that no detector can tell apart are counted together per source
and ten seconds. The windows of all alerts are made of such slots, so sums over
a source's slots say which of them lie in an alert window. A source with a
third of all rows has at most a few thousand counts in five minutes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threatscope.functions.network import is_protocol, is_threat_label
from threatscope.operators.classify import classify_attacks
from threatscope.operators.detectors import port_activity, port_scans

SIGNATURES = {"SQLi": "is_sqli", "XSS": "is_xss", "PathTraversal": "is_traversal", "ToolScan": "is_tool_scan"}


def _start(at: Column, seconds: int) -> Column:
    return at - F.pmod(at, F.lit(seconds))


def detector_quality(logs: DataFrame, min_attempts: int = 5, max_bytes: int = 10_000_000) -> DataFrame:
    """Precision and recall of each detector, and of ``any`` of them, over rows with an exact label.

    Always eight rows. Alerts are raised from all rows, labelled or not.
    """
    yes, no = F.lit(True), F.lit(False)
    judged = is_threat_label(F.col("threat_label"), ("benign", "suspicious", "malicious"))
    counts = (
        classify_attacks(logs)
        .groupBy(
            "source_ip",
            _start(F.unix_seconds("timestamp"), 10).alias("slot"),
            F.coalesce(is_protocol(F.col("protocol")), no).alias("tcp"),
            F.coalesce(F.col("action") == "blocked", no).alias("blocked"),
            F.col("bytes_transferred").isNotNull().alias("sized"),
            *[F.coalesce(F.col(flag) == 1, no).alias(name) for name, flag in SIGNATURES.items()],
            F.when(judged, is_threat_label(F.col("threat_label"))).alias("threat"),
        )
        .agg(F.count(F.lit(1)).alias("n"), F.sum("bytes_transferred").alias("bytes"))
    )
    scans = port_scans(port_activity(logs)).select("source_ip", F.unix_seconds("window_start").alias("slot"), yes.alias("alert"))
    # Five minutes hold whole minutes and slots, so one exchange and one sort serve all windows.
    lines = (
        counts.unionByName(scans, allowMissingColumns=True)
        .repartition("source_ip", _start(F.col("slot"), 300))
        .withColumns({"five_minutes": _start(F.col("slot"), 300), "minute": _start(F.col("slot"), 60)})
        .sortWithinPartitions("source_ip", "five_minutes", "minute", "slot")
    )
    five_minutes = Window.partitionBy("source_ip", "five_minutes")
    minute = Window.partitionBy("source_ip", "five_minutes", "minute")
    slot = Window.partitionBy("source_ip", "five_minutes", "minute", "slot")
    known = F.col("source_ip").isNotNull() & F.col("slot").isNotNull()
    flagged = lines.withColumns(
        {
            "abnormal_volume": known & F.col("sized") & (F.sum("bytes").over(slot) > max_bytes),
            "brute_force": known & F.col("blocked") & (F.sum(F.when(F.col("blocked"), F.col("n"))).over(minute) >= min_attempts),
            "port_scan": F.col("slot").isNotNull() & F.col("tcp") & F.max("alert").over(five_minutes),
        }
    ).where("threat IS NOT NULL")
    names = [*SIGNATURES, "port_scan", "brute_force", "abnormal_volume"]
    hits = {name: F.coalesce(F.col(name), no) for name in names}
    hits["any"] = F.greatest(*hits.values())
    totals = flagged.agg(
        F.sum(F.when(F.col("threat"), F.col("n"))).alias("threats"),
        *[
            F.struct(
                F.lit(name).alias("detector"),
                F.coalesce(F.sum(F.when(hit, F.col("n"))), F.lit(0)).alias("flagged_rows"),
                F.coalesce(F.sum(F.when(hit & F.col("threat"), F.col("n"))), F.lit(0)).alias("flagged_threats"),
            ).alias(f"of_{name}")
            for name, hit in hits.items()
        ],
    )
    return totals.select("threats", F.inline(F.array(*[f"of_{name}" for name in hits]))).select(
        "detector",
        "flagged_rows",
        "flagged_threats",
        F.try_divide("flagged_threats", "flagged_rows").alias("precision"),
        F.try_divide("flagged_threats", "threats").alias("recall"),
    )
