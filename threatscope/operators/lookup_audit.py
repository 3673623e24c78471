"""What the logs showed about an address at the moment somebody asked for it.

Requests are marks in the time line of their address. A mark's totals are those
of all whole slices of time before its own, plus the rows ahead of it in its
slice. Each slice is a task's work of its own, and the sums over slices have one
row per slice, so neither an address with a third of all rows nor one with a
third of all requests ends up in one task, and no request is joined with rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threatscope.functions.network import clean_ip
from threatscope.functions.signatures import DEFAULT_RULES

TYPES = sorted(r.attack_type for r in DEFAULT_RULES)


def lookup_audit(requests: DataFrame, classified: DataFrame, hours: int = 24, slice_minutes: int = 5) -> DataFrame:
    """Each request (query_id, ip, asked_at) with what was known of its address at ``asked_at``.

    ``classified`` are classified logs. Attacks count from ``hours`` before the
    request (exclusive) to the request (inclusive), everything else from the
    beginning. Requests without any row have zeros, an empty array and NULLs.
    """
    asked = requests.select("query_id", "asked_at", clean_ip(F.col("ip")).alias("ip"))
    wanted = asked.where(F.col("ip").isNotNull())
    label = F.col("threat_label")
    sums = ["events", "malicious", "suspicious", *TYPES]
    seen = (
        classified.where(F.col("timestamp").isNotNull())
        .join(wanted.select(F.col("ip").alias("source_ip")).distinct(), "source_ip", "left_semi")
        .groupBy(F.col("source_ip").alias("ip"), F.col("timestamp").alias("at"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(label == "malicious").alias("malicious"),
            F.count_if(label == "suspicious").alias("suspicious"),
            *[F.count_if(F.col("attack_type") == t).alias(t) for t in TYPES],
        )
        .withColumn("last_seen", F.col("at"))
    )
    # Totals up to the request, and up to the start of its last hours.
    moments = F.array(
        F.struct(F.col("asked_at").alias("at"), F.lit(True).alias("is_end")),
        F.struct((F.col("asked_at") - F.expr(f"INTERVAL {hours} HOURS")).alias("at"), F.lit(False).alias("is_end")),
    )
    marks = wanted.select("query_id", "ip", F.inline(moments))
    line = seen.unionByName(marks, allowMissingColumns=True).withColumn(
        "slice", F.floor(F.unix_seconds("at") / F.lit(slice_minutes * 60))
    )
    within = Window.partitionBy("ip", "slice").orderBy("at")
    so_far = within.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    running = line.select(
        "query_id", "is_end", "ip", "slice",
        *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in sums],
        F.max("last_seen").over(so_far).alias("last_seen"),
    )
    slices = line.groupBy("ip", "slice").agg(*[F.sum(c).alias(c) for c in sums], F.max("last_seen").alias("last_seen"))
    before = Window.partitionBy("ip").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    earlier = slices.select(
        "ip", "slice",
        *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"earlier_{c}") for c in sums],
        F.max("last_seen").over(before).alias("earlier_last_seen"),
    )
    known = running.where(F.col("query_id").isNotNull()).join(earlier, ["ip", "slice"])
    totals = {c: F.col(c) + F.col(f"earlier_{c}") for c in sums}
    answers = known.groupBy("query_id").agg(
        *[F.sum(F.when(F.col("is_end"), totals[c])).alias(c) for c in ("events", "malicious", "suspicious")],
        *[F.sum(F.when(F.col("is_end"), totals[t]).otherwise(-totals[t])).alias(t) for t in TYPES],
        F.max(F.when(F.col("is_end"), F.greatest("last_seen", "earlier_last_seen"))).alias("last_seen"),
    )
    weighted = F.lit(100.0) * (F.col("malicious") * 2 + F.col("suspicious"))
    return asked.join(answers, "query_id", "left").select(
        "query_id",
        "asked_at",
        "ip",
        F.coalesce("events", F.lit(0)).alias("events"),
        F.try_divide(weighted, F.col("events") * 2).alias("risk_score"),
        "last_seen",
        F.coalesce(sum(F.col(t) for t in TYPES), F.lit(0)).alias("attacks_24h"),
        F.array_compact(F.array(*[F.when(F.col(t) > 0, F.lit(t)) for t in TYPES])).alias("attack_types_24h"),
    )
