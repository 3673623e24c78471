"""The active-threat view of the last 24 hours, kept up to date from hourly sums.

A stream adds up attacks per source, attack type and hour. Each view is made
of the sums of its 24 hours, so neither a new batch nor the passing of time
makes anyone read attacks again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threatscope.functions.timeutil import floor_utc
from threatscope.operators.serving import SCORE_CAP, attack_feed_weight
from threatscope.streaming.jobs import start_keyed_updates

SUM_KEYS = ("ip_source", "attack_type", "hour_end")


def _hours(n: Column) -> Column:
    return F.make_dt_interval(F.lit(0), n)


def hourly_attack_sums(feed: DataFrame) -> DataFrame:
    """Attacks of the feed per source, type and hour; an hour holds its end, not its start.

    Running sums without a watermark: a late attack still counts.
    """
    # The next full hour, or the instant itself if it is one.
    hour_end = floor_utc(F.col("timestamp") - F.expr("INTERVAL 1 MICROSECOND"), "hour") + _hours(F.lit(1))
    return (
        feed.where(F.col("ip_source").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy("ip_source", "attack_type", hour_end.alias("hour_end"))
        .agg(F.count(F.lit(1)).alias("n"), F.max("timestamp").alias("last_seen"))
    )


def start_attack_sums(feed: DataFrame, root: str, checkpoint: str, trigger: dict | None = None):
    """Keep the hourly sums as a keyed view under ``root``; a restart counts nothing twice."""
    return start_keyed_updates(hourly_attack_sums(feed), root, SUM_KEYS, checkpoint, trigger)


def _view(sums: DataFrame) -> DataFrame:
    weight = F.sum(attack_feed_weight(F.col("attack_type")) * F.col("n"))
    return sums.groupBy("as_of", "ip_source").agg(
        F.max("last_seen").alias("last_seen"),
        F.least(weight, F.lit(SCORE_CAP)).cast("float").alias("threat_score"),
        F.array_sort(F.collect_set("attack_type")).alias("attack_types"),
    )


def threats_at_every_hour(sums: DataFrame, hours: int = 24) -> DataFrame:
    """The view as it stands at each full hour (``as_of``) that has threats."""
    later = F.explode(F.sequence(F.lit(0), F.lit(hours - 1)))
    moved = sums.withColumn("later", later).withColumn("as_of", F.col("hour_end") + _hours(F.col("later")))
    return _view(moved)


def threats_at(sums: DataFrame, now: dt.datetime, hours: int = 24) -> DataFrame:
    """The view at the last full hour before ``now``; older threats have left it."""
    as_of = floor_utc(F.lit(now).cast("timestamp"), "hour")
    active = (F.col("hour_end") <= as_of) & (F.col("hour_end") > as_of - _hours(F.lit(hours)))
    return _view(sums.where(active).withColumn("as_of", as_of))
