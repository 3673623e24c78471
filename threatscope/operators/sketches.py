"""Approximate operators with stated error bounds.

``approx_port_activity`` replaces the exact distinct count, which needs a
shuffle of every distinct (ip, window, port) triple, with a theta sketch per
(ip, window): one aggregation level, fixed-size partial state per group, and
exact answers while a group has at most 2**lg_entries distinct ports.

``approx_top_threat_ips`` bounds memory and shuffle by the number of tasks
rather than the number of distinct addresses. Each task keeps at most
``capacity`` counters. When a batch of rows brings more, the largest count
that has no room is taken off every counter and added to the task's floor, and
the counters without room go. Each unit of the floor was taken off more than
``capacity`` counters, so the floor stays below the task's rows over
``capacity``. Summing, per address, the counters of all tasks and all floors
gives an estimate that is never below the exact count and exceeds it by less
than ``n / capacity``.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threatscope.operators.detectors import _window_keys, tcp_ports
from threatscope.operators.filters import filter_threats


def approx_port_activity(logs: DataFrame, window: str = "5 minutes", lg_entries: int = 12) -> DataFrame:
    """Per (source IP, window): estimated distinct ports, exact connections.

    Theta sketches skip empty strings, so each port token is prefixed to keep
    the empty port a value of its own.
    """
    rows = tcp_ports(logs)
    token = F.concat(F.lit("p"), F.col("dest_port"))
    agg = rows.groupBy("source_ip", F.window("timestamp", window).alias("window")).agg(
        F.theta_sketch_agg(token, lg_entries).alias("sketch"),
        F.count(F.lit(1)).alias("total_connections"),
    )
    est = F.round(F.theta_sketch_estimate("sketch")).cast("bigint")
    return _window_keys(agg).select(
        "source_ip", "window_start", "window_end", est.alias("distinct_ports_est"), "total_connections"
    )


_SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("is_floor", T.BooleanType()),
        T.StructField("source_ip", T.StringType()),
        T.StructField("excess", T.LongType()),
    ]
)


def _task_summary(capacity: int):
    """Per task: up to ``capacity`` rows of (ip, count less floor) and one floor row."""

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts, floor = pd.Series(dtype="int64"), 0
        for batch in batches:
            counts = counts.add(batch["source_ip"].value_counts(dropna=False), fill_value=0).astype("int64")
            if len(counts) > capacity:
                top = counts.nlargest(capacity + 1)
                cut = int(top.iloc[-1])
                counts = top.iloc[:-1] - cut
                floor += cut
        keys = [None if pd.isna(k) else k for k in counts.index]
        kept = pd.DataFrame({"is_floor": False, "source_ip": keys, "excess": counts.to_numpy()})
        marker = pd.DataFrame({"is_floor": [True], "source_ip": [None], "excess": [floor]})
        yield pd.concat([kept, marker], ignore_index=True)

    return summarize


def threat_count_summaries(logs: DataFrame, capacity: int = 1000) -> DataFrame:
    """Per task: up to ``capacity`` threat counts less its floor, and the floor."""
    threats = filter_threats(logs).select("source_ip")
    return threats.mapInPandas(_task_summary(capacity), _SUMMARY_SCHEMA)


def approx_top_threat_ips(logs: DataFrame, k: int = 10, capacity: int = 1000) -> DataFrame:
    """Top-k source IPs by estimated threat rows, overcount below n / capacity.

    Each estimate is at least the exact count. Every address whose exact count
    beats the k-th largest by more than the bound is in the answer. The
    summaries go through one aggregation: per address the sum of its excess
    over the floors, and in the floor group the sum of all floors, which is
    added back to the k winners by a window over k + 1 rows.
    """
    merged = threat_count_summaries(logs, capacity).groupBy("is_floor", "source_ip").agg(
        F.sum("excess").alias("excess")
    )
    winners = merged.orderBy(
        F.col("is_floor").desc(), F.col("excess").desc(), F.col("source_ip").asc_nulls_first()
    ).limit(k + 1)
    floor_sum = F.max(F.when(F.col("is_floor"), F.col("excess"))).over(Window.partitionBy())
    return (
        winners.withColumn("floor_sum", F.coalesce(floor_sum, F.lit(0)))
        .where(~F.col("is_floor"))
        .select("source_ip", (F.col("excess") + F.col("floor_sum")).cast("bigint").alias("threat_count_est"))
        .orderBy(F.col("threat_count_est").desc(), F.col("source_ip").asc_nulls_first())
    )
