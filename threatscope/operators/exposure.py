"""Which hosts are under attack, and what was let through to them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threatscope.operators.classify import classified_attacks


def host_of(address: Column) -> Column:
    """``address`` without its port. Text with several colons is an IPv6 address and stays whole."""
    colons = F.length(address) - F.length(F.replace(address, F.lit(":")))
    return F.when(colons == 1, F.substring_index(address, ":", 1)).otherwise(address)


def target_exposure(classified: DataFrame) -> DataFrame:
    """One row per attacked host: attack rows, distinct sources, and the attacks that were allowed.

    Sources are first made distinct per host within each task, so a host that
    takes a third of all attacks is spread by source before it is counted.
    """
    allowed = F.col("action") == "allowed"
    return (
        classified_attacks(classified)
        .where(F.col("dest_ip").isNotNull())
        .groupBy(host_of(F.col("dest_ip")).alias("host"))
        .agg(
            F.count(F.lit(1)).alias("attack_rows"),
            F.count_distinct("source_ip").alias("attackers"),
            F.count_if(allowed).alias("allowed_rows"),
            F.array_sort(F.collect_set(F.when(allowed, F.col("attack_type")))).alias("allowed_types"),
            F.max(F.when(allowed, F.col("timestamp"))).alias("last_allowed"),
        )
    )
