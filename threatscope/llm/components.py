"""Groups of linked rows: connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatscope.llm.columns import staged


def _pull(links: DataFrame, name: str) -> DataFrame:
    """Each node and all its neighbours linked to the smallest of them instead."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = staged(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low")), f"{name}-low")
    neighbours = both.join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    own = smallest.select("a", F.col("low").alias("b"))
    return staged(neighbours.unionByName(own).where("a <> b").distinct(), name)


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is linked to, for all linked nodes.

    ``links`` has long columns ``a`` and ``b``; their order, repeats and links
    of a node to itself do not matter, nodes without links are left out. Every
    pass moves links towards smaller nodes until each node has just one, to
    its root; the number of passes grows with the logarithm of the longest
    chain. Only two sums per pass reach the driver.
    """
    state, seen = staged(links.where("a <> b").select("a", "b").distinct(), "links"), None
    while True:
        total = state.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if total == seen:
            break
        state, seen = _pull(state, "links"), total
    roots = state.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return state.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
