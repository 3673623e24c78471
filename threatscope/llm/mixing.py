"""Mix sources to target weights by choosing how often each document is taken.

Every document of a source has the same expected number of copies. Pivotal
rounding turns its fraction into 0 or 1: two open fractions are paired and
words are moved at random from one to the other until one of them is whole.
Chunks are rounded side by side; what is left open of each is paired again,
level by level, until one document a source remains.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threatscope.llm.columns import staged

WEIGHTS = (5.0, 2.0, 1.0)
MAX_COPIES = 3
# Documents that one task rounds at a time.
CHUNK = 4096

_UNITS = "doc_id long, source string, size long, n_rows long, whole int, part double, source_size long, target double"


def word_count(text: Column) -> Column:
    """Number of runs of anything but ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, limit: float = MAX_COPIES) -> DataFrame:
    """The ``target`` of each source, for one row a source with its ``source_size``.

    Sources in code-point order, NULL last, get ``weights`` in turn and share
    the sum of all sizes by weight. No target is over ``limit`` times its
    source's size; what is over goes to the others by weight. Sources that
    reach their limit are those with the smallest limit for their weight, so
    one running sum in that order finds the level at which the rest stand.
    """
    everything = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.get(F.array(*map(F.lit, weights)), (F.row_number().over(everything) - 1) % len(weights))
    capped = sizes.withColumn("weight", weight).withColumn("most", F.col("source_size") * F.lit(float(limit)))
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    after = by_limit.rowsBetween(0, Window.unboundedFollowing)
    whole = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(whole) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    levels = capped.withColumn("level", left / F.sum("weight").over(after))
    fits = F.when(F.col("level") <= F.col("most") / F.col("weight"), F.col("level"))
    level = F.coalesce(F.max(fits).over(whole), F.lit(float("inf")))
    return levels.withColumn("target", F.least("most", level * F.col("weight"))).select(
        "source", "source_size", "target"
    )


def round_pairs(part: np.ndarray, size: np.ndarray, draws: np.ndarray) -> int:
    """Round ``part`` in place to 0 or 1, all but one; return that one's index or -1.

    Keeps the sum of ``part * size`` and every expected value.
    """
    held = -1
    for j in range(len(part)):
        if held < 0:
            held = j
            continue
        i, ratio = held, size[j] / size[held]
        up, down = min(1 - part[i], part[j] * ratio), min(part[i], (1 - part[j]) * ratio)
        move = up if draws[j] * (up + down) < down else -down
        part[i] += move
        part[j] -= move / ratio
        for k in (i, j):
            if min(part[k], 1 - part[k]) < 1e-9:
                part[k] = round(part[k])
        open_i, open_j = 0 < part[i] < 1, 0 < part[j] < 1
        held = i if open_i else j if open_j else -1
    return held


def _round_chunk(seed: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        """Rounds the open fractions of a chunk, large documents first."""
        rows = rows.sort_values(["size", "doc_id"], ascending=[False, True], kind="stable", na_position="last")
        is_open = ((rows["part"] > 0) & (rows["part"] < 1)).to_numpy()
        part = rows["part"].to_numpy(copy=True)
        words = np.maximum((rows["size"] * rows["n_rows"]).to_numpy(dtype=float), 1e-3)[is_open]
        chunk, last = int(rows["chunk"].iloc[0]), int(rows["chunks"].iloc[0]) == 1
        draws = np.random.default_rng([seed, chunk, len(rows), int(rows["source_size"].iloc[0])]).random(len(words) + 1)
        fractions = part[is_open]
        held = round_pairs(fractions, words, draws)
        if last and held >= 0:
            fractions[held] = float(draws[-1] < fractions[held])
        part[is_open] = fractions
        return rows.assign(part=part).drop(columns=["chunk", "chunks"])

    return run


def _level(units: DataFrame, chunks: Column, seed: int) -> DataFrame:
    """One level of the reduction: every chunk of a source rounded on its own."""
    number = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "size"), chunks)
    dealt = units.withColumn("chunks", chunks).withColumn("chunk", number)
    return dealt.groupBy("source", "chunk").applyInPandas(_round_chunk(seed), _UNITS)


def planned_copies(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    max_copies: int = MAX_COPIES,
    seed: int = 0,
) -> DataFrame:
    """How often the mix takes each document of ``docs`` (doc_id, source, text).

    Returns ``doc_id``, ``source``, ``size`` (words), ``n_rows``,
    ``source_size``, ``target`` and ``copies`` (0 to ``max_copies``), one row
    for all rows alike in id, source and size, which are decided together;
    ``n_rows`` counts them. Each source's words taken differ from its target
    by less than one document. The same documents and seed give the same
    copies. Sources without words have target 0 and copies 0.
    """
    sized = staged(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
        .groupBy("doc_id", "source", "size")
        .agg(F.count("*").alias("n_rows")),
        "mix-sizes",
    )
    sources = sized.groupBy("source").agg(
        F.sum(F.col("size") * F.col("n_rows")).alias("source_size"), F.count("*").alias("units")
    )
    targets = staged(source_targets(sources.select("source", "source_size"), weights, max_copies), "mix-targets")
    largest = sources.agg(F.max("units")).first()[0] or 0
    copies = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    planned = (
        sized.alias("s")
        .join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source")))
        .select("s.*", "source_size", "target", copies.alias("expected"))
        .withColumn("whole", F.floor(F.col("expected") + 1e-9).cast("int"))
        .withColumn("part", F.greatest(F.lit(0.0), F.col("expected") - F.col("whole")))
        .select(*[c.split()[0] for c in _UNITS.split(", ")])
    )
    done, left, level = [], planned, 0
    while True:
        # The largest source sets the number of chunks, so all sources end on the same level.
        chunks = max(1, -(-largest // CHUNK))
        rounded = staged(_level(left, F.lit(chunks), seed + level), f"mix-level-{level}")
        still_open = (F.col("part") > 0) & (F.col("part") < 1)
        done.append(rounded.where(~still_open))
        if chunks == 1:
            break
        left, largest, level = rounded.where(still_open), chunks, level + 1
    result = done[0]
    for part in done[1:]:
        result = result.unionByName(part)
    return result.select(
        "doc_id", "source", "size", "n_rows", "source_size", "target", (F.col("whole") + F.col("part")).cast("int").alias("copies")
    )


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """``docs`` as the mix takes them: each row as often as ``planned_copies`` says."""
    copies = planned_copies(docs, **options).where("copies > 0").select(
        F.col("doc_id").alias("_id"), F.col("source").alias("_source"), F.col("size").alias("_size"), "copies"
    )
    same = (
        F.col("doc_id").eqNullSafe(F.col("_id"))
        & F.col("source").eqNullSafe(F.col("_source"))
        & (word_count(F.col("text")) == F.col("_size"))
    )
    taken = docs.join(copies.withColumnRenamed("copies", "_copies"), same)
    repeated = taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
    return repeated.select(*[F.col(f"`{c}`") for c in docs.columns])
