"""Find the nearest vectors of each query by counting hash collisions.

Vectors are projected on random lines, and each line's projections are kept as
one sorted array. A query looks at a window around its own projection on every
line. Vectors that lie in enough of its windows are compared exactly. As long
as too few good ones are found, all windows grow.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threatscope.llm.columns import staged

LINES = 64
# Half a window, in units of the distance looked at: 87% of the vectors at that distance lie inside.
HALF_WINDOW = 1.5
# Of its 64 windows, a vector at that distance lies in fewer than these once in a hundred times.
COLLISIONS = 49
GROWTH = 1.25
# More than single precision can be wrong about a cosine.
ROUGH = 1e-3
# Vectors in one set of sorted arrays, and queries that visit it together.
BLOCK = 16_384
QUERIES = 2_048

_FOUND = "query_id long, vec_id long, score double"


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` (doubles) of the rows that have a direction."""
    v = F.col("embedding").cast("array<double>")
    # NULL components fail the test too, as does an empty vector.
    fine = F.forall(v, lambda x: F.coalesce((x == x) & (F.abs(x) < float("inf")) & ~F.isnan(x), F.lit(False)))
    return vectors.select("vec_id", v.alias("embedding")).where(
        F.col("vec_id").isNotNull() & fine & F.exists("embedding", lambda x: x != 0)
    )


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as rows; scaled so that squares neither overflow nor vanish."""
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    rows = flat.reshape(len(column), -1)
    return np.ascontiguousarray(rows / np.abs(rows).max(axis=1, keepdims=True))


def search_block(
    ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` nearest rows of ``vectors`` for each query: query ids, row ids and cosines.

    Rows with the query's own id do not count.
    """
    norms, query_norms = (np.sqrt((v * v).sum(axis=1)) for v in (vectors, queries))
    lines = np.random.default_rng(vectors.shape[1]).standard_normal((vectors.shape[1], LINES))
    unit, centres = vectors / norms[:, None], queries / query_norms[:, None]
    projected = np.ascontiguousarray((unit @ lines).T)
    order = np.argsort(projected, axis=1, kind="stable")
    ranked = np.take_along_axis(projected, order, axis=1)
    # Where each vector stands in each sorted array; a window is a range of places.
    places = np.empty(order.shape, dtype=np.min_scalar_type(len(ids)))
    np.put_along_axis(places, order, np.arange(len(ids), dtype=places.dtype)[None], axis=1)
    unit, asked, centres = unit.astype(np.float32), centres.astype(np.float32), (centres @ lines).T
    compared = ids == query_ids[:, None]
    rows = [np.zeros(0, dtype=np.int64)] * len(queries)
    scores = [np.zeros(0)] * len(queries)
    unfinished, radius = np.arange(len(queries)), 0.25
    while len(unfinished):
        middle, half = centres[:, unfinished], HALF_WINDOW * radius
        low = np.array([np.searchsorted(r, m) for r, m in zip(ranked, middle - half, strict=True)])
        high = np.array([np.searchsorted(r, m, side="right") for r, m in zip(ranked, middle + half, strict=True)])
        low, width = low.T.astype(places.dtype), (high - low).T.astype(places.dtype)
        finished = np.zeros(len(unfinished), dtype=bool)
        for i, q in enumerate(unfinished):
            new = ~compared[q]
            # No two directions are further apart than 2, so then every row has its turn.
            if radius < 2:
                # Places before the window wrap round to large numbers.
                inside = places - low[i][:, None] < width[i][:, None]
                new &= inside.view(np.uint8).sum(axis=0, dtype=np.uint8) >= COLLISIONS
            picked = np.flatnonzero(new)
            compared[q, picked] = True
            if len(picked) > k:
                # Single precision tells which rows cannot be among the nearest.
                rough = unit[picked] @ asked[q]
                picked = picked[rough >= np.partition(rough, -k)[-k] - ROUGH]
            cosines = (vectors[picked] * queries[q]).sum(axis=1) / (norms[picked] * query_norms[q])
            found, values = np.concatenate([rows[q], picked]), np.concatenate([scores[q], cosines])
            best = np.lexsort((ids[found], -values))[:k]
            rows[q], scores[q] = found[best], values[best]
            # Done when the k-th is nearer than what the windows have been made for.
            finished[i] = radius >= 2 or (len(best) == k and 2 - 2 * scores[q][-1] <= radius * radius)
        unfinished, radius = unfinished[~finished], radius * GROWTH
    return np.repeat(query_ids, [len(r) for r in rows]), ids[np.concatenate(rows)], np.concatenate(scores)


def _search(k: int, vectors: pa.Table, queries: pa.Table) -> pa.Table:
    """Searches one block for one group of queries."""
    if not len(vectors) or not len(queries):
        columns = [pa.array([], pa.int64()), pa.array([], pa.int64()), pa.array([], pa.float64())]
    else:
        columns = search_block(
            vectors["vec_id"].to_numpy(), _matrix(vectors["embedding"]),
            queries["vec_id"].to_numpy(), _matrix(queries["embedding"]), k,
        )
    return pa.Table.from_arrays([pa.array(c) for c in columns], names=["query_id", "vec_id", "score"])


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest cosine to each query.

    Both have ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank``
    (from 1), ``vec_id`` and ``score``, the cosine in double precision; ties
    go to the smaller id. Rows with the query's own id are left out. Vectors
    that are NULL, empty, zero or have a NULL or non-finite component take no
    part, nor do rows without an id; only vectors of equal length are
    compared. With fewer than ``k`` candidates all are returned. Nearly all
    of the true nearest are found, not always every one.

    All vectors are dealt into blocks of bounded size, each with sorted arrays
    of its own, and every group of queries visits every block.
    """
    base, asked = staged(usable(vectors), "vectors"), staged(usable(queries), "queries")
    blocks, groups = max(1, -(-base.count() // BLOCK)), max(1, -(-asked.count() // QUERIES))

    def dealt(rows: DataFrame, own: str, n: int, other: str, others: int) -> DataFrame:
        placed = rows.withColumns({"size": F.size("embedding"), own: F.pmod(F.xxhash64("vec_id"), F.lit(n))})
        return placed.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)).cast("array<long>")))

    keys = ["size", "block", "visit"]
    found = (
        dealt(base, "block", blocks, "visit", groups)
        .groupBy(*keys)
        .cogroup(dealt(asked, "visit", groups, "block", blocks).groupBy(*keys))
        .applyInArrow(partial(_search, k), _FOUND)
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
