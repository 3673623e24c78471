"""Whiten vectors: turn them onto their main directions, each scaled to variance 1.

The centred rows form a distributed block matrix. Its product with its own
transpose gives the covariance, whose eigenvectors are found locally, as it is
only as large as the vectors are long; a second block product turns all rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threatscope.llm.columns import staged

ROWS_PER_BLOCK = 1024
# Row numbers inside a partition take the lower bits of Spark's increasing ids.
_PLACE_BITS = 33


def _numbered(df: DataFrame, name: str) -> DataFrame:
    """``df`` stored, with ``row``: numbers from 0 without gaps."""
    unique = F.monotonically_increasing_id()
    stored = staged(
        df.withColumn("part", F.shiftright(unique, _PLACE_BITS)).withColumn("place", unique.bitwiseAND((1 << _PLACE_BITS) - 1)),
        name,
    )
    # A row for each partition, so a small window.
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = stored.groupBy("part").agg(F.count("*").alias("n")).select("part", F.coalesce(before, F.lit(0)).alias("before"))
    return stored.join(parts, "part").withColumn("row", F.col("before") + F.col("place")).drop("part", "place", "before")


def _blocks(rows: DataFrame, values: Column, length: int) -> BlockMatrix:
    """``values`` of ``rows`` as a matrix, one line for each ``row``."""
    vectors = MLUtils.convertVectorColumnsFromML(rows.select("row", array_to_vector(values).alias("values")), "values")
    return IndexedRowMatrix(vectors).toBlockMatrix(ROWS_PER_BLOCK, length)


def _second_moments(matrix: BlockMatrix, n: int) -> np.ndarray:
    """The matrix's transpose times the matrix, over ``n``.

    The long inner side is split, so that many tasks multiply and add up
    blocks before the small sums meet.
    """
    splits = max(1, matrix.numRowBlocks // 8)
    other = matrix._java_matrix_wrapper._java_model
    product = matrix.transpose()._java_matrix_wrapper.call("multiply", other, splits)
    return BlockMatrix(product, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray() / n


def whiten(vectors: DataFrame, components: int = 16) -> DataFrame:
    """All columns of ``vectors`` and a row for each of up to ``components`` main directions.

    ``x`` is an array of whole numbers. Mean and covariance are taken over the
    distinct arrays, so that copies weigh nothing. Added are ``component`` (1
    has the largest variance), ``n`` (distinct arrays), ``deviation`` (the sum
    over all places of (n * x - sum) squared, exactly; NULL beyond 64 bits),
    ``whitened`` (the centred array along the component, in standard
    deviations), ``explained`` (the component's part of all variance) and
    ``identity_error`` (how far the covariance of ``whitened`` is from the
    identity, at most).

    Arrays that are NULL, empty or shorter than the longest are left out.
    Directions without any variance have NULL for ``whitened``; if all arrays
    are equal, for ``explained`` too. Columns named like added ones are
    replaced. The sums fit 64 bits up to 10^12 arrays of values near a million.
    """
    spark = vectors.sparkSession
    added = ("component", "n", "deviation", "whitened", "explained", "identity_error")
    kept = F.struct(*[F.col(f"`{c}`") for c in vectors.columns if c not in added])
    filled = vectors.where(F.size("x") > 0).select(kept.alias("kept"), F.col("x").cast("array<long>").alias("x"))
    length = filled.agg(F.max(F.size("x"))).first()[0] or 1
    rows = _numbered(filled.where(F.size("x") == length), "vectors")
    distinct = _numbered(rows.select("x").distinct(), "distinct-vectors")
    places = distinct.select(F.posexplode("x")).groupBy("pos").agg(F.count("*").alias("n"), F.sum("col").alias("total"))
    # As many rows as the vectors have places.
    found = places.orderBy("pos").collect()
    n, sums = (found[0].n, [r.total for r in found]) if found else (0, [0] * length)

    # n times the distance from the mean, in whole numbers.
    distance = F.zip_with("x", F.lit(sums), lambda x, total: x * n - total)
    centred = F.transform(distance, lambda d: d / n)
    count = min(components, length)
    if n:
        fit = _blocks(distinct, centred, length)
        variances, directions = np.linalg.eigh(_second_moments(fit, n))
        variances, directions = variances[::-1], directions[:, ::-1]
        some = variances[:count] > variances.sum() * length * np.finfo(float).eps
        scales = np.where(some, 1 / np.sqrt(np.where(some, variances[:count], 1)), 0)
        turn = Matrices.dense(length, count, (directions[:, :count] * scales).ravel(order="F"))
        whitening = BlockMatrix(spark.sparkContext.parallelize([((0, 0), turn)], 1), length, count)
        error = float(np.abs(_second_moments(fit.multiply(whitening), n) - np.diag(some.astype(float))).max())
        whitened = _blocks(rows, centred, length).multiply(whitening).toIndexedRowMatrix()
        turned = MLUtils.convertVectorColumnsToML(
            callMLlibFunc("getIndexedRows", whitened._java_matrix_wrapper._java_model), "vector"
        ).select(F.col("index").alias("row"), vector_to_array("vector").alias("whitened"))
        total = variances.sum()
        shares = [float(v / total) if total > 0 else None for v in variances[:count]]
    else:
        some, error, shares = np.zeros(count, dtype=bool), None, [None] * count
        turned = spark.createDataFrame([], "row long, whitened array<double>")
    square = F.transform(distance, lambda d: d.cast("decimal(19,0)") * d.cast("decimal(19,0)"))
    deviation = F.aggregate(square, F.lit(0).cast("decimal(38,0)"), lambda a, b: (a + b).cast("decimal(38,0)"))
    directions_found = F.array(
        *[
            F.struct(
                F.lit(k + 1).alias("component"),
                (F.col("whitened")[k] if some[k] else F.lit(None).cast("double")).alias("whitened"),
                F.lit(shares[k]).cast("double").alias("explained"),
            )
            for k in range(count)
        ]
    )
    return (
        rows.select("row", "kept", deviation.try_cast("long").alias("deviation"))
        .join(turned, "row")
        .select("kept", "deviation", F.inline(directions_found))
        .select(
            "kept.*", "component", F.lit(n).cast("long").alias("n"), "deviation", "whitened", "explained",
            F.lit(error).cast("double").alias("identity_error"),
        )
    )
