"""Drop lines that many documents share, keeping each in one document.

Lines are exploded and normalised, their hashes counted over documents, and
the lines over the threshold dropped; what stays is put together by position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threatscope.llm.columns import ASCII_SPACE, ascii_lower, staged


# Columns added to the documents; they replace columns of the same name.
NEW = ("n_lines", "n_dropped")


def line_key(line: Column) -> Column:
    """What two lines must share to count as the same line."""
    return ascii_lower(F.btrim(line, F.lit(ASCII_SPACE)))


def _hashed(key: Column) -> Column:
    """A 128-bit hash of a line's key, NULL for a NULL key."""
    return F.when(key.isNotNull(), F.struct(F.xxhash64(key).alias("a"), F.xxhash64(F.lit(1), key).alias("b")))


def drop_repeated_lines(docs: DataFrame, min_documents: int = 3, min_chars: int = 20) -> DataFrame:
    """``docs`` without the lines that at least ``min_documents`` of them share.

    A line's key is the line without surrounding ASCII white space and with
    A-Z lower-cased. Keys shorter than ``min_chars`` code points always stay.
    A repeated line stays, wherever it occurs, in the document with the
    largest ``doc_id`` that holds it, and goes from all others. Adds
    ``n_lines`` (before dropping) and ``n_dropped``.

    NULL or empty text is one empty line. Text that loses nothing is returned
    as it was, NULL included; text that loses every line becomes empty. Rows
    with the same ``doc_id`` count as one document, each row without one as
    its own. Rows without ``doc_id`` are never the ones that keep a line,
    unless no holder has an id: then all keep it. Columns besides ``doc_id``
    and ``text`` pass through.

    Only hashes are counted and joined, first per document and then per hash.
    The texts are shuffled once, to meet the positions they lose.
    """
    lines = F.split(F.coalesce("text", F.lit("")), "\n", -1)
    # Rows without an id, or with the same one, are told apart by their text.
    row = [
        F.col("doc_id").isNull().alias("_unnamed"),
        F.coalesce("doc_id", F.lit(0)).alias("_row"),
        F.xxhash64("text").alias("_text"),
    ]
    keyed = docs.select("doc_id", *row, F.transform(lines, line_key).alias("keys"))
    hashes = keyed.select(
        "doc_id",
        "_unnamed",
        "_row",
        "_text",
        F.transform("keys", lambda k: _hashed(F.when(F.length(k) >= min_chars, k))).alias("hashes"),
    )
    repeated = staged(
        hashes.select("doc_id", F.explode(F.array_distinct("hashes")).alias("hash"))
        .where("hash is not null")
        .groupBy("hash.a", "hash.b", "doc_id")
        .agg(F.count("*").alias("rows"))
        .groupBy("a", "b")
        .agg(F.sum(F.when(F.col("doc_id").isNull(), F.col("rows")).otherwise(1)).alias("n"), F.max("doc_id").alias("keeper"))
        .where((F.col("n") >= min_documents) & F.col("keeper").isNotNull())
        .select("a", "b", "keeper"),
        "repeated-lines",
    )
    lost = (
        hashes.select("doc_id", "_unnamed", "_row", "_text", F.posexplode("hashes").alias("at", "hash"))
        .where("hash is not null")
        .select("doc_id", "_unnamed", "_row", "_text", "at", "hash.a", "hash.b")
        .join(repeated, ["a", "b"])
        .where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .groupBy("_unnamed", "_row", "_text")
        .agg(F.collect_set("at").alias("_lost"))
    )
    # A column of its own, so that the text is split once and not for every line.
    joined = (
        docs.withColumns(dict(zip(("_unnamed", "_row", "_text"), row, strict=True)))
        .join(lost, ["_unnamed", "_row", "_text"], "left")
        .withColumn("_lines", lines)
    )
    n_lines = F.size("_lines")
    kept = F.array_except(F.sequence(F.lit(0), n_lines - 1), F.col("_lost"))
    text = F.when(F.col("_lost").isNull(), F.col("text")).otherwise(
        F.array_join(F.transform(kept, lambda i: F.get("_lines", i)), "\n")
    )
    return joined.select(
        *[text.alias("text") if c == "text" else F.col(f"`{c}`") for c in docs.columns if c not in NEW],
        n_lines.cast("long").alias("n_lines"),
        F.when(F.col("_lost").isNull(), 0).otherwise(F.size("_lost")).cast("long").alias("n_dropped"),
    )
