"""Fingerprint texts by what follows their most common words.

Very common words are anchors. Each anchor with the content words that follow
it makes one signature; the set of them stands for the text. Headlines,
navigation and lists have few anchors and hardly count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Anchors: very common words of English, German, French and Spanish.
ANCHORS = (
    "the", "is", "was", "that", "this", "it", "of", "and",
    "der", "die", "das", "ist", "und", "ein", "zu", "mit",
    "le", "la", "les", "est", "une", "et", "dans", "des",
    "el", "los", "las", "es", "y", "por", "que", "en",
)
# Content words after an anchor that belong to its signature.
CHAIN = 3


def signatures(df: DataFrame, text: str, to: str) -> DataFrame:
    """``df`` with ``to``: the sorted set of signature hashes of column ``text``.

    Words are runs of letters and digits, lower-cased. An anchor's signature
    is the anchor and the next ``CHAIN`` words that are no anchors; near the
    end of the text the chain may be shorter. A text without any anchor has one
    signature, its whole word sequence, so equal texts always have equal sets.
    """
    words, content, spots = f"_{to}_words", f"_{to}_content", f"_{to}_spots"
    plain = F.lower(F.coalesce(text, F.lit("")))
    split = df.withColumn(words, F.split(plain, r"[^\p{L}\p{N}]+"))
    # Columns of their own, each used more than once: worked out once a text, not once a word.
    parted = split.withColumns(
        {
            content: F.filter(words, lambda w: ~w.isin(*ANCHORS) & (w != "")),
            spots: F.filter(
                F.transform(
                    F.filter(words, lambda w: w != ""),
                    lambda w, i: F.when(w.isin(*ANCHORS), F.struct(i.alias("at"), w.alias("anchor"))),
                ),
                lambda s: s.isNotNull(),
            ),
        }
    )
    # Before the k-th anchor, at position i, stand i - k content words.
    chains = F.transform(
        spots,
        lambda s, k: F.hash(s["anchor"], *[F.get(F.col(content), s["at"] - k + n) for n in range(CHAIN)]),
    )
    found = F.when(F.size(spots) > 0, chains).otherwise(F.array(F.hash(content)))
    return parted.withColumn(to, F.array_sort(F.array_distinct(found))).drop(words, content, spots)


def fingerprint(signature_set: Column) -> Column:
    """A set of signatures as text: eight hexadecimal digits each, in order."""
    return F.array_join(F.transform(signature_set, lambda s: F.lpad(F.hex(s.cast("long").bitwiseAND(0xFFFFFFFF)), 8, "0")), "")


def likeness(a: Column, b: Column, floor: float = 0.1) -> Column:
    """Jaccard similarity of two signature sets, 0 where it is under ``floor``.

    Sets fall into partitions by length, each ``1 / floor`` times as long as
    the one before. The shorter set's share of the longer bounds the
    similarity, so sets of partitions that do not touch, or too unlike in
    length, are never compared.
    """
    shorter, longer = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))

    def partition(n: Column) -> Column:
        return F.floor(F.log(n) / F.log(F.lit(1 / floor)))

    possible = (partition(longer) - partition(shorter) <= 1) & (shorter >= longer * floor)
    shared = F.size(F.array_intersect(a, b))
    jaccard = shared / (shorter + longer - shared)
    return F.when(possible, F.when(jaccard >= floor, jaccard).otherwise(0.0)).otherwise(0.0)
