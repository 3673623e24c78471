"""Group texts that differ by few edits, with order MinHash.

Plain MinHash only asks which word sequences two texts share. Order MinHash
also asks in what order they stand: a sketch takes the two smallest of a
text's occurrence-labelled five-word sequences and keeps their text order, so
that sketches agree about as often as the texts align. Texts that agree in a
sketch are aligned word by word inside a band.

In a short text a few edits can touch every sequence. Short texts therefore also
meet by their rarest pairs of words, so many of them that no similar texts miss
each other.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatscope.llm.columns import staged
from threatscope.llm.components import components
from threatscope.llm.words import Spans, blocks, mix, word_bounds

SHINGLE = 5
SKETCHES = 16
SIMILARITY = 0.8
# Texts of at most so many words also meet by pairs of words; a longer text would need too many pairs.
SHORT = 100
# 64-bit numbers that tell how much the words of two texts differ at least.
PARITIES = 32
# Texts of a bucket that one task compares with as many others; larger buckets are spread over more tasks.
BLOCK = 2048

_LAST = np.uint64(0xFFFFFFFFFFFFFFFF)


def _occurrences(keys: np.ndarray) -> np.ndarray:
    """How often each key has occurred before."""
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    new = np.ones(len(keys), dtype=bool)
    new[1:] = ranked[1:] != ranked[:-1]
    at = np.arange(len(keys))
    before = np.empty(len(keys), dtype=np.int64)
    before[order] = at - np.maximum.accumulate(np.where(new, at, 0))
    return before


def sketch_texts(texts: pa.Array, sketches: int = SKETCHES) -> tuple[np.ndarray, np.ndarray]:
    """``sketches`` order-MinHash keys of each text (a row each) and its number of words.

    A text of fewer than ``SHINGLE`` words is one sequence. Texts without
    words have zeros.
    """
    keys = np.zeros((len(texts), sketches), dtype=np.uint64)
    counts = np.zeros(len(texts), dtype=np.int64)
    for first, data, offsets in blocks(texts):
        starts, ends, word_of = word_bounds(data, offsets)
        n_words = np.diff(word_of)
        counts[first : first + len(n_words)] = n_words
        full = np.flatnonzero(n_words)
        if not len(full):
            continue
        words = Spans(mix(Spans(data).hashes(starts, ends)))
        # Five-word sequences, one after another, text by text.
        n = np.maximum(n_words[full] - SHINGLE + 1, 1)
        begin = np.concatenate(([0], np.cumsum(n)[:-1]))
        text = np.repeat(np.arange(len(full)), n)
        at = np.arange(len(text)) - begin[text] + word_of[:-1][full][text]
        shingles = mix(words.hashes(at, np.minimum(at + SHINGLE, word_of[1:][full][text])))
        in_text = shingles + mix(text.astype(np.uint64) + np.uint64(1))
        labelled = mix(shingles + _occurrences(in_text).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
        for k in range(sketches):
            order = mix(labelled ^ np.uint64((k + 1) * 0xA0761D6478BD642F & 0xFFFFFFFFFFFFFFFF))
            picked = []
            for _ in range(2):
                low = np.minimum.reduceat(order, begin)
                where = np.flatnonzero(order == low[text])
                where = where[np.searchsorted(text[where], np.arange(len(full)))]
                picked.append(where)
                order[where] = _LAST
            one, two = np.minimum(*picked), np.maximum(*picked)
            key = mix(labelled[one] * np.uint64(3) + mix(labelled[two] + np.uint64(k)))
            keys[first + full, k] = key
    return keys, counts


def rare_word_pairs(texts: pa.Array, similarity: float = SIMILARITY) -> pa.ListArray:
    """Keys of pairs of neighbouring words of each text of at most ``SHORT`` words; longer texts have none.

    Similar texts of n words differ in at most ``2 * (1 - similarity) * n`` of
    their pairs, from a similarity of 0.75 on. One pair more of each, taken in
    the same order, includes one that both have. Pairs of long words come first, as
    few other texts have them.
    """
    sizes = np.zeros(len(texts), dtype=np.int64)
    keys = [np.zeros(0, dtype=np.uint64)]
    for first, data, offsets in blocks(texts):
        starts, ends, word_of = word_bounds(data, offsets)
        n_words = np.diff(word_of)
        short = np.flatnonzero((n_words > 1) & (n_words <= SHORT))
        if not len(short):
            continue
        words = mix(Spans(data).hashes(starts, ends))
        n = n_words[short] - 1
        text = np.repeat(np.arange(len(short)), n)
        rank = np.arange(len(text)) - (np.cumsum(n) - n)[text]
        at = rank + word_of[:-1][short][text]
        pairs = mix(words[at] * np.uint64(3) + mix(words[at + 1]))
        in_text = pairs + mix(text.astype(np.uint64) + np.uint64(1))
        labelled = mix(pairs + _occurrences(in_text).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
        length = ends[at] - starts[at] + ends[at + 1] - starts[at + 1]
        order = np.lexsort((labelled, -length.astype(np.int64), text))
        taken = np.minimum((2 * (1 - similarity) * n_words[short] + 1e-6).astype(np.int64) + 1, n)
        sizes[first + short] = taken
        keys.append(labelled[order[rank < taken[text]]])
    places = pa.array(np.concatenate(([0], np.cumsum(sizes))).astype(np.int32))
    return pa.ListArray.from_arrays(places, pa.array(np.concatenate(keys).view(np.int64)))


def word_parities(texts: pa.Array) -> np.ndarray:
    """``PARITIES`` numbers for each text (a row each), whose bits say if words that hash to them are odd in number.

    A word's first, second and later occurrences count as different words, so
    that repeats do not cancel out. A word more or less changes one bit, so
    texts differ in at least as many words as bits.
    """
    bits = np.zeros((len(texts), PARITIES), dtype=np.uint64)
    places = PARITIES * 64
    for first, data, offsets in blocks(texts):
        starts, ends, word_of = word_bounds(data, offsets)
        n = len(word_of) - 1
        text = np.repeat(np.arange(n), np.diff(word_of))
        words = mix(Spans(data).hashes(starts, ends))
        repeat = _occurrences(words + mix(text.astype(np.uint64) + np.uint64(1))).astype(np.uint64)
        place = (mix(words + repeat * np.uint64(0xD6E8FEB86659FD93)) % np.uint64(places)).astype(np.int64)
        for start in range(0, n, 256):
            end = min(start + 256, n)
            some = slice(word_of[start], word_of[end])
            counts = np.bincount((text[some] - start) * places + place[some], minlength=(end - start) * places)
            odd = (counts % 2).astype(bool).reshape(-1, places)
            bits[first + start : first + end] = np.packbits(odd, axis=1).view(np.uint64)
    return bits


def _lists(rows: np.ndarray) -> pa.ListArray:
    """A list of longs for each of ``rows``."""
    offsets = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1])
    return pa.ListArray.from_arrays(offsets, pa.array(rows.view(np.int64).ravel()))


def _sketch_batches(similarity: float):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            keys, counts = sketch_texts(texts)
            columns = [batch.column("node"), pa.array(counts), _lists(keys), rare_word_pairs(texts, similarity)]
            columns.append(_lists(word_parities(texts)))
            yield pa.RecordBatch.from_arrays(columns, names=["node", "n_words", "keys", "word_pairs", "parities"])

    return run


def _aligned(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray, reach: int) -> np.ndarray:
    """Words that align in order, for pairs of padded rows, at most ``reach`` places apart.

    One step for each word of ``a``, for all pairs at once.
    """
    pairs, longest = a.shape
    width = 2 * reach + 1
    padded = np.zeros((pairs, longest + width), dtype=np.uint64)
    padded[:, reach : reach + b.shape[1]] = b[:, : longest + reach + 1]
    best = np.zeros((pairs, width + 1), dtype=np.int32)
    result = np.zeros(pairs, dtype=np.int32)
    lasts = np.argsort(n_a, kind="stable")
    done = 0
    for i in range(longest):
        # Column k stands for place i - reach + k of b.
        same = padded[:, i : i + width] == a[:, i : i + 1]
        np.maximum(best[:, :-1] + same, best[:, 1:], out=best[:, :-1])
        np.maximum.accumulate(best[:, :-1], axis=1, out=best[:, :-1])
        best[:, -1] = 0
        while done < pairs and n_a[lasts[done]] == i + 1:
            row = lasts[done]
            result[row] = best[row, min(max(n_b[row] - 1 - i + reach, 0), width - 1)]
            done += 1
    return result


def _similar(pairs: list[tuple[np.ndarray, np.ndarray]], least: float) -> np.ndarray:
    """Whether the aligned words are at least ``least`` of the words of either text."""
    verdict = np.zeros(len(pairs), dtype=bool)
    open_pairs = []
    for p, (a, b) in enumerate(pairs):
        needed = least / (1 + least) * (len(a) + len(b))
        if min(len(a), len(b)) < needed - 1e-9:
            continue
        short = min(len(a), len(b))
        differs = np.flatnonzero(a[:short] != b[:short])
        front = int(differs[0]) if len(differs) else short
        differs = np.flatnonzero(a[::-1][: short - front] != b[::-1][: short - front])
        back = int(differs[0]) if len(differs) else short - front
        a, b, needed = a[front : len(a) - back], b[front : len(b) - back], needed - front - back - 1e-9
        if needed <= 0:
            verdict[p] = True
            continue
        # Words in common, in any order, bound those that align.
        values, counts = np.unique(a, return_counts=True)
        others, other_counts = np.unique(b, return_counts=True)
        _, i, j = np.intersect1d(values, others, assume_unique=True, return_indices=True)
        if np.minimum(counts[i], other_counts[j]).sum() >= needed:
            open_pairs.append((len(a), p, a, b, needed))
    # A narrow band finds most alignments; the full one has room for all allowed insertions.
    for narrow in (True, False):
        open_pairs.sort(key=lambda x: x[0])
        rest = []
        while open_pairs:
            n = open_pairs[-1][0]
            size = max(1, min(len(open_pairs), 400_000 // max(n, 1)))
            group, open_pairs = open_pairs[-size:], open_pairs[:-size]
            drift = max(abs(len(a) - len(b)) for _, _, a, b, _ in group)
            allowed = max(int(len(a) + len(b) - 2 * needed) + 1 for _, _, a, b, needed in group)
            reach = min(drift + 24, allowed) if narrow else allowed
            a_rows = np.full((size, n), _LAST, dtype=np.uint64)
            b_rows = np.zeros((size, max(len(b) for _, _, _, b, _ in group)), dtype=np.uint64)
            for r, (_, _, a, b, _) in enumerate(group):
                a_rows[r, : len(a)], b_rows[r, : len(b)] = a, b
            n_a, n_b = (np.array([len(x[k]) for x in group]) for k in (2, 3))
            found = _aligned(a_rows, b_rows, n_a, n_b, reach)
            for x, m in zip(group, found, strict=True):
                verdict[x[1]] = m >= x[4]
                if narrow and m < x[4] and reach < allowed:
                    rest.append(x)
        open_pairs = rest
    return verdict


def word_hashes(texts: pa.Array) -> list[np.ndarray]:
    """The hashes of each text's words, in order."""
    found = []
    for _, data, offsets in blocks(texts):
        starts, ends, word_of = word_bounds(data, offsets)
        found += np.split(Spans(data).hashes(starts, ends), word_of[1:-1])
    return found


def _verify_batches(least: float):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # A few megabytes of text at a time, however many rows a batch has.
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                pairs = list(zip(word_hashes(part.column("text_a")), word_hashes(part.column("text_b")), strict=True))
                yield part.select(["a", "b"]).filter(pa.array(_similar(pairs, least)))

    return run


def _similar_pairs(texts: DataFrame, pairs: DataFrame, similarity: float) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) whose texts are similar."""
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    # Only texts in question go on; they are far fewer than all. The plan is the same at every size.
    asked = staged(texts.select("node", "text").join(nodes.hint("merge"), "node"), "texts-to-align")
    compared = pairs.join(asked.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b").join(
        asked.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a"
    )
    verified = compared.select("a", "b", "text_a", "text_b").mapInArrow(_verify_batches(similarity), "a long, b long")
    return staged(verified.distinct(), "similar-pairs")


def _possible_pairs(pairs: DataFrame, sketched: DataFrame, similarity: float) -> DataFrame:
    """Those of ``pairs`` whose lengths and words do not differ too much for any alignment."""
    # A merge join, as a broadcast would pass the driver.
    sides = sketched.select("node", "n_words", "parities").hint("merge")
    joined = pairs.alias("pair").join(sides.alias("a"), F.col("pair.a") == F.col("a.node"))
    joined = joined.join(sides.alias("b"), F.col("pair.b") == F.col("b.node"))
    bits = F.zip_with("a.parities", "b.parities", lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    differing = F.aggregate(bits, F.lit(0), lambda total, n: total + n)
    allowed = (F.col("a.n_words") + F.col("b.n_words")) * ((1 - similarity) / (1 + similarity)) + 1e-6
    near = F.least("a.n_words", "b.n_words") >= F.greatest("a.n_words", "b.n_words") * similarity
    return joined.where(near & (differing <= allowed)).select("pair.a", "pair.b")


def _open_buckets(members: DataFrame) -> DataFrame:
    """``members`` (bucket, node, own, root) of buckets in which texts of different groups are still to be compared.

    Texts are compared in the bucket of their own length class, and there with
    guests from the next class. Guests meet each other in their own bucket, so
    one that holds only guests is left out. Adds the bucket's size ``n`` and
    its smallest text of the own class, ``hub``, with its group.
    """
    buckets = members.groupBy("bucket").agg(
        F.count("*").alias("n"),
        F.min(F.when(F.col("own"), F.struct("node", "root"))).alias("hub"),
        F.min("root").alias("first_root"),
        F.max("root").alias("last_root"),
    )
    still_open = buckets.where("hub is not null and first_root < last_root").select("bucket", "n", "hub")
    return members.select("bucket", "node", "own", "root").join(still_open, "bucket")


def _hub_pairs(opened: DataFrame) -> DataFrame:
    """Each text of a bucket with the bucket's hub, unless they are in one group."""
    hub = F.col("hub.node")
    return opened.where("root <> hub.root").select(F.least(hub, "node").alias("a"), F.greatest(hub, "node").alias("b"))


def _compare_blocks(similarity: float):
    def run(texts: pa.Table) -> pa.Table:
        texts = texts.sort_by("root").combine_chunks()
        node, root, own, block, n_words = (texts.column(c).to_numpy() for c in ("node", "root", "own", "block", "n_words"))
        parities = texts.column("parities").combine_chunks().flatten().to_numpy().view(np.uint64).reshape(-1, PARITIES)
        within = block.min() == block.max()
        pairs = [np.zeros((0, 2), dtype=np.int64)]
        # Texts of the same group stand together, so each is compared with those of the groups behind its own.
        for i, behind in enumerate(np.searchsorted(root, root, side="right")):
            n, others = n_words[i], n_words[behind:]
            asked = (np.minimum(n, others) >= np.maximum(n, others) * similarity) & (own[i] | own[behind:])
            if not within:
                asked &= block[behind:] != block[i]
            asked = behind + np.flatnonzero(asked)
            differing = np.bitwise_count(parities[asked] ^ parities[i]).sum(axis=1, dtype=np.int64)
            found = node[asked[differing <= (n + n_words[asked]) * ((1 - similarity) / (1 + similarity)) + 1e-6]]
            pairs.append(np.column_stack((np.minimum(found, node[i]), np.maximum(found, node[i]))))
        a, b = np.concatenate(pairs).T
        return pa.table({"a": a, "b": b})

    return run


def _all_pairs(opened: DataFrame, sketched: DataFrame, similarity: float) -> DataFrame:
    """All pairs of different groups within each bucket that may be similar, but for those of two guests.

    A bucket falls into blocks, and every two of them are compared on their
    own, so that neither a task's memory nor its time grows with the bucket.
    """
    members = (
        opened.select("bucket", "node", "root", "own", F.ceil(F.col("n") / BLOCK).alias("blocks"))
        .withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .join(sketched.select("node", "n_words", "parities").hint("merge"), "node")
    )
    two_blocks = members.groupBy("bucket", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"))
    return two_blocks.applyInArrow(_compare_blocks(similarity), "a long, b long")


def near_duplicate_links(
    texts: DataFrame, similarity: float = SIMILARITY, leave_out: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Links (``a`` < ``b``) between similar texts of ``texts`` (``node``, ``text``), and the groups they form.

    The groups have a row (``node``, ``root``) for each linked text. Nodes of
    ``leave_out`` (``node``) take no part.

    Two texts are similar if the words that align are at least ``similarity``
    of all words of either. Texts of like length that agree in a sketch, or
    short ones in a rare pair of words, share a bucket. Each is first compared with one text of the bucket, so that
    a group of n similar texts costs n comparisons a sketch. Then all texts
    of a bucket that are still in different groups are compared, however
    large the bucket is. Most of these pairs differ in too many words, which
    a few numbers a text tell; only the others are aligned.
    """
    sketched = staged(
        texts.select("node", "text").mapInArrow(
            _sketch_batches(similarity),
            "node long, n_words long, keys array<long>, word_pairs array<long>, parities array<long>",
        ),
        "sketches",
    )
    if leave_out is not None:
        sketched = sketched.join(leave_out, "node", "left_anti")
    # Lengths fall into overlapping classes, so that any two similar texts share one.
    step = F.floor(F.log("n_words") / F.log(F.lit(1 / similarity)))
    members = (
        sketched.where("n_words > 0")
        .select("node", F.concat("keys", "word_pairs").alias("keys"), F.posexplode(F.array(step, step - 1)).alias("guest", "length"))
        .select("node", "guest", "length", F.explode("keys").alias("key"))
        .select("node", (F.col("guest") == 0).alias("own"), F.xxhash64("key", "length").alias("bucket"))
    )
    opened = staged(_open_buckets(members.withColumn("root", F.col("node"))), "sketch-buckets")
    with_hubs = staged(_possible_pairs(_hub_pairs(opened).distinct(), sketched, similarity), "candidate-pairs")
    links = _similar_pairs(texts, with_hubs, similarity)
    roots = staged(components(links), "text-groups")
    regrouped = opened.drop("root").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    opened = staged(_open_buckets(regrouped), "open-buckets")
    others = _all_pairs(opened, sketched, similarity).distinct().join(with_hubs, ["a", "b"], "left_anti")
    others = staged(others, "candidate-pairs")
    found = _similar_pairs(texts, others, similarity)
    if not found.isEmpty():
        # The groups so far stand for all earlier links and are joined in few passes.
        grouped = roots.select(F.col("root").alias("a"), F.col("node").alias("b"))
        roots = staged(components(found.unionByName(grouped)), "text-groups")
    return links.unionByName(found), roots


def near_duplicate_groups(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id``, ``group_id`` and ``n_links`` of every row of ``docs`` (doc_id, text).

    ``group_id`` is the smallest ``doc_id`` of all texts that are equal or
    linked by similar ones (see ``near_duplicate_links``); ``n_links`` counts
    the links found for the row's text. Equal texts, empty ones too, share a
    group; only one of them is compared with others. A NULL text stands alone. Rows
    without a ``doc_id`` are returned alone, with NULL as group, and never
    group others. Rows that repeat a ``doc_id`` with another text join the
    groups of both texts.
    """
    named = docs.where("doc_id is not null and text is not null").select("doc_id", "text")
    hashed = named.select("doc_id", F.xxhash64("text").alias("h1"), F.xxhash64(F.lit(1), "text").alias("h2"))
    copies = staged(hashed.groupBy("h1", "h2").agg(F.min("doc_id").alias("node"), F.count("*").alias("n")), "equal-texts")
    members = hashed.join(copies.where("n > 1").select("h1", "h2", "node"), ["h1", "h2"], "left").select(
        "doc_id", F.coalesce("node", "doc_id").alias("node")
    )
    members = staged(members.distinct(), "text-nodes")
    repeats = members.where("doc_id <> node").select(F.col("doc_id").alias("node")).distinct()
    texts = named.withColumnRenamed("doc_id", "node")
    links, roots = near_duplicate_links(texts, similarity, repeats)
    degree = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count("*").alias("n_links"))
    grouped = (
        members.join(roots, "node", "left")
        .join(degree, "node", "left")
        .groupBy("doc_id")
        .agg(F.min(F.coalesce("root", "node")).alias("group_id"), F.sum("n_links").alias("n_links"))
    )
    return (
        docs.select("doc_id")
        .join(grouped, "doc_id", "left")
        .select("doc_id", F.coalesce("group_id", "doc_id").alias("group_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
    )


def drop_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest ``doc_id``.

    Rows without a ``doc_id`` all stay.
    """
    groups = near_duplicate_groups(docs, similarity)
    dropped = groups.where("doc_id <> group_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
