"""Align the tokens of two tokenizers over a corpus.

Both split the same bytes. Where tokens of both end together, a group ends;
two tokens are linked if they share bytes. Most links join a token with the
one of the same bytes: these are counted in a vector as long as the first
vocabulary. Only the other pairs are counted through a shuffle, and each
chunk of documents sends a pair once, with its number of documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threatscope.llm.byte_level import ByteLevelTokenizer
from threatscope.llm.columns import staged

# Characters of text in a chunk, whose distinct pairs are counted together.
CHUNK_CHARS = 1 << 23
# Characters of text aligned together.
BLOCK_CHARS = 1 << 20
# A pair is a number: the first id times this, plus the second id.
_PAIR = 1 << 32
# Ids written as text with the sign after them have at most this many bytes.
_ID_WIDTH = 8


@dataclass(frozen=True)
class Tokenizers:
    """Two tokenizers: functions from a text to its ids, and the bytes of every id."""

    encode_a: Callable[[str], np.ndarray]
    encode_b: Callable[[str], np.ndarray]
    bytes_a: list[bytes]
    bytes_b: list[bytes]

    def same_bytes(self) -> np.ndarray:
        """For each first id the second id with the same bytes, or -1."""
        ids = {text: i for i, text in reversed(list(enumerate(self.bytes_b)))}
        # A piece is met in texts before the code of its single byte.
        ids |= {text: i for i, text in enumerate(self.bytes_b) if len(text) > 1 or i == ids[text]}
        return np.array([ids.get(text, -1) for text in self.bytes_a])


def read_tokenizers(byte_level_file: str, piece_file: str) -> Tokenizers:
    """A byte-level tokenizer and a SentencePiece model; both put a space before each text.

    Strings of special tokens inside texts are plain text to both.
    """
    import sentencepiece

    first = ByteLevelTokenizer(byte_level_file, special_as_text=True)
    second = sentencepiece.SentencePieceProcessor(model_file=piece_file)
    bytes_b = []
    for i in range(second.get_piece_size()):
        piece = second.id_to_piece(i)
        if second.is_byte(i):
            bytes_b.append(bytes([int(piece[1:-1], 16)]))
        else:
            plain = not (second.is_control(i) or second.is_unknown(i))
            bytes_b.append(piece.replace("▁", " ").encode() if plain else b"")
    return Tokenizers(
        lambda text: first.encode(" " + text),
        lambda text: np.array(second.encode(text, num_threads=1), dtype=np.uint32),
        first.token_bytes,
        bytes_b,
    )


def _id_texts(size: int, signs: str) -> np.ndarray:
    """Rows of bytes: every id below ``size`` followed by the first sign, then all again with the next."""
    texts = np.array([f"{i}{sign}" for sign in signs for i in range(size)], dtype=f"S{_ID_WIDTH}")
    return texts.view(np.uint8).reshape(-1, _ID_WIDTH)


@dataclass
class Block:
    """Aligned texts. Pairs are listed text by text, each once, with its links in the text."""

    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    groups: list[str]
    text: np.ndarray
    pairs: np.ndarray
    links: np.ndarray


class Aligner:
    """Lays the tokens of both tokenizers over each other, for many texts at once."""

    def __init__(self, tokenizers: Tokenizers) -> None:
        self._both = tokenizers
        self._lengths_a, self._lengths_b = (
            np.array(list(map(len, known)), dtype=np.int64) for known in (tokenizers.bytes_a, tokenizers.bytes_b)
        )
        self._texts_a, self._texts_b = _id_texts(len(self._lengths_a), ",|"), _id_texts(len(self._lengths_b), ",;")

    def _encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Both sides' ids; none if the text is empty or a side's bytes differ from it."""
        none = np.zeros(0, dtype=np.uint32)
        if not text:
            return none, none
        a, b = self._both.encode_a(text), self._both.encode_b(text)
        whole = b" " + text.encode()
        # A byte-level tokenizer can lose bytes, but not change them.
        same = self._lengths_a[a].sum() == len(whole) and b"".join(map(self._both.bytes_b.__getitem__, b.tolist())) == whole
        return (a, b) if same else (none, none)

    def _group_texts(self, a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All groups written one after another, and where each second-side token's text ends."""
        # A group's first-side tokens come first, then its second-side ones.
        at_a = np.arange(len(a)) + np.searchsorted(group_b, group_a, "left")
        at_b = np.arange(len(b)) + np.searchsorted(group_a, group_b, "right")
        letters = np.zeros((len(a) + len(b), _ID_WIDTH), dtype=np.uint8)
        # The last token of a side in its group has another sign after it.
        letters[at_a] = self._texts_a[a + len(self._lengths_a) * (np.diff(group_a, append=-1) != 0)]
        letters[at_b] = self._texts_b[b + len(self._lengths_b) * (np.diff(group_b, append=-1) != 0)]
        written = letters != 0
        return letters[written], np.cumsum(written.sum(axis=1))[at_b]

    def align(self, texts: list[str | None]) -> Block:
        encoded = [self._encode(text) for text in texts]
        n_a, n_b = (np.array([len(side[k]) for side in encoded], dtype=np.int64) for k in (0, 1))
        a, b = (np.concatenate([side[k] for side in encoded]).astype(np.int64) for k in (0, 1))
        ends_a, ends_b = np.cumsum(self._lengths_a[a]), np.cumsum(self._lengths_b[b])
        # Every stretch up to the next end of a token lies in one token of each side.
        stops = np.sort(np.concatenate((ends_a, ends_b)), kind="stable")
        twice = np.diff(stops, append=-1) == 0
        both_end, stops = stops[twice], stops[~twice]
        in_a = np.searchsorted(ends_a, stops)
        pairs = a[in_a] * _PAIR + b[np.searchsorted(ends_b, stops)]
        text = np.repeat(np.arange(len(texts)), n_a)[in_a]
        group_a, group_b = np.searchsorted(both_end, ends_a), np.searchsorted(both_end, ends_b)
        written, text_ends = self._group_texts(a, b, group_a, group_b)
        last_a, last_b = np.cumsum(n_a), np.cumsum(n_b)
        groups, begin, all_groups = [], 0, written.tobytes()
        for last, count in zip(last_b.tolist(), n_b.tolist(), strict=True):
            end = int(text_ends[last - 1]) if count else begin
            groups.append(all_groups[begin : max(end - 1, begin)].decode())
            begin = end
        known = np.concatenate(([0], group_a + 1))
        n_groups = np.diff(known[last_a], prepend=0)
        order = np.lexsort((pairs, text))
        text, pairs = text[order], pairs[order]
        first = np.flatnonzero(np.diff(text, prepend=-1) | np.diff(pairs, prepend=-1))
        return Block(n_a, n_b, n_groups, groups, text[first], pairs[first], np.diff(first, append=len(pairs)))


def _lists(values: np.ndarray, text: np.ndarray, texts: int) -> pa.Array:
    """For each text a list of its values."""
    offsets = np.searchsorted(text, np.arange(texts + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.astype(np.int32)))


@dataclass
class _Chunk:
    """Aligned blocks of a run of documents, and the pairs that are not in the vector of same bytes."""

    number: int
    chars: int = 0
    doc_ids: list[list[int | None]] = field(default_factory=list)
    blocks: list[Block] = field(default_factory=list)

    def batches(self, same_bytes: np.ndarray, same_docs: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Rows of the documents, then one of the other pairs with their documents; adds to ``same_docs``."""
        same = [same_bytes[block.pairs // _PAIR] == block.pairs % _PAIR for block in self.blocks]
        others = [block.pairs[~s] for block, s in zip(self.blocks, same, strict=True)]
        pairs, places, docs = np.unique(
            np.concatenate([*others, np.zeros(0, dtype=np.int64)]), return_inverse=True, return_counts=True
        )
        begin = 0
        for ids, block, s, other in zip(self.doc_ids, self.blocks, same, others, strict=True):
            first, n = block.pairs[s] // _PAIR, len(ids)
            same_docs += np.bincount(first, minlength=len(same_docs))
            place, begin = places[begin : begin + len(other)], begin + len(other)
            yield _rows(
                n,
                chunk=pa.repeat(pa.scalar(self.number, pa.int64()), n),
                doc_id=pa.array(ids, pa.int64()),
                n_a=pa.array(block.n_a),
                n_b=pa.array(block.n_b),
                n_groups=pa.array(block.n_groups),
                groups=pa.array(block.groups, pa.string()),
                same=_lists(first, block.text[s], n),
                same_links=_lists(block.links[s], block.text[s], n),
                other=_lists(place, block.text[~s], n),
                other_links=_lists(block.links[~s], block.text[~s], n),
            )
        yield _rows(1, chunk=pa.array([self.number]), pairs=pa.array([pairs]), pair_docs=pa.array([docs]))


_LONGS, _INTS = pa.list_(pa.int64()), pa.list_(pa.int32())
# Rows are of three kinds: documents, the pairs of a chunk, and the same-byte counts of a task.
_LINKED = pa.schema(
    [
        ("chunk", pa.int64()), ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()),
        ("groups", pa.string()), ("same", _INTS), ("same_links", _INTS), ("other", _INTS), ("other_links", _INTS),
        ("pairs", _LONGS), ("pair_docs", _LONGS), ("same_docs", _LONGS),
    ]
)
_LINKED_SQL = (
    "chunk long, doc_id long, n_a long, n_b long, n_groups long, groups string, same array<int>, same_links array<int>,"
    " other array<int>, other_links array<int>, pairs array<long>, pair_docs array<long>, same_docs array<long>"
)


def _rows(n: int, **columns: pa.Array) -> pa.RecordBatch:
    """``n`` rows of the linked table; columns not given are NULL."""
    return pa.RecordBatch.from_arrays([columns.get(f.name, pa.nulls(n, f.type)) for f in _LINKED], schema=_LINKED)


def _link_batches(byte_level_file: str, piece_file: str):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = read_tokenizers(byte_level_file, piece_file)
        aligner, same_bytes = Aligner(tokenizers), tokenizers.same_bytes()
        same_docs = np.zeros(len(same_bytes), dtype=np.int64)
        chunk = _Chunk(TaskContext.get().partitionId() << 32)
        for batch in batches:
            ids, texts = batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()
            start = size = 0
            for stop, text in enumerate(texts, start=1):
                size += len(text or "")
                if size < BLOCK_CHARS and stop < len(texts):
                    continue
                chunk.doc_ids.append(ids[start:stop])
                chunk.blocks.append(aligner.align(texts[start:stop]))
                chunk.chars += size
                start, size = stop, 0
                if chunk.chars >= CHUNK_CHARS:
                    yield from chunk.batches(same_bytes, same_docs)
                    chunk = _Chunk(chunk.number + 1)
        yield from chunk.batches(same_bytes, same_docs)
        yield _rows(1, same_docs=pa.array([same_docs]))

    return run


_COUNTED = pa.schema(
    [(c, pa.int64()) for c in ("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")] + [("groups", pa.string())]
)


def _sums(indexes: pa.ChunkedArray, weights: pa.ChunkedArray, counts: np.ndarray, best: np.ndarray) -> np.ndarray:
    """Per list of indexes: links, links that are their first id's best, and the sum of counts over links."""
    indexes, weights = indexes.combine_chunks(), weights.combine_chunks()
    at, times = indexes.flatten().to_numpy(), weights.flatten().to_numpy().astype(np.int64)
    ends = np.concatenate(([0], np.cumsum(indexes.value_lengths().to_numpy())))
    columns = np.stack([times, times * best[at], times * counts[at]])
    totals = np.concatenate([np.zeros((3, 1), dtype=np.int64), np.cumsum(columns, axis=1)], axis=1)
    return totals[:, ends[1:]] - totals[:, ends[:-1]]


def _count_chunk(same_docs: np.ndarray, best_docs: np.ndarray):
    """For the documents of a chunk and its pairs' counts: each document's sums."""

    def run(docs: pa.Table, pairs: pa.Table) -> pa.Table:
        place, first, counts = (pairs.column(c).to_numpy() for c in ("place", "first", "docs"))
        by_place, is_best = np.zeros(len(place), dtype=np.int64), np.zeros(len(place), dtype=bool)
        by_place[place], is_best[place] = counts, counts == best_docs[first]
        sums = _sums(docs.column("same"), docs.column("same_links"), same_docs, same_docs == best_docs)
        sums += _sums(docs.column("other"), docs.column("other_links"), by_place, is_best)
        kept = [docs.column(c) for c in ("doc_id", "n_a", "n_b", "n_groups")]
        return pa.table([*kept, *[pa.array(s) for s in sums], docs.column("groups")], schema=_COUNTED)

    return run


def align_tokenizers(docs: DataFrame, byte_level_file: str, piece_file: str, groups: Column | None = None) -> DataFrame:
    """How the tokens of two tokenizers lie over each other in each row of ``docs`` (doc_id, text).

    A space is put before each text. ``n_a`` and ``n_b`` count tokens,
    ``n_groups`` the stretches between places where tokens of both end, and
    ``n_links`` the pairs of tokens that share bytes. The count of a pair of
    ids is the number of rows of ``docs`` that link it. ``count_sum`` adds
    these up over the row's links, and ``n_best`` counts the links whose pair
    is the most frequent one of its first id, ties included. ``groups`` holds
    the ids: ``1,2|3;4|5,6``. It is longer than the text itself; an expression
    over it, given as ``groups``, is worked out at once and kept in its place.

    A text that is NULL or empty, or that either tokenizer changes, has zeros
    and an empty ``groups``. Rows that repeat a ``doc_id`` count for
    themselves.
    """
    linked = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_link_batches(byte_level_file, piece_file), _LINKED_SQL)
    if groups is not None:
        linked = linked.withColumn("groups", groups.cast("string"))
    linked = staged(linked, "linked-tokens")
    entries = linked.where("pairs is not null").select(
        "chunk", F.posexplode(F.arrays_zip("pairs", "pair_docs")).alias("place", "entry")
    )
    # A pair has a row for each chunk at most; their sum goes back to every chunk.
    counted = staged(
        entries.select(
            "chunk",
            "place",
            F.floor(F.col("entry.pairs") / _PAIR).cast("int").alias("first"),
            F.sum("entry.pair_docs").over(Window.partitionBy("entry.pairs")).alias("docs"),
        ),
        "token-pairs",
    )
    # Both have at most a row for each id of the first vocabulary.
    same = linked.where("same_docs is not null").select(F.posexplode("same_docs").alias("first", "docs"))
    same = same.groupBy("first").agg(F.sum("docs").alias("docs")).orderBy("first").toPandas()
    best = counted.groupBy("first").agg(F.max("docs").alias("docs")).toPandas()
    same_docs = same["docs"].to_numpy(dtype=np.int64)
    best_docs = same_docs.copy()
    np.maximum.at(best_docs, best["first"].to_numpy(dtype=np.int64), best["docs"].to_numpy(dtype=np.int64))
    rows = linked.where("n_a is not null").drop("pairs", "pair_docs", "same_docs")
    return (
        rows.groupBy("chunk")
        .cogroup(counted.groupBy("chunk"))
        .applyInArrow(
            _count_chunk(same_docs, best_docs),
            "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string",
        )
    )
