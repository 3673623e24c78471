"""Encode texts to piece ids and back.

Words of equal length advance together, a character a step: the hashes of all
substrings that end there are looked up among the sorted piece hashes, and the
best split of each word up to there is kept with a pointer back.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from threatscope.llm.vocabulary import SPACE, Vocabulary, read_vocabulary
from threatscope.llm.words import Spans

# Characters encoded together; a longer text is taken alone.
BLOCK_CHARS = 1 << 21
_NONE = np.iinfo(np.int32).min // 2
_SPACE = ord(SPACE)


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)


class PieceTable:
    """Pieces by the hash of their characters."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        pieces = list(vocabulary.pieces.items())
        lengths = np.array([len(p) for p, _ in pieces])
        ends = np.cumsum(lengths)
        keys = Spans(_code_points("".join(p for p, _ in pieces))).hashes(ends - lengths, ends)
        order = np.argsort(keys)
        self.keys = keys[order]
        self.ids = np.array([i for _, (i, _) in pieces], dtype=np.int32)[order]
        self.scores = np.array([s for _, (_, s) in pieces], dtype=np.int32)[order]
        self.unknown_score = vocabulary.unknown_score
        self.lengths = sorted(set(lengths.tolist()), reverse=True)
        self.byte_ids = np.array(vocabulary.byte_ids, dtype=np.int32)
        # Where the keys with each value of the first 20 bits begin; for most values there are none.
        value = (self.keys >> np.uint64(44)).astype(np.int64)
        self._begins = np.full(1 << 20, -1, dtype=np.int32)
        self._begins[value[::-1]] = np.arange(len(value), dtype=np.int32)[::-1]
        self._longest = int(np.bincount(value).max())

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``keys`` are pieces, and where these stand in the table."""
        begins = self._begins[keys >> np.uint64(44)]
        rows = np.flatnonzero(begins >= 0)
        keys, at = keys[rows], begins[rows]
        for _ in range(self._longest - 1):
            at += (self.keys[at] < keys) & (at + 1 < len(self.keys))
        real = self.keys[at] == keys
        return rows[real], at[real]


def _split_words(spans: Spans, chars: np.ndarray, starts: np.ndarray, length: int, table: PieceTable):
    """The best split of words of one length: ids, word after word, and their number for each.

    Characters without a piece are given as -1 - code point. Of equal scores
    the split with the longest last piece wins, as longer pieces are tried first.
    """
    n = len(starts)
    best = np.full((length + 1, n), _NONE, dtype=np.int32)
    best[0] = 0
    step = np.ones((length + 1, n), dtype=np.int32)
    ids = np.zeros((length + 1, n), dtype=np.int32)
    for end in range(1, length + 1):
        ends = starts + end
        best_here, step_here, ids_here = best[end], step[end], ids[end]
        known = np.zeros(n, dtype=bool)
        for size in table.lengths:
            if size > end:
                continue
            rows, at = table.find(spans.hashes(ends - size, ends))
            if size == 1:
                known[rows] = True
            score = best[end - size][rows] + table.scores[at]
            better = np.flatnonzero(score > best_here[rows])
            rows = rows[better]
            best_here[rows], step_here[rows], ids_here[rows] = score[better], size, table.ids[at[better]]
        if known.all():
            continue
        score = best[end - 1] + table.unknown_score
        rows = np.flatnonzero(~known & (score > best_here))
        best_here[rows], step_here[rows] = score[rows], 1
        ids_here[rows] = -1 - chars[ends[rows] - 1].astype(np.int32)
    # Follow the pointers of all words from their ends.
    at, every, found = np.full(n, length), np.arange(n), []
    while len(every):
        found.append((every, ids[at[every], every]))
        at[every] -= step[at[every], every]
        every = every[at[every] > 0]
    word = np.concatenate([w for w, _ in found])
    back = np.repeat(np.arange(len(found)), [len(w) for w, _ in found])
    order = np.lexsort((-back, word))
    return np.concatenate([i for _, i in found])[order], np.bincount(word, minlength=n)


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size, one after another."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(sizes.sum())


def _with_bytes(ids: np.ndarray, sizes: np.ndarray, table: PieceTable) -> tuple[np.ndarray, np.ndarray]:
    """``ids`` with every character without a piece written as the ids of its bytes."""
    odd = np.flatnonzero(ids < 0)
    if not len(odd):
        return ids, sizes
    encoded = [chr(-1 - i).encode("utf-8", "surrogatepass") for i in ids[odd].tolist()]
    n_bytes = np.ones(len(ids), dtype=np.int64)
    n_bytes[odd] = [len(b) for b in encoded]
    result = np.repeat(ids, n_bytes)
    result[result < 0] = table.byte_ids[np.frombuffer(b"".join(encoded), dtype=np.uint8)]
    ends = np.cumsum(np.concatenate(([0], n_bytes)))[np.cumsum(np.concatenate(([0], sizes)))]
    return result, np.diff(ends)


def encode_texts(texts: list[str | None], table: PieceTable) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts, one after another, and how many each has."""
    marked = [SPACE + t.replace(" ", SPACE) if t else "" for t in texts]
    lengths = np.array([len(t) for t in marked], dtype=np.int64)
    chars = _code_points("".join(marked))
    if not len(chars):
        return np.zeros(0, dtype=np.int32), lengths
    # A word is a run of space marks and what follows; it also starts with its text.
    space = chars == _SPACE
    begins = space.copy()
    begins[1:] &= ~space[:-1]
    text_ends = np.cumsum(lengths)
    begins[(text_ends - lengths)[lengths > 0]] = True
    starts = np.flatnonzero(begins)
    sizes = np.diff(np.append(starts, len(chars)))
    spans = Spans(chars)
    _, first, word = np.unique(spans.hashes(starts, starts + sizes), return_index=True, return_inverse=True)
    by_size = np.argsort(sizes[first], kind="stable")
    place = np.empty(len(first), dtype=np.int64)
    place[by_size] = np.arange(len(first))
    first = first[by_size]
    ids, counts = [], []
    edges = np.flatnonzero(np.diff(sizes[first], prepend=-1, append=-1))
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        found, n = _split_words(spans, chars, starts[first[a:b]], int(sizes[first[a]]), table)
        ids.append(found)
        counts.append(n)
    ids, counts = _with_bytes(np.concatenate(ids), np.concatenate(counts), table)
    offsets = np.cumsum(counts) - counts
    used = place[word]
    result = ids[_ranges(offsets[used], counts[used])]
    until = np.concatenate(([0], np.cumsum(counts[used])))
    words_before = np.searchsorted(starts, np.concatenate(([0], text_ends)))
    return result, np.diff(until[words_before])


class PieceTexts:
    """What every id stands for, as one run of bytes."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        texts = vocabulary.texts()
        self._sizes = np.zeros(max(texts) + 1, dtype=np.int64)
        self._sizes[list(texts)] = [len(t) for t in texts.values()]
        self._data = np.frombuffer(b"".join(texts[i] for i in sorted(texts)), dtype=np.uint8)
        self._starts = np.cumsum(self._sizes) - self._sizes

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """The text of each run of ids; what is no UTF-8 becomes the replacement character."""
        sizes = self._sizes[ids]
        data = self._data[_ranges(self._starts[ids], sizes)].tobytes()
        ends = np.concatenate(([0], np.cumsum(sizes)))[offsets].tolist()
        parts = (data[a:b].decode("utf-8", "replace") for a, b in zip(ends[:-1], ends[1:], strict=True))
        return [p.replace(SPACE, " ")[1:] for p in parts]


def _encode_batches(vocabulary):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = PieceTable(vocabulary.value)
        for batch in batches:
            sizes = np.array([len(t.as_py() or "") + 1 for t in batch.column("text")], dtype=np.int64)
            block = (np.cumsum(sizes) - sizes) // BLOCK_CHARS
            edges = np.flatnonzero(np.diff(block, prepend=-1, append=-1))
            for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
                part = batch.slice(a, b - a)
                ids, counts = encode_texts(part.column("text").to_pylist(), table)
                offsets = pa.array(np.concatenate(([0], np.cumsum(counts))).astype(np.int32))
                yield part.append_column("piece_ids", pa.ListArray.from_arrays(offsets, pa.array(ids)))

    return run


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """``docs`` with ``piece_ids``, the ids of the pieces of each ``text``.

    The pieces are those of ``model_file``, split as a unigram tokenizer does
    (see ``read_vocabulary``); characters without a piece become bytes. NULL
    and empty text have an empty list. Other columns pass through; a column
    ``piece_ids`` is replaced. Each task splits a distinct word of a block once.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(model_file))
    plain = docs.drop("piece_ids")
    schema = plain.withColumn("piece_ids", F.lit(None).cast("array<int>")).schema
    return plain.mapInArrow(_encode_batches(vocabulary), schema)


def _decode_batches(vocabulary):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = PieceTexts(vocabulary.value)
        for batch in batches:
            # A few documents at a time; a piece takes more room as bytes than as an id.
            for start in range(0, len(batch), 200):
                part = batch.slice(start, 200)
                lists = part.column("piece_ids")
                offsets = np.concatenate(([0], np.cumsum(lists.value_lengths().fill_null(0).to_numpy())))
                decoded = pa.array(texts.decode(lists.flatten().to_numpy(), offsets), pa.string())
                decoded = pc.if_else(lists.is_null(), pa.scalar(None, pa.string()), decoded)
                yield part.append_column("decoded", decoded)

    return run


def _with_decoded(docs: DataFrame) -> StructType:
    return docs.withColumn("decoded", F.lit(None).cast("string")).schema


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """``encoded`` with ``decoded``, the text of its ``piece_ids``.

    Gives back every encoded text exactly, save that a space mark (U+2581) in
    it comes back as a space and NULL as empty text. A NULL list gives NULL.
    A column ``decoded`` is replaced.
    """
    vocabulary = encoded.sparkSession.sparkContext.broadcast(read_vocabulary(model_file))
    plain = encoded.drop("decoded")
    return plain.mapInArrow(_decode_batches(vocabulary), _with_decoded(plain))


def encode_and_decode(docs: DataFrame, model_file: str) -> DataFrame:
    """``docs`` with ``piece_ids`` and ``decoded``, as the two functions above give them one after the other.

    One Python process does both for each task, so the ids pass to it and back
    in small parts and never fill a second one.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(model_file))
    encode, decode = _encode_batches(vocabulary), _decode_batches(vocabulary)
    plain = docs.drop("piece_ids", "decoded")
    schema = _with_decoded(plain.withColumn("piece_ids", F.lit(None).cast("array<int>")))
    return plain.mapInArrow(lambda batches: decode(encode(batches)), schema)
