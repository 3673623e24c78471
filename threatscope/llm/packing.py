"""Pack documents into windows of equal length by multiway differencing.

The Karmarkar-Karp method shares pieces out among windows by merging partial
partitions: the two most uneven ones are laid over each other in opposite
order, so that their imbalances cancel. What a window then holds beyond its
capacity is cut off and fills up the windows that fell short. So all windows
are full, and nearly all short documents stay whole.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from threatscope.llm.byte_level import ByteLevelTokenizer

# Windows filled together; more make better partitions, fewer need less memory.
GROUP_WINDOWS = 256
# Ids are stored as little-endian 32-bit numbers.
ID_BYTES = 4


def differencing(sizes: list[int], windows: int) -> np.ndarray:
    """The window (from 0) of each size, so that the sums are nearly equal."""
    n = len(sizes)
    # Nodes up to n are the sizes, later ones join two nodes that lie in one window.
    above, joined = np.full(2 * n, -1, dtype=np.int64), n
    partitions = []
    for i, size in enumerate(sizes):
        sums, nodes = np.zeros(windows, dtype=np.int64), np.full(windows, -1, dtype=np.int64)
        sums[0], nodes[0] = size, i
        partitions.append((-size, i, sums, nodes))
    heapq.heapify(partitions)
    while len(partitions) > 1:
        _, i, sums, nodes = heapq.heappop(partitions)
        _, _, other_sums, other_nodes = partitions[0]
        # The largest sums of one meet the smallest of the other.
        sums, other_nodes = sums + other_sums[::-1], other_nodes[::-1]
        both = np.flatnonzero((nodes >= 0) & (other_nodes >= 0))
        fresh = np.arange(joined, joined + len(both))
        joined += len(both)
        above[nodes[both]] = above[other_nodes[both]] = fresh
        nodes = np.maximum(nodes, other_nodes)
        nodes[both] = fresh
        order = np.argsort(-sums, kind="stable")
        sums, nodes = sums[order], nodes[order]
        heapq.heapreplace(partitions, (int(sums[-1] - sums[0]), i, sums, nodes))
    nodes = partitions[0][3]
    window_of = np.full(2 * n, -1, dtype=np.int64)
    window_of[nodes[nodes >= 0]] = np.flatnonzero(nodes >= 0)
    at = np.arange(n)
    while (inner := window_of[at] < 0).any():
        at[inner] = above[at[inner]]
    return window_of[at]


@dataclass
class Piece:
    """A stretch of one document's ids."""

    doc: int
    start: int
    length: int

    def cut(self, length: int) -> Piece:
        """The last ``length`` ids as a piece of their own; this one keeps the rest."""
        self.length -= length
        return Piece(self.doc, self.start + self.length, length)


def full_windows(pieces: list[Piece], capacity: int) -> tuple[list[list[Piece]], list[Piece]]:
    """As many full windows as ``pieces`` fill, and pieces left over, less than a window in all."""
    count = sum(p.length for p in pieces) // capacity
    if not count:
        return [], pieces
    windows: list[list[Piece]] = [[] for _ in range(count)]
    for piece, window in zip(pieces, differencing([p.length for p in pieces], count), strict=True):
        windows[window].append(piece)
    spare: list[Piece] = []
    missing = []
    for window in windows:
        excess = sum(p.length for p in window) - capacity
        if excess < 0:
            missing.append((window, -excess))
        elif excess > 0:
            window.sort(key=lambda p: p.length)
            while excess >= window[0].length:
                excess -= window[0].length
                spare.append(window.pop(0))
            if excess:
                spare.append(window[-1].cut(excess))
    for window, room in missing:
        while room:
            if spare[-1].length > room:
                window.append(spare[-1].cut(room))
            else:
                window.append(spare.pop())
            room -= window[-1].length
    return windows, spare


def last_windows(pieces: list[Piece]) -> list[list[Piece]]:
    """Windows for the pieces left at the end, each as long as a power of two, which needs no padding."""
    left, windows = sum(p.length for p in pieces), []
    pieces = list(pieces)
    while left:
        room = 1 << (left.bit_length() - 1)
        left -= room
        windows.append([])
        while room:
            windows[-1].append(pieces.pop() if pieces[-1].length <= room else pieces[-1].cut(room))
            room -= windows[-1][-1].length
    return windows


class Packer:
    """Takes documents one by one and gives out packed windows, group by group."""

    def __init__(self, capacity: int, first_window: int) -> None:
        self._capacity = capacity
        self._window = first_window
        self._docs: dict[int, tuple[object, bytes]] = {}
        self._whole: list[list[Piece]] = []
        self._open: list[Piece] = []
        self._size = 0
        self._count = 0

    def add(self, doc_id: object, ids: bytes) -> None:
        """Take a document's ids; what fills windows alone is cut off its front."""
        key, length = self._count, len(ids) // ID_BYTES
        self._docs[key] = (doc_id, ids)
        self._count += 1
        self._size += length
        rest = length % self._capacity
        self._whole += [[Piece(key, at, self._capacity)] for at in range(0, length - rest, self._capacity)]
        if rest:
            self._open.append(Piece(key, length - rest, rest))

    def is_full(self) -> bool:
        """Whether a group of windows can be filled."""
        return self._size >= GROUP_WINDOWS * self._capacity

    def take(self, last: bool) -> dict[str, list]:
        """Columns of the pieces packed so far; unless it is the ``last`` time, less than a window stays back."""
        windows, rest = full_windows(self._open, self._capacity)
        windows = self._whole + windows
        if last:
            windows, rest = windows + last_windows(rest), []
        out: dict[str, list] = {name: [] for name in PIECES.names}
        for window in windows:
            offset = 0
            for piece in window:
                doc_id, ids = self._docs[piece.doc]
                end = piece.start + piece.length
                row = (doc_id, piece.start, piece.length, ids[piece.start * ID_BYTES : end * ID_BYTES], len(ids) // ID_BYTES)
                for name, value in zip(PIECES.names, (*row, self._window, offset), strict=True):
                    out[name].append(value)
                offset += piece.length
            self._window += 1
        self._whole, self._open = [], rest
        self._size = sum(p.length for p in rest)
        self._docs = {p.doc: self._docs[p.doc] for p in rest}
        return out


PIECES = StructType(
    [
        StructField("doc_id", LongType()),
        StructField("start", LongType()),
        StructField("length", LongType()),
        StructField("ids", BinaryType()),
        StructField("doc_tokens", LongType()),
        StructField("sequence_id", LongType()),
        StructField("offset", LongType()),
    ]
)
_ARROW = pa.schema([(f.name, pa.binary() if f.name == "ids" else pa.int64()) for f in PIECES])


def _pack_batches(tokenizer_file: str, capacity: int, end_id: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = ByteLevelTokenizer(tokenizer_file)
        end = np.array([end_id], dtype="<u4").tobytes()
        # Window numbers of a task start where those of no other task can reach.
        packer = Packer(capacity, TaskContext.get().partitionId() << 40)
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                packer.add(doc_id, tokenizer.encode(text.as_py() or "").astype("<u4").tobytes() + end)
                if packer.is_full():
                    yield pa.RecordBatch.from_pydict(packer.take(last=False), schema=_ARROW)
        yield pa.RecordBatch.from_pydict(packer.take(last=True), schema=_ARROW)

    return run


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 1024, end_id: int = 0) -> DataFrame:
    """The ids of ``docs`` (doc_id, text) in windows of ``capacity`` ids, a row for each piece.

    Each document's ids are followed by ``end_id``; a NULL or empty text has
    only that. ``start`` counts the document's ids before the piece, ``ids``
    holds the piece's ids as little-endian 32-bit numbers, ``doc_tokens`` is
    the document's length, ``sequence_id`` names the window and ``offset`` is
    the piece's place in it.

    Every task packs its own documents, a group of windows at a time, and
    hands what is left over to the next group; nothing is shuffled. All windows are full
    but for a task's last few, each as long as a power of two. Rows that
    repeat a ``doc_id``, or have none, are packed like any other.
    """
    if capacity & (capacity - 1):
        raise ValueError(f"capacity must be a power of two, not {capacity}")
    return docs.select(F.col("doc_id").cast("long"), F.col("text")).mapInArrow(
        _pack_batches(tokenizer_file, capacity, end_id), PIECES
    )
