"""Count the tokens of texts without making them.

An Aho-Corasick automaton lists all vocabulary pieces in a word. Going through
them by their ends, each place keeps the best score of any split up to it and
that split's number of pieces, nothing else.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from threatscope.llm.vocabulary import SPACE, Vocabulary, read_vocabulary

# Words whose counts a task remembers.
REMEMBERED = 400_000
# Characters of text whose new words are split together.
BLOCK_CHARS = 1 << 21
_NONE = -(1 << 60)


class PieceCounts:
    """Counts the pieces in the best split of words, and remembers them."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        pieces = list(vocabulary.pieces.items())
        self._lengths = np.array([len(piece) for piece, _ in pieces])
        self._scores = np.array([score for _, (_, score) in pieces], dtype=np.int64)
        self._unknown = vocabulary.unknown_score
        self._has_piece = np.zeros(0x110000, dtype=bool)
        self._has_piece[[ord(piece) for piece, _ in pieces if len(piece) == 1]] = True
        self._automaton = ahocorasick.Automaton()
        for number, (piece, _) in enumerate(pieces):
            self._automaton.add_word(piece, number)
        self._automaton.make_automaton()
        self._known: dict[str, int] = {}

    def split_counts(self, words: list[str]) -> list[int]:
        """The number of pieces of each word; a word starts with its space marks.

        All words take a step at once, from end to end. Of splits with equal
        scores the one whose last piece is longest wins, at every place, as in
        the tokenizer: longer pieces are tried first and only a better score
        replaces the one before.
        """
        # No piece holds a NUL, so no match reaches into the next word.
        joined = "\0".join(words) + "\0"
        chars = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        sizes = np.array([len(w) + 1 for w in words])
        starts = np.cumsum(sizes) - sizes
        match = np.fromiter(self._automaton.iter(joined), dtype=[("last", np.int64), ("piece", np.int64)])
        place, length = match["last"] + 1, self._lengths[match["piece"]]
        # Characters without a piece are matches too, tried last, that count as their bytes.
        odd = ~self._has_piece[chars]
        odd[starts + sizes - 1] = False
        odd = np.flatnonzero(odd)
        place = np.concatenate([place, odd + 1])
        cost = np.concatenate([np.ones(len(length), dtype=np.int64), 1 + np.searchsorted([0x80, 0x800, 0x10000], chars[odd], side="right")])
        score = np.concatenate([self._scores[match["piece"]], np.full(len(odd), self._unknown)])
        length = np.concatenate([length, np.ones(len(odd), dtype=np.int64)])
        begin = np.repeat(starts, sizes)
        # One group for each distance from the word's start and each length of the last piece.
        group = (place - begin[place - 1]) * 64 + 63 - length
        order = np.argsort(group, kind="stable")
        edges = np.flatnonzero(np.diff(group[order], prepend=-1, append=-1))
        place, length, score, cost = place[order], length[order], score[order], cost[order]
        best, count = np.full(len(chars) + 1, _NONE), np.zeros(len(chars) + 1, dtype=np.int64)
        best[starts] = 0
        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
            end, start = place[a:b], place[a:b] - length[a:b]
            total = best[start] + score[a:b]
            better = total > best[end]
            end = end[better]
            best[end], count[end] = total[better], count[start[better]] + cost[a:b][better]
        return count[starts + sizes - 1].tolist()

    def of_texts(self, texts: list[str | None]) -> list[int]:
        """Number of tokens of whole texts; 0 for NULL and empty text."""
        split = []
        for text in texts:
            words = (text or "").replace(SPACE, " ").split(" ") if text else []
            if "" in words:
                # Several spaces in a row belong to the word after them.
                words = [w[1:].replace(" ", SPACE) for w in re.findall(" +[^ ]*", " " + " ".join(words))]
            split.append(words)
        if len(self._known) > REMEMBERED:
            self._known.clear()
        new = list(set().union(*split).difference(self._known))
        if new:
            self._known.update(zip(new, self.split_counts([SPACE + w for w in new]), strict=True))
        return [sum(map(self._known.__getitem__, words)) for words in split]


def _count_batches(vocabulary):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = PieceCounts(vocabulary.value)
        for batch in batches:
            texts, found, start, size = batch.column("text").to_pylist(), [], 0, 0
            for end, text in enumerate(texts, start=1):
                size += len(text or "")
                if size >= BLOCK_CHARS or end == len(texts):
                    found += counts.of_texts(texts[start:end])
                    start, size = end, 0
            yield batch.drop_columns(["text"]).append_column("n_tokens", pa.array(found, pa.int64()))

    return run


def count_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every row of ``docs`` (doc_id, text).

    ``n_tokens`` is the number of tokens that a unigram tokenizer with the
    pieces of ``model_file`` (see ``read_vocabulary``) gives for the text,
    characters without a piece counted by their bytes. NULL and empty text
    have none. Pieces never reach over the start of a word, so each word is
    split alone, and a task splits a word it remembers only once.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(model_file))
    return docs.select("doc_id", "text").mapInArrow(_count_batches(vocabulary), "doc_id long, n_tokens long")
