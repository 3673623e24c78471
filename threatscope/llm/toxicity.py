"""Score texts for toxicity with a string kernel that sees through disguises.

Two words are alike under the subsequence kernel if they share triples of
letters in order, gaps allowed: the more letters a triple spans, the less it
counts. So "idiot", "i.d.i.o.t", "idxiot" and unseen endings of a known root
stay close. A support vector machine learns from labelled sentences through a
few landmark strings (Nyström's method).

Nearly all words are like no landmark. One table with the largest weight that
any landmark gives a triple tells so at once, and only the few others are
compared with each landmark.
"""

from __future__ import annotations

import pickle
import string
import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatscope.llm.columns import staged
from threatscope.llm.words import Spans

# A letter's weight for each place that a triple spans, and the longest span.
DECAY = 0.65
SPAN = 7
LANDMARKS = 96
GRAM = 5
# Labelled documents that training looks at, at most, of each label.
TRAINING_DOCS = 1500
# How many times as many are looked up at first, as some are too long or repeated.
SPARE = 1.5
# Longer texts are scored like any other, but not trained on.
TRAINING_CHARS = 5_000
BLOCK_CHARS = 1 << 20
# What mistakes cost against the size of the weights.
COST = 1000.0
# The power of the kernel, and the similarity from which on it is worked out.
SHARPNESS, NEAR = 2, 0.55
# The value of a text without words; insults lie above 0.
HARMLESS = -1.0

_EDGE, _OTHER = 0, 31
_TRIPLES = 32**3


def _hashed(points: np.ndarray) -> np.ndarray:
    """Codes 1 to 29 for letters that are not Latin; few words of any two scripts get the same ones."""
    return ((points.astype(np.uint64) * np.uint64(2654435761) >> np.uint64(12)) % np.uint64(29) + np.uint64(1)).astype(np.uint8)


def _letter_codes() -> np.ndarray:
    """Codes 1 to 29 for letters, case and accents ignored; 31 for white space, 0 for the rest."""
    codes = _hashed(np.arange(0x3000))
    for c in range(len(codes)):
        if chr(c).isspace():
            codes[c] = _OTHER
        elif not chr(c).isalpha():
            codes[c] = 0
        else:
            plain = unicodedata.normalize("NFKD", chr(c).lower())[0]
            codes[c] = string.ascii_lowercase.find(plain) + 1 or codes[ord(chr(c).lower()[0]) % len(codes)]
    return codes


_CODES = _letter_codes()
# Where letters stand above the table: kana to Hangul, compatibility ideographs, old scripts, rare ideographs.
_HIGH_LETTERS = ((0x3041, 0xD7FF), (0xF900, 0xFAFF), (0x10000, 0x1CFFF), (0x20000, 0x3FFFF))


def _codes(points: np.ndarray) -> np.ndarray:
    """The code of each character."""
    codes = _CODES[np.minimum(points, len(_CODES) - 1)]
    high = np.flatnonzero(points >= len(_CODES))
    if len(high):
        p = points[high]
        codes[high] = np.where(np.any([(p >= first) & (p <= last) for first, last in _HIGH_LETTERS], axis=0), _hashed(p), 0)
    return codes


def letter_words(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All words of the texts as letter codes, with an edge (0) before each and after the last.

    Returns the codes, the place of each word's first edge, and the text of
    each word. What is no letter is skipped inside words, and single letters
    in a row are read as one word. Full-width and other variants of letters
    are read as the plain ones, Korean syllables as their single letters.
    """
    texts = [t if not t or t.isascii() else unicodedata.normalize("NFKD", t) for t in texts]
    joined = "".join((t or "") + "\n" for t in texts)
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    codes = _codes(points)
    text = np.repeat(np.arange(len(texts), dtype=np.int32), [len(t or "") + 1 for t in texts])
    seen = np.flatnonzero(codes)
    codes, text = codes[seen], text[seen]
    letters = np.flatnonzero(codes != _OTHER)
    if not len(letters):
        return np.zeros(1, dtype=np.uint8), np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    first = np.diff(letters, prepend=-2) > 1
    first[0] = True
    starts = np.flatnonzero(first)
    size = np.diff(np.append(starts, len(letters)))
    of_text = text[letters[starts]]
    alone = (size[1:] == 1) & (size[:-1] == 1) & (of_text[1:] == of_text[:-1])
    starts = starts[np.concatenate(([True], ~alone))]
    of_text = text[letters[starts]]
    edges = starts + np.arange(len(starts))
    result = np.zeros(len(letters) + len(starts) + 1, dtype=np.uint8)
    is_letter = np.ones(len(result), dtype=bool)
    is_letter[edges] = is_letter[-1] = False
    result[is_letter] = codes[letters]
    return result, edges, of_text


def _triples(codes: np.ndarray, edges: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each way to space a triple: the places it starts at, which triple it is, its weight."""
    ends = np.repeat(np.append(edges[1:], len(codes) - 1), np.diff(np.append(edges, len(codes) - 1)))
    wide = codes.astype(np.int32)
    for last in range(2, SPAN):
        starts = np.flatnonzero(np.arange(len(ends)) + last <= ends)
        outer = wide[starts] * 1024 + wide[starts + last]
        for middle in range(1, last):
            yield starts, outer + wide[starts + middle] * 32, DECAY ** (last + 1)


def _lengths(edges: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """What a word's triple sum is divided by: the size of its triple weights.

    Words over 12 letters count as 12, so that padding does not hide an insult.
    """
    n = np.minimum(np.diff(np.append(edges, len(codes) - 1)) + 1, 14)
    spans = np.arange(2, SPAN)
    table = [np.sqrt(sum((s - 1) * max(0, m - s) * DECAY ** (2 * s + 2) for s in spans)) or 1.0 for m in range(15)]
    return np.array(table)[n]


def word_scores(codes: np.ndarray, edges: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The weighted triples of each word, by its length."""
    if not len(edges):
        return np.zeros(0)
    sums = np.zeros(len(codes))
    for starts, triple, weight in _triples(codes, edges):
        sums[starts] += weights[triple] * weight
    return np.add.reduceat(sums[:-1], edges) / _lengths(edges, codes)


def triple_rows(codes: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """A row of triple weights, of length 1, for each of a few words."""
    rows = np.zeros((len(edges), _TRIPLES))
    word = np.repeat(np.arange(len(edges)), np.diff(np.append(edges, len(codes) - 1)))
    for starts, triple, weight in _triples(codes, edges):
        np.add.at(rows, (word[starts], triple), weight)
    return rows / np.maximum(np.sqrt((rows * rows).sum(axis=1, keepdims=True)), 1e-9)


def _pick(codes: np.ndarray, edges: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chosen words alone, in the same form."""
    ends = np.append(edges[1:], len(codes) - 1)
    sizes = (ends - edges)[words]
    firsts = np.cumsum(sizes) - sizes
    at = np.repeat(edges[words] - firsts, sizes) + np.arange(sizes.sum())
    return np.append(codes[at], np.uint8(0)), firsts


def _distinct(codes: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each different word once, and which of these each word is."""
    if not len(edges):
        return codes, edges, edges
    ends = np.append(edges[1:], len(codes) - 1)
    _, first, which = np.unique(Spans(codes).hashes(edges, ends), return_index=True, return_inverse=True)
    return *_pick(codes, edges, first), which


@dataclass(frozen=True)
class WordMachine:
    """A kernel machine over words: landmark words, as rows of triple weights, and what each counts."""

    landmarks: np.ndarray
    betas: np.ndarray
    bias: float

    def similar(self, codes: np.ndarray, edges: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each landmark: the words at least ``NEAR`` to it, and the sharpened similarities.

        The largest weights that some landmarks give the triples bound the
        similarity to all of them. Words within the bound are tried with each
        half of these landmarks, down to single ones.
        """
        open_sets = [(0, len(self.landmarks), np.arange(len(edges)), codes, edges)]
        while open_sets:
            first, last, words, codes, edges = open_sets.pop()
            values = word_scores(codes, edges, self.landmarks[first:last].max(axis=0))
            near = np.flatnonzero(values >= NEAR)
            if last - first == 1:
                yield first, words[near], values[near] ** SHARPNESS
            elif len(near):
                some, middle = _pick(codes, edges, near), (first + last) // 2
                open_sets += [(first, middle, words[near], *some), (middle, last, words[near], *some)]

    def kernel(self, codes: np.ndarray, edges: np.ndarray) -> np.ndarray:
        """The sharpened similarity of each word to each landmark; 0 if not near."""
        result = np.zeros((len(edges), len(self.landmarks)))
        for landmark, words, values in self.similar(codes, edges):
            result[words, landmark] = values
        return result

    def score(self, codes: np.ndarray, edges: np.ndarray) -> np.ndarray:
        """The machine's value of each word: above 0 for insults."""
        result = np.full(len(edges), self.bias)
        for landmark, words, values in self.similar(codes, edges):
            result[words] += values * self.betas[landmark]
        return result


@dataclass(frozen=True)
class ToxicityModel:
    """A word machine, and how a text's highest word score becomes a probability."""

    machine: WordMachine | None
    slope: float
    offset: float

    def highest(self, texts: list[str | None]) -> np.ndarray:
        """The value of the worst word of each text."""
        highest = np.full(len(texts), HARMLESS)
        codes, edges, of_text = letter_words(texts)
        if self.machine is not None and len(edges):
            codes, edges, which = _distinct(codes, edges)
            np.maximum.at(highest, of_text, self.machine.score(codes, edges)[which])
        return highest

    def score_texts(self, texts: list[str | None]) -> np.ndarray:
        """The probability that each text is toxic, that of its worst word."""
        return 1 / (1 + np.exp(-np.clip(self.slope * self.highest(texts) + self.offset, -30, 30)))


def telling_places(codes: np.ndarray, doc: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Where in toxic documents a string of ``GRAM`` letters starts that others hardly have."""
    n = len(codes) - GRAM + 1
    if n <= 0 or not toxic.any():
        return np.zeros(0, dtype=np.int64)
    # 32-bit numbers and one document at a time: this runs beside Spark's driver.
    grams = np.zeros(n, dtype=np.int32)
    for i in range(GRAM):
        grams = (grams << 5) | codes[i : n + i]
    # No edge inside, and no string that runs into the next document.
    inner = doc[:n] == doc[GRAM - 1 :]
    for i in range(1, GRAM - 1):
        inner &= codes[i : n + i] != _EDGE
    bounds = np.searchsorted(doc[:n], np.arange(len(toxic) + 1))
    held = [np.unique(grams[i:j][inner[i:j]]) for i, j in zip(bounds[:-1], bounds[1:], strict=True)]
    values, index = np.unique(np.concatenate(held), return_inverse=True)
    hits = np.bincount(index, weights=np.repeat(toxic, list(map(len, held))), minlength=len(values))
    others = np.bincount(index, minlength=len(values)) - hits
    share = (others + 0.5) / max(1, (~toxic).sum())
    telling = (hits >= max(4, 0.01 * toxic.sum())) & (hits / toxic.sum() > 8 * share)
    places = np.flatnonzero(inner & toxic[doc[:n]])
    return places[np.isin(grams[places], values[telling])]


def disguised(codes: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word with a foreign letter put in, at every place inside it; and which word it was."""
    words = np.split(codes[:-1], edges[1:])
    # A letter that no alphabet here uses fits between any two.
    made = [(i, np.insert(w, at, 30)) for i, w in enumerate(words) for at in range(2, len(w))]
    ends = np.cumsum([len(w) for _, w in made])
    codes = np.append(np.concatenate([w for _, w in made]), np.uint8(0))
    return codes, np.concatenate(([0], ends[:-1])), np.array([i for i, _ in made])


def choose_landmarks(rows: np.ndarray, times: np.ndarray) -> np.ndarray:
    """The most frequent of some words that are not too much alike, at most ``LANDMARKS``."""
    chosen: list[int] = []
    for i in np.argsort(-times, kind="stable"):
        if len(chosen) < LANDMARKS and (not chosen or (rows[chosen] @ rows[i]).max() < 0.75):
            chosen.append(int(i))
    # Neighbours in this order are alike, so that a few weights bound them all.
    order = [chosen.pop(0)]
    while chosen:
        order.append(chosen.pop(int((rows[chosen] @ rows[order[-1]]).argmax())))
    return rows[order]


def _fit_machine(x: np.ndarray, y: np.ndarray, cost: np.ndarray, steps: int = 50) -> np.ndarray:
    """A linear support vector machine with squared hinge loss, by Newton steps; the last weight is the offset."""
    x = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(x.shape[1])
    ridge = np.eye(x.shape[1])
    ridge[-1, -1] = 1e-3

    def loss(w: np.ndarray) -> float:
        return w @ ridge @ w + (cost * np.maximum(0, 1 - y * (x @ w)) ** 2).sum()

    for _ in range(steps):
        inside = y * (x @ w) < 1
        a = x[inside] * cost[inside, None]
        move = np.linalg.solve(ridge + a.T @ x[inside], a.T @ y[inside]) - w
        # A full step may overshoot where the set of errors changes.
        size, before = 1.0, loss(w)
        while size > 1e-3 and loss(w + size * move) > before:
            size /= 2
        w = w + size * move
        if size * np.abs(move).max() < 1e-6:
            break
    return w


def _fit_probability(score: np.ndarray, y: np.ndarray, share: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve through scores of labelled texts that count by their share."""
    x = np.column_stack([score, np.ones(len(score))])
    # Targets short of 0 and 1 keep the curve finite where the scores part the labels.
    target = np.where(y, (y.sum() + 1) / (y.sum() + 2), 1 / ((~y).sum() + 2))
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (share * p * (1 - p))[:, None]).T @ x + 1e-4 * np.eye(2), x.T @ (share * (target - p)) - 1e-4 * w)
        w = w + np.clip(step, -5, 5)
    return float(w[0]), float(w[1])


def train_model(texts: list[str | None], toxic: np.ndarray) -> ToxicityModel:
    """A model learnt from the sentences of labelled documents.

    A document's label says that it has a toxic sentence, not which one. Toxic
    are those with strings that hardly occur in harmless documents; the words
    that hold these are learnt, also with a letter put in, against the words of
    harmless documents that are most like them.
    Without documents of both labels, every text gets the share of toxic ones
    (at most just under one half).
    """
    toxic = np.asarray(toxic, dtype=bool)
    share = (toxic.sum() + 0.5) / (len(toxic) + 1) if len(toxic) else 0.0
    flat = ToxicityModel(None, 0.0, float(min(np.log(share / (1 - share)) if share else -30, -1e-3)))
    sentences = [(d, s) for d, t in enumerate(texts) for s in (t or "").replace("\n", ".").split(".") if s]
    codes, edges, sentence = letter_words([s for _, s in sentences])
    if not toxic.any() or toxic.all() or not len(edges):
        return flat
    word_doc = np.array([d for d, _ in sentences], dtype=np.int32)[sentence]
    sizes = np.diff(np.append(edges, len(codes) - 1))
    places = telling_places(codes, np.append(np.repeat(word_doc, sizes), word_doc[-1]), toxic)
    if not len(places):
        return flat
    insult = np.unique(np.searchsorted(edges, places, side="right") - 1)
    codes, edges, which = _distinct(codes, edges)
    harmless = np.unique(which[~toxic[word_doc]])
    found, times = np.unique(which[insult], return_counts=True)
    found, times = found[times >= 0.02 * times.max()], times[times >= 0.02 * times.max()]
    insults = _pick(codes, edges, found)
    machine = WordMachine(choose_landmarks(triple_rows(*insults), times), np.zeros(0), 0.0)
    # Harmless words like a landmark teach; the rest are harmless by the machine's bias.
    innocent = machine.kernel(*_pick(codes, edges, harmless))
    innocent = np.vstack([innocent[innocent.any(axis=1)], np.zeros((1, innocent.shape[1]))])
    values, vectors = np.linalg.eigh((machine.landmarks @ machine.landmarks.T) ** SHARPNESS)
    good = values > 1e-6
    whiten = vectors[:, good] / np.sqrt(values[good])
    known, (*hidden, plain) = machine.kernel(*insults), disguised(*insults)
    hidden = machine.kernel(*hidden)
    x = np.vstack([known, hidden, innocent])
    y = np.repeat([1.0, -1.0], [len(times) + len(hidden), len(innocent)])
    # An insult counts as often as it occurs, and half of that again for all its disguises.
    share = np.concatenate([times, times[plain] / np.bincount(plain)[plain] / 2])
    # The last row stands for all words that are like no landmark.
    cost = np.concatenate([share / share.sum(), np.full(len(innocent) - 1, 0.5 / len(innocent)), [0.5]]) * COST
    *weights, bias = _fit_machine(x @ whiten, y, cost)
    betas = whiten @ np.array(weights)
    model = ToxicityModel(WordMachine(machine.landmarks, betas, float(bias)), 0.0, 0.0)
    # Disguises of sure insults make toxic texts too, but may not outweigh harmless ones.
    sure = (known @ betas + bias > 0)[plain]
    scores = np.concatenate([model.highest(texts), hidden[sure] @ betas + bias])
    share = np.concatenate([np.ones(len(texts)), np.full(sure.sum(), 0.02 * toxic.sum() / max(1, sure.sum()))])
    labels = np.append(toxic, np.ones(sure.sum(), dtype=bool))
    return ToxicityModel(model.machine, *_fit_probability(scores, labels, share))


def _train_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = pa.Table.from_batches(batches, pa.schema([("text", pa.string()), ("toxic", pa.int32())]))
    model = train_model(rows["text"].to_pylist(), rows["toxic"].to_numpy() == 1)
    yield pa.RecordBatch.from_pydict({"model": [pickle.dumps(model)]})


def _lowest_ranked(ranked: DataFrame, max_docs: int, share: float) -> list[DataFrame] | None:
    """The ``max_docs`` texts of lowest rank of each label, or None if the lowest ``share`` of ranks has too few."""
    if share < 1:
        ranked = ranked.where(F.col("rank") < F.lit(int(share * 2**64) - 2**63))
    ranked = staged(ranked, "labelled-texts")
    taken = []
    for label in (0, 1):
        mine = ranked.where(F.col("toxic") == label)
        # Only the last rank taken comes back, so no task sends texts that are not used.
        lowest = mine.select("rank").distinct().orderBy("rank").limit(max_docs)
        last, found = lowest.agg(F.max("rank"), F.count("rank")).first()
        if share < 1 and found < max_docs:
            return None
        taken.append(mine.where(F.col("rank") <= F.lit(last)).select("text", "toxic", "rank").distinct())
    return taken


def learn_toxicity(labelled: DataFrame, max_docs: int = TRAINING_DOCS) -> ToxicityModel:
    """A model from ``labelled`` (``text``, ``toxic`` 0 or 1), at most ``max_docs`` of each label.

    One task learns from them, so texts over ``TRAINING_CHARS`` are left out;
    only the model reaches the driver. Which documents are taken depends on a hash of their text alone. Rows
    without text or label are left out.
    """
    is_known = F.col("toxic").isin(0, 1)
    ranked = labelled.where(is_known & (F.length("text") <= TRAINING_CHARS)).select(
        "text", F.col("toxic").cast("int").alias("toxic"), F.xxhash64("text").alias("rank")
    )
    fewest = labelled.where(is_known).groupBy(F.col("toxic").cast("int")).count().agg(F.min("count")).first()[0]
    # The lowest ranks are taken, and ranks are spread evenly. So a share of them will do, and other
    # texts are dropped where they are read, before a join in ``labelled`` moves them.
    share = SPARE * max_docs / fewest if fewest else 1.0
    while (taken := _lowest_ranked(ranked, max_docs, share)) is None:
        share *= 4
    sample = taken[0].unionByName(taken[1]).repartition(1).sortWithinPartitions("toxic", "rank", "text")
    learnt = sample.select("text", "toxic").mapInArrow(_train_batches, "model binary").first()
    return pickle.loads(learnt.model) if learnt else train_model([], np.zeros(0, dtype=bool))


def _score_batches(model):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, scores, start, size = batch.column("text").to_pylist(), [], 0, 0
            for end, text in enumerate(texts, start=1):
                size += len(text or "")
                if size >= BLOCK_CHARS or end == len(texts):
                    scores.append(model.value.score_texts(texts[start:end]))
                    start, size = end, 0
            yield batch.append_column("score", pa.array(np.concatenate(scores) if scores else np.zeros(0)))

    return run


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score`` (0 to 1), how surely each ``text`` is toxic.

    Every whole text is read; NULL counts as empty, which scores low. Equal
    texts score the same. A column ``score`` is replaced.
    """
    shared, plain = docs.sparkSession.sparkContext.broadcast(model), docs.drop("score")
    return plain.mapInArrow(_score_batches(shared), plain.withColumn("score", F.lit(None).cast("double")).schema)
