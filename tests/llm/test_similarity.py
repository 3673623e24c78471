import random
from collections import Counter

import numpy as np
import pyarrow as pa

from corpus_pipeline import drop_copies
from threatscope.llm.components import components
from threatscope.llm.near_duplicates import (
    _similar,
    drop_near_duplicates,
    near_duplicate_groups,
    word_hashes,
    word_parities,
)
from threatscope.llm.nearest import nearest
from threatscope.llm.spot_signatures import fingerprint, likeness, signatures
from threatscope.llm.toxicity import train_model


def made_text(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=4)) for _ in range(n))


def edited(rng, text, edits):
    words = text.split()
    for _ in range(edits):
        at = rng.randrange(len(words))
        words[at : at + rng.randrange(2)] = [made_text(rng, 1)]
    return " ".join(words)


def test_alignment_equals_longest_common_subsequence():
    rng = random.Random(1)
    pairs = []
    for _ in range(60):
        text = made_text(rng, rng.randrange(1, 80))
        pairs.append((text, edited(rng, text, rng.randrange(12))))
    found = _similar([tuple(word_hashes(pa.array(p))) for p in pairs], 0.8)
    for (a, b), similar in zip(pairs, found, strict=True):
        x, y = a.split(), b.split()
        table = np.zeros((len(x) + 1, len(y) + 1), dtype=int)
        for i, w in enumerate(x):
            for j, v in enumerate(y):
                table[i + 1, j + 1] = table[i, j] + 1 if w == v else max(table[i, j + 1], table[i + 1, j])
        same = table[-1, -1]
        assert similar == (same / (len(x) + len(y) - same) >= 0.8 - 1e-9)


def test_near_duplicates(spark):
    rng = random.Random(2)
    shared = made_text(rng, 60)
    docs, expected = [], {}
    for group in range(40):
        text = made_text(rng, rng.randrange(60, 400))
        for copy in range(group % 4 + 1):
            expected[len(docs)] = len(docs) - copy
            docs.append((len(docs), text if copy == 1 else edited(rng, text, copy), "x"))
    for _ in range(30):
        # A passage that many documents share does not make them copies.
        expected[len(docs)] = len(docs)
        docs.append((len(docs), shared + " " + made_text(rng, 40), "x"))
    first = len(docs)
    docs += [(first + i, "", "x") for i in range(3)] + [(first + 3, None, "x"), (first + 4, None, "x"), (None, "", "x")]
    expected |= {first: first, first + 1: first, first + 2: first, first + 3: first + 3, first + 4: first + 4, None: None}
    frame = spark.createDataFrame(docs, "doc_id long, text string, node string")
    assert {r.doc_id: r.group_id for r in near_duplicate_groups(frame).collect()} == expected
    kept = drop_near_duplicates(frame)
    assert kept.columns == frame.columns
    assert {r.doc_id for r in kept.collect()} == {d for d, g in expected.items() if d == g}
    assert near_duplicate_groups(frame.limit(0)).count() == 0


def test_near_duplicates_made_of_shared_passages(spark, monkeypatch):
    # So small that buckets fall into many blocks.
    monkeypatch.setattr("threatscope.llm.near_duplicates.BLOCK", 2)
    rng = random.Random(5)
    passages = [made_text(rng, 25) for _ in range(16)]
    texts = [" ".join(rng.sample(passages, 6)) for _ in range(250)]
    docs = [(i, t) for i, t in enumerate(texts)] + [(1000 + i, edited(rng, t, 1)) for i, t in enumerate(texts)]
    groups = {r.doc_id: r.group_id for r in near_duplicate_groups(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert [i for i in range(len(texts)) if groups[i] != groups[1000 + i]] == []
    assert len(set(groups.values())) > 200


def test_near_duplicates_in_a_large_bucket_are_all_found(spark):
    rng = random.Random(7)
    # Most of each text is a passage that all share, so that nearly all sketches agree, but only pairs are alike.
    shared = made_text(rng, 70)
    docs = []
    for i in range(60):
        own = made_text(rng, 30)
        docs += [(i, f"{shared} {own}"), (1000 + i, f"{shared} {edited(rng, own, 9)}")]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    hashes = word_hashes(pa.array([t for _, t in docs]))
    pairs = [(i, j) for i in range(len(docs)) for j in range(i)]
    alike = _similar([(hashes[i], hashes[j]) for i, j in pairs], 0.8)
    links = [(docs[i][0], docs[j][0]) for (i, j), similar in zip(pairs, alike, strict=True) if similar]
    roots = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    groups = {r.doc_id: r.group_id for r in near_duplicate_groups(frame).collect()}
    assert groups == {d: roots.get(d, d) for d, _ in docs}
    assert len(links) >= 50
    assert {r.doc_id for r in drop_copies(spark, frame, "").collect()} == {d for d, _ in docs if roots.get(d, d) == d}


def test_short_near_duplicates_without_a_common_sequence(spark):
    rng = random.Random(8)
    docs = []
    for i in range(300):
        # One word in the middle differs, so that the texts have no five words in a row in common.
        words = made_text(rng, 9).split()
        docs += [(i, " ".join(words)), (1000 + i, " ".join(words[:4] + [made_text(rng, 1)] + words[5:]))]
        # Every fifth word is left out.
        words = made_text(rng, 15 + i % 80).split()
        docs += [(2000 + i, " ".join(words)), (3000 + i, " ".join(w for k, w in enumerate(words) if k % 5 != 2 or k > len(words) - 5))]
    groups = {r.doc_id: r.group_id for r in near_duplicate_groups(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert groups == {d: d % 1000 + d // 2000 * 2000 for d, _ in docs}


def test_word_parities_bound_the_words_that_differ():
    rng = random.Random(6)
    texts = [made_text(rng, 200), "", None, "one"]
    texts += [edited(rng, texts[0], n) for n in range(1, 20)]
    texts += [texts[0] + " again" * 40]
    bits = word_parities(pa.array(texts))
    assert not bits[1].any() and not bits[2].any() and np.bitwise_count(bits[3]).sum() == 1
    for text, row in zip(texts[4:], bits[4:], strict=True):
        one, two = Counter(texts[0].split()), Counter(text.split())
        differing = (one - two).total() + (two - one).total()
        assert 0 < np.bitwise_count(row ^ bits[0]).sum() <= differing
    # Repeats count, too.
    assert np.bitwise_count(bits[-1] ^ bits[0]).sum() > 30


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(10, 60)] + [(5, 3), (3, 5), (7, 7), (3, 99)]
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 10 for i in range(10, 61)} | {3: 3, 5: 3, 99: 3}


def test_components_equal_those_of_a_search(spark):
    rng = random.Random(8)
    links = [(1, 3), (2, 3)] + [(rng.randrange(10, 400), rng.randrange(10, 400)) for _ in range(250)]
    root = {i: i for link in links for i in link}
    for _ in root:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    rows = components(spark.createDataFrame(links, "a long, b long")).collect()
    linked = {i for a, b in links if a != b for i in (a, b)}
    assert sorted((r.node, r.root) for r in rows) == sorted((i, root[i]) for i in linked)


def test_nearest_vectors(spark):
    rng = np.random.default_rng(3)
    data = rng.standard_normal((3000, 24)) + 2 * rng.standard_normal((20, 24))[np.arange(3000) % 20]
    data[100:110] = data[100]
    odd = [(5000, None), (5001, []), (5002, [0.0] * 24), (5003, [float("nan")] + [1.0] * 23), (5004, [None] + [1.0] * 23), (None, [1.0] * 24), (5005, [1.0, 2.0])]
    rows = [(i, v.tolist()) for i, v in enumerate(data)] + odd
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest(frame, frame.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect()
    unit = data / np.linalg.norm(data, axis=1)[:, None]
    hits = 0
    for q in range(0, 3000, 50):
        cosines = unit @ unit[q]
        cosines[q] = -2
        mine = [r for r in found if r.query_id == q]
        assert [r.rank for r in mine] == [1, 2, 3, 4, 5]
        assert all(abs(r.score - cosines[r.vec_id]) < 1e-12 for r in mine)
        hits += len({r.vec_id for r in mine} & set(np.argsort(-cosines, kind="stable")[:5].tolist()))
    assert hits >= 0.9 * 5 * 60
    assert [r.vec_id for r in found if r.query_id == 100] == [101, 102, 103, 104, 105]
    assert {r.query_id for r in found} == set(range(0, 3000, 50))
    few = frame.where("vec_id < 3")
    assert nearest(few, few).count() == 6
    assert nearest(few, few.limit(0)).count() == 0


def test_spot_signatures(spark):
    texts = [None, "", "No anchors here", "The cat sat on a mat and the dog was asleep", "the cat sat on a mat, and the dog was awake"]
    frame = signatures(spark.createDataFrame(list(enumerate(texts)), "id long, text string"), "text", "set")
    rows = frame.select("id", "set", fingerprint(frame.set).alias("print")).orderBy("id").collect()
    assert rows[0].print == rows[1].print != rows[2].print
    # The, and, the, was: one signature each; only those that reach the last word differ.
    assert len(rows[3].set) == 4
    pair = spark.createDataFrame([(rows[3].set, rows[4].set, list(range(1000)))], "a array<int>, b array<int>, c array<int>")
    a, b = set(rows[3].set), set(rows[4].set)
    near, same, far = pair.select(likeness(pair.a, pair.b), likeness(pair.a, pair.a), likeness(pair.a, pair.c)).first()
    assert (near, same, far) == (len(a & b) / len(a | b), 1.0, 0.0)


def test_toxicity_model_finds_plain_and_disguised_insults():
    # Insults and texts are made up for the test.
    rng = random.Random(4)
    insults = ["blorghead", "snivelwart"]

    def text(toxic):
        words = made_text(rng, 60).split()
        if toxic:
            words[rng.randrange(60)] = rng.choice(insults)
        return " ".join(words)

    labels = [i % 4 == 0 for i in range(800)]
    model = train_model([text(t) for t in labels], np.array(labels))
    held_out = [i % 2 == 0 for i in range(200)]
    scores = model.score_texts([text(t) for t in held_out])
    assert np.mean((scores >= 0.5) == held_out) > 0.98
    disguised = ["you b.l.o.r.g.h.e.a.d", "b l o r g h e a d", "snivelxwart", "BLORGHEAD!", "sni-vel-wart"]
    assert (model.score_texts(disguised) >= 0.5).all()
    assert (model.score_texts([None, "", "1234 !!", "a harmless text"]) < 0.5).all()
    assert (train_model([], np.array([])).score_texts(["any"]) < 0.5).all()
    assert (train_model(["one", None], np.array([True, True])).score_texts(["any"]) < 0.5).all()


def test_toxicity_model_reads_every_script():
    # Insults and texts are made up for the test; the last one is Latin, met in full width later.
    rng = random.Random(7)
    insults = ["блоргхедин", "바보쟁이멍", "γκρουμπλος", "snivelwart"]

    def text(letters, insult=None):
        words = ["".join(rng.choices(letters, k=rng.randrange(2, 7))) for _ in range(40)]
        return " ".join([*words, insult] if insult else words)

    scripts = ["абвгдежзиклмнопрст", "가나다라마바사아자차카타파하", "αβγδεζηθικλμνοπρστ", "abcdefghiklmnoprst"]
    labels = [i % 3 == 0 for i in range(900)]
    texts = [text(scripts[i % 4], insults[i % 4] if toxic else None) for i, toxic in enumerate(labels)]
    model = train_model(texts, np.array(labels))
    wide = "".join(chr(ord(c) + 0xFEE0) for c in insults[-1])
    assert (model.score_texts([*insults, wide, text(scripts[1], insults[1])]) >= 0.5).all()
    assert (model.score_texts([text(s) for s in scripts for _ in range(20)] + ["你好世界", "🎉"]) < 0.5).mean() > 0.97
