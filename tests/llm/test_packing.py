import random
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from threatscope.llm.byte_level import ByteLevelTokenizer
from threatscope.llm.packing import differencing, pack_documents
from threatscope.llm.vocabulary import tokenizer_file

# Texts are made up for the test; the special token's name stands in one of them.
TEXTS = [
    None, "", "one", "two  spaces \n and lines\n\n", "  x", "end <|endoftext|>  here", "größer 你好 世界", "\xa0 \x85 odd", "tab\tand   ",
    "a b▁c d", "w" * 5000, " " * 3000 + "x",
]


def made_up_words(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randrange(1, 7))) for _ in range(n))


def test_both_tokenizer_libraries_give_the_same_ids():
    rng = random.Random(1)
    texts = [t or "" for t in TEXTS] + ["".join(rng.choices("ab '1.\n\t 你　", k=60)) for _ in range(500)]
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    quick = ByteLevelTokenizer(tokenizer_file("byte_bpe_50k.json"))
    for text in texts:
        assert quick.encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_differencing_gives_nearly_equal_windows():
    rng = random.Random(2)
    sizes = [rng.randrange(1, 1000) for _ in range(500)]
    sums = np.bincount(differencing(sizes, 40), weights=sizes, minlength=40)
    assert sums.max() - sums.min() < 20
    assert differencing([5], 1).tolist() == [0]
    # Equal parts of two equal pairs meet.
    assert sorted(Counter(differencing([8, 7, 6, 5, 4], 2).tolist()).values()) == [2, 3]


def test_packed_documents_hold_every_id_once(spark):
    rng = random.Random(3)
    docs = [(i, t) for i, t in enumerate(TEXTS)] + [(0, "again"), (None, "no id")]
    docs += [(100 + i, made_up_words(rng, rng.randrange(1, 900))) for i in range(150)]
    frame = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, start string").repartition(3)
    encode = ByteLevelTokenizer(tokenizer_file("byte_bpe_50k.json")).encode
    expected = Counter((i, encode(t or "").astype("<u4").tobytes() + bytes(4)) for i, t in docs)
    windows, texts = defaultdict(list), defaultdict(list)
    rows = pack_documents(frame, tokenizer_file("byte_bpe_50k.json"), capacity=256).collect()
    for r in rows:
        assert len(r.ids) == 4 * r.length > 0
        windows[r.sequence_id].append((r.offset, r.length))
        texts[r.doc_id, r.doc_tokens].append((r.start, r.ids))
    assert Counter((i, b"".join(ids for _, ids in sorted(parts))) for (i, _), parts in texts.items()) == expected
    lengths = []
    for parts in windows.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        lengths.append(at)
    # Only lengths that need no padding, and few short ones.
    assert all(n <= 256 and n & (n - 1) == 0 for n in lengths)
    assert sum(n < 256 for n in lengths) <= 3 * 8
    # Most documents that fit a window stay whole.
    short = Counter(r.doc_id for r in rows if r.doc_tokens <= 256)
    assert sum(n == 1 for n in short.values()) > 0.5 * len(short)
    assert pack_documents(frame.limit(0), tokenizer_file("byte_bpe_50k.json")).count() == 0
