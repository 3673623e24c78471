import os

import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from threatscope.llm.piece_encoding import PieceTable, decode_pieces, encode_and_decode, encode_pieces, encode_texts
from threatscope.llm.token_counts import PieceCounts, count_tokens
from threatscope.llm.vocabulary import UNIT, read_vocabulary, tokenizer_file

# Made up for the test: odd spacing, several scripts, characters without a piece, a very long word.
TEXTS = [
    None,
    "",
    " ",
    "the cat sat on the mat",
    "  two  spaces   and a tail  ",
    "Unbelievable!\nNew line\tand tab",
    "größer als émouvant, señor",
    "漢字 と かな 🙂🙂 \U0001f9ff",
    "aaaaaaaaaaaaaaaaaaaaaaaaaaaa" * 40,
    "internationalization of internationalization",
    "$$$ ### %%% 12345 6.789",
]


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary(tokenizer_file())


@pytest.fixture(scope="module")
def library(vocabulary):
    """The SentencePiece library as a unigram tokenizer with the same pieces and scores."""
    model = sentencepiece_model_pb2.ModelProto()
    with open(tokenizer_file(), "rb") as f:
        model.ParseFromString(f.read())
    model.trainer_spec.model_type = sentencepiece_model_pb2.TrainerSpec.UNIGRAM
    for piece in model.pieces:
        if piece.piece in vocabulary.pieces:
            piece.score = vocabulary.pieces[piece.piece][1] / UNIT
    return sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())


def corpus(spark, small_dir):
    rows = spark.read.parquet(os.path.join(small_dir, "documents.parquet")).select("text").collect()
    return TEXTS + [r.text for r in rows]


def test_ids_equal_the_library(spark, small_dir, vocabulary, library):
    texts = corpus(spark, small_dir)
    ids, counts = encode_texts(texts, PieceTable(vocabulary))
    at = 0
    for text, n in zip(texts, counts.tolist(), strict=True):
        assert ids[at : at + n].tolist() == library.encode(text or ""), text
        at += n


def test_counts_equal_the_library(spark, small_dir, vocabulary, library):
    texts = corpus(spark, small_dir)
    counts = PieceCounts(vocabulary).of_texts(texts)
    assert counts == [len(library.encode(text or "")) for text in texts]


def test_round_trip_keeps_other_columns(spark, vocabulary):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, piece_ids string")
    encoded = encode_pieces(docs, tokenizer_file())
    decoded = decode_pieces(encoded, tokenizer_file()).orderBy("doc_id").collect()
    assert [r.decoded for r in decoded] == [t or "" for t in TEXTS]
    assert [r.text for r in decoded] == TEXTS
    assert encode_and_decode(docs, tokenizer_file()).orderBy("doc_id").collect() == decoded
    missing = spark.createDataFrame([(1, None)], "doc_id long, piece_ids array<int>")
    assert decode_pieces(missing, tokenizer_file()).first().decoded is None


def test_counts_of_a_table(spark, library):
    docs = spark.createDataFrame(list(enumerate(TEXTS)) + [(None, "twice"), (None, "twice")], "doc_id long, text string")
    found = sorted((r.doc_id is None, r.doc_id or 0, r.n_tokens) for r in count_tokens(docs, tokenizer_file()).collect())
    expected = [(False, i, len(library.encode(t or ""))) for i, t in enumerate(TEXTS)]
    assert found == expected + [(True, 0, len(library.encode("twice")))] * 2
    assert count_tokens(docs.limit(0), tokenizer_file()).count() == 0
    assert encode_pieces(docs.limit(0), tokenizer_file()).count() == 0
