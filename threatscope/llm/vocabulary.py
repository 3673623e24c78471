"""A unigram vocabulary made from the pieces of a public tokenizer file."""

from __future__ import annotations

import math
import os
from dataclasses import dataclass

SPACE = "▁"
# Scores are whole numbers of 1/64, so that sums are exact and ties are real ties.
UNIT = 64


@dataclass(frozen=True)
class Vocabulary:
    """Pieces with ids and scores (in units of 1/64), and ids for single bytes."""

    pieces: dict[str, tuple[int, int]]
    byte_ids: tuple[int, ...]
    unknown_score: int

    def texts(self) -> dict[int, bytes]:
        """What each id stands for, as UTF-8 with the space mark for spaces."""
        found = {i: piece.encode() for piece, (i, _) in self.pieces.items()}
        return found | {i: bytes([b]) for b, i in enumerate(self.byte_ids)}


def tokenizer_file(name: str = "piece_bpe_32k.model") -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_vocabulary(model_file: str) -> Vocabulary:
    """The normal and byte pieces of a SentencePiece model file.

    The file ranks its pieces by frequency but has no probabilities, which a
    unigram model needs. Each piece gets the one that Zipf's law gives its
    rank. A character without a piece costs ten more than the rarest piece and
    is written as its bytes.
    """
    from sentencepiece import sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    with open(model_file, "rb") as f:
        model.ParseFromString(f.read())
    kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
    normal = [(p.piece, i) for i, p in enumerate(model.pieces) if p.type == kinds.NORMAL]
    total = math.log(sum(1 / rank for rank in range(1, len(normal) + 1)))
    pieces = {
        piece: (i, -round(UNIT * (math.log(rank) + total))) for rank, (piece, i) in enumerate(normal, start=1)
    }
    byte_ids = tuple(i for i, p in enumerate(model.pieces) if p.type == kinds.BYTE)
    return Vocabulary(pieces, byte_ids, min(score for _, score in pieces.values()) - 10 * UNIT)
