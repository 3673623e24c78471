"""Byte-level tokenizer files, encoded by the quicker of two libraries."""

from __future__ import annotations

import json
import os
import re

import numpy as np

# How byte-level tokenizers of this kind split a text before they join bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# The quicker library fails on very long runs of white space.
_LONG_SPACE = re.compile(r"\s{1000}").search


def byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteLevelTokenizer:
    """Gives the ids that the tokenizers library gives for a file of its own format.

    ``special_as_text`` reads the names of special tokens inside texts as plain text.
    """

    def __init__(self, path: str, special_as_text: bool = False) -> None:
        # A task has one core only.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import tiktoken
        from tokenizers import Tokenizer

        self._exact = Tokenizer.from_file(path)
        self._exact.encode_special_tokens = special_as_text
        special = {i: t.content for i, t in self._exact.get_added_tokens_decoder().items()}
        self._special = [] if special_as_text else list(special.values())
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        letters = byte_letters()
        ranks = {bytes(map(letters.__getitem__, t)): i for t, i in model["vocab"].items() if i not in special}
        joined = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
        if joined != sorted(joined):
            raise ValueError(f"the ids of {path} do not follow the order of its merges")
        self._quick = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.token_bytes = [b""] * (1 + max([*ranks.values(), *special]))
        for token, i in ranks.items():
            self.token_bytes[i] = token

    def encode(self, text: str) -> np.ndarray:
        """The ids of ``text`` as 32-bit numbers, without special tokens around them."""
        if _LONG_SPACE(text) or any(name in text for name in self._special):
            return np.array(self._exact.encode(text, add_special_tokens=False).ids, dtype=np.uint32)
        return self._quick.encode_to_numpy(text, disallowed_special=())
