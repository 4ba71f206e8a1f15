"""Public tokenizers behind one small interface: ids of a text, and the bytes that the ids stand for."""

from __future__ import annotations

import base64
import json
import os
import re

import numpy as np

#: How the byte-level vocabulary splits a text before merging, as published with it.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The fast encoder fails on runs of white space of about a million characters; texts with runs of this length take the other one.
_LONG_BLANK = 100_000
_LONG_BLANKS = re.compile(rf"\s{{{_LONG_BLANK}}}")


class ByteLevelTokenizer:
    """The byte-level 50k vocabulary in ``folder``."""

    def __init__(self, folder: str) -> None:
        import tiktoken

        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines)}
        self._whole = os.path.join(folder, "byte_bpe_50k.json")
        with open(self._whole, encoding="utf-8") as file:
            special = {t["content"]: t["id"] for t in json.load(file)["added_tokens"]}
        self._encoding = tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.size = max([*ranks.values(), *special.values()]) + 1
        self.tokens = [b""] * self.size
        for token, rank in [*ranks.items(), *((t.encode(), i) for t, i in special.items())]:
            self.tokens[rank] = token
        self._lengths = np.array([len(t) for t in self.tokens])
        self._slow: dict[bool, object] = {}

    def _encode_slowly(self, text: str, plain: bool) -> list[int]:
        from tokenizers import Tokenizer

        if plain not in self._slow:
            self._slow[plain] = Tokenizer.from_file(self._whole)
            self._slow[plain].encode_special_tokens = plain
        return self._slow[plain].encode(text, add_special_tokens=False).ids

    def encode(self, text: str) -> list[int]:
        """Ids of ``text``; the string of a special token becomes that token."""
        if len(text) >= _LONG_BLANK and _LONG_BLANKS.search(text):
            return self._encode_slowly(text, plain=False)
        return self._encoding.encode(text, allowed_special="all")

    def encode_plain(self, text: str) -> list[int]:
        """Ids of ``text``, in which strings of special tokens are ordinary text."""
        if len(text) >= _LONG_BLANK and _LONG_BLANKS.search(text):
            return self._encode_slowly(text, plain=True)
        return self._encoding.encode_ordinary(text)

    def decode_bytes(self, ids: list[int]) -> bytes:
        return b"".join([self.tokens[i] for i in ids])

    def ends(self, ids: np.ndarray) -> np.ndarray:
        """Where each token ends, in bytes."""
        return np.cumsum(self._lengths[ids])


class PieceTokenizer:
    """The 32k piece vocabulary in ``folder``, which puts a blank before every text."""

    def __init__(self, folder: str) -> None:
        import sentencepiece

        self._model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
        self.size = self._model.get_piece_size()
        piece = lambda i: self._model.id_to_piece(i)
        self.tokens = [bytes([int(piece(i)[3:5], 16)]) if self._model.is_byte(i) else piece(i).replace("▁", " ").encode() for i in range(self.size)]
        self._lengths = np.array([len(t) for t in self.tokens])

    def encode(self, text: str) -> list[int]:
        return self._model.encode(text)

    decode_bytes = ByteLevelTokenizer.decode_bytes
    ends = ByteLevelTokenizer.ends
