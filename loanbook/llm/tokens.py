"""Byte-level BPE token ids of whole texts, with the ids of frequent words kept in memory."""

from __future__ import annotations

import base64
import os
import re
from array import array
from functools import lru_cache

import tiktoken

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}
KEPT_WORDS = 400_000
# A space between two other white-space characters, or after one at the end, belongs to a longer run of them.
_RUN = re.compile(r"\s (?:\s|\Z)")


class _Words(dict):
    """Ids, as little-endian 32-bit integers, of a space and the word after it."""

    def __init__(self, encoding: tiktoken.Encoding):
        self.encoding = encoding

    def __missing__(self, word: str) -> bytes:
        ids = array("I", self.encoding.encode_ordinary(" " + word)).tobytes()
        if len(self) < KEPT_WORDS and len(word) < 64:
            self[word] = ids
        return ids


class Tokenizer:
    """Encodes texts with the ranks in ``byte_bpe_50k.tiktoken`` of a folder; ``<|endoftext|>`` is one token.

    The split pattern never joins a word with what stands before its space, so
    a text's ids are those of its space-separated words in a row.  Texts with
    longer runs of white space are encoded whole.
    """

    def __init__(self, folder: str):
        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL)
        self.words = _Words(self.encoding)

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian 32-bit integers."""
        if "<|endoftext|>" in text or _RUN.search(text):
            return array("I", self.encoding.encode(text, allowed_special="all")).tobytes()
        first, *rest = text.split(" ")
        return array("I", self.encoding.encode_ordinary(first)).tobytes() + b"".join(map(self.words.__getitem__, rest))


@lru_cache(maxsize=2)
def tokenizer(folder: str) -> Tokenizer:
    """The tokenizer of a folder, read once per process."""
    return Tokenizer(folder)
