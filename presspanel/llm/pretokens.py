"""Tokenizing through a cache of pre-tokens.

Byte-level BPE never merges across a space that a visible character follows:
such a space always begins a new pre-token. A text is therefore cut before
these spaces, each piece is tokenized once per worker, and the results of the
pieces, one after the other, are the result for the text. Special strings of
the tokenizer hold no space, so each lies inside one piece.

The tokenizer file is one of the tokenizers library. Its vocabulary is handed to
tiktoken, which gives the same ids several times faster.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path
from typing import Any

import tiktoken
from pyspark import Broadcast

_BORDER = re.compile(r"(?= \S)")
#: A full cache is emptied; longer pieces are tokenized each time.
CACHE_ENTRIES, LONGEST_CACHED = 300_000, 64
#: How byte-level BPE splits text into pre-tokens.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _bytes_of_characters() -> dict[str, int]:
    """Byte that each character of a byte-level vocabulary stands for: itself if printable, else one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(0x100 + k): byte for k, byte in enumerate(others)}


def read_tokenizer(path: str | None = None) -> tuple[dict[bytes, int], dict[str, int]]:
    """Tokens and special tokens with their ids, from a byte-level BPE file; by default byte_bpe_50k in TOKENIZER_DIR."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    file, byte = json.loads(Path(path).read_text("utf-8")), _bytes_of_characters()
    if file["model"]["type"] != "BPE" or file["pre_tokenizer"]["type"] != "ByteLevel" or file["normalizer"]:
        raise ValueError(f"not a plain byte-level BPE tokenizer: {path}")
    special = {token["content"]: token["id"] for token in file["added_tokens"]}
    return {bytes(byte[c] for c in token): k for token, k in file["model"]["vocab"].items()
            if token not in special}, special


def pieces_of(text: str | None) -> list[str]:
    """The pieces that are tokenized on their own; they join to the text."""
    return _BORDER.split(text) if text else []


class PretokenCache(dict):
    """What ``value`` makes of the token ids of a piece, by piece; filled as pieces are looked up."""

    def __init__(self, tokenizer: tuple[dict[bytes, int], dict[str, int]], value: Callable[[list[int]], Any]):
        super().__init__()
        ranks, self._special = tokenizer
        self._encoding = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks,
                                           special_tokens=self._special)
        self._value = value

    def __missing__(self, piece: str) -> Any:
        if any(token in piece for token in self._special):
            ids = self._encoding.encode(piece, allowed_special="all")
        else:
            ids = self._encoding.encode_ordinary(piece)
        value = self._value(ids)
        if len(piece) <= LONGEST_CACHED:
            if len(self) >= CACHE_ENTRIES:
                self.clear()
            self[piece] = value
        return value


@lru_cache(maxsize=1)
def worker_cache(tokenizer: Broadcast, value: Callable[[list[int]], Any]) -> PretokenCache:
    """The cache of this worker process, kept from task to task."""
    return PretokenCache(tokenizer.value, value)
