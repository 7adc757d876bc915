"""Words and subword ids of texts, shared by the corpus operators.

A word is a run of characters other than the six ASCII white space characters.
``bytes.split`` and ``bytes.lower`` work on exactly these and on A-Z, so words
are taken from the UTF-8 form of a text.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How byte-level BPE splits a text before merging.
BYTE_BPE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
#: Byte-level BPE keeps more: its entries are small, and words with their marks are many.
BYTE_BPE_WORDS = 1_000_000
_TWO_SPACES = re.compile(r"\s\s")
#: Words remembered by an encoder before it starts afresh, and the longest one kept.
CACHE_WORDS, CACHE_CHARS = 250_000, 64


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def utf8(column: pa.Array) -> list[bytes]:
    """A string column as UTF-8 bytes; NULL is the empty text."""
    return [x or b"" for x in column.cast(pa.large_binary()).to_pylist()]


def lower_words(data: bytes) -> list[bytes]:
    """Words of a UTF-8 text with A-Z in lower case."""
    return data.lower().split()


class ByteBpe:
    """Byte-level BPE over a ``tokenizers`` JSON file, remembering the ids of words.

    Merges never cross a single space that stands between two other characters,
    so the ids of a text are those of its space-separated parts in turn. Texts
    with adjoining white space characters are encoded in one go. The strings of the
    vocabulary's added tokens, such as an end-of-text mark, get the ids of these
    tokens, as the tokenizer itself does it; the text between them is encoded apart.
    """

    def __init__(self, path: str) -> None:
        import tiktoken

        with open(path, encoding="utf-8") as file:
            tokenizer = json.load(file)
        vocab = tokenizer["model"]["vocab"]
        self._added = {t["content"]: t["id"] for t in tokenizer["added_tokens"]}
        self._at_added = re.compile("(" + "|".join(map(re.escape, sorted(self._added, key=len, reverse=True))) + ")")
        letters = _letters_to_bytes()
        ranks = {
            bytes(letters[c] for c in token): rank
            for token, rank in vocab.items()
            if token not in self._added and all(c in letters for c in token)
        }
        self._raw = tiktoken.Encoding(
            "bytes", pat_str=BYTE_BPE_PATTERN, mergeable_ranks=ranks, special_tokens={}
        ).encode_to_numpy
        self._known: dict[str, bytes] = {}

    def _learn(self, part: str) -> bytes:
        ids = self._raw(" " + part, disallowed_special=()).tobytes()
        if len(part) <= CACHE_CHARS:
            if len(self._known) >= BYTE_BPE_WORDS:
                self._known.clear()
            self._known[part] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text as unsigned 32-bit integers."""
        if any(token in text for token in self._added):
            parts = self._at_added.split(text)
            ids = [np.array([self._added[p]], "<u4") if p in self._added else self._plain(p) for p in parts if p]
            return np.concatenate(ids)
        return self._plain(text)

    def _plain(self, text: str) -> np.ndarray:
        if _TWO_SPACES.search(text):
            return self._raw(text, disallowed_special=())
        first, *rest = text.split(" ")
        known, learn = self._known.get, self._learn
        head = self._raw(first, disallowed_special=()).tobytes()
        return np.frombuffer(head + b"".join([known(p) or learn(p) for p in rest]), dtype="<u4")


def _letters_to_bytes() -> dict[str, int]:
    """Byte-level vocabularies write a byte as a printable letter: itself, or one past 255."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    other = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


@lru_cache(maxsize=2)
def byte_bpe(path: str) -> ByteBpe:
    """The encoder of a vocabulary file, loaded once per Python process."""
    return ByteBpe(path)


def hash_sample(rows: DataFrame, key: Column, most: int) -> DataFrame:
    """At most ``most`` rows, drawn by a hash of ``key``.

    All but about four times as many are left out before the rest are put in
    order, so each task hands on few rows however many tasks there are.
    """
    lot = F.xxhash64(key, F.lit(0))
    limit = 2**63 * min(1.0, 4 * most / max(rows.count(), 1))
    near = F.abs(lot.cast("double")) <= limit
    return rows.where(near).orderBy(lot).limit(most)
