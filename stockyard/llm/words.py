"""Words, shingle sets and token ids of texts, computed on Arrow batches inside tasks."""

from __future__ import annotations

import json
import os
import re
import sys
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import xxhash

#: ASCII white space, which separates words: space, tab, line feed, vertical tab, form feed, return.
WHITE = " \t\n\x0b\x0c\r"
SHINGLE_WORDS = 5

_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values, so that sums and differences of inputs leave no pattern."""
    x = x.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def tidy(work: Callable) -> Callable:
    """``work`` on Arrow batches, whose task gives the memory that it freed back to the machine.

    Python workers outlive their tasks, and would hold what one stage needed during all later ones.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from work(batches)
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return run


def utf8_list(column: pa.Array) -> list[bytes]:
    """A string column as UTF-8 bytes; null becomes empty."""
    return [x or b"" for x in column.cast(pa.large_binary()).to_pylist()]


def shingle_set(text: bytes, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's word shingles.

    Letters A-Z are lower-cased.  A text with fewer than ``width`` words has
    its whole word sequence as its only shingle; one without words has none.
    """
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    span = min(width, len(words))
    count = len(words) - span + 1
    total = np.full(count, span, np.uint64)
    for i in range(span):
        total = total * _ODD + hashes[i : i + count]
    return np.unique(mix(total))


class WordEncoder(dict):
    """Token ids by a ``tokenizers`` file whose tokens never cross white space.

    Texts are cut at white space and every distinct word is encoded once, which
    gives the same ids as encoding the whole text.  Words of Latin letters,
    digits and symbols go straight to the BPE model, piece by piece; words with
    other characters pass through the file's complete pipeline.  The memory of
    known words is emptied when full.
    """

    def __init__(self, path: str, remembered: int = 500_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._whole = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            split, byte_level = json.load(f)["pre_tokenizer"]["pretokenizers"]
        assert split["type"] == "Split" and byte_level["type"] == "ByteLevel", "tokens may cross white space"
        self._tokenize = self._whole.model.tokenize
        self._pieces = regex.compile(split["pattern"]["Regex"]).findall
        # Control characters that Python takes for white space and the tokenizer does not; characters
        # that may change when composed or lower-cased; the names of special tokens.
        self._odd = re.compile(r"[^\x00-\x1b\x20-\x84\x86-\xff]|<\|").search
        shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
        names = {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(sorted(set(range(256)) - set(shown)))}
        self._bytes = {c: "".join(names[b] for b in chr(c).encode()) for c in range(256)}
        self._remembered = remembered

    def __missing__(self, word: str) -> bytes:
        pieces = self._pieces(word)
        if pieces == [word]:
            shown = word if word.isascii() and word.isprintable() else word.translate(self._bytes)
            ids = _little_endian([t.id for t in self._tokenize(shown)])
        else:
            ids = b"".join([self[p] for p in pieces])
        self[word] = ids
        return ids

    def _exact(self, text: str) -> bytes:
        return _little_endian(self._whole.encode(text, add_special_tokens=False).ids)

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers."""
        if len(self) > self._remembered:
            self.clear()
        if not self._odd(text):
            return b"".join(map(self.__getitem__, text.lower().split()))
        if any(c in text for c in "\x1c\x1d\x1e\x1f\x85"):
            return self._exact(text)
        return b"".join(self._exact(w) if self._odd(w) else self[w.lower()] for w in text.split())


def _little_endian(ids: list[int]) -> bytes:
    values = array("I", ids)
    if sys.byteorder == "big":
        values.byteswap()
    return values.tobytes()


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The encoder that all tasks of a Python worker share."""
    return WordEncoder(path)
