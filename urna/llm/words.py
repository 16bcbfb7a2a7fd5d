"""Words of Arrow text columns as 64-bit hashes, computed for a whole batch at once.

Hashes depend on the word's bytes only, so equal words get equal hashes on
every machine and in every run.  They are names for finding candidates; the
operators confirm what they report on stronger evidence.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: The ASCII white space that separates words: space and \t \n \v \f \r.
WHITE_SPACE = b" \t\n\x0b\x0c\r"
PUNCTUATION = bytes(b for b in range(33, 127) if not chr(b).isalnum())

_BLOCK = 1 << 20
_LONG_WORD = 1 << 16
_rng = np.random.default_rng(20_011)
_BYTE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_PLACE = _rng.integers(1, 1 << 63, _LONG_WORD, dtype=np.uint64) | np.uint64(1)
_ORDER = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)


@dataclass
class Words:
    """Words of a batch of texts, in order."""

    hashes: np.ndarray  # uint64 per word
    starts: np.ndarray  # byte position of each word in the batch's text
    first: np.ndarray  # per text, the index of its first word; one more entry closes the last text

    def of(self, i: int) -> np.ndarray:
        return self.hashes[self.first[i] : self.first[i + 1]]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts of a string column and the offset of each text; null is empty."""
    if column.null_count:
        column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    offsets = offsets.astype(np.int64)
    if data is None or len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def hash_words(column: pa.Array, separators: bytes = WHITE_SPACE) -> Words:
    """Split every text at ``separators`` and hash its words."""
    data, offsets = text_bytes(column)
    is_sep = np.zeros(256, bool)
    is_sep[list(separators)] = True
    value = np.where(is_sep, np.uint64(0), _BYTE)
    inside = ~is_sep[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    hashes = np.empty(len(starts), np.uint64)
    stops = np.append(starts[1:], len(data))
    blocks = np.unique(np.searchsorted(starts, np.arange(0, len(data) + _BLOCK, _BLOCK)))
    for a, b in zip(blocks[:-1], blocks[1:]):
        begin, end = starts[a], stops[b - 1]
        place = np.arange(end - begin) - np.repeat(starts[a:b] - begin, stops[a:b] - starts[a:b])
        terms = value[data[begin:end]] * _PLACE[place & (_LONG_WORD - 1)]
        hashes[a:b] = np.add.reduceat(terms, starts[a:b] - begin)
    for i in np.flatnonzero(stops - starts > _LONG_WORD):
        word = data[starts[i] : stops[i]][inside[starts[i] : stops[i]]].tobytes()
        if len(word) > _LONG_WORD:
            hashes[i] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
    return Words(mix(hashes), starts, np.searchsorted(starts, offsets))


def hash_runs(hashes: np.ndarray, k: int, salt: int = 0) -> np.ndarray:
    """One hash for each ``k`` consecutive words, in order; entry i covers words i to i + k - 1."""
    n = len(hashes) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for j in range(k):
        out += hashes[j : j + n] * _ORDER[(j + 17 * salt) & 255]
    return mix(out)
