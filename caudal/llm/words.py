"""Words of many texts at once, as numpy arrays.

A word is a run of bytes other than space and the control characters 9 to 13.
In UTF-8 these bytes never occur inside another character, so texts can be
split and hashed as plain bytes, for a whole Arrow column at a time and
without making a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 4 << 20

SOLID = np.ones(256, dtype=bool)
SOLID[[32, 9, 10, 11, 12, 13]] = False

_K1, _K2, _K3 = (np.uint64(k) for k in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers one to one (the splitmix64 finalizer)."""
    x = x + _K1
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def pair_hash(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hash of a followed by b; the order matters."""
    t = a * _K1 + (b ^ (b >> np.uint64(32))) * _K2
    t = (t ^ (t >> np.uint64(29))) * _K3
    return t ^ (t >> np.uint64(32))


_PLACE = mix(np.arange(1 << 16, dtype=np.uint64)) | np.uint64(1)
_BYTE = mix(np.arange(256, dtype=np.uint64) + np.uint64(1 << 40))
_FOLDED = _BYTE.copy()
_FOLDED[65:91] = _BYTE[97:123]


@dataclass
class Words:
    """``hashes`` has one number per word; document ``d`` owns the words
    ``first[d]`` to ``first[d + 1]``.  ``begin`` and ``end`` are byte offsets
    into ``data``."""

    data: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    first: np.ndarray


def as_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes, one after another, and the offsets of each; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
        if isinstance(texts, pa.ChunkedArray):
            texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], texts.type)
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def split_words(data: np.ndarray, offsets: np.ndarray, fold_case: bool = False, solid_bytes: np.ndarray = SOLID) -> Words:
    """Split and hash the words of consecutive texts.

    ``fold_case`` treats A-Z as a-z; ``solid_bytes`` tells which bytes make up words.
    """
    solid = solid_bytes[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    before = np.concatenate(([False], solid[:-1])) if len(data) else solid
    begin = np.flatnonzero(solid & (~before | edge[:-1]))
    after = np.concatenate((solid[1:], [False])) if len(data) else solid
    end = np.flatnonzero(solid & (~after | edge[1:])) + 1
    first = np.searchsorted(begin, offsets)
    if not len(begin):
        return Words(data, begin, end, np.zeros(0, np.uint64), first)
    size = end - begin
    at = np.cumsum(size) - size
    place = np.arange(int(size.sum())) - np.repeat(at, size)
    longest = int(size.max())
    table = _PLACE if longest <= len(_PLACE) else mix(np.arange(longest, dtype=np.uint64)) | np.uint64(1)
    hashes = np.add.reduceat((_FOLDED if fold_case else _BYTE)[data[solid]] * table[place], at)
    return Words(data, begin, end, mix(hashes + size.astype(np.uint64)), first)


def word_chunks(texts: pa.Array | pa.ChunkedArray, fold_case: bool = False, solid_bytes: np.ndarray = SOLID) -> Iterator[tuple[int, int, Words]]:
    """Yield (first text, text after the last, words) for runs of texts of about ``CHUNK_BYTES``.

    A text is never split; a longer one is a run of its own.
    """
    data, offsets = as_bytes(texts)
    at, n = 0, len(offsets) - 1
    while at < n:
        to = min(n, max(at + 1, int(np.searchsorted(offsets, offsets[at] + CHUNK_BYTES, side="right")) - 1))
        yield at, to, split_words(data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at], fold_case, solid_bytes)
        at = to


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each word on; the last ``size - 1`` entries are missing."""
    result, length, power, width = None, 0, hashes, 1
    while True:
        if size & width:
            n = len(hashes) - (length + width) + 1
            if n <= 0:
                return np.zeros(0, np.uint64)
            result = power[:n].copy() if result is None else pair_hash(result[:n], power[length : length + n])
            length += width
        width *= 2
        if width > size:
            return result
        n = len(hashes) - width + 1
        if n <= 0:
            return np.zeros(0, np.uint64)
        power = pair_hash(power[:n], power[width // 2 : width // 2 + n])


def owners(first: np.ndarray) -> np.ndarray:
    """The document number of every word."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))
