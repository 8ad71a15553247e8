"""Sort the suffixes of a few million bytes, as deep as a given number of bytes.

**Two-stage sorting.**  Only suffixes smaller than their successor (the suffix one byte
on) are sorted directly.  Every other suffix comes after its successor, so one scan over
the buckets of first bytes, in ascending order, finds its place: whoever stands next in
the scan puts the suffix one byte before it at the end of that byte's bucket.
"""

from __future__ import annotations

import numpy as np

from caudal.llm.words import pair_hash

PADDING = 128  # zero bytes that must follow the text


def eight_bytes(padded: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on, as one number that sorts like them."""
    width, numbers = 1, padded.astype(np.uint64)
    while width < 8:
        numbers = (numbers[:-width] << np.uint64(8 * width)) | numbers[width:]
        width *= 2
    return numbers


def hash_strings(eights: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` bytes (8 or more) from each start on."""
    result = eights[starts]
    for at in [*range(8, size - 8, 8), size - 8]:
        result = pair_hash(result, eights[starts + at])
    return result


def sort_suffixes(text: np.ndarray, eights: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes of ``text``, ordered by their first ``depth`` bytes.

    ``eights`` comes from ``eight_bytes`` of the text and its padding.  Suffixes that
    agree in ``depth`` bytes stand together, in any order.
    """
    n = len(text)
    if not n:
        return np.zeros(0, np.int64)
    heads = np.concatenate(([0], np.flatnonzero(text[1:] != text[:-1]) + 1))
    after = np.concatenate((text[heads[1:]], [0]))
    ascends = np.repeat(after > text[heads], np.diff(heads, append=n))
    direct = _sorted_directly(np.flatnonzero(ascends), eights, depth)
    bounds = np.searchsorted(text[direct], np.arange(257))
    return _induced(text, [direct[lo:hi] for lo, hi in zip(bounds, bounds[1:], strict=False)])


def repeated(order: np.ndarray, eights: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes whose common prefix with a neighbour in ``order`` has ``depth`` bytes, and the number of their group."""
    tail = eights[order + depth - 8]  # the last bytes differ most often
    same = np.flatnonzero(tail[1:] == tail[:-1]) + 1
    for at in range(0, depth - 8, 8):
        same = same[eights[order[same] + at] == eights[order[same - 1] + at]]
    follows = np.zeros(len(order) + 1, dtype=bool)
    follows[same] = True
    member = follows[:-1] | follows[1:]
    return order[member], np.cumsum(~follows[:-1][member])


def _sorted_directly(starts: np.ndarray, eights: np.ndarray, depth: int) -> np.ndarray:
    """Sort by a few bytes at a time; from the second time on, only suffixes that still tie."""
    result = starts.copy()
    place, group, groups, at = np.arange(len(starts)), np.zeros(len(starts), np.uint64), 1, 0
    whole = None  # hashes of ``depth`` bytes of the suffixes that still tie
    while len(place) and at < depth:
        here = result[place]
        low, high = len(place).bit_length(), groups.bit_length()
        read = min(7, (64 - low - high) // 8)
        part = eights[here + at] >> np.uint64(64 - 8 * read)
        keys = np.sort((((group << np.uint64(8 * read)) | part) << np.uint64(low)) | np.arange(len(place), dtype=np.uint64))
        moved = (keys & np.uint64((1 << low) - 1)).astype(np.int64)
        result[place] = here = here[moved]
        keys >>= np.uint64(low)
        at += read
        new = np.concatenate(([True], keys[1:] != keys[:-1]))
        heads = np.flatnonzero(new)
        sizes = np.diff(heads, append=len(keys))
        unsorted = sizes > 1
        if whole is not None:
            whole = whole[moved]
            # Groups that agree down to the full depth need no more sorting.
            unsorted &= np.minimum.reduceat(whole, heads) != np.maximum.reduceat(whole, heads)
        tied = np.repeat(unsorted, sizes)
        place, group, groups = place[tied], (np.cumsum(new[tied]) - 1).astype(np.uint64), int(unsorted.sum())
        if whole is not None:
            whole = whole[tied]
        elif at >= 16:
            whole = hash_strings(eights, here[tied], depth)
    return result


def _induced(text: np.ndarray, direct: list[np.ndarray]) -> np.ndarray:
    """All suffixes in order, from the directly sorted ones of each first byte."""
    placed: list[list[np.ndarray]] = [[] for _ in range(256)]
    last = len(text) - 1
    placed[text[last]].append(np.array([last]))  # the whole text's last byte comes after its empty successor
    order = []
    for byte in range(256):
        wave = np.concatenate(placed[byte]) if placed[byte] else np.zeros(0, np.int64)
        bucket = []
        while len(wave):
            bucket.append(wave)
            wave = wave[wave > 0] - 1
            wave = wave[text[wave] == byte]
        bucket = np.concatenate([*bucket, direct[byte]])
        order.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[text[before] > byte]
        first = text[before]
        before = before[np.argsort(first, kind="stable")]
        ends = np.cumsum(np.bincount(first, minlength=256))
        for b in np.flatnonzero(np.diff(ends, prepend=0)):
            placed[b].append(before[ends[b - 1] if b else 0 : ends[b]])
    return np.concatenate(order)
