from __future__ import annotations

import numpy as np
import pytest

from caudal.llm.suffixes import PADDING, eight_bytes, repeated, sort_suffixes


@pytest.mark.parametrize("letters", [b"a", b"ab", b"abc ", bytes(range(256))])
def test_order_and_repeats_match_sorted_strings(letters):
    dice = np.random.default_rng(len(letters))
    for size in (0, 1, 2, 9, 700):
        text = np.frombuffer(letters, np.uint8)[dice.integers(0, len(letters), size)]
        text = np.concatenate((text, text[: size // 2], np.full(size // 4, letters[0], np.uint8), text[size // 3 :]))
        padded = np.concatenate((text, np.zeros(PADDING, np.uint8)))
        whole = bytes(padded)
        for depth in (20, 100):
            eights = eight_bytes(padded)
            order = sort_suffixes(text, eights, depth)
            prefixes = [whole[i : i + depth] for i in order]
            assert sorted(order) == list(range(len(text)))
            assert prefixes == sorted(prefixes)
            starts, group = repeated(order, eights, depth)
            found = {}
            for start, g in zip(starts, group, strict=True):
                found.setdefault(int(g), set()).add(int(start))
            expected = {}
            for i in range(len(text)):
                expected.setdefault(whole[i : i + depth], set()).add(i)
            assert sorted(map(sorted, found.values())) == sorted(sorted(x) for x in expected.values() if len(x) > 1)
