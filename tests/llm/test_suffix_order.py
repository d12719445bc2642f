"""Sorted suffixes and their common prefixes against plain sorting."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from decanter.llm.suffix_order import repeated_starts, sorted_suffixes


def common(a, b):
    return next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))


@pytest.mark.parametrize("alphabet", [b"a", b"ab", b"abc \xff\x00", bytes(range(256))])
def test_suffixes_are_sorted_with_their_common_prefixes(alphabet):
    pick = random.Random(len(alphabet))
    for _ in range(60):
        pieces = [bytes(pick.choices(alphabet, k=pick.randrange(40))) for _ in range(pick.randrange(1, 6))]
        text = [s for p in pieces for s in [*(b + 2 for b in p), 1]] + [0]
        expected = sorted(range(len(text) - 1), key=lambda i: text[i:], reverse=True)
        places, shared = sorted_suffixes(pieces, 1_000)
        assert places.tolist() == expected
        assert shared.tolist()[1:] == [common(text[a:], text[b:]) for a, b in zip(expected, expected[1:], strict=False)]


def test_repeated_strings_are_found_wherever_they_start():
    pick = random.Random(5)
    shared = [bytes(pick.choices(b"abcd", k=30)) for _ in range(4)] + [b"a" * 25, b"ab" * 20]
    for _ in range(60):
        pieces = [b"".join(pick.choice([*shared, bytes(pick.choices(b"abc", k=7))]) for _ in range(pick.randrange(5))) for _ in range(6)]
        begins = [sum(len(p) + 1 for p in pieces[:k]) for k in range(len(pieces))]
        strings = [(b + i, p[i : i + 12]) for b, p in zip(begins, pieces, strict=True) for i in range(len(p) - 11)]
        seen = Counter(s for _, s in strings)
        assert repeated_starts(pieces, 12).tolist() == [i for i, s in strings if seen[s] > 1]
