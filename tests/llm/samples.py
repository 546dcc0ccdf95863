"""Invented texts and small helpers that the tests of text operators share."""

from __future__ import annotations

import random

UPPER_TO_LOWER = {c: c + 32 for c in range(65, 91)}


def words(seed: int, n: int, kinds: int = 3000) -> list[str]:
    draw = random.Random(seed)
    return [f"w{draw.randrange(kinds)}" for _ in range(n)]


def text(seed: int, n: int, kinds: int = 3000) -> str:
    return " ".join(words(seed, n, kinds))


def components(ids, links) -> dict:
    """The smallest id that each id reaches."""
    to = {i: i for i in ids}

    def root(i):
        while to[i] != i:
            i = to[i]
        return i

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        to[b] = a
    return {i: root(i) for i in to}
