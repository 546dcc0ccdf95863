"""Suffix order of many short texts, built block by block over a difference cover.

Of every 13 places, 4 are ranked beforehand by all that follows them. Any two suffixes
reach ranked places after the same few bytes, so comparing them takes at most those
bytes and one pair of ranks, however long they agree. Suffixes are then ordered one block of
first bytes at a time, which bounds the memory beyond the text and the ranks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

PERIOD = 13
#: Every difference modulo 13 is one between two of these.
COVER = np.array([0, 1, 3, 9])
SLOT = np.searchsorted(COVER, np.arange(PERIOD)).clip(max=len(COVER) - 1)
#: Bytes after which places of two classes are both in the cover.
MEETS = np.array([[next(k for k in range(PERIOD) if {(a + k) % PERIOD, (b + k) % PERIOD} <= set(COVER.tolist()))
                   for b in range(PERIOD)] for a in range(PERIOD)])
#: Zeros behind each text, so that reading two words never reaches the next one.
GAP = 16
BLOCK_SUFFIXES = 1 << 18


def ranges(first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``first[k]``, ``first[k] + 1``, ... for ``sizes[k]`` places, range after range."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - ends + sizes, sizes)


def dense(keys: np.ndarray) -> np.ndarray:
    """Ranks from 1 without gaps; equal keys share one."""
    order = np.argsort(keys)
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(np.diff(keys[order], prepend=keys[order[:1]]) != 0) + 1
    return ranks


def _paired(major: np.ndarray, minor: np.ndarray) -> np.ndarray:
    return major * (minor.max(initial=0) + 1) + minor


class SuffixOrder:
    """Ranks the cover of UTF-8 texts that are given end to end with their ``sizes``."""

    def __init__(self, data: np.ndarray, sizes: np.ndarray):
        self.first = np.cumsum(sizes + GAP) - sizes - GAP
        text = np.zeros(int((sizes + GAP).sum()) + PERIOD + GAP, np.uint8)
        text[ranges(self.first, sizes)] = data + 1  # UTF-8 never uses 255, and 0 ends a text
        self.words = np.ndarray(len(text) - 7, ">u8", text, strides=(1,))
        places = (np.arange(0, len(text) - GAP, PERIOD)[:, None] + COVER).ravel()
        owner = np.searchsorted(self.first, places, "right") - 1
        left = np.append(self.first + sizes, 0)[owner] - places
        at = np.flatnonzero(left > 0)
        left = left[at]
        self.ranks = np.zeros(len(places), np.int64)
        self.ranks[at] = self._heads(places[at])
        step, longest = 1, sizes.max(initial=0)
        while step * PERIOD < longest:
            follows = np.where(left > step * PERIOD, self.ranks[np.minimum(at + step * len(COVER), len(places) - 1)], 0)
            self.ranks[at] = dense(_paired(self.ranks[at], follows))
            step *= 2

    def _word(self, places: np.ndarray) -> np.ndarray:
        return self.words[places].astype(np.uint64)

    def _heads(self, places: np.ndarray) -> np.ndarray:
        """Ranks by the first ``PERIOD`` bytes."""
        rest = self._word(places + 8) >> np.uint64(8 * (16 - PERIOD))
        return dense(_paired(dense(self._word(places)), dense(rest)))

    def _rank(self, places: np.ndarray) -> np.ndarray:
        return self.ranks[places // PERIOD * len(COVER) + SLOT[places % PERIOD]]

    def _sorted(self, places: np.ndarray) -> np.ndarray:
        """The places in suffix order, without those whose first bytes are unique."""
        heads = self._heads(places)
        tied = np.bincount(heads)[heads] > 1
        places, heads = places[tied], heads[tied]
        base = heads * (self.ranks.max(initial=0) + 1)
        classes = []
        for kind in range(PERIOD):
            own = np.flatnonzero(places % PERIOD == kind)
            own = own[np.argsort(base[own] + self._rank(places[own] + MEETS[kind, kind]))]
            classes.append((places[own], base[own]))
        order = np.empty(len(places), np.int64)
        for a, (own, own_base) in enumerate(classes):
            at = np.arange(len(own))
            for b, (other, other_base) in enumerate(classes):
                if a != b:  # of equal suffixes, those of the lower class come first
                    at += np.searchsorted(other_base + self._rank(other + MEETS[a, b]),
                                          own_base + self._rank(own + MEETS[a, b]), "right" if b < a else "left")
            order[at] = own
        return order

    def blocks(self, places: np.ndarray) -> Iterator[np.ndarray]:
        """``places`` in suffix order, in blocks that never part equal first words."""
        words = self._word(places)
        order = np.argsort(words)
        places, words = places[order], words[order]
        at = 0
        while at < len(places):
            to = int(np.searchsorted(words, words[min(at + BLOCK_SUFFIXES, len(places)) - 1], "right"))
            yield self._sorted(places[at:to])
            at = to

    def repeated(self, places: np.ndarray, size: int) -> np.ndarray:
        """Which places start ``size`` bytes (8 at least) that another of them starts too.

        All must have that many bytes before their text ends.
        """
        found = np.zeros(len(self.words), bool)
        for order in self.blocks(places):
            a, b = order[:-1], order[1:]
            for k in [*range(0, size - 8, 8), size - 8]:
                same = self.words[a + k] == self.words[b + k]
                a, b = a[same], b[same]
            found[a] = found[b] = True
        return found[places]
