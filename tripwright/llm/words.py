"""Words of whole text batches as 64-bit hashes, computed with array operations.

A batch of texts is one byte buffer with offsets (Arrow's own layout). Words are
maximal runs of bytes that are no separators; A-Z count as a-z. Buffers are worked
through in slices that end at separators, so memory does not depend on text length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute

SLICE_BYTES = 1 << 19
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

#: Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])

#: Every ASCII character but digits and letters.
PUNCTUATION = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)[LOWER]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def buffer_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the offsets of its rows; null is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def _powers(n: int, _kept: dict = {}) -> tuple[np.ndarray, np.ndarray]:
    if _kept.get("n", 0) < n:
        size = max(n, 2 * SLICE_BYTES)
        ones = np.ones(size, np.uint64)
        up, down = ones * BASE, ones * BASE_INVERSE
        up[0] = down[0] = 1
        _kept.update(n=size, up=np.multiply.accumulate(up), down=np.multiply.accumulate(down))
    return _kept["up"], _kept["down"]


def word_spans(buf: np.ndarray, bounds: np.ndarray, separators: np.ndarray = WHITE_SPACE):
    """Yield ``(starts, ends, hashes)`` of the words, slice by slice, in text order."""
    at, n = 0, len(buf)
    while at < n:
        to = min(n, at + SLICE_BYTES)
        while to < n:  # move the cut behind the next separator
            gap = separators[buf[to:to + SLICE_BYTES]]
            k = int(gap.argmax())
            if gap[k]:
                to += k
                break
            to = min(n, to + SLICE_BYTES)
        part = buf[at:to]
        inside = ~separators[part]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        cuts = bounds[np.searchsorted(bounds, at, "right"):np.searchsorted(bounds, to)] - at
        first[cuts] = inside[cuts]
        last[cuts - 1] = inside[cuts - 1]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        up, down = _powers(len(part) + 1)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[part] * up[:len(part)], out=sums[1:])
        yield starts + at, ends + at, mix((sums[ends] - sums[starts]) * down[starts])
        at = to


def word_hashes(texts: pa.Array, separators: np.ndarray = WHITE_SPACE):
    """Hashes of all words of a string column, and the offsets of its rows in them."""
    buf, bounds = buffer_of(texts)
    found = list(word_spans(buf, bounds, separators))
    if not found:
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    starts = np.concatenate([x[0] for x in found])
    return np.concatenate([x[2] for x in found]), np.searchsorted(starts, bounds)


def spaced_words(buf: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lower-cased words, each behind one space, as one buffer, and where each ends in it."""
    stops = np.cumsum(ends - starts + 1)
    spaced = np.full(int(stops[-1]) if len(stops) else 0, 32, np.uint8)
    letters = np.ones(len(spaced), bool)
    letters[stops - (ends - starts) - 1] = False
    change = np.zeros(len(buf) + 1, np.int8)
    change[starts] += 1
    change[ends] -= 1
    spaced[letters] = LOWER[buf[np.cumsum(change[:-1], dtype=np.int8).astype(bool)]]
    return spaced, stops


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words; fewer words, if any, are one run."""
    if len(words) < size:
        size = len(words)
        if not size:
            return words
    total = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        total = (total + words[k:len(words) - size + 1 + k]) * BASE
    return mix(total + np.uint64(size))


def text_parts(batches, column: str = "text", size: int = 4 << 20):
    """Cut record batches so that each part holds about ``size`` bytes of text."""
    for batch in batches:
        ends = np.cumsum(pa.compute.binary_length(batch.column(column)).fill_null(0).to_numpy(False))
        at = 0
        while at < len(ends):
            to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + size, "right")))
            yield batch.slice(at, to - at)
            at = to
