"""Suffix order against Python's own sort of all suffixes."""

import random

import numpy as np

from tripwright.llm import suffixes
from tripwright.llm.suffixes import SuffixOrder, ranges


def _texts():
    draw = random.Random(5)
    shared = bytes(draw.choice(b"ab") for _ in range(150))
    return [bytes(draw.choice(b"ab\x00\xf4") for _ in range(draw.randrange(40, 90))) for _ in range(40)] + [
        b"a" * 90, b"a" * 120, b"ab" * 60, shared, b"b" + shared, shared[7:] + b"a", shared[:100] + b"b" * 30]


def _order(texts):
    return SuffixOrder(np.frombuffer(b"".join(texts), np.uint8), np.array([len(t) for t in texts]))


def test_suffixes_are_in_order_whatever_the_size_of_blocks(monkeypatch):
    texts = _texts()
    order = _order(texts)
    places = ranges(order.first, np.array([len(t) - 24 for t in texts]))
    suffix = {int(f) + k: t[k:] for f, t in zip(order.first, texts) for k in range(len(t))}
    for size in (1, 50, 1 << 18):
        monkeypatch.setattr(suffixes, "BLOCK_SUFFIXES", size)
        got = [suffix[int(p)] for block in order.blocks(places) for p in block]
        heads = [suffix[int(p)][:13] for p in places]
        assert got == sorted(suffix[int(p)] for p in places if heads.count(suffix[int(p)][:13]) > 1)


def test_repeated_strings_equal_a_full_count():
    texts = _texts()
    order = _order(texts)
    for size in (13, 24, 40):
        places = ranges(order.first, np.array([len(t) - size + 1 for t in texts]))
        strings = [t[k:k + size] for t in texts for k in range(len(t) - size + 1)]
        assert order.repeated(places, size).tolist() == [strings.count(s) > 1 for s in strings]


def test_no_texts_have_no_suffixes():
    nothing = np.zeros(0, np.int64)
    assert SuffixOrder(np.zeros(0, np.uint8), nothing).repeated(nothing, 24).tolist() == []
