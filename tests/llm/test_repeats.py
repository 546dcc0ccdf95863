"""Repeated strings against a count of every 200-byte string."""

import hashlib
from collections import Counter

from tests.llm.samples import text
from tripwright.llm.repeats import find_repeats, remove_repeats

SIZE = 200


def _expected(rows):
    texts = [(t or "").encode() for _, t in rows]
    counts = Counter(t[i:i + SIZE] for t in texts for i in range(len(t) - SIZE + 1))
    found = []
    for (key, _), data in zip(rows, texts):
        gone = bytearray(len(data))
        for i in range(len(data) - SIZE + 1):
            if counts[data[i:i + SIZE]] > 1:
                gone[i:i + SIZE] = b"\1" * SIZE
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        found.append((key, len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(found, key=str)


def _found(df):
    return sorted(((r.doc_id, r.n_bytes, sum(b - a for a, b in r.spans), len(r.spans), r.kept_sha256)
                   for r in df.collect()), key=str)


def _rows():
    shared, accents = text(1, 60), "é" * 150  # 300 bytes
    return [(1, text(2, 50) + shared + text(3, 50)), (2, shared + text(4, 20)), (3, text(5, 20) + shared[:199]),
            (4, text(6, 9) + shared[40:240] + text(7, 9)), (5, "x" * 201), (6, "y" * 200), (7, "z" * 199),
            (8, text(8, 100)), (9, text(8, 100)), (10, "short"), (11, "short"), (12, None), (13, ""),
            (14, "a" + accents), (15, "b" + accents + "c"), (16, "d" + text(9, 70) + "e" + text(9, 70)),
            (None, text(10, 60)), (17, text(10, 60) + "!"), (17, "again"), (18, text(11, 30_000) + shared)]


def test_removed_bytes_equal_those_of_a_full_count(spark):
    rows = _rows()
    assert _found(find_repeats(spark.createDataFrame(rows, "doc_id long, text string"))) == _expected(rows)


def test_remaining_text_has_whole_characters_and_all_columns(spark):
    rows = [(k, t, "x", "y", i) for i, (k, t) in enumerate(_rows())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, sha string, key string, n int")
    got = {r.n: r for r in remove_repeats(docs).collect()}
    assert remove_repeats(docs).columns == docs.columns and len(got) == len(rows)
    assert got[8].text == "" and got[9].text == "short" and got[11].text is None
    assert got[13].text == "a" and got[14].text == "bc" and got[7].text == ""
    assert find_repeats(docs.limit(0)).count() == 0 and remove_repeats(docs.limit(0)).count() == 0
