"""Benchmark passages against a search for every window at every place."""

import re

from tests.llm.samples import UPPER_TO_LOWER, text, words
from tripwright.llm.contamination import find_contamination


def _words(value):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (value or "").translate(UPPER_TO_LOWER))


def _expected(docs, items):
    windows = {}
    for item, value in items:
        found = _words(value)
        for i in range(max(1, len(found) - 9) if found else 0):
            windows.setdefault(tuple(found[i:i + 10]), set()).add(item)
    result = {}
    for key, value in docs:
        found, hit, names = _words(value), set(), set()
        for n in range(1, 11):
            for i in range(len(found) - n + 1):
                if own := windows.get(tuple(found[i:i + n])):
                    names |= own
                    hit |= set(range(i, i + n))
        result[key] = (len(found), len(hit), sorted(names))
    return result


def test_hits_equal_those_of_a_full_search(spark):
    item = words(1, 40)
    items = [("b1", " ".join(item)), ("b2", " ".join(item[20:])), ("b3", "Three short words"), ("b4", None),
             ("b5", "?!"), ("b6", "one"), ("b7", "ä ö ü " + text(2, 12)), ("b8", "again " * 14)]
    docs = [(1, text(3, 30) + " " + ", ".join(item[5:25]).upper() + "; " + text(4, 30)),
            (2, " ".join(item[:9])), (3, " ".join(item[30:])), (4, "say: THREE--short\nwords, three short words"),
            (5, None), (6, ""), (7, "one"), (8, text(5, 200)), (9, "ä ö ü " + text(2, 12) + " end"),
            (10, "again " * 300), (11, " ".join(item[:10] + ["cut"] + item[10:20])),
            (12, text(6, 20_000) + " " + " ".join(item))]
    got = find_contamination(spark.createDataFrame(docs, "doc_id long, text string"),
                             spark.createDataFrame(items, "item_id string, text string")).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in got} == _expected(docs, items)
    assert all(r.n_items == len(r["items"]) for r in got)


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, "a b", 1, "p"), (None, "a b", 1, "p"), (2, "c", 1, "p")],
                                 "doc_id long, text string, id int, prints string")
    items = spark.createDataFrame([("x", "a b"), (None, "c"), ("x", "a b")], "item_id string, text string")
    got = find_contamination(docs, items).collect()
    assert sorted((r.doc_id or 0, r.n_hit, r.n_items) for r in got) == [(0, 0, 0), (1, 2, 1), (2, 1, 1)]
    assert [r.n_hit for r in find_contamination(docs, items.limit(0)).collect()] == [0, 0, 0]
    assert find_contamination(docs.limit(0), items).count() == 0
