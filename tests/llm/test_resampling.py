"""Importance resampling against counts, weights and ranks computed row by row."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from tests.llm.samples import UPPER_TO_LOWER, text
from tripwright.llm import resampling
from tripwright.llm.resampling import importance_sample


def _features(value):
    found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (value or "").translate(UPPER_TO_LOWER))
    return found, [zlib.crc32(" ".join(found[i:i + k]).encode()) % 10_000
                   for k in (1, 2, 3) for i in range(len(found) - k + 1)]


def _expected(rows, items, percent):
    source = Counter(b for _, value in rows for b in _features(value)[1])
    target = Counter(b for value in items for b in _features(value)[1])
    s_all, t_all = source.total() + 10_000, target.total() + 10_000
    scored = []
    for i, value in rows:
        found, buckets = _features(value)
        weight = sum(math.floor(1000 * math.log((target[b] + 1) * s_all / ((source[b] + 1) * t_all)))
                     for b in buckets)
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        scored.append((i, len(found), len(buckets), weight, weight + noise))
    able = sorted((r for r in scored if r[1] >= 20), key=lambda r: (-r[4], r[0]))
    rank = {r[0]: k for k, r in enumerate(able[:percent * len(able) // 100], 1)}
    return {r[0]: (*r[1:], rank.get(r[0])) for r in scored}


@pytest.mark.parametrize("percent, accuracy", [(5, 10_000), (50, 10_000), (100, 10_000), (30, 3)])
def test_draw_equals_row_by_row_computation(spark, monkeypatch, percent, accuracy):
    monkeypatch.setattr(resampling, "SKETCH_ACCURACY", accuracy)  # a coarse sketch makes wide brackets
    rows = [(i, text(i, i % 60, 300)) for i in range(300)]
    rows += [(300, None), (301, ""), (302, " .,"), (303, "É é x" * 40), (304, "W1\x00w2;W3 " + "y" * 70_000),
             (305, "0 1-2 a_b " * 9), (306, text(1, 40_000))]
    items = [text(7, 500, 300), None, "w1 w2 w3", ""]
    got = importance_sample(spark.createDataFrame(rows, "doc_id long, text string").repartition(5),
                            spark.createDataFrame([(x,) for x in items], "text string"), percent)
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == _expected(rows, items, percent)


def test_ranks_are_gapless_over_repeated_and_null_ids(spark):
    rows = [(7, text(1, 30), 0)] * 40 + [(None, text(2, 30), 1)] * 40 + [(i, text(i, 30), 2) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, rank int").repartition(6)
    got = importance_sample(docs, docs, 50).collect()
    assert len(got) == 120 and sorted(r.rank for r in got if r.rank) == list(range(1, 61))
    drawn = sorted((r for r in got if r.rank), key=lambda r: r.rank)
    assert [r.score for r in drawn] == sorted((r.score for r in got), reverse=True)[:60]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(i, text(i, 30)) for i in range(40)], none.schema)
    assert importance_sample(none, some).count() == 0
    assert sum(r.rank is not None for r in importance_sample(some, none).collect()) == 2
