"""Text scores against exact counts, and the gain of looking at the word before."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.samples import UPPER_TO_LOWER, text
from tripwright.llm import language_model
from tripwright.llm.language_model import score_texts


def _tokens(value):
    return [*re.findall(r"[^\x20\x09-\x0D]+", (value or "").translate(UPPER_TO_LOWER)), None]


@pytest.mark.parametrize("frequent", [2_000_000, 300])
def test_base_scores_equal_exact_counts(spark, monkeypatch, frequent):
    monkeypatch.setattr(language_model, "FREQUENT_WORDS", frequent)  # a low number sends most words through the join
    rows = [(i, text(i, 5 * i, 400)) for i in range(1, 60)] + [(60, None), (61, ""), (62, "Only Here here"), (None, "w1")]
    rows.append((63, text(63, 40_000, 400)))
    held = lambda i: (i or 0) % 7 == 2
    got = score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") % 7 == 2).collect()
    counts = Counter(t for i, value in rows if not held(i) for t in _tokens(value))
    total = sum(counts.values())
    want = {i: (held(i), len(own := _tokens(value)), sum(counts[t] > 0 for t in own), total,
                sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in own)) for i, value in rows}
    assert len(got) == len(rows)
    for r in got:
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens, pytest.approx(r.base_score)) == want[r.doc_id]


@pytest.mark.parametrize("frequent, part_bytes", [(2_000_000, 1 << 27), (300, 1 << 27), (300, 2000), (0, 2000)])
def test_scores_equal_those_of_exact_pair_counts(spark, monkeypatch, frequent, part_bytes):
    monkeypatch.setattr(language_model, "FREQUENT_WORDS", frequent)
    monkeypatch.setattr(language_model, "FILTER_BYTES", part_bytes)
    monkeypatch.setattr(language_model, "BLOCK_TOKENS", 4000)
    monkeypatch.setattr(language_model, "FILTER_BITS_PER_KEY", 60)  # hardly any pair is found by mistake
    rows = [(i, text(i % 50, 5 * i, 400)) for i in range(1, 80)] + [(80, None), (81, "Only here"), (86, "only w1 here w2")]
    got = score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") % 7 == 2)
    own = {i: _tokens(value) for i, value in rows}
    counts = Counter(t for i in own if i % 7 != 2 for t in own[i])
    pairs = Counter(p for i in own if i % 7 != 2 for p in zip([None, *own[i]], own[i]))
    total = sum(counts.values()) + len(counts) + 1
    steps = sorted({1 << k for k in range(20)} | {3 << k for k in range(20)})
    table = {w for w, c in counts.items() if c * frequent >= counts.total()}
    shared = (total - sum(counts[w] + 1 for w in table)) / (len(counts) - len(table) + 1) / total

    def chance(before, word):
        alone = (counts[word] + 1) / total if word in table else shared
        if not counts[before]:
            return alone
        pair = max([s for s in steps if s <= pairs[before, word]], default=0)
        all_pairs = counts[before] if before in table else min(s for s in steps if s > counts[before]) - 1
        return 0.9 * pair / all_pairs + 0.1 * alone

    assert {r.doc_id: r.score for r in got.collect()} == pytest.approx(
        {i: sum(math.log10(chance(*p)) for p in zip([None, *own[i]], own[i])) for i in own})


def test_word_before_helps_on_held_out_texts(spark):
    rows = [(i, " ".join(f"a{(i * 7 + k) % 50} b{(i * 7 + k) % 50}" for k in range(40))) for i in range(200)]
    rows += [(1000, "b1 a9 b2 a7 b3 a1 b9 a3")]
    got = {r.doc_id: r for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string"),
                                            (F.col("doc_id") % 7 == 2) | (F.col("doc_id") == 1000)).collect()}
    fluent = [r for r in got.values() if r.held_out and r.doc_id < 1000]
    assert all(r.score > 0.3 * r.base_score for r in fluent) and got[1000].score < got[1000].base_score


def test_empty_table(spark):
    assert score_texts(spark.createDataFrame([], "doc_id long, text string"), F.lit(False)).count() == 0
