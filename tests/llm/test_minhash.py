"""Near-duplicate groups against a comparison of every two shingle sets."""

import re
from itertools import combinations

from tests.llm.samples import UPPER_TO_LOWER, components, text, words
from tripwright.llm.minhash import near_duplicates


def _shingles(value):
    found = re.findall(r"[^\x20\x09-\x0D]+", (value or "").translate(UPPER_TO_LOWER))
    return {tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def _expected(rows):
    sets = {i: _shingles(t) for i, t in rows}
    links = [(a, b) for a, b in combinations(sets, 2)
             if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    groups = components(sets, links)
    return {i: (len(sets[i]), groups[i], groups[i] == i) for i in sets}


def _found(df):
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in df.collect()}


def test_groups_equal_those_of_all_pairs(spark):
    rows = [(i, text(i, 30 + 5 * i)) for i in range(10, 40)]
    for i in range(10, 40):  # one to four changed words, so similarities lie on both sides of the limit
        changed = words(i, 30 + 5 * i)
        for k in range(i % 4 + 1):
            changed[k * 7] = "new"
        rows.append((1000 - i, " ".join(changed)))
    rows += [(2000, None), (2001, ""), (2002, " \t "), (2003, "two words"), (2004, "TWO\nwords"), (2005, "two"),
             (2006, "É a b c d e"), (2007, "é a b c d e"), (2008, text(9, 60_000)), (2009, text(9, 60_000))]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert _found(got) == _expected(rows)


def test_large_group_of_near_copies_is_linked_as_a_whole(spark):
    rows = []
    for i in range(220):
        own = words(1, 150)
        own[i % 140] = f"own{i}"
        rows.append((500 - i, " ".join(own)))
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(7))
    assert _found(got) == _expected(rows)


def test_odd_tables(spark):
    schema = "doc_id long, text string, id string, bucket int, size int"
    assert near_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, "a b", "x", 1, 1), (1, "a b", "x", 1, 1), (None, "a b", None, None, None), (3, "A B", "x", 1, 1)]
    got = near_duplicates(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in got) == [
        (0, 0, True), (1, 1, True), (1, 1, True), (3, 1, False)]
