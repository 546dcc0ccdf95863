"""Shuffled shards hold every row once, in equal numbers and in another order."""

from collections import Counter

from tripwright.llm.shards import shuffled_shards


def test_shards_are_a_permutation_of_equal_parts(spark):
    rows = [(i, f"text {i % 90}", i) for i in range(1003)] + [(None, None, 1), (5, "text 5", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, slot int")
    got = shuffled_shards(docs, shards=8, bucket_bytes=900).collect()
    assert Counter((r.doc_id, r.text) for r in got) == Counter(r[:2] for r in rows)
    slots = {}
    for r in got:
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sorted(slots) == list(range(8)) and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    place = {(r.shard, r.slot): r.doc_id for r in got}
    again = shuffled_shards(docs.repartition(5), shards=8, bucket_bytes=900).collect()
    assert place == {(r.shard, r.slot): r.doc_id for r in again}
    other = shuffled_shards(docs, shards=8, seed=2, bucket_bytes=900).collect()
    assert sum(place[r.shard, r.slot] == r.doc_id for r in other) < 50
    order = [place[k % 8, k // 8] or 0 for k in range(len(rows))]
    assert 400 < sum(a < b for a, b in zip(order, order[1:])) < 600


def test_empty_table(spark):
    assert shuffled_shards(spark.createDataFrame([], "doc_id long, text string")).count() == 0
