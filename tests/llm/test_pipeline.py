"""The whole pipeline on a small corpus with one planted case for each stage."""

import random

import corpus_pipeline
from tests.llm.samples import text, words


def test_each_stage_removes_what_it_should(spark, tmp_path):
    draw = random.Random(1)
    bad = lambda: " ".join(draw.choice(["buy", "click", "cheap"]) if draw.random() < 0.3 else f"w{draw.randrange(3000)}"
                           for _ in range(80))
    texts = {i: text(i, 90) for i in range(400)} | {i: bad() for i in range(400, 700)}
    near = words(0, 90)
    near[50] = "changed"
    nearly = words(1, 90)
    nearly[40] = nearly[43] = "changed"  # 78 of 94 shingles are shared
    item, passage = text(9001, 30), text(9002, 80)
    texts |= {1000: " ".join(near), 1001: text(8031, 60) + " " + item, 1002: text(8032, 50) + " " + passage,
              1003: text(8033, 50) + " " + passage, 1004: None, 1005: " ".join(nearly)}
    rows = [(i, t, "en", "web", len(t or "")) for i, t in texts.items()]
    tables = {
        "documents": (rows, "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": ([(i, int(i < 400), 0) for i in range(700) if i % 4], "doc_id long, quality int, toxic int"),
        "benchmark": ([("b1", item)], "item_id string, text string")}
    for name, (own, schema) in tables.items():
        spark.createDataFrame(own, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert all(len(r.ids) == r.length for r in packed)
    kept = {r.doc_id for r in packed}
    assert len([i for i in kept if 400 <= i < 700]) <= 6 and len([i for i in kept if i < 400]) >= 392
    assert 1004 not in kept and 1000 not in kept and 1001 not in kept and {1002, 1003} <= kept
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    single = {r.doc_id for r in corpus_pipeline.keep_one_of_each(spark, docs, str(tmp_path)).collect()}
    assert 1 in single and 1005 not in single
    cut = {r.doc_id: r.text for r in corpus_pipeline.cut_repeated_passages(spark, docs, str(tmp_path)).collect()}
    assert passage not in cut[1002] and cut[1002].startswith(text(8032, 50)) and cut[5] == texts[5]


def test_odd_rows_and_empty_tables(spark, tmp_path):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    same = text(3, 60)
    rows = [(1, same, "en", "a", 1), (1, same, "en", "a", 1), (None, same, None, None, None), (2, same, "en", "b", 1),
            (None, None, None, None, None), (3, text(4, 60), "en", "a", 1), (4, "", "en", "a", 0)]
    none = spark.createDataFrame([], schema)
    none.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("b", text(4, 60))], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
    docs = spark.createDataFrame(rows, schema)
    ids = lambda stage: sorted(r.doc_id or 0 for r in stage(spark, docs, str(tmp_path)).collect())
    assert ids(corpus_pipeline.keep_one_of_each) == [0, 0, 1, 1, 3, 4]
    assert ids(corpus_pipeline.drop_benchmark_texts) == [0, 0, 1, 1, 2, 4]
    assert ids(corpus_pipeline.cut_repeated_passages) == [0, 0, 1, 1, 2, 3, 4]
    assert ids(corpus_pipeline.pack) == [0, 1, 1, 2, 3]
