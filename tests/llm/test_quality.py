"""Grades of held-out texts, and tables without ratings or rows."""

import random

from tripwright.llm.quality import fit_grades, grade_texts, rated_grades


def _text(grade, seed):
    draw = random.Random(seed)
    kinds = {0: ["buy", "click", "!!!", "$$$", "now"], 1: ["awful", "nasty"], 2: ["river", "history"]}[grade]
    return " ".join(draw.choice(kinds) if draw.random() < 0.2 else f"w{draw.randrange(300)}" for _ in range(60))


def test_held_out_texts_get_their_grade(spark):
    grades = {i: i % 3 for i in range(1200)}
    docs = spark.createDataFrame([(i, _text(g, i), "kept") for i, g in grades.items()], "doc_id long, text string, grade string")
    ratings = spark.createDataFrame([(i, g) for i, g in grades.items() if i < 900], "doc_id long, grade int")
    got = grade_texts(docs, fit_grades(docs, ratings, 3)).where("doc_id >= 900").collect()
    right = sum(r.kept == (grades[r.doc_id] == 2) for r in got)
    assert right >= 0.97 * len(got)
    assert sum(round(r.expected_grade) == grades[r.doc_id] for r in got) >= 0.9 * len(got)
    assert {r.grade for r in got} == {"kept"}


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, None, 1), (1, "", 1), (None, "?!", 1), (2, "w " * 90_000, 1)],
                                 "doc_id long, text string, kept int")
    labels = spark.createDataFrame([(1, 1, 0), (2, None, None), (3, 0, 1), (None, 1, 1)],
                                   "doc_id long, quality int, toxic int")
    for own in (labels, labels.limit(0)):
        model = fit_grades(docs, rated_grades(own), 3)
        assert all(0 <= r.top_chance <= 1 for r in grade_texts(docs, model).collect())
        assert grade_texts(docs.limit(0), model).count() == 0


def test_unknown_toxicity_is_no_grade(spark):
    labels = spark.createDataFrame([(1, 1, None), (2, 0, None), (3, 1, 0), (4, 1, 1), (5, None, 1), (6, None, 0)],
                                   "doc_id long, quality int, toxic int")
    assert {r.doc_id: r.grade for r in rated_grades(labels).collect()} == {2: 0, 3: 2, 4: 1, 5: 1}
