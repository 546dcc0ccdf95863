"""Linked vectors against the cosine of every two."""

import os

import numpy as np

from tests.llm.samples import components
from tripwright.llm import vectors
from tripwright.llm.vectors import similar_vectors

SCHEMA = "vec_id long, embedding array<float>, label string"


def _expected(rows):
    units = {}
    for key, vector, label in rows:
        if label is not None and vector and None not in vector and np.isfinite(vector).all() and any(vector):
            values = np.array(vector, np.float32).astype(np.float64)
            units[key] = (label, values / np.linalg.norm(values))
    links = [(a, b) for a in units for b in units if a < b and units[a][0] == units[b][0]
             and len(units[a][1]) == len(units[b][1]) and units[a][1] @ units[b][1] >= 0.93]
    groups = components([r[0] for r in rows], links)
    return {k: (sum(k in link for link in links), groups[k], groups[k] == k) for k in groups}


def _found(df):
    return {r.vec_id: (r.n_links, r.component_id, r.kept) for r in df.collect()}


def test_links_equal_those_of_all_pairs(spark, monkeypatch):
    draw = np.random.default_rng(1)
    centres = draw.normal(size=(40, 12))
    rows = [(i, (centres[i % 40] + draw.normal(size=12) * 0.22).tolist(), "ab"[i % 3 % 2]) for i in range(600)]
    rows += [(1000 + i, rows[7][1], "a") for i in range(30)]
    rows += [(2000, None, "a"), (2001, [0.0] * 12, "a"), (2002, [None] + [1.0] * 11, "a"), (2003, [float("nan")] * 12, "a"),
             (2004, [float("inf")] * 12, "a"), (2005, rows[7][1], None), (2006, [1.0, 2.0], "a"), (2007, [2.0, 4.0], "a"),
             (2008, [], "a"), (2009, [1e-30] * 12, "a"), (2010, [1e30] * 12, "a")]
    monkeypatch.setattr(vectors, "CELL_ROWS", 40)  # many cells and blocks on few rows
    monkeypatch.setattr(vectors, "BLOCK_ROWS", 25)
    assert _found(similar_vectors(spark.createDataFrame(rows, SCHEMA))) == _expected(rows)


def test_odd_tables(spark):
    assert similar_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(1, [1.0, 0.0], "a", 1), (1, [1.0, 0.0], "a", 1), (None, [1.0, 0.0], "a", 1), (2, [1.0, 0.1], "a", 1)]
    got = similar_vectors(spark.createDataFrame(rows, SCHEMA + ", unit int")).collect()
    assert sorted((r.vec_id or 0, r.component_id or 0) for r in got) == [(0, 0), (1, 1), (1, 1), (2, 1)]


def test_vectors_are_not_stored_once_per_cell(spark, monkeypatch, tmp_path):
    # In random directions every vector is near the border of every cell.
    draw = np.random.default_rng(2)
    rows = [(i, draw.normal(size=64).tolist(), "a") for i in range(1000)]
    monkeypatch.setattr(vectors, "CELL_ROWS", 50)
    monkeypatch.setattr("tripwright.llm.storage.shared_folder", lambda _, label: str(tmp_path / label))
    monkeypatch.setattr(vectors, "connected_components", lambda links: links.selectExpr("a node", "b component"))
    similar_vectors(spark.createDataFrame(rows, SCHEMA))
    stored = sum(os.path.getsize(os.path.join(at, f)) for at, _, files in os.walk(tmp_path) for f in files)
    assert stored < 4 * 1000 * 64 * 4
