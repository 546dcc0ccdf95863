"""Near-duplicate vectors by an exact metric range join."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from tripwright.llm.components import connected_components
from tripwright.llm.storage import written

#: Rows that a cell of one label should have, and the most pivots there can be.
CELL_ROWS, MOST_PIVOTS = 2000, 1024
#: Larger cells are stored and compared in blocks of about so many rows.
BLOCK_ROWS = 2000
#: Coordinates are rounded to this fraction to choose a cell. Their products then add up
#: without rounding, so a vector gets the same cell however its rows are batched.
GRID = 2.0 ** 25
BLOCK_SCHEMA = "label string, cell int, part int, ids binary, copies binary, vectors binary, near array<int>"


def _units(values: np.ndarray) -> np.ndarray:
    """Each row scaled to length 1 in double precision."""
    values = values.astype(np.float64)
    values /= np.abs(values).max(1, keepdims=True)
    return values / np.sqrt(np.einsum("ij,ij->i", values, values))[:, None]


def _usable(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows with a label and a direction, by length of vector: their places and values."""
    lengths = pc.fill_null(pc.list_value_length(batch.column("vector")), 0).to_numpy(False)
    flat = batch.column("vector").flatten().to_numpy(False)  # nulls become NaN
    starts, labelled = np.cumsum(lengths) - lengths, batch.column("label").is_valid().to_numpy(False)
    for length in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(labelled & (lengths == length))
        values = flat[starts[rows][:, None] + np.arange(length)]
        fits = np.isfinite(values).all(1) & values.any(1)
        if fits.any():
            yield rows[fits], values[fits] + 0  # no negative zeros


def _nearest(values: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The cell of each vector: its nearest pivot, or a negative number for each other length."""
    if values.shape[1] != pivots.shape[1]:
        return np.full(len(values), -values.shape[1])
    grid = np.rint(pivots * GRID).T
    return np.concatenate([(np.rint(_units(values[k:k + 1024]) * GRID) @ grid).argmax(1)
                           for k in range(0, len(values), 1024)])


def _in_reach(units: np.ndarray, cell: int, others: np.ndarray, pivots: np.ndarray, reach: float) -> np.ndarray:
    """Whether each vector of a cell can have a partner in each of the other cells.

    By the triangle inequality, a partner is no nearer than the plane between the pivots.
    """
    apart = np.sqrt(np.maximum(2 - 2 * pivots[others] @ pivots[cell], 0))
    beyond = 2 * (units @ pivots[cell])[:, None] - 2 * units @ pivots[others].T
    return beyond <= 2 * apart * reach + 1e-4  # more than the rounding of cells can shift


def _keys(pivots: np.ndarray):
    """Name each row's vector by a digest and its cell; null if it links with nothing."""
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, cells = np.full(batch.num_rows, None, object), np.zeros(batch.num_rows, np.int32)
            for rows, values in _usable(batch):
                cells[rows] = _nearest(values, pivots)
                digests[rows] = [hashlib.blake2b(v.tobytes(), digest_size=16).digest() for v in values]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), pa.array(digests, pa.binary()),
                                              pa.array(cells)], names=["id", "label", "digest", "cell"])
    return keys


def _distinct_vectors(pivots: np.ndarray):
    """The vectors with their digest and cell, each once in a task."""
    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            labels = batch.column("label").to_pylist()
            for rows, values in _usable(batch):
                out = []
                for row, value, cell in zip(rows, values, _nearest(values, pivots).tolist(), strict=True):
                    stored = value.tobytes()
                    digest = hashlib.blake2b(stored, digest_size=16).digest()
                    if (labels[row], digest) not in seen:
                        seen.add((labels[row], digest))
                        out.append((labels[row], cell, digest, stored))
                if out:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*out), (pa.string(), pa.int32(), pa.binary(), pa.binary()))],
                        names=["label", "cell", "digest", "vector"])
    return distinct


def _packer(pivots: np.ndarray, reach: float, kind: type):
    """Make one row of a block's vectors, with the cells that any of them can reach."""
    def pack(key: tuple, classes: pa.Table, vectors: pa.Table) -> pa.Table:
        label, cell, part = (k.as_py() for k in key)
        stored = dict(zip(vectors["digest"].to_pylist(), vectors["vector"].to_pylist(), strict=True))
        own = [stored[d] for d in classes["digest"].to_pylist()]
        if not own:  # vectors of rows without an id
            return pa.table([[]] * 7, names=["label", "cell", "part", "ids", "copies", "vectors", "near"])
        near = [cell]
        if cell >= 0:
            units = _units(np.frombuffer(b"".join(own), kind).reshape(len(own), -1))
            near = np.flatnonzero(_in_reach(units, cell, np.arange(len(pivots)), pivots, reach).any(0)).tolist()
        return pa.table({"label": [label], "cell": pa.array([cell], pa.int32()), "part": pa.array([part], pa.int32()),
                         "ids": [classes["first"].to_numpy().tobytes()],
                         "copies": [classes["copies"].to_numpy().tobytes()], "vectors": [b"".join(own)],
                         "near": pa.array([near], pa.list_(pa.int32()))})
    return pack


def _near(a: np.ndarray, b: np.ndarray, least: float) -> np.ndarray:
    """Which cosines are ``least`` or more; those too close for single precision decide in double."""
    cosines, doubt = a.astype(np.float32) @ b.astype(np.float32).T, 1e-6 * (8 + a.shape[1])
    if (np.abs(cosines - least) <= doubt).any():
        cosines = a @ b.T
    return cosines >= least


def _linker(pivots: np.ndarray, reach: float, least: float, kind: type):
    """Count the links between two blocks and link what is connected."""
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in range(batch.num_rows):
                row = {name: batch.column(name)[pair].as_py() for name in batch.schema.names}
                same = (row["cell"], row["part"]) == (row["cell2"], row["part2"])
                sides = []
                for end, other in (("", "2"), ("2", "")):
                    ids, copies = (np.frombuffer(row[c + end], np.int64) for c in ("ids", "copies"))
                    units = _units(np.frombuffer(row["vectors" + end], kind).reshape(len(ids), -1))
                    if row["cell"] != row["cell2"]:
                        fits = _in_reach(units, row["cell" + end], np.array([row["cell" + other]]), pivots, reach)[:, 0]
                        ids, copies, units = ids[fits], copies[fits], units[fits]
                    sides.append((ids, copies, units))
                (a, a_copies, a_units), (b, b_copies, b_units) = sides
                if not len(a) or not len(b):
                    continue
                near = _near(a_units, b_units, least)
                if same:
                    np.fill_diagonal(near, True)
                left, right = near.any(1), near.any(0)
                if not left.any():
                    continue
                near = near[left][:, right]
                a, a_copies, b, b_copies = a[left], a_copies[left], b[right], b_copies[right]
                to_a, to_b, before = a, b, None
                while before is None or (before != to_a).any():
                    before = to_a
                    to_b = np.minimum(to_b, np.where(near, to_a[:, None], to_a.max()).min(0))
                    to_a = np.minimum(to_a, np.where(near, to_b, to_b.max()).min(1))
                found = [(a, near @ b_copies, to_a)] + ([] if same else [(b, a_copies @ near, to_b)])
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)],
                                                 names=["id", "links", "to"])
    return link


def _pivots(rows: DataFrame) -> np.ndarray:
    """Unit vectors drawn from the rows, as many as the largest label needs for its cells."""
    given = rows.where("label is not null and vector is not null")
    largest, total = given.groupBy("label").count().agg(F.max("count"), F.sum("count")).first()
    wanted = min(MOST_PIVOTS, -(-(largest or 0) // CELL_ROWS)) or 1
    number = F.xxhash64("vector")
    drawn = (given.where(F.pmod(number, F.lit(max(1, (total or 0) // (8 * wanted)))) == 0)
             .groupBy(number.alias("number")).agg(F.first("vector").alias("vector"), F.first("label").alias("label"))
             .orderBy("number").limit(wanted).toArrow())
    found = [_units(values) for batch in drawn.to_batches() for _, values in _usable(batch)]
    return max(found, key=len, default=np.zeros((1, 1)))


def similar_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    label_col: str = "label", least_cosine: float = 0.93) -> DataFrame:
    """Link vectors of equal labels whose cosine is ``least_cosine`` or more.

    Returns ``id_col``, ``n_links`` (other vectors linked directly), ``component_id``
    (the smallest id that links lead to) and ``kept`` (the vector has that id).

    Pivots divide the vectors into cells, stored in blocks of one row each. By the
    triangle inequality only vectors near a cell's border can have a partner beyond it,
    so a block meets those of its own cell and of cells in reach, and no link is lost.
    Blocks meet by being read again, not by being copied: the space needed grows with
    the vectors, not with their pairs. Equal vectors are compared once and counted as
    often as they occur. Each meeting returns counts and one link per vector, never pairs.

    Vectors without a label, with a null or non-finite component or without a
    direction link with nothing; neither do vectors of different lengths. Rows with a
    null id are returned, kept and never linked.
    """
    single = isinstance(vectors.schema[vector_col].dataType.elementType, FloatType)
    kind, reach = np.float32 if single else np.float64, float(np.sqrt(2 - 2 * least_cosine))
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"),
                          F.col(vector_col).cast("array<float>" if single else "array<double>").alias("vector"))
    pivots = _pivots(rows)
    keys = written(rows.mapInArrow(_keys(pivots), "id long, label string, digest binary, cell int"), "keys")
    usable = keys.where("id is not null and digest is not null")
    classes = written(usable.groupBy("label", "digest", "cell").agg(
        F.min("id").alias("first"), F.count_distinct("id").alias("copies")), "classes")

    parts = classes.groupBy("label", "cell").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("parts"))
    place = ["label", "cell", F.pmod(F.xxhash64("digest"), F.col("parts")).cast("int").alias("part")]
    distinct = rows.where("id is not null").mapInArrow(
        _distinct_vectors(pivots), "label string, cell int, digest binary, vector binary")
    blocks = written(
        classes.join(parts, ["label", "cell"]).select(*place, "digest", "first", "copies")
        .groupBy("label", "cell", "part")
        .cogroup(distinct.join(parts, ["label", "cell"]).select(*place, "digest", "vector").groupBy("label", "cell", "part"))
        .applyInArrow(_packer(pivots, reach, kind), BLOCK_SCHEMA), "blocks")
    others = blocks.select(*(F.col(c).alias(f"{c}2") for c in blocks.columns))
    meeting = F.expr("label = label2 and (cell < cell2 or cell = cell2 and part <= part2)"
                     " and array_contains(near, cell2) and array_contains(near2, cell)")
    links = written(blocks.join(others.hint("shuffle_replicate_nl"), meeting)
                    .drop("label", "label2", "near", "near2")
                    .mapInArrow(_linker(pivots, reach, least_cosine, kind), "id long, links long, to long"), "links")

    counts = links.groupBy("id").agg((F.sum("links") - 1).alias("n_links")).withColumnRenamed("id", "first")
    components = connected_components(links.select(F.col("id").alias("a"), F.col("to").alias("b")))
    members = (usable.join(classes.drop("cell"), ["label", "digest"]).join(counts, "first")
               .join(components, F.col("first") == F.col("node"), "left")
               .groupBy("id").agg(F.max("n_links").alias("n_links"),
                                  F.min(F.coalesce("component", "first")).alias("component")))
    return (keys.select("id").join(members, "id", "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True))))


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of all embeddings."""
    return similar_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
