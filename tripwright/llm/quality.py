"""Text quality by ordinal regression on graded ratings."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tripwright.llm.storage import written
from tripwright.llm.words import LOWER, PUNCTUATION, buffer_of, mix, text_parts, word_spans

FEATURE_BITS = 23
#: Longer words also count by their first bytes, which inflected forms share.
STEM_BYTES = 5
#: Rated documents that the classifier is fitted on, at most; the sample is drawn by id.
FITTED_ROWS = 30_000
#: A feature gets a weight if it is in so many fitted documents and their mean grade is
#: so many standard errors from that of all.
LEAST_ROWS, LEAST_ERRORS = 8, 5
#: Features with a weight, at most; those furthest from the mean come first.
MOST_FEATURES = 50_000
STEPS, STEP_SIZE, DECAY = 300, 0.3, 0.1

#: Kinds of bytes: letters (also those outside ASCII), digits, white space, . and ,; the rest.
KINDS = np.full(256, 4, np.uint8)
KINDS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = 0
KINDS[48:58] = 1
KINDS[[9, 10, 11, 12, 13, 32]] = 2
KINDS[[44, 46]] = 3


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and hashed feature of everything a text holds, each once per text.

    Features are the words and their stems, how often a word repeats the one before it, and the
    shares of the kinds of bytes, both in coarse steps. Texts without words have none.
    """
    buf, bounds = buffer_of(texts)
    n, found = len(texts), list(word_spans(buf, bounds, PUNCTUATION))
    starts, ends, words = (np.concatenate([x[k] for x in found] or [np.zeros(0, kind)])
                           for k, kind in enumerate((np.int64, np.int64, np.uint64)))
    at = np.searchsorted(starts, bounds)
    rows = np.repeat(np.arange(n), np.diff(at))
    repeats = np.zeros(n, np.int64)
    same = np.flatnonzero((words[1:] == words[:-1]) & (rows[1:] == rows[:-1]))
    np.add.at(repeats, rows[same], 1)
    shares = [repeats / np.maximum(np.diff(at), 1)]
    for kind in range(5):
        of_kind = np.concatenate([[0], np.cumsum(KINDS[buf] == kind)])[bounds]
        shares.append(np.diff(of_kind) / np.maximum(np.diff(bounds), 1))
    filled = np.flatnonzero(np.diff(at))
    steps = np.stack([np.sqrt(s[filled]) * 12 for s in shares], 1).astype(np.int64)
    steps += np.arange(len(shares)) * 16
    mask = (1 << FEATURE_BITS) - 1
    longer = np.flatnonzero(ends - starts > STEM_BYTES)
    stems = np.zeros(len(longer), np.uint64)
    for k in range(STEM_BYTES):
        stems = stems << np.uint64(8) | LOWER[buf[starts[longer] + k]]
    hashes = np.concatenate([words, mix(stems)]) >> np.uint64(64 - FEATURE_BITS)
    keys = np.concatenate([np.concatenate([rows, rows[longer]]) << FEATURE_BITS | hashes.astype(np.int64),
                           (filled[:, None] << FEATURE_BITS | steps).ravel()])
    keys = np.unique(keys)
    return keys >> FEATURE_BITS, keys & mask


def _featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_parts(batches):
        rows, found = features(batch.column("text"))
        bounds = np.searchsorted(rows, np.arange(batch.num_rows + 1)).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch.column("grade"), pa.ListArray.from_arrays(bounds, pa.array(found.astype(np.int32)))],
            names=["grade", "features"])


def _selector(used: np.ndarray):
    """Keep only the features in ``used``."""
    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("features")
            found = lists.flatten().to_numpy(False)
            kept = np.isin(found, used)
            ends = np.concatenate([[0], np.cumsum(pa.compute.list_value_length(lists).to_numpy(False))])
            bounds = np.concatenate([[0], np.cumsum(kept)])[ends].astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("grade"), pa.ListArray.from_arrays(bounds, pa.array(found[kept]))], schema=batch.schema)
    return select


def _logistic(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class GradeModel:
    """Cumulative-link regression: P(grade > k) = logistic(weights * text - threshold k)."""

    def __init__(self, weights: np.ndarray, thresholds: np.ndarray):
        self.weights, self.thresholds = weights, thresholds

    @classmethod
    def fit(cls, grades: np.ndarray, rows: np.ndarray, found: np.ndarray, levels: int) -> GradeModel:
        """Fit by gradient steps on the likelihood of the grades, all rows in each step."""
        kinds, found = np.unique(found, return_inverse=True)
        size = len(kinds)
        weights = np.zeros(size)
        above = grades[:, None] > np.arange(levels - 1)
        share = np.clip(above.mean(0), 1e-3, 1 - 1e-3) if len(grades) else np.full(levels - 1, 0.5)
        thresholds = -np.log(share / (1 - share))
        state = np.zeros((2, size + levels - 1))
        for step in range(1, STEPS + 1 if len(grades) else 1):
            score = np.bincount(rows, weights[found], len(grades))
            tail = np.column_stack([np.ones(len(grades)), _logistic(score[:, None] - thresholds),
                                    np.zeros(len(grades))])
            here, row = np.maximum(1e-9, -np.diff(tail)), np.arange(len(grades))
            slope = tail * (1 - tail)
            high, low = slope[row, grades], slope[row, grades + 1]
            own = here[row, grades]
            pull = (low - high) / own
            edge = np.zeros((len(grades), levels + 1))
            edge[row, grades] += high / own
            edge[row, grades + 1] -= low / own
            gradient = np.concatenate([np.bincount(found, pull[rows], size) + DECAY * weights,
                                       edge[:, 1:-1].sum(0)])
            state[0] += 0.1 * (gradient - state[0])
            state[1] += 0.01 * (gradient ** 2 - state[1])
            move = STEP_SIZE * (state[0] / (1 - 0.9 ** step)) / (
                np.sqrt(state[1] / (1 - 0.99 ** step)) + 1e-8) / np.sqrt(step)
            weights -= move[:size]
            thresholds = np.maximum.accumulate(thresholds - move[size:])
        spread = np.zeros(1 << FEATURE_BITS, np.float32)
        spread[kinds] = weights
        return cls(spread, thresholds)

    def tails(self, texts: pa.Array) -> np.ndarray:
        """P(grade > k) for each text and each k below the highest grade."""
        rows, found = features(texts)
        score = np.bincount(rows, self.weights[found], len(texts))
        return _logistic(score[:, None] - self.thresholds)


def fit_grades(docs: DataFrame, ratings: DataFrame, levels: int, id_col: str = "doc_id",
               rows: int = FITTED_ROWS) -> GradeModel:
    """Fit on at most ``rows`` documents of ``ratings`` (``id_col`` and ``grade`` from 0).

    Spark counts the features and screens them by how far the grades of their texts are
    from the mean. The driver gets only those that pass, so its memory does not grow
    with the texts' length.
    """
    sample = (ratings.where(F.col("grade").between(0, levels - 1) & F.col(id_col).isNotNull())
              .select(F.col(id_col).alias("id"), F.col("grade").cast("int").alias("grade"))
              .orderBy(F.xxhash64("id"), "id", "grade").limit(rows))
    texts = (docs.select(F.col(id_col).alias("id"), "text").join(F.broadcast(sample), "id")
             .select("grade", "text"))
    rated = written(texts.mapInArrow(_featured, "grade int, features array<int>"), "rated")
    mean, spread = rated.agg(F.avg("grade"), F.stddev_pop("grade")).first()
    errors = F.abs(F.sum((F.col("grade") - (mean or 0.0)) / max(spread or 0.0, 1e-9))) / F.sqrt(F.count("*"))
    used = np.array([r[0] for r in rated.select("grade", F.explode("features").alias("feature"))
                     .groupBy("feature").agg(F.count("*").alias("n"), errors.alias("errors"))
                     .where((F.col("n") >= LEAST_ROWS) & (F.col("errors") >= LEAST_ERRORS))
                     .orderBy(F.desc("errors"), "feature").limit(MOST_FEATURES).collect()], np.int32)
    table = rated.mapInArrow(_selector(used), rated.schema).toArrow().combine_chunks()
    lists = table["features"].combine_chunks()
    lists = lists if isinstance(lists, pa.ListArray) else pa.concat_arrays(lists.chunks)
    lengths = pa.compute.list_value_length(lists).to_numpy(False)
    return GradeModel.fit(table["grade"].to_numpy(), np.repeat(np.arange(len(lists)), lengths),
                          lists.flatten().to_numpy(False), levels)


def grade_texts(docs: DataFrame, model: GradeModel, text_col: str = "text",
                least_chance: float = 0.5) -> DataFrame:
    """Add the expected grade and the chance of the highest grade to every row.

    New columns are ``expected_grade``, ``top_chance`` and ``kept`` (the chance is at
    least ``least_chance``); they replace columns of these names. Null and empty texts
    have no features and get the grades' overall shares. Nothing else changes.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("expected_grade", "top_chance", "kept")

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_parts(batches, text_col):
            tails = shared.value.tails(batch.column(text_col))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(tails.sum(1)), pa.array(tails[:, -1])],
                names=[*batch.schema.names, "expected_grade", "top_chance"])

    schema = StructType([*docs.schema.fields, StructField("expected_grade", DoubleType()),
                         StructField("top_chance", DoubleType())])
    return docs.mapInArrow(grade, schema).withColumn("kept", F.col("top_chance") >= least_chance)


def rated_grades(labels: DataFrame) -> DataFrame:
    """Grades from two ratings: 0 for junk, 1 for toxic, 2 for clean text.

    A text that is not junk gets no grade while its toxicity is unknown.
    """
    grade = (F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1)
             .when((F.col("quality") == 1) & (F.col("toxic") == 0), 2))
    return labels.select("doc_id", grade.alias("grade")).where("grade is not null")


def document_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Grade all documents with a model of the rated ones."""
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    model = fit_grades(docs, rated_grades(labels), 3)
    return grade_texts(docs.select("doc_id", "text"), model).drop("text")
