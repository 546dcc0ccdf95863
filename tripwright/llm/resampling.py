"""Documents drawn so that they resemble a target: importance weights from hashed word runs."""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tripwright.llm.storage import written
from tripwright.llm.words import LOWER, PUNCTUATION, buffer_of, text_parts, word_spans

BUCKETS, LONGEST_RUN = 10_000, 3
#: Ranks that the quantile sketch returns are off by at most one in so many rows.
SKETCH_ACCURACY = 10_000
#: Longer words are rare and go through zlib one by one.
ARRAY_WORD_BYTES = 64

BYTE_TABLE = np.arange(256, dtype=np.uint32)
for _ in range(8):
    BYTE_TABLE = (BYTE_TABLE >> np.uint32(1)) ^ np.where(BYTE_TABLE & 1, 0xEDB88320, 0).astype(np.uint32)
SPACE = np.uint32(zlib.crc32(b" "))


def _looked_up(tables: np.ndarray, values: np.ndarray) -> np.ndarray:
    return (tables[0][values & 255] ^ tables[1][values >> 8 & 255]
            ^ tables[2][values >> 16 & 255] ^ tables[3][values >> 24])


def _zero_tables() -> list[np.ndarray]:
    """What 1, 2, 4, ... zero bytes do to a CRC-32, as a table for each of its bytes."""
    values = np.arange(256, dtype=np.uint32) << np.uint32([[0], [8], [16], [24]])
    tables = [(values >> np.uint32(8)) ^ BYTE_TABLE[values & 255]]
    while len(tables) < 40:
        tables.append(_looked_up(tables[-1], tables[-1]))
    return tables


ZERO_TABLES = _zero_tables()


def _joined(first: np.ndarray, second: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 of two strings put together, from those of each and the second one's length."""
    first = first.copy()
    for k in range(int(lengths.max(initial=0)).bit_length()):
        some = np.flatnonzero(lengths >> k & 1)
        first[some] = _looked_up(ZERO_TABLES[k], first[some])
    return first ^ second


def _word_checksums(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    order = np.argsort(-lengths, kind="stable")
    at, size = starts[order], lengths[order]
    state = np.full(len(at), 0xFFFFFFFF, np.uint32)
    long = int(np.searchsorted(-size, -ARRAY_WORD_BYTES))
    for k in range(int(size[long]) if long < len(size) else 0):
        to = int(np.searchsorted(-size, -k))  # words of more than k bytes come first
        state[long:to] = (state[long:to] >> np.uint32(8)) ^ BYTE_TABLE[
            (state[long:to] ^ data[at[long:to] + k]) & np.uint32(255)]
    state = ~state
    for k in range(long):
        state[k] = zlib.crc32(data[at[k]:at[k] + size[k]])
    checksums = np.empty_like(state)
    checksums[order] = state
    return checksums


def run_checksums(texts: pa.Array, longest: int = LONGEST_RUN
                  ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each run length, the rows of all its runs and the CRC-32 of each run.

    A run is consecutive words of one text, lower-cased and joined by one space.
    """
    buf, bounds = buffer_of(texts)
    spans = [x[:2] for x in word_spans(buf, bounds, PUNCTUATION)] or [np.zeros((2, 0), np.int64)]
    starts, ends = (np.concatenate([x[k] for x in spans]) for k in (0, 1))
    row = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(starts, bounds)))
    lengths = ends - starts
    words = runs = _word_checksums(LOWER[buf], starts, lengths)
    for k in range(longest):
        if k:
            spaced = _joined(runs[:-1], SPACE, np.ones(max(0, len(runs) - 1), np.int64))
            runs = _joined(spaced, words[k:], lengths[k:])
        inside = row[:len(runs)] == row[k:]
        yield row[:len(runs)][inside], runs[inside]


def _counter(buckets: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(buckets, np.int64)
        for batch in text_parts(batches):
            for _, runs in run_checksums(batch.column("text")):
                totals += np.bincount(runs % np.uint32(buckets), minlength=buckets)
        filled = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(totals[filled])], names=["bucket", "n"])
    return count


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many word runs of the column ``text`` fall into each bucket."""
    counts = np.zeros(buckets, np.int64)
    for bucket, n in (texts.mapInArrow(_counter(buckets), "bucket long, n long")
                      .groupBy("bucket").agg(F.sum("n")).collect()):
        counts[bucket] = n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target and the source."""
    s_all, t_all = float(source.sum() + len(source)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1.0) * s_all / ((s + 1.0) * t_all)))
                     for s, t in zip(source.tolist(), target.tolist(), strict=True)], np.int64)


def _weigher(gains: np.ndarray):
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_parts(batches):
            n = batch.num_rows
            words, features, weight = None, np.zeros(n, np.int64), np.zeros(n, np.int64)
            for rows, runs in run_checksums(batch.column("text")):
                count = np.bincount(rows, minlength=n)
                words = count if words is None else words
                features += count
                sums = np.concatenate([[0], np.cumsum(gains[runs % np.uint32(len(gains))])])
                ends = np.cumsum(count)
                weight += sums[ends] - sums[ends - count]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(words), pa.array(features), pa.array(weight)],
                names=["id", "n_words", "n_features", "weight"])
    return weigh


def _noise(seed: int) -> Column:
    """Gumbel noise in thousandths, fixed by the seed and the row's id."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit("")))
    number = F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("long")
    return F.floor(-1000 * F.log(-F.log((number + 0.5) / 4294967296.0))).cast("long")


ORDER = (F.desc, "score"), (F.asc_nulls_first, "id"), (F.asc, "row")


def _numbered(rows: DataFrame) -> DataFrame:
    """Add ``rank`` from 1: highest score first, then smallest id. No task sees all rows."""
    order = [way(name) for way, name in ORDER]
    # The id that Spark gives a row holds its partition and its place in there.
    placed = written(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                     .withColumn("place", F.monotonically_increasing_id()), "ranked")
    part = F.shiftright("place", 33)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy(part.alias("part")).count().select(
        "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    return (placed.withColumn("part", part).join(F.broadcast(starts), "part")
            .withColumn("rank", F.col("start") + F.col("place").bitwiseAND((1 << 33) - 1) + 1)
            .select(*rows.columns, "rank"))


def _cutoff(rows: DataFrame, total: int, drawn: int):
    """The last row drawn if the ``drawn`` highest scores of ``total`` rows are.

    A quantile sketch brackets its score. Exact counts above and inside the bracket
    tell whether the row lies there; if not, the bracket is widened. Only rows inside
    are sorted.
    """
    slack = 2 / SKETCH_ACCURACY
    while True:
        share = 1 - drawn / total
        low, high = rows.agg(F.percentile_approx(
            "score", [max(0.0, share - slack), min(1.0, share + slack)], SKETCH_ACCURACY)).first()[0]
        above, inside = rows.agg(F.count_if(F.col("score") > high),
                                 F.count_if(F.col("score").between(low, high))).first()
        if above < drawn <= above + inside:
            bracket = _numbered(rows.where(F.col("score").between(low, high)))
            return bracket.where(F.col("rank") == drawn - above).first()
        slack *= 8


def importance_sample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20,
                      seed: int = 42, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Draw ``percent`` of the documents, those like the texts of ``target`` more often.

    Returns a row per document: ``id_col``, ``n_words``, ``n_features`` (its runs of one
    to three words), ``weight`` (log importance in thousandths), ``score`` (weight and
    noise) and ``rank`` from 1 among the drawn documents, null for the others. Taking the
    highest noisy weights draws without replacement in proportion to importance.

    Only documents of at least ``least_words`` words are counted and drawn. Null and empty
    texts have no features and weight 0. Rows with a null or repeated id stay rows of their
    own; rows of one id and text have one score and next ranks. ``target`` needs only
    ``text_col``; if it is empty, its shares are even.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    gains = bucket_gains(bucket_counts(docs.select("text")),
                         bucket_counts(target.select(F.col(text_col).cast("string").alias("text"))))
    scored = written(docs.mapInArrow(_weigher(gains), "id long, n_words long, n_features long, weight long")
                     .withColumn("score", F.col("weight") + _noise(seed))
                     .withColumn("row", F.monotonically_increasing_id()), "scored")
    able = F.col("n_words") >= least_words
    total = scored.where(able).count()
    drawn = total * percent // 100
    chosen = F.lit(False)
    if drawn:
        last = _cutoff(scored.where(able), total, drawn)
        place = F.struct(-F.col("score"), "id", "row")
        chosen = able & (place <= F.struct(*[F.lit(x).cast("long") for x in (-last.score, last.id, last.row)]))
    ranked = _numbered(scored.where(chosen)).unionByName(
        scored.where(~chosen).withColumn("rank", F.lit(None).cast("long")))
    return ranked.select(F.col("id").alias(id_col), "n_words", "n_features", "weight", "score", "rank")


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a twentieth of all documents, weighted by their likeness to the benchmark."""
    docs, items = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark"))
    return importance_sample(docs, items).drop("n_words")
