"""Long strings that occur more than once in a corpus, found and removed."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.llm.storage import written
from tripwright.llm.suffixes import SuffixOrder, ranges
from tripwright.llm.words import BYTE_VALUES, LOWER, _powers, buffer_of, mix, text_parts

REPEAT_BYTES = 200
#: An anchor stands for this many bytes; every repeated string contains one.
ANCHOR_BYTES = 100
BLOCK_BYTES, BUCKET_BYTES = 2 << 20, 1 << 21

#: A value per byte, upper case apart from lower.
VALUES = np.where(LOWER == np.arange(256), BYTE_VALUES, mix(BYTE_VALUES))


class Anchors:
    """The anchor of each string of ``REPEAT_BYTES`` in a few texts.

    It is the place with the smallest hash among those whose bytes lie in the string,
    the first of equals. So equal strings have equal anchors, wherever they stand, and
    neighbours mostly share theirs.
    """

    def __init__(self, texts: pa.Array):
        self.buf, self.bounds = buffer_of(texts)
        n = len(self.buf)
        up, down = _powers(n + 1)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(VALUES[self.buf] * up[:n], out=sums[1:])
        size = max(0, n - ANCHOR_BYTES + 1)
        self.hashes = mix((sums[ANCHOR_BYTES:ANCHOR_BYTES + size] - sums[:size]) * down[:size])
        self.starts = self._starts()
        self.places = self._places() if len(self.starts) else self.starts

    def _starts(self) -> np.ndarray:
        """Places where a whole string lies inside one text."""
        inside = np.zeros(len(self.buf) + 1, np.int32)
        ends = np.maximum(self.bounds[:-1], self.bounds[1:] - REPEAT_BYTES + 1)
        np.add.at(inside, self.bounds[:-1], 1)
        np.add.at(inside, ends, -1)
        return np.flatnonzero(np.cumsum(inside))

    def _places(self) -> np.ndarray:
        hashes, starts = self.hashes, self.starts
        span = REPEAT_BYTES - ANCHOR_BYTES + 1
        low = np.uint64((1 << 24) - 1)
        keys = np.full(-(-len(hashes) // span) * span, ~np.uint64(0))
        keys[:len(hashes)] = hashes & ~low | np.arange(len(hashes), dtype=np.uint64) & low
        rows = keys.reshape(-1, span)
        ahead = np.minimum.accumulate(rows, 1).ravel()
        behind = np.minimum.accumulate(rows[:, ::-1], 1)[:, ::-1].ravel()
        least = np.minimum(behind[starts], ahead[starts + span - 1])
        return starts + ((least - starts.astype(np.uint64)) & low).astype(np.int64)


def _anchored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_parts(batches, size=BLOCK_BYTES):
        anchors = Anchors(batch.column("text"))
        places = anchors.places[np.flatnonzero(np.diff(anchors.places, prepend=-1))]
        at = np.searchsorted(places, anchors.bounds).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("sha"), pa.array(np.diff(anchors.bounds)),
             pa.ListArray.from_arrays(at, pa.array(anchors.hashes[places].view(np.int64)))],
            names=["id", "sha", "n_bytes", "anchors"])


def _distinct(data: np.ndarray, sizes: np.ndarray):
    """Number the different runs in order of appearance: first of each, number of each, copies."""
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    runs = pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    numbers = runs.dictionary_encode().indices.to_numpy()
    return np.unique(numbers, return_index=True)[1], numbers, np.bincount(numbers)


class Runs:
    """Neighbouring strings of a block that share an anchor found elsewhere too.

    A run holds the bytes of all its strings once. Equal runs are kept once, and each
    goes to the bucket of its anchor, where all strings equal to its own must arrive.
    """

    def __init__(self, table: pa.Table, buckets: int):
        anchors = Anchors(table["text"].combine_chunks())
        shared = np.unique(pa.compute.list_flatten(table["anchors"]).to_numpy()).view(np.uint64)
        chosen = np.isin(anchors.hashes[anchors.places], shared)
        self.buf, self.bounds, self.starts = anchors.buf, anchors.bounds, anchors.starts[chosen]
        places = anchors.places[chosen]
        first = np.flatnonzero(np.diff(places, prepend=-1))
        self.strings = np.diff(first, append=len(places))
        sizes = self.strings + REPEAT_BYTES - 1
        one, self.numbers, self.copies = _distinct(self.buf[ranges(self.starts[first], sizes)], sizes)
        self.first, self.sizes = self.starts[first][one], sizes[one]
        bucket = (anchors.hashes[places[first][one]] % np.uint64(buckets)).astype(np.int64)
        self.order = np.argsort(bucket, kind="stable")
        self.cuts = np.searchsorted(bucket[self.order], np.arange(buckets + 1))

    def of(self, bucket: int) -> np.ndarray:
        return self.order[self.cuts[bucket]:self.cuts[bucket + 1]]


def _run_sender(buckets: int):
    def send(table: pa.Table) -> pa.Table:
        runs = Runs(table.sort_by("sha"), buckets)
        filled = np.flatnonzero(np.diff(runs.cuts))
        own = [runs.of(k) for k in filled]
        return pa.table({
            "block": pa.array(np.full(len(filled), table["block"][0].as_py()), pa.int64()),
            "bucket": pa.array(filled, pa.int64()),
            "runs": pa.array([runs.buf[ranges(runs.first[k], runs.sizes[k])].tobytes() for k in own], pa.binary()),
            "sizes": pa.array([runs.sizes[k].astype(np.uint16).tobytes() for k in own], pa.binary()),
            "twice": pa.array([np.packbits(runs.copies[k] > 1).tobytes() for k in own], pa.binary())})
    return send


def _sort_bucket(table: pa.Table) -> pa.Table:
    """Sort the suffixes of one bucket's runs; tell each block which of its strings occur again."""
    parts = [np.frombuffer(x.as_buffer(), np.uint16).astype(np.int64) for x in table["sizes"]]
    sizes = np.concatenate(parts)
    data = np.concatenate([np.frombuffer(x.as_buffer(), np.uint8) for x in table["runs"]])
    twice = np.concatenate([np.unpackbits(np.frombuffer(x.as_buffer(), np.uint8), count=len(own))
                            for x, own in zip(table["twice"], parts, strict=True)])
    one, numbers, copies = _distinct(data, sizes)
    copies = copies + np.bincount(numbers, twice)
    data, sizes = data[ranges((np.cumsum(sizes) - sizes)[one], sizes[one])], sizes[one]
    strings = sizes - REPEAT_BYTES + 1
    order = SuffixOrder(data, sizes)
    repeated = order.repeated(ranges(order.first, strings), REPEAT_BYTES) | np.repeat(copies > 1, strings)
    first, bits, at = np.cumsum(strings) - strings, [], 0
    for own in parts:
        mine = numbers[at:at + len(own)]
        bits.append(np.packbits(repeated[ranges(first[mine], strings[mine])]).tobytes())
        at += len(own)
    return pa.table({"block": table["block"], "bucket": table["bucket"], "bits": pa.array(bits, pa.binary())})


def _remover(buckets: int):
    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        table = table.sort_by("sha")
        runs = Runs(table, buckets)
        strings = runs.sizes - REPEAT_BYTES + 1
        first = np.cumsum(strings) - strings
        repeated = np.zeros(int(strings.sum()), bool)
        for bucket, bits in zip(answers["bucket"].to_pylist(), answers["bits"], strict=True):
            own = runs.of(bucket)
            own = ranges(first[own], strings[own])
            repeated[own] = np.unpackbits(np.frombuffer(bits.as_buffer(), np.uint8), count=len(own))
        starts = runs.starts[repeated[ranges(first[runs.numbers], runs.strings)]]
        change = np.zeros(len(runs.buf) + 1, np.int32)
        change[starts] += 1
        change[starts + REPEAT_BYTES] -= 1
        gone = np.cumsum(change[:-1]) > 0
        letter = np.cumsum((runs.buf & 0xC0) != 0x80)
        broken = np.zeros(len(gone) + 1, bool)
        broken[letter[gone]] = True
        whole = ~broken[letter]
        rows = []
        for start, end in zip(runs.bounds[:-1], runs.bounds[1:], strict=True):
            edges = np.flatnonzero(np.diff(gone[start:end], prepend=False, append=False))
            kept = runs.buf[start:end][~gone[start:end]].tobytes()
            text = runs.buf[start:end][whole[start:end]].tobytes()
            rows.append((edges.reshape(-1, 2).tolist(), text, hashlib.sha256(kept).hexdigest()))
        return pa.table({"sha": table["sha"], "spans": pa.array([r[0] for r in rows], pa.list_(pa.list_(pa.int64()))),
                         "kept_text": pa.array([r[1].decode() for r in rows], pa.string()),
                         "kept_sha256": pa.array([r[2] for r in rows], pa.string())})
    return remove


def _sha(text_col: str):
    return F.sha2(F.encode(F.coalesce(F.col(text_col).cast("string"), F.lit("")), "UTF-8"), 256)


def _repeats(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, DataFrame]:
    """The rows' ids and text checksums, and what is repeated in each different text.

    Equal texts of that length repeat as a whole and are looked at once. Of each other
    text, thinly spread anchors are counted first: a string repeats only if the anchor
    inside it does. The remaining strings go to buckets by their anchors, and the
    suffixes of each bucket are sorted on their own.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), _sha(text_col).alias("sha"),
                       F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    rows = written(docs.mapInArrow(_anchored, "id long, sha string, n_bytes long, anchors array<long>"),
                   "anchors")
    texts = rows.groupBy("sha").agg(F.count("*").alias("copies"), F.first("n_bytes").alias("n_bytes"))
    anchored = rows.where(F.size("anchors") > 0).select("sha", "anchors").dropDuplicates(["sha"])
    places = written(anchored.select(F.xxhash64("sha").alias("key"), F.explode("anchors").alias("anchor")),
                     "places")
    # Written, so that the join reads plain shuffles, whose hot anchors Spark splits.
    shared = written(places.groupBy("anchor").count().where("count > 1").select("anchor"), "shared")
    chosen = written(places.join(shared, "anchor").groupBy("key")
                     .agg(F.collect_set("anchor").alias("anchors")), "chosen")
    size = (texts.join(chosen, F.xxhash64("sha") == F.col("key"), "left_semi")
            .agg(F.coalesce(F.sum("n_bytes"), F.lit(0))).first()[0])
    blocks, buckets = -(-size // BLOCK_BYTES) or 1, -(-size // BUCKET_BYTES) or 1
    near = written(docs.withColumn("key", F.xxhash64("sha")).join(chosen, "key")
                   .dropDuplicates(["sha"])
                   .select(F.pmod("key", F.lit(blocks)).alias("block"), "sha", "text", "anchors"), "near")
    answers = written(near.groupBy("block").applyInArrow(
        _run_sender(buckets), "block long, bucket long, runs binary, sizes binary, twice binary")
        .groupBy("bucket").applyInArrow(_sort_bucket, "block long, bucket long, bits binary"), "answers")
    found = near.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        _remover(buckets), "sha string, spans array<array<bigint>>, kept_text string, kept_sha256 string")
    whole = (F.col("copies") > 1) & (F.col("n_bytes") >= REPEAT_BYTES)
    everything = F.array(F.array(F.lit(0).cast("long"), F.col("n_bytes")))
    results = texts.join(found, "sha", "left").select(
        "sha", F.when(whole, everything).otherwise(F.coalesce("spans", F.array().cast("array<array<bigint>>")))
        .alias("spans"), F.when(whole, "").otherwise(F.col("kept_text")).alias("kept_text"),
        F.when(whole, hashlib.sha256().hexdigest()).otherwise(F.coalesce("kept_sha256", "sha"))
        .alias("kept_sha256"))
    return rows.select("id", "sha", "n_bytes"), results


def find_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Bytes of each text covered by a string of 200 bytes that starts elsewhere too.

    Returns ``id_col``, ``n_bytes``, ``spans`` (start and end of each maximal run of
    such bytes) and ``kept_sha256`` of the other bytes. Matches do not cross texts; a
    string may overlap its other occurrence in the same text.

    Null and empty texts have no bytes. Rows with a null or repeated id stay rows.
    """
    rows, results = _repeats(docs, id_col, text_col)
    return rows.join(results.drop("kept_text"), "sha").select(
        F.col("id").alias(id_col), "n_bytes", "spans", "kept_sha256")


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without what ``find_repeats`` finds in ``text_col``; all rows stay.

    A character of which any byte is repeated goes as a whole. A text of nothing but
    repeated strings becomes empty; null stays null.
    """
    _, results = _repeats(docs, id_col, text_col)
    changed = results.where(F.size("spans") > 0).select(F.col("sha").alias("_sha"),
                                                         F.col("kept_text").alias("_kept"))
    return (docs.withColumn("_text_sha", _sha(text_col)).join(changed, F.col("_text_sha") == F.col("_sha"), "left")
            .withColumn(text_col, F.when(F.col("_sha").isNull(), F.col(text_col)).otherwise(F.col("_kept")))
            .select(*docs.columns))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is repeated, and a checksum of the rest."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s[1] - s[0])
    return (find_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
            .select("doc_id", "n_bytes", removed.alias("n_removed"),
                    F.size("spans").cast("long").alias("n_spans"), "kept_sha256"))
