"""Near-duplicate documents by min-max hashing, confirmed on full shingle sets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tripwright.llm.components import connected_components
from tripwright.llm.storage import written
from tripwright.llm.words import shingle_hashes, text_parts, word_hashes

SHINGLE_WORDS = 5
BANDS, BAND_ROWS = 24, 5
#: Members of each bucket that all others are compared with first.
HUBS = 4
#: Buckets with members still apart are compared in memory, in blocks of about so many rows.
BLOCK_ROWS = 1500
#: A hub's candidates are dealt over so many tasks.
HUB_SALTS = 8
#: Only texts that share a bucket are compared; a filter of so many bits finds them without a join.
FILTER_SLOTS = 1 << 27

SKETCH_SCHEMA = "id long, n_shingles long, digest binary, bands array<long>"


def _sets(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text, sorted."""
    words, at = word_hashes(batch.column("text"))
    for start, end in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
        yield np.unique(shingle_hashes(words[start:end], SHINGLE_WORDS))


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set size, digest of the whole set and band keys of each text.

    One multiplication per shingle and permutation gives two signature values, the
    smallest and the largest image, so half as many hash functions are evaluated.
    """
    random = np.random.default_rng(5)
    n = BANDS * BAND_ROWS // 2
    factor = random.integers(0, 1 << 32, (n, 1), dtype=np.uint32) | np.uint32(1)
    shift = random.integers(0, 1 << 32, (n, 1), dtype=np.uint32)
    order = random.permutation(2 * n)
    weight = random.integers(0, 1 << 63, (BANDS, BAND_ROWS), dtype=np.uint64) | np.uint64(1)
    for batch in text_parts(batches):
        sizes, digests, bands = [], [], []
        for found in _sets(batch):
            sizes.append(len(found))
            if not len(found):
                digests.append(None)
                bands.append([])
                continue
            digests.append(found.sum().tobytes()
                           + (found * (found >> np.uint64(31) | np.uint64(1))).sum().tobytes())
            low, high = np.full(n, 0xFFFFFFFF, np.uint32), np.zeros(n, np.uint32)
            for k in range(0, len(found), 4096):
                image = (found[k:k + 4096] >> np.uint64(32)).astype(np.uint32) * factor + shift
                np.minimum(low, image.min(1), out=low)
                np.maximum(high, image.max(1), out=high)
            values = np.concatenate([low, high])[order].reshape(BANDS, BAND_ROWS)
            keys = ((values + np.uint64(1)) * weight).sum(1) ^ np.arange(BANDS, dtype=np.uint64)
            bands.append(keys.view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
             pa.array(bands, pa.list_(pa.int64()))],
            names=["id", "n_shingles", "digest", "bands"])


def _slots(ids: DataFrame) -> np.ndarray:
    """A filter of the column ``slot``: bit k is set if k occurs. Its size is fixed."""
    bits = np.zeros(FILTER_SLOTS // 8, np.uint8)
    part, position = F.shiftright("slot", 15), F.col("slot").bitwiseAND((1 << 15) - 1)
    for own, found in (ids.groupBy(part.alias("part")).agg(F.bitmap_construct_agg(position))
                       .toLocalIterator()):
        bits[own << 12:own + 1 << 12] = np.frombuffer(found, np.uint8)
    return bits


def _set_reader(shared):
    """Shingle sets of the texts whose slot is in the filter."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value
        for batch in text_parts(batches):
            slot = batch.column("slot").to_numpy(False)
            batch = batch.filter(pa.array((bits[slot >> 3] >> (slot & 7) & 1).astype(bool)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([s.tobytes() for s in _sets(batch)], pa.binary())],
                names=["id", "shingles"])
    return read


def _confirmer(percent: int):
    """Compare each hub's set with those of the rows that follow it."""
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hub, own = None, np.zeros(0, np.uint64)
        for batch in batches:
            links = []
            for a, b, data in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist(),
                                  batch.column("shingles"), strict=True):
                found = np.frombuffer(data.as_buffer(), np.uint64)
                if b is None:
                    hub, own = a, found
                elif hub == a and len(own):
                    at = np.minimum(np.searchsorted(own, found), len(own) - 1)
                    both = int((own[at] == found).sum())
                    if 100 * both >= percent * (len(own) + len(found) - both):
                        links.append((a, b))
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], names=["a", "b"])
    return confirm


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose full sets are similar enough."""
    pairs = pairs.withColumn("salt", F.pmod(F.xxhash64("b"), F.lit(HUB_SALTS)))
    members = pairs.join(sets.withColumnRenamed("id", "b"), "b").select("a", "salt", "b", "shingles")
    hubs = (pairs.select("a", "salt").distinct().join(sets.withColumnRenamed("id", "a"), "a")
            .select("a", "salt", F.lit(None).cast("long").alias("b"), "shingles"))
    return (hubs.union(members).repartition("a", "salt")
            .sortWithinPartitions("a", "salt", F.col("b").asc_nulls_first())
            .mapInArrow(_confirmer(percent), "a long, b long"))


def _linker(percent: int):
    """Compare all sets of a block that are in different components; return components to merge.

    Rows are compared with all others until those left are all in one component, so a group
    of near copies takes few comparisons, however large it is.
    """
    def link(table: pa.Table) -> pa.Table:
        before = table["component"].to_numpy()
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["shingles"]]
        sizes = np.array([len(x) for x in sets])
        starts = np.cumsum(sizes) - sizes
        kinds, codes = np.unique(np.concatenate(sets), return_inverse=True)
        marked, left = np.zeros(len(kinds), bool), np.ones(len(sets), bool)
        _, labels = np.unique(before, return_inverse=True)
        while True:
            open_rows = np.flatnonzero(left & (labels != np.bincount(labels).argmax()))
            if not len(open_rows):
                break
            k = open_rows[0]
            own = codes[starts[k]:starts[k] + sizes[k]]
            marked[own] = True
            both = np.add.reduceat(marked[codes], starts, dtype=np.int64)
            marked[own] = left[k] = False
            near = np.unique(labels[100 * both >= percent * (sizes + sizes[k] - both)])
            if len(near) > 1:
                labels[np.isin(labels, near)] = near[0]
        _, first = np.unique(labels, return_index=True)
        heads = np.zeros(labels.max() + 1, np.int64)
        heads[labels[first]] = before[first]
        merged = np.unique(np.stack([heads[labels], before]), axis=1)
        merged = merged[:, merged[0] != merged[1]]
        return pa.table({"a": merged[0], "b": merged[1]})
    return link


def _linked_in_blocks(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between the components that meet in a bucket."""
    blocks = F.ceil(F.col("size") / BLOCK_ROWS).cast("int")
    mine = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    return (members.withColumn("blocks", blocks).withColumn("mine", mine)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("bucket", "id", "component", F.least("mine", "other").alias("x"), F.greatest("mine", "other").alias("y"))
            .join(sets, "id").groupBy("bucket", "x", "y").applyInArrow(_linker(percent), "a long, b long").distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    percent: int = 85) -> DataFrame:
    """Group documents whose word shingles overlap by ``percent`` of their union.

    Returns ``id_col``, ``n_shingles``, ``component_id`` (the smallest id that links
    lead to) and ``kept`` (the document is its component's smallest id).

    Texts with equal shingle sets count once from the start. The others meet in
    buckets of equal band keys. In each bucket a few hubs are compared with all other
    members, which joins most groups of near copies in all their buckets at once. Buckets
    whose members are still in different components are then compared in memory, block by
    block. So every two members of a bucket are in one component or were compared, and
    the pairs of a large bucket are never written out.

    Null and empty texts have no shingles and stay alone. Rows with a null id are
    returned, kept and never linked; rows that repeat an id count as one document.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"),
                       F.col(text_col).cast("string").alias("text"))
    sketches = written(docs.mapInArrow(_sketch, SKETCH_SCHEMA), "sketches")
    usable = sketches.where("id is not null and digest is not null")
    # Written, so that the join reads plain shuffles, whose hot digests Spark splits.
    classes = written(usable.groupBy("digest").agg(F.min("id").alias("first")), "classes")
    same = written(usable.join(classes, "digest").select("id", "first", "n_shingles", "bands"), "copies")
    member = (same.where("id = first")
              .select("id", "n_shingles", F.explode("bands").alias("bucket")).distinct())
    shared = member.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = written(member.join(shared, "bucket"), "buckets")
    links = same.where("id <> first").select(F.col("first").alias("a"), F.col("id").alias("b"))
    slot = F.pmod(F.xxhash64("id"), F.lit(FILTER_SLOTS)).alias("slot")
    shared = docs.sparkSession.sparkContext.broadcast(_slots(members.select(slot)))
    sets = written(docs.select("id", "text", slot).mapInArrow(_set_reader(shared), "id long, shingles binary"), "sets")
    shared.unpersist()

    # Hubs have the smallest hashes, so a group has mostly the same ones in all its buckets.
    rank = F.row_number().over(Window.partitionBy("bucket").orderBy(F.xxhash64("id"), "id"))
    hub = (members.withColumn("rank", rank).where(F.col("rank") <= HUBS)
           .select("bucket", F.col("id").alias("hub"), F.col("n_shingles").alias("hub_shingles")))
    pairs = (members.join(hub, "bucket").where("id <> hub")
             .where(100 * F.least("n_shingles", "hub_shingles") >= percent * F.greatest("n_shingles", "hub_shingles"))
             .select(F.least("hub", "id").alias("a"), F.greatest("hub", "id").alias("b")).distinct())
    found = written(_confirmed(pairs, sets, percent), "links")

    # Members of one hub are two links apart, so they see the same smallest id there.
    both = found.union(found.select("b", "a"))
    least = both.groupBy(F.col("a").alias("b")).agg(F.min("b").alias("m")).select("b", F.least("b", "m").alias("m"))
    labels = both.join(least, "b").groupBy(F.col("a").alias("id")).agg(F.min("m").alias("component"))
    labelled = written(members.where(F.col("size") > HUBS).join(labels, "id", "left")
                       .withColumn("component", F.coalesce("component", "id")), "labelled")
    mixed = (labelled.groupBy("bucket").agg(F.min("component").alias("x"), F.max("component").alias("y"))
             .where("x <> y").select("bucket"))
    found = found.union(written(_linked_in_blocks(labelled.join(mixed, "bucket"), sets, percent), "links"))

    labels = connected_components(links.union(found))
    return (sketches.join(labels, sketches["id"] == labels["node"], "left")
            .select(F.col("id").alias(id_col), "n_shingles",
                    F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True))))


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of all documents."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
