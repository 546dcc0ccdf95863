"""Log probabilities of texts under a pair model kept in a log-frequency Bloom filter."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.llm.storage import written
from tripwright.llm.words import mix, text_parts, word_hashes

#: A word is frequent if it makes up at least 1 in so many tokens, so there are no more such words.
FREQUENT_WORDS = 2_000_000
#: The filter is built in blocks, each from the pairs of about so many tokens. Texts are scored
#: with as many blocks at a time as fit in so many bytes.
BLOCK_TOKENS, FILTER_BYTES = 2_000_000, 128 << 20
FILTER_BITS_PER_KEY, PROBES = 10, 6
#: Counts are rounded down to these: powers of two and the numbers halfway between them.
STEPS = np.unique([1 << k for k in range(62)] + [3 << k for k in range(60)])
#: Part of a pair's count that is used; the rest goes to words not seen after its first word.
TRUST = 0.9

END = np.uint64(0xE7D)
SCORE_SCHEMA = ("key long, check int, id long, held_out boolean, n_tokens long, n_known long, "
                "base double, score double, rare array<long>")


def _tokens(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with an end token behind each text, and where each text starts."""
    words, at = word_hashes(batch.column("text"))
    tokens = np.insert(words, at[1:], END) if len(at) > 1 else words
    return tokens, at + np.arange(len(at))


def _counted(keys: np.ndarray, name: str) -> pa.RecordBatch:
    keys, counts = np.unique(keys, return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)],
                                      names=[name, "n"])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_parts(batches):
        yield _counted(_tokens(batch)[0], "word")


class FrequentWords:
    """Counts of the frequent words, found by hash."""

    def __init__(self, table: pa.Table):
        hashes = table["word"].to_numpy().view(np.uint64)
        order = np.argsort(hashes)
        self.hashes, self.counts = hashes[order], table["n"].to_numpy()[order]

    def find(self, tokens: np.ndarray) -> np.ndarray:
        """Each token's row here, or -1."""
        if not len(self.hashes):
            return np.full(len(tokens), -1)
        at = np.minimum(np.searchsorted(self.hashes, tokens), len(self.hashes) - 1)
        return np.where(self.hashes[at] == tokens, at, -1)


def _shifted(values: np.ndarray, starts: np.ndarray, first) -> np.ndarray:
    """The value before each one; a text begins with ``first``."""
    before = np.empty_like(values)
    before[1:] = values[:-1]
    before[starts[:-1]] = first
    return before


def _pairs(tokens: np.ndarray, starts: np.ndarray, frequent: FrequentWords, blocks: int):
    """The word before each token (a text begins after an end), the pair's key and its block.

    Pairs of a frequent first word are spread over all blocks. Those of a rare one stand in
    one block with that word's own count.
    """
    before = _shifted(tokens, starts, END)
    row = frequent.find(before)
    keys = mix(mix(before) + tokens)
    return before, row, keys, mix(np.where(row < 0, before, keys)) % np.uint64(blocks)


def _pair_sender(shared, blocks: int):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_parts(batches):
            tokens, starts = _tokens(batch)
            before, row, keys, block = _pairs(tokens, starts, shared.value, blocks)
            keys, at, counts = np.unique(np.concatenate([keys, before[row < 0]]), return_index=True, return_counts=True)
            block = np.concatenate([block, block[row < 0]])[at]
            order = np.argsort(block, kind="stable")
            cuts = np.searchsorted(block[order], np.arange(blocks + 1))
            filled = np.flatnonzero(np.diff(cuts))
            keys, counts = keys[order], counts[order].astype(np.uint32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(filled), *(pa.array([x[cuts[k]:cuts[k + 1]].tobytes() for k in filled], pa.binary())
                                     for x in (keys, counts))], names=["block", "keys", "counts"])
    return send


def _places(keys: np.ndarray, level: int, size: np.ndarray) -> np.ndarray:
    """Where a key's bits for one level of its rounded count lie in a block of ``size`` bits."""
    first = mix(keys ^ mix(np.full(1, level, np.uint64)))
    step = first >> np.uint64(32) | np.uint64(1)
    return ((first & np.uint64(0xFFFFFFFF))[:, None] + np.arange(PROBES, dtype=np.uint64) * step[:, None]) % size[:, None]


def _block_builder(bits_per_key: int):
    """Sum the counts of a block's keys and enter each key once for every step it reaches."""
    def build(table: pa.Table) -> pa.Table:
        keys = np.concatenate([np.frombuffer(x.as_buffer(), np.uint64) for x in table["keys"]])
        counts = np.concatenate([np.frombuffer(x.as_buffer(), np.uint32) for x in table["counts"]])
        order = np.argsort(keys)
        keys, sums = keys[order], np.concatenate([[0], np.cumsum(counts[order], dtype=np.int64)])
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        levels = np.searchsorted(STEPS, np.diff(sums[np.append(first, len(keys))]), "right")
        keys = keys[first]
        bits = np.zeros(-(-int(levels.sum()) * bits_per_key // 8) * 8, bool)
        size = np.full(1, len(bits), np.uint64)
        for level in range(1, int(levels.max()) + 1):
            bits[_places(keys[levels >= level], level, size)] = True
        return pa.table({"block": table["block"][:1], "bits": pa.array([np.packbits(bits).tobytes()], pa.binary())})
    return build


class PairModel:
    """Some blocks of the filter with the counts of frequent words."""

    def __init__(self, frequent: FrequentWords, tokens: int, kinds: int, blocks: int, first: int, bits: list[bytes]):
        self.frequent, self.blocks, self.first = frequent, blocks, first
        self.total = tokens + kinds + 1
        # Words outside the table, one unknown word among them, share what the others leave.
        rare = kinds - len(frequent.counts) + 1
        self.rare_chance = (self.total - frequent.counts.sum() - len(frequent.counts)) / rare / self.total
        sizes = np.array([len(x) for x in bits], np.int64)
        self.sizes, self.starts = sizes.astype(np.uint64) * np.uint64(8), np.cumsum(sizes) - sizes
        self.bits = np.frombuffer(b"".join(bits), np.uint8)

    def levels(self, keys: np.ndarray, block: np.ndarray) -> np.ndarray:
        """Steps that each key's count reaches: probe one after the other until one is absent."""
        block = block.astype(np.int64) - self.first
        found = np.zeros(len(keys), np.int64)
        left = np.flatnonzero(self.sizes[block] > 0)
        while len(left):
            own = block[left]
            place = _places(keys[left], int(found[left[0]]) + 1, self.sizes[own])
            byte = self.bits[self.starts[own][:, None] + (place >> np.uint64(3)).astype(np.int64)]
            left = left[(byte >> (np.uint64(7) - (place & np.uint64(7))).astype(np.uint8) & 1).all(1)]
            found[left] += 1
        return found

    def chances(self, tokens: np.ndarray, starts: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens whose pairs are in these blocks, and their probabilities after the word before."""
        before, row, keys, block = _pairs(tokens, starts, self.frequent, self.blocks)
        own = np.flatnonzero((block >= self.first) & (block < self.first + len(self.sizes)))
        _, at, back = np.unique(keys[own], return_index=True, return_inverse=True)
        at = own[at]
        pair = np.concatenate([[0], STEPS])[self.levels(keys[at], block[at])]
        all_pairs, rare = np.zeros(len(at)), np.flatnonzero(row[at] < 0)
        if len(self.frequent.counts):
            all_pairs = self.frequent.counts[row[at]].astype(float)
        # A rare word's count was rounded down: take the highest it can be.
        level = self.levels(before[at[rare]], block[at[rare]])
        all_pairs[rare] = np.where(level > 0, STEPS[level] - 1, 0)
        seen = all_pairs > 0
        after = np.where(seen, TRUST * pair / np.maximum(all_pairs, 1), 0)[back]
        alone = np.full(len(own), self.rare_chance)
        known = rows[own] >= 0
        alone[known] = (self.frequent.counts[rows[own[known]]] + 1) / self.total
        return own, after + np.where(seen, 1 - TRUST, 1.0)[back] * alone


def _text_sums(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    return pa.array(np.add.reduceat(values, starts[:-1]))


def _scorer(shared):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        frequent = model.frequent
        for batch in text_parts(batches):
            tokens, starts = _tokens(batch)
            rows = frequent.find(tokens)
            known, base, logs = rows >= 0, np.zeros(len(rows)), np.zeros(len(rows))
            base[known] = np.log10((frequent.counts[rows[known]] + 1) / model.total)
            own, chances = model.chances(tokens, starts, rows)
            logs[own] = np.log10(chances)
            rare = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(~known)])[starts].astype(np.int32),
                                            pa.array(tokens[~known].view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(x) for x in ("key", "check", "id", "held_out")), pa.array(np.diff(starts)),
                 _text_sums(known.astype(np.int64), starts), _text_sums(base, starts), _text_sums(logs, starts), rare],
                names=["key", "check", "id", "held_out", "n_tokens", "n_known", "base", "score", "rare"])
    return score


def _filter_parts(filters: DataFrame, blocks: int) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive blocks of the filter that fit in ``FILTER_BYTES``: the first one's number and their bits."""
    sizes = dict(filters.select("block", F.octet_length("bits")).collect())
    first = 0
    while first < blocks:
        end, size = first + 1, sizes.get(first, 0)
        while end < blocks and size + sizes.get(end, 0) <= FILTER_BYTES:
            size += sizes.get(end, 0)
            end += 1
        bits = {r.block: bytes(r.bits) for r in filters.where(F.col("block").between(first, end - 1)).toLocalIterator()}
        yield first, [bits.get(k, b"") for k in range(first, end)]
        first = end


def score_texts(docs: DataFrame, held_out, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text by a model of the texts for which ``held_out`` is not true.

    Tokens are lower-cased words and an end per text. ``base_score`` is the sum of
    log10((c + 1) / (N + V + 1)) with exact counts. ``score`` looks at the word before:
    P(w|v) = ``TRUST`` * c(v,w) / c(v) + (1 - ``TRUST``) * P(w), or P(w) after unknown words.

    Every pair of the training texts is in a Bloom filter, which grows with them. Its count
    is rounded down to a step, and it is entered once for each step up to that one; a reader
    probes step after step. The filter is built and broadcast in parts of bounded size, and
    each part scores the tokens whose pairs it holds. Counts of frequent words are
    broadcast too. In ``score``, all other words share one P(w), and their counts before
    other words come from the filter; in ``base_score``, they come from a join.

    Null texts are empty: they consist of the end token. Rows with a null or repeated
    id are scored like any other.
    """
    spark = docs.sparkSession
    text = F.col(text_col).cast("string")
    docs = docs.select(F.col(id_col).cast("long").alias("id"), text.alias("text"),
                       F.coalesce(held_out, F.lit(False)).alias("held_out"),
                       F.xxhash64(text).alias("key"), F.hash(text).alias("check"))
    training = docs.where("not held_out").select("text")
    words = written(training.mapInArrow(_count_words, "word long, n long")
                    .groupBy("word").agg(F.sum("n").alias("n")), "words")
    tokens, kinds = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = FrequentWords(words.where(F.col("n") * FREQUENT_WORDS >= tokens).toArrow())
    shared = spark.sparkContext.broadcast(frequent)
    blocks = -(-tokens // BLOCK_TOKENS) or 1
    filters = written(training.mapInArrow(_pair_sender(shared, blocks), "block long, keys binary, counts binary")
                      .groupBy("block").applyInArrow(_block_builder(FILTER_BITS_PER_KEY), "block long, bits binary"), "filter")

    scored, texts = None, ["key", "check"]
    for first, bits in _filter_parts(filters, blocks):
        model = spark.sparkContext.broadcast(PairModel(frequent, tokens, kinds, blocks, first, bits))
        part = written(docs.mapInArrow(_scorer(model), SCORE_SCHEMA), "scores")
        model.unpersist()
        if scored is None:
            scored = part.withColumn("row", F.monotonically_increasing_id())
        else:  # equal texts have equal scores, so parts meet by text
            more = part.groupBy(*texts).agg(F.first("score").alias("more"))
            scored = scored.join(more, texts).withColumn("score", F.col("score") + F.col("more")).drop("more")

    # Words outside the table have few occurrences each, so no key is hot.
    total = F.lit(float(tokens + kinds + 1))
    rare = (scored.select("row", F.explode("rare").alias("word")).groupBy("row", "word")
            .agg(F.count("*").alias("times")).join(words, "word", "left").groupBy("row").agg(
                F.sum(F.col("times") * F.log10((F.coalesce("n", F.lit(0)) + 1) / total)).alias("rare_base"),
                F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("rare_known")))
    return scored.join(rare, "row", "left").select(
        F.col("id").alias(id_col), "held_out", "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rare_base", F.lit(0.0))).alias("base_score"), "score")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents; a seventh of them, chosen by id, is not learned from."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return score_texts(docs, F.crc32(F.col("doc_id").cast("string")) % 7 == 2)
