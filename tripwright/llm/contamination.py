"""Benchmark passages inside documents, found by winnowed fingerprints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.llm.columns import bind, lower_ascii, sha256_hex
from tripwright.llm.storage import written

#: Runs of these separate words: every ASCII character but digits and letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW_WORDS, GRAM_WORDS = 10, 4


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(lower_ascii(text), F.lit("")), SEPARATORS), "")


def _runs(items: Column, size: int, of) -> Column:
    """``of(run)`` for every run of ``size`` consecutive items; fewer items have none."""
    return F.when(F.size(items) >= size, F.transform(
        F.sequence(F.lit(1), F.size(items) - (size - 1)), lambda i: of(F.slice(items, i, size)))
    ).otherwise(F.array().cast("array<long>"))


def _fingerprints(words: Column, window: int) -> Column:
    """The fingerprint of every window of ``window`` words: its smallest gram hash.

    Equal windows have equal fingerprints, and neighbouring windows mostly share
    theirs. Windows shorter than a whole one are hashed as they are.
    """
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    if window < WINDOW_WORDS:
        return bind(hashes, lambda h: _runs(h, window, lambda run: F.xxhash64(run)))
    return bind(hashes, lambda h: bind(
        _runs(h, GRAM_WORDS, lambda run: F.xxhash64(run)),
        lambda grams: _runs(grams, window - GRAM_WORDS + 1, lambda run: F.array_min(run))))


def find_contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id",
                       item_col: str = "item_id") -> DataFrame:
    """Words of ``docs`` that lie in a passage of ten words of a benchmark item.

    Both inputs have an id and a ``text``. A window is ten consecutive words of an
    item, or a whole shorter item. Returns per document ``n_words``, ``n_hit`` (words
    inside any occurrence of a window), ``n_items``, ``items`` (ids of the items found,
    as sorted strings) and ``spans`` (first word and end of each occurrence).

    Documents and items keep the smallest gram hash of each window. Documents that
    share one are read again, and around the shared hashes their windows are compared
    word by word, so nothing depends on hash collisions and every shared window is
    found. Null and empty texts have no words. Rows with a null id stay, without
    hits. Items without an id count as one item without a name.
    """
    docs = docs.select(F.col(id_col).alias("id"), "text")
    item_words = items.select(F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("item"),
                              _words(F.col("text")).alias("words")).where(F.size("words") > 0)
    size = F.least(F.size("words"), F.lit(WINDOW_WORDS))
    lengths = sorted(r[0] for r in item_words.select(size).distinct().collect())  # ten at most
    windows = None
    for n in lengths:
        own = (item_words.where(size == n)
               .select("item", F.explode(F.arrays_zip(
                   _fingerprints(F.col("words"), n).alias("print"),
                   bind(F.col("words"), lambda w: F.transform(
                       F.sequence(F.lit(1), F.size(w) - (n - 1)),
                       lambda i: F.array_join(F.slice(w, i, n), " "))).alias("window"))).alias("x"))
               .select("item", "x.print", "x.window"))
        windows = own if windows is None else windows.union(own)
    if windows is None:
        windows = items.sparkSession.createDataFrame([], "item string, print long, window string")
    windows = written(windows.distinct(), "windows")
    prints = F.array_distinct(F.flatten(F.array(*(
        _fingerprints(F.col("words"), n) for n in lengths or [WINDOW_WORDS]))))
    scanned = written(docs.select("id", _words(F.col("text")).alias("words"))
                      .select("id", F.size("words").cast("long").alias("n_words"),
                              prints.alias("prints")), "prints")
    shared = (scanned.where("id is not null").select("id", F.explode("prints").alias("print"))
              .join(windows.select("print").distinct(), "print")
              .groupBy("id").agg(F.collect_set("print").alias("prints")))
    near = written(docs.join(shared, "id").select("id", _words(F.col("text")).alias("words"), "prints"),
                   "near")
    places = None
    for n in lengths or [WINDOW_WORDS]:
        at = bind(F.struct("words", "prints", _fingerprints(F.col("words"), n).alias("own")),
                  lambda x: F.transform(
                      F.filter(F.transform(x["own"], lambda p, i: F.when(
                          F.array_contains(x["prints"], p), i)), lambda i: i.isNotNull()),
                      lambda i: F.struct(i.alias("start"), (i + n).alias("end"),
                                         F.array_join(F.slice(x["words"], i + 1, n), " ").alias("window"))))
        own = near.select("id", F.explode(at).alias("x")).select("id", "x.*")
        places = own if places is None else places.union(own)
    found = written(places.join(windows.select("window", "item"), "window"), "found")
    # Words covered by overlapping spans count once: add what lies behind the last end.
    covered = F.aggregate("spans", F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
                          lambda acc, s: F.struct(
                              (acc["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(
                                  acc["end"], s["start"]))).alias("n"),
                              F.greatest(acc["end"], s["end"]).alias("end")), lambda acc: acc["n"])
    hits = (found.groupBy("id").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans"),
                                    F.array_sort(F.collect_set("item")).alias("items"))
            .withColumn("n_hit", covered.cast("long")))
    return (scanned.select("id", "n_words").join(hits, "id", "left")
            .select(F.col("id").alias(id_col), "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items"),
                    F.coalesce("spans", F.array().cast("array<struct<start:int,end:int>>")).alias("spans")))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Hits of all benchmark items in all documents, with a checksum of the item ids."""
    docs, items = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark"))
    return (find_contamination(docs, items)
            .select("doc_id", "n_words", "n_hit", "n_items",
                    sha256_hex(F.array_join("items", ",")).alias("items_sha256"),
                    (F.col("n_hit") > 0).alias("contaminated")))
