"""Records in random order, dealt into shards by a two-pass external shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tripwright.llm.storage import shared_folder

#: Text bytes that one bucket holds on average; a bucket is shuffled in memory.
BUCKET_BYTES = 8 << 20


def shuffled_shards(docs: DataFrame, shards: int = 8, seed: int = 1, id_col: str = "doc_id",
                    text_col: str = "text", bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Put all rows in random order and deal them into ``shards`` shards.

    The first pass scatters the rows by a seeded hash of their id into buckets of
    about ``bucket_bytes``; the second permutes each bucket (Fisher-Yates). The
    buckets in sequence are one random order, which is dealt out in turn, so shard
    sizes differ by one row at most. Adds ``shard`` and ``slot``, the row's place in
    its shard, gapless from 0; other columns are kept, except that existing ones of
    these two names are replaced. Equal input and seed give equal output.

    Null ids and texts are rows like any others; equal ids share a bucket.
    """
    docs = docs.drop("shard", "slot")
    size = F.coalesce(F.octet_length(text_col), F.lit(0)) + 1
    total = docs.agg(F.sum(size)).first()[0] or 0
    n = -(-total // bucket_bytes) or 1
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(n))
    # One row per bucket, so a single task can sum them up.
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    first = (docs.groupBy(bucket.alias("bucket")).count()
             .select("bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first")))
    # Sorted first: rows arrive from a shuffle in any order, and a retry must repeat the result.
    return (docs.select(bucket.alias("bucket"), F.struct(*docs.columns).alias("row"))
            .repartition(n, "bucket")
            .sortWithinPartitions("bucket", f"row.`{id_col}`", f"row.`{text_col}`")
            .groupBy("bucket").agg(F.collect_list("row").alias("rows"))
            .select("bucket", F.shuffle("rows", seed).alias("rows"))
            .join(first, "bucket")
            .select("first", F.posexplode("rows").alias("at", "row"))
            .select(*(F.col("row")[c].alias(c) for c in docs.columns),
                    F.pmod(F.col("first") + F.col("at"), F.lit(shards)).cast("int").alias("shard"),
                    F.floor((F.col("first") + F.col("at")) / shards).alias("slot")))


def write_shards(docs: DataFrame, path: str, **options) -> DataFrame:
    """Write ``shuffled_shards`` as Parquet below ``path``, a folder per shard; return it."""
    shuffled = shuffled_shards(docs, **options)
    shuffled.write.partitionBy("shard").option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.schema(shuffled.schema).parquet(path)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shuffle all documents into eight shards and list where each one lies.

    ``law`` is ``rows``: shard sizes differ by one row at most. ``size`` is the text's
    UTF-8 bytes plus 1 and ``text_crc32`` its checksum, both read back from the shards.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    return (write_shards(docs, shared_folder(spark, "shards"), shards=8)
            .select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                    F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))
