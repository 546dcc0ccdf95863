"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept, works on all of them and
is written as Parquet to shared storage, so a failed stage restarts from its input.

``doc_id`` names a document: rows that repeat one stay or go together, and a row without
one is never dropped for what another row holds. Null texts count as empty. Empty tables
pass through all stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.llm.contamination import find_contamination
from tripwright.llm.minhash import near_duplicates
from tripwright.llm.packing import pack_documents
from tripwright.llm.quality import fit_grades, grade_texts, rated_grades
from tripwright.llm.repeats import remove_repeats
from tripwright.llm.storage import written


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    return docs.join(dropped.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are probably junk or toxic, judged by the rated ones."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    everything = spark.read.parquet(f"{folder}/documents.parquet")
    model = fit_grades(everything, rated_grades(labels), 3)
    return grade_texts(docs, model).where("kept").select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group whose word shingles overlap by 80 percent or more."""
    return _without(docs, near_duplicates(docs, percent=80).where("not kept"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut strings of 200 bytes and more that occur more than once."""
    return remove_repeats(docs).withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    return _without(docs, find_contamination(docs, items).where("n_hit > 0"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the tokens of all documents that still have text in training sequences."""
    return pack_documents(docs.where("text <> ''"))


STAGES = [
    ("quality", keep_good_texts),
    ("near_duplicates", keep_one_of_each),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_passages", drop_benchmark_texts),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name)
    return docs
