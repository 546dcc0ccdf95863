"""Fetching files by URL on the executors: an exact round trip of written files."""

from __future__ import annotations

import datetime as dt
import io
import uuid

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tripwright.sinks.tables import shared_folder
from tripwright.schemas import LANDED_SCHEMAS
from tripwright.sources import remote
from tripwright.sources.remote import fetch_files, fetch_raw_trips, fetch_trip_files, file_urls


def _publish(spark, small):
    """Write each landed yellow source file to its own folder; manifest rows with URLs."""
    root = f"{shared_folder(spark)}/published-test-{uuid.uuid4().hex[:8]}"
    landed = spark.read.parquet(f"{small}/yellow_trips.parquet")
    landed.repartition("source_file").write.partitionBy("source_file").parquet(root)
    urls = (spark.read.parquet(root)
            .select(F.col("source_file").alias("file_name"), F.input_file_name().alias("url"))
            .distinct().withColumn("taxi_type", F.lit("yellow")))
    return landed, urls


def test_fetched_rows_equal_the_published_rows(spark, small):
    landed, urls = _publish(spark, small)
    got = fetch_trip_files(urls, "yellow", dt.datetime(2025, 8, 1))
    want = landed.select(*got.columns)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_missing_files_yield_no_rows(spark, small):
    # A made-up URL of a file nobody published.
    missing = spark.createDataFrame(
        [("yellow", "yellow_tripdata_1999-01.parquet",
          f"file://{shared_folder(spark)}/nowhere-{uuid.uuid4().hex}/x.parquet")],
        "taxi_type string, file_name string, url string")
    assert fetch_raw_trips(missing, dt.datetime(2025, 8, 1), ("yellow",)).count() == 0


def test_urls_follow_the_manifest(spark, small):
    files = spark.read.parquet(f"{small}/landing_files.parquet")
    urls = file_urls(files, "https://example.invalid/trip-data/").collect()
    assert len(urls) == files.select("file_name").distinct().count()
    assert all(u.url == f"https://example.invalid/trip-data/{u.file_name}" for u in urls)


def test_many_files_share_tasks(spark):
    cores = spark.sparkContext.defaultParallelism
    # Made-up URLs; nothing is fetched.
    files = spark.range(9 * cores).selectExpr("id AS file_id", "'yellow' AS taxi_type", "'x' AS file_name",
                                              "concat('file:///nowhere/', id) AS url")
    assert fetch_files(files, "yellow", dt.datetime(2025, 8, 1)).rdd.getNumPartitions() <= 4 * cores


def test_a_file_too_large_to_hold_is_decoded_again(monkeypatch):
    sink = io.BytesIO()
    pq.write_table(pa.table({"vendorid": [1, None, 2], "unknown": ["a", "b", "c"]}), sink)
    inspect = lambda: remote._inspect(sink.getvalue(), "x", to_arrow_schema(LANDED_SCHEMAS["yellow"]), dt.datetime(2025, 8, 1))
    status, n, rows = inspect()
    assert (status, n) == ("loaded", 3) and isinstance(rows, list)
    monkeypatch.setattr(remote, "HELD_BYTES", 0)
    status, n, again = inspect()
    assert (status, n) == ("loaded", 3) and not isinstance(again, list)
    assert pa.Table.from_batches(rows) == pa.Table.from_batches(again)
