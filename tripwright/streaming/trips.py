"""Structured Streaming jobs over a folder where trip files land.

Each taxi type's files are picked out of the landing folder by a glob and
read with the declared landed schema; a table that was written as a folder
of parts counts as one, too. Progress lives in a checkpoint, so a
stopped query resumes where it left off and a run with nothing new writes
nothing.

* :func:`stream_raw_trips` appends conformed rows to the stream's own raw
  table through the file sink, which commits each micro-batch exactly once.
* :func:`stream_staged_trips` keeps the staged table current: each
  micro-batch is validated, deduplicated and labelled, then merged into the
  stored partitions (pickup days) it touches, where the stored row and the
  new copies of a trip key compete under the staging survivor rule. The
  stored table is the only state, so nothing grows in executor memory, and
  replaying a micro-batch after a failure yields the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.operators.conform import conform_raw
from tripwright.operators.dedup import keep_first, survivor_order
from tripwright.operators.stage import stage_trips
from tripwright.schemas import LANDED_SCHEMAS, STAGED_TRIP_KEY
from tripwright.sinks.tables import (
    PAYMENT_LOOKUP,
    STAGED_TRIPS,
    ZONE_LOOKUP,
    Warehouse,
)


#: Names of a taxi type's files, whether published monthly or landed as one table.
FILE_GLOB = "{type}_trip*.parquet"
#: Tasks that share the rows of one pickup day when a stream writes them.
DAY_TASKS = 4


def landed_stream(spark: SparkSession, folder: str,
                  taxi_types: Sequence[str] = ("yellow", "green"),
                  file_glob: str = FILE_GLOB) -> DataFrame:
    """Conformed raw rows of every file landing in ``folder``, as one stream."""
    out = None
    for t in taxi_types:
        stream = (
            spark.readStream.schema(LANDED_SCHEMAS[t])
            .parquet(f"{folder.rstrip('/')}/{file_glob.format(type=t)}")
        )
        conformed = conform_raw(stream, t)
        out = conformed if out is None else out.unionByName(conformed)
    return out


def stream_raw_trips(spark: SparkSession, folder: str, target: str, checkpoint: str,
                     taxi_types: Sequence[str] = ("yellow", "green"),
                     file_glob: str = FILE_GLOB) -> None:
    """Append every newly landed row to the Parquet table at ``target`` and stop.

    Each batch is clustered by pickup day before it is written, a day over a few
    tasks, so the files per day do not grow with the number of tasks.
    """
    part = F.pmod(F.xxhash64("tpep_pickup_datetime", "pu_location_id"), F.lit(DAY_TASKS))
    rows = landed_stream(spark, folder, taxi_types, file_glob).withColumn(
        "pickup_date", F.to_date("tpep_pickup_datetime")
    ).repartition("pickup_date", part)
    query = (
        rows.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy("pickup_date")
        .trigger(availableNow=True)
        .start(target)
    )
    query.awaitTermination()


def read_stream_raw_trips(spark: SparkSession, target: str) -> DataFrame:
    """Committed rows of the stream's raw table (the sink's log hides partial writes)."""
    return spark.read.parquet(target).drop("pickup_date")


def merge_staged_batch(wh: Warehouse, batch: DataFrame, start, end) -> None:
    """Merge one micro-batch of raw rows into the staged table of window [start, end)."""
    zones, payments = wh.read(ZONE_LOOKUP), wh.read(PAYMENT_LOOKUP)
    incoming = stage_trips(batch, zones, payments, start, end)
    spec = STAGED_TRIPS
    with wh.scratch(spec.storage_frame(incoming)) as fresh:
        touched = [r[0] for r in fresh.select(spec.partition_column).distinct().collect()]
        if not touched:
            return
        stored = wh.read_partitions(spec, touched)
        both = stored.unionByName(fresh.drop(spec.partition_column))
        order = survivor_order(both, STAGED_TRIP_KEY, [F.col("extracted_at").asc_nulls_last()],
                               exclude=["extracted_at"])
        wh.replace_partitions(spec, keep_first(both, STAGED_TRIP_KEY, order), touched)


def stream_staged_trips(wh: Warehouse, folder: str, checkpoint: str, start, end,
                        taxi_types: Sequence[str] = ("yellow", "green"),
                        file_glob: str = FILE_GLOB) -> None:
    """Stage every newly landed row of window [start, end) into ``wh`` and stop."""
    wh.ensure(STAGED_TRIPS)
    query = (
        landed_stream(wh.spark, folder, taxi_types, file_glob)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, _batch_id: merge_staged_batch(wh, batch, start, end))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
