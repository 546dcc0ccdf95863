"""Raw trips of a window to clean, unique, labelled staged trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwright.functions.time import elapsed
from tripwright.operators.conform import conform_raw
from tripwright.operators.dedup import dedup_earliest, keep_first
from tripwright.operators.enrich import label_trips
from tripwright.operators.validity import valid_trips
from tripwright.schemas import RAW_TRIP_KEY_BY_TIME, STAGED_SCHEMA


def to_staged_columns(labelled: DataFrame, keep_taxi_type: bool = False) -> DataFrame:
    """Order and name labelled raw columns as the staged table stores them."""
    source = {
        "pickup_datetime": F.col("tpep_pickup_datetime"),
        "dropoff_datetime": F.col("tpep_dropoff_datetime"),
        "trip_duration_minutes": elapsed(
            "MINUTE", "tpep_pickup_datetime", "tpep_dropoff_datetime"
        ),
    }
    cols = [
        source.get(f.name, F.col(f.name)).cast(f.dataType).alias(f.name)
        for f in STAGED_SCHEMA.fields
    ]
    if keep_taxi_type:
        cols.append(F.col("taxi_type"))
    return labelled.select(cols)


def stage_trips(
    raw: DataFrame,
    zones: DataFrame,
    payments: DataFrame,
    start,
    end,
    keep_taxi_type: bool = False,
    by_time: bool = False,
) -> DataFrame:
    """Validate, deduplicate and label raw trips with pickup in [start, end).

    One row per trip key (vendor, pickup, dropoff, pickup and dropoff zone,
    NULLs equal); the earliest load survives. The window filter reaches the
    Parquet scan as a pushed predicate; the dedup is the only shuffle, and
    the lookups join by broadcast after it.

    With ``by_time`` the trips are dealt out by ranges of their key, pickup time first.
    That brings copies together and days, too, so they can be stored by day without
    another shuffle; but many copies of one trip then meet in one task.
    """
    valid = valid_trips(raw, start, end)
    if by_time:
        valid = valid.repartitionByRange(*RAW_TRIP_KEY_BY_TIME)
    unique = dedup_earliest(valid, RAW_TRIP_KEY_BY_TIME)
    return to_staged_columns(label_trips(unique, zones, payments), keep_taxi_type)


def latest_corrections(corrections: DataFrame) -> DataFrame:
    """One restatement per trip key: latest ``corrected_at``, ties to the larger id."""
    key = ["VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime",
           "PULocationID", "DOLocationID"]
    return keep_first(corrections, key, [F.col("corrected_at").desc_nulls_last(),
                                         F.col("correction_id").desc()])


def corrections_as_staged(corrections: DataFrame, zones: DataFrame, payments: DataFrame) -> DataFrame:
    """Restated trips in staged form, with ``extracted_at`` set to ``corrected_at``.

    No validity filter applies: a restatement is taken as given.
    """
    stamped = corrections.withColumn("extracted_at", F.col("corrected_at"))
    return to_staged_columns(label_trips(conform_raw(stamped, "yellow"), zones, payments))
