"""Diagnostic aggregations over landed files, trips and lookups.

All are grouped aggregations or joins against small dimension tables: no
row of the trip tables leaves the executors, and per-file or per-zone
groups are pre-aggregated in each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwright.functions.time import month_start_date
from tripwright.schemas import DROPOFF_COLUMN, PICKUP_COLUMN


def _rows_per_file(trips: dict[str, DataFrame]) -> DataFrame:
    parts = [
        df.groupBy(F.col("source_file").alias("file_name"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("taxi_type", F.lit(t))
        for t, df in trips.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def landed_file_status(files: DataFrame, trips: dict[str, DataFrame]) -> DataFrame:
    """Per landed file: rows delivered (every copy counted) and loaded/empty."""
    counts = _rows_per_file(trips)
    return (
        files.join(counts, ["file_name", "taxi_type"], "left")
        .select(
            "file_id", "file_name", "taxi_type", "file_month",
            F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
            F.when(F.coalesce(F.col("rows"), F.lit(0)) > 0, F.lit("loaded"))
            .otherwise(F.lit("empty")).alias("status"),
        )
    )


def monthly_landing_coverage(files: DataFrame, trips: dict[str, DataFrame]) -> DataFrame:
    """Per taxi type and file month: files landed, files with rows, rows, landing span."""
    status = landed_file_status(files, trips).join(
        files.select("file_id", "landed_at"), "file_id"
    )
    return status.groupBy("taxi_type", "file_month").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("status") == "loaded").alias("loaded_files"),
        F.sum("rows").cast("bigint").alias("rows"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    )


def misfiled_trip_months(files: DataFrame, trips: dict[str, DataFrame]) -> DataFrame:
    """Trips whose pickup month differs from their file's month, per type and months."""
    parts = []
    for t, df in trips.items():
        pickup = PICKUP_COLUMN[t]
        per = (
            df.where(F.col(pickup).isNotNull())
            .groupBy(F.col("source_file").alias("file_name"),
                     month_start_date(pickup).alias("pickup_month"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .withColumn("taxi_type", F.lit(t))
        )
        parts.append(per)
    per_file = parts[0]
    for p in parts[1:]:
        per_file = per_file.unionByName(p)
    months = files.select("file_name", "taxi_type", "file_month")
    return (
        per_file.join(months, ["file_name", "taxi_type"])
        .where(F.col("pickup_month") != F.col("file_month"))
        .groupBy("taxi_type", "file_month", "pickup_month")
        .agg(F.sum("rows").cast("bigint").alias("rows"))
    )


def duplicate_trip_audit(trips: dict[str, DataFrame]) -> DataFrame:
    """Per taxi type and file: rows, distinct rows and distinct trip keys."""
    parts = []
    for t, df in trips.items():
        pickup, dropoff = PICKUP_COLUMN[t], DROPOFF_COLUMN[t]
        key = ["source_file", "VendorID", pickup, dropoff, "PULocationID", "DOLocationID"]
        # Full rows, then keys, then files: each step hands on one row per group.
        parts.append(
            df.groupBy(*[f"`{c}`" for c in df.columns]).agg(F.count(F.lit(1)).alias("_rows"))
            .groupBy(*key).agg(F.sum("_rows").alias("_rows"), F.count(F.lit(1)).alias("_distinct"))
            .groupBy("source_file").agg(
                F.sum("_rows").alias("rows"),
                F.sum("_distinct").alias("distinct_rows"),
                F.count(F.lit(1)).alias("distinct_keys"),
            ).withColumn("taxi_type", F.lit(t))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("taxi_type", "source_file", "rows", "distinct_rows", "distinct_keys")


def lookup_match_audit(trips: dict[str, DataFrame], zones: DataFrame,
                       payments: DataFrame) -> DataFrame:
    """Per taxi type and id column: NULL ids, unmatched rows and unmatched distinct ids.

    Every type has a row for each column, with zeros when it has no trips.
    """
    id_columns = (
        ("pu_location_id", "PULocationID", "zone"),
        ("do_location_id", "DOLocationID", "zone"),
        ("payment_type", "payment_type", "payment"),
    )
    zone_ids = zones.select(F.col("locationid").alias("_id")).distinct()
    pay_ids = payments.select(F.col("payment_type_id").alias("_id")).distinct()
    no_rows = zones.sparkSession.createDataFrame(
        [(name, kind, None, 0) for name, _, kind in id_columns],
        "id_column string, kind string, id bigint, n bigint")
    parts = []
    for t, df in trips.items():
        long = df.select(F.explode(F.array(*[
            F.struct(F.lit(name).alias("id_column"), F.col(src).cast("bigint").alias("id"),
                     F.lit(kind).alias("kind"))
            for name, src, kind in id_columns
        ])).alias("x")).select("x.*")
        # Pre-aggregate per distinct id before matching against the lookups.
        per_id = long.groupBy("id_column", "kind", "id").agg(
            F.count(F.lit(1)).alias("n")).unionByName(no_rows)
        zone_hit = per_id.join(zone_ids, per_id.id == zone_ids._id, "left").select(
            "id_column", "kind", "id", "n", F.col("_id").alias("zone_match"))
        matched = zone_hit.join(pay_ids, zone_hit.id == pay_ids._id, "left").select(
            "id_column", "id", "n",
            F.when(F.col("kind") == "zone", F.col("zone_match").isNotNull())
            .otherwise(F.col("_id").isNotNull()).alias("matched"))
        parts.append(
            matched.groupBy("id_column").agg(
                F.sum(F.when(F.col("id").isNull(), F.col("n")).otherwise(0)).alias("null_rows"),
                F.sum(F.when(F.col("id").isNotNull() & ~F.col("matched"), F.col("n"))
                      .otherwise(0)).alias("unmatched_rows"),
                F.count_if(F.col("id").isNotNull() & ~F.col("matched")).alias("unmatched_ids"),
            ).withColumn("taxi_type", F.lit(t))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "taxi_type", "id_column",
        F.col("null_rows").cast("bigint").alias("null_rows"),
        F.col("unmatched_rows").cast("bigint").alias("unmatched_rows"),
        F.col("unmatched_ids").cast("bigint").alias("unmatched_ids"),
    )


def shared_zone_names(zones: DataFrame) -> DataFrame:
    """Zone names held by several location ids, with their sorted ids and boroughs."""
    return (
        zones.groupBy("zone")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.sort_array(F.collect_list("locationid")).alias("ids"),
            F.sort_array(F.collect_set("borough")).alias("boroughs"),
        )
        .where(F.col("_n") >= 2)
        .drop("_n")
    )


def correction_key_conflicts(corrections: DataFrame) -> DataFrame:
    """Trip keys restated more than once and whether their latest restatements tie."""
    key = ["VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime",
           "PULocationID", "DOLocationID"]
    per_time = corrections.groupBy(*key, "corrected_at").agg(F.count(F.lit(1)).alias("_at_time"))
    return (
        per_time.groupBy(*key)
        .agg(
            F.sum("_at_time").cast("bigint").alias("corrections"),
            F.max_by(F.struct("_at_time"), "corrected_at").alias("_latest"),
            F.max("corrected_at").alias("latest_corrected_at"),
        )
        .where(F.col("corrections") >= 2)
        .select(*key, "corrections", "latest_corrected_at",
                (F.col("_latest._at_time") >= 2).alias("tied"))
    )


def rejection_summary(rejected: DataFrame) -> DataFrame:
    """Rejected rows per taxi type, pickup month and first failed rule.

    ``rejected`` carries ``reject_reason`` and ``taxi_type`` (see
    ``validity.rejected_trips``); a NULL pickup gives a NULL month.
    """
    return rejected.groupBy(
        "taxi_type",
        month_start_date("tpep_pickup_datetime").alias("pickup_month"),
        "reject_reason",
    ).agg(F.count(F.lit(1)).alias("rejected_rows"))
