"""Column contracts of every stored table.

Each layer has one typed schema. Functions take and return DataFrames whose
columns are named here, so the jobs can be composed without renaming.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TAXI_TYPES = ("yellow", "green")

# Money and measure columns shared by the raw and staged layers, in stored order.
FEE_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "airport_fee",
    "cbd_congestion_fee",
)

RAW_SCHEMA = StructType(
    [
        StructField("vendor_id", LongType()),
        StructField("tpep_pickup_datetime", TimestampNTZType()),
        StructField("tpep_dropoff_datetime", TimestampNTZType()),
        StructField("passenger_count", DoubleType()),
        StructField("trip_distance", DoubleType()),
        StructField("ratecode_id", DoubleType()),
        StructField("store_and_fwd_flag", StringType()),
        StructField("pu_location_id", LongType()),
        StructField("do_location_id", LongType()),
        StructField("payment_type", LongType()),
        *[StructField(c, DoubleType()) for c in FEE_COLUMNS],
        StructField("extracted_at", TimestampNTZType()),
        StructField("taxi_type", StringType()),
    ]
)
RAW_COLUMNS = tuple(RAW_SCHEMA.fieldNames())

# Trip identity after renaming; NULL parts compare equal when deduplicating.
RAW_TRIP_KEY = (
    "vendor_id",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "pu_location_id",
    "do_location_id",
)
# The same key, pickup time first: rows sort faster by a column with many values.
RAW_TRIP_KEY_BY_TIME = tuple(sorted(RAW_TRIP_KEY, key=lambda column: column != "tpep_pickup_datetime"))
STAGED_TRIP_KEY = (
    "vendor_id",
    "pickup_datetime",
    "dropoff_datetime",
    "pu_location_id",
    "do_location_id",
)
# Declared composite key that uses the fare in place of the vendor.
FARE_TRIP_KEY = (
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "pu_location_id",
    "do_location_id",
    "fare_amount",
)

STAGED_SCHEMA = StructType(
    [
        StructField("vendor_id", LongType()),
        StructField("pickup_datetime", TimestampNTZType()),
        StructField("dropoff_datetime", TimestampNTZType()),
        StructField("trip_duration_minutes", LongType()),
        StructField("passenger_count", DoubleType()),
        StructField("trip_distance", DoubleType()),
        StructField("ratecode_id", DoubleType()),
        StructField("store_and_fwd_flag", StringType()),
        StructField("pu_location_id", LongType()),
        StructField("pickup_zone", StringType()),
        StructField("pickup_borough", StringType()),
        StructField("do_location_id", LongType()),
        StructField("dropoff_zone", StringType()),
        StructField("dropoff_borough", StringType()),
        StructField("payment_type", LongType()),
        StructField("payment_type_name", StringType()),
        *[StructField(c, DoubleType()) for c in FEE_COLUMNS],
        StructField("extracted_at", TimestampNTZType()),
    ]
)
STAGED_COLUMNS = tuple(STAGED_SCHEMA.fieldNames())

# The 15 report measures: (output name, function, staged column).
REPORT_MEASURES = (
    ("total_trip_duration_minutes", "sum", "trip_duration_minutes"),
    ("total_passengers", "sum", "passenger_count"),
    ("total_trip_distance", "sum", "trip_distance"),
    ("total_fare_amount", "sum", "fare_amount"),
    ("total_tip_amount", "sum", "tip_amount"),
    ("total_tolls_amount", "sum", "tolls_amount"),
    ("total_total_amount", "sum", "total_amount"),
    ("total_airport_fee", "sum", "airport_fee"),
    ("avg_trip_duration_minutes", "avg", "trip_duration_minutes"),
    ("avg_passenger_count", "avg", "passenger_count"),
    ("avg_trip_distance", "avg", "trip_distance"),
    ("avg_total_amount", "avg", "total_amount"),
    ("max_tip_amount", "max", "tip_amount"),
    ("max_total_amount", "max", "total_amount"),
)

REPORT_SCHEMA = StructType(
    [
        StructField("pickup_month", TimestampNTZType()),
        StructField("pickup_zone", StringType()),
        StructField("total_trips", LongType()),
        StructField("total_trip_duration_minutes", LongType()),
        *[
            StructField(name, DoubleType())
            for name, _, _ in REPORT_MEASURES
            if name != "total_trip_duration_minutes"
        ],
    ]
)
REPORT_COLUMNS = tuple(REPORT_SCHEMA.fieldNames())

PAYMENT_SCHEMA = StructType(
    [
        StructField("payment_type_id", LongType(), nullable=False),
        StructField("payment_type_name", StringType(), nullable=False),
    ]
)
ZONE_SCHEMA = StructType(
    [
        StructField("locationid", LongType(), nullable=False),
        StructField("borough", StringType(), nullable=False),
        StructField("zone", StringType(), nullable=False),
        StructField("service_zone", StringType(), nullable=False),
    ]
)

CHECK_RESULT_SCHEMA = StructType(
    [
        StructField("table_name", StringType()),
        StructField("column_name", StringType()),
        StructField("check_name", StringType()),
        StructField("violations", LongType()),
        StructField("passed", BooleanType()),
    ]
)

RUN_REQUEST_SCHEMA = StructType(
    [
        StructField("run_id", LongType()),
        StructField("start_date", DateType()),
        StructField("end_date", DateType()),
        StructField("taxi_types", ArrayType(StringType())),
        StructField("full_refresh", BooleanType()),
        StructField("is_valid", BooleanType()),
        StructField("reason", StringType()),
    ]
)

# Source names that differ from the staged snake-case names (other names are
# only lower-cased). Pickup and dropoff of green files use the lpep_ prefix.
SOURCE_RENAMES = {
    "VendorID": "vendor_id",
    "RatecodeID": "ratecode_id",
    "PULocationID": "pu_location_id",
    "DOLocationID": "do_location_id",
    "Airport_fee": "airport_fee",
}
PICKUP_COLUMN = {"yellow": "tpep_pickup_datetime", "green": "lpep_pickup_datetime"}
DROPOFF_COLUMN = {"yellow": "tpep_dropoff_datetime", "green": "lpep_dropoff_datetime"}

# Vendors the staged table accepts; others are reported, not dropped.
ACCEPTED_VENDORS = (1, 2, 4)

# Landed trip files as the monthly sources publish them, per taxi type. Used
# where a reader must declare its schema up front (file streams).
_LANDED_FEES = [StructField(c, DoubleType()) for c in (
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
)]
YELLOW_LANDED_SCHEMA = StructType(
    [
        StructField("VendorID", IntegerType()),
        StructField("tpep_pickup_datetime", TimestampNTZType()),
        StructField("tpep_dropoff_datetime", TimestampNTZType()),
        StructField("passenger_count", DoubleType()),
        StructField("trip_distance", DoubleType()),
        StructField("RatecodeID", DoubleType()),
        StructField("store_and_fwd_flag", StringType()),
        StructField("PULocationID", LongType()),
        StructField("DOLocationID", LongType()),
        StructField("payment_type", LongType()),
        *_LANDED_FEES,
        StructField("improvement_surcharge", DoubleType()),
        StructField("total_amount", DoubleType()),
        StructField("congestion_surcharge", DoubleType()),
        StructField("Airport_fee", DoubleType()),
        StructField("cbd_congestion_fee", DoubleType()),
        StructField("source_file", StringType()),
        StructField("extracted_at", TimestampNTZType()),
    ]
)
GREEN_LANDED_SCHEMA = StructType(
    [
        StructField("VendorID", LongType()),
        StructField("lpep_pickup_datetime", TimestampNTZType()),
        StructField("lpep_dropoff_datetime", TimestampNTZType()),
        StructField("store_and_fwd_flag", StringType()),
        StructField("RatecodeID", DoubleType()),
        StructField("PULocationID", LongType()),
        StructField("DOLocationID", LongType()),
        StructField("passenger_count", LongType()),
        StructField("trip_distance", DoubleType()),
        *_LANDED_FEES,
        StructField("ehail_fee", DoubleType()),
        StructField("improvement_surcharge", DoubleType()),
        StructField("total_amount", DoubleType()),
        StructField("payment_type", LongType()),
        StructField("trip_type", LongType()),
        StructField("congestion_surcharge", DoubleType()),
        StructField("cbd_congestion_fee", DoubleType()),
        StructField("source_file", StringType()),
        StructField("extracted_at", TimestampNTZType()),
    ]
)
LANDED_SCHEMAS = {"yellow": YELLOW_LANDED_SCHEMA, "green": GREEN_LANDED_SCHEMA}
