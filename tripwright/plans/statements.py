"""Plain SQL statements of what several jobs return, for testing them.

Each statement restates a job over the landed tables registered as views
under their own names (``yellow_trips``, ``green_trips``, ``taxi_zones``,
``payment_types``, ``landing_files``), written independently of the Spark
code and in a dialect DuckDB runs: raw trips conformed from both taxi types,
the validity rules of the usual half-year window, the keep-first
deduplication, the lookup labels and the month and zone report. The tests
run each statement on the same tables and compare it with the Spark job.
"""

_RAW = """
raw AS (
  SELECT CAST(VendorID AS BIGINT) AS vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime,
         CAST(passenger_count AS DOUBLE) AS passenger_count, trip_distance,
         RatecodeID AS ratecode_id, store_and_fwd_flag, PULocationID AS pu_location_id,
         DOLocationID AS do_location_id, payment_type, fare_amount, extra, mta_tax, tip_amount,
         tolls_amount, improvement_surcharge, total_amount, congestion_surcharge,
         Airport_fee AS airport_fee, cbd_congestion_fee, extracted_at, 'yellow' AS taxi_type
  FROM yellow_trips
  UNION ALL
  SELECT CAST(VendorID AS BIGINT), lpep_pickup_datetime, lpep_dropoff_datetime,
         CAST(passenger_count AS DOUBLE), trip_distance, RatecodeID, store_and_fwd_flag,
         PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount,
         tolls_amount, improvement_surcharge, total_amount, congestion_surcharge,
         CAST(NULL AS DOUBLE), cbd_congestion_fee, extracted_at, 'green'
  FROM green_trips
)"""

_VALID = """
valid AS (
  SELECT * FROM raw
  WHERE tpep_pickup_datetime >= TIMESTAMP '2025-01-01' AND tpep_pickup_datetime < TIMESTAMP '2025-07-01'
    AND date_sub('second', tpep_pickup_datetime, tpep_dropoff_datetime) > 0
    AND date_sub('hour', tpep_pickup_datetime, tpep_dropoff_datetime) < 24
    AND passenger_count > 0 AND NOT isnan(passenger_count)
    AND total_amount >= 0 AND NOT isnan(total_amount)
)"""

# The first failed validity rule of each raw row, in the order the rules are checked.
_REJECTED = """
rejected AS (
  SELECT * FROM (
    SELECT *, CASE
      WHEN tpep_pickup_datetime IS NULL OR tpep_pickup_datetime < TIMESTAMP '2025-01-01'
           OR tpep_pickup_datetime >= TIMESTAMP '2025-07-01' THEN 'outside_window'
      WHEN tpep_dropoff_datetime IS NULL
           OR date_sub('second', tpep_pickup_datetime, tpep_dropoff_datetime) <= 0
           THEN 'bad_duration'
      WHEN date_sub('hour', tpep_pickup_datetime, tpep_dropoff_datetime) >= 24 THEN 'too_long'
      WHEN passenger_count IS NULL OR isnan(passenger_count) OR passenger_count <= 0
           THEN 'bad_passengers'
      WHEN total_amount IS NULL OR isnan(total_amount) OR total_amount < 0 THEN 'bad_total'
    END AS reject_reason
    FROM raw)
  WHERE reject_reason IS NOT NULL
)"""

_REST = ("passenger_count, trip_distance, ratecode_id, store_and_fwd_flag, payment_type, "
         "fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, "
         "total_amount, congestion_surcharge, airport_fee, cbd_congestion_fee, taxi_type")
_REST_ORDER = ", ".join(f"{c} ASC NULLS LAST" for c in _REST.split(", "))

_DEDUP = f"""
deduped AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, pu_location_id,
                   do_location_id
      ORDER BY extracted_at ASC NULLS LAST, {_REST_ORDER}) AS rn
    FROM valid)
  WHERE rn = 1
)"""

_DEDUP_LATEST = f"""
deduped AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, pu_location_id,
                   do_location_id
      ORDER BY extracted_at DESC NULLS LAST, {_REST_ORDER}) AS rn
    FROM valid)
  WHERE rn = 1
)"""

_FARE_REST = ("vendor_id, passenger_count, trip_distance, ratecode_id, store_and_fwd_flag, "
              "payment_type, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, "
              "total_amount, congestion_surcharge, airport_fee, cbd_congestion_fee, taxi_type")
_FARE_REST_ORDER = ", ".join(f"{c} ASC NULLS LAST" for c in _FARE_REST.split(", "))

_DEDUP_FARE_KEY = f"""
deduped AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY tpep_pickup_datetime, tpep_dropoff_datetime, pu_location_id,
                   do_location_id, fare_amount
      ORDER BY extracted_at ASC NULLS LAST, {_FARE_REST_ORDER}) AS rn
    FROM valid)
  WHERE rn = 1
)"""

_STAGED = """
staged AS (
  SELECT d.vendor_id, d.tpep_pickup_datetime AS pickup_datetime,
         d.tpep_dropoff_datetime AS dropoff_datetime,
         date_sub('minute', d.tpep_pickup_datetime, d.tpep_dropoff_datetime) AS trip_duration_minutes,
         d.passenger_count, d.trip_distance, d.ratecode_id, d.store_and_fwd_flag,
         d.pu_location_id, pz.zone AS pickup_zone, pz.borough AS pickup_borough,
         d.do_location_id, dz.zone AS dropoff_zone, dz.borough AS dropoff_borough,
         d.payment_type, p.payment_type_name, d.fare_amount, d.extra, d.mta_tax, d.tip_amount,
         d.tolls_amount, d.improvement_surcharge, d.total_amount, d.congestion_surcharge,
         d.airport_fee, d.cbd_congestion_fee, d.extracted_at
  FROM deduped d
  LEFT JOIN taxi_zones pz ON d.pu_location_id = pz.locationid
  LEFT JOIN taxi_zones dz ON d.do_location_id = dz.locationid
  LEFT JOIN payment_types p ON d.payment_type = p.payment_type_id
)"""

_REPORT = """
SELECT date_trunc('month', pickup_datetime) AS pickup_month, pickup_zone,
       COUNT(*) AS total_trips,
       CAST(SUM(trip_duration_minutes) AS BIGINT) AS total_trip_duration_minutes,
       SUM(passenger_count) AS total_passengers, SUM(trip_distance) AS total_trip_distance,
       SUM(fare_amount) AS total_fare_amount, SUM(tip_amount) AS total_tip_amount,
       SUM(tolls_amount) AS total_tolls_amount, SUM(total_amount) AS total_total_amount,
       SUM(airport_fee) AS total_airport_fee,
       AVG(trip_duration_minutes) AS avg_trip_duration_minutes,
       AVG(passenger_count) AS avg_passenger_count, AVG(trip_distance) AS avg_trip_distance,
       AVG(total_amount) AS avg_total_amount, MAX(tip_amount) AS max_tip_amount,
       MAX(total_amount) AS max_total_amount
FROM staged
GROUP BY 1, 2
"""

VALID_TRIPS_SQL = f"WITH {_RAW}, {_VALID} SELECT * FROM valid"
DEDUP_TRIPS_SQL = f"WITH {_RAW}, {_VALID}, {_DEDUP} SELECT * FROM deduped"
STAGED_TRIPS_SQL = f"WITH {_RAW}, {_VALID}, {_DEDUP}, {_STAGED} SELECT * FROM staged"
STAGED_TRIPS_NEWEST_FIRST_SQL = (
    f"WITH {_RAW}, {_VALID}, {_DEDUP}, {_STAGED} SELECT * FROM staged "
    "ORDER BY pickup_datetime DESC"
)
MONTHLY_ZONE_REPORT_SQL = f"WITH {_RAW}, {_VALID}, {_DEDUP}, {_STAGED} {_REPORT}"
SHARED_ZONE_NAMES_SQL = """
SELECT zone, list_sort(list(locationid)) AS ids, list_sort(list(DISTINCT borough)) AS boroughs
FROM taxi_zones GROUP BY zone HAVING COUNT(*) >= 2"""
LANDED_FILE_STATUS_SQL = """
WITH counts AS (
  SELECT 'yellow' AS taxi_type, source_file, COUNT(*) AS n FROM yellow_trips GROUP BY 2
  UNION ALL
  SELECT 'green', source_file, COUNT(*) FROM green_trips GROUP BY 2)
SELECT f.file_id, f.file_name, f.taxi_type, f.file_month,
       CAST(COALESCE(c.n, 0) AS BIGINT) AS rows,
       CASE WHEN COALESCE(c.n, 0) > 0 THEN 'loaded' ELSE 'empty' END AS status
FROM landing_files f LEFT JOIN counts c
  ON c.taxi_type = f.taxi_type AND c.source_file = f.file_name"""
ENRICHED_YELLOW_TRIPS_SQL = f"""
WITH {_RAW}
SELECT r.*, pz.zone AS pickup_zone, pz.borough AS pickup_borough,
       dz.zone AS dropoff_zone, dz.borough AS dropoff_borough, p.payment_type_name
FROM raw r
LEFT JOIN taxi_zones pz ON r.pu_location_id = pz.locationid
LEFT JOIN taxi_zones dz ON r.do_location_id = dz.locationid
LEFT JOIN payment_types p ON r.payment_type = p.payment_type_id
WHERE r.taxi_type = 'yellow'"""
BOROUGH_FLOW_REPORT_SQL = f"""
WITH {_RAW}, {_VALID}, {_DEDUP}, {_STAGED}
SELECT date_trunc('month', pickup_datetime) AS pickup_month, pickup_borough, dropoff_borough,
       COUNT(*) AS total_trips, SUM(total_amount) AS total_total_amount,
       SUM(trip_distance) AS total_trip_distance,
       AVG(trip_duration_minutes) AS avg_trip_duration_minutes
FROM staged
GROUP BY 1, 2, 3"""
REJECTION_SUMMARY_SQL = f"""
WITH {_RAW}, {_REJECTED}
SELECT taxi_type, CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS pickup_month,
       reject_reason, COUNT(*) AS rejected_rows
FROM rejected
GROUP BY 1, 2, 3"""
ZONE_ID_REPORT_SQL = f"""
WITH {_RAW}, {_VALID}, {_DEDUP}, {_STAGED}
SELECT date_trunc('month', pickup_datetime) AS pickup_month, pu_location_id, pickup_zone,
       pickup_borough,
       COUNT(*) AS total_trips,
       CAST(SUM(trip_duration_minutes) AS BIGINT) AS total_trip_duration_minutes,
       SUM(passenger_count) AS total_passengers, SUM(trip_distance) AS total_trip_distance,
       SUM(fare_amount) AS total_fare_amount, SUM(tip_amount) AS total_tip_amount,
       SUM(tolls_amount) AS total_tolls_amount, SUM(total_amount) AS total_total_amount,
       SUM(airport_fee) AS total_airport_fee,
       AVG(trip_duration_minutes) AS avg_trip_duration_minutes,
       AVG(passenger_count) AS avg_passenger_count, AVG(trip_distance) AS avg_trip_distance,
       AVG(total_amount) AS avg_total_amount, MAX(tip_amount) AS max_tip_amount,
       MAX(total_amount) AS max_total_amount
FROM staged
GROUP BY 1, 2, 3, 4"""
HOURLY_DEMAND_PROFILE_SQL = f"""
WITH {_RAW}, {_VALID}, {_DEDUP}
SELECT taxi_type, isodow(tpep_pickup_datetime) AS pickup_weekday,
       hour(tpep_pickup_datetime) AS pickup_hour,
       COUNT(*) AS total_trips, SUM(total_amount) AS total_total_amount,
       AVG(total_amount) AS avg_total_amount, AVG(trip_distance) AS avg_trip_distance,
       AVG(date_sub('minute', tpep_pickup_datetime, tpep_dropoff_datetime))
         AS avg_trip_duration_minutes
FROM deduped
GROUP BY 1, 2, 3"""
REJECTED_TRIPS_SQL = f"WITH {_RAW}, {_REJECTED} SELECT * FROM rejected"
DEDUP_LATEST_LOAD_SQL = f"WITH {_RAW}, {_VALID}, {_DEDUP_LATEST} SELECT * FROM deduped"
DEDUP_PRIMARY_KEY_SQL = f"WITH {_RAW}, {_VALID}, {_DEDUP_FARE_KEY} SELECT * FROM deduped"
DAILY_PAYMENT_REPORT_SQL = f"""
WITH {_RAW}, {_VALID}, {_DEDUP}
SELECT CAST(d.tpep_pickup_datetime AS DATE) AS pickup_date, d.taxi_type, d.payment_type,
       p.payment_type_name,
       COUNT(*) AS total_trips,
       CAST(SUM(date_sub('minute', d.tpep_pickup_datetime, d.tpep_dropoff_datetime)) AS BIGINT)
         AS total_trip_duration_minutes,
       SUM(d.passenger_count) AS total_passengers, SUM(d.trip_distance) AS total_trip_distance,
       SUM(d.fare_amount) AS total_fare_amount, SUM(d.tip_amount) AS total_tip_amount,
       SUM(d.tolls_amount) AS total_tolls_amount, SUM(d.total_amount) AS total_total_amount,
       SUM(d.airport_fee) AS total_airport_fee,
       AVG(date_sub('minute', d.tpep_pickup_datetime, d.tpep_dropoff_datetime))
         AS avg_trip_duration_minutes,
       AVG(d.passenger_count) AS avg_passenger_count, AVG(d.trip_distance) AS avg_trip_distance,
       AVG(d.total_amount) AS avg_total_amount, MAX(d.tip_amount) AS max_tip_amount,
       MAX(d.total_amount) AS max_total_amount
FROM deduped d LEFT JOIN payment_types p ON d.payment_type = p.payment_type_id
GROUP BY 1, 2, 3, 4"""
TOP_PAYMENT_TYPES_SQL = f"""
WITH {_RAW}, {_VALID}, {_DEDUP},
counts AS (
  SELECT d.payment_type, p.payment_type_name, COUNT(*) AS trips
  FROM deduped d LEFT JOIN payment_types p ON d.payment_type = p.payment_type_id
  GROUP BY 1, 2),
ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY trips DESC, payment_type ASC NULLS LAST) AS INTEGER)
           AS rank, payment_type, payment_type_name, trips
  FROM counts)
SELECT * FROM ranked WHERE rank <= 3"""


def _file_duplicates(taxi_type: str, pickup: str, dropoff: str) -> str:
    """Rows, distinct rows and distinct trip keys per file of one taxi type's landed table."""
    table = f"{taxi_type}_trips"
    return f"""
  SELECT '{taxi_type}' AS taxi_type, r.source_file, r.rows, r.distinct_rows, k.distinct_keys
  FROM (SELECT source_file, SUM(n) AS rows, COUNT(*) AS distinct_rows
        FROM (SELECT *, COUNT(*) AS n FROM {table} GROUP BY ALL) GROUP BY source_file) r
  JOIN (SELECT source_file, COUNT(*) AS distinct_keys
        FROM (SELECT DISTINCT source_file, VendorID, {pickup}, {dropoff}, PULocationID,
                     DOLocationID FROM {table}) GROUP BY source_file) k
    ON r.source_file IS NOT DISTINCT FROM k.source_file"""


DUPLICATE_TRIP_AUDIT_SQL = (
    "SELECT taxi_type, source_file, CAST(rows AS BIGINT) AS rows, distinct_rows, distinct_keys "
    "FROM ("
    + _file_duplicates("yellow", "tpep_pickup_datetime", "tpep_dropoff_datetime")
    + "\n  UNION ALL"
    + _file_duplicates("green", "lpep_pickup_datetime", "lpep_dropoff_datetime")
    + ")"
)
UNION_TRIP_TYPES_SQL = """
SELECT CAST(VendorID AS BIGINT) AS VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
       passenger_count, trip_distance, RatecodeID, store_and_fwd_flag, PULocationID,
       DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
       improvement_surcharge, total_amount, congestion_surcharge, Airport_fee,
       cbd_congestion_fee, source_file, extracted_at,
       CAST(NULL AS TIMESTAMP) AS lpep_pickup_datetime,
       CAST(NULL AS TIMESTAMP) AS lpep_dropoff_datetime,
       CAST(NULL AS DOUBLE) AS ehail_fee, CAST(NULL AS BIGINT) AS trip_type,
       'yellow' AS taxi_type
FROM yellow_trips
UNION ALL
SELECT VendorID, NULL, NULL, CAST(passenger_count AS DOUBLE), trip_distance, RatecodeID,
       store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra,
       mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
       congestion_surcharge, NULL, cbd_congestion_fee, source_file, extracted_at,
       lpep_pickup_datetime, lpep_dropoff_datetime, ehail_fee, trip_type, 'green'
FROM green_trips"""
