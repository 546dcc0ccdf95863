"""Rows that jobs return or store, against SQL run by DuckDB or plain Python over the same tables."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from tests.compare import same_order, same_rows
from tests.conftest import duck
from tripwright.operators.conform import ColumnNameCollision, normalize_column_names
from tripwright.plans import jobs, tasks
from tripwright.plans.statements import MONTHLY_ZONE_REPORT_SQL, STAGED_TRIPS_SQL
from tripwright.schemas import RAW_SCHEMA
from tripwright.sinks.tables import CHECK_RESULTS, REJECTED_REQUESTS, Warehouse
from tripwright.sources.lookups import read_payment_lookup, read_zone_lookup

RENAMED = {"vendor_id": "VendorID", "ratecode_id": "RatecodeID", "pu_location_id": "PULocationID", "do_location_id": "DOLocationID"}


def _raw(taxi_type: str, extracted_at: str = "extracted_at") -> str:
    """SQL for all landed rows of a type in raw form, with the name of their file."""
    own = {"taxi_type": f"'{taxi_type}'", "extracted_at": extracted_at}
    if taxi_type == "green":
        own |= {"airport_fee": "NULL", "tpep_pickup_datetime": "lpep_pickup_datetime", "tpep_dropoff_datetime": "lpep_dropoff_datetime"}
    return "SELECT " + ", ".join(f"{own.get(c, RENAMED.get(c, c))} AS {c}" for c in RAW_SCHEMA.names) + f", source_file FROM {taxi_type}_trips"


BOTH = f"({_raw('yellow')} UNION ALL {_raw('green')})"
CHECKS = [("payment_types", "not_null", ["payment_type_id", "payment_type_name"]), ("payment_types", "unique", ["payment_type_id"]),
          ("taxi_zones", "not_null", ["locationid", "borough", "zone", "service_zone"]), ("taxi_zones", "unique", ["locationid"]),
          ("staged_trips", "not_null", ["total_amount"]), ("staged_trips", "non_negative", ["trip_duration_minutes", "total_amount"]),
          ("staged_trips", "accepted_values", ["vendor_id"])]
COUNTED = {"not_null": "count(*) - count({0})", "unique": "count({0}) - count(DISTINCT {0})", "non_negative": "count_if({0} < 0)",
           "accepted_values": "count_if({0} NOT IN (1, 2, 4))"}
QUALITY = " UNION ALL ".join(
    f"SELECT '{table}', '{c}', '{check}', {COUNTED[check].format(c)} AS n, n = 0 FROM {'staged' if table == 'staged_trips' else table}"
    for table, check, columns in CHECKS for c in columns)
INPUTS = ["yellow_trips", "green_trips", "trip_corrections", "landing_files", "run_requests", "taxi_zones", "payment_types"]
KEY = "VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID"

CASES = {
    "ingest_trips": (tasks.ingest_trips, f"""
        SELECT x.* EXCLUDE (source_file) FROM {BOTH} x JOIN landing_files ON source_file = file_name
        WHERE file_month BETWEEN '2025-02-01' AND '2025-05-01'
          AND tpep_pickup_datetime >= '2025-02-10' AND tpep_pickup_datetime < '2025-05-21'"""),
    "read_monthly_files": (tasks.read_monthly_files, """
        SELECT * FROM yellow_trips WHERE source_file IN (SELECT file_name FROM landing_files
          WHERE taxi_type = 'yellow' AND file_month IN ('2025-02-01', '2025-03-01'))"""),
    "stamp_load": (tasks.stamp_load, f"SELECT * EXCLUDE (source_file) FROM ({_raw('green', 'TIMESTAMP ' + repr('2025-08-01 06:00:00'))})"),
    "filter_inclusive_days": (tasks.filter_inclusive_days_query, """
        SELECT * FROM yellow_trips WHERE tpep_pickup_datetime >= '2025-03-01' AND tpep_pickup_datetime < '2025-04-01'"""),
    "normalize_column_names": (tasks.normalize_column_names, "SELECT * FROM yellow_trips"),
    "misfiled_trip_months": (tasks.misfiled_trip_months, f"""
        SELECT x.taxi_type, file_month, date_trunc('month', tpep_pickup_datetime)::DATE AS m, count(*)
        FROM {BOTH} x JOIN landing_files ON source_file = file_name WHERE m <> file_month GROUP BY ALL"""),
    "monthly_landing_coverage": (tasks.monthly_landing_coverage, f"""
        SELECT taxi_type, file_month, count(*), count(n), coalesce(sum(n), 0)::BIGINT, min(landed_at), max(landed_at)
        FROM landing_files LEFT JOIN (SELECT source_file, count(*) AS n FROM {BOTH} GROUP BY ALL) ON source_file = file_name
        GROUP BY ALL"""),
    "correction_key_conflicts": (tasks.correction_key_conflicts, f"""
        SELECT {KEY}, count(*), max(corrected_at), count_if(corrected_at = latest) > 1
        FROM (SELECT *, max(corrected_at) OVER (PARTITION BY {KEY}) AS latest FROM trip_corrections)
        GROUP BY {KEY} HAVING count(*) > 1"""),
    "quality_suite": (tasks.quality_suite, f"WITH staged AS ({STAGED_TRIPS_SQL}) {QUALITY}"),
    "scan_stored_table": (tasks.scan_stored_table, STAGED_TRIPS_SQL),
    "adhoc_sql": (tasks.adhoc_sql, f"""
        SELECT x.taxi_type, tpep_pickup_datetime::DATE, count(*), sum(total_amount)
        FROM {BOTH} x JOIN landing_files ON source_file = file_name
        WHERE file_month = '2025-02-01' AND tpep_pickup_datetime >= '2025-02-01' AND tpep_pickup_datetime < '2025-03-01' GROUP BY ALL"""),
    "payment_lookup": (tasks.load_payment_lookup, "SELECT * FROM payment_types"),
    "zone_lookup": (tasks.load_zone_lookup, "SELECT locationid, borough, zone, service_zone FROM taxi_zones"),
}


@pytest.mark.parametrize("name", CASES)
def test_rows_equal_those_of_a_query(spark, small, name):
    job, sql = CASES[name]
    assert same_rows(job(spark, small).collect(), duck(small).execute(sql).fetchall())


def test_row_counts(spark, small):
    con = duck(small)
    count = lambda sql: con.execute(f"SELECT count(*) FROM ({sql})").fetchone()[0]
    want = {t: count(f"FROM {t}") for t in INPUTS} | {
        "staged_trips": count(STAGED_TRIPS_SQL), "trip_report": count(MONTHLY_ZONE_REPORT_SQL),
        "raw_trips": count(f"""SELECT 1 FROM {BOTH} JOIN landing_files ON source_file = file_name WHERE file_month BETWEEN '2025-01-01'
            AND '2025-06-01' AND tpep_pickup_datetime >= '2025-01-01' AND tpep_pickup_datetime < '2025-07-01'""")}
    assert dict(tasks.table_row_counts(spark, small).collect()) == want


def test_orders(spark, small):
    times = [r.pickup_datetime for r in tasks.staged_trips_newest_first(spark, small).collect()]
    assert times == sorted(times, reverse=True) and len(set(times)) > 100
    report = tasks.backfill_range(spark, small).collect()
    assert same_order(report, sorted(report, key=lambda r: (-r.pickup_month.timestamp(), r.pickup_zone is None, (r.pickup_zone or "").encode())))


def test_view_follows_the_staged_table(spark, small):
    wh = Warehouse.fresh(spark, "view")
    spark.sql(f"CREATE DATABASE {wh.database('raw')} LOCATION '{wh.root}/raw'")
    spark.range(3).write.saveAsTable(f"{wh.database('raw')}.numbers")
    view = wh.create_view("report", "doubled", f"SELECT id * 2 AS n FROM {wh.database('raw')}.numbers")
    spark.range(7, 8).write.insertInto(f"{wh.database('raw')}.numbers")
    assert sorted(r.n for r in spark.table(view).collect()) == [0, 2, 4, 14]


def test_seeds_from_csv_keep_literal_names(spark, tmp_path):
    # Made-up seeds.
    (tmp_path / "zones.csv").write_text('"locationid","borough","zone","service_zone"\n264,"Unknown","NA","N/A"\n7,"Queens","A, ""B""",""\n')
    (tmp_path / "payments.csv").write_text("payment_type_id,payment_type_name\n0,flexible\n1,card\n")
    assert sorted(map(tuple, read_zone_lookup(spark, f"{tmp_path}/zones.csv").collect())) == [
        (7, "Queens", 'A, "B"', ""), (264, "Unknown", "NA", "N/A")]
    assert sorted(map(tuple, read_payment_lookup(spark, f"{tmp_path}/payments.csv").collect())) == [(0, "flexible"), (1, "card")]


def test_columns_of_one_name_are_refused(spark):
    with pytest.raises(ColumnNameCollision, match="VendorID.*vendor_id"):
        normalize_column_names(spark.sql("SELECT 1 AS VendorID, 2 AS vendor_id"))


def _parsed(row):
    def day(text):
        text = (text or "").strip()
        try:
            return dt.date.fromisoformat(text) if re.fullmatch(r"\d{4}-\d\d-\d\d", text) else None
        except ValueError:
            return None
    start, end = day(row.start_date), day(row.end_date)
    types = sorted({t.strip().lower() for t in row.taxi_types or []}) or ["yellow"]
    reason = ("bad_start_date" if not start else "bad_end_date" if not end else "empty_range" if end <= start
              else "unknown_taxi_type" if set(types) - {"yellow", "green"} else None)
    return row.run_id, start, end, types, bool(row.full_refresh), reason is None, reason


def test_requests_are_parsed_listed_and_quarantined(spark, odd):
    wh = Warehouse.fresh(spark, "requests")
    want = [_parsed(r) for r in spark.read.parquet(f"{odd}/run_requests.parquet").collect()]
    assert same_rows(tasks.parse_run_requests(spark, odd, wh).collect(), want)
    held = wh.read(REJECTED_REQUESTS).select("run_id", "reason").collect()
    assert held and same_rows(held, [(r[0], r[6]) for r in want if r[6]])
    files = [(r[0], t, m // 12, m % 12 + 1, f"{t}_tripdata_{m // 12}-{m % 12 + 1:02}.parquet") for r in want if r[5] for t in r[3]
             for last in [r[2] - dt.timedelta(days=1)]
             for m in range(r[1].year * 12 + r[1].month - 1, last.year * 12 + last.month)]
    assert same_rows(tasks.run_file_manifest(spark, odd).collect(), files)


def test_check_results_are_stored(spark, small):
    wh = Warehouse.fresh(spark, "checks")
    jobs.load_payment_lookup(wh, f"{small}/payment_types.parquet")
    assert {(r.column_name, r.check_name, r.violations) for r in wh.read(CHECK_RESULTS).collect()} == {
        ("payment_type_id", "not_null", 0), ("payment_type_id", "unique", 0), ("payment_type_name", "not_null", 0)}
