"""Results that must not depend on where a window cuts, the session's zone or the size of values."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tests.compare import same_rows
from tests.conftest import duck
from tripwright.functions.measures import exact_avg, exact_sum
from tripwright.functions.time import elapsed, parse_iso_date
from tripwright.operators.report import monthly_zone_report
from tripwright.plans import jobs, statements, tasks
from tripwright.plans.jobs import Sources
from tripwright.sinks.tables import RAW_TRIPS, STAGED_TRIPS, TRIP_REPORT, Warehouse, session_conf

T = dt.datetime


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_elapsed_time_ignores_the_session_zone(spark, zone):
    with session_conf(spark, "spark.sql.session.timeZone", zone):
        rows = spark.createDataFrame([(T(2025, 3, 9, 2, 30), T(2025, 3, 9, 3, 10))], "a timestamp_ntz, b timestamp_ntz")
        assert tuple(rows.select(elapsed("MINUTE", "a", "b"), elapsed("SECOND", "b", "a"), elapsed("HOUR", "a", "b"))
                     .first()) == (40, -2400, 0)


@pytest.mark.parametrize("values", [[0.1] * 1000 + [None], [9.9e12] * 20_000, [1e300, 1.0], [0.005, 0.01], [-0.03, -7e9],
                                    [9e13, 0.01] * 50, [None, None]])
def test_sums_are_exact_at_any_size(spark, values):
    got = spark.createDataFrame([(v,) for v in values], "v double").repartition(3).agg(exact_sum("v"), exact_avg("v")).first()
    known = [v for v in values if v is not None]
    assert got[0] == (pytest.approx(math.fsum(known), rel=1e-15) if known else None)
    assert got[1] == (pytest.approx(math.fsum(known) / len(known), rel=1e-15) if known else None)


def test_dates_are_trimmed_of_any_white_space(spark):
    rows = spark.createDataFrame([("\t2025-02-01\n",), (" 2025-02-01 ",), ("2025-2-1",), ("2025-02-30",)], "d string")
    day = dt.date(2025, 2, 1)
    assert [r[0] for r in rows.select(parse_iso_date("d")).collect()] == [day, day, None, None]


def test_report_of_a_cut_month_holds_the_whole_month(spark, small):
    whole = tasks.monthly_zone_report(spark, small).where("pickup_month = timestamp_ntz'2025-03-01'").collect()
    assert same_rows(tasks.monthly_zone_report(spark, small, "2025-03-10", "2025-03-20").collect(), whole)


def test_corrections_refresh_whole_months(spark, small):
    wh = tasks._staged_target(spark, small, "cut")
    jobs.report(wh, tasks.START, tasks.END)
    jobs.apply_corrections(wh, tasks._corrections_staged(spark, small, True), "2025-01-01", "2025-03-15")
    months = monthly_zone_report(wh.read_window(STAGED_TRIPS, "2025-01-01", "2025-04-01"))
    stored = wh.read(TRIP_REPORT).where("pickup_month < timestamp_ntz'2025-04-01'")
    assert same_rows(stored.collect(), months.collect())


def test_rerun_finds_trips_of_all_later_files(spark, small, tmp_path):
    # Made-up landing: a January trip that the March file delivers.
    trip = spark.read.parquet(f"{small}/yellow_trips.parquet").where(
        "passenger_count > 0 and total_amount > 0").limit(1).withColumns({
            "tpep_pickup_datetime": F.lit("2025-01-05 10:00:00").cast("timestamp_ntz"),
            "tpep_dropoff_datetime": F.lit("2025-01-05 10:20:00").cast("timestamp_ntz"),
            "source_file": F.lit("late.parquet")})
    trip.write.parquet(f"{tmp_path}/yellow_trips.parquet")
    spark.read.parquet(f"{small}/landing_files.parquet").limit(1).withColumns({
        "file_name": F.lit("late.parquet"), "taxi_type": F.lit("yellow"),
        "file_month": F.lit("2025-03-01").cast("date")}).write.parquet(f"{tmp_path}/landing_files.parquet")
    wh = Warehouse.fresh(spark, "late")
    jobs.load_lookups(wh, Sources.in_folder(small))
    jobs.rerun_window(wh, Sources.in_folder(str(tmp_path)), "2025-01-01", "2025-01-31", ["yellow"])
    assert wh.read(STAGED_TRIPS).count() == 1
    wh.drop()
    assert not spark.sql(f"SHOW DATABASES LIKE '{wh.namespace}*'").count()


def test_replayed_requests_equal_runs_one_after_another(spark, small):
    requests = tasks.parse_run_requests(spark, small).join(
        spark.read.parquet(f"{small}/run_requests.parquet").select("run_id", "requested_at"), "run_id")
    want = []
    for r in requests.where("is_valid").orderBy("requested_at", "run_id").collect():
        start, end = (T(d.year, d.month, d.day) for d in (r.start_date, r.end_date))
        kept = [] if r.full_refresh else [x for x in want if not start <= x.pickup_datetime < end]
        want = kept + tasks.staged_trips(spark, small, start, end, r.taxi_types).collect()
    assert want and same_rows(tasks.run_request_replay(spark, small).collect(), want)


def test_backfill_equals_the_report_statement(spark, small):
    want = duck(small).execute(statements.MONTHLY_ZONE_REPORT_SQL).fetchall()
    assert same_rows(tasks.backfill_range(spark, small).collect(), want)


def test_raw_rows_of_many_requests_are_stored_once(spark, small):
    wh = tasks._warehouse(spark, small, "requests")
    request = "SELECT {0}L run_id, timestamp_ntz'2025-02-0{0} 00:00:00' requested_at, true is_valid, false full_refresh, " \
              "date'2025-01-10' start_date, date'2025-01-20' end_date, array('yellow') taxi_types"
    jobs.replay_requests(wh, jobs.Sources.in_folder(small), spark.sql(" UNION ALL ".join(request.format(n) for n in range(1, 6))))
    landed = tasks.all_raw_trips(spark, small, ["yellow"]).where(
        "tpep_pickup_datetime >= '2025-01-10' AND tpep_pickup_datetime < '2025-01-20'")
    assert spark.table(wh.storage_name(RAW_TRIPS)).count() == landed.count() > 0
    for raw in (wh.read(RAW_TRIPS), spark.table(wh.name(RAW_TRIPS))):
        assert raw.count() == 5 * landed.count()
        assert same_rows(raw.distinct().collect(), landed.distinct().collect())
