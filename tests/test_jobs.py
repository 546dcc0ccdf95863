"""Stored-table jobs on the smallest table set: replacement, upserts, reruns, streams."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.compare import same_rows
from tripwright.operators.stage import corrections_as_staged, latest_corrections
from tripwright.plans import tasks
from tripwright.schemas import STAGED_TRIP_KEY
from tripwright.sources.lookups import read_payment_lookup, read_zone_lookup

T = dt.datetime


def _in(ts, start, end):
    return ts is not None and start <= ts < end


@pytest.fixture(scope="module")
def staged(spark, small):
    return tasks.staged_trips(spark, small).collect()


def _corrections(spark, folder, latest):
    corrections = spark.read.parquet(f"{folder}/trip_corrections.parquet")
    if latest:
        corrections = latest_corrections(corrections)
    zones = read_zone_lookup(spark, f"{folder}/taxi_zones.parquet")
    payments = read_payment_lookup(spark, f"{folder}/payment_types.parquet")
    return corrections_as_staged(corrections, zones, payments).collect()


def _key(row):
    return tuple(row[c] for c in STAGED_TRIP_KEY)


def test_replace_time_window_touches_only_the_window(spark, small, staged):
    start, end = T(2025, 3, 14, 6), T(2025, 3, 14, 12)
    got = tasks.replace_time_window(spark, small).collect()
    fresh = tasks.staged_trips(spark, small, start, end, ("yellow",)).collect()
    outside = [r for r in staged if not _in(r.pickup_datetime, start, end)]
    assert same_rows(got, outside + fresh)


def test_replace_empty_window_leaves_no_rows_there(spark, small, staged):
    start, end = T(2025, 4, 2), T(2025, 4, 3)
    got = tasks.replace_empty_window(spark, small).collect()
    assert same_rows(got, [r for r in staged if not _in(r.pickup_datetime, start, end)])


def test_out_of_window_replacement_is_refused(spark, small, staged):
    assert same_rows(tasks.reject_out_of_window_rows(spark, small).collect(), staged)


def test_append_keeps_both_copies(spark, small):
    got = tasks.append_raw_batch(spark, small)
    once = tasks.ingest_trips(spark, small, "2025-02-01", "2025-02-28")
    assert got.count() == 2 * once.count()
    assert got.exceptAll(once.unionAll(once)).count() == 0


def test_merge_replaces_matching_keys_and_inserts_the_rest(spark, small, staged):
    incoming = _corrections(spark, small, latest=True)
    keys = {_key(r) for r in incoming if None not in _key(r)}
    assert len(keys) == len([r for r in incoming if None not in _key(r)])
    want = [r for r in staged if _key(r) not in keys] + incoming
    assert same_rows(tasks.merge_trip_corrections(spark, small).collect(), want)


def test_delete_insert_removes_every_restated_key(spark, small, staged):
    incoming = _corrections(spark, small, latest=False)
    keys = {_key(r) for r in incoming if None not in _key(r)}
    want = [r for r in staged if _key(r) not in keys] + incoming
    assert same_rows(tasks.delete_insert_corrections(spark, small).collect(), want)


def test_rerun_of_a_day_duplicates_raw_only(spark, small):
    counts = {r.table_name: (r.rows_after_first, r.rows_after_second)
              for r in tasks.rerun_day_twice(spark, small).collect()}
    day = tasks.ingest_trips(spark, small, "2025-04-10", "2025-04-10").count()
    staged_day = tasks.staged_trips(spark, small, "2025-04-10", "2025-04-11")
    zones = staged_day.select("pickup_zone").distinct().count()
    assert counts == {"raw": (day, 2 * day), "staged": (staged_day.count(),) * 2,
                      "report": (zones, zones)}


def test_restarted_backfill_equals_one_run(spark, small, staged):
    resumed = tasks.resume_backfill_after_stop(spark, small).collect()
    assert same_rows(resumed, staged)


def test_late_rows_spare_the_other_trips_of_earlier_months(spark, small, monkeypatch):
    from tripwright.plans import jobs

    windows, stage = [], jobs.stage
    monkeypatch.setattr(jobs, "stage", lambda wh, start, end, *a, **k: windows.append(start) or stage(wh, start, end, *a, **k))
    run = lambda: tasks.resume_backfill_after_stop(spark, small, end_date="2025-02-28", stop_month=dt.date(2025, 2, 1)).collect()
    spared = run()
    assert windows == [T(2025, 1, 1), T(2025, 2, 1)]
    monkeypatch.setattr(jobs, "LATE_TRIPS", 0)  # more late trips than that: January is staged anew
    assert same_rows(run(), spared)
    assert windows[2:] == [T(2025, 1, 1), T(2025, 1, 1), T(2025, 2, 1)]


def test_stream_loads_each_row_once_across_restarts(spark, small):
    got = tasks.stream_ingest_trips(spark, small)
    landed = tasks.all_raw_trips(spark, small)
    assert got.count() == landed.count()
    assert got.exceptAll(landed).count() == 0 and landed.exceptAll(got).count() == 0


def test_stream_reads_tables_written_as_folders_of_parts(spark, small, tmp_path):
    for taxi_type in ("yellow", "green"):
        spark.read.parquet(f"{small}/{taxi_type}_trips.parquet").repartition(3).write.parquet(
            f"{tmp_path}/{taxi_type}_trips.parquet")
    got, landed = tasks.stream_ingest_trips(spark, str(tmp_path)), tasks.all_raw_trips(spark, small)
    assert got.count() == landed.count()
    assert got.exceptAll(landed).count() == 0


def test_streamed_staging_equals_batch_staging(spark, small, staged):
    assert same_rows(tasks.stream_stage_trips(spark, small).collect(), staged)


def test_report_checks_pass_on_staged_data(spark, small):
    assert all(r.passed for r in tasks.check_report_totals(spark, small).collect())
    assert all(r.passed for r in tasks.check_join_fanout(spark, small).collect())


def test_full_refresh_keeps_no_earlier_row(spark, small):
    got = tasks.full_refresh_table(spark, small)
    assert got.where(F.col("pickup_month") < F.lit("2025-02-01").cast("timestamp_ntz")) \
        .count() == 0


def test_empty_range_gives_zero_rows_with_raw_schema(spark, small):
    got = tasks.empty_ingest_fallback(spark, small)
    assert got.count() == 0
    assert got.columns == tasks.all_raw_trips(spark, small).columns


def test_checks_counted_in_the_write_equal_a_scan(spark, small):
    from tripwright.operators.quality import run_checks, staged_trip_checks
    from tripwright.plans import jobs
    from tripwright.sinks.tables import STAGED_TRIPS

    wh = tasks._warehouse(spark, small, "observed")
    observed = jobs.stage(wh, tasks.START, tasks.END, raw=tasks.all_raw_trips(spark, small))
    scanned = run_checks(wh.read_window(STAGED_TRIPS, tasks.START, tasks.END),
                         staged_trip_checks())
    assert same_rows(observed.collect(), scanned.collect())


def test_whole_day_replacement_refuses_rows_of_other_days(spark, small, staged):
    from tripwright.plans import jobs
    from tripwright.sinks.tables import STAGED_TRIPS, WindowViolation

    wh = tasks._warehouse(spark, small, "guard")
    jobs.stage(wh, tasks.START, tasks.END, raw=tasks.all_raw_trips(spark, small))
    april = tasks.staged_trips(spark, small, "2025-04-01", "2025-05-01")
    with pytest.raises(WindowViolation):
        wh.replace_window(STAGED_TRIPS, april, "2025-04-01", "2025-04-02")
    assert same_rows(wh.read(STAGED_TRIPS).collect(), staged)
