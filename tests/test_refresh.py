"""Files as loads of their own: repeated loads, republished files, file streams and fetches."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.compare import same_rows
from tripwright.plans import jobs, refresh, tasks
from tripwright.sinks.tables import FETCH_STATUS, FILE_STATUS, LOAD_COLUMN, RAW_TRIPS, STAGED_TRIPS, TRIP_REPORT, Warehouse
from tripwright.streaming.files import stream_monthly_files

WINDOW = ("2025-01-01", "2025-07-01")


def _trip(day, zone=1, amount=10.0):
    """A made-up trip of twenty minutes."""
    return (f"SELECT 1L VendorID, timestamp_ntz'{day} 10:00:00' tpep_pickup_datetime, timestamp_ntz'{day} 10:20:00' "
            f"tpep_dropoff_datetime, 1D passenger_count, {zone}L PULocationID, 2L DOLocationID, {amount}D total_amount, "
            f"1L payment_type, timestamp_ntz'2025-08-01 00:00:00' extracted_at")


def _warehouse(spark):
    wh = Warehouse.fresh(spark, "refresh")
    zones = spark.sql("SELECT * FROM VALUES (1L, 'A', 'North', 'x'), (2L, 'B', 'South', 'x') t(locationid, borough, zone, service_zone)")
    payments = spark.sql("SELECT 1L payment_type_id, 'card' payment_type_name")
    jobs.load_lookup_frames(wh, zones, payments)
    return wh


def _totals(wh):
    return {(f"{r.pickup_month:%m}", r.pickup_zone, r.total_trips, r.total_total_amount) for r in wh.read(TRIP_REPORT).collect()}


def _raw(spark, load, *trips):
    from tripwright.operators.conform import conform_raw

    rows = spark.sql(" UNION ALL ".join(trips or [_trip("2025-01-01")])).where("true" if trips else "false")
    return conform_raw(rows, "yellow").withColumn(LOAD_COLUMN, F.lit(load))


def test_a_stop_before_the_record_of_a_backfill_step_leaves_one_copy(spark, small, monkeypatch):
    sources = jobs.Sources.in_folder(small)
    wh = Warehouse.fresh(spark, "stopped")

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(jobs, "_record_step", stop)
        with pytest.raises(KeyboardInterrupt):
            jobs.monthly_backfill(wh, sources, "2025-01-01", "2025-01-31")
    stored = wh.read(RAW_TRIPS).count()
    jobs.monthly_backfill(wh, sources, "2025-01-01", "2025-01-31")
    assert wh.read(RAW_TRIPS).count() == stored > 0


def test_a_republished_file_takes_its_old_trips_with_it(spark):
    wh = _warehouse(spark)
    first = _raw(spark, "a", _trip("2025-01-31"), _trip("2025-02-01"), _trip("2025-02-02"))
    refresh.refresh_loads(wh, first.union(_raw(spark, "b", _trip("2025-02-02", 2))), ["a", "b"], "first", *WINDOW)
    assert _totals(wh) == {("01", "North", 1, 10.0), ("02", "North", 2, 20.0), ("02", "South", 1, 10.0)}
    second = _raw(spark, "a", _trip("2025-02-01", amount=11.0))
    for _ in range(2):
        refresh.refresh_loads(wh, second, ["a"], "second", *WINDOW)
        assert _totals(wh) == {("02", "North", 1, 11.0), ("02", "South", 1, 10.0)}
        assert wh.read(RAW_TRIPS).count() == 2
    refresh.refresh_loads(wh, _raw(spark, "a"), ["a"], "withdrawn", *WINDOW)
    assert _totals(wh) == {("02", "South", 1, 10.0)}


def test_stored_folders_do_not_grow_with_the_number_of_files(spark):
    wh = _warehouse(spark)
    names = [f"file {n}" for n in range(12)]
    rows = _raw(spark, "x", _trip("2025-02-01"), _trip("2025-02-02")).drop(LOAD_COLUMN).crossJoin(
        spark.createDataFrame([(n,) for n in names], f"{LOAD_COLUMN} string"))
    assert wh.replace_loads(RAW_TRIPS, rows, names) == {dt.date(2025, 2, 1), dt.date(2025, 2, 2)}
    assert spark.sql(f"SHOW PARTITIONS {wh.storage_name(RAW_TRIPS)}").count() == 2
    # One file comes again with a single trip; the others keep theirs.
    wh.replace_loads(RAW_TRIPS, _raw(spark, "file 3", _trip("2025-02-02")), ["file 3"])
    assert wh.read(RAW_TRIPS).count() == 2 * 11 + 1


def test_a_refresh_stopped_after_storing_raw_rows_is_made_up_for(spark, monkeypatch):
    wh = _warehouse(spark)
    refresh.refresh_loads(wh, _raw(spark, "a", _trip("2025-01-31"), _trip("2025-02-01")), ["a"], "first", *WINDOW)

    def stop(*_):
        raise KeyboardInterrupt

    second = _raw(spark, "a", _trip("2025-02-01"))
    with monkeypatch.context() as patch:
        patch.setattr(refresh, "restage_days", stop)
        with pytest.raises(KeyboardInterrupt):
            refresh.refresh_loads(wh, second, ["a"], "second", *WINDOW)
    assert len(_totals(wh)) == 2
    refresh.refresh_loads(wh, second, ["a"], "second", *WINDOW)
    assert _totals(wh) == {("02", "North", 1, 10.0)}


def _damage(path):
    """Overwrite the data pages of a one-file Parquet table and keep its footer."""
    with open(path, "r+b") as file:
        file.seek(4)
        file.write(b"\xff" * 400)


def _single_file(spark, sql, path):
    spark.sql(sql).toPandas().to_parquet(path, index=False, coerce_timestamps="us")


def test_a_stream_takes_drifting_files_and_passes_over_broken_ones(spark, tmp_path):
    wh, folder, checkpoint = _warehouse(spark), tmp_path / "landing", str(tmp_path / "checkpoint")
    folder.mkdir()
    _single_file(spark, _trip("2025-02-01"), folder / "yellow_tripdata_2025-02.parquet")
    (folder / "yellow_tripdata_2025-03.parquet").write_text("made-up text, not Parquet")
    _single_file(spark, _trip("2025-04-01"), folder / "yellow_tripdata_2025-04.parquet")
    _damage(folder / "yellow_tripdata_2025-04.parquet")
    stream_monthly_files(wh, str(folder), checkpoint, *WINDOW)
    assert _totals(wh) == {("02", "North", 1, 10.0)}
    # A later file repeats that trip, adds a late one, and holds the vendor as a double.
    later = " UNION ALL ".join([_trip("2025-02-01"), _trip("2025-02-03")]).replace("1L VendorID", "1D vendorid")
    spark.sql(later).write.parquet(f"{folder}/yellow_tripdata_2025-05.parquet")
    for _ in range(2):
        stream_monthly_files(wh, str(folder), checkpoint, *WINDOW)
        assert _totals(wh) == {("02", "North", 2, 20.0)}
        assert wh.read(RAW_TRIPS).count() == 3
    status = {(r.file_month.month, r.status) for r in wh.read(FILE_STATUS).collect()}
    assert status == {(2, "loaded"), (3, "unreadable"), (4, "unreadable"), (5, "loaded")}


def test_fetched_files_have_a_status_and_faulty_ones_add_nothing(spark, tmp_path):
    contents = {"loaded": _trip("2025-02-01"), "text": _trip("2025-02-02").replace("1L VendorID", "'1' VendorID"),
                "bad": _trip("2025-02-03").replace("10.0D total_amount", "'n/a' total_amount"),
                "empty": f"SELECT * FROM ({_trip('2025-02-04')}) WHERE false"}
    for name, sql in contents.items():
        _single_file(spark, sql, tmp_path / name)
    (tmp_path / "broken").write_text("made-up text, not Parquet")
    names = [*contents, "broken", "nowhere"]
    files = spark.createDataFrame([(n, "same name", "yellow", dt.date(2025, 2, 1), f"file://{tmp_path}/{name}")
                                   for n, name in enumerate(names)],
                                  "file_id long, file_name string, taxi_type string, file_month date, url string")
    wh = Warehouse.fresh(spark, "fetch")
    got = {names[r.file_id]: (r.status, r.rows_loaded) for r in jobs.ingest_remote_files(wh, files).collect()}
    assert got == {"loaded": ("loaded", 1), "text": ("loaded", 1), "bad": ("bad_value", 0), "empty": ("empty", 0),
                   "broken": ("unreadable", 0), "nowhere": ("missing", 0)}
    jobs.ingest_remote_files(wh, files)
    rows = wh.read(RAW_TRIPS).collect()
    assert sorted((r.vendor_id, r.tpep_pickup_datetime.day) for r in rows) == [(1, 1), (1, 2)]
    assert wh.read(FETCH_STATUS).count() == 2 * len(names)


def test_a_rebuild_keeps_months_that_would_lose_trips(spark):
    wh = _warehouse(spark)
    january, february = [_trip("2025-01-03"), _trip("2025-01-04")], [_trip("2025-02-03")]
    outcome = lambda df: {f"{r.pickup_month:%m}": tuple(r)[1:] for r in df.collect()}
    first = refresh.rebuild_guarded(wh, _raw(spark, "a", *january, *february), *WINDOW)
    assert outcome(first) == {"01": (0, 2, True, 2, 20.0), "02": (0, 1, True, 1, 10.0)}
    for _ in range(2):
        again = refresh.rebuild_guarded(wh, _raw(spark, "a", january[0], _trip("2025-02-05", amount=7.0)), *WINDOW)
        assert outcome(again) == {"01": (2, 1, False, 2, 20.0), "02": (1, 1, True, 1, 7.0)}
        assert _totals(wh) == {("01", "North", 2, 20.0), ("02", "North", 1, 7.0)}
    nothing = refresh.rebuild_guarded(wh, _raw(spark, "a"), *WINDOW)
    assert outcome(nothing) == {"01": (2, 0, False, 2, 20.0), "02": (1, 0, False, 1, 7.0)}
