"""Changed lookups and rules: moves, relabelled days and revised reports against whole recomputations."""

from __future__ import annotations

import re

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.compare import same_rows
from tests.conftest import duck
from tripwright.operators.report import monthly_zone_report
from tripwright.operators.stage import stage_trips
from tripwright.plans import jobs, tasks
from tripwright.plans.restaging import NULL_KEY, UNKNOWN_ZONE, refresh_zone_lookup, restage, stage_and_quarantine
from tripwright.schemas import STAGED_TRIP_KEY
from tripwright.sinks.tables import QUARANTINED_TRIPS, STAGED_TRIPS, TRIP_REPORT, Warehouse

START, END = tasks.START, tasks.END


def _inputs(spark, folder):
    zones, payments = (spark.read.parquet(f"{folder}/{x}.parquet") for x in ("taxi_zones", "payment_types"))
    return tasks.all_raw_trips(spark, folder), zones, payments


def test_trips_move_between_staged_and_quarantined(spark, odd):
    raw, zones, payments = _inputs(spark, odd)
    wh = Warehouse.fresh(spark, "moves")
    some = zones.where("service_zone <> 'Airports'")
    stage_and_quarantine(wh, raw, some, payments, START, END, [UNKNOWN_ZONE])
    got = restage(wh, raw, zones, payments, START, END, [UNKNOWN_ZONE, NULL_KEY]).collect()

    key = lambda r: tuple(r[c] for c in STAGED_TRIP_KEY)

    def staged(lookup, whole_keys):
        ids = {r.locationid for r in lookup.collect()}
        known = raw.where(F.col("pu_location_id").isin(ids))
        rows = {key(r): r for r in stage_trips(known, zones, payments, START, END).collect()}
        return {k: r for k, r in rows.items() if not whole_keys or None not in k}

    before, after = staged(some, False), staged(zones, True)
    want = [(*k, "staged", "unknown_zone", after[k].pickup_zone, after[k].total_amount) for k in after.keys() - before.keys()]
    want += [(*k, "quarantined", "null_key", before[k].pickup_zone, before[k].total_amount) for k in before.keys() - after.keys()]
    assert {r.moved_to for r in got} == {"staged", "quarantined"} and same_rows(got, want)
    inside = raw.where(f"tpep_pickup_datetime >= '{START}' and tpep_pickup_datetime < '{END}'").count()
    held = wh.read(QUARANTINED_TRIPS).count()
    assert restage(wh, raw, zones, payments, START, END, [UNKNOWN_ZONE, NULL_KEY]).count() == 0
    assert held == wh.read(QUARANTINED_TRIPS).count() < inside


def test_lookup_refresh_equals_a_rebuild_and_spares_other_days(spark, small):
    raw, zones, payments = _inputs(spark, small)
    wh = Warehouse.fresh(spark, "relabel")
    jobs.load_lookup_frames(wh, zones, payments)
    jobs.stage(wh, START, END, raw=raw)
    jobs.report(wh, START, END)
    changed = zones.withColumn("zone", F.when(F.col("locationid") == 132, "New Name").otherwise(F.col("zone"))).where("locationid <> 1")
    days = refresh_zone_lookup(wh, changed)
    want = stage_trips(raw, changed, payments, START, END)
    assert same_rows(wh.read(STAGED_TRIPS).collect(), want.collect())
    assert same_rows(wh.read(TRIP_REPORT).collect(), monthly_zone_report(want).collect())
    ids = (F.col("pu_location_id").isin(1, 132)) | (F.col("do_location_id").isin(1, 132))
    assert days == sorted({r.pickup_datetime.date() for r in want.where(ids).collect()}) and len(days) < 181
    assert refresh_zone_lookup(wh, changed) == []


def test_revisions_equal_two_separate_reports(spark, small):
    got = {(r.pickup_month, r.pickup_zone): tuple(r)[2:] for r in tasks.report_revisions(spark, small).collect()}
    late = duck(small).execute("""
        SELECT count(*) FROM yellow_trips JOIN landing_files ON source_file = file_name
        WHERE file_month > date_trunc('month', tpep_pickup_datetime)""").fetchone()[0]
    zones, payments = _inputs(spark, small)[1:]
    first = {(r.pickup_month, r.pickup_zone): r for r in monthly_zone_report(stage_trips(
        tasks.punctual_raw_trips(spark, small), zones, payments, START, END)).collect()}
    final = {(r.pickup_month, r.pickup_zone): r for r in tasks.monthly_zone_report(spark, small).collect()}
    assert late and tasks.punctual_raw_trips(spark, small, ["yellow"]).count() < tasks.all_raw_trips(spark, small, ["yellow"]).count()
    assert same_rows(got.values(), [(first[k].total_trips if k in first else 0, r.total_trips,
                                     first[k].total_total_amount if k in first else None, r.total_total_amount)
                                    for k, r in final.items()]) and got.keys() == final.keys()


def test_staged_trips_are_shuffled_once(spark, odd, monkeypatch):
    raw, zones, payments = _inputs(spark, odd)
    plans, write = {}, DataFrameWriter.insertInto

    def insert(writer, table, overwrite=None):
        plans[table] = writer._df._jdf.queryExecution().executedPlan().toString()
        write(writer, table, overwrite)

    monkeypatch.setattr(DataFrameWriter, "insertInto", insert)
    wh = Warehouse.fresh(spark, "shuffles")
    stage_and_quarantine(wh, raw, zones, payments, START, END)
    assert len(re.findall(r"\bExchange (range|hash)partitioning", plans[wh.storage_name(STAGED_TRIPS)])) == 1
