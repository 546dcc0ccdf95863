"""Bring stored trips up to date after a lookup or a validity rule has changed."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwright.operators.dedup import dedup_earliest
from tripwright.operators.enrich import label_trips
from tripwright.operators.report import monthly_zone_report
from tripwright.operators.stage import to_staged_columns
from tripwright.operators.validity import REJECT_REASONS, filter_time_window, reject_reason
from tripwright.plans.jobs import replace_zone_lookup
from tripwright.schemas import RAW_TRIP_KEY, RAW_TRIP_KEY_BY_TIME, STAGED_TRIP_KEY
from tripwright.sinks.tables import (
    MOVED_TRIPS,
    PAYMENT_LOOKUP,
    QUARANTINED_TRIPS,
    STAGED_TRIPS,
    TRIP_REPORT,
    ZONE_LOOKUP,
    Warehouse,
)

#: Names of rules and the SQL conditions that trips must meet.
Rules = Sequence[tuple[str, str]]

#: Rules beyond the standard ones. ``zone_is_known`` is set for every trip that is judged.
UNKNOWN_ZONE = ("unknown_zone", "zone_is_known")
NULL_KEY = ("null_key", " and ".join(f"{c} is not null" for c in RAW_TRIP_KEY))


def stage_and_quarantine(wh: Warehouse, raw: DataFrame, zones: DataFrame, payments: DataFrame,
                         start, end, further: Rules = ()) -> None:
    """Replace the window's staged trips, and its quarantined ones with their first failed rule.

    Valid trips are dealt out by ranges of their key, pickup time first. That brings copies
    together and days, too, so one shuffle serves both deduplication and the write.
    """
    known = zones.select(F.col("locationid").alias("_zone_id")).distinct()
    judged = (filter_time_window(raw, "tpep_pickup_datetime", start, end)
              .join(known, F.col("pu_location_id") == F.col("_zone_id"), "left")
              .withColumn("zone_is_known", F.col("_zone_id").isNotNull())
              .withColumn("reject_reason", reject_reason(
                  start, end, further=[(name, F.expr(sql)) for name, sql in further])))
    valid = judged.where("reject_reason is null").select(*raw.columns).repartitionByRange(*RAW_TRIP_KEY_BY_TIME)
    staged = to_staged_columns(label_trips(dedup_earliest(valid, RAW_TRIP_KEY_BY_TIME), zones, payments))
    wh.replace_window(STAGED_TRIPS, staged, start, end, by_time=True)
    wh.replace_window(QUARANTINED_TRIPS, judged.where("reject_reason is not null"), start, end)


def _places(wh: Warehouse, start, end, reasons: Sequence[str], rerun: bool) -> DataFrame:
    """Every stored trip of the window, staged or quarantined, by trip key."""
    staged = wh.read_window(STAGED_TRIPS, start, end).select(
        *STAGED_TRIP_KEY, F.lit(None).cast("string").alias("reject_reason"), "pickup_zone", "total_amount")
    rejected = wh.read_window(QUARANTINED_TRIPS, start, end).select(
        *(F.col(raw).alias(name) for raw, name in zip(RAW_TRIP_KEY, STAGED_TRIP_KEY, strict=True)), "reject_reason",
        F.lit(None).cast("string").alias("pickup_zone"), F.lit(None).cast("double").alias("total_amount"))
    order = F.array_position(F.array(*map(F.lit, reasons)), F.col("reject_reason"))
    return staged.union(rejected).withColumn("order", order).withColumn("rerun", F.lit(rerun))


def restage(wh: Warehouse, raw: DataFrame, zones: DataFrame, payments: DataFrame, start, end,
            further: Rules = ()) -> DataFrame:
    """Stage a window again and report the trips that moved between staged and quarantined.

    Returns the stored table of moves: one row per trip key (NULLs equal) that was staged
    either before or after, but not both. Of a key's rejected copies, the one that came
    furthest names the reason.
    """
    reasons = [*REJECT_REASONS, *(name for name, _ in further)]
    with wh.scratch(_places(wh, start, end, reasons, False)) as before:
        stage_and_quarantine(wh, raw, zones, payments, start, end, further)
        staged, rerun = F.col("reject_reason").isNull(), F.col("rerun")
        moved = (before.union(_places(wh, start, end, reasons, True)).groupBy(*STAGED_TRIP_KEY).agg(
            F.bool_or(staged & ~rerun).alias("was_staged"), F.bool_or(staged & rerun).alias("is_staged"),
            F.max_by("reject_reason", F.when(~rerun, F.col("order"))).alias("old_reason"),
            F.max_by("reject_reason", F.when(rerun, F.col("order"))).alias("new_reason"),
            F.max("pickup_zone").alias("pickup_zone"), F.max("total_amount").alias("total_amount"))
            .where("was_staged <> is_staged")
            .withColumn("moved_to", F.when(F.col("is_staged"), "staged").otherwise("quarantined"))
            .withColumn("reject_reason", F.when(F.col("is_staged"), F.col("old_reason")).otherwise(F.col("new_reason"))))
        wh.full_refresh(MOVED_TRIPS, moved)
    return wh.read(MOVED_TRIPS)


def refresh_zone_lookup(wh: Warehouse, zones: DataFrame) -> list[dt.date]:
    """Replace the zone lookup and relabel what it changes in staged trips and the report.

    The lookup is checked first; a failing check raises and changes nothing. Only days with
    a trip from or to a zone whose name or borough changed are rewritten, and only their
    months are reported again. Returns those days.
    """
    old, new = (df.select("locationid", "zone", "borough") for df in (wh.read(ZONE_LOOKUP), zones))
    changed = old.subtract(new).union(new.subtract(old)).select(F.col("locationid").alias("id")).distinct()
    with wh.scratch(changed) as ids:
        replace_zone_lookup(wh, zones)
        staged = wh.read(STAGED_TRIPS)
        day = F.to_date("pickup_datetime").alias("day")
        used = staged.select(day, F.explode(F.array("pu_location_id", "do_location_id")).alias("id")).distinct()
        days = sorted(r.day for r in used.join(ids, "id", "left_semi").select("day").distinct().collect())
    if not days:
        return days
    labels = ["pickup_zone", "pickup_borough", "dropoff_zone", "dropoff_borough", "payment_type_name"]
    rows = wh.read_partitions(STAGED_TRIPS, days).drop(*labels)
    wh.replace_partitions(STAGED_TRIPS, label_trips(rows, wh.read(ZONE_LOOKUP), wh.read(PAYMENT_LOOKUP)), days)
    months = sorted({day.replace(day=1) for day in days})
    touched = staged.where(F.trunc(F.to_date("pickup_datetime"), "MM").isin(months))
    wh.replace_partitions(TRIP_REPORT, monthly_zone_report(touched, ordered=False), months)
    return days
