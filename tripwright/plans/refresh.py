"""Keep raw trips, staged trips and the report current as files arrive or change.

Every file is a load of its own in the raw table, so storing it again replaces its rows.
Only the pickup days that a file's old or new rows touch are staged again, from all raw
rows of those days, and only their months are reported again. The order in which files
arrive therefore does not matter, nor does a job that is repeated after a stop.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwright.functions.measures import exact_sum
from tripwright.functions.time import days_touched, month_start, to_datetime
from tripwright.operators.quality import check_metrics, require_passed, results_from_counts, run_checks, staged_trip_checks
from tripwright.operators.report import monthly_zone_report
from tripwright.operators.stage import stage_trips
from tripwright.plans.jobs import store_check_results, store_file_status
from tripwright.sinks.tables import (
    PAYMENT_LOOKUP,
    RAW_TRIPS,
    REFRESH_DAYS,
    STAGED_TRIPS,
    TRIP_REPORT,
    ZONE_LOOKUP,
    Warehouse,
)


def restage_days(wh: Warehouse, days: Iterable[dt.date], start, end) -> None:
    """Stage the given pickup days from all their raw rows, and report their months.

    Staged trips and the report cover the window [start, end); other days are left out.
    """
    first, last = to_datetime(start).date(), (to_datetime(end) - dt.timedelta(microseconds=1)).date()
    days = sorted({day for day in days if day is not None and first <= day <= last})
    if not days:
        return
    checks = staged_trip_checks()
    staged = stage_trips(wh.read_partitions(RAW_TRIPS, days), wh.read(ZONE_LOOKUP), wh.read(PAYMENT_LOOKUP), start, end)
    counts = wh.replace_partitions(STAGED_TRIPS, staged, days, metrics=check_metrics(checks))
    store_check_results(wh, results_from_counts(wh.spark, checks, counts))
    months = sorted({day.replace(day=1) for day in days})
    trips = wh.read(STAGED_TRIPS).where(F.trunc(F.to_date("pickup_datetime"), "MM").isin(months))
    wh.replace_partitions(TRIP_REPORT, monthly_zone_report(trips, ordered=False), months)


def refresh_loads(wh: Warehouse, rows: DataFrame, loads: Sequence[str], refresh_id: str, start, end) -> None:
    """Make ``rows`` the only raw rows of the named loads and bring later tables up to date.

    Each row names its load in ``load_id``. The days of rows that vanish are noted under
    ``refresh_id`` before raw trips change, so that a repetition after a stop still stages
    them again.
    """
    noted = wh.read(REFRESH_DAYS).where(F.col("refresh_id") == refresh_id)
    known = {r.day for r in noted.select("day").distinct().collect()}
    old = {day for day, _ in wh.load_partitions(RAW_TRIPS, loads) if day is not None} - known
    if old:
        wh.append(REFRESH_DAYS, wh.spark.createDataFrame([(refresh_id, day) for day in sorted(old)], REFRESH_DAYS.schema))
    restage_days(wh, known | old | wh.replace_loads(RAW_TRIPS, rows, loads), start, end)


def rebuild_guarded(wh: Warehouse, raw: DataFrame, start, end, unfetched: DataFrame | None = None) -> DataFrame:
    """Rebuild staged trips and the report of [start, end) from ``raw``; keep months that would lose trips.

    A rebuilt pickup month is published to both tables if it has at least as many trips as
    are stored. The staging checks run first: a failing one raises and changes nothing,
    except for vendors outside the accepted list, which are only recorded. ``unfetched``
    lists source files that could not be read (``file_name``, ``taxi_type``,
    ``file_month``); they are noted in the file status. The window must cover whole months.

    Returns a row per month that is stored or rebuilt, with its trips before, in the
    rebuild and afterwards, and whether the rebuild was published.
    """
    if not TRIP_REPORT.covers_whole_partitions(start, end):
        raise ValueError("a guarded rebuild needs a window of whole months")
    if unfetched is not None:
        store_file_status(wh, unfetched.select("file_name", "taxi_type", "file_month", F.lit("missing").alias("status"),
                                               F.lit(None).alias("rows_read"), F.lit(None).alias("rows_kept")))
    month = month_start("pickup_datetime").alias("pickup_month")

    def trips(staged: DataFrame, name: str) -> DataFrame:
        return staged.groupBy(month).agg(F.count("*").alias(name))

    staged = stage_trips(raw, wh.read(ZONE_LOOKUP), wh.read(PAYMENT_LOOKUP), start, end)
    with wh.scratch(staged) as rebuilt:
        results = store_check_results(wh, run_checks(rebuilt, staged_trip_checks()))
        require_passed(results.where("check_name <> 'accepted_values'"))
        counts = (trips(wh.read_window(STAGED_TRIPS, start, end), "trips_before")
                  .join(trips(rebuilt, "trips_rebuilt"), "pickup_month", "full").na.fill(0).collect())  # one row a month
        good = [r.pickup_month.date() for r in counts if r.trips_rebuilt >= r.trips_before]
        if good:
            days = [day for day in days_touched(to_datetime(start), to_datetime(end)) if day.replace(day=1) in good]
            month_of = lambda column: F.trunc(F.to_date(column), "MM")
            wh.replace_partitions(STAGED_TRIPS, rebuilt.where(month_of("pickup_datetime").isin(good)), days)
            published = wh.read_window(STAGED_TRIPS, start, end).where(month_of("pickup_datetime").isin(good))
            wh.replace_partitions(TRIP_REPORT, monthly_zone_report(published, ordered=False), good)
    outcome = wh.spark.createDataFrame(
        [(*r, r.pickup_month.date() in good) for r in counts],
        "pickup_month timestamp_ntz, trips_before long, trips_rebuilt long, published boolean")
    after = wh.read_window(STAGED_TRIPS, start, end).groupBy(month).agg(
        F.count("*").alias("trips_after"), exact_sum("total_amount").alias("total_amount_after"))
    return outcome.join(after, "pickup_month", "left")
