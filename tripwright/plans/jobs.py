"""Ingest, stage and report runs over a :class:`~tripwright.sinks.tables.Warehouse`.

Each job reads its inputs from stored tables or landed files, runs the
DataFrame operators and stores the result incrementally:

* ingest appends the landed rows of a date range to ``raw.trips``;
* staging replaces a pickup-time window of ``staged.trips`` and checks it;
* the report recomputes whole pickup months, so a daily run never leaves
  part-month totals behind.

Windows are half-open ``[start, end)`` timestamps; ingest takes inclusive
dates as the run parameters do and converts them once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.functions.time import to_date, to_datetime, ts_literal, widen_to_months
from tripwright.operators.conform import conform_raw
from tripwright.operators.quality import (
    CheckFailed,
    check_metrics,
    evaluated,
    payment_lookup_checks,
    require_passed,
    results_from_counts,
    run_checks,
    staged_trip_checks,
    union_results,
    zone_lookup_checks,
)
from tripwright.operators.report import monthly_zone_report
from tripwright.operators.stage import stage_trips
from tripwright.operators.validity import filter_time_window, rejected_trips
from tripwright.sinks.tables import (
    BACKFILL_PROGRESS,
    CHECK_RESULTS,
    COPIES_COLUMN,
    FETCH_STATUS,
    FILE_STATUS,
    LOAD_COLUMN,
    PAYMENT_LOOKUP,
    RAW_TRIPS,
    REJECTED_REQUESTS,
    REJECTED_TRIPS,
    STAGED_TRIPS,
    TRIP_REPORT,
    ZONE_LOOKUP,
    Warehouse,
)
from tripwright.schemas import RAW_TRIP_KEY, STAGED_SCHEMA, STAGED_TRIP_KEY, TAXI_TYPES
from tripwright.sources.landed import (
    IngestError,
    Landing,
    expected_files,
    file_status,
    ingest_trips,
    normalize_taxi_types,
)
from tripwright.sources.lookups import read_payment_lookup, read_zone_lookup
from tripwright.sources.monthly import in_days, monthly_file_status, open_monthly_files, store_sound_files
from tripwright.sources.remote import fetch_files


@dataclass(frozen=True)
class Sources:
    """Landed trip files plus the two lookup seeds a deployment reads."""

    landing: Landing
    payment_seed: str
    zone_seed: str

    @classmethod
    def in_folder(cls, folder: str) -> "Sources":
        folder = folder.rstrip("/")
        return cls(Landing.in_folder(folder), f"{folder}/payment_types.parquet",
                   f"{folder}/taxi_zones.parquet")


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def store_check_results(wh: Warehouse, results: DataFrame) -> DataFrame:
    """Compute check results once, append them with one ``checked_at`` stamp, return them."""
    results = evaluated(results)
    stamped = results.withColumn("checked_at", F.lit(_now().isoformat(sep=" ")).cast("timestamp_ntz"))
    wh.append(CHECK_RESULTS, stamped)
    return results


# Lookups -----------------------------------------------------------------

def _load_lookup(wh: Warehouse, spec, df: DataFrame, checks) -> DataFrame:
    results = store_check_results(wh, run_checks(df, checks))
    require_passed(results)
    wh.full_refresh(spec, df)
    return wh.read(spec)


def load_payment_lookup(wh: Warehouse, path: str) -> DataFrame:
    """Read, check (ids unique, nothing NULL) and fully replace the payment lookup.

    A failing check raises :class:`CheckFailed` and keeps the previous table.
    """
    return _load_lookup(wh, PAYMENT_LOOKUP, read_payment_lookup(wh.spark, path),
                        payment_lookup_checks())


def load_zone_lookup(wh: Warehouse, path: str) -> DataFrame:
    """Read, check (ids unique, nothing NULL) and fully replace the zone lookup."""
    return _load_lookup(wh, ZONE_LOOKUP, read_zone_lookup(wh.spark, path),
                        zone_lookup_checks())


def replace_zone_lookup(wh: Warehouse, zones: DataFrame) -> DataFrame:
    """As :func:`load_zone_lookup`, from rows that do not come from the stored lookup."""
    return _load_lookup(wh, ZONE_LOOKUP, zones, zone_lookup_checks())


def load_lookups(wh: Warehouse, sources: Sources) -> None:
    load_payment_lookup(wh, sources.payment_seed)
    load_zone_lookup(wh, sources.zone_seed)


def load_lookup_frames(wh: Warehouse, zones: DataFrame, payments: DataFrame) -> None:
    """Check and store already-read lookups; a failing check raises before any store."""
    _load_lookup(wh, PAYMENT_LOOKUP, payments, payment_lookup_checks())
    _load_lookup(wh, ZONE_LOOKUP, zones, zone_lookup_checks())


# Ingest --------------------------------------------------------------------

def ingest(
    wh: Warehouse,
    landing: Landing,
    start_date,
    end_date,
    taxi_types: Sequence[str] | None = None,
    strict: bool = False,
    full_refresh: bool = False,
    file_months: tuple | None = None,
    load_id: str | None = None,
) -> DataFrame:
    """Append (or, with ``full_refresh``, rebuild) raw trips of an inclusive date range.

    A load that is named by ``load_id`` replaces its own earlier rows when it is repeated.
    """
    batch = ingest_trips(wh.spark, landing, start_date, end_date, taxi_types, strict=strict,
                         file_months=file_months)
    if full_refresh:
        wh.full_refresh(RAW_TRIPS, batch)
    elif load_id is not None:
        wh.replace_loads(RAW_TRIPS, batch.withColumn(LOAD_COLUMN, F.lit(load_id)), [load_id])
    else:
        wh.append(RAW_TRIPS, batch)
    first, last = file_months or (start_date, end_date)
    expected = expected_files(wh.spark, landing, first, last, normalize_taxi_types(taxi_types))
    store_file_status(wh, file_status(wh.spark, landing, expected).withColumnRenamed("rows", "rows_read")
                      .withColumn("rows_kept", F.lit(None)))
    return batch


def store_file_status(wh: Warehouse, status: DataFrame) -> None:
    """Keep what became of each expected file of a run."""
    wh.append(FILE_STATUS, status.withColumn("ingested_at", ts_literal(_now())))


def ingest_monthly_files(wh: Warehouse, folder: str, start_date, end_date,
                         taxi_types: Sequence[str] | None = None, strict: bool = False,
                         all_rows: bool = False) -> DataFrame:
    """Append the rows that a folder of published monthly files holds for a date range.

    ``all_rows`` takes the files of the range's months whole, whatever their pickup days.

    Files that are missing or unreadable are skipped, or with ``strict`` named in an
    error before anything is stored. Returns the stored status of every expected file.
    """
    files = open_monthly_files(wh.spark, folder, start_date, end_date, taxi_types)
    bad = [f"{f.name} ({f.status})" for f in files if f.status != "readable"]
    if strict and bad:
        raise IngestError("strict ingest refused; files not loadable: " + ", ".join(bad))
    files = store_sound_files(wh.spark, files, lambda rows: wh.append(
        RAW_TRIPS, rows if all_rows else rows.where(in_days(start_date, end_date))))
    store_file_status(wh, monthly_file_status(wh.spark, files, start_date, end_date))
    return wh.read(FILE_STATUS)


def ingest_remote_files(wh: Warehouse, files: DataFrame, taxi_types: Sequence[str] = tuple(TAXI_TYPES)) -> DataFrame:
    """Fetch files by URL, store the sound ones in raw trips and what became of each file.

    ``files`` has ``file_id``, ``file_name``, ``taxi_type``, ``file_month`` and ``url``.
    Each file is a load of its own, so fetching it again replaces its rows. The fetched
    rows are written once before they are stored: no file is downloaded twice.
    Returns the stored status of all fetches.
    """
    now = _now()
    for taxi_type in normalize_taxi_types(taxi_types):
        with wh.scratch(fetch_files(files, taxi_type, now)) as fetched:
            found = fetched.where("status is not null").select("file_id", "status", "rows_loaded")
            loads = [f"file {r.file_id}" for r in found.where("status = 'loaded'").collect()]  # one per file
            rows = fetched.where("status is null")
            if loads:
                load = F.format_string("file %d", "file_id")
                wh.replace_loads(RAW_TRIPS, conform_raw(rows, taxi_type, keep={LOAD_COLUMN: load}), loads)
            wh.append(FETCH_STATUS, files.join(found, "file_id").withColumn("fetched_at", ts_literal(now)))
    return wh.read(FETCH_STATUS)


# Staging -------------------------------------------------------------------

def staged_window(wh: Warehouse, start, end, taxi_types: Sequence[str] | None = None,
                  keep_taxi_type: bool = False, raw: DataFrame | None = None, by_time: bool = False) -> DataFrame:
    """Stage raw trips of [start, end), optionally of some taxi types only.

    Reads the stored raw table (pruned to the window's days) unless ``raw``
    rows are given.
    """
    raw = wh.read_window(RAW_TRIPS, start, end) if raw is None else raw
    if taxi_types is not None:
        raw = raw.where(F.col("taxi_type").isin(normalize_taxi_types(taxi_types)))
    zones, payments = wh.read(ZONE_LOOKUP), wh.read(PAYMENT_LOOKUP)
    return stage_trips(raw, zones, payments, start, end, keep_taxi_type=keep_taxi_type, by_time=by_time)


def stage(
    wh: Warehouse,
    start,
    end,
    taxi_types: Sequence[str] | None = None,
    full_refresh: bool = False,
    quarantine: bool = False,
    raw: DataFrame | None = None,
    by_time: bool = False,
) -> DataFrame:
    """Replace the window [start, end) of staged trips and check the new rows.

    The accepted-vendor and other staging checks report; they do not drop
    rows. With ``quarantine`` the rows validation drops are appended to the
    quarantine table with their first failed rule. ``raw`` stages the given
    rows instead of the stored raw table. ``by_time`` stages with one shuffle
    instead of two (see :func:`stage_trips`). Returns the check results.
    """
    staged = staged_window(wh, start, end, taxi_types, raw=raw, by_time=by_time)
    checks = staged_trip_checks()
    # The checks are counted while the rows are written, so the stored
    # window is not scanned again; a window that cuts partitions is checked
    # by reading it back.
    if full_refresh:
        counts = wh.full_refresh(STAGED_TRIPS, staged, metrics=check_metrics(checks))
    else:
        counts = wh.replace_window(STAGED_TRIPS, staged, start, end,
                                   metrics=check_metrics(checks), by_time=by_time)
    if quarantine:
        source = wh.read_window(RAW_TRIPS, start, end) if raw is None else raw
        wh.append(REJECTED_TRIPS, rejected_trips(source, start, end))
    if counts is None:
        results = run_checks(wh.read_window(STAGED_TRIPS, start, end), checks)
    else:
        results = results_from_counts(wh.spark, checks, counts)
    return store_check_results(wh, results)


#: Late trips of a load up to which :func:`stage_late_trips` spares the other trips of their days.
LATE_TRIPS = 2_000_000


def stage_late_trips(wh: Warehouse, load_id: str, start, end, taxi_types: Sequence[str]) -> None:
    """Bring a window that is staged already up to date with the raw rows of one more load.

    Only trips that share their key with a row of the load can change. Those are staged
    again from all their raw rows; the other trips of the same days are kept. Keys are told
    apart by their hash, so a few trips more may be staged again, with the same outcome. A
    load with too many late trips to send their hashes to every task has the window staged anew.
    """
    types = normalize_taxi_types(taxi_types)
    hashed = lambda names: F.xxhash64(*(F.col(raw_or_staged).cast(STAGED_SCHEMA[name].dataType)
                                        for raw_or_staged, name in zip(names, STAGED_TRIP_KEY, strict=True)))
    late = (filter_time_window(wh.spark.table(wh.ensure(RAW_TRIPS)), "tpep_pickup_datetime", start, end)
            .where((F.col(LOAD_COLUMN) == load_id) & F.col("taxi_type").isin(types))
            .select(F.to_date("tpep_pickup_datetime").alias("day"), hashed(RAW_TRIP_KEY).alias("trip")).distinct())
    with wh.scratch(late) as keys:
        days = sorted(r.day for r in keys.select("day").distinct().collect())
        if not days:
            return
        if keys.count() > LATE_TRIPS:
            stage(wh, start, end, types, by_time=True)
            return
        trips, checks = F.broadcast(keys.select("trip").distinct()), staged_trip_checks()
        raw = wh.read_partitions(RAW_TRIPS, days).withColumn("trip", hashed(RAW_TRIP_KEY))
        again = staged_window(wh, start, end, types, raw=raw.join(trips, "trip", "left_semi").drop("trip"))
        kept = wh.read_partitions(STAGED_TRIPS, days).withColumn("trip", hashed(STAGED_TRIP_KEY))
        counts = wh.replace_partitions(STAGED_TRIPS, again, days, metrics=check_metrics(checks),
                                       kept=kept.join(trips, "trip", "left_anti").drop("trip"))
    store_check_results(wh, results_from_counts(wh.spark, checks, counts))


# Report ----------------------------------------------------------------------

def report(wh: Warehouse, start, end, staged: DataFrame | None = None) -> None:
    """Recompute every pickup month the window touches from all its staged rows.

    The staged rows come from the stored staged table (pruned to the whole
    months) unless ``staged`` rows are given, e.g. a staging computed in the
    same run.
    """
    first, after = widen_to_months(to_datetime(start), to_datetime(end))
    rows = wh.read_window(STAGED_TRIPS, first, after) if staged is None else staged
    months = monthly_zone_report(rows, first, after, ordered=False)
    wh.replace_window(TRIP_REPORT, months, first, after)


def stored_report(wh: Warehouse) -> DataFrame:
    """The stored report, newest month first."""
    return wh.read(TRIP_REPORT).orderBy(F.col("pickup_month").desc(),
                                        F.col("pickup_zone").asc_nulls_last())


# Whole runs ------------------------------------------------------------------

def backfill(
    wh: Warehouse,
    sources: Sources,
    start_date,
    end_date,
    taxi_types: Sequence[str] | None = None,
    full_refresh: bool = False,
) -> DataFrame:
    """Ingest, load lookups, stage, check and report an inclusive date range.

    ``full_refresh`` rebuilds the raw, staged and report tables from this
    run alone; otherwise raw rows are appended and the window replaced. A
    failing lookup check raises before staging. Returns the stored report.
    """
    ingest(wh, sources.landing, start_date, end_date, taxi_types, full_refresh=full_refresh)
    load_lookups(wh, sources)
    start = to_datetime(to_date(start_date))
    end = to_datetime(to_date(end_date) + dt.timedelta(days=1))
    stage(wh, start, end, taxi_types, full_refresh=full_refresh)
    if full_refresh:
        first, after = widen_to_months(start, end)
        months = monthly_zone_report(wh.read_window(STAGED_TRIPS, first, after), ordered=False)
        wh.full_refresh(TRIP_REPORT, months, reads_target=False)
    else:
        report(wh, start, end)
    return stored_report(wh)


def daily_run(wh: Warehouse, sources: Sources, day, taxi_types: Sequence[str] | None = None
              ) -> DataFrame:
    """One scheduled day: append its raw rows, replace the day, recompute its month."""
    day = to_date(day)
    ingest(wh, sources.landing, day, day, taxi_types)
    start = to_datetime(day)
    end = start + dt.timedelta(days=1)
    stage(wh, start, end, taxi_types)
    report(wh, start, end)
    return stored_report(wh)


def rerun_window(wh: Warehouse, sources: Sources, start_date, end_date,
                 taxi_types: Sequence[str] | None = None) -> None:
    """Pick up trips of a past window delivered by later files, then restage it.

    The files of every later month that has landed are read for rows whose pickup
    falls in the window; those rows are appended to raw and the window is staged and
    reported again. Rows already ingested collapse with their copies in staging.
    """
    start_d, end_d = to_date(start_date), to_date(end_date)
    first_late = _next_month(end_d)
    last_late = sources.landing.read_files(wh.spark).agg(F.max("file_month")).first()[0]
    if last_late is not None and last_late >= first_late:
        ingest(wh, sources.landing, start_d, end_d, taxi_types, file_months=(first_late, last_late))
    start = to_datetime(start_d)
    end = to_datetime(end_d + dt.timedelta(days=1))
    stage(wh, start, end, taxi_types)
    report(wh, start, end)


def quality_suite(wh: Warehouse) -> DataFrame:
    """Every declared check on the stored lookups and staged trips, stored too."""
    results = union_results([
        run_checks(wh.read(PAYMENT_LOOKUP), payment_lookup_checks()),
        run_checks(wh.read(ZONE_LOOKUP), zone_lookup_checks()),
        run_checks(wh.read(STAGED_TRIPS), staged_trip_checks()),
    ])
    return store_check_results(wh, results)


# Month-by-month backfill with recorded progress --------------------------------

STEPS = ("ingest", "stage", "report")


def _completed_steps(wh: Warehouse, backfill_id: str) -> set[tuple[dt.date, str]]:
    done = wh.read(BACKFILL_PROGRESS).where(F.col("backfill_id") == backfill_id)
    return {(r.month, r.step) for r in done.select("month", "step").collect()}


def _record_step(wh: Warehouse, backfill_id: str, month: dt.date, step: str) -> None:
    row = wh.spark.createDataFrame(
        [(backfill_id, month, step, _now())], BACKFILL_PROGRESS.schema
    )
    wh.append(BACKFILL_PROGRESS, row)


def monthly_backfill(
    wh: Warehouse,
    sources: Sources,
    start_date,
    end_date,
    taxi_types: Sequence[str] | None = None,
    backfill_id: str = "backfill",
    on_step: Callable[[dt.date, str], None] | None = None,
) -> None:
    """Backfill one landed file month at a time, resumable after a stop.

    For each file month: append its files' rows with pickups anywhere in the
    backfill range, restage the pickup months those rows touch (of months
    staged before, only the trips that late rows can change) and recompute
    their report months. Each finished step is recorded in ``control.backfill_progress``
    under ``backfill_id``, and a restart skips recorded steps. The raw rows of
    a month are a load of their own, so a stop after storing them and before
    recording it leaves one copy, too. ``on_step`` is called after each
    recorded step.
    """
    types = normalize_taxi_types(taxi_types)
    start_d, end_d = to_date(start_date), to_date(end_date)
    range_start = to_datetime(start_d)
    range_end = to_datetime(end_d + dt.timedelta(days=1))
    load_lookups(wh, sources)
    done = _completed_steps(wh, backfill_id)
    month = dt.date(start_d.year, start_d.month, 1)
    while month <= end_d:
        months_of_rows: list[dt.date] | None = None
        load_id = f"{backfill_id} {month:%Y-%m}"
        if (month, "ingest") not in done:
            ingest(wh, sources.landing, start_d, end_d, types, file_months=(month, month),
                   load_id=load_id)
            _record_step(wh, backfill_id, month, "ingest")
            if on_step:
                on_step(month, "ingest")
        for step in ("stage", "report"):
            if (month, step) in done:
                continue
            if months_of_rows is None:
                months_of_rows = _pickup_months_of_file_month(wh, sources, month, types,
                                                              range_start, range_end)
            months = months_of_rows
            if step == "stage" and range_start < to_datetime(month):
                stage_late_trips(wh, load_id, range_start, month, types)
                months = [m for m in months_of_rows if m >= month]
            for first, last in _month_runs(months):
                m_start = max(to_datetime(first), range_start)
                m_after = min(to_datetime(_next_month(last)), range_end)
                if step == "stage":
                    stage(wh, m_start, m_after, types, by_time=True)
                else:
                    report(wh, m_start, m_after)
            _record_step(wh, backfill_id, month, step)
            if on_step:
                on_step(month, step)
        month = _next_month(month)


def _next_month(m: dt.date) -> dt.date:
    return dt.date(m.year + m.month // 12, m.month % 12 + 1, 1)


def _month_runs(months: Sequence[dt.date]) -> list[tuple[dt.date, dt.date]]:
    """Sorted months grouped into runs of consecutive months, as (first, last).

    A file month usually delivers rows of itself and the month before, so
    its touched months form one run and are restaged in one window.
    """
    runs: list[tuple[dt.date, dt.date]] = []
    for m in sorted(months):
        if runs and _next_month(runs[-1][1]) == m:
            runs[-1] = (runs[-1][0], m)
        else:
            runs.append((m, m))
    return runs


def _pickup_months_of_file_month(wh: Warehouse, sources: Sources, month: dt.date,
                                 types: Sequence[str], range_start, range_end) -> list[dt.date]:
    """Pickup months (inside the range) of the rows a file month delivered."""
    batch = ingest_trips(wh.spark, sources.landing, range_start.date(),
                         (range_end - dt.timedelta(days=1)).date(), types,
                         file_months=(month, month))
    months = batch.select(F.trunc(F.to_date("tpep_pickup_datetime"), "MM").alias("m")).distinct()
    return sorted(r.m for r in months.collect())


# Run requests, corrections, ad hoc SQL -------------------------------------------------

def quarantine_requests(wh: Warehouse, parsed: DataFrame) -> None:
    """Store the parsed requests that cannot run, each with its reason."""
    invalid = parsed.where("not is_valid").withColumn("rejected_at", ts_literal(_now()))
    wh.append(REJECTED_REQUESTS, invalid)


def replay_requests(wh: Warehouse, sources: Sources, parsed: DataFrame) -> None:
    """Apply valid parsed run requests in ``requested_at`` order, ties by ``run_id``.

    The outcome is that of running them one after another: each appends the raw rows of
    its days and types, replaces its days in staged trips (after clearing the table, with
    ``full_refresh``) and brings the report up to date. Since a later request replaces
    what an earlier one staged, each day is staged once, for the types of the last
    request that covers it, and the number of Spark jobs does not depend on the requests.
    A raw row that many requests append is stored once with their number.
    """
    valid = parsed.where("is_valid").withColumn("at", F.struct("requested_at", "run_id"))
    days = F.explode(F.sequence("start_date", F.date_sub("end_date", 1))).alias("day")
    landed = None
    for taxi_type in TAXI_TYPES:
        rows = conform_raw(sources.landing.read_trips(wh.spark, taxi_type), taxi_type)
        landed = rows if landed is None else landed.unionByName(rows)
    landed = landed.withColumn("day", F.to_date("tpep_pickup_datetime"))
    requested = (valid.select("taxi_types", days).select("day", F.explode("taxi_types").alias("taxi_type"))
                 .groupBy("day", "taxi_type").agg(F.count("*").alias(COPIES_COLUMN)))
    wh.append(RAW_TRIPS, landed.join(requested, ["day", "taxi_type"]))

    cleared = valid.where("full_refresh").agg(F.max("at").alias("at"))
    last = valid.join(cleared.select(F.col("at").alias("since")), F.expr("at >= since"), "left_semi")
    refreshed = not last.isEmpty()
    owners = ((last if refreshed else valid).select("at", "taxi_types", days)
              .groupBy("day").agg(F.max_by("taxi_types", "at").alias("taxi_types")))
    covered = sorted(r.day for r in owners.select("day").collect())  # calendar days
    if not covered:
        return
    owned = landed.join(owners.select("day", F.explode("taxi_types").alias("taxi_type")), ["day", "taxi_type"])
    staged = stage_trips(owned, wh.read(ZONE_LOOKUP), wh.read(PAYMENT_LOOKUP), covered[0],
                         covered[-1] + dt.timedelta(days=1))
    if refreshed:
        wh.full_refresh(STAGED_TRIPS, staged)
    else:
        wh.replace_partitions(STAGED_TRIPS, staged, covered)
    wh.full_refresh(TRIP_REPORT, monthly_zone_report(wh.read(STAGED_TRIPS), ordered=False))


def apply_corrections(wh: Warehouse, corrections: DataFrame, start, end) -> None:
    """Upsert staged-form restatements, then recompute only the changed report months.

    Changed months are the pickup months of the restated rows (a replaced
    row shares its key, and so its month, with its replacement), limited to
    the months that the report window [start, end) touches.
    """
    wh.merge(STAGED_TRIPS, corrections, STAGED_TRIP_KEY)
    start, end = widen_to_months(to_datetime(start), to_datetime(end))
    months = sorted(
        r[0] for r in corrections.where(
            (F.col("pickup_datetime") >= F.lit(start.isoformat(sep=" ")).cast("timestamp_ntz"))
            & (F.col("pickup_datetime") < F.lit(end.isoformat(sep=" ")).cast("timestamp_ntz"))
        ).select(F.trunc(F.to_date("pickup_datetime"), "MM")).distinct().collect()
    )
    if not months:
        return
    staged = wh.read_window(STAGED_TRIPS, start, end).where(
        F.trunc(F.to_date("pickup_datetime"), "MM").isin(months))
    wh.replace_partitions(TRIP_REPORT, monthly_zone_report(staged, ordered=False), months)


def run_sql(wh: Warehouse, sql: str, start, end, variables: dict | None = None) -> DataFrame:
    """Run user SQL with the window, variables and table names bound as parameters.

    Bound names: ``:start`` and ``:end`` (ISO text; cast to TIMESTAMP_NTZ in
    the query), every variable, and ``:raw_table``, ``:staged_table``,
    ``:report_table`` for use with ``IDENTIFIER(...)``.
    """
    args = {
        "start": to_datetime(start).isoformat(sep=" "),
        "end": to_datetime(end).isoformat(sep=" "),
        "raw_table": wh.name(RAW_TRIPS),
        "staged_table": wh.name(STAGED_TRIPS),
        "report_table": wh.name(TRIP_REPORT),
    }
    for spec in (RAW_TRIPS, STAGED_TRIPS, TRIP_REPORT):
        wh.ensure(spec)
    args.update(variables or {})
    return wh.spark.sql(sql, args=args)


__all__ = [
    "CheckFailed",
    "Sources",
    "apply_corrections",
    "backfill",
    "daily_run",
    "ingest",
    "load_lookups",
    "load_payment_lookup",
    "load_zone_lookup",
    "monthly_backfill",
    "quality_suite",
    "report",
    "replay_requests",
    "rerun_window",
    "run_sql",
    "stage",
    "staged_window",
    "stored_report",
    "widen_to_months",
]
