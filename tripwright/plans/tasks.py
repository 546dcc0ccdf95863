"""The standard jobs, each bound to a folder of landed tables.

Every function here takes ``(spark, folder)`` where ``folder`` holds the
landed trip records (``yellow_trips.parquet``, ``green_trips.parquet``), the
file manifest (``landing_files.parquet``), restated trips
(``trip_corrections.parquet``), run requests (``run_requests.parquet``) and
the two lookup seeds (``taxi_zones.parquet``, ``payment_types.parquet``).
Each returns a DataFrame: a query result, or the stored table a job leaves
behind. Jobs that store tables build them in a fresh warehouse under the
session's shared folder (``spark.checkpoint.dir``), so runs never collide.

Keyword arguments carry each job's run parameters, with the values of the
usual half-year run as defaults.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tripwright.functions.time import elapsed, month_start, to_datetime
from tripwright.operators import audits, conform, dedup, quality, requests, stage
from tripwright.operators import report as reports
from tripwright.operators.enrich import label_trips
from tripwright.operators.validity import filter_inclusive_days, rejected_trips, valid_trips
from tripwright.plans import jobs
from tripwright.plans.jobs import Sources
from tripwright.schemas import FARE_TRIP_KEY, PICKUP_COLUMN, RAW_TRIP_KEY, STAGED_TRIP_KEY, TAXI_TYPES
from tripwright.sinks.tables import (
    PAYMENT_LOOKUP,
    RAW_TRIPS,
    REJECTED_TRIPS,
    STAGED_TRIPS,
    TRIP_REPORT,
    ZONE_LOOKUP,
    Warehouse,
    WindowViolation,
)
from tripwright.sources import landed
from tripwright.sources.lookups import read_payment_lookup, read_zone_lookup
from tripwright.streaming import trips as streams

START, END = "2025-01-01", "2025-07-01"
BOTH = ("yellow", "green")


# Inputs ----------------------------------------------------------------------

def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _lookups(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    src = Sources.in_folder(folder)
    return read_zone_lookup(spark, src.zone_seed), read_payment_lookup(spark, src.payment_seed)


def _landed(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {t: _table(spark, folder, f"{t}_trips") for t in TAXI_TYPES}


def all_raw_trips(spark: SparkSession, folder: str, taxi_types: Sequence[str] = BOTH
                  ) -> DataFrame:
    """Every landed row of the given types, conformed to the raw schema, no filter."""
    frames = [conform.conform_raw(_table(spark, folder, f"{t}_trips"), t) for t in taxi_types]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def punctual_raw_trips(spark: SparkSession, folder: str, taxi_types: Sequence[str] = BOTH) -> DataFrame:
    """Landed rows whose file is that of their pickup month or an earlier one."""
    files = _table(spark, folder, "landing_files").select("file_name", "file_month")
    out = None
    for taxi_type in taxi_types:
        rows = _table(spark, folder, f"{taxi_type}_trips")
        pickup = F.trunc(F.to_date(PICKUP_COLUMN[taxi_type]), "MM")
        rows = rows.join(files, (F.col("source_file") == F.col("file_name")) & (F.col("file_month") <= pickup),
                         "left_semi")
        rows = conform.conform_raw(rows, taxi_type)
        out = rows if out is None else out.unionByName(rows)
    return out


def staged_trips(spark: SparkSession, folder: str, start=START, end=END,
                 taxi_types: Sequence[str] = BOTH, keep_taxi_type: bool = False) -> DataFrame:
    """Staging of every landed row of the given types over [start, end), not stored."""
    zones, payments = _lookups(spark, folder)
    return stage.stage_trips(all_raw_trips(spark, folder, taxi_types), zones, payments,
                             start, end, keep_taxi_type=keep_taxi_type)


def _warehouse(spark: SparkSession, folder: str, label: str) -> Warehouse:
    """A fresh warehouse with both lookups loaded and checked."""
    wh = Warehouse.fresh(spark, label)
    jobs.load_lookups(wh, Sources.in_folder(folder))
    return wh


def _staged_warehouse(spark: SparkSession, folder: str, label: str, start=START, end=END
                      ) -> Warehouse:
    """A fresh warehouse whose staged table holds the window's staging."""
    wh = _warehouse(spark, folder, label)
    jobs.stage(wh, start, end, raw=all_raw_trips(spark, folder))
    return wh


def _staged_target(spark: SparkSession, folder: str, label: str, start=START, end=END
                   ) -> Warehouse:
    """A fresh warehouse holding only the window's staging as its staged table.

    For jobs that act on a stored staged table (window replacement, upserts,
    views): the staging is written once by full refresh, without loading the
    lookups into the warehouse first.
    """
    wh = Warehouse.fresh(spark, label)
    wh.full_refresh(STAGED_TRIPS, staged_trips(spark, folder, start, end))
    return wh


# Ingest ------------------------------------------------------------------------

def ingest_trips(spark, folder, start_date="2025-02-10", end_date="2025-05-20",
                 taxi_types=BOTH) -> DataFrame:
    """Append the landed rows of an inclusive date range to raw trips; return raw."""
    wh = Warehouse.fresh(spark, "ingest")
    jobs.ingest(wh, landed.Landing.in_folder(folder), start_date, end_date, taxi_types)
    return wh.read(RAW_TRIPS)


def read_monthly_files(spark, folder, months=("2025-02", "2025-03"), taxi_type="yellow"
                       ) -> DataFrame:
    return landed.read_monthly_files(spark, landed.Landing.in_folder(folder), months, taxi_type)


def empty_ingest_fallback(spark, folder, start_date="2024-01-01", end_date="2024-01-31",
                          taxi_types=BOTH) -> DataFrame:
    return landed.ingest_trips(spark, landed.Landing.in_folder(folder), start_date, end_date,
                               taxi_types)


def ingest_strict(spark, folder, start_date="2025-03-01", end_date="2025-03-31",
                  taxi_types=("yellow",)) -> DataFrame:
    """Strict ingest into an empty raw table; a refused load leaves it empty."""
    wh = Warehouse.fresh(spark, "strict")
    try:
        jobs.ingest(wh, landed.Landing.in_folder(folder), start_date, end_date, taxi_types,
                    strict=True)
    except landed.IngestError:
        pass
    return wh.read(RAW_TRIPS)


def append_raw_batch(spark, folder, start_date="2025-02-01", end_date="2025-02-28",
                     taxi_types=BOTH) -> DataFrame:
    """Append the same ingested batch twice; raw then holds two copies."""
    wh = Warehouse.fresh(spark, "append")
    batch = landed.ingest_trips(spark, landed.Landing.in_folder(folder), start_date, end_date,
                                taxi_types)
    wh.append(RAW_TRIPS, batch)
    wh.append(RAW_TRIPS, batch)
    return wh.read(RAW_TRIPS)


def normalize_column_names(spark, folder) -> DataFrame:
    return conform.normalize_column_names(_table(spark, folder, "yellow_trips"))


def stamp_load(spark, folder, run_ts=dt.datetime(2025, 8, 1, 6, 0), taxi_type="green"
               ) -> DataFrame:
    return conform.stamp_load(_table(spark, folder, f"{taxi_type}_trips"), taxi_type, run_ts)


def conform_trip_schema(spark, folder, taxi_type="green") -> DataFrame:
    return conform.conform_raw(_table(spark, folder, f"{taxi_type}_trips"), taxi_type)


def union_trip_types(spark, folder) -> DataFrame:
    return conform.union_trip_types(_landed(spark, folder))


def filter_inclusive_days_query(spark, folder, start_date="2025-03-01", end_date="2025-03-31"
                                ) -> DataFrame:
    return filter_inclusive_days(_table(spark, folder, "yellow_trips"), "tpep_pickup_datetime",
                                 start_date, end_date)


# Validation, deduplication, labels -------------------------------------------------

def valid_trips_query(spark, folder, start=START, end=END) -> DataFrame:
    return valid_trips(all_raw_trips(spark, folder), start, end)


def rejected_trips_query(spark, folder, start=START, end=END) -> DataFrame:
    """Quarantine the rows validation drops, with their first failed rule; return it."""
    wh = Warehouse.fresh(spark, "quarantine")
    wh.append(REJECTED_TRIPS, rejected_trips(all_raw_trips(spark, folder), start, end))
    return wh.read(REJECTED_TRIPS)


def dedup_trips(spark, folder, start=START, end=END) -> DataFrame:
    return dedup.dedup_earliest(valid_trips(all_raw_trips(spark, folder), start, end),
                                RAW_TRIP_KEY)


def dedup_primary_key(spark, folder, start=START, end=END) -> DataFrame:
    return dedup.dedup_earliest(valid_trips(all_raw_trips(spark, folder), start, end),
                                FARE_TRIP_KEY)


def dedup_latest_load(spark, folder, start=START, end=END) -> DataFrame:
    return dedup.dedup_latest(valid_trips(all_raw_trips(spark, folder), start, end),
                              RAW_TRIP_KEY)


def enrich_trips(spark, folder, taxi_type="yellow") -> DataFrame:
    zones, payments = _lookups(spark, folder)
    return label_trips(all_raw_trips(spark, folder, (taxi_type,)), zones, payments)


def trip_duration_units(spark, folder) -> DataFrame:
    p, d = "tpep_pickup_datetime", "tpep_dropoff_datetime"
    return _table(spark, folder, "yellow_trips").select(
        p, d,
        elapsed("SECOND", p, d).alias("duration_seconds"),
        elapsed("MINUTE", p, d).alias("duration_minutes"),
        elapsed("HOUR", p, d).alias("duration_hours"),
    )


# Staging and reports -------------------------------------------------------------

def stage_trips(spark, folder, start=START, end=END) -> DataFrame:
    """Stage the window into the staged table (checks stored); return the table."""
    wh = _staged_warehouse(spark, folder, "stage", start, end)
    return wh.read(STAGED_TRIPS)


def staged_trips_newest_first(spark, folder, start=START, end=END) -> DataFrame:
    return staged_trips(spark, folder, start, end).orderBy(F.col("pickup_datetime").desc())


def monthly_zone_report(spark, folder, start=START, end=END) -> DataFrame:
    """Stage the window, recompute its whole months in the stored report, return it.

    The staging is computed and aggregated in one plan; only the report
    months are written.
    """
    wh = Warehouse.fresh(spark, "report")
    first, after = jobs.widen_to_months(to_datetime(start), to_datetime(end))
    jobs.report(wh, start, end, staged=staged_trips(spark, folder, first, after))
    return jobs.stored_report(wh)


def report_partial_window(spark, folder, start="2025-03-10", end="2025-04-20") -> DataFrame:
    return reports.monthly_zone_report(staged_trips(spark, folder, start, end))


def daily_payment_report(spark, folder, start=START, end=END) -> DataFrame:
    return reports.daily_payment_report(
        staged_trips(spark, folder, start, end, keep_taxi_type=True))


def borough_flow_report(spark, folder, start=START, end=END) -> DataFrame:
    return reports.borough_flow_report(staged_trips(spark, folder, start, end))


def zone_id_report(spark, folder, start=START, end=END) -> DataFrame:
    return reports.zone_id_report(staged_trips(spark, folder, start, end))


def hourly_demand_profile(spark, folder, start=START, end=END) -> DataFrame:
    return reports.hourly_demand_profile(
        staged_trips(spark, folder, start, end, keep_taxi_type=True))


def rejection_summary(spark, folder, start=START, end=END) -> DataFrame:
    return audits.rejection_summary(rejected_trips(all_raw_trips(spark, folder), start, end))


def top_payment_types(spark, folder, k=3, start=START, end=END) -> DataFrame:
    return reports.top_payment_types(staged_trips(spark, folder, start, end), k)


# Audits --------------------------------------------------------------------------

def landed_file_status(spark, folder) -> DataFrame:
    return audits.landed_file_status(_table(spark, folder, "landing_files"),
                                     _landed(spark, folder))


def monthly_landing_coverage(spark, folder) -> DataFrame:
    return audits.monthly_landing_coverage(_table(spark, folder, "landing_files"),
                                           _landed(spark, folder))


def misfiled_trip_months(spark, folder) -> DataFrame:
    return audits.misfiled_trip_months(_table(spark, folder, "landing_files"),
                                       _landed(spark, folder))


def duplicate_trip_audit(spark, folder) -> DataFrame:
    return audits.duplicate_trip_audit(_landed(spark, folder))


def lookup_match_audit(spark, folder) -> DataFrame:
    zones, payments = _lookups(spark, folder)
    return audits.lookup_match_audit(_landed(spark, folder), zones, payments)


def report_revisions(spark, folder, start=START, end=END) -> DataFrame:
    """How files that landed after a month's own file revised the month and zone report."""
    zones, payments = _lookups(spark, folder)
    first = stage.stage_trips(punctual_raw_trips(spark, folder), zones, payments, start, end)
    return reports.compare_editions(first, staged_trips(spark, folder, start, end))


def shared_zone_names(spark, folder) -> DataFrame:
    return audits.shared_zone_names(_lookups(spark, folder)[0])


def correction_key_conflicts(spark, folder) -> DataFrame:
    return audits.correction_key_conflicts(_table(spark, folder, "trip_corrections"))


def _parsed_requests(spark, folder) -> DataFrame:
    return requests.parse_run_requests(_table(spark, folder, "run_requests"))


def parse_run_requests(spark, folder, wh: Warehouse | None = None) -> DataFrame:
    """Parse all run requests; those that cannot run are stored in quarantine."""
    parsed = _parsed_requests(spark, folder)
    jobs.quarantine_requests(wh or Warehouse.fresh(spark, "requests"), parsed)
    return parsed


def run_file_manifest(spark, folder) -> DataFrame:
    return requests.run_file_manifest(_parsed_requests(spark, folder))


def table_row_counts(spark, folder, start=START, end=END) -> DataFrame:
    """Rows of every input table and of the raw, staged and report results."""
    last_day = (to_datetime(end) - dt.timedelta(days=1)).date()
    staged = _staged_target(spark, folder, "counts", start, end).read(STAGED_TRIPS)
    tables = {
        name: _table(spark, folder, name)
        for name in ("yellow_trips", "green_trips", "trip_corrections", "landing_files",
                     "run_requests", "taxi_zones", "payment_types")
    }
    tables["raw_trips"] = landed.ingest_trips(spark, landed.Landing.in_folder(folder),
                                              to_datetime(start).date(), last_day, BOTH)
    tables["staged_trips"] = staged
    tables["trip_report"] = reports.monthly_zone_report(staged, ordered=False)
    counts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        for name, df in tables.items()
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# Checks ----------------------------------------------------------------------------

def _checks_named(spark, folder, name: str, start=START, end=END) -> DataFrame:
    """Results of one kind of declared check; tables without such a check are not read."""
    tables = (
        (quality.payment_lookup_checks(), lambda: _lookups(spark, folder)[1]),
        (quality.zone_lookup_checks(), lambda: _lookups(spark, folder)[0]),
        (quality.staged_trip_checks(), lambda: staged_trips(spark, folder, start, end)),
    )
    results = []
    for checks, table in tables:
        if named := [c for c in checks if c.check_name == name]:
            results.append(quality.run_checks(table(), named))
    return quality.union_results(results)


def check_not_null(spark, folder) -> DataFrame:
    return _checks_named(spark, folder, "not_null")


def check_unique(spark, folder) -> DataFrame:
    return _checks_named(spark, folder, "unique")


def check_non_negative(spark, folder) -> DataFrame:
    return _checks_named(spark, folder, "non_negative")


def check_accepted_vendors(spark, folder) -> DataFrame:
    return _checks_named(spark, folder, "accepted_values")


def check_positive(spark, folder, start=START, end=END) -> DataFrame:
    return quality.run_checks(staged_trips(spark, folder, start, end), quality.positive_checks())


def quality_suite(spark, folder, start=START, end=END) -> DataFrame:
    """All twelve declared checks on the stored lookups and staged table, stored."""
    wh = _staged_warehouse(spark, folder, "quality", start, end)
    return jobs.quality_suite(wh)


def check_report_totals(spark, folder, start=START, end=END) -> DataFrame:
    staged = _staged_target(spark, folder, "totals", start, end).read(STAGED_TRIPS)
    report = reports.monthly_zone_report(staged, ordered=False)
    return quality.report_totals_check(staged, report)


def check_join_fanout(spark, folder, start=START, end=END) -> DataFrame:
    zones, payments = _lookups(spark, folder)
    deduped = dedup.dedup_earliest(valid_trips(all_raw_trips(spark, folder), start, end),
                                   RAW_TRIP_KEY)
    return quality.join_fanout_check(deduped, label_trips(deduped, zones, payments))


# Lookup loads --------------------------------------------------------------------------

def load_payment_lookup(spark, folder) -> DataFrame:
    """Load the payment lookup twice (each a full refresh) and return the table."""
    wh = Warehouse.fresh(spark, "payments")
    seed = Sources.in_folder(folder).payment_seed
    jobs.load_payment_lookup(wh, seed)
    return jobs.load_payment_lookup(wh, seed)


def load_zone_lookup(spark, folder) -> DataFrame:
    wh = Warehouse.fresh(spark, "zones")
    seed = Sources.in_folder(folder).zone_seed
    jobs.load_zone_lookup(wh, seed)
    return jobs.load_zone_lookup(wh, seed)


# Whole runs --------------------------------------------------------------------------

def backfill_range(spark, folder, start_date="2025-01-01", end_date="2025-06-30",
                   taxi_types=BOTH, full_refresh=True) -> DataFrame:
    wh = Warehouse.fresh(spark, "backfill")
    return jobs.backfill(wh, Sources.in_folder(folder), start_date, end_date, taxi_types,
                         full_refresh=full_refresh)


def scan_stored_table(spark, folder, start_date="2025-01-01", end_date="2025-06-30"
                      ) -> DataFrame:
    """Backfill, then read the stored staged table by its qualified name."""
    wh = Warehouse.fresh(spark, "scan")
    jobs.backfill(wh, Sources.in_folder(folder), start_date, end_date, BOTH, full_refresh=True)
    return spark.table(wh.name(STAGED_TRIPS))


def daily_scheduled_run(spark, folder, day="2025-03-14", taxi_types=BOTH) -> DataFrame:
    """Backfill the half year, run one day, return the day's report month."""
    wh = Warehouse.fresh(spark, "daily")
    sources = Sources.in_folder(folder)
    jobs.backfill(wh, sources, "2025-01-01", "2025-06-30", taxi_types, full_refresh=True)
    jobs.daily_run(wh, sources, day, taxi_types)
    month = month_start(F.lit(str(day)).cast("date"))
    return jobs.stored_report(wh).where(F.col("pickup_month") == month)


_COUNTS_SCHEMA = StructType([
    StructField("table_name", StringType()),
    StructField("rows_after_first", LongType()),
    StructField("rows_after_second", LongType()),
])


def rerun_day_twice(spark, folder, day="2025-04-10", taxi_types=BOTH) -> DataFrame:
    """Run one day twice on empty tables; row counts of each table after each run."""
    wh = _warehouse(spark, folder, "rerun")
    sources = Sources.in_folder(folder)
    specs = {"raw": RAW_TRIPS, "staged": STAGED_TRIPS, "report": TRIP_REPORT}
    counts: dict[str, list[int]] = {k: [] for k in specs}
    for _ in range(2):
        jobs.daily_run(wh, sources, day, taxi_types)
        for name, spec in specs.items():
            counts[name].append(wh.read(spec).count())
    return spark.createDataFrame([(k, v[0], v[1]) for k, v in counts.items()], _COUNTS_SCHEMA)


class _Stop(Exception):
    pass


def resume_backfill_after_stop(spark, folder, start_date="2025-01-01", end_date="2025-06-30",
                               stop_month=dt.date(2025, 3, 1), stop_after="stage"
                               ) -> DataFrame:
    """A month-by-month backfill stopped after one step, then restarted; return staged."""
    wh = Warehouse.fresh(spark, "resume")
    sources = Sources.in_folder(folder)

    def stop(month, step):
        if month == stop_month and step == stop_after:
            raise _Stop()

    try:
        jobs.monthly_backfill(wh, sources, start_date, end_date, BOTH, "half-year", on_step=stop)
    except _Stop:
        pass
    jobs.monthly_backfill(wh, sources, start_date, end_date, BOTH, "half-year")
    return wh.read(STAGED_TRIPS)


def late_rows_rerun(spark, folder) -> DataFrame:
    """Stage January, land February, rerun January with its late rows; return January."""
    wh = _warehouse(spark, folder, "late")
    sources = Sources.in_folder(folder)
    jobs.ingest(wh, sources.landing, "2025-01-01", "2025-01-31", BOTH)
    jobs.stage(wh, "2025-01-01", "2025-02-01")
    jobs.ingest(wh, sources.landing, "2025-02-01", "2025-02-28", BOTH)
    jobs.rerun_window(wh, sources, "2025-01-01", "2025-01-31", BOTH)
    return wh.read_window(STAGED_TRIPS, "2025-01-01", "2025-02-01")


def run_request_replay(spark, folder) -> DataFrame:
    """Apply every valid run request in order to empty tables; return staged trips."""
    wh = _warehouse(spark, folder, "replay")
    jobs.replay_requests(wh, Sources.in_folder(folder),
                         _parsed_requests(spark, folder).join(
                             _table(spark, folder, "run_requests").select("run_id",
                                                                          "requested_at"),
                             "run_id"))
    return wh.read(STAGED_TRIPS)


# Window replacement, upserts, views -------------------------------------------------------

def replace_time_window(spark, folder, start="2025-03-14 06:00:00", end="2025-03-14 12:00:00"
                        ) -> DataFrame:
    wh = _staged_target(spark, folder, "window")
    wh.replace_window(STAGED_TRIPS, staged_trips(spark, folder, start, end, ("yellow",)),
                      start, end)
    return wh.read(STAGED_TRIPS)


def replace_empty_window(spark, folder, start="2025-04-02", end="2025-04-03") -> DataFrame:
    wh = _staged_target(spark, folder, "empty")
    wh.replace_window(STAGED_TRIPS, staged_trips(spark, folder, start, end).limit(0), start, end)
    return wh.read(STAGED_TRIPS)


def reject_out_of_window_rows(spark, folder) -> DataFrame:
    """A replacement whose rows overflow the window is refused; return the table."""
    wh = _staged_target(spark, folder, "reject")
    try:
        wh.replace_window(STAGED_TRIPS, staged_trips(spark, folder, "2025-03-01", "2025-04-01"),
                          "2025-03-14", "2025-03-15")
    except WindowViolation:
        pass
    return wh.read(STAGED_TRIPS)


def replace_report_months(spark, folder, start="2025-03-14", end="2025-03-15",
                          taxi_types=("yellow",)) -> DataFrame:
    """Stored report, then one part-month run of some types; return the report."""
    wh = _staged_target(spark, folder, "months")
    jobs.report(wh, START, END)
    first, after = jobs.widen_to_months(to_datetime(start), to_datetime(end))
    month = reports.monthly_zone_report(
        staged_trips(spark, folder, first, after, taxi_types), ordered=False)
    wh.replace_window(TRIP_REPORT, month, first, after)
    return jobs.stored_report(wh)


def full_refresh_table(spark, folder) -> DataFrame:
    wh = Warehouse.fresh(spark, "refresh")
    yellow_q1 = reports.monthly_zone_report(
        staged_trips(spark, folder, "2025-01-01", "2025-04-01", ("yellow",)), ordered=False)
    wh.full_refresh(TRIP_REPORT, yellow_q1)
    later = reports.monthly_zone_report(
        staged_trips(spark, folder, "2025-02-01", "2025-07-01"), ordered=False)
    wh.full_refresh(TRIP_REPORT, later)
    return jobs.stored_report(wh)


def current_report_view(spark, folder) -> DataFrame:
    """A report view over the staged table reflects a later window replacement."""
    wh = _staged_target(spark, folder, "view")
    view = wh.create_view("report", "trips_report_live",
                          reports.monthly_zone_report_sql(wh.name(STAGED_TRIPS), START, END))
    start, end = "2025-03-14 06:00:00", "2025-03-14 12:00:00"
    wh.replace_window(STAGED_TRIPS, staged_trips(spark, folder, start, end, ("yellow",)),
                      start, end)
    return spark.table(view)


def _corrections_staged(spark, folder, latest_only: bool) -> DataFrame:
    zones, payments = _lookups(spark, folder)
    corrections = _table(spark, folder, "trip_corrections")
    if latest_only:
        corrections = stage.latest_corrections(corrections)
    return stage.corrections_as_staged(corrections, zones, payments)


def merge_trip_corrections(spark, folder) -> DataFrame:
    wh = _staged_target(spark, folder, "merge")
    wh.merge(STAGED_TRIPS, _corrections_staged(spark, folder, True), STAGED_TRIP_KEY)
    return wh.read(STAGED_TRIPS)


def delete_insert_corrections(spark, folder) -> DataFrame:
    wh = _staged_target(spark, folder, "delins")
    wh.delete_insert(STAGED_TRIPS, _corrections_staged(spark, folder, False), STAGED_TRIP_KEY)
    return wh.read(STAGED_TRIPS)


def corrected_monthly_report(spark, folder, start=START, end=END) -> DataFrame:
    """Merge restated trips, then recompute only the report months they change."""
    wh = _staged_target(spark, folder, "corrected", start, end)
    jobs.report(wh, start, end)
    jobs.apply_corrections(wh, _corrections_staged(spark, folder, True), start, end)
    return jobs.stored_report(wh)


# Streams -----------------------------------------------------------------------------------

def stream_ingest_trips(spark, folder) -> DataFrame:
    """Stream every landed row into the stream's own raw table twice; return it."""
    wh = Warehouse.fresh(spark, "stream-raw")
    target, checkpoint = f"{wh.root}/raw/trips_stream", f"{wh.root}/_checkpoints/raw"
    for _ in range(2):
        streams.stream_raw_trips(spark, folder, target, checkpoint)
    return streams.read_stream_raw_trips(spark, target)


def stream_stage_trips(spark, folder, start=START, end=END) -> DataFrame:
    """Stage landed rows by stream (run, then rerun with nothing new); return staged."""
    wh = _warehouse(spark, folder, "stream-staged")
    checkpoint = f"{wh.root}/_checkpoints/staged"
    for _ in range(2):
        streams.stream_staged_trips(wh, folder, checkpoint, start, end)
    return wh.read(STAGED_TRIPS)


# Ad hoc SQL ------------------------------------------------------------------------------------

ADHOC_TRIPS_PER_DAY_SQL = """
SELECT taxi_type, CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
       COUNT(*) AS trips, SUM(total_amount) AS total_amount
FROM IDENTIFIER(:raw_table)
WHERE tpep_pickup_datetime >= CAST(:start AS TIMESTAMP_NTZ)
  AND tpep_pickup_datetime < CAST(:end AS TIMESTAMP_NTZ)
  AND array_contains(:taxi_types, taxi_type)
GROUP BY taxi_type, CAST(tpep_pickup_datetime AS DATE)
"""


def adhoc_sql(spark, folder, sql: str = ADHOC_TRIPS_PER_DAY_SQL, start="2025-02-01",
              end="2025-03-01", taxi_types=BOTH) -> DataFrame:
    """Ingest the window, then run user SQL with the window and variables bound."""
    wh = Warehouse.fresh(spark, "adhoc")
    last = (to_datetime(end) - dt.timedelta(days=1)).date()
    jobs.ingest(wh, landed.Landing.in_folder(folder), to_datetime(start).date(), last,
                taxi_types)
    return jobs.run_sql(wh, sql, start, end, {"taxi_types": list(taxi_types)})
