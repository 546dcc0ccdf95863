"""Stored tables and the four ways of writing them.

A :class:`Warehouse` keeps each layer (raw, staged, report, ...) as a
catalog database whose Parquet data lives under one root folder on shared
storage. Tables are partitioned by a storage column derived from the
incremental key (pickup date for trips, pickup month for the report), so an
incremental run rewrites only the partitions its window touches. Partition
columns are a storage detail: :meth:`Warehouse.read` returns the declared
columns only.

Plain Parquet has no ``DELETE`` or ``MERGE``, so window replacement and
upserts are expressed as partition rewrites:

- A window that covers whole partitions (a day, a month, a run of either)
  keeps no stored row of them, so only the incoming rows are written.
- Otherwise (a window that cuts partitions, an upsert by key) the surviving
  rows of the touched partitions are read and written with the incoming ones.

Either way the partitions are written once, by dynamic overwrite: new files
stay apart from the table until the job commits, so a job may read what it
replaces. Every incoming row's key is checked inside the write (an outside row
aborts the job before its commit) and the partitions it filled are observed
during the same job; touched partitions left without rows are dropped.

Every partitioned write is range-clustered by partition and event time, so
each task writes one or two partitions and file counts stay low.

The sequence assumes a single writer per table and is not atomic across the
overwrite and the partition drops; a failure before the overwrite commits
leaves the target untouched.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tripwright.functions.time import days_touched, to_datetime, ts_literal
from tripwright.schemas import (
    CHECK_RESULT_SCHEMA,
    PAYMENT_SCHEMA,
    RAW_SCHEMA,
    REPORT_SCHEMA,
    STAGED_SCHEMA,
    STAGED_TRIP_KEY,
    ZONE_SCHEMA,
)

OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"
# Partitions that a write task may keep open at once. Up to that many, rows need not be
# sorted by partition, so they are sorted by event time alone, which is much faster.
OPEN_PARTITIONS, MOST_OPEN = "spark.sql.maxConcurrentOutputFileWriters", "64"
# Partitions dropped per ALTER TABLE statement.
DROP_BATCH = 500
#: Storage columns that name the load of a row and the batch of loads it was stored with,
#: and their value for plain appends.
LOAD_COLUMN, BATCH_COLUMN = "load_id", "load_batch"
UNNAMED_LOAD = "unnamed"
#: Storage column that says how often a row was appended; readers see it as often.
COPIES_COLUMN = "copies"


class WindowViolation(ValueError):
    """Incoming rows of a window replacement lie outside the window."""


class DuplicateKeys(ValueError):
    """Incoming rows of an upsert repeat a key."""


@dataclass(frozen=True)
class TableSpec:
    """A stored table: layer, name, declared columns and storage partitioning.

    ``partition_column`` is a DATE stored after the declared columns and
    derived from ``partition_source`` (a declared timestamp column): its
    calendar day for ``partition_grain`` ``day``, the first day of its month
    for ``month``. With ``by_load`` each row also names its load, and partitions
    are further divided by the batch of loads that was stored at once, so their
    number does not grow with that of the loads (see :meth:`Warehouse.replace_loads`).
    """

    layer: str
    name: str
    schema: StructType
    partition_column: str | None = None
    partition_source: str | None = None
    partition_grain: str = "day"
    by_load: bool = False

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    def partition_value(self) -> Column:
        src = F.col(self.partition_source)
        if self.partition_grain == "day":
            return F.to_date(src)
        return F.trunc(F.to_date(src), "MM")

    def storage_frame(self, df: DataFrame) -> DataFrame:
        """Declared columns in order, cast to their types, partition column last."""
        cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields]
        if self.by_load:
            load, batch = (F.col(c) if c in df.columns else F.lit(UNNAMED_LOAD).alias(c)
                           for c in (LOAD_COLUMN, BATCH_COLUMN))
            copies = F.col(COPIES_COLUMN) if COPIES_COLUMN in df.columns else F.lit(1)
            return df.select(*cols, load, copies.cast("int").alias(COPIES_COLUMN), self.partition_value().alias(self.partition_column), batch)
        out = df.select(cols)
        if self.partition_column:
            out = out.withColumn(self.partition_column, self.partition_value())
        return out

    def covers_whole_partitions(self, start, end) -> bool:
        """True when [start, end) begins and ends on partition boundaries."""
        start, end = to_datetime(start), to_datetime(end)
        if end <= start:
            return False
        bounds = (start, end)
        if any(b.time() != dt.time(0) for b in bounds):
            return False
        return self.partition_grain == "day" or all(b.day == 1 for b in bounds)

    def partitions_of_window(self, start, end) -> list:
        """Partition values (dates) holding some instant of [start, end)."""
        start, end = to_datetime(start), to_datetime(end)
        if self.partition_grain == "day":
            return days_touched(start, end)
        first = dt.date(start.year, start.month, 1)
        out = []
        while dt.datetime(first.year, first.month, 1) < end:
            out.append(first)
            first = dt.date(first.year + first.month // 12, first.month % 12 + 1, 1)
        return out


RAW_TRIPS = TableSpec("raw", "trips", RAW_SCHEMA, "pickup_date", "tpep_pickup_datetime",
                      by_load=True)
STAGED_TRIPS = TableSpec("staged", "trips", STAGED_SCHEMA, "pickup_date", "pickup_datetime")
TRIP_REPORT = TableSpec("report", "trips_report", REPORT_SCHEMA, "report_month", "pickup_month",
                        "month")
PAYMENT_LOOKUP = TableSpec("raw", "payment_lookup", PAYMENT_SCHEMA)
ZONE_LOOKUP = TableSpec("raw", "taxi_zone_lookup", ZONE_SCHEMA)
CHECK_RESULTS = TableSpec(
    "quality", "check_results",
    StructType(CHECK_RESULT_SCHEMA.fields + [StructField("checked_at", TimestampNTZType())]),
)
REJECTED_TRIPS = TableSpec(
    "quarantine", "rejected_trips",
    StructType(RAW_SCHEMA.fields + [StructField("reject_reason", StringType())]),
)
#: Rejected trips of the last staging of each day, replaced together with the staged ones.
QUARANTINED_TRIPS = TableSpec("quarantine", "trips", REJECTED_TRIPS.schema, "pickup_date",
                              "tpep_pickup_datetime")
MOVED_TRIPS = TableSpec(
    "quarantine", "moved_trips",
    StructType([
        *(STAGED_SCHEMA[c] for c in STAGED_TRIP_KEY),
        StructField("moved_to", StringType()),
        StructField("reject_reason", StringType()),
        STAGED_SCHEMA["pickup_zone"],
        STAGED_SCHEMA["total_amount"],
    ]),
)
REJECTED_REQUESTS = TableSpec(
    "quarantine", "run_requests",
    StructType([
        StructField("run_id", LongType()),
        StructField("reason", StringType()),
        StructField("rejected_at", TimestampNTZType()),
    ]),
)
BACKFILL_PROGRESS = TableSpec(
    "control", "backfill_progress",
    StructType([
        StructField("backfill_id", StringType()),
        StructField("month", DateType()),
        StructField("step", StringType()),
        StructField("completed_at", TimestampNTZType()),
    ]),
)
#: Days that a refresh has to stage again, noted before it changes raw rows.
REFRESH_DAYS = TableSpec(
    "control", "refresh_days",
    StructType([StructField("refresh_id", StringType()), StructField("day", DateType())]),
)
FILE_STATUS = TableSpec(
    "control", "file_status",
    StructType([
        StructField("file_name", StringType()),
        StructField("taxi_type", StringType()),
        StructField("file_month", DateType()),
        StructField("status", StringType()),
        StructField("rows_read", LongType()),
        StructField("rows_kept", LongType()),
        StructField("ingested_at", TimestampNTZType()),
    ]),
)
#: What became of each file of a fetch by URL.
FETCH_STATUS = TableSpec(
    "control", "fetch_status",
    StructType([
        StructField("file_id", LongType()),
        StructField("file_name", StringType()),
        StructField("taxi_type", StringType()),
        StructField("file_month", DateType()),
        StructField("status", StringType()),
        StructField("rows_loaded", LongType()),
        StructField("fetched_at", TimestampNTZType()),
    ]),
)


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and stored tables.

    Taken from ``spark.checkpoint.dir``; jobs never fall back to a
    machine-local folder, since executors on other hosts could not see it.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    return folder.rstrip("/")


@contextmanager
def session_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily set one SQL conf on the session."""
    old = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)


def _sql_literal(value) -> str:
    if isinstance(value, dt.datetime):
        return f"TIMESTAMP_NTZ'{value.isoformat(sep=' ')}'"
    if isinstance(value, dt.date):
        return f"DATE'{value.isoformat()}'"
    if value is None:
        return "NULL"
    return "'" + str(value).replace("'", "''") + "'"


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder wherever the session's file systems keep it."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


class Warehouse:
    """The stored tables of one deployment under ``root``.

    ``namespace`` prefixes the catalog database of every layer (for example
    ``trips_raw``), so several deployments can share one session.
    """

    def __init__(self, spark: SparkSession, root: str, namespace: str = "trips"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.namespace = namespace
        self._created: set[str] = set()
        self._own_folder = False

    @classmethod
    def fresh(cls, spark: SparkSession, label: str = "run") -> "Warehouse":
        """A new, empty warehouse in its own folder under the shared folder."""
        token = uuid.uuid4().hex[:12]
        warehouse = cls(spark, f"{shared_folder(spark)}/tripwright-{label}-{token}", f"tw{token}")
        warehouse._own_folder = True
        return warehouse

    def drop(self) -> None:
        """Delete a warehouse made by :meth:`fresh`: its databases, tables and folder.

        Frames that read its tables can no longer be computed afterwards.
        """
        if not self._own_folder:
            raise ValueError("only a warehouse made by fresh() can be dropped")
        for row in self.spark.sql(f"SHOW DATABASES LIKE '{self.namespace}_*'").collect():
            self.spark.sql(f"DROP DATABASE {row[0]} CASCADE")
        delete_folder(self.spark, self.root)
        self._created.clear()

    # Names and locations -------------------------------------------------

    def database(self, layer: str) -> str:
        return f"{self.namespace}_{layer}"

    def name(self, spec: TableSpec) -> str:
        """Qualified name readers use; it shows the declared columns only."""
        return f"{self.database(spec.layer)}.{spec.name}"

    def storage_name(self, spec: TableSpec) -> str:
        """Qualified name of the stored table, partition column included.

        A partitioned table is stored as ``{name}_partitioned`` and exposed
        under ``name`` as a view of its declared columns; filters on the view
        still prune partitions, since views are inlined.
        """
        if spec.partition_column:
            return f"{self.database(spec.layer)}.{spec.name}_partitioned"
        return self.name(spec)

    def location(self, spec: TableSpec) -> str:
        return f"{self.root}/{spec.layer}/{spec.name}"

    # Creation and reading ------------------------------------------------

    def ensure(self, spec: TableSpec) -> str:
        """Create the layer database and the table when absent; return its storage name."""
        name = self.storage_name(spec)
        if name in self._created:
            return name
        db = self.database(spec.layer)
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{self.root}/{spec.layer}'"
        )
        cols = [f"`{f.name}` {f.dataType.simpleString()}" for f in spec.schema.fields]
        part = ""
        if spec.by_load:
            cols += [f"`{LOAD_COLUMN}` string", f"`{COPIES_COLUMN}` int"]
        if spec.partition_column:
            cols.append(f"`{spec.partition_column}` date")
            part = f"`{spec.partition_column}`"
            if spec.by_load:
                cols.append(f"`{BATCH_COLUMN}` string")
                part += f", `{BATCH_COLUMN}`"
            part = f" PARTITIONED BY ({part})"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({', '.join(cols)}) USING parquet"
            f"{part} LOCATION '{self.location(spec)}'"
        )
        if name != self.name(spec):
            cols = ", ".join(f"`{c}`" for c in spec.columns)
            copies = f" LATERAL VIEW explode(array_repeat(0, `{COPIES_COLUMN}`)) AS _copy" if spec.by_load else ""
            self.spark.sql(f"CREATE OR REPLACE VIEW {self.name(spec)} AS SELECT {cols} FROM {name}{copies}")
        self._created.add(name)
        return name

    def _declared(self, spec: TableSpec, stored: DataFrame) -> DataFrame:
        """Declared columns of stored rows, each row as often as it was appended."""
        if spec.by_load:
            stored = stored.select("*", F.explode(F.array_repeat(F.lit(0), F.col(COPIES_COLUMN))).alias("_copy"))
        return stored.select(*[f"`{c}`" for c in spec.columns])

    def read(self, spec: TableSpec) -> DataFrame:
        """The stored rows with the declared columns only."""
        return self._declared(spec, self.spark.table(self.ensure(spec)))

    def read_partitions(self, spec: TableSpec, values: Sequence) -> DataFrame:
        """Stored rows of the partitions ``values`` only, pruned at the scan."""
        return self._declared(spec, self.spark.table(self.ensure(spec)).where(self._partition_filter(spec, values)))

    def read_window(self, spec: TableSpec, start, end) -> DataFrame:
        """Stored rows whose partition source lies in [start, end), partition-pruned."""
        start, end = to_datetime(start), to_datetime(end)
        df = self.spark.table(self.ensure(spec))
        if spec.partition_column:
            touched = spec.partitions_of_window(start, end)
            if not touched:
                return self.spark.createDataFrame([], spec.schema)
            df = df.where(F.col(spec.partition_column).between(touched[0], touched[-1]))
        src = F.col(spec.partition_source)
        return self._declared(spec, df.where((src >= ts_literal(start)) & (src < ts_literal(end))))

    # Scratch copies ------------------------------------------------------

    @contextmanager
    def scratch(self, df: DataFrame) -> Iterator[DataFrame]:
        """Write ``df`` once to a new scratch folder and yield a frame reading it.

        The folder is made here and removed on exit; it never names a path
        that came from elsewhere.
        """
        path = f"{self.root}/_scratch/{uuid.uuid4().hex}"
        df.write.parquet(path)
        try:
            yield self.spark.read.parquet(path)
        finally:
            delete_folder(self.spark, path)

    # Writes -------------------------------------------------------------

    def _insert(self, spec: TableSpec, df: DataFrame, overwrite: bool, mode: str,
                observed: Observation | None = None, metrics: Sequence[Column] = (),
                by_time: bool = False) -> None:
        """Write rows into the table, clustered by partition and event time.

        Rows are rebalanced on the partition column, so each write task holds
        the rows of few partitions and writes one file to each instead of a
        file to every partition it meets. Adaptive execution sizes the write
        tasks from the shuffle statistics: small partitions are packed
        together and a busy day is split over several tasks rather than
        landing in one. Sorting each task's rows by event time gives tight
        Parquet min/max statistics for the time-window filters that read the
        table back. Rows that are ``by_time`` already are not dealt out again.
        """
        name = self.ensure(spec)
        out = spec.storage_frame(df)
        if spec.partition_column:
            out = (out if by_time else out.hint("rebalance", spec.partition_column)).sortWithinPartitions(spec.partition_source)
        if observed is not None:
            parts = ([F.collect_set(spec.partition_column).alias("parts")]
                     if spec.partition_column else [])
            out = out.observe(observed, *parts, *metrics)
        with session_conf(self.spark, OVERWRITE_MODE, mode), session_conf(self.spark, OPEN_PARTITIONS, MOST_OPEN):
            out.write.insertInto(name, overwrite=overwrite)

    def append(self, spec: TableSpec, df: DataFrame) -> None:
        """Add rows, keeping existing ones; running twice stores two copies.

        In tables that know loads, a column ``copies`` adds a row as often as it says while
        storing it once.
        """
        self._insert(spec, df, overwrite=False, mode="static")

    def load_partitions(self, spec: TableSpec, loads: Sequence[str]) -> set[tuple[dt.date | None, str]]:
        """The partitions that hold rows of the given loads, as (day, batch)."""
        stored = self.spark.table(self.ensure(spec)).where(F.col(LOAD_COLUMN).isin(list(loads)))
        return {tuple(r) for r in stored.select(spec.partition_column, BATCH_COLUMN).distinct().collect()}

    def replace_loads(self, spec: TableSpec, incoming: DataFrame, loads: Sequence[str]) -> set[dt.date]:
        """Store ``incoming`` as the only rows of the named loads; return the days it fills.

        Each row names its load in ``load_id``. A load stored again replaces its earlier
        rows instead of adding to them, so a load that was stopped can simply be repeated.
        The incoming rows form a new batch. Partitions that hold earlier rows of the loads
        are written again without them in the same job; others stay as they are.
        """
        before, batch = self.load_partitions(spec, loads), uuid.uuid4().hex[:12]
        rows = spec.storage_frame(incoming.withColumn(BATCH_COLUMN, F.lit(batch)))
        if before:
            held = F.lit(False)
            for own in {b for _, b in before}:
                held = held | ((F.col(BATCH_COLUMN) == own)
                               & self._partition_filter(spec, [day for day, b in before if b == own]))
            named = F.coalesce(F.col(LOAD_COLUMN).isin(list(loads)), F.lit(False))
            rows = self.spark.table(self.ensure(spec)).where(held & ~named).unionByName(rows)
        observed = Observation(f"loaded-{uuid.uuid4().hex[:8]}")
        parts = F.collect_set(F.struct(spec.partition_column, BATCH_COLUMN)).alias("loaded")
        self._insert(spec, rows, overwrite=True, mode="dynamic", observed=observed, metrics=[parts])
        written = {tuple(r) for r in observed.get["loaded"] or []}
        stale = [(day, own) for day, own in before if (day, own) not in written]
        for i in range(0, len(stale), DROP_BATCH):
            specs = ", ".join(f"PARTITION (`{spec.partition_column}` = {_sql_literal(day)}, "
                              f"`{BATCH_COLUMN}` = {_sql_literal(own)})" for day, own in stale[i:i + DROP_BATCH])
            self.spark.sql(f"ALTER TABLE {self.storage_name(spec)} DROP IF EXISTS {specs}")
        return {day for day, own in written if own == batch and day is not None}

    def full_refresh(self, spec: TableSpec, df: DataFrame, reads_target: bool = False,
                     metrics: Sequence[Column] = ()) -> dict | None:
        """Replace every stored row with ``df``; no earlier row survives.

        ``reads_target`` stages ``df`` through a scratch copy first, for a
        rebuild computed from the table itself. ``metrics`` (aggregate
        columns) are computed over the written rows during the write itself
        and returned by name.
        """
        observed = Observation(f"refresh-{uuid.uuid4().hex[:8]}") if metrics else None
        if reads_target:
            with self.scratch(spec.storage_frame(df)) as copy:
                self._insert(spec, copy, overwrite=True, mode="static", observed=observed,
                             metrics=metrics)
        else:
            self._insert(spec, df, overwrite=True, mode="static", observed=observed,
                         metrics=metrics)
        return dict(observed.get) if observed is not None else None

    def _drop_partitions(self, spec: TableSpec, values: Sequence) -> None:
        # Many partitions per statement: a long backfill can leave thousands
        # of days to drop, and each statement is one catalog round trip.
        name = self.storage_name(spec)
        values = list(values)
        for i in range(0, len(values), DROP_BATCH):
            specs = ", ".join(
                f"PARTITION (`{spec.partition_column}` = {_sql_literal(v)})"
                for v in values[i:i + DROP_BATCH]
            )
            self.spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {specs}")

    def _partition_filter(self, spec: TableSpec, values: Sequence) -> Column:
        """Rows stored in any of ``values``; a NULL value selects the NULL partition."""
        col = F.col(spec.partition_column)
        known = [v for v in values if v is not None]
        cond = col.isin(known) if known else F.lit(False)
        if any(v is None for v in values):
            cond = cond | col.isNull()
        return cond

    def _overwrite(self, spec: TableSpec, incoming: DataFrame, touched: Sequence, inside: Column | None,
                   what: str, survivors: DataFrame | None = None, metrics: Sequence[Column] = (),
                   by_time: bool = False) -> dict:
        """Replace the ``touched`` partitions with ``survivors`` and ``incoming``, written once.

        Both may read the table itself: new files stay apart until the write commits,
        and only then take the place of the old partitions. Each incoming row's key is
        guarded in the write: a row outside raises inside the tasks, which aborts the job
        before its commit and leaves the table as it was. The partitions that got rows are
        observed during the same job; touched ones without rows are dropped.
        """
        token = f"window-violation-{uuid.uuid4().hex}"
        if inside is not None:
            src = spec.partition_source
            incoming = incoming.withColumn(
                src, F.when(F.coalesce(inside, F.lit(False)), F.col(src))
                .otherwise(F.raise_error(F.lit(token))))
        rows = spec.storage_frame(incoming)
        if survivors is not None:
            rows = spec.storage_frame(survivors).unionByName(rows)
        observed = Observation(f"written-{uuid.uuid4().hex[:8]}")
        try:
            self._insert(spec, rows, overwrite=True, mode="dynamic", observed=observed,
                         metrics=metrics, by_time=by_time)
        except Exception as exc:
            if token in str(exc):
                raise WindowViolation(
                    f"incoming rows of {self.name(spec)} fall outside {what}") from None
            raise
        seen = dict(observed.get)
        written = set(seen.pop("parts", None) or [])  # never holds the NULL partition
        self._drop_partitions(spec, [v for v in touched if v is not None and v not in written])
        return seen

    def replace_window(self, spec: TableSpec, incoming: DataFrame, start, end,
                       metrics: Sequence[Column] = (), by_time: bool = False) -> dict | None:
        """Replace the stored rows whose key lies in [start, end) with ``incoming``.

        Rows outside the window, including the rest of a touched partition,
        are kept. Raises :class:`WindowViolation`, leaving the table as it
        was, when an incoming key is NULL or outside the window. An empty
        ``incoming`` empties the window.

        When the window covers whole partitions, ``metrics`` (aggregate
        columns) are computed over the incoming rows during the write and
        returned by name; otherwise None is returned. Such a window saves a
        shuffle with ``by_time``, which says that each partition of
        ``incoming`` holds a range of times.
        """
        if not spec.partition_column or spec.by_load:
            raise ValueError(f"{spec.name} has no partitioning to replace windows by")
        start, end = to_datetime(start), to_datetime(end)
        touched = spec.partitions_of_window(start, end)
        key = F.col(spec.partition_source)
        inside = (key >= ts_literal(start)) & (key < ts_literal(end))
        if spec.covers_whole_partitions(start, end):
            return self._overwrite(spec, incoming, touched, inside, f"[{start}, {end})", metrics=metrics, by_time=by_time)
        survivors = self.spark.table(self.ensure(spec)).where(
            self._partition_filter(spec, touched)
        ).where(~F.coalesce(inside, F.lit(False)))
        self._overwrite(spec, incoming, touched, inside, f"[{start}, {end})", survivors)
        return None

    def replace_partitions(self, spec: TableSpec, incoming: DataFrame, values: Sequence,
                           metrics: Sequence[Column] = (), by_time: bool = False,
                           kept: DataFrame | None = None) -> dict | None:
        """Replace every stored row of the partitions ``values`` with ``incoming``.

        Incoming rows must fall in those partitions (else
        :class:`WindowViolation`); partitions left without rows are dropped.
        ``metrics`` are counted and returned, and ``by_time`` saves a shuffle, as by
        :meth:`replace_window`. ``kept`` are stored rows of the partitions that stay; they
        are written again as they lie, so only the incoming rows are shuffled.
        """
        if spec.by_load:
            raise ValueError(f"rows of {spec.name} are replaced by load")
        self.ensure(spec)
        values = list(values)
        if not values:
            return None
        if kept is not None and not by_time:
            incoming, by_time = incoming.withColumn(spec.partition_column, spec.partition_value()).hint(
                "rebalance", spec.partition_column), True
        return self._overwrite(spec, incoming, values, _partition_check(spec, values), f"partitions {values}",
                               kept, metrics, by_time)

    def _rewrite_partitions_by_keys(self, spec: TableSpec, incoming: DataFrame,
                                    keys: Sequence[str]) -> None:
        """Stored rows of the partitions ``incoming`` lands in, minus matching keys, plus it.

        Every copy of a key lives in one partition (the partition derives from
        a key column), so only those partitions are read and rewritten. The
        anti-join is an equality join: a key with a NULL part never matches.
        """
        # The partitions are a few days per batch of restatements: listed here.
        touched = [
            r[0] for r in spec.storage_frame(incoming).select(spec.partition_column)
            .distinct().collect()
        ]
        if not touched:
            return
        stored = self.spark.table(self.ensure(spec)).where(self._partition_filter(spec, touched))
        survivors = stored.join(incoming.select(*keys).distinct(), list(keys), "left_anti")
        self._overwrite(spec, incoming, touched, None, "", survivors)

    def merge(self, spec: TableSpec, incoming: DataFrame, keys: Sequence[str]) -> None:
        """Upsert: stored rows matching an incoming key are replaced, others inserted.

        The partition column must derive from a key column, so every copy of
        a key lives in one partition. Incoming rows must not repeat a key
        (NULL parts compared equal); a repeat raises :class:`DuplicateKeys`
        before anything is written.
        """
        with self.scratch(incoming) as fresh:
            repeated = fresh.groupBy(*keys).count().where(F.col("count") > 1).limit(1)
            if repeated.count():
                raise DuplicateKeys(f"incoming rows for {self.name(spec)} repeat a key of {keys}")
            self._rewrite_partitions_by_keys(spec, fresh, keys)

    def delete_insert(self, spec: TableSpec, incoming: DataFrame, keys: Sequence[str]) -> None:
        """Delete stored rows whose key appears among ``incoming``, then insert them all."""
        with self.scratch(incoming) as fresh:
            self._rewrite_partitions_by_keys(spec, fresh, keys)

    # Views ---------------------------------------------------------------

    def create_view(self, layer: str, name: str, sql: str) -> str:
        """Store ``sql`` as a view; every read re-runs it on the current tables."""
        db = self.database(layer)
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{self.root}/{layer}'")
        full = f"{db}.{name}"
        self.spark.sql(f"CREATE OR REPLACE VIEW {full} AS {sql}")
        return full


def _partition_check(spec: TableSpec, values: Sequence) -> Column:
    """True for rows whose derived partition value is one of ``values``."""
    value = spec.partition_value()
    known = [v for v in values if v is not None]
    cond = value.isin(known) if known else F.lit(False)
    if any(v is None for v in values):
        cond = cond | value.isNull()
    return cond
