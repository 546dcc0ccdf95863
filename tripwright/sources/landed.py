"""Landed trip records and the manifest of landed files.

Trip records land as monthly files per taxi type. Each record carries the
name of the file it came from (``source_file``) and the manifest
(``landing_files``) has one row per landed file with its type and month.
Reads select files through the manifest, so a month folder of chunk files,
a resent file or an empty file are all handled the same way: by name.

File selection is metadata work: the names of the files a run needs are a
handful of rows per month, so they are listed on the driver (as any file
listing is) and pushed into the Parquet scan as an ``IN`` predicate. Row
data never leaves the executors.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from tripwright.functions.time import months_between_dates, to_date
from tripwright.operators.conform import conform_raw, empty_raw
from tripwright.operators.validity import filter_inclusive_days
from tripwright.schemas import PICKUP_COLUMN, TAXI_TYPES


class IngestError(RuntimeError):
    """A strict ingest found expected files that are missing, empty or unreadable."""


@dataclass(frozen=True)
class Landing:
    """Where landed trip records (per taxi type) and the file manifest live."""

    trips: dict[str, str]
    files: str

    @classmethod
    def in_folder(cls, folder: str) -> "Landing":
        """The layout ``{type}_trips.parquet`` plus ``landing_files.parquet``."""
        folder = folder.rstrip("/")
        return cls(
            {t: f"{folder}/{t}_trips.parquet" for t in TAXI_TYPES},
            f"{folder}/landing_files.parquet",
        )

    def read_trips(self, spark: SparkSession, taxi_type: str) -> DataFrame:
        return spark.read.parquet(self.trips[taxi_type])

    def read_files(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.files)


def normalize_taxi_types(taxi_types: Iterable[str] | None) -> list[str]:
    """Trimmed, lower-cased, de-duplicated types in a stable order; default yellow."""
    out: list[str] = []
    for t in taxi_types or ["yellow"]:
        t = str(t).strip().lower()
        if t not in out:
            out.append(t)
    unknown = [t for t in out if t not in TAXI_TYPES]
    if unknown:
        raise ValueError(f"unknown taxi types {unknown}; expected some of {list(TAXI_TYPES)}")
    return out or ["yellow"]


_MONTHS_SCHEMA = StructType(
    [StructField("taxi_type", StringType()), StructField("file_month", DateType())]
)


def expected_months(spark: SparkSession, start_date, end_date,
                    taxi_types: Sequence[str]) -> DataFrame:
    """One row per taxi type and month touched by the inclusive date range."""
    start, end = to_date(start_date), to_date(end_date)
    if end < start:
        raise ValueError(f"end date {end} is before start date {start}")
    rows = [(t, m) for t in taxi_types for m in months_between_dates(start, end)]
    return spark.createDataFrame(rows, _MONTHS_SCHEMA)


def expected_files(spark: SparkSession, landing: Landing, start_date, end_date,
                   taxi_types: Sequence[str]) -> DataFrame:
    """Landed files of the months from ``start_date``'s to ``end_date``'s, inclusive.

    One row per landed file, plus one row per type and month with no file.

    Columns: taxi_type, file_month, file_name (NULL when nothing landed for
    that month), file_id. Expected names follow
    ``{type}_tripdata_{YYYY}-{MM}.parquet``; ``expected_name`` carries it.
    """
    months = expected_months(spark, start_date, end_date, taxi_types)
    files = landing.read_files(spark).select("file_id", "file_name", "taxi_type", "file_month")
    return months.join(files, ["taxi_type", "file_month"], "left").withColumn(
        "expected_name",
        F.format_string("%s_tripdata_%04d-%02d.parquet", F.col("taxi_type"),
                        F.year("file_month"), F.month("file_month")),
    )


def landed_names(expected: DataFrame) -> dict[str, list[str]]:
    """File names per taxi type from an :func:`expected_files` frame (metadata only)."""
    out: dict[str, list[str]] = {}
    for row in expected.where(F.col("file_name").isNotNull()).select(
        "taxi_type", "file_name"
    ).distinct().collect():
        out.setdefault(row.taxi_type, []).append(row.file_name)
    return {t: sorted(v) for t, v in out.items()}


def read_landed(spark: SparkSession, landing: Landing, taxi_type: str,
                names: Sequence[str]) -> DataFrame:
    """Every column of the landed rows of the named files, exactly as landed."""
    return landing.read_trips(spark, taxi_type).where(F.col("source_file").isin(list(names)))


def read_monthly_files(spark: SparkSession, landing: Landing, months: Sequence[str],
                       taxi_type: str = "yellow") -> DataFrame:
    """All landed rows of one taxi type's files for the given ``YYYY-MM`` months."""
    firsts = [dt.date(int(m[:4]), int(m[5:7]), 1) for m in months]
    files = landing.read_files(spark).where(
        (F.col("taxi_type") == taxi_type) & F.col("file_month").isin(firsts)
    )
    names = [r.file_name for r in files.select("file_name").distinct().collect()]
    return read_landed(spark, landing, taxi_type, names)


def file_status(spark: SparkSession, landing: Landing, expected: DataFrame) -> DataFrame:
    """Per expected file: rows landed and ``loaded``, ``empty`` or ``missing``.

    Only the ``source_file`` column of the selected files is scanned; the
    count is pre-aggregated in every task before the shuffle.
    """
    names = landed_names(expected)
    parts = [
        read_landed(spark, landing, t, n)
        .groupBy(F.col("source_file").alias("file_name"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("taxi_type", F.lit(t))
        for t, n in names.items()
    ]
    counted = expected.select("taxi_type", "file_month", "file_name", "file_id", "expected_name")
    if parts:
        counts = parts[0]
        for p in parts[1:]:
            counts = counts.unionByName(p)
        counted = counted.join(counts, ["taxi_type", "file_name"], "left")
    else:
        counted = counted.withColumn("rows", F.lit(None).cast("bigint"))
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("bigint")
    return counted.select(
        "taxi_type", "file_month", "file_id",
        F.coalesce(F.col("file_name"), F.col("expected_name")).alias("file_name"),
        rows.alias("rows"),
        F.when(F.col("file_name").isNull(), F.lit("missing"))
        .when(rows > 0, F.lit("loaded"))
        .otherwise(F.lit("empty")).alias("status"),
    )


def ingest_trips(
    spark: SparkSession,
    landing: Landing,
    start_date,
    end_date,
    taxi_types: Sequence[str] | None = None,
    strict: bool = False,
    file_months: tuple | None = None,
) -> DataFrame:
    """Landed trips of an inclusive date range in the one typed raw schema.

    Every landed file of a month the range touches is read, rows are kept
    when their pickup falls on one of the days, and each taxi type is
    conformed to the raw schema before stacking. ``file_months`` (first and
    last month, inclusive) selects other files instead, for example the
    later files that delivered late rows of the range. With ``strict``, a
    missing or empty expected file raises :class:`IngestError` naming it
    before anything is read. When no file landed, the result is empty with
    the full raw schema.
    """
    types = normalize_taxi_types(taxi_types)
    first, last = file_months if file_months else (start_date, end_date)
    expected = expected_files(spark, landing, first, last, types)
    if strict:
        bad = file_status(spark, landing, expected).where(F.col("status") != "loaded")
        problems = [f"{r.file_name} ({r.status})" for r in bad.collect()]
        if problems:
            raise IngestError("strict ingest refused; files not loadable: " + ", ".join(problems))
    names = landed_names(expected)
    frames = []
    for t in types:
        if not names.get(t):
            continue
        landed = read_landed(spark, landing, t, names[t])
        landed = filter_inclusive_days(landed, PICKUP_COLUMN[t], start_date, end_date)
        frames.append(conform_raw(landed, t))
    if not frames:
        return empty_raw(spark)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
