"""Monthly trip files as they are published: one Parquet file per taxi type and month.

Columns differ between such files in name case, type and presence, so each file
is read with its own schema and conformed on its own. A file that is missing, cannot
be read or holds values of the wrong kind is reported and does not affect the others.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripwright.functions.time import months_between_dates, to_date, to_datetime, ts_literal
from tripwright.operators.conform import ColumnNameCollision, conform_raw, empty_raw, misfit_values
from tripwright.sources.landed import normalize_taxi_types

#: Error class of Spark for files whose bytes are not what their name promises.
UNREADABLE = "FAILED_READ_FILE"


#: Footers that are read at the same time; each is a short Spark job of one task.
FOOTERS_AT_ONCE = 16

#: Names that look the same in the address of a file.
PLAIN_NAME = re.compile(r"[\w.=/-]+", re.ASCII)


@dataclass(frozen=True)
class MonthlyFile:
    """An expected file; where and how it landed is set if ``status`` is ``readable``."""

    name: str
    taxi_type: str
    month: dt.date
    status: str
    path: str = ""
    columns: StructType | None = None
    loaded_at: dt.datetime | None = None
    #: Whether the rows of this file can be told apart when others are read with it.
    told_apart: bool = False


def open_monthly_files(spark: SparkSession, folder: str, start_date, end_date,
                       taxi_types: Sequence[str] | None = None,
                       run_ts: dt.datetime | None = None) -> list[MonthlyFile]:
    """The file of each type and each month that the inclusive date range touches.

    ``run_ts`` is the load time of files that store none. Only footers are read of files whose column types fit. Files with other
    types, such as text where numbers belong, are searched for values that do not convert;
    one such value makes the file ``unreadable``, as do two columns of one name.
    """
    files = []
    for taxi_type in normalize_taxi_types(taxi_types):
        for month in months_between_dates(to_date(start_date), to_date(end_date)):
            name = f"{taxi_type}_tripdata_{month:%Y-%m}.parquet"
            files.append((f"{folder.rstrip('/')}/{name}", MonthlyFile(name, taxi_type, month, "missing")))
    return open_files(spark, files, run_ts, folders=True)


def open_files(spark: SparkSession, files: Sequence[tuple[str, MonthlyFile]],
               run_ts: dt.datetime | None = None, folders: bool = False) -> list[MonthlyFile]:
    """The given files with the columns and status found at their paths.

    ``folders`` says that a path may be a folder of parts.
    """
    run_ts = run_ts or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    with ThreadPoolExecutor(FOOTERS_AT_ONCE) as pool:
        found = list(pool.map(lambda file: _footer(spark, file[0]), files))
    opened = [replace(file, status=status, path=path, columns=columns, loaded_at=run_ts,
                      told_apart=not folders and path.endswith(f"/{file.name}") and bool(PLAIN_NAME.fullmatch(file.name)))
              for (path, file), (status, columns) in zip(files, found, strict=True)]
    unfit, doubtful = set(), []
    for group in _alike(opened):
        try:
            _group_rows(spark, group)
            if misfit_values(spark.createDataFrame([], group[0].columns), group[0].taxi_type) is not None:
                doubtful += group
        except (AnalysisException, ColumnNameCollision):
            unfit |= {file.path for file in group}
    return _without(opened, unfit | _spoiled(doubtful, lambda some: _misfits(spark, some)))


def _footer(spark: SparkSession, path: str) -> tuple[str, StructType | None]:
    """Status and columns of the file at ``path``."""
    try:
        return "readable", spark.read.parquet(path).schema
    except AnalysisException as error:
        return "missing" if error.getCondition() == "PATH_NOT_FOUND" else "unreadable", None
    except Py4JJavaError as error:
        if UNREADABLE not in str(error.java_exception):
            raise
        return "unreadable", None


def _alike(files: Sequence[MonthlyFile]) -> list[list[MonthlyFile]]:
    """The readable files in groups that can be read at once, by taxi type and columns."""
    groups: dict[tuple, list[MonthlyFile]] = {}
    for file in files:
        if file.status == "readable":
            alone = "" if file.told_apart else file.path
            groups.setdefault((file.taxi_type, file.columns.json(), file.name.count("/"), alone), []).append(file)
    return list(groups.values())


def _landed(spark: SparkSession, group: Sequence[MonthlyFile]) -> tuple[DataFrame, Column]:
    """The landed rows of files that are alike, and the name of each row's file."""
    first = group[0]
    name = F.substring_index("_metadata.file_path", "/", -1 - first.name.count("/")) if first.told_apart else F.lit(first.name)
    return spark.read.schema(first.columns).parquet(*(file.path for file in group)), name


def _group_rows(spark: SparkSession, group: Sequence[MonthlyFile]) -> DataFrame:
    landed, name = _landed(spark, group)
    stamped = "extracted_at" in map(str.lower, landed.columns)
    return conform_raw(landed, group[0].taxi_type, None if stamped else group[0].loaded_at, keep={"file_name": name})


def _misfits(spark: SparkSession, files: Sequence[MonthlyFile]) -> set[str]:
    """Paths of the files with a value that does not convert."""
    found = []
    for group in _alike(files):
        landed, name = _landed(spark, group)
        found.append(landed.select(name.alias("file_name"), misfit_values(landed, group[0].taxi_type).alias("misfit"))
                     .where("misfit").select("file_name").distinct())
    names = {r.file_name for r in reduce(DataFrame.union, found).collect()}  # at most one row per file
    return {file.path for file in files if file.name in names}


def _without(files: Sequence[MonthlyFile], bad: set[str]) -> list[MonthlyFile]:
    return [replace(f, status="unreadable") if f.path in bad else f for f in files]


def _spoiled(files: Sequence[MonthlyFile], search: Callable[[Sequence[MonthlyFile]], set[str]]) -> set[str]:
    """Paths that ``search`` finds among the files, and those of files with damaged pages.

    All files are searched at once; only when that fails are they halved to find the damage.
    """
    if not files:
        return set()
    try:
        return search(files)
    except (Py4JJavaError, PySparkException) as error:
        if UNREADABLE not in str(error):
            raise
    if len(files) == 1:
        return {files[0].path}
    half = len(files) // 2
    return _spoiled(files[:half], search) | _spoiled(files[half:], search)


def store_sound_files(spark: SparkSession, files: Sequence[MonthlyFile],
                      store: Callable[[DataFrame], None]) -> list[MonthlyFile]:
    """Hand the rows of all files to ``store``; leave out files with damaged pages.

    A footer can be sound while pages are not, which shows only when rows are read. Then
    the damaged files are looked for and the others stored. A ``store`` that failed must
    leave nothing behind that the next call does not replace.
    """
    try:
        store(monthly_rows(spark, files))
        return list(files)
    except (Py4JJavaError, PySparkException) as error:
        if UNREADABLE not in str(error):
            raise

    def scan(some: Sequence[MonthlyFile]) -> set[str]:
        monthly_rows(spark, some).write.format("noop").mode("overwrite").save()
        return set()

    sound = _without(files, _spoiled([f for f in files if f.status == "readable"], scan))
    store(monthly_rows(spark, sound))
    return sound


def monthly_rows(spark: SparkSession, files: Sequence[MonthlyFile]) -> DataFrame:
    """All rows of the readable files, conformed to the raw schema, with their ``file_name``.

    Files with the same columns are read together, so the plan does not grow with their number.
    """
    out = empty_raw(spark).withColumn("file_name", F.lit(""))
    return reduce(DataFrame.unionByName, (_group_rows(spark, group) for group in _alike(files)), out)


def in_days(start_date, end_date):
    """Whether a pickup lies on a day of the inclusive range; null for no pickup."""
    after = to_datetime(to_date(end_date) + dt.timedelta(days=1))
    pickup = F.col("tpep_pickup_datetime")
    return (pickup >= ts_literal(to_date(start_date))) & (pickup < ts_literal(after))


def monthly_file_status(spark: SparkSession, files: Sequence[MonthlyFile], start_date, end_date
                        ) -> DataFrame:
    """What became of each file: missing, unreadable, empty (no row kept) or loaded.

    ``rows_read`` counts a file's rows and ``rows_kept`` those picked up in the range;
    both are null for files that could not be read.
    """
    counts = monthly_rows(spark, files).groupBy("file_name").agg(
        F.count("*").alias("n"), F.count_if(in_days(start_date, end_date)).alias("kept"))
    expected = spark.createDataFrame([(f.name, f.taxi_type, f.month, f.status) for f in files],
                                     "file_name string, taxi_type string, file_month date, found string")
    readable = F.col("found") == "readable"
    count = lambda name: F.when(readable, F.coalesce(name, F.lit(0)))
    return expected.join(counts, "file_name", "left").select(
        "file_name", "taxi_type", "file_month",
        F.when(~readable, F.col("found")).when(F.col("kept") > 0, "loaded").otherwise("empty").alias("status"),
        count("n").alias("rows_read"), count("kept").alias("rows_kept"))
