"""Fetch monthly trip files by URL on the executors and decode them into rows.

The public trip records are published as one Parquet file per taxi type and
month under a common base URL. Instead of downloading them on one machine,
the list of files to fetch is a DataFrame (one row per file, built from the
landed-file manifest); it is spread evenly over tasks, a few per core, and each
task downloads one file at a time into memory and decodes it with Arrow in bounded
record batches that go to Spark as Arrow, never through pandas (so NaN stays
NaN and NULL stays NULL). A lost executor only refetches the files of its tasks.

:func:`fetch_files` tells in the same pass what became of each file. A file is decoded
whole to check it before its first row is given out, so a faulty one adds no row.

The decoded rows carry the declared landed schema of their taxi type:
columns a file lacks are NULL, ``source_file`` is the file name and
``extracted_at`` is the run's load time unless the file stores one.
"""

from __future__ import annotations

import datetime as dt
import io
import time
import urllib.error
import urllib.request
from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tripwright.operators.conform import conform_raw, empty_raw
from tripwright.schemas import LANDED_SCHEMAS

# Rows handed back to Spark per Arrow batch while decoding one file.
DECODE_BATCH_ROWS = 65536
# Bytes of checked rows that are held until the whole file is known to be sound. A file
# with more is decoded again.
HELD_BYTES = 64 << 20
# Tasks per core that files are spread over; starting one costs more than a small file.
TASKS_PER_CORE = 4


class FetchError(RuntimeError):
    """A file could not be downloaded after the allowed attempts."""


def file_urls(landing_files: DataFrame, base_url: str) -> DataFrame:
    """One row per manifest file: ``taxi_type``, ``file_month``, ``file_name``, ``url``."""
    base = base_url.rstrip("/") + "/"
    return landing_files.select(
        F.lower(F.trim("taxi_type")).alias("taxi_type"),
        "file_month",
        "file_name",
        F.concat(F.lit(base), F.col("file_name")).alias("url"),
    ).dropDuplicates(["url"])


def _download(url: str, attempts: int, timeout: float) -> bytes | None:
    """The file's bytes, or None when the server says it does not exist."""
    for attempt in range(attempts):
        try:
            with urllib.request.urlopen(url, timeout=timeout) as resp:
                return resp.read()
        except urllib.error.HTTPError as exc:
            if exc.code == 404:
                return None
            if attempt + 1 == attempts:
                raise FetchError(f"{url}: HTTP {exc.code}") from exc
        except urllib.error.URLError as exc:
            if isinstance(exc.reason, FileNotFoundError):
                return None
            if attempt + 1 == attempts:
                raise FetchError(f"{url}: {exc.reason}") from exc
        except FileNotFoundError:
            return None
        time.sleep(2 ** attempt)
    return None


def _as_type(values, wanted):
    """An Arrow column in the declared type; raises ArrowInvalid if a value does not fit."""
    import pyarrow as pa
    import pyarrow.compute as pc

    if pa.types.is_dictionary(values.type):
        values = values.dictionary_decode()
    if pa.types.is_string(values.type) or pa.types.is_large_string(values.type):
        values = pc.utf8_trim_whitespace(values) if not pa.types.is_string(wanted) else values
    elif pa.types.is_floating(values.type) and pa.types.is_integer(wanted):
        values = pc.trunc(values)
    return values.cast(wanted)


def _conformed(batch, name: str, target, run_ts: dt.datetime):
    """A file's record batch in the landed schema ``target``."""
    import pyarrow as pa

    stored = {n.lower(): n for n in batch.schema.names}
    columns = []
    for field in target:
        if field.name == "source_file":
            columns.append(pa.array([name] * batch.num_rows, field.type))
        elif field.name.lower() in stored:
            columns.append(_as_type(batch.column(stored[field.name.lower()]), field.type))
        elif field.name == "extracted_at":
            columns.append(pa.array([run_ts] * batch.num_rows, field.type))
        else:
            columns.append(pa.nulls(batch.num_rows, field.type))
    return pa.RecordBatch.from_arrays(columns, schema=target)


def _decoded(payload: bytes, name: str, target, run_ts: dt.datetime) -> Iterator:
    """Record batches of one file in the landed schema ``target``."""
    import pyarrow.parquet as pq

    reader = pq.ParquetFile(io.BytesIO(payload))
    stored = {n.lower(): n for n in reader.schema_arrow.names}
    present = [stored[f.name.lower()] for f in target if f.name.lower() in stored]
    for batch in reader.iter_batches(batch_size=DECODE_BATCH_ROWS, columns=present):
        yield _conformed(batch, name, target, run_ts)


def _inspect(payload: bytes | None, name: str, target, run_ts: dt.datetime) -> tuple[str, int, Iterable]:
    """What a file's bytes are worth, and if all of them fit, its number of rows and the rows."""
    import pyarrow as pa
    import pyarrow.parquet as pq

    if payload is None:
        return "missing", 0, ()
    fits, rows, size, held = True, 0, 0, []
    try:
        for batch in pq.ParquetFile(io.BytesIO(payload)).iter_batches(batch_size=DECODE_BATCH_ROWS):
            if not fits:
                continue  # the rest may still be unreadable
            try:
                batch = _conformed(batch, name, target, run_ts)
            except pa.ArrowException:
                fits = False
                continue
            rows, size = rows + batch.num_rows, size + batch.nbytes
            held = [*held, batch] if size <= HELD_BYTES else []
    except (pa.ArrowException, OSError):
        return "unreadable", 0, ()
    if not fits:
        return "bad_value", 0, ()
    if not rows:
        return "empty", 0, ()
    return "loaded", rows, held if size <= HELD_BYTES else _decoded(payload, name, target, run_ts)


def _decoder(schema: StructType, run_ts: dt.datetime, attempts: int, timeout: float,
             missing_ok: bool):
    def decode(batches: Iterator) -> Iterator:
        from pyspark.sql.pandas.types import to_arrow_schema

        target = to_arrow_schema(schema)
        for files in batches:
            listing = files.to_pydict()
            for name, url in zip(listing["file_name"], listing["url"]):
                payload = _download(url, attempts, timeout)
                if payload is not None:
                    yield from _decoded(payload, name, target, run_ts)
                elif not missing_ok:
                    raise FetchError(f"{url}: not found")

    return decode


def _examiner(schema: StructType, run_ts: dt.datetime, attempts: int, timeout: float):
    def decode(batches: Iterator) -> Iterator:
        import pyarrow as pa
        from pyspark.sql.pandas.types import to_arrow_schema

        landed, target = to_arrow_schema(schema), to_arrow_schema(_examined(schema))
        for files in batches:
            listing = files.to_pydict()
            for number, name, url in zip(listing["file_id"], listing["file_name"], listing["url"]):
                try:
                    payload = _download(url, attempts, timeout)
                except FetchError:
                    status, rows, decoded = "unreadable", 0, ()
                else:
                    status, rows, decoded = _inspect(payload, name, landed, run_ts)
                yield pa.RecordBatch.from_arrays(
                    [pa.nulls(1, f.type) for f in landed]
                    + [pa.array([v], f.type) for v, f in zip((number, status, rows), list(target)[len(landed):])],
                    schema=target)
                for batch in decoded:
                    n = batch.num_rows
                    columns = [*batch.columns, pa.array([number] * n, pa.int64()), pa.nulls(n, pa.string()),
                               pa.nulls(n, pa.int64())]
                    yield pa.RecordBatch.from_arrays(columns, schema=target)

    return decode


def _examined(schema: StructType) -> StructType:
    return StructType([*schema.fields, StructField("file_id", LongType()), StructField("status", StringType()),
                       StructField("rows_loaded", LongType())])


def _spread(files: DataFrame) -> DataFrame | None:
    """The files, dealt evenly to a few tasks per core; None without files.

    The list is numbered in one task: it has one short row per file to fetch.
    """
    n_files = files.count()
    if n_files == 0:
        return None
    n_tasks = min(n_files, TASKS_PER_CORE * files.sparkSession.sparkContext.defaultParallelism)
    numbered = files.withColumn("_task", F.row_number().over(Window.orderBy("url")) % n_tasks)
    return numbered.repartitionById(n_tasks, F.col("_task")).drop("_task")


def fetch_trip_files(files: DataFrame, taxi_type: str, run_ts: dt.datetime,
                     attempts: int = 3, timeout: float = 300.0, missing_ok: bool = True
                     ) -> DataFrame:
    """Download and decode the files of one taxi type into its landed schema.

    ``files`` has ``file_name`` and ``url`` columns (see :func:`file_urls`).
    The files are fetched by a few tasks per core. A missing file yields no rows unless
    ``missing_ok`` is False; one that cannot be read ends the fetch.
    """
    schema = LANDED_SCHEMAS[taxi_type]
    spread = _spread(
        files.where(F.lower(F.trim("taxi_type")) == taxi_type).select("file_name", "url"))
    if spread is None:
        return files.sparkSession.createDataFrame([], schema)
    return spread.mapInArrow(_decoder(schema, run_ts, attempts, timeout, missing_ok), schema)


def fetch_files(files: DataFrame, taxi_type: str, run_ts: dt.datetime,
                attempts: int = 3, timeout: float = 300.0) -> DataFrame:
    """Download the files of one taxi type; rows of sound files and a row on each file.

    ``files`` also has a ``file_id``, which every row carries. In the row on a file,
    ``status`` is set: ``missing``, ``unreadable`` (also when its server keeps failing),
    ``bad_value`` (a value does not fit its column), ``empty`` or ``loaded``, with the
    number of rows in ``rows_loaded``. In trip rows both are NULL.
    """
    schema = LANDED_SCHEMAS[taxi_type]
    spread = _spread(
        files.where(F.lower(F.trim("taxi_type")) == taxi_type).select("file_id", "file_name", "url"))
    if spread is None:
        return files.sparkSession.createDataFrame([], _examined(schema))
    return spread.mapInArrow(_examiner(schema, run_ts, attempts, timeout), _examined(schema))


def fetch_raw_trips(files: DataFrame, run_ts: dt.datetime,
                    taxi_types: Sequence[str] = ("yellow", "green"), **options) -> DataFrame:
    """Fetched rows of every type, conformed to the raw schema and stacked."""
    out = None
    for taxi_type in taxi_types:
        raw = conform_raw(fetch_trip_files(files, taxi_type, run_ts, **options), taxi_type)
        out = raw if out is None else out.unionByName(raw)
    return empty_raw(files.sparkSession) if out is None else out
