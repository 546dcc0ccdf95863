"""Bring landed trip columns to the one typed raw schema.

Landed files name columns in mixed case, prefix green timestamps with
``lpep_`` and drift in type between files (``VendorID`` int or bigint,
``passenger_count`` double or bigint). Staging needs one schema whatever the
source, so every landed frame passes through :func:`conform_raw`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType, StringType

from tripwright.functions.time import ts_literal
from tripwright.schemas import DROPOFF_COLUMN, PICKUP_COLUMN, RAW_SCHEMA, SOURCE_RENAMES


class ColumnNameCollision(ValueError):
    """Two source columns map to the same normalised name."""


def snake_case_names(columns: list[str]) -> dict[str, str]:
    """Map each source name to its staging name; raise on collisions."""
    renames = {source.lower(): target for source, target in SOURCE_RENAMES.items()}
    mapping = {c: renames.get(c.lower(), c.lower()) for c in columns}
    seen: dict[str, str] = {}
    for src, dst in mapping.items():
        if dst in seen:
            raise ColumnNameCollision(
                f"columns {seen[dst]!r} and {src!r} both map to {dst!r}"
            )
        seen[dst] = src
    return mapping


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Rename source columns to snake case, widening ``vendor_id`` to bigint."""
    mapping = snake_case_names(df.columns)
    out = df.select([F.col(f"`{src}`").alias(dst) for src, dst in mapping.items()])
    if "vendor_id" in out.columns:
        out = out.withColumn("vendor_id", F.col("vendor_id").cast("bigint"))
    return out


def _raw_sources(df: DataFrame, taxi_type: str) -> dict[str, str]:
    """The landed column behind each column of the raw schema, where there is one."""
    renames = {
        PICKUP_COLUMN.get(taxi_type, "tpep_pickup_datetime"): "tpep_pickup_datetime",
        DROPOFF_COLUMN.get(taxi_type, "tpep_dropoff_datetime"): "tpep_dropoff_datetime",
    }
    return {renames.get(src.lower(), dst): src for src, dst in snake_case_names(df.columns).items()}


def misfit_values(df: DataFrame, taxi_type: str) -> Column | None:
    """Whether a landed row holds a value that its raw column's type cannot take.

    None if no landed column has a type for which that can happen.
    """
    found = None
    for name, source in _raw_sources(df, taxi_type).items():
        wanted = next((f.dataType for f in RAW_SCHEMA.fields if f.name == name), None)
        have = df.schema[source].dataType
        if wanted is None or name == "taxi_type" or have == wanted or isinstance(wanted, StringType):
            continue
        if isinstance(have, IntegralType) and isinstance(wanted, NumericType):
            continue
        value = F.col(f"`{source}`")
        misfit = value.isNotNull() & value.try_cast(wanted).isNull()
        found = misfit if found is None else found | misfit
    return found


def conform_raw(
    df: DataFrame,
    taxi_type: str,
    extracted_at: dt.datetime | None = None,
    keep: dict[str, Column] | None = None,
) -> DataFrame:
    """Cast one taxi type's landed rows to the raw schema.

    ``lpep_``/``tpep_`` timestamps become ``tpep_pickup_datetime`` and
    ``tpep_dropoff_datetime``; columns the source lacks (green has no airport
    fee) are NULL; source-only columns (``ehail_fee``, ``trip_type``,
    ``source_file``) are dropped; ``taxi_type`` is added. When
    ``extracted_at`` is given, it replaces the landed load time on every row.
    ``keep`` adds columns computed from the landed ones, by name.
    """
    taxi_type = taxi_type.strip().lower()
    by_target = _raw_sources(df, taxi_type)
    cols = []
    for field in RAW_SCHEMA.fields:
        name = field.name
        if name == "taxi_type":
            cols.append(F.lit(taxi_type).alias(name))
        elif name == "extracted_at" and extracted_at is not None:
            cols.append(ts_literal(extracted_at).alias(name))
        elif name in by_target:
            cols.append(F.col(f"`{by_target[name]}`").cast(field.dataType).alias(name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(name))
    return df.select(*cols, *(value.alias(name) for name, value in (keep or {}).items()))


def stamp_load(df: DataFrame, taxi_type: str, run_ts: dt.datetime) -> DataFrame:
    """Conform rows and stamp them with one load time for the whole run."""
    return conform_raw(df, taxi_type, extracted_at=run_ts)


def union_trip_types(frames: dict[str, DataFrame]) -> DataFrame:
    """Stack landed frames of several taxi types by exact source column name.

    Columns absent on one side are NULL there, types widen to the wider side,
    duplicates are kept and ``taxi_type`` records each row's origin. Column
    order is the first frame's, then each later frame's new columns.
    """
    out = None
    for taxi_type, df in frames.items():
        tagged = df.withColumn("taxi_type", F.lit(taxi_type))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    if out is None:
        raise ValueError("no frames to stack")
    order = [c for c in out.columns if c != "taxi_type"] + ["taxi_type"]
    return out.select(order)


def empty_raw(spark) -> DataFrame:
    """Zero rows with the full raw schema, so later stages run unchanged."""
    return spark.createDataFrame([], RAW_SCHEMA)
