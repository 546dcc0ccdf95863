"""Trip validity rules applied before deduplication.

A trip is valid inside a half-open window [start, end) when its duration is
a positive number of whole seconds and under 24 whole hours, it carries
passengers and its total is not negative. NULL in any tested column fails
the rule; NaN fails the passenger and total rules (Spark orders NaN above
every number, so ``NaN > 0`` alone would pass).
"""

from __future__ import annotations

import datetime as dt

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwright.functions.time import elapsed, to_date, to_datetime, ts_literal

REJECT_REASONS = ("outside_window", "bad_duration", "too_long", "bad_passengers", "bad_total")


def in_window(c: str | Column, start, end) -> Column:
    """``start <= c < end`` with typed NTZ bounds; NULL is outside."""
    c = F.col(c) if isinstance(c, str) else c
    return (c >= ts_literal(to_datetime(start))) & (c < ts_literal(to_datetime(end)))


def filter_time_window(df: DataFrame, column: str, start, end) -> DataFrame:
    """Keep rows whose ``column`` lies in [start, end)."""
    return df.where(in_window(column, start, end))


def filter_inclusive_days(df: DataFrame, column: str, start_date, end_date) -> DataFrame:
    """Keep rows whose ``column`` falls on the days start_date..end_date, both included."""
    start = to_date(start_date)
    after = to_date(end_date) + dt.timedelta(days=1)
    return df.where(in_window(column, start, after))


def _rule_columns(pickup: str, dropoff: str) -> dict[str, Column]:
    p, d = F.col(pickup), F.col(dropoff)
    pax, total = F.col("passenger_count"), F.col("total_amount")
    return {
        "bad_duration": elapsed("SECOND", p, d) > 0,
        "too_long": elapsed("HOUR", p, d) < 24,
        "bad_passengers": (pax > 0) & ~F.isnan(pax),
        "bad_total": (total >= 0) & ~F.isnan(total),
    }


def valid_condition(start, end, pickup: str = "tpep_pickup_datetime",
                    dropoff: str = "tpep_dropoff_datetime") -> Column:
    """One boolean column combining the window and every validity rule."""
    cond = in_window(pickup, start, end)
    for rule in _rule_columns(pickup, dropoff).values():
        cond = cond & rule
    return cond


def valid_trips(df: DataFrame, start, end, pickup: str = "tpep_pickup_datetime",
                dropoff: str = "tpep_dropoff_datetime") -> DataFrame:
    """Keep trips in [start, end) that pass every validity rule; values unchanged."""
    return df.where(valid_condition(start, end, pickup, dropoff))


def reject_reason(start, end, pickup: str = "tpep_pickup_datetime",
                  dropoff: str = "tpep_dropoff_datetime",
                  further: Sequence[tuple[str, Column]] = ()) -> Column:
    """Name of the first rule a row breaks, or NULL when it is valid.

    ``further`` rules, as names and conditions that must hold, come after the standard ones.
    """
    checks = [("outside_window", in_window(pickup, start, end))]
    checks += [*_rule_columns(pickup, dropoff).items(), *further]
    expr = None
    for name, ok in checks:
        failed = ~F.coalesce(ok, F.lit(False))
        expr = F.when(failed, F.lit(name)) if expr is None else expr.when(failed, F.lit(name))
    return expr


def rejected_trips(df: DataFrame, start, end, pickup: str = "tpep_pickup_datetime",
                   dropoff: str = "tpep_dropoff_datetime") -> DataFrame:
    """Rows that validation drops, each with ``reject_reason``; valid + rejected = input."""
    return (
        df.withColumn("reject_reason", reject_reason(start, end, pickup, dropoff))
        .where(F.col("reject_reason").isNotNull())
    )
