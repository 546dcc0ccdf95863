"""Exact aggregates for two-decimal measures.

Money, distances and passenger counts are doubles that normally hold whole
cents. Summing doubles directly depends on the order rows meet in each task,
so totals would differ in the last bits between runs, partitionings and an
incremental versus a full recompute. Values that are the nearest double to a
whole number of cents are therefore summed as 64-bit integer cents, which is
exact, order independent and stays on Spark's fixed-width hash-aggregate
path. The cents are summed in two parts, so that even a group of 10^11 of the
largest such values does not overflow. Any other value (sub-cent precision,
NaN, infinities, doubles too large to tell cents apart) is summed as a plain
double and added on, so no input is ever rounded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Doubles hold every whole number up to here.
LARGEST_CENTS = 1 << 53
# Cents are split into multiples of this and a rest.
PART = 1 << 26


def exact_sum_sql(column: str) -> str:
    """Spark SQL text of the sum of a cents-valued column; all-NULL gives NULL."""
    cents = f"rint({column} * 100)"
    exact = f"(abs({cents}) <= {LARGEST_CENTS}D AND {cents} / 100 = {column})"
    high = f"floor({cents} / {PART}D)"
    highs = f"SUM(CASE WHEN {exact} THEN {high} END)"
    lows = f"SUM(CASE WHEN {exact} THEN CAST({cents} - {high} * {PART}D AS BIGINT) END)"
    whole = f"((CAST({highs} AS DOUBLE) * {PART}D + CAST({lows} AS DOUBLE)) / 100)"
    rest = f"SUM(CASE WHEN NOT {exact} THEN {column} END)"
    return f"coalesce({whole} + {rest}, {whole}, {rest})"


def exact_avg_sql(column: str) -> str:
    """Spark SQL text of the mean over non-NULL values, from the exact sum."""
    return f"({exact_sum_sql(column)} / COUNT({column}))"


def exact_sum(column: str) -> Column:
    """Sum of a cents-valued double column; NULLs skipped, all-NULL gives NULL."""
    return F.expr(exact_sum_sql(column))


def exact_avg(column: str) -> Column:
    """Mean over non-NULL values of a cents-valued column, from the exact sum."""
    return F.expr(exact_avg_sql(column))
