"""Column expressions built only from Spark's built-in functions."""

from tripwright.functions.measures import exact_avg, exact_sum
from tripwright.functions.time import (
    day_start,
    elapsed,
    month_start,
    month_start_date,
    parse_iso_date,
)

__all__ = [
    "day_start",
    "elapsed",
    "exact_avg",
    "exact_sum",
    "month_start",
    "month_start_date",
    "parse_iso_date",
]
