"""Aggregate staged trips into reports.

Every report is one ``groupBy().agg()``: Spark computes partial aggregates in
each map task (a hot pickup zone is pre-summed before the shuffle), shuffles
only the small partial rows and finishes them on the reduce side. Sums of
money, distance and passengers are exact (see ``functions.measures``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwright.functions.measures import exact_avg, exact_avg_sql, exact_sum, exact_sum_sql
from tripwright.functions.time import month_start, to_datetime
from tripwright.operators.validity import filter_time_window
from tripwright.schemas import REPORT_MEASURES


def trip_measures() -> list[Column]:
    """``total_trips`` and the 14 measures of a report row, in stored order."""
    cols = [F.count(F.lit(1)).alias("total_trips")]
    for name, fn, src in REPORT_MEASURES:
        c = F.col(src)
        if fn == "sum" and src == "trip_duration_minutes":
            cols.append(F.sum(c).cast("bigint").alias(name))
        elif fn == "sum":
            cols.append(exact_sum(src).alias(name))
        elif fn == "avg" and src == "trip_duration_minutes":
            cols.append((F.sum(c).cast("double") / F.count(c)).alias(name))
        elif fn == "avg":
            cols.append(exact_avg(src).alias(name))
        else:
            cols.append(F.max(c).alias(name))
    return cols


def _measures_sql() -> str:
    parts = ["COUNT(*) AS total_trips"]
    for name, fn, src in REPORT_MEASURES:
        if fn == "sum" and src == "trip_duration_minutes":
            parts.append(f"CAST(SUM({src}) AS BIGINT) AS {name}")
        elif fn == "sum":
            parts.append(f"{exact_sum_sql(src)} AS {name}")
        elif fn == "avg" and src == "trip_duration_minutes":
            parts.append(f"CAST(SUM({src}) AS DOUBLE) / COUNT({src}) AS {name}")
        elif fn == "avg":
            parts.append(f"{exact_avg_sql(src)} AS {name}")
        else:
            parts.append(f"MAX({src}) AS {name}")
    return ",\n  ".join(parts)


# The month and zone report as Spark SQL over a staged trip table, for
# stored views; {staged} is the table name and {start}/{end} bound the
# pickup window. It computes exactly what monthly_zone_report computes.
MONTHLY_ZONE_REPORT_SQL = (
    "SELECT\n"
    "  CAST(trunc(CAST(pickup_datetime AS DATE), 'MM') AS TIMESTAMP_NTZ) AS pickup_month,\n"
    "  pickup_zone,\n  "
    + _measures_sql()
    + "\nFROM {staged}\n"
    "WHERE pickup_datetime >= TIMESTAMP_NTZ'{start}' AND pickup_datetime < TIMESTAMP_NTZ'{end}'\n"
    "GROUP BY 1, 2"
)


def monthly_zone_report_sql(staged: str, start, end) -> str:
    """:data:`MONTHLY_ZONE_REPORT_SQL` bound to a table and a window."""
    return MONTHLY_ZONE_REPORT_SQL.format(
        staged=staged,
        start=to_datetime(start).isoformat(sep=" "),
        end=to_datetime(end).isoformat(sep=" "),
    )


def monthly_zone_report(staged: DataFrame, start=None, end=None, ordered: bool = True) -> DataFrame:
    """Trips and money per pickup month and pickup zone name.

    Restricted to pickups in [start, end) when a window is given; the window
    is used exactly as given (part months give part totals). A NULL zone is
    its own group and ids sharing a zone name merge. Newest month first.
    """
    if start is not None:
        staged = filter_time_window(staged, "pickup_datetime", start, end)
    out = staged.groupBy(
        month_start("pickup_datetime").alias("pickup_month"), F.col("pickup_zone")
    ).agg(*trip_measures())
    if ordered:
        out = out.orderBy(F.col("pickup_month").desc(), F.col("pickup_zone").asc_nulls_last())
    return out


def compare_editions(first: DataFrame, final: DataFrame) -> DataFrame:
    """Trips and money per pickup month and zone name in two stagings of the same window.

    Groups that only the first edition has do not appear. A group that it lacks has no
    first trips and a NULL first total.
    """
    month = month_start("pickup_datetime").alias("pickup_month")
    both = (first.select(month, "pickup_zone", F.col("total_amount").alias("first_total"),
                         F.lit(None).cast("double").alias("final_total"), F.lit(False).alias("is_final"))
            .unionByName(final.select(month, "pickup_zone", F.lit(None).cast("double").alias("first_total"),
                                      F.col("total_amount").alias("final_total"), F.lit(True).alias("is_final"))))
    return both.groupBy("pickup_month", "pickup_zone").agg(
        F.count_if(~F.col("is_final")).alias("first_trips"), F.count_if("is_final").alias("final_trips"),
        exact_sum("first_total").alias("first_total_amount"),
        exact_sum("final_total").alias("final_total_amount")).where("final_trips > 0")


def daily_payment_report(staged: DataFrame) -> DataFrame:
    """Trips and money per pickup date, taxi type and payment code.

    ``staged`` must carry ``taxi_type``. A NULL code is its own group and the
    payment name is the lookup label of the code.
    """
    return staged.groupBy(
        F.to_date("pickup_datetime").alias("pickup_date"),
        "taxi_type",
        "payment_type",
        "payment_type_name",
    ).agg(*trip_measures())


def borough_flow_report(staged: DataFrame) -> DataFrame:
    """Trips and money per pickup month and pickup-to-dropoff borough pair.

    Unmatched zone ids give a NULL borough, which is its own group. One
    ``groupBy().agg()``: the few hundred borough pairs per month are
    pre-summed in every map task before the shuffle.
    """
    return staged.groupBy(
        month_start("pickup_datetime").alias("pickup_month"),
        "pickup_borough",
        "dropoff_borough",
    ).agg(
        F.count(F.lit(1)).alias("total_trips"),
        exact_sum("total_amount").alias("total_total_amount"),
        exact_sum("trip_distance").alias("total_trip_distance"),
        (F.sum("trip_duration_minutes").cast("double") / F.count("trip_duration_minutes"))
        .alias("avg_trip_duration_minutes"),
    )


def zone_id_report(staged: DataFrame) -> DataFrame:
    """Trips and money per pickup month and pickup location id.

    The month and zone report keyed by the id, so ids that share a zone name
    stay apart; the zone name and borough of the id ride along. An id not in
    the lookup has NULL labels and a NULL id is its own group.
    """
    return staged.groupBy(
        month_start("pickup_datetime").alias("pickup_month"),
        "pu_location_id",
        "pickup_zone",
        "pickup_borough",
    ).agg(*trip_measures())


def hourly_demand_profile(staged: DataFrame) -> DataFrame:
    """Trips and money per taxi type, pickup weekday and pickup hour.

    ``staged`` must carry ``taxi_type``. The weekday is ISO numbered
    (1 = Monday ... 7 = Sunday). At most 2 x 7 x 24 groups, so every map task
    pre-sums its rows into a tiny partial result before the shuffle.
    """
    return staged.groupBy(
        "taxi_type",
        (F.weekday("pickup_datetime") + 1).alias("pickup_weekday"),
        F.hour("pickup_datetime").alias("pickup_hour"),
    ).agg(
        F.count(F.lit(1)).alias("total_trips"),
        exact_sum("total_amount").alias("total_total_amount"),
        exact_avg("total_amount").alias("avg_total_amount"),
        exact_avg("trip_distance").alias("avg_trip_distance"),
        (F.sum("trip_duration_minutes").cast("double") / F.count("trip_duration_minutes"))
        .alias("avg_trip_duration_minutes"),
    )


def top_payment_types(staged: DataFrame, k: int = 10) -> DataFrame:
    """Payment codes ranked by trips, descending, ties by code with NULL last."""
    order = [F.col("trips").desc(), F.col("payment_type").asc_nulls_last()]
    top = (
        staged.groupBy("payment_type", "payment_type_name")
        .agg(F.count(F.lit(1)).alias("trips"))
        .orderBy(*order)
        .limit(k)
    )
    # The window sees at most k rows, so a single partition is fine here.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "payment_type",
        "payment_type_name",
        "trips",
    )
