"""Declarative data-quality checks evaluated as Spark aggregations.

Each check yields one result row ``(table_name, column_name, check_name,
violations, passed)``. All checks of one table are evaluated in a single
``agg`` pass over that table and unpivoted, so a suite over a large staged
table costs one scan. Only ``not_null`` counts NULL as a violation.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from tripwright.functions.time import month_start
from tripwright.schemas import ACCEPTED_VENDORS


@dataclass(frozen=True)
class Check:
    table_name: str
    column_name: str
    check_name: str
    values: tuple = field(default=())

    def violations(self) -> Column:
        c = F.col(self.column_name)
        if self.check_name == "not_null":
            return F.count_if(c.isNull())
        if self.check_name == "unique":
            return F.count(c) - F.count_distinct(c)
        if self.check_name == "non_negative":
            return F.count_if(c < 0)
        if self.check_name == "positive":
            return F.count_if(c <= 0)
        if self.check_name == "accepted_values":
            return F.count_if(~c.isin(list(self.values)))
        raise ValueError(f"unknown check {self.check_name!r}")


class CheckFailed(RuntimeError):
    """Raised when a blocking check reports violations."""


def payment_lookup_checks() -> list[Check]:
    return [
        Check("payment_types", "payment_type_id", "not_null"),
        Check("payment_types", "payment_type_name", "not_null"),
        Check("payment_types", "payment_type_id", "unique"),
    ]


def zone_lookup_checks() -> list[Check]:
    return [
        Check("taxi_zones", "locationid", "not_null"),
        Check("taxi_zones", "borough", "not_null"),
        Check("taxi_zones", "zone", "not_null"),
        Check("taxi_zones", "service_zone", "not_null"),
        Check("taxi_zones", "locationid", "unique"),
    ]


def staged_trip_checks() -> list[Check]:
    return [
        Check("staged_trips", "vendor_id", "accepted_values", ACCEPTED_VENDORS),
        Check("staged_trips", "trip_duration_minutes", "non_negative"),
        Check("staged_trips", "total_amount", "non_negative"),
        Check("staged_trips", "total_amount", "not_null"),
    ]


def positive_checks() -> list[Check]:
    return [
        Check("staged_trips", "passenger_count", "positive"),
        Check("staged_trips", "trip_distance", "positive"),
    ]


RESULT_SCHEMA = StructType([
    StructField("table_name", StringType(), False),
    StructField("column_name", StringType(), False),
    StructField("check_name", StringType(), False),
    StructField("violations", LongType()),
    StructField("passed", BooleanType()),
])


def check_metrics(checks: Sequence[Check]) -> list[Column]:
    """One violation count per check, named ``v0``, ``v1``, ... in order."""
    if not checks:
        raise ValueError("no checks given")
    return [c.violations().cast("bigint").alias(f"v{i}") for i, c in enumerate(checks)]


def results_from_counts(spark: SparkSession, checks: Sequence[Check], counts: dict
                        ) -> DataFrame:
    """Result rows from violation counts already computed (e.g. observed in a write)."""
    rows = [(c.table_name, c.column_name, c.check_name, int(counts[f"v{i}"]),
             int(counts[f"v{i}"]) == 0) for i, c in enumerate(checks)]
    return spark.createDataFrame(rows, RESULT_SCHEMA)


def run_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Evaluate ``checks`` on ``df`` in one aggregation; one result row per check."""
    counts = df.agg(*check_metrics(checks))
    rows = F.array(*[
        F.struct(
            F.lit(c.table_name).alias("table_name"),
            F.lit(c.column_name).alias("column_name"),
            F.lit(c.check_name).alias("check_name"),
            F.col(f"v{i}").alias("violations"),
        )
        for i, c in enumerate(checks)
    ])
    return (
        counts.select(F.inline(rows))
        .withColumn("passed", F.col("violations") == 0)
    )


def evaluated(results: DataFrame) -> DataFrame:
    """Check results computed once, as a frame over their few rows.

    A result set has one row per declared check, so it is bounded by the
    suite, not by the data; holding it lets the same results be stored,
    tested and returned without scanning the checked table again.
    """
    return results.sparkSession.createDataFrame(results.collect(), results.schema)


def union_results(results: Iterable[DataFrame]) -> DataFrame:
    out = None
    for r in results:
        out = r if out is None else out.unionByName(r)
    return out


def failed_checks(results: DataFrame) -> list[str]:
    """Descriptions of failing checks (one row per check, so the list is small)."""
    return [
        f"{r.check_name}({r.table_name}.{r.column_name}): {r.violations} violations"
        for r in results.where(~F.col("passed")).collect()
    ]


def require_passed(results: DataFrame) -> None:
    """Raise :class:`CheckFailed` when any check in ``results`` failed."""
    failures = failed_checks(results)
    if failures:
        raise CheckFailed("; ".join(failures))


def report_totals_check(staged: DataFrame, report: DataFrame) -> DataFrame:
    """Per pickup month: staged rows, report trips and whether they agree.

    Both sides are reduced to one row per month before the (tiny) join.
    """
    per_staged = staged.groupBy(month_start("pickup_datetime").alias("pickup_month")).agg(
        F.count(F.lit(1)).alias("staged_rows"))
    per_report = report.groupBy("pickup_month").agg(
        F.sum("total_trips").cast("bigint").alias("report_trips"))
    both = per_staged.join(per_report, "pickup_month", "full_outer")
    staged_rows = F.coalesce(F.col("staged_rows"), F.lit(0)).cast("bigint")
    report_trips = F.coalesce(F.col("report_trips"), F.lit(0)).cast("bigint")
    return both.select(
        "pickup_month",
        staged_rows.alias("staged_rows"),
        report_trips.alias("report_trips"),
        (staged_rows == report_trips).alias("passed"),
    )


def join_fanout_check(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row: rows before and after labelling, and whether they are equal."""
    marks = before.select(F.lit(1).alias("b"), F.lit(0).alias("a")).unionByName(
        after.select(F.lit(0).alias("b"), F.lit(1).alias("a")))
    counts = marks.agg(F.sum("b").cast("bigint").alias("deduped_rows"),
                       F.sum("a").cast("bigint").alias("staged_rows"))
    return counts.select(
        F.coalesce("deduped_rows", F.lit(0)).alias("deduped_rows"),
        F.coalesce("staged_rows", F.lit(0)).alias("staged_rows"),
    ).withColumn("passed", F.col("deduped_rows") == F.col("staged_rows"))
