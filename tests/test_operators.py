"""Operators on small hand-built rows, checked against brute-force Python.

The rows include odd cases: NULLs in keys and measures, NaN, exact
duplicates, ties on the load time and trips that end before they start.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tripwright.functions.time import days_touched, elapsed, parse_iso_date, widen_to_months
from tripwright.operators.audits import lookup_match_audit
from tripwright.operators.dedup import dedup_earliest, dedup_latest
from tripwright.operators.quality import Check, run_checks
from tripwright.operators.validity import rejected_trips, valid_trips
from tripwright.sinks.tables import session_conf

T = dt.datetime
SCHEMA = StructType([
    StructField("vendor_id", LongType()),
    StructField("tpep_pickup_datetime", TimestampNTZType()),
    StructField("tpep_dropoff_datetime", TimestampNTZType()),
    StructField("passenger_count", DoubleType()),
    StructField("total_amount", DoubleType()),
    StructField("extracted_at", TimestampNTZType()),
    StructField("note", StringType()),
])
ROWS = [
    (1, T(2025, 1, 1, 0, 0, 50), T(2025, 1, 1, 0, 1, 10), 1.0, 10.0, T(2025, 2, 1), "a"),
    (1, T(2025, 1, 1, 0, 0, 50), T(2025, 1, 1, 0, 1, 10), 1.0, 10.0, T(2025, 2, 1), "a"),
    (1, T(2025, 1, 1, 0, 0, 50), T(2025, 1, 1, 0, 1, 10), 2.0, 12.0, T(2025, 3, 1), "b"),
    (1, T(2025, 1, 1, 0, 0, 50), T(2025, 1, 1, 0, 1, 10), 1.0, 9.0, None, "c"),
    (None, T(2025, 1, 2, 8), T(2025, 1, 2, 8, 30), 1.0, 20.0, T(2025, 2, 1), "d"),
    (None, T(2025, 1, 2, 8), T(2025, 1, 2, 8, 30), 1.0, 20.0, T(2025, 2, 1), "e"),
    (2, T(2025, 1, 3, 9), T(2025, 1, 3, 8, 58, 30), 1.0, 5.0, T(2025, 2, 1), "backwards"),
    (2, T(2025, 1, 4, 9), T(2025, 1, 5, 9), 1.0, 5.0, T(2025, 2, 1), "a day"),
    (2, T(2025, 1, 4, 9), T(2025, 1, 5, 8, 59, 59), 1.0, 5.0, T(2025, 2, 1), "under a day"),
    (2, T(2025, 1, 5, 9), T(2025, 1, 5, 9, 10), float("nan"), 5.0, T(2025, 2, 1), "nan pax"),
    (2, T(2025, 1, 5, 9), T(2025, 1, 5, 9, 10), 0.0, 5.0, T(2025, 2, 1), "no pax"),
    (2, T(2025, 1, 5, 9), T(2025, 1, 5, 9, 10), 1.0, -0.5, T(2025, 2, 1), "negative"),
    (2, T(2025, 1, 5, 9), T(2025, 1, 5, 9, 10), 1.0, None, T(2025, 2, 1), "null total"),
    (2, None, T(2025, 1, 5, 9, 10), 1.0, 3.0, T(2025, 2, 1), "null pickup"),
    (2, T(2025, 2, 1), T(2025, 2, 1, 0, 10), 1.0, 3.0, T(2025, 2, 1), "window end"),
    (2, T(2024, 12, 31, 23, 59), T(2025, 1, 1, 0, 10), 1.0, 3.0, T(2025, 2, 1), "before"),
]
KEY = ["vendor_id", "tpep_pickup_datetime", "tpep_dropoff_datetime"]


def _frame(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def _trunc_units(start, end, seconds):
    if start is None or end is None:
        return None
    micro = (end - start) // dt.timedelta(microseconds=1)
    whole = abs(micro) // (seconds * 1_000_000)
    return whole if micro >= 0 else -whole


def test_elapsed_truncates_toward_zero(spark):
    got = _frame(spark).select(
        elapsed("SECOND", "tpep_pickup_datetime", "tpep_dropoff_datetime").alias("s"),
        elapsed("MINUTE", "tpep_pickup_datetime", "tpep_dropoff_datetime").alias("m"),
        elapsed("HOUR", "tpep_pickup_datetime", "tpep_dropoff_datetime").alias("h"),
    ).collect()
    for row, src in zip(got, ROWS):
        assert (row.s, row.m, row.h) == tuple(_trunc_units(src[1], src[2], u)
                                              for u in (1, 60, 3600))


def _python_valid(row, start, end):
    _, p, d, pax, total, _, _ = row
    if p is None or d is None or not (start <= p < end):
        return False
    if _trunc_units(p, d, 1) <= 0 or _trunc_units(p, d, 3600) >= 24:
        return False
    if pax is None or math.isnan(pax) or pax <= 0:
        return False
    return total is not None and not math.isnan(total) and total >= 0


def test_valid_and_rejected_split_every_row(spark):
    start, end = T(2025, 1, 1), T(2025, 2, 1)
    df = _frame(spark)
    valid = valid_trips(df, start, end).select("note").collect()
    rejected = rejected_trips(df, start, end).select("note", "reject_reason").collect()
    want_valid = [r[6] for r in ROWS if _python_valid(r, start, end)]
    assert sorted(r.note for r in valid) == sorted(want_valid)
    assert len(valid) + len(rejected) == len(ROWS)
    reasons = {r.note: r.reject_reason for r in rejected}
    assert reasons["backwards"] == "bad_duration"
    assert reasons["a day"] == "too_long"
    assert reasons["nan pax"] == reasons["no pax"] == "bad_passengers"
    assert reasons["negative"] == reasons["null total"] == "bad_total"
    assert reasons["null pickup"] == reasons["window end"] == reasons["before"] == "outside_window"


def _sort_key(v):
    """Ascending, NULLs last; NaN above every number, as Spark orders it."""
    nan = isinstance(v, float) and math.isnan(v)
    return (v is None, nan, 0 if v is None or nan else v)


def _python_dedup(rows, latest):
    groups = {}
    for r in rows:
        groups.setdefault(tuple(r[:3]), []).append(r)
    out = []
    for members in groups.values():
        def order(r):
            loaded = r[5]
            if latest:
                first = (loaded is None, -(loaded - T(2000, 1, 1)).total_seconds()
                         if loaded else 0)
            else:
                first = _sort_key(loaded)
            rest = tuple(_sort_key(x) for x in (r[3], r[4], r[6]))
            return (first, rest)
        out.append(min(members, key=order))
    return sorted(out, key=lambda r: r[6])


def test_dedup_keeps_one_determined_row_per_key(spark):
    df = _frame(spark)
    for fn, latest in ((dedup_earliest, False), (dedup_latest, True)):
        got = sorted((tuple(r) for r in fn(df, KEY).collect()), key=lambda r: r[6])
        want = _python_dedup(ROWS, latest)
        assert [r[6] for r in got] == [r[6] for r in want]


def test_dedup_treats_null_key_parts_as_equal(spark):
    got = dedup_earliest(_frame(spark), KEY).where(F.col("vendor_id").isNull()).collect()
    assert [r.note for r in got] == ["d"]


def test_checks_count_violations_like_python(spark):
    df = _frame(spark)
    checks = [
        Check("t", "vendor_id", "not_null"),
        Check("t", "total_amount", "non_negative"),
        Check("t", "passenger_count", "positive"),
        Check("t", "vendor_id", "accepted_values", (1,)),
        Check("t", "note", "unique"),
    ]
    got = {(r.check_name, r.column_name): (r.violations, r.passed)
           for r in run_checks(df, checks).collect()}
    totals = [r[4] for r in ROWS]
    pax = [r[3] for r in ROWS]
    notes = [r[6] for r in ROWS]
    want = {
        ("not_null", "vendor_id"): sum(r[0] is None for r in ROWS),
        # NaN sorts above every number in Spark, so only real negatives count.
        ("non_negative", "total_amount"): sum(t is not None and t < 0 for t in totals),
        ("positive", "passenger_count"): sum(p is not None and not math.isnan(p) and p <= 0
                                             for p in pax),
        ("accepted_values", "vendor_id"): sum(r[0] is not None and r[0] != 1 for r in ROWS),
        ("unique", "note"): len(notes) - len(set(notes)),
    }
    assert got == {k: (v, v == 0) for k, v in want.items()}


def test_strict_iso_dates(spark):
    texts = ["2025-02-01", " 2025-02-01 ", "2025/02/01", "2025-2-01", "2025-13-01",
             "2025-02-30", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.d for r in df.select(parse_iso_date("t").alias("d")).collect()]
    assert got == [dt.date(2025, 2, 1), dt.date(2025, 2, 1), None, None, None, None, None,
                   None]


def test_window_helpers():
    assert widen_to_months(T(2025, 3, 14), T(2025, 3, 15)) == (T(2025, 3, 1), T(2025, 4, 1))
    assert widen_to_months(T(2025, 12, 5), T(2026, 1, 1)) == (T(2025, 12, 1), T(2026, 1, 1))
    assert days_touched(T(2025, 3, 14, 6), T(2025, 3, 15)) == [dt.date(2025, 3, 14)]
    assert days_touched(T(2025, 3, 14, 6), T(2025, 3, 15, 0, 0, 1)) == [
        dt.date(2025, 3, 14), dt.date(2025, 3, 15)]
    assert days_touched(T(2025, 3, 14), T(2025, 3, 14)) == []


def test_lookup_audit_counts_like_python_with_either_join(spark):
    zones = spark.createDataFrame([(1, "A", "X"), (2, "B", "X"), (2, "B", "X")],
                                  "locationid long, zone string, borough string")
    payments = spark.createDataFrame([(1, "Card"), (2, "Cash")],
                                     "payment_type_id long, payment_type_name string")
    # (pickup id, dropoff id, payment code): unknown ids 7 and 9, NULLs, repeats.
    ids = [(1, 2, 1), (1, 7, 2), (7, 7, 5), (None, 2, None), (9, None, 1), (1, 2, 1)]
    trips = spark.createDataFrame(
        ids, "PULocationID long, DOLocationID long, payment_type long")

    def expected(pos, known):
        values = [r[pos] for r in ids]
        unknown = [v for v in values if v is not None and v not in known]
        return (sum(v is None for v in values), len(unknown), len(set(unknown)))

    want = {
        "pu_location_id": expected(0, {1, 2}),
        "do_location_id": expected(1, {1, 2}),
        "payment_type": expected(2, {1, 2}),
    }
    for bytes_broadcast in ("10m", "-1"):
        with session_conf(spark, "spark.sql.autoBroadcastJoinThreshold", bytes_broadcast):
            got = {r.id_column: (r.null_rows, r.unmatched_rows, r.unmatched_ids)
                   for r in lookup_match_audit({"yellow": trips}, zones, payments).collect()}
        assert got == want
    none = lookup_match_audit({"yellow": trips.limit(0)}, zones, payments).collect()
    assert sorted(tuple(r)[1:] for r in none) == [(name, 0, 0, 0) for name in sorted(want)]
