"""Folders of published monthly files: drifting columns, missing and broken files."""

from __future__ import annotations

import datetime as dt

import pytest

from tripwright.plans.jobs import ingest_monthly_files
from tripwright.sinks.tables import RAW_TRIPS, Warehouse
from tripwright.sources.landed import IngestError
from tripwright.sources.monthly import MonthlyFile, monthly_rows, open_files


def _publish(spark, folder):
    """Made-up files: renamed, retyped and absent columns, one without rows and one that is no Parquet."""
    first = "1 VendorID, timestamp_ntz'{0} 10:00:00' tpep_pickup_datetime, 2.5D Airport_fee, 1L PULocationID"
    drifted = "2.0D vendorid, timestamp_ntz'{0} 10:00:00' TPEP_pickup_datetime, 3.5D airport_fee"
    for month, columns, days in (("2025-01", first, ["2025-01-05", "2025-02-03", "2024-12-31"]),
                                 ("2025-02", drifted, ["2025-02-10"]), ("2025-03", drifted, [])):
        rows = spark.sql(" UNION ALL ".join("SELECT " + columns.format(d) for d in days or ["2025-03-01"]))
        rows.where("true" if days else "false").write.parquet(f"{folder}/yellow_tripdata_{month}.parquet")
    with open(f"{folder}/yellow_tripdata_2025-04.parquet", "w") as broken:
        broken.write("not a Parquet file")


def test_good_files_load_and_every_file_has_a_status(spark, tmp_path):
    _publish(spark, str(tmp_path))
    wh = Warehouse.fresh(spark, "monthly")
    got = ingest_monthly_files(wh, str(tmp_path), "2025-01-01", "2025-05-31", ["yellow"]).collect()
    assert {(r.file_month.month, r.status, r.rows_read, r.rows_kept) for r in got} == {
        (1, "loaded", 3, 2), (2, "loaded", 1, 1), (3, "empty", 0, 0), (4, "unreadable", None, None), (5, "missing", None, None)}
    rows = wh.read(RAW_TRIPS).orderBy("tpep_pickup_datetime").collect()
    assert [(r.vendor_id, r.airport_fee, r.pu_location_id) for r in rows] == [(1, 2.5, 1), (1, 2.5, 1), (2, 3.5, None)]
    assert all(isinstance(r.extracted_at, dt.datetime) for r in rows)
    with pytest.raises(IngestError, match="2025-04.parquet .unreadable.*2025-05.parquet .missing"):
        ingest_monthly_files(wh, str(tmp_path), "2025-01-01", "2025-05-31", ["yellow"], strict=True)
    assert wh.read(RAW_TRIPS).count() == 3


def test_values_of_the_wrong_kind_spoil_only_their_own_file(spark, tmp_path):
    # Made-up files: numbers as text, text that is no number, and two columns that mean the same.
    rows = "SELECT timestamp_ntz'2025-0{0}-05 10:00:00' tpep_pickup_datetime, {1}"
    for month, columns in ((1, "'7' VendorID, 2.5D fare_amount"), (2, "'seven' VendorID, 2.5D fare_amount"),
                           (3, "7.0D VendorID, '2.5' fare_amount"), (4, "7 VendorID, 8 vendor_id"), (5, "1e300D VendorID")):
        spark.sql(rows.format(month, columns)).write.parquet(f"{tmp_path}/yellow_tripdata_2025-0{month}.parquet")
    wh = Warehouse.fresh(spark, "misfits")
    got = ingest_monthly_files(wh, str(tmp_path), "2025-01-01", "2025-05-31", ["yellow"]).collect()
    assert {r.file_month.month: (r.status, r.rows_kept) for r in got} == {
        1: ("loaded", 1), 2: ("unreadable", None), 3: ("loaded", 1), 4: ("unreadable", None), 5: ("unreadable", None)}
    assert [(r.vendor_id, r.fare_amount) for r in wh.read(RAW_TRIPS).collect()] == [(7, 2.5)] * 2


def test_files_with_the_same_columns_are_read_together(spark, tmp_path):
    # Made-up files, each with a vendor of its own: twelve alike, one drifted, one with a name that addresses escape.
    names = [f"yellow_tripdata_2025-{month:02d}.parquet" for month in range(1, 13)]
    names += ["yellow_tripdata_2026-01.parquet", "yellow_tripdata_2026-02 again.parquet"]
    for vendor, name in enumerate(names):
        column = "vendorid" if "2026-01" in name else "VendorID"
        spark.sql(f"SELECT {vendor}L {column}").toPandas().to_parquet(tmp_path / name, index=False)
    files = open_files(spark, [(f"{tmp_path}/{name}", MonthlyFile(name, "yellow", dt.date(2025, 1, 1), "missing")) for name in names])
    rows = monthly_rows(spark, files)
    assert {r.file_name: r.vendor_id for r in rows.collect()} == {name: vendor for vendor, name in enumerate(names)}
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 3
