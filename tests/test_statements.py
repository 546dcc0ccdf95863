"""Jobs against plain SQL statements of what they return, run by DuckDB."""

from __future__ import annotations

import pytest

from tests.compare import same_rows
from tests.conftest import duck, table_set
from tripwright.plans import statements, tasks

CASES = [
    ("valid_trips", tasks.valid_trips_query, statements.VALID_TRIPS_SQL),
    ("dedup_trips", tasks.dedup_trips, statements.DEDUP_TRIPS_SQL),
    ("staged_trips", tasks.staged_trips, statements.STAGED_TRIPS_SQL),
    ("monthly_zone_report", tasks.monthly_zone_report, statements.MONTHLY_ZONE_REPORT_SQL),
    ("shared_zone_names", tasks.shared_zone_names, statements.SHARED_ZONE_NAMES_SQL),
    ("landed_file_status", tasks.landed_file_status, statements.LANDED_FILE_STATUS_SQL),
    ("enrich_trips", tasks.enrich_trips, statements.ENRICHED_YELLOW_TRIPS_SQL),
    ("borough_flow_report", tasks.borough_flow_report, statements.BOROUGH_FLOW_REPORT_SQL),
    ("rejection_summary", tasks.rejection_summary, statements.REJECTION_SUMMARY_SQL),
    ("zone_id_report", tasks.zone_id_report, statements.ZONE_ID_REPORT_SQL),
    ("hourly_demand_profile", tasks.hourly_demand_profile,
     statements.HOURLY_DEMAND_PROFILE_SQL),
    ("rejected_trips", tasks.rejected_trips_query, statements.REJECTED_TRIPS_SQL),
    ("dedup_latest_load", tasks.dedup_latest_load, statements.DEDUP_LATEST_LOAD_SQL),
    ("dedup_primary_key", tasks.dedup_primary_key, statements.DEDUP_PRIMARY_KEY_SQL),
    ("daily_payment_report", tasks.daily_payment_report,
     statements.DAILY_PAYMENT_REPORT_SQL),
    ("top_payment_types", tasks.top_payment_types, statements.TOP_PAYMENT_TYPES_SQL),
    ("duplicate_trip_audit", tasks.duplicate_trip_audit,
     statements.DUPLICATE_TRIP_AUDIT_SQL),
    ("union_trip_types", tasks.union_trip_types, statements.UNION_TRIP_TYPES_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_statement(spark, tables, name, job, sql):
    folder = table_set(tables)
    got = job(spark, folder).collect()
    want = duck(folder).execute(sql).fetchall()
    assert same_rows(got, want), name
