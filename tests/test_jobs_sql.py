"""Batch jobs against independent DuckDB statements at sf0.01."""

import pytest

from panelcast.plans import jobs
from tests.sqlcheck import compare, duck

CASES = [
    ("market_correlation_job", ["companyid", "date"]),
    ("zero_fill_correlation", ["companyid", "date"]),
    ("na_fill_correlation", ["companyid", "date"]),
    ("market_correlation_with_late_rows", ["companyid", "date"]),
    ("latest_market_correlation", ["companyid"]),
    ("holiday_calendar_correlation", ["companyid", "date"]),
    ("multi_measure_correlation_job", ["companyid", "date"]),
    ("store_company_panel", ["companyid", "date"]),
    ("company_lookup", ["companyid", "date"]),
    ("refresh_changed_buckets", ["companyid", "date"]),
    ("resume_correlation_from_store", ["companyid", "date"]),
]


@pytest.mark.parametrize("name,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, keys):
    sql = getattr(jobs, name.upper() + "_SQL")
    n = compare(getattr(jobs, name)(spark, sf001), duck(sf001), sql, keys, atol=2e-6)
    assert n > 0
