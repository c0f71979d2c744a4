"""Daily queries against independent DuckDB statements at sf0.01."""

import pytest

from panelcast.plans import daily
from tests.sqlcheck import compare, duck

CASES = [
    ("resample_interpolate", ["companyid", "date"]),
    ("resample_zero_fill", ["companyid", "date"]),
    ("resample_na_fill", ["companyid", "date"]),
    ("resample_calendar_days", ["companyid", "date"]),
    ("resample_custom_business_days", ["companyid", "date"]),
    ("resample_weekly", ["companyid", "date"]),
    ("resample_week_ending_wednesday", ["companyid", "date"]),
    ("resample_month_end", ["companyid", "date"]),
    ("resample_business_month_end", ["companyid", "date"]),
    ("resample_business_month_start", ["companyid", "date"]),
    ("resample_quarter_end", ["companyid", "date"]),
    ("resample_year_start", ["companyid", "date"]),
    ("resample_fortnights", ["companyid", "date"]),
    ("resample_expiry_cycles", ["companyid", "date"]),
    ("rolling_market_beta", ["companyid", "date"]),
    ("align_market", ["companyid", "date"]),
    ("rolling_market_correlation", ["companyid", "date"]),
    ("rolling_correlation_one_year", ["companyid", "date"]),
    ("rolling_correlation_multi", ["companyid", "date"]),
    ("weekly_market_correlation", ["companyid", "date"]),
    ("monthly_market_correlation", ["companyid", "date"]),
    ("business_day_calendar", ["date"]),
    ("month_end_calendar", ["date"]),
    ("custom_business_calendar", ["date"]),
    ("bucket_count", ["companies"]),
    ("assign_buckets", ["companyid"]),
    ("checked_downcast", ["table_name"]),
]


@pytest.mark.parametrize("name,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, keys):
    sql = getattr(daily, name.upper() + "_SQL")
    n = compare(getattr(daily, name)(spark, sf001), duck(sf001), sql, keys)
    assert n > 0
