"""Streaming jobs: the final tables after a whole replay against DuckDB statements at sf0.01."""

import pytest

from panelcast.streaming import stores, ticks
from tests.sqlcheck import compare, duck

CASES = [
    (ticks, "stream_tick_dedup", ["tick_id"]),
    (ticks, "stream_intraday_bins", ["companyid", "ts"]),
    (stores, "stream_intraday_market_correlation", ["companyid", "ts"]),
    (stores, "stream_late_returns_refresh", ["companyid", "date"]),
    (stores, "stream_na_fill_correlation", ["companyid", "date"]),
]


@pytest.mark.parametrize("module,name,keys", CASES, ids=[c[1] for c in CASES])
def test_matches_sql(spark, sf001, module, name, keys):
    sql = getattr(module, name.upper() + "_SQL")
    n = compare(getattr(module, name)(spark, sf001), duck(sf001), sql, keys, atol=2e-6)
    assert n > 0
