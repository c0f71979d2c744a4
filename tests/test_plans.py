"""Physical plan shape of the main queries: JVM-only expressions, a broadcast market, keyed windows."""

import re

import pytest

from panelcast.plans import daily, jobs, studies
from panelcast.sources.store import read_company


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [daily.rolling_market_correlation, daily.resample_interpolate,
                                   jobs.latest_market_correlation])
def test_no_python_and_keyed_windows(spark, sf0001, query):
    plan = plan_text(query(spark, sf0001))
    assert "PythonUDF" not in plan and "EvalPython" not in plan and "ArrowEvalPython" not in plan
    for line in plan.splitlines():
        if "Window [" in line:
            assert "companyid" in line.split("Window [", 1)[1], line


def test_market_is_broadcast(spark, sf0001):
    plan = plan_text(daily.rolling_market_correlation(spark, sf0001))
    assert "BroadcastExchange" in plan or "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_fill_strategies_share_one_window_pass(spark, sf0001):
    plan = plan_text(studies.fill_strategy_comparison(spark, sf0001))
    assert sum("Window [lag(" in line for line in plan.splitlines()) == 1
    assert not re.search(r"Exchange hashpartitioning\(companyid#\d+L, date#", plan)  # a date's correlations are never brought together


def test_single_company_read_prunes_to_its_bucket(spark, sf0001, tmp_out):
    from panelcast.plans.correlation_job import build_store
    from panelcast.sources.tables import load_company_returns
    store = f"{tmp_out}/store"
    n = build_store(load_company_returns(spark, sf0001), store)
    df = read_company(spark, store, 100004242, n)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(partition" in plan
    assert "PushedFilters: [IsNotNull(companyid), EqualTo(companyid,100004242)]" in plan


def test_filling_gaps_reads_the_company_table_once(spark, tmp_out):
    from panelcast.operators.resample import resample
    from panelcast.sources.tables import load_company_returns
    rows = spark.range(2000).selectExpr("id % 20 as companyid", "date_add(date'2020-01-06', int(id)) as date", "double(id) as returns")
    rows.write.parquet(f"{tmp_out}/company_returns.parquet")
    df = resample(load_company_returns(spark, tmp_out), "B", "interpolate-linear")
    df.collect()
    assert plan_text(df).split("== Initial Plan ==")[0].count("FileScan") == 1


@pytest.mark.parametrize("measures", [["returns"], ["returns", "price", "volume"]])
def test_generated_methods_of_rolling_correlations_are_short_enough_to_compile(spark, tmp_out, measures):
    from panelcast.operators.buckets import bucket_of
    from panelcast.plans.correlation_job import correlate_panel
    days = spark.range(100).selectExpr("1L as companyid", "date_add(date'2020-01-06', int(id)) as date", *[f"float(id) as {m}" for m in measures])
    days.write.parquet(f"{tmp_out}/panel")
    market = days.selectExpr("date", "double(companyid) as __market")
    corr = correlate_panel(spark.read.parquet(f"{tmp_out}/panel"), market, "B", 20, measures, market_rows=100)
    corr = corr.select("companyid", "date", *measures, bucket_of("companyid", 7))
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        debug = getattr(getattr(spark._jvm.org.apache.spark.sql.execution.debug, "package$"), "MODULE$")
        code = debug.codegenString(corr._jdf.queryExecution().executedPlan())
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert max(int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", code)) <= 8000  # the JVM only interprets longer ones
