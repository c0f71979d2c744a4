"""Whole-job shape on generated inputs, empty buckets, and independence from input order and partitioning."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from panelcast.operators.buckets import bucket_of
from panelcast.operators.resample import Fill, resample
from panelcast.plans.correlation_job import TWO_YEARS, build_store, correlations, run_correlation_job
from panelcast.plans.jobs import refresh_store_buckets, store_company_panel, stored_panel
from panelcast.sources import synthetic
from panelcast.sources.calendars import OpenDayCalendar
from panelcast.sources.store import begin_refresh, read_source, read_store
from panelcast.sources.tables import load_company_returns


def _inputs(spark, n_companies, n_dates, start="2016-01-01", end="2023-03-20", seed=42):
    panel = synthetic.generate_panel(spark, start, end, n_companies, n_dates, seed)
    return panel, synthetic.generate_market(spark, start, end, seed)


def test_whole_job_on_generated_inputs(spark, tmp_out):
    panel, market = _inputs(spark, 6, 1000)
    out = run_correlation_job(panel, market, tmp_out)
    assert out.n_buckets == 1
    dense = spark.read.parquet(out.store_dir).groupBy("companyid").count().toPandas().set_index("companyid")["count"]
    got = out.result.groupBy("companyid").count().toPandas().set_index("companyid")["count"]
    assert sorted(got.index) == list(range(6))
    assert (got == dense.loc[got.index] - (TWO_YEARS - 1)).all()
    assert out.result.where(F.col("returns").isNull() | (F.abs("returns") > 1)).count() == 0


def test_empty_bucket_is_fine(spark, tmp_out):
    panel, market = _inputs(spark, 64, 700, start="2010-01-01", end="2014-01-01")
    evens = panel.where(F.col("companyid") % 2 == 0)
    out = run_correlation_job(evens, market, tmp_out)
    assert out.n_buckets == 2
    stored = spark.read.parquet(out.store_dir)
    assert [r[0] for r in stored.select("partition").distinct().collect()] == [0]
    assert out.result.select("companyid").distinct().count() == 32


def test_results_do_not_depend_on_input_order_or_partitioning(spark):
    panel, market = _inputs(spark, 8, 900, start="2012-01-01", end="2016-06-30", seed=7)
    key = ["companyid", "date"]

    def run(p, chunk):
        dense = resample(p, "B", Fill.LINEAR, chunk_bins=chunk).toPandas().sort_values(key).reset_index(drop=True)
        corr = correlations(p, market, market_rows=None).toPandas().sort_values(key).reset_index(drop=True)
        return dense, corr

    base = run(panel.coalesce(1), 4096)
    shuffled = run(panel.repartition(7).orderBy(F.rand(3)), 37)
    pd.testing.assert_frame_equal(base[0], shuffled[0], check_exact=False, atol=1e-12)
    pd.testing.assert_frame_equal(base[1], shuffled[1], check_exact=False, atol=1e-6)
    assert len(base[1]) > 0


def test_restart_reuses_only_a_matching_complete_store(spark, tmp_out):
    panel, market = _inputs(spark, 4, 700, start="2010-01-01", end="2014-01-01", seed=5)
    key = ["companyid", "date"]
    first = run_correlation_job(panel, market, tmp_out, reuse_store=True)
    assert not first.reused_store
    # the result reads the exported files, which the next run replaces
    a = first.result.toPandas().sort_values(key).reset_index(drop=True)
    again = run_correlation_job(panel, market, tmp_out, reuse_store=True)
    assert again.reused_store
    b = again.result.toPandas().sort_values(key).reset_index(drop=True)
    pd.testing.assert_frame_equal(a, b)
    changed = panel.where(F.col("companyid") != 3)
    third = run_correlation_job(changed, market, tmp_out, reuse_store=True)
    assert not third.reused_store
    assert third.result.select("companyid").distinct().count() == 3


def test_a_store_is_not_reused_for_another_strategy_or_after_a_refresh(spark, tmp_out):
    panel, market = _inputs(spark, 3, 900)
    store = f"{tmp_out}/store/company_data"
    build_store(panel, store)
    run = lambda rows, **settings: run_correlation_job(rows, market, tmp_out, reuse_store=True, **settings).reused_store
    assert run(panel) and not run(panel, strategy=Fill.ZERO)
    assert not run(panel) and run(panel)

    build_store(panel, store, keep_source=True)
    late = panel.limit(5).withColumn("returns", F.lit(0.5).cast("float")).checkpoint()
    refresh_store_buckets(spark, late, store, 1)
    assert run(panel.unionByName(late)) and not run(panel)
    begin_refresh(spark, store)
    assert not run(panel)


def test_resume_reads_the_stored_panel(spark, sf0001):
    store_company_panel(spark, sf0001)
    path = stored_panel(spark, load_company_returns(spark, sf0001))
    assert path is not None and stored_panel(spark, load_company_returns(spark, sf0001).limit(10)) is None


def test_open_days_cover_any_dates(spark):
    rows = [(1, "1949-12-30", 1.0), (1, "1950-01-03", 3.0), (2, "2101-01-01", 1.0), (2, "2101-01-04", 2.0)]
    panel = spark.createDataFrame(rows, "companyid long, day string, returns double").selectExpr("companyid", "date(day) date", "returns")
    holidays = spark.sql("select explode(array(date'1949-12-30', date'1949-12-29', date'1950-01-02', date'2101-01-03')) holiday")
    found = resample(panel, OpenDayCalendar.covering(panel, holidays), Fill.ZERO).orderBy("companyid", "date").collect()
    assert [(r.companyid, str(r.date), r.returns) for r in found] == [
        (1, "1949-12-28", 1.0), (1, "1950-01-03", 3.0), (2, "2100-12-31", 1.0), (2, "2101-01-04", 2.0)]


def test_a_refresh_reads_and_writes_only_changed_buckets(spark, tmp_out):
    panel, _ = _inputs(spark, 40, 30)
    store, late = f"{tmp_out}/store", panel.where("companyid = 3").limit(4).checkpoint()
    with pytest.raises(FileNotFoundError):
        refresh_store_buckets(spark, late, store, 1)
    n = build_store(panel, store, n_buckets=10, keep_source=True)
    before = {r.f for r in read_store(spark, store).select("_metadata.file_path").distinct().toDF("f").collect()}

    changed = late.select(bucket_of("companyid", n).alias("partition"))
    source = read_source(spark, store, changed, n)
    assert {r.companyid % n for r in source.select("companyid").distinct().collect()} == {3}
    assert "dynamicpruning" in source._jdf.queryExecution().executedPlan().toString()

    for _ in range(2):  # a repeated refresh replaces what it brought before
        refresh_store_buckets(spark, late, store, 1)
        after = read_store(spark, store)
        files = after.select("partition", "_metadata.file_path").distinct().toDF("p", "f").collect()
        assert {r.p for r in files if r.f not in before} == {3} and before - {r.f for r in files}
        expected = resample(panel.unionByName(late), "B", Fill.LINEAR).select("companyid", "date", F.col("returns").cast("float"))
        assert after.drop("partition").exceptAll(expected).isEmpty() and expected.exceptAll(after.drop("partition")).isEmpty()
