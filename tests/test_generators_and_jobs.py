"""Generators, the generate-then-run entry point, export order and approximate quantiles."""

import datetime as dt
import glob
import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from panelcast.plans import jobs, synthetic_data
from panelcast.plans.correlation_job import run_correlation_job
from panelcast.sources import calendars, synthetic
from panelcast.sources.tables import load_company_returns, load_market_returns
from tests.sqlcheck import duck

D = dt.date


def test_business_day_calendar_starts_on_monday(spark):
    days = [r["date"] for r in calendars.business_day_calendar(spark, "2000-01-01", end="2000-03-01")
            .orderBy("date").collect()]
    assert days[0] == D(2000, 1, 3)
    assert all(d.weekday() < 5 for d in days)
    assert len(days) == len(pd.bdate_range("2000-01-01", "2000-03-01"))


def test_small_panel_has_distinct_weekdays(spark):
    df = synthetic.generate_panel(spark, "2000-01-01", "2023-03-20", n_companies=3, n_dates=5, seed=5)
    rows = df.collect()
    assert len(rows) == 15
    by_company = {}
    for r in rows:
        by_company.setdefault(r["companyid"], set()).add(r["date"])
        assert r["date"].weekday() < 5
    assert sorted(by_company) == [0, 1, 2]
    assert all(len(v) == 5 for v in by_company.values())


def test_market_on_a_short_calendar(spark):
    rows = synthetic.generate_market(spark, "2023-02-12", "2023-02-26", seed=13).orderBy("date").collect()
    assert len(rows) == 10
    assert rows[0]["date"] == D(2023, 2, 13) and rows[-1]["date"] == D(2023, 2, 24)


def test_generation_is_repeatable_whatever_the_partitioning(spark):
    a = synthetic.generate_panel(spark, "2010-01-01", "2012-01-01", 7, 40, seed=9, num_partitions=1)
    b = synthetic.generate_panel(spark, "2010-01-01", "2012-01-01", 7, 40, seed=9, num_partitions=5)
    c = synthetic.generate_panel(spark, "2010-01-01", "2012-01-01", 7, 40, seed=10)
    key = ["companyid", "date"]
    pa, pb, pc = (x.toPandas().sort_values(key).reset_index(drop=True) for x in (a, b, c))
    pd.testing.assert_frame_equal(pa, pb)
    assert not pa[key].equals(pc[key])


def test_oversampling_is_an_error(spark, tmp_out):
    with pytest.raises(ValueError):
        synthetic.generate_panel(spark, "2023-02-13", "2023-02-17", 2, 6)
    target = os.path.join(tmp_out, "inputs")
    with pytest.raises(ValueError):
        synthetic.write_inputs(spark, target, "2023-02-13", "2023-02-17", 2, 6)
    assert not os.path.exists(target)


def test_written_inputs_read_back(spark, tmp_out):
    panel, market = synthetic.write_inputs(spark, tmp_out, "2022-01-10", "2022-01-20", n_companies=3, n_dates=2, seed=12)
    p, m = spark.read.parquet(panel), spark.read.parquet(market)
    assert p.count() == 6 and m.count() == 9
    assert p.select("companyid", "date").distinct().count() == 6
    assert [f.simpleString() for f in p.schema.fields] == ["companyid:bigint", "date:date", "returns:double"]


def test_panel_distribution_laws(spark, sf0001):
    df = synthetic_data.generate_panel(spark, sf0001)
    row = df.agg(F.count("*").alias("n"), F.mean("returns").alias("m"), F.stddev("returns").alias("s"),
                 F.count_distinct("companyid", "date").alias("pairs")).first()
    assert row["n"] == row["pairs"] == 2_000_000
    assert abs(row["m"]) < 5e-5
    assert abs(row["s"] / 0.012 - 1) < 0.003


def test_market_distribution_laws(spark, sf0001):
    rows = synthetic_data.generate_market(spark, sf0001).toPandas()
    cal = load_market_returns(spark, sf0001).select("date").toPandas()
    assert len(rows) == 6056 and set(rows["date"]) == set(cal["date"])
    assert abs(rows["returns"].mean()) < 6e-4
    assert abs(rows["returns"].std() / 0.008 - 1) < 0.05


# ---- generate, then run ---------------------------------------------------------

SMALL = dict(start="2000-01-01", end="2003-06-30", n_companies=3, n_dates=700, seed=4)


def test_generate_and_run_generates_when_both_absent(spark, tmp_out):
    inputs = os.path.join(tmp_out, "inputs")
    out = synthetic_data.generate_and_run_at(spark, inputs, os.path.join(tmp_out, "out"), **SMALL)
    res = out.result
    assert [f.simpleString() for f in res.schema.fields] == ["companyid:bigint", "date:date", "returns:float"]
    assert res.count() > 0
    assert spark.read.parquet(os.path.join(inputs, "company_returns.parquet")).count() == 3 * 700


def test_generate_and_run_fails_with_one_input(spark, tmp_out):
    inputs = os.path.join(tmp_out, "inputs")
    synthetic.generate_market(spark, "2000-01-01", "2001-01-01").write.parquet(os.path.join(inputs, "market_returns.parquet"))
    before = sorted(glob.glob(os.path.join(inputs, "**"), recursive=True))
    with pytest.raises(FileNotFoundError):
        synthetic_data.generate_and_run_at(spark, inputs, os.path.join(tmp_out, "out"), **SMALL)
    assert sorted(glob.glob(os.path.join(inputs, "**"), recursive=True)) == before
    assert not os.path.exists(os.path.join(tmp_out, "out"))


def test_export_is_ordered_by_bucket_company_date(spark, sf0001, tmp_out):
    company = load_company_returns(spark, sf0001)
    market = load_market_returns(spark, sf0001)
    out = run_correlation_job(company, market, tmp_out)
    parts = sorted(glob.glob(os.path.join(out.csv_dir, "part-*.csv")))
    frame = pd.concat([pd.read_csv(p) for p in parts], ignore_index=True)
    assert list(frame.columns) == ["companyid", "date", "returns"]
    assert len(frame) == out.result.count() > 0
    order = list(zip(frame["companyid"] % out.n_buckets, frame["companyid"], frame["date"]))
    assert order == sorted(order)
    assert frame["returns"].notna().all()


def test_shrinking_rerun_leaves_no_stale_rows(spark, tmp_out):
    def inputs(n):
        panel = synthetic.generate_panel(spark, "2000-01-01", "2003-06-30", n, 700, seed=3)
        return panel, synthetic.generate_market(spark, "2000-01-01", "2003-06-30", seed=3)

    run_correlation_job(*inputs(48), tmp_out)
    second = run_correlation_job(*inputs(16), tmp_out)
    stored = spark.read.parquet(second.store_dir)
    assert stored.select("companyid").distinct().count() == 16
    assert second.result.select("companyid").distinct().count() == 16


def test_quantiles_within_rank_tolerance(spark, sf001):
    got = jobs.correlation_cross_section_quantiles(spark, sf001).toPandas()
    corr = duck(sf001).execute(jobs.MARKET_CORRELATION_JOB_SQL).df()
    by_day = {d: np.sort(g["returns"].astype("float64").to_numpy()) for d, g in corr.groupby("date")}
    assert len(got) == len(by_day) > 0
    for r in got.itertuples():
        vals = by_day[pd.Timestamp(r.date)] if pd.Timestamp(r.date) in by_day else by_day[r.date]
        n = len(vals)
        assert r.companies == n
        assert r.p05 <= r.p50 <= r.p95
        tol = max(1, math.floor(0.01 * n))
        for q, v in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            hits = np.nonzero(np.isclose(vals, v, rtol=0, atol=1e-6))[0]
            assert len(hits), (r.date, q, v)
            exact = math.ceil(q * n)
            assert min(abs(h + 1 - exact) for h in hits) <= tol, (r.date, q)


def test_calendar_end_defaults_to_today(spark):
    start = dt.date.today() - dt.timedelta(days=20)
    days = [r["date"] for r in calendars.business_day_calendar(spark, start.isoformat()).collect()]
    assert max(days) <= dt.date.today() and max(days) >= dt.date.today() - dt.timedelta(days=3)
    assert len(days) == len(pd.bdate_range(start, dt.date.today()))
    ends = [r["date"] for r in calendars.month_end_calendar(spark, "2020-01-01").collect()]
    assert max(ends) <= dt.date.today()
