"""Literal and edge cases of the operators on small frames built here."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.operators.buckets import bucket_count, bucket_of
from panelcast.operators.align import align_market
from panelcast.operators.resample import ORD, Fill, fill_bins, resample
from panelcast.operators.rolling import rolling_beta, rolling_corr
from panelcast.sources.tables import check_unique_dates

D = dt.date


def rows_of(df, cols):
    return [tuple(r[c] for c in cols) for r in df.orderBy(*df.columns[:2]).collect()]


# ---- resampling ---------------------------------------------------------------

@pytest.fixture(scope="module")
def three_points(spark):
    return spark.createDataFrame(
        [(0, D(2023, 2, 13), 0.05), (0, D(2023, 2, 20), -0.03), (0, D(2023, 2, 23), 0.02)],
        "companyid bigint, date date, returns double")


def test_resample_three_points_all_strategies(three_points):
    na = [r[1] for r in rows_of(resample(three_points, "B", Fill.NA), ["date", "returns"])]
    zero = [r[1] for r in rows_of(resample(three_points, "B", Fill.ZERO), ["date", "returns"])]
    lin = rows_of(resample(three_points, "B", Fill.LINEAR), ["date", "returns"])
    dates = [r[0] for r in lin]
    assert dates == [D(2023, 2, d) for d in (13, 14, 15, 16, 17, 20, 21, 22, 23)]
    assert na == [0.05, None, None, None, None, -0.03, None, None, 0.02]
    assert zero == [0.05, 0, 0, 0, 0, -0.03, 0, 0, 0.02]
    want = [0.05, 0.034, 0.018, 0.002, -0.014, -0.03, -0.013333, 0.003333, 0.02]
    assert np.allclose([r[1] for r in lin], want, atol=1e-6)


def test_unknown_strategy_is_rejected(three_points):
    with pytest.raises(NotImplementedError):
        resample(three_points, "B", "cubic")


def test_weekend_joins_friday(spark):
    df = spark.createDataFrame([(1, D(2023, 2, 17), 1.0), (1, D(2023, 2, 18), 2.0), (1, D(2023, 2, 19), 3.0)],
                               "companyid bigint, date date, returns double")
    assert rows_of(resample(df, "B", Fill.ZERO), ["date", "returns"]) == [(D(2023, 2, 17), 6.0)]


def test_repeated_rows_add_and_nan_is_ignored(spark):
    df = spark.createDataFrame([(1, D(2023, 2, 15), 1.0), (1, D(2023, 2, 15), 2.0), (1, D(2023, 2, 15), float("nan")),
                                (1, D(2023, 2, 15), 2.0)],
                               "companyid bigint, date date, returns double")
    assert rows_of(resample(df, "B", Fill.LINEAR), ["date", "returns"]) == [(D(2023, 2, 15), 5.0)]


def test_each_key_is_filled_over_its_own_span(spark):
    df = spark.createDataFrame([(1, D(2023, 1, 2), 1.0), (1, D(2023, 1, 4), 3.0),
                                (2, D(2023, 3, 6), 5.0), (2, D(2023, 3, 7), 6.0)],
                               "companyid bigint, date date, returns double")
    out = rows_of(resample(df, "B", Fill.LINEAR), ["companyid", "date", "returns"])
    assert out == [(1, D(2023, 1, 2), 1.0), (1, D(2023, 1, 3), 2.0), (1, D(2023, 1, 4), 3.0),
                   (2, D(2023, 3, 6), 5.0), (2, D(2023, 3, 7), 6.0)]


@pytest.mark.parametrize("chunk", [2, 3, 4096])
def test_interpolation_keeps_null_edges_per_key(spark, chunk):
    binned = spark.createDataFrame([(0, 0, 1.0), (0, 1, None), (0, 4, 5.0), (0, 6, None), (1, 0, None), (1, 2, 9.0)],
                                   f"k bigint, {ORD} long, v double")
    out = fill_bins(binned, ["k"], ["v"], Fill.LINEAR, chunk_bins=chunk)
    got = {(r["k"], r[ORD]): r["v"] for r in out.collect()}
    assert [got[(0, i)] for i in range(7)] == [1, 2, 3, 4, 5, 5, 5]
    assert [got[(1, i)] for i in range(3)] == [None, None, 9]
    assert len(got) == 10


def _naive_fill(obs: dict[int, float | None], strategy: Fill) -> dict[int, float | None]:
    lo, hi = min(obs), max(obs)
    known = sorted(b for b, v in obs.items() if v is not None)
    out = {}
    for b in range(lo, hi + 1):
        v = obs.get(b)
        if strategy is Fill.ZERO:
            out[b] = 0.0 if v is None else v
        elif strategy is Fill.NA or v is not None:
            out[b] = v
        else:
            prev = [k for k in known if k < b]
            nxt = [k for k in known if k > b]
            if not prev:
                out[b] = None
            elif not nxt:
                out[b] = obs[prev[-1]]
            else:
                p, n = prev[-1], nxt[0]
                out[b] = obs[p] + (obs[n] - obs[p]) / (n - p) * (b - p)
    return out


@pytest.mark.parametrize("strategy", list(Fill))
def test_fill_matches_brute_force_across_chunks(spark, strategy):
    rng = np.random.default_rng(7)
    data = []
    for k in range(4):
        bins = sorted(rng.choice(60, size=12, replace=False).tolist())
        for b in bins:
            data.append((k, b, None if rng.random() < 0.25 else float(rng.normal())))
    binned = spark.createDataFrame(data, f"k bigint, {ORD} long, v double")
    got = {(r["k"], r[ORD]): r["v"] for r in fill_bins(binned, ["k"], ["v"], strategy, chunk_bins=5).collect()}
    want = {}
    for k in range(4):
        obs = {b: v for kk, b, v in data if kk == k}
        want.update({(k, b): v for b, v in _naive_fill(obs, strategy).items()})
    assert got.keys() == want.keys()
    for key, v in want.items():
        assert (v is None and got[key] is None) or math.isclose(got[key], v, abs_tol=1e-12), key


def test_zero_fill_keeps_each_key_sum(spark):
    rng = np.random.default_rng(3)
    data = [(int(k), D(2020, 1, 1) + dt.timedelta(days=int(d)), float(rng.normal()))
            for k, d in zip(rng.integers(0, 5, 300), rng.integers(0, 400, 300))]
    df = spark.createDataFrame(data, "companyid bigint, date date, returns double")
    for freq in ["B", "D", "W", "ME", "BME", "BMS", "QE", "YS"]:
        out = resample(df, freq, Fill.ZERO).groupBy("companyid").agg(F.sum("returns").alias("s")).collect()
        want = df.groupBy("companyid").agg(F.sum("returns").alias("s")).collect()
        assert sorted((r[0], round(r[1], 9)) for r in out) == sorted((r[0], round(r[1], 9)) for r in want), freq


# ---- rolling correlation ------------------------------------------------------

def _dense(spark, xs, ys, key=0):
    data = [(key, i, None if x is None else float(x), None if y is None else float(y))
            for i, (x, y) in enumerate(zip(xs, ys))]
    return spark.createDataFrame(data, "k bigint, i long, x double, y double")


def _corr(df, window, chunk=None):
    out = rolling_corr(df, ["k"], "i", ["x"], "y", window, chunk_rows=chunk)
    return [r["x"] for r in out.orderBy("k", "i").collect()]


def test_ramps_give_plus_and_minus_one(spark):
    i = list(range(21))
    df = _dense(spark, i, i, 0).unionByName(_dense(spark, [21 - v for v in i], i, 1))
    out = rolling_corr(df, ["k"], "i", ["x"], "y", 5).orderBy("k", "i").collect()
    assert len(out) == 42
    for k, sign in ((0, 1.0), (1, -1.0)):
        vals = [r["x"] for r in out if r["k"] == k]
        assert vals[:4] == [None] * 4
        assert np.allclose(vals[4:], sign)


def test_missing_market_day_blanks_its_windows(spark):
    xs = list(range(8))
    ys = [0, 1, 2, None, 4, 5, 6, 7]
    assert _corr(_dense(spark, xs, ys), 3) == [None, None, 1.0, None, None, None, 1.0, 1.0]


@pytest.mark.parametrize("bad", [float("nan"), float("inf")])
def test_non_finite_market_value_is_a_gap(spark, bad):
    panel = spark.createDataFrame([(0, i, float(i)) for i in range(8)], "k bigint, i long, x double")
    market = spark.createDataFrame([(i, bad if i == 3 else float(i)) for i in range(8)], "i long, returns double")
    paired = align_market(panel, market, on="i", market_col="y", market_rows=8)
    assert _corr(paired, 3) == [None, None, 1.0, None, None, None, 1.0, 1.0]


def test_too_little_data_gives_nulls(spark):
    assert _corr(_dense(spark, [1, 2, 3], [1, 2, 4]), 5) == [None] * 3
    assert _corr(_dense(spark, [1, 2, 3], [1, 2, 4]), 1) == [None] * 3


def test_flat_stretch_gives_null(spark):
    xs = [math.sin(i) if i < 50 else 0.1 for i in range(80)]
    ys = [math.cos(i) for i in range(80)]
    out = _corr(_dense(spark, xs, ys), 5)
    assert all(v is not None for v in out[4:54])
    assert all(v is None for v in out[54:])


def test_large_offset_keeps_precision(spark):
    ys = [math.sin(i) for i in range(40)]
    out = _corr(_dense(spark, [1e8 + y for y in ys], ys), 5)
    assert np.allclose(out[4:], 1.0, atol=1e-6)


def test_huge_value_leaves_later_windows_exact(spark):
    rng = np.random.default_rng(11)
    xs, ys = rng.normal(size=400) * 0.01, rng.normal(size=400) * 0.01
    xs[33] = 1e8
    out = _corr(_dense(spark, xs, ys), 50, 128)
    want = [np.corrcoef(xs[i - 49: i + 1], ys[i - 49: i + 1])[0, 1] for i in range(49, 400)]
    assert np.allclose(out[49:], want, atol=1e-6)


def test_beta_matches_brute_force_and_is_zero_for_a_flat_company(spark):
    rng = np.random.default_rng(12)
    xs, ys = rng.normal(size=60), rng.normal(size=60)
    xs[20:35], ys[40:50] = 0.1, 0.2
    out = rolling_beta(_dense(spark, xs, ys), ["k"], "i", "x", "y", 8, chunk_rows=11).orderBy("i").collect()
    assert [r["beta"] for r in out[:7]] == [None] * 7
    for i in range(7, 60):
        x, y = xs[i - 7: i + 1], ys[i - 7: i + 1]
        if len(set(y)) == 1:
            assert out[i]["beta"] is None
        else:
            assert math.isclose(out[i]["beta"], np.cov(x, y)[0, 1] / np.var(y, ddof=1), abs_tol=1e-9)
    assert out[30]["beta"] == 0


@pytest.mark.parametrize("window,chunk", [(5, 5), (5, 7), (7, 64), (12, 13)])
def test_rolling_matches_brute_force(spark, window, chunk):
    rng = np.random.default_rng(window * 100 + chunk)
    frames, want = [], {}
    for k in range(3):
        n = 40 + 10 * k
        xs = rng.normal(size=n)
        ys = rng.normal(size=n) + 0.5 * xs
        xs = [None if rng.random() < 0.05 else float(v) for v in xs]
        ys = [None if rng.random() < 0.05 else float(v) for v in ys]
        if k == 2:
            xs[10:25] = [0.3] * 15
        frames.append(_dense(spark, xs, ys, k))
        for i in range(n):
            lo = i - window + 1
            wx, wy = xs[max(lo, 0): i + 1], ys[max(lo, 0): i + 1]
            ok = lo >= 0 and None not in wx and None not in wy and len(set(wx)) > 1 and len(set(wy)) > 1
            want[(k, i)] = float(np.corrcoef(wx, wy)[0, 1]) if ok else None
    df = frames[0].unionByName(frames[1]).unionByName(frames[2])
    got = {(r["k"], r["i"]): r["x"] for r in rolling_corr(df, ["k"], "i", ["x"], "y", window, chunk_rows=chunk).collect()}
    assert got.keys() == want.keys()
    for key, v in want.items():
        assert (v is None) == (got[key] is None), key
        if v is not None:
            assert abs(got[key] - v) < 1e-9, key
            assert -1.0 <= got[key] <= 1.0


# ---- market checks, buckets ---------------------------------------------------

def test_repeated_market_date_is_an_error(spark):
    m = spark.createDataFrame([(D(2023, 1, 2), 0.1), (D(2023, 1, 2), 0.2), (D(2023, 1, 3), 0.0)],
                              "date date, returns double")
    with pytest.raises(ValueError, match="repeats a date"):
        check_unique_dates(m)
    assert check_unique_dates(m.limit(1)) == 1


@pytest.mark.parametrize("n,buckets", [(6, 1), (31, 1), (32, 2), (5000, 312)])
def test_bucket_count(spark, n, buckets):
    df = spark.range(n).select(F.col("id").alias("companyid"))
    df = df.unionByName(df)  # repeated keys count once
    row = bucket_count(df).first()
    assert (row["companies"], row["buckets"]) == (n, buckets)


def test_negative_id_bucket(spark):
    assert spark.range(1).select(bucket_of(F.lit(-3), 5).alias("b")).first()["b"] == 2


def test_rolling_windows_are_dealt_over_more_tasks_than_the_shuffle_partitions(spark):
    rows = spark.range(20_000).selectExpr("id % 1000 as companyid", "id div 1000 as __bin", "double(id % 7) as returns", "double(id % 5) as market")
    found = rolling_corr(rows, ["companyid"], "__bin", ["returns"], "market", 3)
    tasks = found.select(F.spark_partition_id().alias("task")).distinct().count()
    assert tasks > int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_bins_are_filled_in_as_many_tasks_as_the_shuffle_partitions(spark):
    rows = spark.range(20_000).selectExpr("id % 1000 as companyid", "date_add(date'2020-01-06', int(id div 1000)) as date", "double(id) as returns")
    tasks = resample(rows, "B", Fill.LINEAR).select(F.spark_partition_id().alias("task")).distinct().count()
    assert tasks >= int(spark.conf.get("spark.sql.shuffle.partitions"))
