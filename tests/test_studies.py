"""Operators of the studies and reports on small made-up panels."""

import datetime as dt
import glob
import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.operators.cross_section import mean_of_others, ranked
from panelcast.operators.exponential import exponential_corr
from panelcast.operators.resample import ORD, Fill, fill_bins, resample
from panelcast.plans.reports import describe_store, faulty_days, with_position
from panelcast.plans.studies import correlation_revision_report, restated
from panelcast.sources.store import read_store, write_store

D = dt.date
INF, NAN = math.inf, math.nan


def plain_exponential(xs, ys, span, min_pairs):
    """The weighted correlation of all pairs up to each row, computed anew for every row."""
    found = []
    for row in range(len(xs)):
        pairs = [(x, y, (1 - 2 / (span + 1)) ** (row - i)) for i, (x, y) in enumerate(zip(xs[: row + 1], ys)) if x is not None and y is not None]
        if len(pairs) < min_pairs or len({p[0] for p in pairs}) < 2 or len({p[1] for p in pairs}) < 2:
            found.append(None)
            continue
        x, y, w = (np.array(c) for c in zip(*pairs))
        dx, dy = x - np.average(x, weights=w), y - np.average(y, weights=w)
        found.append(float((w * dx * dy).sum() / math.sqrt((w * dx * dx).sum() * (w * dy * dy).sum())))
    return found


@pytest.mark.parametrize("chunk", [1, 7, 40, 300])
def test_exponential_correlation_equals_a_plain_loop(spark, chunk):
    rng = random.Random(chunk)
    series = {}
    for key, start in ((1, 0), (2, -13), (3, 5)):
        xs = [None if rng.random() < 0.2 else rng.gauss(100, 0.02) for _ in range(130)]
        ys = [None if rng.random() < 0.1 else rng.gauss(0, 0.01) + (x or 0) / 2 for x in xs]
        series[key] = (start, xs, ys)
    series[2][1][20] = 1e9  # a huge value fades, but stays in every later row
    series[3][1][:60] = [1.0] * 60
    rows = [(k, start + i, x, y) for k, (start, xs, ys) in series.items() for i, (x, y) in enumerate(zip(xs, ys))]
    panel = spark.createDataFrame(rows, "k int, o long, x double, y double").repartition(5)
    found = {(r.k, r.o): r["corr"] for r in exponential_corr(panel, ["k"], "o", "x", "y", 20, 15, chunk_rows=chunk).collect()}
    for k, (start, xs, ys) in series.items():
        result = [found[k, start + i] for i in range(len(xs))]
        expected = plain_exponential(xs, ys, 20, 15)
        assert [r is None for r in result] == [e is None for e in expected]
        assert [r for r in result if r is not None] == pytest.approx([e for e in expected if e is not None], abs=1e-6)


def test_mean_of_others(spark):
    rng = random.Random(3)
    values = {(c, d): None if rng.random() < 0.2 else rng.gauss(0, 1) for c in range(50) for d in range(4)}
    values |= {(0, 0): 1e20, (1, 0): 2.5, (7, 9): 1.0, (8, 10): None, (9, 10): 4.0}
    panel = spark.createDataFrame([(c, d, v) for (c, d), v in values.items()], "companyid long, date int, returns double")
    for r in mean_of_others(panel).collect():
        others = [v for (c, d), v in values.items() if d == r.date and c != r.companyid and v is not None]
        assert r.peers == (pytest.approx(math.fsum(others) / len(others), rel=1e-12, abs=1e-15) if others else None), r


def test_ranks_with_ties_and_short_groups(spark):
    rng = random.Random(4)
    rows = [(g, i, rng.choice([-1.0, 1.0, 0.25, rng.uniform(-1, 1)])) for g, n in ((1, 300), (2, 3), (3, 1)) for i in range(n)]
    found = ranked(spark.createDataFrame(rows, "g int, id int, v double"), "g", "v", "id", -1.0, 1.0, bins=8).collect()
    for g in (1, 2, 3):
        expected = sorted((v, i) for h, i, v in rows if h == g)
        assert [(r.v, r.id) for r in sorted((r for r in found if r.g == g), key=lambda r: r["rank"])] == expected
        assert sorted(r["rank"] for r in found if r.g == g) == [*range(1, len(expected) + 1)]
        assert {r.members for r in found if r.g == g} == {len(expected)}


def test_only_the_last_restatement_counts(spark):
    day, at = lambda d: D(2023, 3, d), lambda h: dt.datetime(2023, 3, 21, h)
    company = spark.createDataFrame([(1, day(1), 1.0), (1, day(1), 1.5), (1, day(2), 2.0), (1, day(2), 2.0), (2, day(1), 3.0)], "companyid long, date date, returns float")
    late = [(1, day(1), 8.0, at(1)), (1, day(1), 5.0, at(2)), (1, day(1), 5.0, at(2)), (1, day(1), 0.5, at(2)), (2, day(1), 9.0, at(1)), (2, day(1), None, at(3)),
            (3, day(7), NAN, at(1))]
    found = restated(company, spark.createDataFrame(late, "companyid long, date date, returns double, arrived_at timestamp")).collect()
    assert sorted(map(tuple, found), key=str) == [(1, day(1), 5.5), (1, day(2), 2.0), (1, day(2), 2.0), (2, day(1), None), (3, day(7), None)]


def test_revisions_share_rows_but_keep_their_own_spans(spark, tmp_out):
    rng = random.Random(6)
    days = [d for d in (D(2020, 1, 1) + dt.timedelta(i) for i in range(900)) if d.weekday() < 5]
    at, own, end = dt.datetime(2023, 1, 1), 540, 560
    company = [(c, d, rng.gauss(0, 1)) for c in (1, 2) for d in days[:own]] + [(1, days[own], None), (None, days[0], 1.0)]
    late = [(1, d, rng.gauss(0, 1), at) for d in days[own + 5 : end]] + [(3, d, rng.gauss(0, 1), at) for d in days[:530]] + [(1, days[9], None, at), (None, days[0], 1.0, at)]
    for name, rows, columns in (("company", company, "companyid long, date date, returns double"), ("market", [(d, rng.gauss(0, 1)) for d in days], "date date, returns double"),
                                ("late", late, "companyid long, date date, returns double, arrived_at timestamp")):
        spark.createDataFrame(rows, columns).write.parquet(f"{tmp_out}/{name}_returns.parquet")
    report = correlation_revision_report(spark, tmp_out)
    found = {(r.companyid, r.date): r for r in report.collect()}
    assert {at for at, r in found.items() if r.returns_before is not None} == {(1, d) for d in days[523 : own + 1]}
    assert {at for at, r in found.items() if r.returns_after is not None} == {(1, d) for d in days[523:end]} | {(3, d) for d in days[523:530]}
    assert len(found) == report.count() == end - 523 + 7
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert "version" not in "".join(line for line in plan.splitlines() if "Exchange hashpartitioning" in line)  # one row for both


@pytest.mark.parametrize("main", list(Fill))
def test_strategies_beside_equal_those_alone(spark, main):
    rows = [(1, D(2023, 3, 1), None), (1, D(2023, 3, 3), 1.0), (1, D(2023, 3, 3), 1.0), (1, D(2023, 3, 9), NAN), (1, D(2023, 3, 15), 4.0), (1, D(2023, 3, 21), None),
            (2, D(2023, 3, 4), INF), (3, D(2023, 3, 4), 5.0), (None, D(2023, 3, 1), 1.0), (1, None, 1.0)]
    panel = spark.createDataFrame(rows, "companyid long, date date, returns double")
    found = {(r.companyid, r.date): r for r in resample(panel, "B", main, chunk_bins=4, beside=tuple(Fill)).collect()}
    for how in Fill:
        alone = {(r.companyid, r.date): r.returns for r in resample(panel, "B", how, chunk_bins=4).collect()}
        assert alone == {at: r[f"returns_{how.name.lower()}"] for at, r in found.items()}
        assert how is not main or alone == {at: r.returns for at, r in found.items()}


def test_one_day_per_fault(spark):
    days = {1: [0.1], 2: [None], 3: [NAN, NAN], 6: [INF, -INF], 7: [0.1, 0.1], 8: [0.0, -0.0], 9: [0.1, 0.2], 10: [None, NAN, INF, 0.5, None], 11: [0.3]}
    rows = [(1, D(2023, 3, d), v) for d, values in days.items() for v in values]
    found = {r.date.day: tuple(r)[2:] for r in faulty_days(spark.createDataFrame(rows, "companyid long, date date, returns double")).collect()}
    assert found == {2: (1, 1, 0, 0, False), 3: (2, 2, 1, 0, False), 6: (2, 2, 0, 0, False), 7: (2, 0, 1, 1, False), 8: (2, 0, 1, 1, False),
                     9: (2, 0, 0, 2, False), 10: (5, 4, 1, 1, False), 11: (1, 0, 0, 1, True)}


def test_positions_follow_the_files_not_the_values(spark, tmp_out):
    rng = random.Random(5)
    expected = []
    os.makedirs(f"{tmp_out}/lines")
    for name, n in (("c", 3), ("a", 4_000), ("b", 1), ("d", 900)):
        lines = [rng.randrange(10**9) for _ in range(n)]
        expected.append((name, lines))
        with open(f"{tmp_out}/lines/part-{name}.csv", "w") as f:
            f.write("value\n" + "".join(f"{v}\n" for v in lines))
    values = [v for _, lines in sorted(expected) for v in lines]
    split = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in (split, "4096b"):  # whole files, and files cut into several pieces
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            found = with_position(spark.read.schema("value long").option("header", True).csv(f"{tmp_out}/lines")).collect()
            assert sorted(map(tuple, found)) == [*enumerate(values, 1)]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)


def test_store_report_matches_the_files(spark, tmp_out):
    rows = [(c, D(2023, 3, 1 + d), None if d == c else 0.5) for c in (1, 2, 5, 8) for d in range(5)]
    write_store(spark.createDataFrame(rows, "companyid long, date date, returns float"), f"{tmp_out}/store", 3)
    found = {r.partition: r for r in describe_store(read_store(spark, f"{tmp_out}/store")).collect()}
    assert {p: tuple(r)[1:6] for p, r in found.items()} == {1: (1, 5, 1, D(2023, 3, 1), D(2023, 3, 5)), 2: (3, 15, 1, D(2023, 3, 1), D(2023, 3, 5))}
    for partition, r in found.items():
        sizes = [os.path.getsize(f) for f in glob.glob(f"{tmp_out}/store/partition={partition}/*.parquet")]
        assert (r.files, r.bytes) == (len(sizes), sum(sizes))


def test_a_gap_of_twenty_years_in_seconds(spark):
    last = 20 * 365 * 86_400
    ticks = spark.createDataFrame([(1, 0, 0.0), (1, last, 1.0)], f"k int, {ORD} long, v double")
    filled = fill_bins(ticks, ["k"], ["v"], Fill.LINEAR)
    tasks = filled.groupBy(F.spark_partition_id()).agg(F.count("*").alias("n"), F.sum("v").alias("v"), F.max(ORD).alias("last")).collect()
    assert sum(r.n for r in tasks) == last + 1 and max(r.last for r in tasks) == last
    assert sum(r.v for r in tasks) == pytest.approx((last + 1) / 2)
    assert max(r.n for r in tasks) < last / 2  # no task lists most of the bins
