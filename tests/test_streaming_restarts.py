"""Streams fed by several files, stopped and started again in the same folder."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from panelcast.plans.correlation_job import correlations
from panelcast.sources.tables import load_company_returns, load_market_returns
from panelcast.streaming import stores, ticks
from panelcast.streaming.ticks import BINS_SCHEMA


def _add(df, folder, name):
    """Add one file of rows to a table folder."""
    df.coalesce(1).write.mode("append").parquet(os.path.join(folder, f"{name}.parquet"))


def _rows(df):
    return sorted(tuple(None if v is None else round(v, 5) if isinstance(v, float) else v for v in r) for r in df.collect())


def test_tick_streams_go_on_after_a_restart(spark, sf0001, tmp_out):
    feed = spark.read.parquet(os.path.join(sf0001, "intraday_returns.parquet"))
    order = F.unix_micros(F.col("received_at").cast("timestamp"))
    cuts = feed.select(F.percentile(order, F.array(F.lit(0.4), F.lit(0.7)))).first()[0]
    parts = [feed.where(order <= cuts[0]), feed.where((order > cuts[0]) & (order <= cuts[1])), feed.where(order > cuts[1])]
    tables = os.path.join(tmp_out, "tables")
    spark.read.parquet(os.path.join(sf0001, "market_minutes.parquet")).write.parquet(os.path.join(tables, "market_minutes.parquet"))
    _add(parts[0], tables, "intraday_returns")
    _add(parts[1], tables, "intraday_returns")
    for run_number in range(2):
        run = ticks.run_intraday_bins(spark, tables, f"{tmp_out}/bins")
        stores.run_intraday_market_correlation(spark, tables, f"{tmp_out}/corr")
        if run_number == 0:
            _add(parts[2], tables, "intraday_returns")
    assert _rows(run.read(spark, BINS_SCHEMA)) == _rows(ticks.batch_bins(feed))
    found = spark.read.parquet(f"{tmp_out}/corr/correlations").select("companyid", "ts", "returns")
    assert _rows(found) == _rows(stores.stream_intraday_market_correlation(spark, sf0001))


def test_returns_in_several_files_are_revised_by_late_ones(spark, sf0001, tmp_out):
    company = spark.read.parquet(os.path.join(sf0001, "company_returns.parquet"))
    tables = os.path.join(tmp_out, "tables")
    spark.read.parquet(os.path.join(sf0001, "market_returns.parquet")).write.parquet(os.path.join(tables, "market_returns.parquet"))
    part = F.pmod(F.xxhash64("companyid", "date"), F.lit(3))
    for i in range(2):
        _add(company.where(part == i), tables, "company_returns")
    stores.run_na_fill_correlation(spark, tables, f"{tmp_out}/out")
    _add(company.where(part == 2), tables, "company_returns")
    path = stores.run_na_fill_correlation(spark, tables, f"{tmp_out}/out")
    want = correlations(load_company_returns(spark, sf0001), load_market_returns(spark, sf0001), strategy="na-fill")
    keys = ["companyid", "date"]
    both = spark.read.parquet(path).select(*keys, F.col("returns").alias("got")).join(want, keys, "full")
    assert both.where("got is null or returns is null or abs(got - returns) > 1e-6").isEmpty()


def _split_feed(spark, sf0001, tables, files):
    """Write the tick feed as several files in delivery order."""
    feed = spark.read.parquet(os.path.join(sf0001, "intraday_returns.parquet"))
    parts = feed.withColumn("part", F.ntile(files).over(Window.orderBy("received_at", "tick_id"))).cache()
    for i in range(files):
        _add(parts.where(F.col("part") == i + 1).drop("part"), tables, "intraday_returns")
    return feed


def _batches(checkpoint):
    return [name for name in os.listdir(os.path.join(checkpoint, "offsets")) if name.isdigit()]


def test_bins_take_many_small_files_in_one_batch(spark, sf0001, tmp_out):
    feed = _split_feed(spark, sf0001, f"{tmp_out}/tables", 4)
    run = ticks.run_intraday_bins(spark, f"{tmp_out}/tables", f"{tmp_out}/bins")
    assert len(_batches(run.checkpoint)) <= 2  # the rows, and one that only closes bins
    assert _rows(run.read(spark, BINS_SCHEMA)) == _rows(ticks.batch_bins(feed))


def test_deduplication_takes_many_small_files_in_one_batch(spark, sf0001, tmp_out):
    feed = _split_feed(spark, sf0001, f"{tmp_out}/tables", 4)
    run = ticks.run_tick_dedup(spark, f"{tmp_out}/tables", f"{tmp_out}/ticks")
    assert len(_batches(run.checkpoint)) <= 2
    assert spark.read.parquet(run.output).count() == feed.select("tick_id").distinct().count()


def _staged(path):
    """Number of files in each folder of staged rows that has any."""
    found = [sum(name.endswith(".parquet") for name in names) for _, _, names in os.walk(path)]
    return [n for n in found if n]


def test_a_batch_is_staged_in_one_file_per_bucket(spark, tmp_out):
    rows = spark.range(0, 400, 1, 8).selectExpr("id as companyid", "date'2020-01-06' as date", "cast(0.5 as float) as returns")
    rows.write.parquet(f"{tmp_out}/in")
    staged = stores.Staging(spark, f"{tmp_out}/staged", stores.RETURNS_SCHEMA, 4)
    stream = spark.readStream.schema(rows.schema).parquet(f"{tmp_out}/in")
    staged.drain(stream, lambda batch: batch.repartition(8), f"{tmp_out}/checkpoint")
    assert _staged(f"{tmp_out}/staged/rows") == [1, 1, 1, 1]
    assert staged.rows().count() == 400


def test_late_rows_for_many_buckets_are_staged_in_few_folders(spark, tmp_out):
    buckets = stores.OUTPUT_BUCKETS + 6
    company = spark.range(16 * buckets).selectExpr("id as companyid", "date'2020-01-06' as date", "1.0D as returns")
    late = company.where(f"companyid < {buckets}").selectExpr("companyid", "date'2020-01-08' as date", "3.0D as returns", "timestamp_ntz'2020-01-09 00:00:00' as arrived_at")
    company.write.parquet(f"{tmp_out}/tables/company_returns.parquet")
    late.write.parquet(f"{tmp_out}/tables/late_returns.parquet")
    store = stores.run_late_returns_refresh(spark, f"{tmp_out}/tables", f"{tmp_out}/out")
    assert len(_staged(f"{tmp_out}/out/staged_late/rows")) <= stores.OUTPUT_BUCKETS
    found = spark.read.parquet(store).groupBy("date").agg(F.count("*"), F.avg("returns")).orderBy("date").collect()
    assert [tuple(row)[1:] for row in found] == [(16 * buckets, 1.0), (buckets, 2.0), (buckets, 3.0)]
