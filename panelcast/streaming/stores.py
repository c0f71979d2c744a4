"""Streams that keep bucketed tables current.

A run takes all rows that have arrived and ends. Each micro-batch is only staged,
under ``staged/bucket=<b>/batch=<id>``, where a replayed batch rewrites its own
files. At the end of the run the buckets with new rows are rebuilt once from what
is staged, so the work doesn't depend on how many files the rows came in.

The last batch that a rebuild covered is noted after it. A run that broke off is
made up for by the next: it finds the staged batches that no rebuild has covered.
"""

from __future__ import annotations

import uuid
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators.align import join_small
from panelcast.operators.buckets import bucket_of
from panelcast.operators.resample import ORD, Fill, resample
from panelcast.plans.correlation_job import build_store, correlations
from panelcast.plans.intraday import SESSION_BINS, correlate_session_sums, session_calendar
from panelcast.session import run_dir
from panelcast.sources.store import (BUCKET_COL, begin_refresh, fingerprint, overwrite_buckets, read_manifest, read_store,
                                     write_manifest)
from panelcast.sources.tables import (clean_panel, load_company_returns, load_market_minutes, load_market_returns,
                                      check_unique_dates)
from panelcast.streaming.sources import read_stream
from panelcast.streaming.ticks import BINS_SCHEMA, final_bins, open_bins, watermark

STAGE_BUCKET = "bucket"
STAGE_BATCH = "batch"
OUTPUT_BUCKETS = 64
RETURNS_SCHEMA = "companyid bigint, date date, returns float"


class Staging:
    """Streamed rows by bucket and batch, and which batches the output already holds."""

    def __init__(self, spark: SparkSession, path: str, schema: str, n_buckets: int):
        self.spark, self.n_buckets = spark, n_buckets
        self.rows_dir, self.covered_dir = f"{path}/rows", f"{path}/covered"
        self.schema = f"{schema}, {STAGE_BUCKET} int, {STAGE_BATCH} long"

    def drain(self, stream: DataFrame, prepare: Callable[[DataFrame], DataFrame], checkpoint: str):
        """Stage everything that has arrived; return the ended query."""
        def stage(batch: DataFrame, batch_id: int) -> None:
            # Gathered by bucket first, or every task would write a file to every bucket.
            rows = prepare(batch).withColumn(STAGE_BUCKET, bucket_of("companyid", self.n_buckets)).repartition(self.n_buckets, STAGE_BUCKET)
            (rows.withColumn(STAGE_BATCH, F.lit(int(batch_id))).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy(STAGE_BUCKET, STAGE_BATCH).parquet(self.rows_dir))

        self.spark.createDataFrame([], self.schema).write.mode("append").partitionBy(STAGE_BUCKET, STAGE_BATCH).parquet(self.rows_dir)
        self.spark.range(-1, 0).write.mode("ignore").parquet(self.covered_dir)
        query = (stream.writeStream.foreachBatch(stage).option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True).start())
        query.awaitTermination()
        return query

    def rows(self) -> DataFrame:
        """All staged rows."""
        return self.spark.read.schema(self.schema).parquet(self.rows_dir)

    def uncovered(self) -> tuple[DataFrame, int | None]:
        """Staged rows that the output lacks, and the last batch that brought any (None: there are none)."""
        covered = self.spark.read.schema("id long").parquet(self.covered_dir).agg(F.max("id")).first()[0]
        new = self.rows().where(F.col(STAGE_BATCH) > covered)
        return new, new.agg(F.max(STAGE_BATCH)).first()[0]

    def cover(self, batch: int) -> None:
        """Note that the output holds all batches up to this one."""
        self.spark.range(batch, batch + 1).write.mode("append").parquet(self.covered_dir)


# ---- late rows into the company store ---------------------------------------

def run_late_returns_refresh(spark: SparkSession, tables_dir: str, out_dir: str) -> str:
    """Build the store from the main extract, then merge the late rows that have arrived into their buckets."""
    company = load_company_returns(spark, tables_dir)
    store_dir = f"{out_dir}/store/company_data"
    if read_manifest(spark, store_dir) is None:
        build_store(company, store_dir)
    manifest = read_manifest(spark, store_dir)
    n = int(manifest["buckets"])
    # The store may have thousands of buckets, far too many folders for a few late rows.
    late = Staging(spark, f"{out_dir}/staged_late", RETURNS_SCHEMA, min(n, OUTPUT_BUCKETS))
    late.drain(read_stream(spark, tables_dir, "late_returns"),
               lambda batch: clean_panel(batch.select("companyid", "date", "returns")), f"{out_dir}/_checkpoints/late_returns")
    new, last = late.uncovered()
    if last is None:
        return store_dir
    late_rows = late.rows().drop(STAGE_BUCKET, STAGE_BATCH)
    changed = new.select(bucket_of("companyid", n).alias(BUCKET_COL)).distinct()
    merged = company.unionByName(late_rows).withColumn(BUCKET_COL, bucket_of("companyid", n))
    merged = join_small(merged, changed, [BUCKET_COL], "left_semi", n).drop(BUCKET_COL)
    dense = resample(merged, "B", Fill.LINEAR).select("companyid", "date", F.col("returns").cast("float"))
    begin_refresh(spark, store_dir)
    overwrite_buckets(dense, store_dir, n)
    source = fingerprint(company.unionByName(late_rows))
    write_manifest(spark, store_dir, n, source, manifest["settings"])
    late.cover(last)
    return store_dir


def stream_late_returns_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The company store after the late-row stream has been applied, read back."""
    store_dir = run_late_returns_refresh(spark, tables_dir, run_dir(spark, "stream_late_returns_refresh"))
    return read_store(spark, store_dir)


# ---- na-fill correlation kept current ----------------------------------------

def run_na_fill_correlation(spark: SparkSession, tables_dir: str, out_dir: str, n_buckets: int = OUTPUT_BUCKETS) -> str:
    """Bring the na-fill two-year correlation table up to the company rows that have arrived.

    A row for an earlier date changes every window holding it, so each bucket
    with new rows is recomputed from all its staged rows; no value is filled from
    the future, so results only change when rows arrive.
    """
    market = load_market_returns(spark, tables_dir, check=False)
    market_rows = check_unique_dates(market)
    result_dir = f"{out_dir}/correlations"
    staged = Staging(spark, f"{out_dir}/staged_rows", RETURNS_SCHEMA, n_buckets)
    staged.drain(read_stream(spark, tables_dir, "company_returns"), clean_panel, f"{out_dir}/_checkpoints/company_returns")
    new, last = staged.uncovered()
    if last is not None:
        rows = join_small(staged.rows(), new.select(STAGE_BUCKET).distinct(), [STAGE_BUCKET], "left_semi", n_buckets).drop(STAGE_BUCKET, STAGE_BATCH)
        overwrite_buckets(correlations(rows, market, strategy=Fill.NA, market_rows=market_rows), result_dir, n_buckets)
        staged.cover(last)
    return result_dir


def stream_na_fill_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The na-fill correlation table once the company stream has been consumed."""
    result_dir = run_na_fill_correlation(spark, tables_dir, run_dir(spark, "stream_na_fill_correlation"))
    return spark.read.schema("companyid bigint, date date, returns float, partition int").parquet(result_dir) \
        .drop("partition")


# ---- intraday correlation kept current ---------------------------------------

def run_intraday_market_correlation(spark: SparkSession, tables_dir: str, out_dir: str,
                                    n_buckets: int = OUTPUT_BUCKETS) -> str:
    """Stream final five-minute bins and bring the session correlation of each company with new ones up to date.

    Bins still open when the feed ends count as they stand. They aren't staged, so
    the next run replaces them by what the stream has made of them since.
    """
    cal = session_calendar(spark, tables_dir)
    minutes = load_market_minutes(spark, tables_dir)
    result_dir, tail_dir = f"{out_dir}/correlations", f"{out_dir}/tails/{uuid.uuid4().hex}"
    staged = Staging(spark, f"{out_dir}/staged_bins", BINS_SCHEMA, n_buckets)
    query = staged.drain(final_bins(read_stream(spark, tables_dir, "intraday_returns")), lambda bins: bins, f"{out_dir}/_checkpoints/bins")
    open_bins(spark, tables_dir, staged.rows(), watermark(query)).write.parquet(tail_dir)

    tail = spark.read.schema(BINS_SCHEMA).parquet(tail_dir).withColumn(STAGE_BUCKET, bucket_of("companyid", n_buckets))
    new, last = staged.uncovered()
    changed = new.select(STAGE_BUCKET).unionByName(tail.select(STAGE_BUCKET)).distinct()
    bins = join_small(staged.rows().drop(STAGE_BATCH).unionByName(tail), changed, [STAGE_BUCKET], "left_semi", n_buckets)
    sums = cal.attach_ordinal(bins.select("companyid", "ts", "returns"), "ts", ORD) \
        .groupBy("companyid", ORD).agg(F.sum("returns").alias("returns"))
    overwrite_buckets(correlate_session_sums(sums, minutes, cal, SESSION_BINS), result_dir, n_buckets, time_col="ts")
    if last is not None:
        staged.cover(last)
    return result_dir


def stream_intraday_market_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Session correlations of five-minute company and market returns, from the streamed bins."""
    result_dir = run_intraday_market_correlation(spark, tables_dir, run_dir(spark, "stream_intraday_market_correlation"))
    return spark.read.schema("companyid bigint, ts timestamp_ntz, returns double, partition int").parquet(result_dir) \
        .drop("partition")


# ---- reference SQL (DuckDB) --------------------------------------------------

def _counting_ticks_sql() -> str:
    from panelcast.plans.intraday import INTRADAY_MARKET_CORRELATION_SQL

    plain = "t AS (SELECT DISTINCT tick_id, companyid, ts, returns FROM intraday_returns WHERE companyid IS NOT NULL)"
    counting = ("t AS (SELECT DISTINCT tick_id, companyid, ts, returns FROM intraday_returns WHERE companyid IS NOT NULL"
                " AND received_at <= time_bucket(INTERVAL 300 SECOND, ts) + INTERVAL 900 SECOND)")
    assert plain in INTRADAY_MARKET_CORRELATION_SQL
    return INTRADAY_MARKET_CORRELATION_SQL.replace(plain, counting)


def _late_refresh_sql() -> str:
    from panelcast.plans.jobs import REFRESH_CHANGED_BUCKETS_SQL
    return REFRESH_CHANGED_BUCKETS_SQL


def _na_fill_sql() -> str:
    from panelcast.plans.jobs import NA_FILL_CORRELATION_SQL
    return NA_FILL_CORRELATION_SQL


STREAM_INTRADAY_MARKET_CORRELATION_SQL = _counting_ticks_sql()
STREAM_LATE_RETURNS_REFRESH_SQL = _late_refresh_sql()
STREAM_NA_FILL_CORRELATION_SQL = _na_fill_sql()
