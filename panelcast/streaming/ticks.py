"""Streaming ingestion of the tick feed.

The feed is in delivery order: first deliveries arrive in ``received_at``
order, and a repeated delivery is an exact copy (same ``received_at``) that
may come later. A watermark on ``received_at`` therefore bounds the state of
the deduplication without ever dropping a first delivery, and a copy that
arrives after the watermark has passed is correctly dropped as a repeat.

Five-minute bins are final ``late_minutes`` after they end: a tick counts only
if it was delivered by then. The aggregation's watermark runs on the bin's
deadline (bin end + ``late_minutes``), lagging by one bin plus the allowed
lateness, so a bin is emitted once a tick delivered after its deadline has
been seen, when every tick that can count for it has arrived.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.frequency import FixedWidth
from panelcast.functions.values import finite_or_null
from panelcast.session import run_dir
from panelcast.sources.tables import load_ticks
from panelcast.streaming.sources import event_time, read_stream

DEDUP_DELAY = "1 hour"
BIN_SECONDS = 300
LATE_MINUTES = 10
BINS_SCHEMA = "companyid bigint, ts timestamp_ntz, returns double, ticks bigint"


def dedup_ticks(stream: DataFrame, delay: str = DEDUP_DELAY) -> DataFrame:
    """Keep the first delivery of each ``tick_id`` (state bounded by the watermark)."""
    s = stream.withColumn("__received", event_time("received_at")).withWatermark("__received", delay)
    return s.dropDuplicatesWithinWatermark(["tick_id"]).drop("__received")


def counting_ticks(stream: DataFrame, bin_seconds: int = BIN_SECONDS, late_minutes: int = LATE_MINUTES) -> DataFrame:
    """Ticks with a company, binned by ``ts``, delivered at most ``late_minutes`` after their bin ends."""
    freq = FixedWidth(bin_seconds)
    t = stream.where(F.col("companyid").isNotNull())
    t = t.withColumn("__bin_start", freq.label(freq.ordinal(F.col("ts"))))
    deadline = F.timestamp_add("SECOND", F.lit(bin_seconds + 60 * late_minutes), F.col("__bin_start"))
    t = t.withColumn("__deadline", deadline).where(F.col("received_at") <= F.col("__deadline"))
    return t.withColumn("__deadline_et", event_time("__deadline"))


def final_bins(stream: DataFrame, bin_seconds: int = BIN_SECONDS, late_minutes: int = LATE_MINUTES) -> DataFrame:
    """Per company and bin: sum of counting ticks' non-null returns and their number, emitted once final."""
    t = counting_ticks(stream, bin_seconds, late_minutes)
    delay = f"{bin_seconds + 60 * late_minutes + 60} seconds"
    t = t.withWatermark("__deadline_et", delay).dropDuplicates(["tick_id", "__deadline_et"])
    agg = t.groupBy("companyid", "__bin_start", "__deadline_et").agg(
        F.sum(finite_or_null("returns")).alias("returns"), F.count(F.lit(1)).alias("ticks"))
    return agg.select("companyid", F.col("__bin_start").alias("ts"), "returns", "ticks")


def batch_bins(ticks: DataFrame, bin_seconds: int = BIN_SECONDS, late_minutes: int = LATE_MINUTES) -> DataFrame:
    """The same bins computed from a static table (used to close bins still open when a bounded replay ends)."""
    t = counting_ticks(ticks, bin_seconds, late_minutes).dropDuplicates(["tick_id"])
    agg = t.groupBy("companyid", "__bin_start").agg(
        F.sum(finite_or_null("returns")).alias("returns"), F.count(F.lit(1)).alias("ticks"))
    return agg.select("companyid", F.col("__bin_start").alias("ts"), "returns", "ticks")


@dataclass
class StreamRun:
    output: str
    checkpoint: str
    tail: str | None = None

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """The stream's table: the sink's committed files, plus the bins closed at the end of a replay."""
        out = spark.read.schema(schema).parquet(self.output)
        if self.tail is not None:
            out = out.unionByName(spark.read.schema(schema).parquet(self.tail))
        return out


def run_tick_dedup(spark: SparkSession, tables_dir: str, out_dir: str) -> StreamRun:
    """Ingest the feed once (available-now trigger) into a Parquet table of distinct ticks."""
    run = StreamRun(f"{out_dir}/ticks", f"{out_dir}/_checkpoints/ticks")
    stream = dedup_ticks(read_stream(spark, tables_dir, "intraday_returns"))
    q = (stream.writeStream.format("parquet").option("checkpointLocation", run.checkpoint)
         .outputMode("append").trigger(availableNow=True).start(run.output))
    q.awaitTermination()
    return run


def stream_tick_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each tick of the feed once, as appended by the streaming ingestion."""
    run = run_tick_dedup(spark, tables_dir, run_dir(spark, "stream_tick_dedup"))
    schema = "tick_id bigint, companyid bigint, ts timestamp_ntz, returns double, received_at timestamp_ntz"
    return spark.read.schema(schema).parquet(run.output)


def watermark(query) -> str | None:
    """The watermark an ended query reached, as wall-clock text."""
    text = ((query.lastProgress or {}).get("eventTime") or {}).get("watermark")
    return text.replace("T", " ").replace("Z", "") if text else None


def open_bins(spark: SparkSession, tables_dir: str, emitted: DataFrame, after: str | None) -> DataFrame:
    """The bins that a stream has left open at the end of the feed, as they stand.

    Only ticks whose bin could still be open are read (the filter on ``ts``
    reaches the Parquet scan).
    """
    ticks = load_ticks(spark, tables_dir)
    if after is not None:
        lower = F.lit(after).cast("timestamp_ntz") - F.expr(f"INTERVAL {BIN_SECONDS + 60 * LATE_MINUTES + 3600} SECONDS")
        ticks = ticks.where(F.col("ts") >= lower)
    return batch_bins(ticks).join(emitted.select("companyid", "ts"), ["companyid", "ts"], "left_anti")


def run_intraday_bins(spark: SparkSession, tables_dir: str, out_dir: str, close_at_end: bool = True) -> StreamRun:
    """Stream final five-minute bins into a Parquet table; optionally list the bins still open when the feed ends.

    Each run has its own folder for these, so a later run in the same ``out_dir``
    goes on with the stream and counts every bin once.
    """
    run = StreamRun(f"{out_dir}/bins", f"{out_dir}/_checkpoints/bins", f"{out_dir}/tails/{uuid.uuid4().hex}" if close_at_end else None)
    bins = final_bins(read_stream(spark, tables_dir, "intraday_returns"))
    q = (bins.writeStream.format("parquet").option("checkpointLocation", run.checkpoint)
         .outputMode("append").trigger(availableNow=True).start(run.output))
    q.awaitTermination()
    if close_at_end:
        open_bins(spark, tables_dir, spark.read.schema(BINS_SCHEMA).parquet(run.output), watermark(q)).write.parquet(run.tail)
    return run


def stream_intraday_bins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final five-minute bins of counting ticks per company, as appended by the stream."""
    run = run_intraday_bins(spark, tables_dir, run_dir(spark, "stream_intraday_bins"))
    return run.read(spark, BINS_SCHEMA)


# ---- reference SQL (DuckDB) --------------------------------------------------

STREAM_TICK_DEDUP_SQL = """
SELECT DISTINCT tick_id, companyid, ts, returns, received_at FROM intraday_returns
"""

STREAM_INTRADAY_BINS_SQL = f"""
WITH t AS (SELECT DISTINCT tick_id, companyid, ts, returns, received_at FROM intraday_returns
           WHERE companyid IS NOT NULL),
b AS (SELECT *, time_bucket(INTERVAL {BIN_SECONDS} SECOND, ts) AS bin_start FROM t)
SELECT companyid, bin_start AS ts, sum(CASE WHEN isfinite(returns) THEN returns END) AS returns,
       count(*) AS ticks
FROM b WHERE received_at <= bin_start + INTERVAL {BIN_SECONDS + 60 * LATE_MINUTES} SECOND
GROUP BY companyid, bin_start
"""
