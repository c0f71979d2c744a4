"""Named reports on a run: faults of its input, what its store holds and the order of its export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.plans.correlation_job import read_result_csv, run_correlation_job
from panelcast.plans.jobs import MARKET_CORRELATION_JOB_SQL, N_BUCKETS_SQL, STORE_COMPANY_PANEL_SQL, store_company_panel
from panelcast.session import run_dir
from panelcast.sources.tables import load_company_returns, load_market_returns, read_table


def faulty_days(panel: DataFrame) -> DataFrame:
    """Company days of ``panel (companyid, date, returns)`` that would distort or blank a correlation.

    A day is listed if it has a null, NaN or infinite return, a repeated row,
    different finite returns, or falls on a weekend. Returns are compared as they
    are: null, NaN and each infinity are one value each, and 0.0 equals -0.0.
    """
    value = F.col("returns").cast("double")
    finite = F.coalesce(F.abs("returns") < float("inf"), F.lit(False))
    values = panel.select("companyid", "date", value.alias("returns")).groupBy("companyid", "date", "returns").agg(F.count("*").alias("n"))
    days = values.groupBy("companyid", "date").agg(
        F.sum("n").alias("row_count"), F.sum(F.when(finite, 0).otherwise(F.col("n"))).alias("non_finite"),
        (F.sum("n") - F.count("*")).alias("repeats"), F.count_if(finite).alias("finite_values")).withColumn("weekend", F.weekday("date") >= 5)
    return days.where("non_finite > 0 or repeats > 0 or finite_values > 1 or weekend")


def faulty_company_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every faulty company day of the raw extract."""
    return faulty_days(read_table(spark, tables_dir, "company_returns").withColumn("companyid", F.col("companyid").cast("long")))


def describe_store(stored: DataFrame) -> DataFrame:
    """What each bucket of a stored panel holds: its rows, and the files that they came from with their sizes."""
    rows = stored.groupBy("partition").agg(
        F.count_distinct("companyid").alias("companies"), F.count("*").alias("row_count"), F.count_if(F.col("returns").isNull()).alias("missing"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    files = (stored.select("partition", "_metadata.file_path", "_metadata.file_size").distinct()
             .groupBy("partition").agg(F.count("*").alias("files"), F.sum("file_size").alias("bytes")))
    return rows.join(files, "partition")


def stored_panel_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the dense company panel and describe its buckets."""
    return describe_store(store_company_panel(spark, tables_dir))


def with_position(lines: DataFrame) -> DataFrame:
    """Add ``position``, each line's place in the files that ``lines`` are read from, from 1 and in the order of the file names.

    Nothing is sorted: a task reads a piece of a file from top to bottom, so a line's
    place is its place in the piece plus the lines of all pieces before.
    """
    read = lines.select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.file_block_start").alias("_start"),
                        F.monotonically_increasing_id().alias("_line"))
    in_order = Window.orderBy("_file", "_start")
    pieces = (read.groupBy("_file", "_start").agg(F.min("_line").alias("_first"), F.count("*").alias("_n"))
              .withColumn("_before", F.sum("_n").over(in_order) - F.col("_n")).drop("_n"))
    return read.join(pieces, ["_file", "_start"]).select((F.col("_line") - F.col("_first") + F.col("_before") + 1).alias("position"), *lines.columns)


def market_correlation_export_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The correlation job's exported lines with their place in the export."""
    market = load_market_returns(spark, tables_dir, check=False)
    out = run_correlation_job(load_company_returns(spark, tables_dir), market, run_dir(spark, "market_correlation_export_order"))
    return with_position(read_result_csv(spark, out.csv_dir))


# ---- reference SQL (DuckDB) --------------------------------------------------

FAULTY_COMPANY_DAYS_SQL = """
SELECT companyid, date, count(*) AS row_count, count(*) - count(*) FILTER (isfinite(returns)) AS non_finite,
       count(*) - count(DISTINCT returns + 0.0) - (count(returns) < count(*))::INT AS repeats,
       count(DISTINCT returns + 0.0) FILTER (isfinite(returns)) AS finite_values, isodow(date) > 5 AS weekend
FROM company_returns GROUP BY companyid, date
HAVING non_finite > 0 OR repeats > 0 OR finite_values > 1 OR weekend
"""

STORED_PANEL_CONTENTS_SQL = f"""
SELECT partition, count(DISTINCT companyid) AS companies, count(*) AS row_count, count(*) - count(returns) AS missing,
       min(date) AS first_date, max(date) AS last_date
FROM ({STORE_COMPANY_PANEL_SQL}) GROUP BY partition
"""

MARKET_CORRELATION_EXPORT_ORDER_SQL = f"""
SELECT row_number() OVER (ORDER BY ((companyid % n) + n) % n, companyid, date) AS position, companyid, date, returns
FROM ({MARKET_CORRELATION_JOB_SQL}), (SELECT {N_BUCKETS_SQL} AS n)
"""
