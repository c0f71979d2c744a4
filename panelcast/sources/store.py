"""The bucketed Parquet store of dense panels.

Layout: ``<store>/partition=<b>/part-*.parquet`` (Hive-style), where ``b`` is
the company id modulo the bucket count, plus a small ``_manifest`` folder
written after the data that states what the store was made from. Spark skips ``_``-prefixed entries when it scans the
store, and a store without a manifest is incomplete (an interrupted run).

Writes are rebalanced on the bucket column, so adaptive execution splits a
bucket holding a hot company over several tasks and merges small ones, and
rows are sorted by company and time inside each file, so a lookup of one
company reads one bucket directory and can skip row groups by statistics.

A store that is to be refreshed also keeps the rows it was made from, in a ``_source``
folder laid out by bucket and batch. A refresh then reads those of the changed buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from panelcast.operators.align import join_small
from panelcast.operators.buckets import bucket_of

MANIFEST = "_manifest"
SOURCE = "_source"
BATCH_COL = "batch"
BUCKET_COL = "partition"
MANIFEST_SCHEMA = "buckets int, source_rows long, source_checksum string, settings string, complete boolean"


def fingerprint(df: DataFrame, cols: list[str] | None = None) -> tuple[int, str]:
    """Order-independent row count and checksum of a DataFrame's rows; those of two sets of rows add up to that of their union."""
    kinds = dict(df.dtypes)
    h = F.xxhash64(*[F.col(c).cast("double") if kinds[c] == "float" else F.col(c) for c in cols or df.columns]).cast("decimal(38,0)")
    row = df.agg(F.count(F.lit(1)).alias("n"), F.sum(h).alias("s")).first()
    return int(row["n"]), str(row["s"] if row["s"] is not None else 0)


def _prepare(panel: DataFrame, n_buckets: int, key: str, time_col: str) -> DataFrame:
    return (panel.withColumn(BUCKET_COL, bucket_of(key, n_buckets))
            .hint("rebalance", BUCKET_COL)
            .sortWithinPartitions(BUCKET_COL, key, time_col))


def write_manifest(spark: SparkSession, store_dir: str, n_buckets: int, source: tuple[int, str], settings: str,
                   complete: bool = True) -> None:
    """State what the store holds: its bucket count, the rows it was made from and how they were filled."""
    (spark.createDataFrame([(int(n_buckets), *source, settings, complete)], MANIFEST_SCHEMA)
     .coalesce(1).write.mode("overwrite").json(f"{store_dir}/{MANIFEST}"))


def read_manifest(spark: SparkSession, store_dir: str):
    """The store's manifest row, or None if its first write never ended. A refresh that broke off isn't ``complete``."""
    try:
        rows = spark.read.schema(MANIFEST_SCHEMA).json(f"{store_dir}/{MANIFEST}").collect()
    except AnalysisException:
        return None
    return rows[0] if rows else None


def holds(manifest, source: tuple[int, str], settings: str) -> bool:
    """Whether a store is complete and was made from these rows with these settings."""
    return (manifest is not None and bool(manifest["complete"]) and manifest["settings"] == settings
            and (manifest["source_rows"], manifest["source_checksum"]) == source)


def begin_refresh(spark: SparkSession, store_dir: str) -> None:
    """Mark the store incomplete before its buckets change; ``write_manifest`` ends the refresh."""
    old = read_manifest(spark, store_dir)
    write_manifest(spark, store_dir, old["buckets"], (old["source_rows"], old["source_checksum"]), old["settings"], False)


def write_store(panel: DataFrame, store_dir: str, n_buckets: int, key: str = "companyid", time_col: str = "date",
                source: tuple[int, str] = (-1, ""), settings: str = "") -> None:
    """Replace the whole store with ``panel`` split into ``n_buckets`` buckets.

    Overwrite mode removes every bucket of the previous run, so a rerun with
    fewer companies leaves nothing stale; buckets no company falls in simply
    have no directory. The manifest is written last and marks the store complete.
    """
    spark = panel.sparkSession
    _prepare(panel, n_buckets, key, time_col).write.mode("overwrite").partitionBy(BUCKET_COL).parquet(store_dir)
    write_manifest(spark, store_dir, n_buckets, source, settings)


def overwrite_buckets(panel: DataFrame, store_dir: str, n_buckets: int, key: str = "companyid",
                      time_col: str = "date") -> None:
    """Replace only the buckets present in ``panel``; every other bucket's files stay untouched.

    Uses dynamic partition overwrite, so Spark deletes and rewrites just the
    ``partition=<b>`` directories that receive rows.
    """
    (_prepare(panel, n_buckets, key, time_col).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(BUCKET_COL).parquet(store_dir))


def write_source(rows: DataFrame, store_dir: str, n_buckets: int, batch: int = 0, key: str = "companyid") -> None:
    """Keep source rows beside the store. A batch that is written again replaces its rows in the buckets it falls in."""
    (rows.select(key, "date", F.col("returns").cast("double")).withColumn(BUCKET_COL, bucket_of(key, n_buckets)).withColumn(BATCH_COL, F.lit(int(batch))).hint("rebalance", BUCKET_COL)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BUCKET_COL, BATCH_COL).parquet(f"{store_dir}/{SOURCE}"))


def keeps_source(spark: SparkSession, store_dir: str) -> bool:
    """Whether the rows that the store was made from are kept beside it."""
    try:
        spark.read.parquet(f"{store_dir}/{SOURCE}")
        return True
    except AnalysisException:
        return False


def read_source(spark: SparkSession, store_dir: str, buckets: DataFrame, n_buckets: int) -> DataFrame:
    """The kept source rows of ``buckets (partition)``; folders of other buckets aren't read."""
    rows = spark.read.schema(f"companyid bigint, date date, returns double, {BUCKET_COL} int, {BATCH_COL} int").parquet(f"{store_dir}/{SOURCE}")
    # Spark prunes folders at run time only by a side that a filter narrows, hence the bound.
    chosen = buckets.where(F.col(BUCKET_COL) < n_buckets).distinct()
    return join_small(rows, chosen, [BUCKET_COL], "left_semi", n_buckets).drop(BUCKET_COL, BATCH_COL)


def read_store(spark: SparkSession, store_dir: str, schema: str = "companyid bigint, date date, returns float, partition int") -> DataFrame:
    """Scan the whole store; filters on ``partition`` prune bucket directories."""
    return spark.read.schema(schema).parquet(store_dir)


def read_company(spark: SparkSession, store_dir: str, companyid: int, n_buckets: int, key: str = "companyid",
                 schema: str = "companyid bigint, date date, returns float, partition int") -> DataFrame:
    """One company's stored rows, reading only the bucket that holds it."""
    b = int(companyid) % int(n_buckets)
    return (read_store(spark, store_dir, schema)
            .where((F.col(BUCKET_COL) == F.lit(b)) & (F.col(key) == F.lit(int(companyid)))))
