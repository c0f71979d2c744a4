"""Sizing and assigning the buckets of the company store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COMPANIES_PER_BUCKET = 16


def bucket_count(df: DataFrame, key: str = "companyid", per_bucket: int = COMPANIES_PER_BUCKET) -> DataFrame:
    """One row: the exact number of distinct keys and ``max(1, floor(n / per_bucket))`` buckets."""
    n = F.count_distinct(F.col(key))
    return df.agg(n.alias("companies")).select(
        F.col("companies").cast("long").alias("companies"),
        F.greatest(F.lit(1), F.floor(F.col("companies") / per_bucket)).cast("int").alias("buckets"),
    )


def bucket_count_value(df: DataFrame, key: str = "companyid", per_bucket: int = COMPANIES_PER_BUCKET) -> int:
    """The bucket count as a number (one small aggregate job)."""
    return int(bucket_count(df, key, per_bucket).first()["buckets"])


def bucket_of(key: Column | str, n_buckets: int) -> Column:
    """``key mod n`` taken non-negative (``-3`` with 5 buckets gives 2)."""
    k = F.col(key) if isinstance(key, str) else key
    return F.pmod(k, F.lit(int(n_buckets))).cast("int")


def assign_buckets(df: DataFrame, n_buckets: int, key: str = "companyid") -> DataFrame:
    """One row per distinct key with its bucket in ``partition``."""
    return df.select(key).distinct().select(F.col(key), bucket_of(key, n_buckets).alias("partition"))
