"""Near-equal shards by histogram sort.

Rows are ordered by a 63-bit key. Each round counts the exact bytes and rows
between candidate boundaries on all partitions and splits only the intervals that
are still too heavy, until the shard boundaries are within tolerance. Only these
counts reach the driver. Rows then move once, each to its interval, whose first
slot within the shard is known from the counts.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.session import shared_dir

TOLERANCE = 0.002  # heaviest interval left, as a share of a shard
SPLITS = 128  # new intervals per heavy one and round
KEY_BITS = 63


def sort_key() -> Column:
    """Order by the text's checksum, so that equal texts are neighbours, then by a hash of the id."""
    checksum = F.crc32(F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary"))
    return F.shiftleft(checksum, 31).bitwiseOR(F.shiftrightunsigned(F.xxhash64("doc_id"), 33))


def size_in_bytes() -> Column:
    """UTF-8 bytes of the text plus eight for the id."""
    return (F.coalesce(F.octet_length(F.col("text").cast("string")), F.lit(0)) + 8).cast("long")


def _interval(bounds: np.ndarray, key: str) -> Column:
    @F.pandas_udf("int")
    def number(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, keys.to_numpy(), "right"))

    return number(key)


def histogram(keys: DataFrame, shards: int) -> pd.DataFrame:
    """Intervals of ``keys (key, size)`` with their exact ``size`` and ``rows``, none heavier than the tolerance.

    An interval is named by its ``start``. It stays heavy only if all of it is one key.
    """
    found = pd.DataFrame({"start": [0], "width": [1 << KEY_BITS], "size": [None], "rows": [0]}, dtype=object)
    heavy = pd.Series([True])
    while heavy.any():
        split = [(s + w * i // SPLITS, w * (i + 1) // SPLITS - w * i // SPLITS) for s, w in zip(found.start[heavy], found.width[heavy]) for i in range(SPLITS)]
        new = pd.DataFrame([x for x in split if x[1]], columns=["start", "width"], dtype=object)
        edges = np.unique(np.array([x for pair in zip(new.start, new.start + new.width) for x in pair if x < 1 << KEY_BITS], np.int64))
        counted = keys.groupBy(_interval(edges, "key").alias("i")).agg(F.sum("size"), F.count("*")).collect()
        counts = {i: sums for i, *sums in counted}
        place = np.searchsorted(edges, np.array(list(new.start), np.int64), "right")
        new["size"], new["rows"] = ([counts.get(int(i), (0, 0))[k] for i in place] for k in range(2))
        found = pd.concat([found[~heavy], new[new["rows"] > 0]], ignore_index=True)
        if not len(found):
            break
        heavy = (found["size"] > max(1, found["size"].sum() * TOLERANCE / shards)) & (found.width > 1)
    return found.sort_values("start", ignore_index=True)


def shard(documents: DataFrame, shards: int) -> DataFrame:
    """Assign each of ``documents (doc_id, text)`` to one of ``shards`` shards of near-equal bytes.

    Adds ``size`` (bytes of the text plus eight), ``shard`` from 0 and ``slot``, the
    row's place in its shard from 0 without gaps. Equal texts are neighbours; a
    group heavier than a shard goes on in the next. Null texts count as empty.
    Repeated rows each get a slot. Input columns of these names are replaced.
    """
    shared_dir(documents.sparkSession)
    keyed = documents.withColumns({"size": size_in_bytes(), "_key": sort_key()})
    found = histogram(keyed.select(F.col("_key").alias("key"), "size").checkpoint(), shards)
    if not len(found):
        return documents.withColumns({"size": size_in_bytes(), "shard": F.lit(0), "slot": F.lit(0).cast("long")})
    sizes, rows = found["size"].to_numpy(np.int64), found["rows"].to_numpy(np.int64)
    middles = np.cumsum(sizes) - sizes / 2
    number = np.minimum((middles * shards / sizes.sum()).astype(int), shards - 1)
    before = np.cumsum(rows) - rows
    first_slots = before - before[np.searchsorted(number, number)]
    starts = found.start.to_numpy(np.int64)

    @F.pandas_udf("interval int, shard int, first long")
    def place(keys: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(starts, keys.to_numpy(), "right") - 1
        return pd.DataFrame({"interval": at, "shard": number[at], "first": first_slots[at]})

    inside = Window.partitionBy("_place.interval").orderBy("_key", "doc_id")
    return (keyed.withColumn("_place", place("_key"))
            .withColumn("slot", F.col("_place.first") + F.row_number().over(inside) - 1)
            .withColumn("shard", F.col("_place.shard")).drop("_key", "_place"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ``documents`` in 24 shards of near-equal bytes."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    checked = documents.withColumn("text_crc32", F.crc32(F.coalesce("text", F.lit("")).cast("binary")))
    return shard(checked, 24).select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
