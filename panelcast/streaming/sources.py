"""Streaming reads of the input tables and event-time helpers."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.session import local_path
from panelcast.sources.tables import table_path

# Each micro-batch costs a fixed time, mostly for committing the state of every
# partition, so a batch takes many files. Its bytes bound the state it adds.
BATCH_BYTES = 256 << 20


def stream_path(tables_dir: str, name: str) -> str:
    """Path for a file stream over a table: the folder itself, or a glob for a single-file table."""
    path = table_path(tables_dir, name)
    local = local_path(path)
    if local is not None and os.path.isfile(local):
        return path[:-1] + "[t]"
    return path


def read_stream(spark: SparkSession, tables_dir: str, name: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Stream a Parquet table with its batch schema, about ``batch_bytes`` of files per micro-batch."""
    schema = spark.read.parquet(table_path(tables_dir, name)).schema
    return (spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
            .parquet(stream_path(tables_dir, name)))


def event_time(col: str) -> Column:
    """A wall-clock ``TIMESTAMP_NTZ`` as an event-time ``TIMESTAMP`` (read as UTC, independent of the session zone)."""
    micros = F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', `{col}`)")
    return F.timestamp_micros(micros)
