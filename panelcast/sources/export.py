"""CSV export of results."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame


def export_csv(df: DataFrame, path: str, order_by: Sequence[str], columns: Sequence[str],
               single_file: bool = False) -> None:
    """Write ``columns`` of ``df`` as CSV with a header, ordered by ``order_by``.

    The sort is a range-partitioned global sort, so part files in name order
    hold consecutive, ordered runs of rows and are written in parallel; their
    concatenation (each part carries the header line) is the ordered result.
    ``single_file`` funnels everything through one task and is meant only for
    small results.
    """
    out = df.orderBy(*order_by).select(*columns)
    if single_file:
        out = out.coalesce(1)
    (out.write.mode("overwrite").option("header", True).option("dateFormat", "yyyy-MM-dd")
     .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss").csv(path))
