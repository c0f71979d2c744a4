"""Connected components of an undirected graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def settled(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` and have Spark delete shuffle files that no table needs any more.

    Executors keep shuffle files until the driver's garbage collection finds them
    unused. A driver with free memory seldom collects, so a job of many steps would
    otherwise fill the executors' disks with the files of all its steps. ``rows``
    itself holds on to the files it was made from, so it is given up first; a caller
    that keeps a name for it keeps these files too.
    """
    kept = rows.checkpoint()
    del rows
    kept.sparkSession.sparkContext._jvm.System.gc()
    return kept


def _to_least(links: DataFrame) -> DataFrame:
    """Join each node's links with the least id among the node and its neighbours.

    The least id is aggregated before the join, so a node with very many links
    is combined map-side and its joined rows can be split over tasks.
    """
    least = links.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    return links.join(least, "node")


def components(links: DataFrame) -> DataFrame:
    """Label every node of ``links (a, b)`` with the smallest id reachable from it.

    Returns ``(id, component)`` for nodes that have a link to another node.
    Links are moved in turn from a node to its least neighbour, first for its
    larger and then for its smaller neighbours, until each component is a star
    around its smallest id. The number of rounds grows with the logarithm of the
    longest chain. Each round is checkpointed, so lost executors cost one round.
    """
    links = (links.where("a <> b")
             .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct())
    links = settled(links)
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("node").alias("id"), F.col("other").alias("component")).unionByName(
                links.select(F.col("other").alias("id"), F.col("other").alias("component"))).distinct()
        before = state
        both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        larger = (_to_least(both).where("other > node")
                  .select(F.col("other").alias("node"), F.col("least").alias("other")).distinct())
        smaller = _to_least(larger)
        links = settled(smaller.select(F.col("other").alias("node"), F.col("least").alias("other"))
                        .unionByName(smaller.select("node", F.col("least").alias("other")))
                        .where("node <> other").distinct())
