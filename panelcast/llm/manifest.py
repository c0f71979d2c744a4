"""Merkle manifest of a table: one root digest, and a proof for every row.

Each source's rows form a tree in order of their ids; every three neighbours become
one digest until a single one is left. The sources' digests form a tree
of their own, whose last digest is the root.

A tree is worked off in superblocks of 6,561 neighbours. Going up, each superblock is
reduced to one node of the next stage. Going down, each superblock is cogrouped
with the path from it to the root, which is all it needs from outside: one task then
reduces it again, joins its inner proofs with the outer path and folds every row.
No task holds more than a superblock, however large a source is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from panelcast.operators.align import join_small
from panelcast.session import shared_dir

FAN_IN = 3
HEIGHT = 8  # levels within a superblock
SUPERBLOCK = FAN_IN**HEIGHT
_OUTER = "tree string, block long, left array<string>, right array<string>, subroot string"

_PROOF = "doc_id long, leaf string, subroot string, proof_sha256 string, folded_root string"
_RESULT = ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]


def leaf_digest(*columns: str) -> Column:
    """SHA-256 of the columns' values, each as its UTF-8 length, a colon and the value, or ``-`` if null."""
    texts = [F.col(c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _blocks(nodes: DataFrame) -> GroupedData:
    """The superblocks of a stage."""
    return nodes.groupBy("tree", F.expr(f"position div {SUPERBLOCK}").alias("block"))


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """Add ``position``, each row's place in its ``tree`` from 0, and ``n_nodes``, the tree's row count.

    Rows are sorted over all tasks. A row's place is its place in its part plus the
    rows that earlier parts hold of the same tree.
    """
    placed = (rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).checkpoint()
              .withColumn("_row", F.monotonically_increasing_id()).withColumn("_part", F.shiftright("_row", 33)))
    earlier = Window.partitionBy("tree").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy("tree", "_part").agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
              .withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
              .withColumn("n_nodes", F.sum("_n").over(Window.partitionBy("tree"))).drop("_n").checkpoint())
    return (join_small(placed, starts, ["tree", "_part"], "inner", starts.count())
            .withColumn("position", F.col("_row") - F.col("_first") + F.col("_before")).drop("_row", "_part", "_first", "_before"))


def _levels(nodes: pd.DataFrame) -> list[list[str]]:
    """The digests of a superblock, level by level; one that isn't alone in its tree rises by the full height."""
    remaining, height = int(nodes["n_nodes"].iloc[0]), 0
    while remaining > 1 and height < HEIGHT:
        remaining, height = -(-remaining // FAN_IN), height + 1
    found = [nodes["digest"].tolist()]
    for _ in range(height):
        below = found[-1]
        found.append([_digest("".join(below[i : i + FAN_IN])) for i in range(0, len(below), FAN_IN)])
    return found


def _siblings(levels: list[list[str]]) -> Iterator[tuple[list[str], list[str]]]:
    """For each node of a superblock, what stands left and right of it and of its parents, level by level."""
    for row in range(len(levels[0])):
        left, right = [], []
        for nodes in levels[:-1]:
            start = row - row % FAN_IN
            left.append("".join(nodes[start:row]))
            right.append("".join(nodes[row + 1 : start + FAN_IN]))
            row //= FAN_IN
        yield left, right


def _reduce(key: tuple, nodes: pd.DataFrame) -> pd.DataFrame:
    top = _levels(nodes.sort_values("position"))[-1][0]
    return pd.DataFrame([(*key, -(-int(nodes["n_nodes"].iloc[0]) // SUPERBLOCK), top)], columns=["tree", "position", "n_nodes", "digest"])


def _stages(nodes: DataFrame) -> list[DataFrame]:
    """``nodes`` and every further stage, up to the one with a single node per tree."""
    found = [nodes]
    while (found[-1].agg(F.max("n_nodes")).first()[0] or 0) > 1:
        nodes = found[-1].select("tree", "position", "n_nodes", "digest")
        found.append(_blocks(nodes).applyInPandas(_reduce, "tree string, position long, n_nodes long, digest string").checkpoint())
    return found


def _paths(nodes: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    """The path from every node of a superblock to the root, keyed as the block that it stands for."""
    nodes, above = nodes.sort_values("position"), outer.iloc[0]
    rows = [(tree, position, left + list(above["left"]), right + list(above["right"]), above["subroot"])
            for tree, position, (left, right) in zip(nodes["tree"], nodes["position"], _siblings(_levels(nodes)))]
    return pd.DataFrame(rows, columns=["tree", "block", "left", "right", "subroot"])


def _source_paths(nodes: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    """As ``_paths`` for the tree of sources: a node stands for the only block of its source's last stage."""
    nodes = nodes.sort_values("position")
    return _paths(nodes, outer).assign(tree=nodes["source"].to_numpy(), block=0, subroot=nodes["digest"].to_numpy())


def _proofs(leaves: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    """Each row's proof, and the root that follows from it and the row as found."""
    leaves, above = leaves.sort_values("position"), outer.iloc[0]
    proofs, folded = [], []
    for node, (left, right) in zip(leaves["found"], _siblings(_levels(leaves))):
        proof = [*zip(left, right), *zip(above["left"], above["right"])]
        for before, after in proof:
            node = _digest(before + node + after)
        proofs.append(_digest("".join(before + after for before, after in proof)))
        folded.append(node)
    return pd.DataFrame({"doc_id": leaves["doc_id"].astype("Int64"), "leaf": leaves["digest"], "subroot": above["subroot"], "proof_sha256": proofs, "folded_root": folded})


def _cogrouped(nodes: DataFrame, outer: DataFrame, function, schema: str) -> DataFrame:
    return _blocks(nodes).cogroup(outer.groupBy("tree", "block")).applyInPandas(function, schema)


def manifest(documents: DataFrame, found_text: str = "text") -> DataFrame:
    """Digests, proofs and a check of every row of ``documents (doc_id, source, lang, n_chars, text)``.

    Column ``found_text`` holds the text as it was found later; it is checked against
    the manifest of column ``text``. Returns ``doc_id``, ``leaf`` (the row's digest),
    ``subroot`` (its source's), ``root`` (the table's), ``proof_sha256`` (digest of
    all siblings on the way to the root), ``folded_root`` (what the found text and these
    siblings give) and ``verified`` (whether that is the root).

    Null fields have a digest of their own, unlike empty ones. Rows without a source
    form the first source. Rows that repeat a ``doc_id`` are leaves of their own, in order of their
    digests; rows without one come first. A table of one row has that row's digest
    as its root. An empty table gives an empty result. Other columns are ignored.
    """
    spark = documents.sparkSession
    shared_dir(spark)
    fields = ["doc_id", "source", "lang", "n_chars"]
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    leaves = numbered(documents.select(tree.alias("tree"), F.col("doc_id").cast("long").alias("doc_id"), leaf_digest(*fields, "text").alias("digest"),
                                       leaf_digest(*fields, found_text).alias("found")), "doc_id", "digest")
    in_source = _stages(leaves)
    sources = _stages(numbered(in_source[-1].select(F.lit("").alias("tree"), F.col("tree").alias("source"), "digest"), "source"))
    root = sources[-1].first()
    if root is None:
        return spark.createDataFrame([], f"{_PROOF}, root string, verified boolean").select(*_RESULT)

    outer = spark.createDataFrame([("", 0, [], [], None)], _OUTER)
    for stage in reversed(sources[1:]):
        outer = _cogrouped(stage, outer, _paths, _OUTER)
    outer = _cogrouped(sources[0], outer, _source_paths, _OUTER)
    for stage in reversed(in_source[1:]):
        outer = _cogrouped(stage, outer, _paths, _OUTER)
    proofs = _cogrouped(leaves, outer, _proofs, _PROOF).withColumn("root", F.lit(root.digest))
    return proofs.withColumn("verified", F.col("folded_root") == F.col("root")).select(*_RESULT)
