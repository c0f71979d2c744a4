"""Document fingerprints: all hashes of a text's character runs below a fixed threshold.

Every run of ``RUN`` characters is hashed, and each hash in the lowest ``KEPT`` of
the range stays. The same runs stay in every text, however long, so sketches of
parts merge into the sketch of the whole, and a short text's share in a very long
one can be estimated. With n hashes kept of two texts together, an estimate s has a
standard error of ``sqrt(s * (1 - s) / n)``: about 0.1 for texts of 20 words and
0.01 for those of 2,000. Runs of characters also serve scripts without spaces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RUN = 12
KEPT = 1 / 4
_LEAST, _RANGE = -(1 << 31), 1 << 32  # of Spark's 32-bit hash
_BELOW = int(_LEAST + KEPT * _RANGE)
_PIECE = 256  # characters of a text whose runs are hashed together


def _kept_hashes(piece: Column) -> Column:
    """All hashes of runs in ``piece`` that stay.

    In ASCII a character is a byte, and bytes are cut out at less cost than a pattern finds
    characters. The pattern also starts a run in the middle of a character beyond U+FFFF.
    """
    from_bytes = F.transform(F.sequence(F.lit(1), F.octet_length(piece) - (RUN - 1)),
                             lambda start: F.hash(F.substring(piece.cast("binary"), start, F.lit(RUN))))
    from_pattern = F.transform(F.regexp_extract_all(piece, F.lit(f"(?s)(?=(.{{{RUN}}}))"), F.lit(1)), lambda run: F.hash(run))
    return F.filter(F.when(F.octet_length(piece) == F.length(piece), from_bytes).otherwise(from_pattern), lambda h: h < _BELOW)


def with_sketch(rows: DataFrame, text: str, name: str) -> DataFrame:
    """Add the sketch of column ``text`` as the sorted array ``name`` of 32-bit hashes.

    A text none of whose hashes stay, as happens below about 30 characters, has one
    hash made of the whole text. Only null and the empty text have an empty sketch.
    """
    # Each piece also has the characters after it that its last runs reach into.
    pieces = F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{RUN},{_PIECE + RUN - 1}}})).{{1,{_PIECE}}}"), F.lit(1))
    whole = (F.lit(_LEAST) + F.pmod(F.hash(text), F.lit(_BELOW - _LEAST))).cast("int")
    # sort_array compares the numbers directly, array_sort by calling a function for each pair.
    kept = rows.withColumn(name, F.sort_array(F.array_distinct(F.flatten(F.transform(pieces, _kept_hashes)))))
    return kept.withColumn(name, F.when(F.coalesce(F.length(text), F.lit(0)) == 0, F.array().cast("array<int>"))
                           .when(F.size(name) == 0, F.array(whole)).otherwise(F.col(name)))


def likeness(one: str, two: str) -> Column:
    """Share of common runs among all runs of two texts, estimated; 1 if both are empty."""
    union = F.size(F.array_union(one, two))
    return F.when(union == 0, 1.0).otherwise(F.size(F.array_intersect(one, two)) / union)


def containment(part: str, whole: str) -> Column:
    """Share of the runs of ``part`` that ``whole`` has too, estimated; 1 if ``part`` is empty."""
    return F.when(F.size(part) == 0, 1.0).otherwise(F.size(F.array_intersect(part, whole)) / F.size(part))


def as_text(sketch: str) -> Column:
    """A sketch as text: its hashes in order, separated by spaces."""
    return F.array_join(F.col(sketch).cast("array<string>"), " ")


def with_ranges(documents: DataFrame, ranges: int) -> DataFrame:
    """Add ``range``, which rises with ``doc_id`` and splits the rows into parts of similar size."""
    bounds = documents.approxQuantile("doc_id", [i / ranges for i in range(1, ranges)], 0.25 / ranges)
    starts = F.array(*map(F.lit, sorted(set(bounds)))).cast("array<double>")
    return documents.withColumn("range", F.size(F.filter(starts, lambda start: start <= F.col("doc_id").cast("double"))).cast("long"))


def with_next(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of each document with ``next``, the text of the one with the next smaller id.

    After the smallest id comes the largest, so a single document is its own next
    one. A null text reads as empty; an empty table gives an empty result. Ids are cut
    into ranges of similar row count, so that no task puts most documents in order,
    and the first document of each range is joined to the last of the one before.
    """
    spark = documents.sparkSession
    documents = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ranged = with_ranges(documents, int(spark.conf.get("spark.sql.shuffle.partitions")))
    firsts = sorted((tuple(r) for r in ranged.groupBy("range").agg(F.max("doc_id")).collect()), reverse=True)
    following = [(r, firsts[(i + 1) % len(firsts)][1]) for i, (r, _) in enumerate(firsts)]
    after = spark.createDataFrame(following, "range long, doc_id long")
    heads = documents.join(F.broadcast(after), "doc_id").select("range", F.col("text").alias("head"))
    inside = Window.partitionBy("range").orderBy(F.desc("doc_id"))
    return (ranged.withColumn("next", F.lead("text").over(inside)).alias("own")
            .join(F.broadcast(heads.alias("after")), (F.col("own.range") == F.col("after.range")) & F.col("next").isNull(), "left")
            .select("doc_id", "own.text", F.coalesce("next", "head").alias("next")))


def compare_versions(rows: DataFrame) -> DataFrame:
    """Fingerprint ``text`` and its version ``edited``, and compare ``text`` with that and with ``next``.

    Returns ``doc_id``, ``n_chars``, ``edited_sha256``, both fingerprints as text,
    ``near_edited`` and ``near_next``. Texts may be empty but not null.
    """
    rows = rows.select("doc_id", F.length("text").cast("long").alias("n_chars"), "text", "next", "edited", F.sha2("edited", 256).alias("edited_sha256"))
    for text, sketch in (("text", "sketch"), ("next", "next_sketch"), ("edited", "edited_sketch")):
        rows = with_sketch(rows, text, sketch).drop(text)
    return rows.select("doc_id", "n_chars", "edited_sha256", as_text("sketch").alias("fingerprint"), as_text("edited_sketch").alias("edited_fingerprint"),
                       likeness("sketch", "edited_sketch").alias("near_edited"), likeness("sketch", "next_sketch").alias("near_next"))
