"""Quality rules rank documents that they weren't fitted on."""

from pyspark.sql import functions as F

from panelcast.llm.quality import STATISTICS, document_quality, fit, score, tree_rules, with_statistics


def test_held_out_documents(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet").where("quality is not null")
    found = document_quality(spark, sf001).where("held_out").join(labels, "doc_id")
    right, rows = found.agg(F.avg(((F.col("score") >= 0.5).cast("int") == F.col("quality")).cast("int")), F.count("*")).first()
    assert rows > 50 and right >= 0.9


def test_rules_are_the_paths_of_a_tree():
    printed = """DecisionTreeClassificationModel
  If (feature 2 <= 1.5)
   If (feature 0 <= 0.25)
    Predict: 0.0
   Else (feature 0 > 0.25)
    Predict: 1.0
  Else (feature 2 > 1.5)
   Predict: 1.0
"""
    low = (2, "<=", 1.5)
    assert tree_rules(printed) == [(low,), (low, (0, "<=", 0.25)), (low, (0, ">", 0.25)), ((2, ">", 1.5),)]


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "word"), (3, "word"), (None, "a b"), (4, "long line\n" * 100_000)]
    documents = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, statistics int")
    found = with_statistics(documents).collect()
    assert len(found) == 6 and all(len(r.statistics) == len(STATISTICS) for r in found)
    one_kind = fit(documents.withColumn("quality", F.lit(1)))
    assert with_statistics(documents).select(score(*one_kind).alias("s")).agg(F.min("s")).first()[0] > 0.9
    assert fit(documents.limit(0).withColumn("quality", F.lit(1))) == (0.0, {})
