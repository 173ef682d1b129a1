"""The grade model on held-out ratings, and on rows without text or rating."""

from __future__ import annotations

from pyspark.sql import functions as F

from ovalrank.llm.quality_grades import grade_texts, train_grades
from tests.llm.odd_rows import documents, made_up_texts


def test_held_out_grades(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).otherwise(2).alias("grade")
    rated = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet").select("doc_id", grade)
    model = train_grades(docs, rated.where("doc_id % 4 > 0"), 3)
    kept = F.col("at_least")[1] >= 0.5
    held_out = grade_texts(docs.join(rated.where("doc_id % 4 = 0"), "doc_id"), model)
    shares = {r["grade"]: r["share"] for r in held_out.groupBy("grade").agg(F.avg(kept.cast("int")).alias("share")).collect()}
    assert shares[2] > 0.98 and shares[0] < 0.1 and shares[1] < 0.25
    assert (model.thresholds[1:] >= model.thresholds[:-1]).all()


def test_odd_rows(spark):
    docs = documents(spark, made_up_texts()).withColumn("expected_grade", F.lit("taken"))
    ratings = spark.createDataFrame([(0, 1), (3, 0), (6, None), (9, 7), (-5, 1)], "doc_id long, grade int")
    for rated in (ratings, ratings.limit(0)):
        model = train_grades(docs, rated, 2)
        rows = grade_texts(docs, model).collect()
        assert len(rows) == len(made_up_texts()) and all(0 <= r.expected_grade <= 1 for r in rows)
    assert grade_texts(docs.limit(0), model).count() == 0
