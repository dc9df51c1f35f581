"""Learned scores are measured on held-out orders and reviews (area under the ROC curve)."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from martlet.plans import analytics as A
from martlet.functions.timecols import calendar_days


def _auc(df, score, label):
    return BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label).evaluate(df)


def test_late_delivery_scores_rank_late_orders_first(spark, sf001):
    scores = A.late_delivery_model(spark, sf001)
    orders = spark.read.parquet(f"{sf001}/shop_orders.parquet").where("order_id IS NOT NULL")
    labels = orders.groupBy("order_id").agg(
        calendar_days(F.min("order_estimated_delivery_date"), F.max("order_delivered_customer_date")).alias("d")
    ).select("order_id", (F.col("d") > 0).cast("double").alias("y"))
    rows = scores.join(labels, "order_id")
    assert rows.where("late_score < 0 OR late_score > 1").count() == 0
    assert _auc(rows, "late_score", "y") >= 0.70


def test_low_review_scores_rank_low_reviews_first(spark, sf001):
    scores = A.low_review_model(spark, sf001)
    labels = spark.read.parquet(f"{sf001}/reviews.parquet").select(
        "review_id", "order_id", (F.col("review_score") <= 2).cast("double").alias("y")).distinct()
    rows = scores.join(labels, ["review_id", "order_id"])
    assert _auc(rows, "low_score", "y") >= 0.62


def test_kmeans_segments_cover_every_person(spark, sf0001):
    seg = A.customer_kmeans_segments(spark, sf0001)
    persons = A.customer_value_by_person(spark, sf0001).where("last_purchase IS NOT NULL")
    assert seg.count() == persons.count()
    assert {r.segment for r in seg.select("segment").distinct().collect()} <= {0, 1, 2, 3}
