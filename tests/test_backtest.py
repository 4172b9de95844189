"""Held-out evaluation of the forest."""

import os

from pyspark.sql import functions as F

from sensorwatch.operators.evaluation import Evaluation
from sensorwatch.plans.features import labeled_rows
from sensorwatch.plans.forest import SPLIT_TIME, backtest


def test_later_labels_reach_neither_scores_nor_threshold(spark, data_dir):
    labeled = labeled_rows(spark, os.path.join(data_dir, "sf0.001"))
    late = F.col("timestamp") >= F.to_timestamp(F.lit(SPLIT_TIME))
    swapped = labeled.withColumn("anomaly", F.when(late, 1 - F.col("anomaly")).otherwise(F.col("anomaly")))
    one, two = ({r.split: r for r in backtest(x).collect()} for x in (labeled, swapped))
    assert one.keys() == two.keys() == {"train", "test"}
    assert one["train"] == two["train"] and one["test"].threshold == two["test"].threshold == one["train"].threshold
    assert abs(one["test"].roc_auc + two["test"].roc_auc - 1) < 1e-9  # equal scores, opposite labels
    assert one["test"].n_anomalies + two["test"].n_anomalies == one["test"].n_rows
    for r in one.values():
        assert 0 <= r.pr_auc <= 1 and 0 <= r.point_adjusted_f1 <= 1 and r.avg_detection_latency_steps >= 0


def test_without_earlier_rows_only_counts_are_known(spark, data_dir):
    labeled = labeled_rows(spark, os.path.join(data_dir, "sf0.001"))
    row, = backtest(labeled, "2000-01-01 00:00:00").collect()
    assert row.split == "test" and row.n_rows == labeled.count() and row[3:] == (None,) * 5
    assert backtest(labeled.limit(0)).collect() == []


def test_a_given_threshold_replaces_the_best_one(spark):
    # Labels 0 1 1 0 1: one closed segment (rows 1 and 2) and one still open at the end.
    rows = [(1, i, i, label, score) for i, (label, score) in enumerate([(0, 0.6), (1, 0.1), (1, 0.9), (0, 0.2), (1, 0.7)])]
    df = spark.createDataFrame(rows, "turbine_id long, reading_id long, timestamp long, label int, score double")
    r = Evaluation(df.withColumn("timestamp", F.timestamp_seconds("timestamp")), threshold=0.5).adjusted_scores().first()
    assert (r.n_segments, r.n_detected, r.tp, r.fp, r.fn, r.avg_detection_latency_steps) == (1, 1, 3, 1, 0, 1.0)
