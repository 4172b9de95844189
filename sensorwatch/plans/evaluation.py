"""Evaluation jobs on the labeled feature table.

Without a trained model at hand, these jobs judge the stand-in score
``floor((theoretical_power_curve_kwh - power_rolling_mean_1h) / 10)``: power far
below the curve over the last hour scores high. It has many ties, which exercises
the tie rules of every metric. The detector jobs reuse the same ``Evaluation``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorwatch.operators.evaluation import Evaluation, with_curve_rates
from sensorwatch.plans.features import labeled_rows


def stand_in_score() -> Column:
    """Deficit of the curve's power over the 1-hour mean power, in 10 kW steps."""
    return F.floor((F.col("theoretical_power_curve_kwh") - F.col("power_rolling_mean_1h")) / F.lit(10.0)).cast("double")


def stand_in_rows(spark: SparkSession, root: str, extra: tuple[str, ...] = ()) -> DataFrame:
    lab = labeled_rows(spark, root, extra=extra)
    return lab.select("reading_id", "turbine_id", *extra, "timestamp", F.col("anomaly").alias("label"),
                      stand_in_score().alias("score"))


def stand_in_evaluation(spark: SparkSession, root: str, group_cols: tuple[str, ...] = (), extra: tuple[str, ...] = ()) -> Evaluation:
    return Evaluation(stand_in_rows(spark, root, extra=extra), group_cols=group_cols)


def pr_curve(spark: SparkSession, root: str) -> DataFrame:
    """Precision and recall of 'score >= t' at every distinct stand-in score, pooled over the fleet."""
    c = with_curve_rates(stand_in_evaluation(spark, root).curve)
    return c.select("threshold", "tp", "fp", "precision", "recall")


def average_precision(spark: SparkSession, root: str) -> DataFrame:
    """Average precision (step sum over the curve) of the stand-in score."""
    ev = Evaluation(stand_in_rows(spark, root), null_without_both_classes=False)
    return ev.ranking.select("pr_auc")


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """ROC-AUC of the stand-in score, ties counting one half."""
    return stand_in_evaluation(spark, root).ranking.select("roc_auc")


def best_f1_threshold(spark: SparkSession, root: str) -> DataFrame:
    """Highest F1 over the stand-in score's thresholds and the lowest threshold reaching it."""
    return stand_in_evaluation(spark, root).ranking.select("best_f1", "best_threshold")


def threshold_flags(spark: SparkSession, root: str) -> DataFrame:
    """Flag rows whose stand-in score is strictly above the best-F1 threshold."""
    return stand_in_evaluation(spark, root).flagged().select("reading_id", "score", "flag")


def anomaly_segments(spark: SparkSession, root: str) -> DataFrame:
    """Closed runs of rule-labelled anomalies per turbine as half-open row ranges."""
    seg = stand_in_evaluation(spark, root).label_runs().filter("closed")
    return seg.select("turbine_id", "start_idx", "end_idx", "length", "start_reading_id", "start_ts")


def point_adjust(spark: SparkSession, root: str) -> DataFrame:
    """Row flags and point-adjusted flags of the stand-in score."""
    return stand_in_evaluation(spark, root).point_adjust()


def point_adjusted_f1(spark: SparkSession, root: str) -> DataFrame:
    """F1 of the point-adjusted flags against the rule labels over all rows."""
    return stand_in_evaluation(spark, root).adjusted_scores().select("tp", "fp", "fn", "point_adjusted_f1")


def detection_latency(spark: SparkSession, root: str) -> DataFrame:
    """Mean rows from the start of each detected segment to its first flag."""
    adj = stand_in_evaluation(spark, root).adjusted_scores()
    return adj.select("n_segments", "n_detected", "avg_detection_latency_steps")


def evaluation_report(spark: SparkSession, root: str) -> DataFrame:
    """The six-metric time-aware report of the stand-in score, pooled over the fleet."""
    return stand_in_evaluation(spark, root).report()


def evaluation_report_by_turbine(spark: SparkSession, root: str) -> DataFrame:
    """The time-aware report computed separately for each turbine."""
    return stand_in_evaluation(spark, root, group_cols=("turbine_id",)).report()


def evaluation_report_by_site(spark: SparkSession, root: str) -> DataFrame:
    """The time-aware report computed separately for each wind farm."""
    return stand_in_evaluation(spark, root, group_cols=("site_code",), extra=("site_code",)).report()


def evaluation_modes(spark: SparkSession, root: str) -> DataFrame:
    """Point-adjusted F1 and latency by default, with trailing runs closed, and flagging at the threshold."""
    ev = stand_in_evaluation(spark, root)
    modes = [("default", False, False), ("close_trailing", False, True), ("inclusive", True, False)]
    parts = [
        ev.adjusted_scores(inclusive=inc, close_trailing=close).select(
            F.lit(name).alias("mode"), "n_segments", "point_adjusted_f1", "avg_detection_latency_steps"
        )
        for name, inc, close in modes
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def segment_detection(spark: SparkSession, root: str) -> DataFrame:
    """For each anomaly segment: whether the best-threshold flags detect it and after how many rows."""
    seg = stand_in_evaluation(spark, root).segments()
    return seg.select("turbine_id", "start_idx", "length", "start_ts", "end_ts", "detected", "latency")
