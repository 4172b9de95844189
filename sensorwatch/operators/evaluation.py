"""Time-aware evaluation of an anomaly score against labels.

* The precision-recall curve has one point per distinct score ``t`` for the rule
  "score >= t". Its running label counts are computed per (group, score bucket)
  with prefix sums of the bucket totals, so a curve with billions of distinct scores
  never sits in one task; buckets are the ranges of a range partitioning by score and
  only change how the work is split.
* Average precision is the step sum ``sum(pos_t / P * precision_t)``, ROC-AUC counts
  tied pairs one half, and the best F1 is ``2pr / (p + r + 1e-8)`` with the lowest
  threshold winning ties.
* Anomaly segments are maximal runs of label 1 within a series, found as islands of
  the running count of label-0 rows; a run reaching the series end is not a segment
  unless ``close_trailing`` is set. Point-adjusted F1 and detection latency are
  computed from per-segment aggregates, without joining segments back to rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorwatch.operators.series import index_series
from sensorwatch.session import reliable_checkpoint

F1_EPSILON = 1e-8
ROWS_PER_CURVE_BUCKET = 1_000_000
MAX_CURVE_BUCKETS = 4096


def _sum_window(partition: Sequence[str], order: Column) -> Window:
    return Window.partitionBy(*partition).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def score_curve(
    rows: DataFrame,
    group_cols: Sequence[str] = (),
    score_col: str = "score",
    label_col: str = "label",
    rows_per_bucket: int = ROWS_PER_CURVE_BUCKET,
) -> DataFrame:
    """One row per (group, distinct score): threshold, pos, neg, tp, fp, P, N.

    ``tp`` and ``fp`` count label-1 and label-0 rows scoring at least the threshold;
    ``P`` and ``N`` are the group's label totals.
    """
    g = list(group_cols)
    label = F.col(label_col)
    points = (
        rows.filter(F.col(score_col).isNotNull())
        .groupBy(*g, F.col(score_col).alias("threshold"))
        .agg(F.sum(F.when(label == 1, 1).otherwise(0)).cast("long").alias("pos"),
             F.sum(F.when(label == 1, 0).otherwise(1)).cast("long").alias("neg"))
    )
    points = reliable_checkpoint(points)  # read several times below
    stats = points.agg(F.count(F.lit(1)).alias("n"), F.sum("pos").alias("P"), F.sum("neg").alias("N")).first()
    n_points = stats["n"]
    n_buckets = max(1, min(MAX_CURVE_BUCKETS, math.ceil(n_points / max(1, rows_per_bucket))))
    desc = F.col("threshold").desc()
    if n_buckets == 1:
        w = _sum_window(g, desc)
        cum = points.withColumn("tp", F.sum("pos").over(w)).withColumn("fp", F.sum("neg").over(w))
    else:
        # Written, so that a lost executor cannot change which bucket a point is in.
        b = reliable_checkpoint(points.repartitionByRange(n_buckets, *g, desc).withColumn("_bucket", F.spark_partition_id()))
        totals = b.groupBy(*g, "_bucket").agg(F.sum("pos").alias("_bp"), F.sum("neg").alias("_bn"))
        before = Window.partitionBy(*g).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
        offsets = totals.select(
            *g, "_bucket",
            F.coalesce(F.sum("_bp").over(before), F.lit(0)).alias("_op"),
            F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_on"),
        )
        w = _sum_window([*g, "_bucket"], desc)
        cum = (
            b.withColumn("_rp", F.sum("pos").over(w))
            .withColumn("_rn", F.sum("neg").over(w))
            .join(offsets, on=[*g, "_bucket"])
            .select(*g, "threshold", "pos", "neg",
                    (F.col("_op") + F.col("_rp")).alias("tp"), (F.col("_on") + F.col("_rn")).alias("fp"))
        )
    if g:
        totals = points.groupBy(*g).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
        return cum.join(totals, on=g)
    return cum.withColumn("P", F.lit(stats["P"] or 0).cast("long")).withColumn("N", F.lit(stats["N"] or 0).cast("long"))


def with_curve_rates(curve: DataFrame) -> DataFrame:
    """Add precision, recall (NULL when P = 0) and the F1 used for threshold selection."""
    precision = F.col("tp") / (F.col("tp") + F.col("fp"))
    recall = F.try_divide(F.col("tp").cast("double"), F.col("P").cast("double"))
    out = curve.withColumn("precision", precision).withColumn("recall", recall)
    f1 = F.lit(2.0) * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall") + F.lit(F1_EPSILON))
    return out.withColumn("f1", F.coalesce(f1, F.lit(0.0)))


def ranking_metrics(curve: DataFrame, group_cols: Sequence[str] = (), null_without_both_classes: bool = True) -> DataFrame:
    """Per group: P, N, pr_auc, roc_auc, best_f1, best_threshold."""
    c = with_curve_rates(curve)
    best = F.max(F.struct(F.col("f1"), (-F.col("threshold")).alias("neg_t")))
    agg = c.groupBy(*group_cols).agg(
        F.first("P").alias("P"),
        F.first("N").alias("N"),
        F.sum(F.col("pos") * F.col("precision")).alias("_ap"),
        F.sum(F.col("pos") * (F.col("N") - F.col("fp") + F.col("neg") / F.lit(2.0))).alias("_roc"),
        best.alias("_best"),
    )
    p, n = F.col("P").cast("double"), F.col("N").cast("double")
    pr_auc = F.try_divide(F.col("_ap"), p)
    if null_without_both_classes:
        pr_auc = F.when(F.col("N") > 0, pr_auc)
    return agg.select(
        *group_cols,
        "P",
        "N",
        pr_auc.alias("pr_auc"),
        F.try_divide(F.col("_roc"), p * n).alias("roc_auc"),
        F.col("_best.f1").alias("best_f1"),
        (-F.col("_best.neg_t")).alias("best_threshold"),
    )


def flag_column(score: Column, threshold: Column, inclusive: bool = False) -> Column:
    """1 when the score is above the threshold (or at it, when ``inclusive``), else 0."""
    hit = score >= threshold if inclusive else score > threshold
    return F.when(hit, F.lit(1)).otherwise(F.lit(0))


class Evaluation:
    """Evaluation of one score column over a labeled series table.

    ``rows`` holds the series keys, the order columns, ``label`` and ``score``, plus
    the group columns when metrics are reported per group (the curve and threshold
    are then computed per group; segments always stay within one series). A ``threshold``
    found on other rows replaces the best one of these rows in all flags.

    The rows are indexed within their series once (position ``_idx`` and the running
    count of label-0 rows ``_zeros``, which identifies label-1 runs) and written as a
    reliable checkpoint; every metric is then an aggregation over that table.
    """

    def __init__(
        self,
        rows: DataFrame,
        group_cols: Sequence[str] = (),
        series_keys: Sequence[str] = ("turbine_id",),
        time_col: str = "timestamp",
        tiebreak: Sequence[str] = ("reading_id",),
        null_without_both_classes: bool = True,
        threshold: float | None = None,
    ):
        self.threshold = threshold
        self.group_cols = list(group_cols)
        self.series_keys = list(series_keys)
        self.time_col = time_col
        self.tiebreak = list(tiebreak)
        self.null_without_both_classes = null_without_both_classes
        self.rows = rows

    @cached_property
    def base(self) -> DataFrame:
        cols = list(dict.fromkeys([*self.group_cols, *self.series_keys, self.time_col, *self.tiebreak, "label", "score"]))
        # Indexing reads its input twice (bucket totals and ranks); keep the scored rows
        # for the one eager checkpoint instead of computing them twice.
        rows = self.rows.select(*cols).persist(StorageLevel.MEMORY_AND_DISK)
        indexed = index_series(
            rows, self.series_keys, self.time_col, self.tiebreak,
            totals={"_zeros": F.when(F.col("label") == 1, 0).otherwise(1)},
        )
        base = reliable_checkpoint(indexed)
        rows.unpersist()
        return base

    @cached_property
    def curve(self) -> DataFrame:
        return score_curve(self.base, self.group_cols)

    @cached_property
    def ranking(self) -> DataFrame:
        return ranking_metrics(self.curve, self.group_cols, self.null_without_both_classes)

    @cached_property
    def _pooled_ranking(self) -> dict:
        row = self.ranking.first()
        keys = ("P", "N", "pr_auc", "roc_auc", "best_f1", "best_threshold")
        return row.asDict() if row is not None else dict.fromkeys(keys)

    @property
    def best_threshold(self) -> float | None:
        """The threshold with the best F1 over all rows; the report reads the same metrics, so they are computed once."""
        return self._pooled_ranking["best_threshold"]

    def with_threshold(self) -> DataFrame:
        """Indexed rows with ``best_threshold``: the given threshold or else the group's best one."""
        if self.threshold is not None:
            return self.base.withColumn("best_threshold", F.lit(float(self.threshold)))
        if self.group_cols:
            return self.base.join(self.ranking.select(*self.group_cols, "best_threshold"), on=self.group_cols)
        return self.base.withColumn("best_threshold", F.lit(self._pooled_ranking["best_threshold"]).cast("double"))

    def flagged(self, inclusive: bool = False) -> DataFrame:
        """Indexed rows with ``flag`` = score above the group's best threshold."""
        t = self.with_threshold()
        return t.withColumn("flag", flag_column(F.col("score"), F.col("best_threshold"), inclusive))

    def label_runs(self, rows: DataFrame | None = None, *aggregates: Column) -> DataFrame:
        """Every maximal label-1 run of every series with its ``closed`` marker; needs no curve, as scores play no part."""
        keys = self.series_keys
        ends = self.base.groupBy(*keys).agg(F.max("_idx").alias("_series_last"))
        pos = F.col("_idx")
        runs = (
            (self.base if rows is None else rows).filter(F.col("label") == 1)
            .groupBy(*self.group_cols, *keys, "_zeros")
            .agg(
                F.min(pos).alias("start_idx"),
                (F.max(pos) + 1).alias("end_idx"),
                F.count(F.lit(1)).alias("length"),
                F.min_by(self.tiebreak[0], pos).alias("start_reading_id"),
                F.min_by(self.time_col, pos).alias("start_ts"),
                F.max_by(self.time_col, pos).alias("end_ts"),
                *aggregates,
            )
        )
        return runs.join(ends, on=keys).withColumn("closed", F.col("end_idx") <= F.col("_series_last")).drop("_series_last")

    def runs(self, inclusive: bool = False) -> DataFrame:
        """The label-1 runs with the number of flags in each and the position of the first."""
        first_flag = F.min(F.when(F.col("flag") == 1, F.col("_idx")))
        return self.label_runs(self.flagged(inclusive), F.sum("flag").alias("n_flagged"), first_flag.alias("first_flag_idx"))

    def segments(self, inclusive: bool = False, close_trailing: bool = False) -> DataFrame:
        """Anomaly segments with detection: detected, latency (rows to the first flag)."""
        r = self.runs(inclusive)
        if not close_trailing:
            r = r.filter(F.col("closed"))
        detected = F.col("n_flagged") > 0
        return r.withColumn("detected", detected).withColumn(
            "latency", F.when(detected, F.col("first_flag_idx") - F.col("start_idx"))
        )

    def adjusted_scores(self, inclusive: bool = False, close_trailing: bool = False) -> DataFrame:
        """Per group: n_segments, n_detected, tp, fp, fn, point_adjusted_f1, avg_detection_latency_steps."""
        g = self.group_cols
        r = self.runs(inclusive)
        seg = F.col("closed") if not close_trailing else F.lit(True)
        detected = F.col("n_flagged") > 0
        tp = F.when(seg, F.when(detected, F.col("length")).otherwise(0)).otherwise(F.col("n_flagged"))
        fn = F.when(seg, F.when(detected, 0).otherwise(F.col("length"))).otherwise(F.col("length") - F.col("n_flagged"))
        per_runs = r.groupBy(*g).agg(
            F.count_if(seg).alias("n_segments"),
            F.count_if(seg & detected).alias("n_detected"),
            F.sum(tp).alias("_tp"),
            F.sum(fn).alias("_fn"),
            F.avg(F.when(seg & detected, F.col("first_flag_idx") - F.col("start_idx"))).alias("_lat"),
        )
        flagged = self.flagged(inclusive)
        per_rows = flagged.groupBy(*g).agg(F.count_if((F.col("label") != 1) & (F.col("flag") == 1)).alias("fp"))
        if g:
            joined = per_rows.join(per_runs, on=g, how="left")
        else:
            # Both sides are single-row totals.
            joined = per_rows.withColumn("_one", F.lit(1)).join(
                F.broadcast(per_runs.withColumn("_one", F.lit(1))), on="_one", how="left"
            ).drop("_one")
        tp_c = F.coalesce(F.col("_tp"), F.lit(0)).cast("long")
        fn_c = F.coalesce(F.col("_fn"), F.lit(0)).cast("long")
        denom = F.lit(2) * tp_c + F.col("fp") + fn_c
        f1 = F.when(denom > 0, (F.lit(2.0) * tp_c) / denom).otherwise(F.lit(0.0))
        return joined.select(
            *g,
            F.coalesce(F.col("n_segments"), F.lit(0)).cast("long").alias("n_segments"),
            F.coalesce(F.col("n_detected"), F.lit(0)).cast("long").alias("n_detected"),
            tp_c.alias("tp"),
            F.col("fp").cast("long").alias("fp"),
            fn_c.alias("fn"),
            f1.alias("point_adjusted_f1"),
            F.coalesce(F.col("_lat"), F.lit(float("inf"))).alias("avg_detection_latency_steps"),
        )

    def report(self) -> DataFrame:
        """The six-metric time-aware report, one row per group."""
        g = self.group_cols
        rank = self.ranking.select(*g, "pr_auc", "roc_auc", "best_f1", "best_threshold")
        adj = self.adjusted_scores().select(*g, "point_adjusted_f1", "avg_detection_latency_steps")
        if g:
            return rank.join(adj, on=g)
        r = self._pooled_ranking
        return adj.select(
            F.lit(r["pr_auc"]).cast("double").alias("pr_auc"),
            F.lit(r["roc_auc"]).cast("double").alias("roc_auc"),
            F.lit(r["best_f1"]).cast("double").alias("best_f1"),
            F.lit(r["best_threshold"]).cast("double").alias("best_threshold"),
            "point_adjusted_f1",
            "avg_detection_latency_steps",
        )

    def point_adjust(self) -> DataFrame:
        """Row-level flags and point-adjusted flags (1 for every row of a detected segment)."""
        idx = self.flagged()
        keys = self.series_keys
        detected = (
            self.runs()
            .filter(F.col("closed") & (F.col("n_flagged") > 0))
            .select(*keys, "_zeros", F.lit(1).alias("_seg_hit"))
        )
        hits = idx.filter(F.col("label") == 1).join(detected, on=[*keys, "_zeros"], how="left")
        ones = hits.select(self.tiebreak[0], "flag",
                           F.when(F.col("_seg_hit") == 1, F.lit(1)).otherwise(F.col("flag")).alias("adjusted_flag"))
        zeros = idx.filter(F.col("label") != 1).select(self.tiebreak[0], "flag", F.col("flag").alias("adjusted_flag"))
        return ones.unionByName(zeros)
