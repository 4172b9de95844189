"""Isolation Forest jobs: feature vectors, scaler, fitting, scoring, thresholds and reports."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from sensorwatch import constants as K
from sensorwatch.functions.timeparse import utc_date
from sensorwatch.operators.evaluation import Evaluation, ranking_metrics, score_curve
from sensorwatch.operators.forest import Forest, collect_forest, fit_forest, forest_scores
from sensorwatch.operators.quantiles import approx_quantile_with_count, exact_quantile, grouped_quantile
from sensorwatch.operators.scaling import collect_scaler, feature_vector, fit_scaler, scaled_vector, complete_features
from sensorwatch.plans.features import labeled_rows
from sensorwatch.session import model_path, new_output_path, reliable_checkpoint, ship_package, write_table
from sensorwatch.sources.models import (SavedForest, load_fitted_forest, load_production_forest, model_scaler, production_model_row, record_stages,
                                        save_production_forest)


def feature_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten model features of each labeled reading as one ordered vector."""
    lab = labeled_rows(spark, root)
    return lab.filter(complete_features(lab)).select("reading_id", "turbine_id", "timestamp",
                                                     feature_vector().alias("features"))


def scaler_fit(spark: SparkSession, root: str) -> DataFrame:
    """Mean and population standard deviation (0 becomes 1) of each model feature."""
    return fit_scaler(labeled_rows(spark, root))


def scaler_transform(spark: SparkSession, root: str) -> DataFrame:
    """Every labeled reading's feature vector standardised by the scaler fitted on the same rows."""
    lab = reliable_checkpoint(labeled_rows(spark, root))
    names, means, scales = collect_scaler(fit_scaler(lab))
    return lab.select("reading_id", scaled_vector(names, means, scales).alias("scaled"))


def score_with(df: DataFrame, forest: Forest, names, means, scales) -> DataFrame:
    """Add ``mean_path_length`` and ``score`` under a forest and its scaler."""
    ship_package(df.sparkSession)
    udf = forest_scores(forest, means, scales, df.sparkSession.sparkContext)
    s = udf(*[F.col(n) for n in names])
    return df.withColumn("_s", s).withColumn("mean_path_length", F.col("_s.mean_path_length")).withColumn(
        "score", F.col("_s.score")).drop("_s")


def production_scores(spark: SparkSession, root: str, model: SavedForest | None = None, extra=()) -> DataFrame:
    model = model or load_production_forest(spark, root)
    lab = labeled_rows(spark, root, extra=tuple(extra))
    return score_with(lab, model.forest, model.feature_names, model.means, model.scales)


def iforest_score(spark: SparkSession, root: str) -> DataFrame:
    """Score of every labeled reading under the saved production isolation forest."""
    return production_scores(spark, root).select("reading_id", "mean_path_length", "score")


def score_records(spark: SparkSession, root: str) -> DataFrame:
    """Score and flag featurised readings with the production forest, its scaler and threshold."""
    model = load_production_forest(spark, root)
    s = production_scores(spark, root, model)
    return s.select("reading_id", "turbine_id", "score",
                    F.when(F.col("score") > F.lit(model.threshold), 1).otherwise(0).alias("flag"))


def contamination_flag(spark: SparkSession, root: str) -> DataFrame:
    """Flag rows scoring above the exact 95th percentile of all production-forest scores."""
    scores = reliable_checkpoint(production_scores(spark, root).select("reading_id", "score"))
    t = exact_quantile(scores, "score", 1.0 - K.CONTAMINATION)
    return scores.select("reading_id", "score", F.lit(t).cast("double").alias("threshold"),
                         F.when(F.col("score") > F.lit(t), 1).otherwise(0).alias("flag"))


def iforest_threshold_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 95th-percentile score cut-off within a small rank error, with its exact flag count."""
    scores = reliable_checkpoint(production_scores(spark, root).select("score"))
    return approx_quantile_with_count(scores, "score", 1.0 - K.CONTAMINATION)


def top_anomalies_per_site(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """For each wind farm, the ten labeled readings the production forest finds most anomalous."""
    s = production_scores(spark, root, extra=("site_code",))
    w = Window.partitionBy("site_code").orderBy(F.col("score").desc(), F.col("reading_id").asc())
    return (
        s.select("site_code", "reading_id", "turbine_id", "timestamp", "score")
        .withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("site_code", "rank", "reading_id", "turbine_id", "timestamp", "score")
    )


def forest_score_by_site_daily(spark: SparkSession, root: str) -> DataFrame:
    """Mean and 95th-percentile production-forest score per wind farm and UTC day."""
    s = production_scores(spark, root, extra=("site_code",)).select("site_code", utc_date("timestamp").alias("day"), "score")
    s = reliable_checkpoint(s)
    means = s.groupBy("site_code", "day").agg(F.avg("score").alias("mean_score"))
    p95 = grouped_quantile(s, ["site_code", "day"], "score", 0.95, width=0.001)
    return p95.join(means, ["site_code", "day"]).select(
        "site_code", "day", "n_rows", "mean_score", F.col("quantile").alias("p95_score"))


def feature_drift_daily(spark: SparkSession, root: str) -> DataFrame:
    """How far each day's model features lie from the statistics saved with the production forest."""
    model = production_model_row(spark, root, "isolation_forest")
    names, means, scales = model_scaler(spark, root, model["model_id"])
    daily = labeled_rows(spark, root).groupBy(utc_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.array(*(
            F.struct(F.lit(i).alias("feature_index"), F.lit(name).alias("feature_name"), F.avg(name).alias("mean"),
                     F.stddev_pop(name).alias("std"), F.lit(mean).alias("base"), F.lit(scale).alias("scale"))
            for i, (name, mean, scale) in enumerate(zip(names, means, scales))
        )).alias("features"),
    )
    return daily.selectExpr("day", "n_rows", "inline(features)").selectExpr(
        "day", "feature_index", "feature_name", "n_rows", "mean", "std", "(mean - base) / scale AS mean_shift", "std / scale AS scale_ratio")


def iforest_evaluation_report(spark: SparkSession, root: str) -> DataFrame:
    """Time-aware report of the production forest's scores against the rule labels."""
    s = production_scores(spark, root).select(
        "reading_id", "turbine_id", "timestamp", F.col("anomaly").alias("label"), "score")
    return Evaluation(s).report()


# Fitting ------------------------------------------------------------------------------


def fit_and_save(labeled: DataFrame, out: str, n_trees: int = K.FOREST_TREES,
                 sample_size: int = K.FOREST_SAMPLE_SIZE, seed: int = K.FOREST_SEED,
                 contamination: float = K.CONTAMINATION):
    """Fit scaler and forest on ``labeled``, score its rows, and save scaler, nodes and threshold.

    Returns (nodes, scores) where scores carries reading_id, turbine_id, timestamp,
    anomaly, score and flag.
    """
    spark = labeled.sparkSession
    scaler = write_table(fit_scaler(labeled), f"{out}/feature_scalers")
    names, means, scales = collect_scaler(scaler)
    vectors = labeled.select("reading_id", scaled_vector(names, means, scales).alias("features"))
    n = labeled.count()
    ship_package(spark)
    nodes_df, psi = fit_forest(vectors, n_trees=n_trees, sample_size=sample_size, seed=seed, n_rows=n)
    nodes = write_table(nodes_df, f"{out}/forest_nodes")
    forest = collect_forest(nodes, psi)
    scored = reliable_checkpoint(
        score_with(labeled.select("reading_id", "turbine_id", "timestamp", "anomaly", *names), forest, names, means, scales)
        .select("reading_id", "turbine_id", "timestamp", "anomaly", "score")
    )
    threshold = exact_quantile(scored, "score", 1.0 - contamination, n=n)
    model = spark.createDataFrame(
        [("isolation_forest", float(threshold), float(contamination), int(n_trees), int(psi), int(seed), json.dumps(names))],
        "kind string, threshold double, contamination double, n_trees int, sample_size int, random_state int, "
        "feature_names string",
    )
    write_table(model, f"{out}/detector_model")
    flagged = scored.withColumn("flag", F.when(F.col("score") > F.lit(threshold), 1).otherwise(0))
    return nodes, flagged


def iforest_fit(spark: SparkSession, root: str) -> DataFrame:
    """Fit the scaler and a 200-tree forest on the labeled vectors; save them with the threshold."""
    lab = reliable_checkpoint(labeled_rows(spark, root))
    nodes, _ = fit_and_save(lab, new_output_path(spark, "isolation_forest"))
    return nodes


def iforest_detection_run(spark: SparkSession, root: str) -> DataFrame:
    """Fit, score and flag every labeled row; save models, scores and the evaluation report."""
    lab = reliable_checkpoint(labeled_rows(spark, root))
    out = new_output_path(spark, "iforest_detection_run")
    _, flagged = fit_and_save(lab, out)
    scores = write_table(flagged.select("reading_id", "turbine_id", "timestamp", "anomaly", "score", "flag"),
                         f"{out}/scores")
    report = Evaluation(scores.select("reading_id", "turbine_id", "timestamp", F.col("anomaly").alias("label"), "score"))
    write_table(report.report(), f"{out}/evaluation_report")
    return scores.select("reading_id", "turbine_id", "anomaly", "score", "flag")


SPLIT_TIME = "2024-03-01 00:00:00"
_BACKTEST = ("split string, n_rows bigint, n_anomalies bigint, threshold double, pr_auc double, roc_auc double, point_adjusted_f1 double, "
             "avg_detection_latency_steps double")


def backtest(labeled: DataFrame, split_time: str = SPLIT_TIME) -> DataFrame:
    """Fit the forest and its threshold on the rows before ``split_time`` (UTC), then judge it on both sides of it.

    The threshold is the one with the best F1 on the earlier rows; later labels reach neither it nor the scores. Segments end
    with their split. Without earlier rows nothing can be fitted, and all but the counts is null.
    """
    spark = labeled.sparkSession
    labeled = reliable_checkpoint(labeled)
    early = F.col("timestamp") < F.to_timestamp(F.lit(split_time + "+00:00"))
    counts = {s: labeled.where(c).agg(F.count("*"), F.count_if(F.col("anomaly") == 1)).first() for s, c in (("train", early), ("test", ~early))}
    rows, threshold = [], None
    if counts["train"][0]:
        out = new_output_path(spark, "forest_backtest")
        _, train = fit_and_save(labeled.where(early), out)
        model = load_fitted_forest(spark, out)
        test = score_with(labeled.where(~early), model.forest, model.feature_names, model.means, model.scales)
        for split, scored in (("train", train), ("test", test)):
            if counts[split][0]:
                judged = Evaluation(scored.select("reading_id", "turbine_id", "timestamp", F.col("anomaly").alias("label"), "score"), threshold=threshold)
                if split == "train":
                    judged.threshold = threshold = judged.best_threshold
                r = judged.report().first()
                rows.append((split, *counts[split], threshold, r.pr_auc, r.roc_auc, r.point_adjusted_f1, r.avg_detection_latency_steps))
    elif counts["test"][0]:
        rows.append(("test", *counts["test"], None, None, None, None, None))
    return spark.createDataFrame(rows, _BACKTEST)


def forest_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Held-out evaluation of the isolation forest: fitted on the readings before March, judged on those before and after."""
    return backtest(labeled_rows(spark, root))


_PROMOTION = "model string, n_rows bigint, pr_auc double, roc_auc double, threshold double, n_flagged bigint, stage string"


def judge_forest(labeled: DataFrame, model: SavedForest) -> tuple[float | None, float | None, int]:
    """PR-AUC and ROC-AUC of the model's scores on ``labeled`` (null where a class is absent), and how many rows it flags."""
    scored = score_with(labeled, model.forest, model.feature_names, model.means, model.scales)
    scored = reliable_checkpoint(scored.select("score", F.col("anomaly").alias("label")))
    ranking = ranking_metrics(score_curve(scored)).first()
    return ranking["pr_auc"], ranking["roc_auc"], scored.where(F.col("score") > model.threshold).count()


def promote_forest(spark: SparkSession, labeled: DataFrame, root: str, name: str, split_time: str = SPLIT_TIME) -> DataFrame:
    """Fit a candidate on the rows before ``split_time`` (UTC), compare it with the production forest in ``root`` on the others, and promote the better.

    Both are saved as versions of model ``name``; ``load_staged_forest`` finds the promoted one by name and stage, also in later
    sessions. The candidate needs a higher PR-AUC: on a tie, or where it is null, the saved model stays. Without earlier rows
    there is no candidate.
    """
    labeled = reliable_checkpoint(labeled)
    early = F.col("timestamp") < F.to_timestamp(F.lit(split_time + "+00:00"))
    later, run = labeled.where(~early), uuid.uuid4().hex[:12]
    save_production_forest(spark, root, f"{model_path(spark, name)}/saved-{run}")
    models = {"saved": load_fitted_forest(spark, f"{model_path(spark, name)}/saved-{run}")}
    if not labeled.where(early).isEmpty():
        fit_and_save(labeled.where(early), f"{model_path(spark, name)}/candidate-{run}")
        models["candidate"] = load_fitted_forest(spark, f"{model_path(spark, name)}/candidate-{run}")
    n = later.count()
    found = {m: judge_forest(later, model) if n else (None, None, 0) for m, model in models.items()}
    ours, theirs = found["saved"][0], found.get("candidate", (None,))[0]
    best = "candidate" if ours is not None and theirs is not None and theirs > ours else "saved"
    stages = {m: "production" if m == best else "archived" for m in models}
    record_stages(spark, name, {f"{m}-{run}": stage for m, stage in stages.items()})
    return spark.createDataFrame(
        [(m, n, pr, roc, models[m].threshold, flagged, stages[m]) for m, (pr, roc, flagged) in found.items()], _PROMOTION)


def forest_promotion(spark: SparkSession, root: str, name: str | None = None) -> DataFrame:
    """Retrain the forest on the readings before March, compare it with the production model on the later ones, and promote the better.

    Without a ``name`` for the model, a new one is made up.
    """
    return promote_forest(spark, labeled_rows(spark, root), root, name or f"isolation_forest-{uuid.uuid4().hex[:12]}")
