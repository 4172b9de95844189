"""Daily delivery jobs: merge new exports into the readings' history, and score their lines in its context."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorwatch.operators.history import line_features, newest_versions
from sensorwatch.plans.exports import exports
from sensorwatch.plans.features import readings
from sensorwatch.plans.forest import score_with
from sensorwatch.session import new_output_path, write_once
from sensorwatch.sources import exports as X
from sensorwatch.sources.models import SavedForest, load_production_forest
from sensorwatch.sources.readings import series_rows


def load_lines(raw: DataFrame, out: str) -> DataFrame:
    """Write failing files with their reason and the typed lines of the others under ``out``; return the lines."""
    write_once(X.schema_check(raw).where("status = 'rejected'"), f"{out}/quarantine")
    return write_once(X.typed_rows(raw, extra=("received_ts",)), f"{out}/lines")


def merge_exports(readings_df: DataFrame, raw: DataFrame, out: str) -> DataFrame:
    """Write the history of ``readings_df`` and the files in ``raw`` under ``out``, which names this delivery.

    A rerun with the same ``out`` leaves the tables as they are.
    """
    return write_once(newest_versions(series_rows(readings_df), load_lines(raw, out)), f"{out}/history")


def telemetry_merge(spark: SparkSession, root: str) -> DataFrame:
    """Merge new exports into the readings: one current row per turbine and time, so that redeliveries count once."""
    return merge_exports(readings(spark, root), exports(spark, root), new_output_path(spark, "telemetry_merge"))


def score_exports(readings_df: DataFrame, raw: DataFrame, model: SavedForest, out: str) -> DataFrame:
    """Write a score and flag for each line that is the newest version of its time; both are null where a feature is missing.

    Only turbines with new lines are merged and featurised.
    """
    lines = load_lines(raw, out)
    context = series_rows(readings_df).join(lines.where("timestamp IS NOT NULL").select("turbine_id").distinct(), "turbine_id", "left_semi")
    series = write_once(newest_versions(context, lines), f"{out}/series")
    scored = score_with(line_features(series, model.feature_names), model.forest, model.feature_names, model.means, model.scales)
    return write_once(scored.select(
        "file_id", "line_no", "turbine_id", "timestamp",
        F.when(F.col("complete"), F.col("score")).alias("score"),
        F.when(F.col("complete"), (F.col("score") > model.threshold).cast("int")).alias("flag"),
    ), f"{out}/scores")


def exports_to_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score the lines of new exports with the production forest, their features taken in the context of each turbine's history."""
    return score_exports(readings(spark, root), exports(spark, root), load_production_forest(spark, root), new_output_path(spark, "exports_to_scores"))
