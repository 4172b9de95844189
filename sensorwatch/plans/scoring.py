"""Request jobs: flatten payloads, quarantine unanswerable requests, score with the saved forest."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorwatch.operators.batch_scoring import score_record_arrays
from sensorwatch.plans.features import labeled_rows
from sensorwatch.plans.forest import fit_and_save
from sensorwatch.session import model_path, reliable_checkpoint
from sensorwatch.sources import requests as Q
from sensorwatch.sources.models import SavedForest, load_named_forest, load_production_forest
from sensorwatch.sources.tables import read_table


def json_records(spark: SparkSession, root: str) -> DataFrame:
    """One typed row per record of every request body that has a data array."""
    return Q.json_records(read_table(spark, root, "score_requests"))


def request_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Requests that cannot be fully answered, with the reason and counts."""
    return Q.request_status(read_table(spark, root, "score_requests")).filter(F.col("status") != "sound")


def answer_requests(requests: DataFrame, model: SavedForest) -> DataFrame:
    """Per request: anomaly flags and scores in record order (NULL arrays for unusable bodies)."""
    vectors = Q.record_vectors(requests, model.feature_names)
    return score_record_arrays(vectors, model.forest, model.means, model.scales, model.threshold)


def score_requests(spark: SparkSession, root: str) -> DataFrame:
    """Answer every scoring request with the production forest, loaded once."""
    model = load_production_forest(spark, root)
    return answer_requests(read_table(spark, root, "score_requests"), model)


def retrain_and_serve(spark: SparkSession, root: str, name: str | None = None) -> DataFrame:
    """Fit the forest on all labeled readings, save it as ``name``, and answer every request with the model of that name.

    A name can be used once; without one, a new name is made up.
    """
    name = name or f"isolation_forest-{uuid.uuid4().hex[:12]}"
    fit_and_save(reliable_checkpoint(labeled_rows(spark, root)), model_path(spark, name))
    model = load_named_forest(spark, name)
    answers = answer_requests(read_table(spark, root, "score_requests"), model)
    return answers.select(
        "request_id",
        F.coalesce(F.array_size("scores"), F.lit(0)).alias("n_records"),
        F.coalesce(F.array_size(F.array_compact("scores")), F.lit(0)).alias("n_scored"),
        "anomalies", "scores", F.lit(model.threshold).alias("threshold"),
    )
