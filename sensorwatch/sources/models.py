"""Saved detector models: the production forest or autoencoder with its scaler."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from sensorwatch.operators.forest import Forest, collect_forest
from sensorwatch.session import model_path, write_table
from sensorwatch.sources.tables import read_table

MAX_WEIGHT_VALUES = 50_000_000


@dataclass
class SavedForest:
    model_id: int
    threshold: float
    feature_names: list[str]
    means: list[float]
    scales: list[float]
    forest: Forest


@dataclass
class SavedAutoencoder:
    model_id: int
    seq_len: int
    feature_names: list[str]
    means: list[float]
    scales: list[float]
    weights: dict[str, np.ndarray]


def production_model_row(spark: SparkSession, root: str, kind: str):
    rows = (
        read_table(spark, root, "detector_models")
        .filter((F.col("kind") == kind) & (F.col("stage") == "production"))
        .collect()
    )
    if len(rows) != 1:
        raise ValueError(f"expected one production {kind} model, found {len(rows)}")
    return rows[0]


def model_scaler(spark: SparkSession, root: str, model_id: int) -> tuple[list[str], list[float], list[float]]:
    rows = (
        read_table(spark, root, "feature_scalers")
        .filter(F.col("model_id") == model_id)
        .dropDuplicates(["feature_index"])
        .collect()
    )
    rows = sorted(rows, key=lambda r: r["feature_index"])
    return [r["feature_name"] for r in rows], [float(r["mean"]) for r in rows], [float(r["scale"]) for r in rows]


def load_production_forest(spark: SparkSession, root: str) -> SavedForest:
    """The production isolation forest with its scaler and threshold, loaded once."""
    m = production_model_row(spark, root, "isolation_forest")
    names, means, scales = model_scaler(spark, root, m["model_id"])
    nodes = read_table(spark, root, "forest_nodes").filter(F.col("model_id") == m["model_id"])
    forest = collect_forest(nodes, int(m["sample_size"]))
    return SavedForest(int(m["model_id"]), float(m["threshold"]), names, means, scales, forest)


def load_production_autoencoder(spark: SparkSession, root: str) -> SavedAutoencoder:
    """The production LSTM autoencoder with its scaler, loaded once."""
    m = production_model_row(spark, root, "lstm_autoencoder")
    names, means, scales = model_scaler(spark, root, m["model_id"])
    w = (
        read_table(spark, root, "autoencoder_weights")
        .filter(F.col("model_id") == m["model_id"])
        .dropDuplicates(["param_name"])
    )
    total = w.select(F.sum(F.size("values"))).first()[0] or 0
    if total > MAX_WEIGHT_VALUES:
        raise ValueError(f"autoencoder has {total} weights, more than {MAX_WEIGHT_VALUES}")
    weights = {
        r["param_name"]: np.asarray(r["values"], dtype=np.float64).reshape([int(d) for d in r["shape"]])
        for r in w.collect()
    }
    return SavedAutoencoder(int(m["model_id"]), int(m["seq_len"] or 48), names, means, scales, weights)


def load_fitted_forest(spark: SparkSession, folder: str) -> SavedForest:
    """A forest written by the fitting jobs: ``detector_model``, ``feature_scalers`` and ``forest_nodes`` in ``folder``."""
    from sensorwatch.operators.scaling import collect_scaler

    m = spark.read.parquet(f"{folder}/detector_model").first()
    names, means, scales = collect_scaler(spark.read.parquet(f"{folder}/feature_scalers"))
    forest = collect_forest(spark.read.parquet(f"{folder}/forest_nodes"), int(m["sample_size"]))
    return SavedForest(-1, float(m["threshold"]), names, means, scales, forest)


def load_named_forest(spark: SparkSession, name: str) -> SavedForest:
    """The fitted forest saved as ``name``; a KeyError tells that there is none."""
    try:
        return load_fitted_forest(spark, model_path(spark, name))
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        raise KeyError(f"no fitted forest is saved as {name!r}") from e


def save_production_forest(spark: SparkSession, root: str, folder: str) -> None:
    """Copy the production isolation forest of the tables in ``root`` to ``folder``, where ``load_fitted_forest`` reads it."""
    m = production_model_row(spark, root, "isolation_forest")
    for table in ("feature_scalers", "forest_nodes"):
        write_table(read_table(spark, root, table).filter(F.col("model_id") == m["model_id"]).drop("model_id").distinct(), f"{folder}/{table}")
    row = read_table(spark, root, "detector_models").filter(F.col("model_id") == m["model_id"])
    write_table(row.select("kind", "threshold", "contamination", "n_trees", "sample_size", "random_state"), f"{folder}/detector_model")


def record_stages(spark: SparkSession, name: str, stages: dict[str, str]) -> None:
    """Append one decision on the versions of model ``name``: the stage of each version, all as of now."""
    rows = spark.createDataFrame(list(stages.items()), "version string, stage string").withColumn("decided_ts", F.current_timestamp())
    rows.coalesce(1).write.mode("append").parquet(f"{model_path(spark, name)}/stages")


def load_staged_forest(spark: SparkSession, name: str, stage: str = "production") -> SavedForest:
    """The version of forest ``name`` that the newest decision put in ``stage``; a KeyError tells that there is none."""
    try:
        decisions = spark.read.parquet(f"{model_path(spark, name)}/stages")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        raise KeyError(f"no stages are recorded for {name!r}") from e
    newest = decisions.filter(F.col("stage") == stage).orderBy(F.desc("decided_ts")).first()
    if newest is None:
        raise KeyError(f"no version of {name!r} is in stage {stage!r}")
    return load_fitted_forest(spark, f"{model_path(spark, name)}/{newest['version']}")


def load_fitted_autoencoder(spark: SparkSession, folder: str) -> SavedAutoencoder:
    """An autoencoder written by the training jobs: ``detector_model``, ``feature_scalers`` and ``autoencoder_weights``."""
    from sensorwatch.operators.scaling import collect_scaler

    m = spark.read.parquet(f"{folder}/detector_model").first()
    names, means, scales = collect_scaler(spark.read.parquet(f"{folder}/feature_scalers"))
    weights = {
        r["param_name"]: np.asarray(r["values"], dtype=np.float64).reshape([int(d) for d in r["shape"]])
        for r in spark.read.parquet(f"{folder}/autoencoder_weights").collect()
    }
    return SavedAutoencoder(-1, int(m["seq_len"]), names, means, scales, weights)
