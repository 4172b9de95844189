"""Export ingestion jobs: header checks, type inference, typed loading and labels from exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorwatch.operators.features import drop_incomplete, series_features
from sensorwatch.operators.labels import label_anomalies
from sensorwatch import constants as K
from sensorwatch.plans.features import turbine_power_curve, wind_bin
from sensorwatch.session import new_output_path, write_table
from sensorwatch.sources import exports as X
from sensorwatch.sources.tables import read_table


def exports(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "scada_exports")


def csv_scan(spark: SparkSession, root: str) -> DataFrame:
    """Per file and header field, the type a headed CSV read with inference would give."""
    return X.column_types(exports(spark, root))


def normalize_columns(spark: SparkSession, root: str) -> DataFrame:
    """Per file and header field, the standard column name."""
    return X.header_fields(exports(spark, root))


def export_schema_check(spark: SparkSession, root: str) -> DataFrame:
    """Per file, missing and colliding columns and whether it may be loaded; rejected files are recorded apart."""
    check = X.schema_check(exports(spark, root))
    write_table(check.filter(F.col("status") == "rejected"), new_output_path(spark, "export_quarantine"))
    return check


def load_exports(raw: DataFrame, out: str) -> DataFrame:
    """Write quarantined files and typed rows under ``out``; return the typed rows."""
    write_table(X.schema_check(raw).filter(F.col("status") == "rejected"), f"{out}/quarantine")
    return write_table(X.typed_rows(raw), f"{out}/rows")


def ingest_scada_exports(spark: SparkSession, root: str) -> DataFrame:
    """Load raw CSV exports into one typed row per data line; quarantine failing files."""
    return load_exports(exports(spark, root), new_output_path(spark, "scada_export_rows"))


def with_model_curve(rows: DataFrame, turbines: DataFrame, curve: DataFrame) -> DataFrame:
    """``rows`` with the theoretical power that ``curve`` gives for the turbine's model and the wind, null where it has none."""
    models = turbines.select("turbine_id", "model_code").dropDuplicates(["turbine_id"])
    expected = curve.select("model_code", "wind_bin", F.col("median_power_kw").alias(K.THEORETICAL))
    binned = rows.drop(K.THEORETICAL).withColumn("wind_bin", wind_bin(F.col(K.WIND))).join(models, "turbine_id", "left")
    return binned.join(expected, ["model_code", "wind_bin"], "left").select(rows.columns)


def recover_curveless_exports(spark: SparkSession, root: str) -> DataFrame:
    """Load the exports rejected for lacking the theoretical power, taken instead from the empirical curve of the turbine's model."""
    required = [c for c in K.REQUIRED_EXPORT_COLUMNS if c != K.THEORETICAL]
    rows = X.typed_rows(X.curveless(exports(spark, root)), required)
    curve = write_table(turbine_power_curve(spark, root), new_output_path(spark, "power_curve"))
    return write_table(with_model_curve(rows, read_table(spark, root, "turbines"), curve), new_output_path(spark, "recovered_export_rows"))


LABELED_EXPORT_COLUMNS = [
    "file_id", "line_no", "turbine_id", "timestamp", K.WIND, K.POWER, K.THEORETICAL, *K.FEATURE_COLUMNS, "anomaly",
]


def labels_from_rows(rows: DataFrame) -> DataFrame:
    """Series per turbine (timestamp, file_id, line_no), features, incomplete rows dropped, rule label."""
    series = rows.filter(F.col("timestamp").isNotNull()).select(
        "file_id", "line_no", "turbine_id", "timestamp", K.WIND, K.POWER, K.THEORETICAL)
    feats = series_features(series, keys=("turbine_id",), time_col="timestamp", tiebreak=("file_id", "line_no"))
    return label_anomalies(drop_incomplete(feats)).select(*LABELED_EXPORT_COLUMNS)


def exports_to_labels(spark: SparkSession, root: str) -> DataFrame:
    """From raw CSV exports to the labeled feature table."""
    out = new_output_path(spark, "exports_to_labels")
    rows = load_exports(exports(spark, root), out)
    return write_table(labels_from_rows(rows), f"{out}/labeled_features")
