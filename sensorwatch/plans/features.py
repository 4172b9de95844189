"""Ingest, feature and labelling jobs over the loaded SCADA readings.

Each job takes the session and the folder holding the tables, reads what it
needs and returns a DataFrame. Jobs whose purpose is to produce a table write it
under the session's output folder and return the table read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorwatch import constants as K
from sensorwatch.functions.timeparse import parse_logger_time, utc_date, utc_day_of_week, utc_hour, utc_month
from sensorwatch.operators.features import drop_incomplete, incomplete_columns, series_features, complete_condition
from sensorwatch.operators.labels import (
    deviation_rule,
    label_anomalies,
    negative_power_rule,
    rule_hits,
    sudden_drop_rule,
)
from sensorwatch.operators.quantiles import grouped_quantile
from sensorwatch.operators.series import long_series
from sensorwatch.session import new_output_path, write_table
from sensorwatch.sources import readings as R
from sensorwatch.sources.tables import read_table

FEATURE_TABLE_COLUMNS = [
    "reading_id",
    "turbine_id",
    "timestamp",
    K.WIND,
    K.POWER,
    K.THEORETICAL,
    *K.FEATURE_COLUMNS,
]
LABELED_TABLE_COLUMNS = [*FEATURE_TABLE_COLUMNS, "anomaly"]


def readings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "scada_readings")


def all_series_features(readings_df: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Feature columns on every parseable reading of every turbine, nothing dropped."""
    return series_features(R.series_rows(readings_df, extra), long=long_series(readings_df, ["turbine_id"], K.SERIES_ROWS))


def build_feature_table(readings_df: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """The feature table: all series rows with every feature present."""
    return drop_incomplete(all_series_features(readings_df, extra)).select(*FEATURE_TABLE_COLUMNS, *extra)


def build_labeled_table(readings_df: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """The feature table with the rule label."""
    return label_anomalies(build_feature_table(readings_df, extra)).select(*LABELED_TABLE_COLUMNS, *extra)


def labeled_rows(spark: SparkSession, root: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Labeled feature rows computed from the readings in ``root`` (not written)."""
    return build_labeled_table(readings(spark, root), extra)


# Per-reading columns -------------------------------------------------------------------


def power_deviation(spark: SparkSession, root: str) -> DataFrame:
    """Actual minus theoretical power for every reading."""
    r = readings(spark, root)
    return r.select("reading_id", (F.col(K.POWER) - F.col(K.THEORETICAL)).alias("power_deviation"))


def capacity_factor(spark: SparkSession, root: str) -> DataFrame:
    """Measured power over the 3,600 kW rated power, not clipped."""
    r = readings(spark, root)
    return r.select("reading_id", (F.col(K.POWER) / F.lit(K.RATED_POWER_KW)).alias("capacity_factor"))


def calendar_features(spark: SparkSession, root: str) -> DataFrame:
    """Hour, day of week (Sunday 1) and month of every reading's parsed UTC time."""
    r = readings(spark, root).select("reading_id", parse_logger_time("date_time").alias("ts"))
    return r.select(
        "reading_id", utc_hour("ts").alias("hour"), utc_day_of_week("ts").alias("day_of_week"), utc_month("ts").alias("month")
    )


def parse_timestamp(spark: SparkSession, root: str) -> DataFrame:
    """Every reading's logger text with its parsed timestamp."""
    return R.parsed_timestamps(readings(spark, root))


def unparsed_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine report of readings whose logger time cannot be parsed."""
    return R.unparsed_timestamps(readings(spark, root))


def timestamp_ties(spark: SparkSession, root: str) -> DataFrame:
    """Turbine times with several readings, telling redeliveries from conflicting values."""
    return R.timestamp_ties(readings(spark, root))


# Series windows, nothing dropped ----------------------------------------------------------


def _series_column(spark: SparkSession, root: str, name: str) -> DataFrame:
    return all_series_features(readings(spark, root)).select("reading_id", "turbine_id", "timestamp", name)


def rolling_power_mean(spark: SparkSession, root: str) -> DataFrame:
    """Mean power over each reading and the six before it in its turbine's series."""
    return _series_column(spark, root, "power_rolling_mean_1h")


def rolling_power_std(spark: SparkSession, root: str) -> DataFrame:
    """Sample standard deviation of power over the same seven-row frame."""
    return _series_column(spark, root, "power_rolling_std_1h")


def rolling_wind_mean(spark: SparkSession, root: str) -> DataFrame:
    """Mean wind over each reading and the 144 before it in its turbine's series."""
    return _series_column(spark, root, "wind_rolling_mean_24h")


def power_lag(spark: SparkSession, root: str) -> DataFrame:
    """Previous reading's power in the same turbine's series."""
    return _series_column(spark, root, "power_lag_1")


def power_delta(spark: SparkSession, root: str) -> DataFrame:
    """Change in power since the previous reading of the same turbine."""
    return _series_column(spark, root, "power_delta")


def drop_incomplete_report(spark: SparkSession, root: str) -> DataFrame:
    """Series rows the feature job drops, with the feature columns that were missing."""
    f = all_series_features(readings(spark, root))
    return f.filter(~complete_condition(f)).select(
        "reading_id", "turbine_id", "timestamp", incomplete_columns(f).alias("null_columns")
    )


# Tables -----------------------------------------------------------------------------------


def feature_engineering(spark: SparkSession, root: str) -> DataFrame:
    """Write the feature table (complete rows only) and return it."""
    table = build_feature_table(readings(spark, root))
    return write_table(table, new_output_path(spark, "feature_table"))


def labeled_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """Write the labeled feature table and return it: the ingest, feature and labelling job."""
    table = build_labeled_table(readings(spark, root))
    return write_table(table, new_output_path(spark, "labeled_feature_table"))


def rule_labels(spark: SparkSession, root: str) -> DataFrame:
    """Which readings look faulty, and by which rule."""
    return rule_hits(labeled_rows(spark, root))


def rule_fire_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per turbine: labeled rows, anomalies and how often each rule fires."""
    lab = labeled_rows(spark, root)
    return lab.groupBy("turbine_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("anomaly") == 1).alias("n_anomalies"),
        F.count_if(deviation_rule()).alias("n_deviation"),
        F.count_if(negative_power_rule()).alias("n_negative_power"),
        F.count_if(sudden_drop_rule()).alias("n_sudden_drop"),
    )


def site_daily_anomaly_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of rule-labelled anomalies per wind farm and UTC day."""
    lab = labeled_rows(spark, root, extra=("site_code",))
    return (
        lab.groupBy("site_code", utc_date("timestamp").alias("day"))
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("anomaly") == 1).alias("n_anomalies"))
        .withColumn("anomaly_rate", F.col("n_anomalies") / F.col("n_rows"))
    )


def telemetry_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per turbine, what its telemetry lacks: readable times, measures, and slots of the ten-minute cadence."""
    return R.quality_report(readings(spark, root), read_table(spark, root, "turbines"))


def energy_loss(readings_df: DataFrame) -> DataFrame:
    """Energy produced, expected and lost to rule-labelled anomalies, per turbine and UTC day.

    Of readings that share a turbine and time only the newest counts, in features and labels too. Each row stands for ten minutes.
    """
    newest = R.series_rows(readings_df).groupBy("turbine_id", "timestamp").agg(F.max_by(F.struct("reading_id", *R.MEASURES), "reading_id").alias("r"))
    rows = label_anomalies(drop_incomplete(series_features(newest.select("turbine_id", "timestamp", "r.*"))))
    lost = F.when(F.col("anomaly") == 1, F.greatest(F.col(K.THEORETICAL) - F.col(K.POWER), F.lit(0.0))).otherwise(0.0)
    return rows.groupBy("turbine_id", utc_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("anomaly") == 1).alias("n_fault_rows"),
        (F.sum(K.POWER) / 6).alias("produced_kwh"),
        (F.sum(K.THEORETICAL) / 6).alias("expected_kwh"),
        (F.sum(lost) / 6).alias("fault_loss_kwh"),
    )


def fault_energy_loss(spark: SparkSession, root: str) -> DataFrame:
    """What faults cost: energy produced, expected and lost to rule-labelled anomalies, per turbine and day."""
    return energy_loss(readings(spark, root))


def wind_bin(wind: Column) -> Column:
    """The largest multiple of 0.5 not above the wind; null if it is null, NaN or infinite."""
    # Beyond 2^52 every double is a multiple of 0.5, and twice its value may not fit a bigint.
    return F.when(F.abs(wind) < 2.0**52, F.floor(wind * 2) / 2).when(F.abs(wind) < float("inf"), wind)


def turbine_power_curve(spark: SparkSession, root: str) -> DataFrame:
    """Median power per turbine model and half metre per second of wind, a stand-in for a missing power curve."""
    models = read_table(spark, root, "turbines").where("model_code IS NOT NULL").select("turbine_id", "model_code")
    rows = labeled_rows(spark, root).withColumn("wind_bin", wind_bin(F.col(K.WIND))).where("wind_bin IS NOT NULL").join(models, "turbine_id")
    curve = grouped_quantile(rows, ["model_code", "wind_bin"], K.POWER, 0.5, width=1.0)
    return curve.withColumnRenamed("quantile", "median_power_kw")
