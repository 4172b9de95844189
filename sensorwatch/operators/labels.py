"""Rule-based fault labels: a reading is an anomaly when any of three rules fires."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorwatch import constants as K


def deviation_rule(limit: float = K.DEVIATION_LIMIT_KW) -> Column:
    """Power more than 500 kW below the power curve."""
    return F.col("power_deviation") < F.lit(limit)


def negative_power_rule(limit: float = K.NEGATIVE_POWER_LIMIT_KW) -> Column:
    """Measured power below -10 kW."""
    return F.col(K.POWER) < F.lit(limit)


def sudden_drop_rule(limit: float = K.SUDDEN_DROP_LIMIT_KW) -> Column:
    """Power fell by more than 1000 kW since the previous reading."""
    return F.col("power_delta") < F.lit(limit)


def anomaly_label() -> Column:
    """1 when any rule is true, else 0 (an unknown rule result counts as false)."""
    fired = F.coalesce(deviation_rule(), F.lit(False)) | F.coalesce(negative_power_rule(), F.lit(False)) | F.coalesce(
        sudden_drop_rule(), F.lit(False)
    )
    return F.when(fired, F.lit(1)).otherwise(F.lit(0))


def label_anomalies(features: DataFrame) -> DataFrame:
    """Add the integer ``anomaly`` label to a feature table."""
    return features.withColumn("anomaly", anomaly_label())


def rule_hits(labeled: DataFrame) -> DataFrame:
    """The labelled anomalies with the rules that fired on each."""
    return labeled.filter(F.col("anomaly") == 1).select(
        "reading_id",
        "turbine_id",
        "timestamp",
        F.coalesce(deviation_rule(), F.lit(False)).alias("deviation_rule"),
        F.coalesce(negative_power_rule(), F.lit(False)).alias("negative_power_rule"),
        F.coalesce(sudden_drop_rule(), F.lit(False)).alias("sudden_drop_rule"),
    )
