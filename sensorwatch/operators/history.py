"""One current row per turbine and time from readings and newly received export lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorwatch import constants as K
from sensorwatch.operators.features import series_features
from sensorwatch.operators.scaling import complete_features

MEASURES = (K.WIND, K.POWER, K.THEORETICAL)
#: What makes one version newer than another, most important first. Readings have nulls in all but the last, so any line is newer.
NEWEST_BY = ("received_ts", "file_id", "line_no", "reading_id")


def newest_versions(readings: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per turbine_id and timestamp, with the newest version's measures and the number of versions.

    ``readings`` has reading_id, ``lines`` has file_id, line_no and the file's received_ts; both have turbine_id, a timestamp (rows
    without one are left out) and the measures. Lines are newer than readings, as they are not loaded yet. Versions that agree in all
    ids, which only repeated rows do, are told apart by their measures, so the order of loading never matters.
    """
    versions = readings.select("turbine_id", "timestamp", *MEASURES, "reading_id", F.lit(False).alias("is_line")).unionByName(
        lines.select("turbine_id", "timestamp", *MEASURES, "received_ts", "file_id", "line_no", F.lit(True).alias("is_line")),
        allowMissingColumns=True)
    newest = F.max(F.struct("is_line", *NEWEST_BY, *MEASURES))
    merged = versions.where("timestamp IS NOT NULL").groupBy("turbine_id", "timestamp").agg(newest.alias("v"), F.count("*").alias("n_versions"))
    return merged.select("turbine_id", "timestamp", *(f"v.{c}" for c in (*MEASURES, "reading_id", "file_id", "line_no")), "n_versions")


def line_features(series: DataFrame, features=K.MODEL_FEATURES) -> DataFrame:
    """Model features of the rows of ``newest_versions`` that come from a file, and whether all are present (``complete``).

    All rows count in the frames. The model does not use the day's wind, so no row looks back further than the hour's frame.
    """
    rows = series_features(series, long_rows=K.SHORT_FRAME_ROWS).where("file_id IS NOT NULL")
    return rows.select("file_id", "line_no", "turbine_id", "timestamp", *features, complete_features(rows, features).alias("complete"))
