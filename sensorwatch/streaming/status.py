"""Live status of each turbine from the stream of its readings.

The model features of a turbine's newest reading depend on its seven newest readings at most, in
order of time. The stream keeps just those as state, so late readings still take their place among them,
while older ones can never matter again. Each batch first reduces its own rows the same way, before they are
shuffled. Every change of a status is appended to a Parquet sink with its version, and the newest version counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from sensorwatch import constants as K
from sensorwatch.functions.timeparse import utc_hour, utc_month
from sensorwatch.session import new_output_path, ship_package
from sensorwatch.sources.models import SavedForest, load_production_forest
from sensorwatch.sources.readings import series_rows
from sensorwatch.streaming.scoring import table_files, table_stream

KEPT_ROWS = K.SHORT_FRAME_ROWS + 1
_ROW = "timestamp timestamp, reading_id bigint, wind double, power double, theoretical double, has_power boolean"
_STATE = "version bigint, time array<bigint>, reading_id array<bigint>, wind array<double>, power array<double>, theoretical array<double>, has_power array<boolean>"
_STATUS = ("turbine_id bigint, version bigint, reading_id bigint, timestamp timestamp, wind_speed_m_s double, lv_activepower_kw double, "
           "theoretical_power_curve_kwh double, power_rolling_mean_1h double, power_rolling_std_1h double, power_lag_1 double")


def _newest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The newest rows of each turbine in each batch."""
    for batch in batches:
        turbine, time, reading = (batch.column(c).cast(pa.int64()).fill_null(-1).to_numpy() for c in ("turbine_id", "timestamp", "reading_id"))
        order = np.lexsort((reading, time, turbine))[::-1]
        first = np.flatnonzero(np.diff(turbine[order], prepend=turbine[order][:1] + 1)) if len(order) else order
        rank = np.arange(len(order)) - np.repeat(first, np.diff(np.append(first, len(order))))
        yield batch.take(pa.array(order[rank < KEPT_ROWS]))


def _frame(power: np.ndarray) -> tuple[float, float]:
    """Mean and sample deviation of a frame, NaN where they are undefined."""
    return (power.mean() if len(power) else np.nan), (power.std(ddof=1) if len(power) > 1 else np.nan)


def _update(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    columns = ["time", "reading_id", "wind", "power", "theoretical", "has_power"]
    version, *kept = state.get if state.exists else (0, *([] for _ in columns))
    rows = pd.DataFrame(dict(zip(columns, kept)))
    for part in parts:
        part = part.assign(time=part["timestamp"].astype("datetime64[us]").astype("int64"))[columns]
        rows = (pd.concat([rows, part]) if len(rows) else part).sort_values(["time", "reading_id"], kind="stable").tail(KEPT_ROWS)
    state.update((version + 1, *(rows[c].tolist() for c in columns)))
    last = rows.iloc[-1]
    power = rows["power"].to_numpy(float)
    mean, deviation = _frame(power[rows["has_power"].to_numpy(bool)])
    yield pd.DataFrame({
        "turbine_id": [key[0]], "version": [version + 1], "reading_id": [last["reading_id"]], "timestamp": pd.to_datetime([last["time"]], unit="us"),
        K.WIND: [last["wind"]], K.POWER: [last["power"]], K.THEORETICAL: [last["theoretical"]],
        "power_rolling_mean_1h": [mean], "power_rolling_std_1h": [deviation], "power_lag_1": [power[-2] if len(power) > 1 else np.nan],
    })


def status_changes(readings: DataFrame, model: SavedForest) -> DataFrame:
    """Each new version of a turbine's status: its newest reading, with score and flag under ``model``.

    Score and flag are null where one of the model's features is null or NaN. Readings without a readable time play no part.
    """
    spark = readings.sparkSession
    ship_package(spark)
    rows = series_rows(readings).where("turbine_id IS NOT NULL").select(
        F.col("turbine_id").cast("long"), "timestamp", F.col("reading_id").cast("long"), F.col(K.WIND).alias("wind"), F.col(K.POWER).alias("power"),
        F.col(K.THEORETICAL).alias("theoretical"), F.col(K.POWER).isNotNull().alias("has_power"))
    newest = rows.mapInArrow(_newest, f"turbine_id bigint, {_ROW}")
    status = newest.groupBy("turbine_id").applyInPandasWithState(_update, _STATUS, _STATE, "append", GroupStateTimeout.NoTimeout)
    power = F.col(K.POWER)
    features = status.withColumns({
        "power_deviation": power - F.col(K.THEORETICAL), "capacity_factor": power / K.RATED_POWER_KW, "power_delta": power - F.col("power_lag_1"),
        "hour": utc_hour("timestamp"), "month": utc_month("timestamp"),
    })
    shared = spark.sparkContext.broadcast((model.forest, np.array(model.means), np.array(model.scales)))

    def score(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        forest, means, scales = shared.value
        for part in parts:
            x = part[model.feature_names].to_numpy(float)
            known = ~np.isnan(x).any(axis=1)
            part["score"] = np.nan
            part.loc[known, "score"] = forest.score((x[known] - means) / scales)[1]
            yield part[["turbine_id", "version", "reading_id", "timestamp", "score"]]

    scored = features.mapInPandas(score, "turbine_id bigint, version bigint, reading_id bigint, timestamp timestamp, score double")
    return scored.withColumn("flag", F.when(F.col("score") > model.threshold, 1).when(F.col("score").isNotNull(), 0))


def run_status_stream(spark: SparkSession, folder: str, file_glob: str, out: str, model: SavedForest, max_files_per_trigger: int | None = None) -> DataFrame:
    """Take in every readings file available in ``folder`` and return the status of each turbine.

    Called again with the same ``out``, it goes on where it stopped, without losing or repeating a reading.
    """
    changes = status_changes(table_stream(spark, folder, file_glob, max_files_per_trigger), model)
    changes.writeStream.format("parquet").option("path", f"{out}/changes").option("checkpointLocation", f"{out}/_checkpoint").outputMode("append").trigger(
        availableNow=True).start().awaitTermination()
    newest = F.max_by(F.struct("reading_id", "timestamp", "score", "flag"), "version").alias("status")
    return spark.read.parquet(f"{out}/changes").groupBy("turbine_id").agg(newest).select("turbine_id", "status.*")


def turbine_status_stream(spark: SparkSession, root: str) -> DataFrame:
    """Newest reading of each turbine, scored and flagged by the production forest, kept up by a stream."""
    out = new_output_path(spark, "turbine_status")
    return run_status_stream(spark, *table_files(spark, root, "scada_readings"), out, load_production_forest(spark, root))
