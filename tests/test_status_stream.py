"""The live turbine status must equal one pass over all readings, whatever the batches."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from sensorwatch import constants as K
from sensorwatch.operators.features import complete_condition
from sensorwatch.plans.features import all_series_features
from sensorwatch.plans.forest import score_with
from sensorwatch.sources.models import load_production_forest
from sensorwatch.streaming.status import run_status_stream


def one_pass(readings, model):
    last = Window.partitionBy("turbine_id").orderBy(F.desc("timestamp"), F.desc("reading_id"))
    rows = all_series_features(readings).withColumn("n", F.row_number().over(last)).where("n = 1")
    rows = rows.withColumn("complete", complete_condition(rows, K.MODEL_FEATURES))
    scored = score_with(rows, model.forest, model.feature_names, model.means, model.scales).collect()
    return {r.turbine_id: (r.reading_id, r.timestamp, round(r.score, 9) if r.complete else None, int(r.score > model.threshold) if r.complete else None) for r in scored}


def found(status):
    return {r.turbine_id: (r.reading_id, r.timestamp, None if r.score is None else round(r.score, 9), r.flag) for r in status.collect()}


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_batches_and_a_restart_give_the_result_of_one_pass(spark, data_dir, scratch, table):
    root = os.path.join(data_dir, table)
    model, readings = load_production_forest(spark, root), spark.read.parquet(f"{root}/scada_readings.parquet")
    folder = f"{scratch}/readings"
    # Files by checksum, so that most readings arrive after later ones of the same turbine.
    part = F.pmod(F.xxhash64("reading_id"), F.lit(3))
    for i in range(2):
        readings.where(part == i).coalesce(1).write.mode("append").parquet(folder)
    run_status_stream(spark, folder, "*.parquet", f"{scratch}/out", model, max_files_per_trigger=1)
    readings.where(part == 2).coalesce(1).write.mode("append").parquet(folder)
    status = run_status_stream(spark, folder, "*.parquet", f"{scratch}/out", model, max_files_per_trigger=1)
    assert found(status) == one_pass(readings, model)


def test_missing_power_is_skipped_in_frames_and_unscored_at_the_end(spark, data_dir, scratch):
    model = load_production_forest(spark, os.path.join(data_dir, "sf0.001"))
    rows = [(t * 100 + i, t, f"01 03 2024 00:{i:02d}", 8.0, None if (t, i) in {(1, 3), (2, 8)} else 900.0 + i, 1000.0) for t in (1, 2, 3) for i in range(1 if t == 3 else 9)]
    rows += [(400, 4, "31 02 2024 00:00", 8.0, 1.0, 1.0), (401, 1, "01 03 2024 00:05", 8.0, float("nan"), 1000.0)]
    readings = spark.createDataFrame(rows, "reading_id long, turbine_id long, date_time string, wind_speed_m_s double, lv_activepower_kw double, theoretical_power_curve_kwh double")
    readings.write.parquet(f"{scratch}/readings")
    status = found(run_status_stream(spark, f"{scratch}/readings", "*.parquet", f"{scratch}/out", model))
    assert status == one_pass(readings, model)
    assert status.keys() == {1, 2, 3} and status[2][0] == 208 and status[2][2:] == (None, None) == status[3][2:] == status[1][2:]
