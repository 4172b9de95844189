import json
import os

import numpy as np
import pytest

from sensorwatch import constants as K
from sensorwatch.plans import scoring
from sensorwatch.sources import requests as Q
from sensorwatch.sources.models import load_production_forest
from sensorwatch.streaming.scoring import run_scoring_stream

# A made-up featurised reading in the documented request format.
SAMPLE = {"wind_speed_m_s": 11.4, "lv_activepower_kw": 1975, "theoretical_power_curve_kwh": 2130,
          "power_deviation": -155, "capacity_factor": 0.55, "power_rolling_mean_1h": 1890,
          "power_rolling_std_1h": 65, "power_delta": 35, "hour": 5, "month": 11}


def _bodies(spark):
    reordered = dict(reversed(list(SAMPLE.items())))
    extra = {**SAMPLE, "status": "ok"}
    missing = {k: v for k, v in SAMPLE.items() if k != "hour"}
    text = {**SAMPLE, "power_delta": "n/a"}
    nulled = {**SAMPLE, "month": None}
    bodies = [
        json.dumps({"data": [SAMPLE, reordered, extra]}),
        json.dumps({"data": [missing, SAMPLE, text, nulled, 5]}),
        json.dumps({"data": []}),
        json.dumps({"records": [SAMPLE]}),
        "null",
        '{"data": [{"wind_speed_m_s": 1',
        json.dumps({"data": [{**SAMPLE, "Hour": 3, "hour": 14}]}),
    ]
    return spark.createDataFrame([(i + 1, "test-client", b) for i, b in enumerate(bodies)],
                                 "request_id long, client_id string, body string")


def test_records_and_status(spark):
    req = _bodies(spark)
    recs = Q.json_records(req).orderBy("request_id", "position").toPandas()
    assert recs.groupby("request_id").size().to_dict() == {1: 3, 2: 5, 7: 1}
    first = recs[recs.request_id == 1]
    assert (first[K.MODEL_FEATURES].to_numpy() == np.array([list(map(float, SAMPLE.values()))] * 3)).all()
    second = recs[recs.request_id == 2].reset_index(drop=True)
    assert np.isnan(second.loc[0, "hour"]) and np.isnan(second.loc[2, "power_delta"])
    assert np.isnan(second.loc[3, "month"]) and second.loc[4, K.MODEL_FEATURES].isna().all()
    status = {r["request_id"]: (r["status"], r["n_records"], r["n_incomplete"])
              for r in Q.request_status(req).collect()}
    assert status == {1: ("sound", 3, 0), 2: ("incomplete", 5, 4), 3: ("empty", 0, 0), 4: ("no_data", 0, 0),
                      5: ("no_data", 0, 0), 6: ("malformed", 0, 0), 7: ("sound", 1, 0)}


def test_the_last_value_of_a_repeated_key_counts(spark):
    twice = json.dumps({"data": [SAMPLE]}).replace('"hour": 5', '"hour": 9, "hour": 5')
    bodies = [twice, '{"data": [1], "data": []}', '{"data": [NaN], "data": [1]}', '{"a": 1, "a": 2', None]
    req = spark.createDataFrame(list(enumerate(bodies)), "request_id long, body string").selectExpr("*", "'c' AS client_id")
    assert {r.request_id: r.status for r in Q.request_status(req).collect()} == {0: "sound", 1: "empty", 2: "malformed", 3: "malformed", 4: "malformed"}
    assert [r.hour for r in Q.json_records(req).collect()] == [5.0]


def test_answers_match_row_scoring(spark, data_dir):
    model = load_production_forest(spark, os.path.join(data_dir, "sf0.001"))
    out = {r["request_id"]: r for r in scoring.answer_requests(_bodies(spark), model).collect()}
    x = np.array([list(map(float, SAMPLE.values()))])
    expected = model.forest.score((x - np.array(model.means)) / np.array(model.scales))[1][0]
    assert out[1]["scores"] == pytest.approx([expected] * 3)
    assert out[1]["anomalies"] == [int(expected > model.threshold)] * 3
    assert out[2]["scores"][1] == pytest.approx(expected) and out[2]["scores"][0] is None
    assert out[2]["anomalies"][0] is None and len(out[2]["scores"]) == 5
    assert out[3]["scores"] == [] and out[4]["scores"] is None and out[6]["anomalies"] is None


def test_stream_restarts_without_loss_or_repeats(spark, data_dir, scratch):
    root = os.path.join(data_dir, "odd")
    model = load_production_forest(spark, root)
    requests = spark.read.parquet(os.path.join(root, "score_requests.parquet"))
    source = os.path.join(scratch, "incoming")
    first, second = requests.filter("request_id <= 70"), requests.filter("request_id > 70")
    first.repartition(3).write.parquet(os.path.join(source, "part1"))
    sink, ckpt = os.path.join(scratch, "responses"), os.path.join(scratch, "ckpt")
    run_scoring_stream(spark, os.path.join(source, "part1"), "*.parquet", sink, ckpt, model, max_files_per_trigger=1)
    run_scoring_stream(spark, os.path.join(source, "part1"), "*.parquet", sink, ckpt, model, max_files_per_trigger=1)
    second.write.mode("append").parquet(os.path.join(source, "part1"))
    run_scoring_stream(spark, os.path.join(source, "part1"), "*.parquet", sink, ckpt, model)
    got = spark.read.parquet(sink)
    batch = scoring.answer_requests(requests, model)
    assert got.count() == requests.count() == got.select("request_id").distinct().count()
    a = sorted((r["request_id"], str(r["anomalies"]), str(r["scores"])) for r in got.collect())
    b = sorted((r["request_id"], str(r["anomalies"]), str(r["scores"])) for r in batch.collect())
    assert a == b


def test_answers_match_reference_sql(spark, data_dir):
    from pyspark.sql import functions as F

    from sensorwatch.plans.scoring_sql import REQUEST_RECORD_SCORES_SQL
    from tests.duck import assert_frames_match, run_sql

    folder = os.path.join(data_dir, "odd")
    answers = scoring.score_requests(spark, folder)
    records = answers.select("request_id", F.posexplode(F.arrays_zip("anomalies", "scores")).alias("position", "r"))
    flat = records.select("request_id", F.col("position").cast("int").alias("position"),
                          F.col("r.anomalies").alias("anomaly"), F.col("r.scores").alias("score"))
    actual = flat.filter(F.col("score").isNotNull()).toPandas()
    expected = run_sql(folder, REQUEST_RECORD_SCORES_SQL)
    assert_frames_match(actual, expected, ["request_id", "position"], tol=1e-9)
    status = run_sql(folder, "SELECT count(*) AS n FROM score_requests")
    assert answers.count() == int(status["n"][0])


def test_streams_read_a_table_stored_as_part_files(spark, data_dir, scratch):
    from sensorwatch.plans import exports
    from sensorwatch.streaming.exports import exports_stream_ingest
    from sensorwatch.streaming.scoring import score_requests_stream

    for name in ("score_requests", "scada_exports", "detector_models", "feature_scalers", "forest_nodes"):
        table = spark.read.parquet(os.path.join(data_dir, "sf0.001", f"{name}.parquet"))
        table.repartition(3).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    assert sorted(r[0] for r in score_requests_stream(spark, scratch).select("request_id").collect()) == sorted(
        r[0] for r in scoring.score_requests(spark, scratch).select("request_id").collect())
    assert exports_stream_ingest(spark, scratch).count() == exports.ingest_scada_exports(spark, scratch).count() > 0
