"""Each job against its reference SQL on DuckDB, over the small table folder with odd rows."""

import os

import pytest

from sensorwatch.plans import evaluation as ev
from sensorwatch.plans import evaluation_sql as ev_sql
from sensorwatch.plans import features as fe
from sensorwatch.plans import features_sql as fe_sql
from sensorwatch.plans import forest as fo
from sensorwatch.plans import forest_sql as fo_sql
from sensorwatch.plans import scoring as sc
from sensorwatch.plans import scoring_sql as sc_sql
from tests.duck import assert_frames_match, run_sql

CASES = [
    (fe.power_deviation, fe_sql.POWER_DEVIATION_SQL, ["reading_id"]),
    (fe.capacity_factor, fe_sql.CAPACITY_FACTOR_SQL, ["reading_id"]),
    (fe.calendar_features, fe_sql.CALENDAR_FEATURES_SQL, ["reading_id"]),
    (fe.parse_timestamp, fe_sql.PARSE_TIMESTAMP_SQL, ["reading_id"]),
    (fe.unparsed_timestamps, fe_sql.UNPARSED_TIMESTAMPS_SQL, ["reading_id"]),
    (fe.timestamp_ties, fe_sql.TIMESTAMP_TIES_SQL, ["turbine_id", "timestamp"]),
    (fe.rolling_power_mean, fe_sql.ROLLING_POWER_MEAN_SQL, ["reading_id"]),
    (fe.rolling_power_std, fe_sql.ROLLING_POWER_STD_SQL, ["reading_id"]),
    (fe.rolling_wind_mean, fe_sql.ROLLING_WIND_MEAN_SQL, ["reading_id"]),
    (fe.power_lag, fe_sql.POWER_LAG_SQL, ["reading_id"]),
    (fe.power_delta, fe_sql.POWER_DELTA_SQL, ["reading_id"]),
    (fe.drop_incomplete_report, fe_sql.DROP_INCOMPLETE_SQL, ["reading_id"]),
    (fe.labeled_feature_table, fe_sql.LABELED_FEATURE_TABLE_SQL, ["reading_id"]),
    (fe.rule_labels, fe_sql.RULE_LABELS_SQL, ["reading_id"]),
    (fe.rule_fire_counts, fe_sql.RULE_FIRE_COUNTS_SQL, ["turbine_id"]),
    (fe.site_daily_anomaly_rate, fe_sql.SITE_DAILY_ANOMALY_RATE_SQL, ["site_code", "day"]),
    (fe.telemetry_quality_report, fe_sql.TELEMETRY_QUALITY_REPORT_SQL, ["turbine_id"]),
    (fe.turbine_power_curve, fe_sql.TURBINE_POWER_CURVE_SQL, ["model_code", "wind_bin"]),
    (ev.pr_curve, ev_sql.PR_CURVE_SQL, ["threshold"]),
    (ev.average_precision, ev_sql.AVERAGE_PRECISION_SQL, ["pr_auc"]),
    (ev.threshold_flags, ev_sql.THRESHOLD_FLAGS_SQL, ["reading_id"]),
    (ev.point_adjust, ev_sql.POINT_ADJUST_SQL, ["reading_id"]),
    (ev.segment_detection, ev_sql.SEGMENT_DETECTION_SQL, ["turbine_id", "start_idx"]),
    (ev.anomaly_segments, ev_sql.ANOMALY_SEGMENTS_SQL, ["turbine_id", "start_idx"]),
    (ev.evaluation_report_by_turbine, ev_sql.EVALUATION_REPORT_BY_TURBINE_SQL, ["turbine_id"]),
    (ev.evaluation_report_by_site, ev_sql.EVALUATION_REPORT_BY_SITE_SQL, ["site_code"]),
    (ev.evaluation_modes, ev_sql.EVALUATION_MODES_SQL, ["mode"]),
    (fo.iforest_score, fo_sql.IFOREST_SCORE_SQL, ["reading_id"]),
    (fo.contamination_flag, fo_sql.CONTAMINATION_FLAG_SQL, ["reading_id"]),
    (fo.top_anomalies_per_site, fo_sql.TOP_ANOMALIES_PER_SITE_SQL, ["site_code", "rank"]),
    (fo.forest_score_by_site_daily, fo_sql.FOREST_SCORE_BY_SITE_DAILY_SQL, ["site_code", "day"]),
    (fo.feature_drift_daily, fo_sql.FEATURE_DRIFT_DAILY_SQL, ["day", "feature_index"]),
    (fo.scaler_fit, fo_sql.SCALER_FIT_SQL, ["feature_index"]),
    (sc.json_records, sc_sql.JSON_RECORDS_SQL, ["request_id", "position"]),
    (sc.request_quarantine, sc_sql.REQUEST_QUARANTINE_SQL, ["request_id"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_dir, job, sql, keys):
    folder = os.path.join(data_dir, "odd")
    actual = job(spark, folder).toPandas()
    expected = run_sql(folder, sql)
    assert_frames_match(actual, expected, keys)


@pytest.mark.parametrize("job,column,sql", [
    (fo.feature_vectors, "features", fo_sql.FEATURE_VECTOR_VALUES_SQL),
    (fo.scaler_transform, "scaled", fo_sql.SCALED_VECTOR_VALUES_SQL),
], ids=["feature_vectors", "scaler_transform"])
def test_vector_jobs_match_reference_sql(spark, data_dir, job, column, sql):
    from pyspark.sql import functions as F

    folder = os.path.join(data_dir, "odd")
    df = job(spark, folder)
    flat = df.select("reading_id", F.posexplode(column).alias("feature_index", "value")).select(
        "reading_id", F.col("feature_index").cast("int").alias("feature_index"), "value")
    assert_frames_match(flat.toPandas(), run_sql(folder, sql), ["reading_id", "feature_index"], tol=1e-9)
