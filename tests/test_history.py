"""Merging exports into the history, and scoring their lines in its context."""

import datetime as dt
import glob
import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sensorwatch import constants as K
from sensorwatch.operators.history import MEASURES, newest_versions
from sensorwatch.plans.exports import exports
from sensorwatch.plans.features import readings
from sensorwatch.plans.history import merge_exports, score_exports
from sensorwatch.sources.exports import typed_rows
from sensorwatch.sources.models import load_production_forest
from sensorwatch.sources.readings import series_rows

T0 = dt.datetime(2024, 3, 1)
NAN = float("nan")


def plain(rows):
    """Rows as comparable tuples, with NaN told apart from null."""
    return sorted((tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in rows), key=repr)


def test_the_newest_version_wins_whole(spark):
    reading = "reading_id long, turbine_id long, timestamp timestamp, wind_speed_m_s double, lv_activepower_kw double, theoretical_power_curve_kwh double"
    read = spark.createDataFrame([
        (1, 1, T0, 5.0, 10.0, 11.0), (2, 1, T0, 6.0, None, 12.0),  # the later reading counts, its missing power too
        (3, 2, T0, 7.0, 70.0, 71.0), (4, 3, T0, 8.0, 80.0, 81.0), (4, 3, T0, 8.0, 80.0, 81.0), (5, 3, None, 1.0, 1.0, 1.0),
    ], reading)
    line = "file_id long, line_no int, received_ts timestamp, turbine_id long, timestamp timestamp, wind_speed_m_s double, lv_activepower_kw double, theoretical_power_curve_kwh double"
    later = T0 + dt.timedelta(days=1)
    lines = spark.createDataFrame([
        (9, 1, T0, 2, T0, 1.0, 1.0, 1.0), (8, 1, later, 2, T0, NAN, 2.0, 2.0), (8, 2, later, 2, T0, None, NAN, 3.0),
        (7, 1, later, 4, T0, 4.0, 4.0, 4.0), (7, 2, later, 4, None, 4.0, 4.0, 4.0),
    ], line)
    expected = [
        (1, T0, 6.0, None, 12.0, 2, None, None, 2), (2, T0, None, NAN, 3.0, None, 8, 2, 4),
        (3, T0, 8.0, 80.0, 81.0, 4, None, None, 2), (4, T0, 4.0, 4.0, 4.0, None, 7, 1, 1),
    ]
    assert plain(newest_versions(read, lines).collect()) == plain(expected)
    assert newest_versions(read.limit(0), lines.limit(0)).collect() == []


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_merge_equals_a_plain_loop_and_a_rerun_changes_nothing(spark, data_dir, scratch, table):
    root = os.path.join(data_dir, table)
    read, raw = readings(spark, root), exports(spark, root)
    merged = merge_exports(read, raw, f"{scratch}/out").collect()
    versions = {}
    for r in series_rows(read).collect():
        versions.setdefault((r.turbine_id, r.timestamp), []).append(((0, r.reading_id), (r.reading_id, None, None), [r[m] for m in MEASURES]))
    for r in typed_rows(raw, extra=("received_ts",)).where("timestamp IS NOT NULL").collect():
        versions.setdefault((r.turbine_id, r.timestamp), []).append(((1, r.received_ts, r.file_id, r.line_no), (None, r.file_id, r.line_no), [r[m] for m in MEASURES]))
    assert len(merged) == len(versions)
    for r in merged:
        found = versions[r.turbine_id, r.timestamp]
        newest = max(v[0] for v in found)
        assert r.n_versions == len(found)
        values = plain([(r.reading_id, r.file_id, r.line_no, *(r[m] for m in MEASURES))])
        assert values[0] in plain([(*ids, *measures) for order, ids, measures in found if order == newest])
    files = {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{scratch}/out/**/*.parquet", recursive=True)}
    again = merge_exports(read.repartition(5), raw.repartition(3), f"{scratch}/out")
    assert plain(again.collect()) == plain(merged)
    assert files == {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{scratch}/out/**/*.parquet", recursive=True)}


def test_line_scores_equal_plain_pandas_features(spark, data_dir, scratch):
    root = os.path.join(data_dir, "odd")
    read, raw, model = readings(spark, root), exports(spark, root), load_production_forest(spark, root)
    scores = {(r.file_id, r.line_no): r for r in score_exports(read, raw, model, f"{scratch}/scores").collect()}
    history = merge_exports(read, raw, f"{scratch}/merge").withColumn("epoch", F.unix_seconds("timestamp")).toPandas()
    expected = {}
    for _, s in history.sort_values(["turbine_id", "epoch"]).groupby("turbine_id"):
        power, times = s[K.POWER], pd.to_datetime(s["epoch"], unit="s")
        x = pd.DataFrame({
            K.WIND: s[K.WIND], K.POWER: power, K.THEORETICAL: s[K.THEORETICAL], "power_deviation": power - s[K.THEORETICAL],
            "capacity_factor": power / K.RATED_POWER_KW, "power_rolling_mean_1h": power.rolling(7, min_periods=1).apply(np.nanmean, raw=True),
            "power_rolling_std_1h": power.rolling(7, min_periods=2).apply(lambda v: np.nanstd(v, ddof=1), raw=True), "power_delta": power.diff(), "hour": times.dt.hour, "month": times.dt.month,
        })[model.feature_names]
        for (_, row), file_id, line_no in zip(x.iterrows(), s["file_id"], s["line_no"]):
            if not pd.isna(file_id):
                expected[int(file_id), int(line_no)] = row.to_numpy(float)
    assert scores.keys() == expected.keys() and len(scores) > 20
    n_scored = 0
    for key, x in expected.items():
        if any(map(math.isnan, x)):
            assert scores[key].score is None and scores[key].flag is None
        elif scores[key].score is not None:  # a NaN power, which pandas skips in frames, leaves later rows unscored
            want = model.forest.score(((x - model.means) / model.scales)[None, :])[1][0]
            n_scored += 1
            assert abs(scores[key].score - want) < 1e-9
            assert scores[key].flag == int(scores[key].score > model.threshold)
    assert n_scored > 20
