import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from sensorwatch.operators.features import drop_incomplete, series_features
from sensorwatch.operators.labels import label_anomalies
from sensorwatch.operators.series import index_series

# Small hand-made series: row i is stamped 2024-01-07 00:00 plus 10 i minutes.
POWER = [1000, 1200, 200, 200, -10, -11, 2000, 999, None, 1000, 1100]
THEORETICAL = [1000, 1700, 700, 701, 0, 0, 2000, 1000, 1000, 1000, 1100]
WIND = [8, 9, 7, 7, 2, 2, 10, 8, 8, 8, 9]


def _series(spark, power=POWER, theoretical=THEORETICAL, wind=WIND, turbine=1, offset=0):
    rows = []
    for i, (p, t, w) in enumerate(zip(power, theoretical, wind)):
        ts = pd.Timestamp("2024-01-07 00:00") + pd.Timedelta(minutes=10 * i)
        rows.append((offset + i, turbine, ts.to_pydatetime(), None if w is None else float(w),
                     None if p is None else float(p), None if t is None else float(t)))
    return spark.createDataFrame(
        rows, "reading_id long, turbine_id long, timestamp timestamp, wind_speed_m_s double, "
              "lv_activepower_kw double, theoretical_power_curve_kwh double")


def test_golden_features_and_labels(spark):
    f = series_features(_series(spark)).orderBy("reading_id").toPandas()
    np.testing.assert_allclose(f["power_rolling_mean_1h"].round(4).tolist(),
                               [1000.0, 1100.0, 800.0, 650.0, 518.0, 429.8333, 654.1429, 654.0, 563.0, 696.3333, 846.3333])
    std = f["power_rolling_std_1h"].round(4).tolist()
    assert math.isnan(std[0]) or std[0] is None
    np.testing.assert_allclose(std[1:], [141.4214, 529.1503, 525.9911, 542.7891, 531.3531, 766.4747, 766.3996,
                                         797.0455, 791.0678, 762.9602])
    np.testing.assert_allclose(f["wind_rolling_mean_24h"].round(4).tolist(),
                               [8.0, 8.5, 8.0, 7.75, 6.6, 5.8333, 6.4286, 6.625, 6.7778, 6.9, 7.0909])
    assert f["day_of_week"].tolist() == [1] * 11 and f["month"].tolist() == [1] * 11
    lab = label_anomalies(drop_incomplete(series_features(_series(spark)))).orderBy("reading_id").toPandas()
    # Row 0 (no lag), row 8 (no power) and row 9 (lag of a missing power) are dropped.
    assert lab["reading_id"].tolist() == [1, 2, 3, 4, 5, 6, 7, 10]
    assert lab["anomaly"].tolist() == [0, 0, 1, 0, 1, 0, 1, 0]


def test_nan_makes_frames_nan(spark):
    power = [1.0, float("nan"), 3.0] + [4.0] * 10
    n = len(power)
    f = series_features(_series(spark, power=power, theoretical=[0.0] * n, wind=[1.0, float("nan")] + [2.0] * (n - 2)))
    f = f.orderBy("reading_id").toPandas()
    assert math.isnan(f["power_rolling_mean_1h"][1]) and math.isnan(f["power_rolling_mean_1h"][7])
    assert f["power_rolling_mean_1h"][8] == pytest.approx(27.0 / 7)
    assert f["power_rolling_mean_1h"][9] == 4.0
    assert all(math.isnan(x) for x in f["wind_rolling_mean_24h"][1:])
    assert f["wind_rolling_mean_24h"][0] == 1.0


@pytest.mark.parametrize("block_rows", [145, 150, 300])
def test_blocked_frames_equal_plain_windows(spark, block_rows):
    rng = np.random.default_rng(3)
    n = 700
    power = [None if rng.random() < 0.05 else float(x) for x in rng.normal(800, 400, n)]
    wind = [None if rng.random() < 0.05 else float(x) for x in rng.uniform(0, 20, n)]
    s = _series(spark, power=power, theoretical=[900.0] * n, wind=wind, turbine=7).unionByName(
        _series(spark, power=power[:50], theoretical=[900.0] * 50, wind=wind[:50], turbine=8, offset=10_000))
    blocked = series_features(s, block_rows=block_rows).toPandas().sort_values("reading_id").reset_index(drop=True)
    w = Window.partitionBy("turbine_id").orderBy("timestamp", "reading_id")
    plain = s.select(
        "reading_id",
        F.avg("lv_activepower_kw").over(w.rowsBetween(-6, 0)).alias("m"),
        F.stddev_samp("lv_activepower_kw").over(w.rowsBetween(-6, 0)).alias("s"),
        F.avg("wind_speed_m_s").over(w.rowsBetween(-144, 0)).alias("wm"),
        F.lag("lv_activepower_kw", 1).over(w).alias("lag"),
    ).toPandas().sort_values("reading_id").reset_index(drop=True)
    for mine, ref in (("power_rolling_mean_1h", "m"), ("power_rolling_std_1h", "s"),
                      ("wind_rolling_mean_24h", "wm"), ("power_lag_1", "lag")):
        np.testing.assert_allclose(blocked[mine].astype(float), plain[ref].astype(float), rtol=1e-9, atol=1e-9,
                                   equal_nan=True)


def test_positions_do_not_depend_on_partitioning(spark):
    s = _series(spark, power=[1.0] * 400, theoretical=[1.0] * 400, wind=[1.0] * 400)
    a = index_series(s.repartition(1), ["turbine_id"], "timestamp", ["reading_id"]).select("reading_id", "_idx")
    b = index_series(s.repartition(13), ["turbine_id"], "timestamp", ["reading_id"]).select("reading_id", "_idx")
    assert sorted(a.collect()) == sorted(b.collect())
    assert sorted(r["_idx"] for r in a.collect()) == list(range(400))


def test_tie_conflicts_treat_null_and_nan_as_values(spark):
    from sensorwatch.sources.readings import timestamp_ties

    nan = float("nan")
    # Made-up readings: pairs of lines for the same turbine and minute.
    rows = [
        (1, 1, "01 03 2024 00:00", 5.0, 100.0, 90.0), (2, 1, "01 03 2024 00:00", 5.0, 100.0, 90.0),
        (3, 1, "01 03 2024 00:10", 5.0, 100.0, 90.0), (4, 1, "01 03 2024 00:10", 5.0, 101.0, 90.0),
        (5, 1, "01 03 2024 00:20", nan, None, 90.0), (6, 1, "01 03 2024 00:20", nan, None, 90.0),
        (7, 1, "01 03 2024 00:30", 5.0, None, 0.0), (8, 1, "01 03 2024 00:30", 5.0, 3.0, -0.0),
        (9, 1, "01 03 2024 00:40", nan, 1.0, 1.0), (10, 1, "01 03 2024 00:40", 2.0, 1.0, 1.0),
        (11, 1, "bad", 1.0, 1.0, 1.0), (12, 1, "bad", 2.0, 1.0, 1.0),
    ]
    df = spark.createDataFrame(rows, "reading_id long, turbine_id long, date_time string, wind_speed_m_s double, "
                                     "lv_activepower_kw double, theoretical_power_curve_kwh double")
    got = {r["timestamp"].strftime("%H:%M"): (r["n_rows"], r["conflicting"]) for r in timestamp_ties(df).collect()}
    assert got == {"00:00": (2, False), "00:10": (2, True), "00:20": (2, False), "00:30": (2, True),
                   "00:40": (2, True)}


def test_hot_buckets_are_split_and_positions_stay_exact(spark):
    import datetime as dt

    base = dt.datetime(2024, 1, 7)
    # Made-up series: one minute repeated 300 times (copies), then ordinary readings.
    rows = [(1000 + i, 1, base, 1.0) for i in range(300)]
    rows += [(i, 1, base + dt.timedelta(minutes=10 * i), 2.0) for i in range(1, 200)]
    rows += [(5000 + i, 2, base + dt.timedelta(minutes=10 * i), 3.0) for i in range(50)]
    df = spark.createDataFrame(rows, "reading_id long, turbine_id long, timestamp timestamp, v double")
    got = index_series(df, ["turbine_id"], "timestamp", ["reading_id"], hot_rows=40,
                       totals={"_s": F.col("v")}).toPandas()
    w = Window.partitionBy("turbine_id").orderBy("timestamp", "reading_id")
    want = df.select("reading_id", (F.row_number().over(w) - 1).alias("_idx"),
                     F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_s")).toPandas()
    merged = got.merge(want, on="reading_id", suffixes=("", "_plain"))
    assert len(merged) == len(rows)
    assert (merged["_idx"] == merged["_idx_plain"]).all() and (merged["_s"] == merged["_s_plain"]).all()


@pytest.mark.parametrize("extreme", [1e17, float("inf")])
def test_wind_mean_recovers_after_an_extreme_value(spark, extreme):
    wind = [8.0] * 400
    wind[3] = extreme
    f = series_features(_series(spark, [1000] * 400, [1000] * 400, wind)).orderBy("reading_id").toPandas()
    np.testing.assert_allclose(f["wind_rolling_mean_24h"], [np.mean(wind[max(0, i - 144) : i + 1]) for i in range(400)])


def test_series_that_fit_a_task_are_shuffled_once(spark):
    s = _series(spark, power=[1.0] * 400, theoretical=[1.0] * 400, wind=[1.0] * 400)
    plans = [series_features(s, block_rows=n)._jdf.queryExecution().executedPlan().toString() for n in (400, 150)]
    assert plans[0].count("Exchange ") == 1 < plans[1].count("Exchange ")
