import math

import pandas as pd
import pytest

from sensorwatch.operators.evaluation import Evaluation, score_curve

# Made-up labels and scores with ties, a closed segment, a one-row segment and a trailing run.
LABELS = [0, 1, 1, 1, 0, 0, 1, 0, 0, 0, 1, 1]
SCORES = [0.1, 0.2, 0.7, 0.9, 0.8, 0.1, 0.6, 0.2, 0.3, 0.4, 0.6, 0.95]


def _rows(spark, labels=LABELS, scores=SCORES):
    base = pd.Timestamp("2024-01-01")
    data = [(i, 1, (base + pd.Timedelta(minutes=10 * i)).to_pydatetime(), l, float(s))
            for i, (l, s) in enumerate(zip(labels, scores))]
    return spark.createDataFrame(data, "reading_id long, turbine_id long, timestamp timestamp, label int, score double")


def test_golden_report(spark):
    r = Evaluation(_rows(spark)).report().first()
    assert r["pr_auc"] == pytest.approx(0.836111, abs=1e-6)
    assert r["roc_auc"] == pytest.approx(0.819444, abs=1e-6)
    assert r["best_f1"] == pytest.approx(0.833333, abs=1e-6)
    assert r["best_threshold"] == 0.6
    assert r["point_adjusted_f1"] == pytest.approx(8 / 11)
    assert r["avg_detection_latency_steps"] == 1.0


def test_modes(spark):
    ev = Evaluation(_rows(spark))
    close = ev.adjusted_scores(close_trailing=True).first()
    assert close["point_adjusted_f1"] == pytest.approx(10 / 12) and close["avg_detection_latency_steps"] == 1.0
    inclusive = ev.adjusted_scores(inclusive=True).first()
    assert inclusive["point_adjusted_f1"] == pytest.approx(12 / 13) and inclusive["avg_detection_latency_steps"] == 0.5
    segs = ev.segments().orderBy("start_idx").collect()
    assert [(s["start_idx"], s["end_idx"]) for s in segs] == [(1, 4), (6, 7)]


def test_no_flags_and_single_class(spark):
    ev = Evaluation(_rows(spark, labels=[0, 1, 0, 1, 0], scores=[0.5] * 5))
    r = ev.report().first()
    assert r["point_adjusted_f1"] == 0.0 and math.isinf(r["avg_detection_latency_steps"])
    ones = Evaluation(_rows(spark, labels=[1] * 4, scores=[0.1, 0.2, 0.3, 0.4]))
    assert ones.segments().count() == 0
    r = ones.report().first()
    assert r["pr_auc"] is None and r["roc_auc"] is None
    zeros = Evaluation(_rows(spark, labels=[0] * 4, scores=[0.3, 0.1, 0.2, 0.4])).ranking.first()
    assert zeros["best_f1"] == 0.0 and zeros["best_threshold"] == 0.1


def test_bucketed_curve_equals_single_bucket(spark):
    import numpy as np

    from sensorwatch.operators import evaluation as E

    rng = np.random.default_rng(0)
    n = 3000
    labels = (rng.random(n) < 0.2).astype(int).tolist()
    scores = np.round(rng.normal(size=n) + np.array(labels), 2).tolist()
    rows = _rows(spark, labels, scores)
    one = E.score_curve(rows).toPandas().sort_values("threshold").reset_index(drop=True)
    many = E.score_curve(rows, rows_per_bucket=37).toPandas().sort_values("threshold").reset_index(drop=True)
    pd.testing.assert_frame_equal(one[["threshold", "tp", "fp", "P", "N"]], many[["threshold", "tp", "fp", "P", "N"]],
                                  check_dtype=False)


def test_empty_input_gives_a_null_report(spark):
    empty = _rows(spark).limit(0)
    r = Evaluation(empty).report().collect()
    assert len(r) == 1 and r[0]["pr_auc"] is None and r[0]["best_threshold"] is None
    assert r[0]["point_adjusted_f1"] == 0.0 and math.isinf(r[0]["avg_detection_latency_steps"])


def test_a_curve_reads_its_rows_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    rows = _rows(spark)
    for per_bucket in (3, 1000):
        before = read.value
        curve = score_curve(rows.mapInPandas(counted, rows.schema), rows_per_bucket=per_bucket)
        assert curve.count() == len(set(SCORES)) and read.value - before == len(SCORES)
