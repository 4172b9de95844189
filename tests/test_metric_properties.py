"""The Spark evaluation against a brute-force computation on random labels and tied scores."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sensorwatch.operators.evaluation import Evaluation


def brute_force(labels, scores):
    labels, scores = np.asarray(labels), np.asarray(scores, dtype=float)
    P, N = labels.sum(), (1 - labels).sum()
    ts = np.unique(scores)
    prec = np.array([labels[scores >= t].mean() for t in ts])
    rec = np.array([labels[scores >= t].sum() / P if P else np.nan for t in ts])
    f1 = np.nan_to_num(2 * prec * rec / (prec + rec + 1e-8))
    best = int(np.argmax(f1))
    pos_at = np.array([labels[scores == t].sum() for t in ts])
    ap = (pos_at / P * prec).sum() if P and N else None
    pairs = [(1.0 if a > b else 0.5 if a == b else 0.0) for a in scores[labels == 1] for b in scores[labels == 0]]
    roc = float(np.mean(pairs)) if P and N else None
    flags = (scores > ts[best]).astype(int)
    segments, start = [], None
    for i, v in enumerate(labels):
        if v == 1 and start is None:
            start = i
        elif v == 0 and start is not None:
            segments.append((start, i))
            start = None
    adjusted = flags.copy()
    lat = []
    for a, b in segments:
        if flags[a:b].any():
            adjusted[a:b] = 1
            lat.append(int(np.flatnonzero(flags[a:b])[0]))
    tp = int(((labels == 1) & (adjusted == 1)).sum())
    fp = int(((labels == 0) & (adjusted == 1)).sum())
    fn = int(((labels == 1) & (adjusted == 0)).sum())
    pa = 2 * tp / (2 * tp + fp + fn) if (2 * tp + fp + fn) else 0.0
    return dict(pr_auc=ap, roc_auc=roc, best_f1=f1[best], best_threshold=ts[best], point_adjusted_f1=pa,
                avg_detection_latency_steps=float(np.mean(lat)) if lat else float("inf"))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 1), st.integers(0, 6)), min_size=3, max_size=60))
def test_report_matches_brute_force(spark, pairs):
    labels = [p[0] for p in pairs]
    scores = [p[1] / 2.0 for p in pairs]
    base = pd.Timestamp("2024-01-01")
    rows = [(i, 1, (base + pd.Timedelta(minutes=10 * i)).to_pydatetime(), l, s)
            for i, (l, s) in enumerate(zip(labels, scores))]
    df = spark.createDataFrame(rows, "reading_id long, turbine_id long, timestamp timestamp, label int, score double")
    got = Evaluation(df.repartition(3)).report().first().asDict()
    want = brute_force(labels, scores)
    for k, v in want.items():
        if v is None:
            assert got[k] is None, k
        else:
            assert got[k] == pytest.approx(v, rel=1e-9, abs=1e-12), (k, got[k], v)
