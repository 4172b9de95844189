import os
import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F
from sensorwatch.plans.features import labeled_rows
from sensorwatch.plans.forest import fit_and_save, score_with
from sensorwatch.plans.scoring import answer_requests, retrain_and_serve
from sensorwatch.session import reliable_checkpoint
from sensorwatch.sources.models import load_fitted_forest, load_named_forest


def test_forest_save_and_load_round_trip(spark, data_dir, scratch):
    lab = reliable_checkpoint(labeled_rows(spark, os.path.join(data_dir, "sf0.001")))
    out = os.path.join(scratch, "forest")
    _, flagged = fit_and_save(lab, out, n_trees=30)
    model = load_fitted_forest(spark, out)
    again = score_with(lab.select("reading_id", *model.feature_names), model.forest, model.feature_names,
                       model.means, model.scales).select("reading_id", F.col("score").alias("again"))
    pairs = flagged.join(again, "reading_id").select("score", "again", "flag").toPandas()
    assert len(pairs) == lab.count()
    np.testing.assert_array_equal(pairs["score"], pairs["again"])
    assert ((pairs["score"] > model.threshold).astype(int) == pairs["flag"]).all()
    assert pairs["flag"].sum() <= np.ceil(0.05 * (len(pairs) - 1))


def test_requests_are_answered_by_the_forest_saved_under_a_name(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    name = f"night-shift-{uuid.uuid4().hex[:8]}"
    answers = {r.request_id: r for r in retrain_and_serve(spark, folder, name).collect()}
    model = load_named_forest(spark, name)
    again = {r.request_id: r for r in answer_requests(spark.read.parquet(f"{folder}/score_requests.parquet"), model).collect()}
    assert answers.keys() == again.keys()
    for i, r in answers.items():
        assert (r.anomalies, r.scores, r.threshold) == (again[i].anomalies, again[i].scores, model.threshold)
        assert (r.n_records, r.n_scored) == (len(r.scores or []), sum(s is not None for s in r.scores or []))
        assert all((s is None) == (a is None) and (s is None or a == (s > model.threshold)) for s, a in zip(r.scores or [], r.anomalies or []))
    with pytest.raises(KeyError, match="no fitted forest"):
        load_named_forest(spark, "never-saved")
