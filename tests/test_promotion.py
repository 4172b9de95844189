"""Promotion of the better forest, found afterwards by name and stage."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from sensorwatch.plans.features import labeled_rows
from sensorwatch.plans.forest import SPLIT_TIME, judge_forest, promote_forest
from sensorwatch.session import reliable_checkpoint
from sensorwatch.sources.models import load_production_forest, load_staged_forest


def test_the_better_model_is_promoted_and_found_by_name(spark, data_dir):
    root, name = os.path.join(data_dir, "sf0.001"), f"fleet-{uuid.uuid4().hex[:8]}"
    labeled = reliable_checkpoint(labeled_rows(spark, root))
    late = F.col("timestamp") >= F.to_timestamp(F.lit(SPLIT_TIME))
    first = {r.model: r for r in promote_forest(spark, labeled, root, name).collect()}
    assert first.keys() == {"saved", "candidate"} and first["saved"].n_rows == first["candidate"].n_rows == labeled.where(late).count()
    best = "candidate" if first["candidate"].pr_auc > first["saved"].pr_auc else "saved"
    assert {m for m, r in first.items() if r.stage == "production"} == {best}
    promoted = load_staged_forest(spark, name)
    assert promoted.threshold == first[best].threshold
    assert judge_forest(labeled.where(late), promoted)[2] == first[best].n_flagged
    assert first["saved"].threshold == load_production_forest(spark, root).threshold

    # Opposite labels after the split reach neither scores nor thresholds.
    swapped = labeled.withColumn("anomaly", F.when(late, 1 - F.col("anomaly")).otherwise(F.col("anomaly")))
    second = {r.model: r for r in promote_forest(spark, swapped, root, name).collect()}
    for m in first:
        assert (second[m].threshold, second[m].n_flagged) == (first[m].threshold, first[m].n_flagged)
        assert abs(first[m].roc_auc + second[m].roc_auc - 1) < 1e-9
    best = next(m for m, r in second.items() if r.stage == "production")
    assert load_staged_forest(spark, name).threshold == second[best].threshold


def test_the_saved_model_stays_where_nothing_can_be_compared(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    labeled = reliable_checkpoint(labeled_rows(spark, root))
    name = f"fleet-{uuid.uuid4().hex[:8]}"
    row, = promote_forest(spark, labeled, root, name, split_time="2000-01-01 00:00:00").collect()
    assert (row.model, row.stage, row.n_rows) == ("saved", "production", labeled.count())
    with pytest.raises(KeyError):
        load_staged_forest(spark, name, "archived")
    rows = {r.model: r for r in promote_forest(spark, labeled, root, name, split_time="2100-01-01 00:00:00").collect()}
    assert {m: (r.n_rows, r.pr_auc, r.n_flagged, r.stage) for m, r in rows.items()} == {"saved": (0, None, 0, "production"), "candidate": (0, None, 0, "archived")}
    with pytest.raises(KeyError):
        load_staged_forest(spark, f"none-{uuid.uuid4().hex[:8]}")
