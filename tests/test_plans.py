"""Plan shape: series work is never gathered into one partition, and no row-at-a-time Python UDF is used."""

import os

from sensorwatch.plans import features as fe
from sensorwatch.plans import forest as fo


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_plan_is_partitioned(spark, data_dir):
    plan = _plan(fe.labeled_rows(spark, os.path.join(data_dir, "sf0.001")))
    assert "SinglePartition" not in plan
    assert "hashpartitioning(turbine_id" in plan
    assert "BatchEvalPython" not in plan


def test_forest_scoring_uses_arrow(spark, data_dir):
    plan = _plan(fo.iforest_score(spark, os.path.join(data_dir, "sf0.001")))
    assert "ArrowEvalPython" in plan and "BatchEvalPython" not in plan
