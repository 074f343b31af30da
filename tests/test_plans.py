"""Physical plans: scoring stays narrow and Python runs only in Arrow batches."""

import os

import pytest

from rarerisk.plans import evaluation, requests


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_request_jobs_parse_once_in_arrow_batches(spark, small):
    plan = plan_of(requests.score_all_request_records(spark, small))
    assert plan.count("_parse_batch") + plan.count("_parse_udf") >= 1
    assert "BatchEvalPython" not in plan
    assert plan.count("ArrowEvalPython") == 2  # one parse, one network


def test_metrics_plan_has_no_cross_product(spark, small):
    ex = evaluation.roc_auc(spark, small)._jdf.queryExecution().toString()
    assert "BroadcastNestedLoopJoin" not in ex and "CartesianProduct" not in ex
