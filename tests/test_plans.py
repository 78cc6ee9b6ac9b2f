"""Plan shape: no Python in the hot path, no Cartesian products, no window or
sort that funnels all customer rows into one task, filters in the scan."""

import datetime as dt

import pytest

from rfmcat.config import FLAT, HIERARCHY
from rfmcat.plans import segmentation as seg
from rfmcat.plans.inputs import Inputs
from tests.conftest import data_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("config", [FLAT, HIERARCHY])
def test_segmentation_plans_stay_in_the_jvm_and_distributed(spark, config):
    inputs = Inputs.load(spark, data_dir("sf0.001"))
    metrics = seg.customer_metrics(
        seg.segmentation_lines(inputs.lines, inputs.products, config), inputs.bridge(config), [inputs.run], config
    )
    scored = seg.score_metrics(metrics, inputs.scores, [inputs.run], config)
    for df in (metrics, scored):
        text = plan_text(df)
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "SinglePartition"):
            assert bad not in text, bad
    metrics_plan = plan_text(metrics)
    assert "PushedFilters: [IsNotNull(order_status), IsNotNull(date_id), EqualTo(order_status,4)" in metrics_plan
    assert "BroadcastHashJoin" in metrics_plan


def test_cutoff_of_an_earlier_run_comes_from_the_calendar(spark):
    inputs = Inputs.load(spark, data_dir("sf0.001"))
    run = inputs.run_for(dt.date(2026, 6, 24))
    assert run.cutoff_key == 20240604
