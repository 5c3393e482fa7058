"""Shapes of the physical plans: what each query costs must not depend on luck."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import re

import pytest

from dealscope.jobs import analysis, metrics, runs
from dealscope.tables import Tables

# Queries built from DataFrame operations only (the model jobs fit estimators).
PLAN_QUERIES = sorted(
    name
    for module in (metrics, analysis)
    for name in dir(module)
    if callable(getattr(module, name)) and not name.startswith("_") and getattr(getattr(module, name), "__module__", "") == module.__name__
)


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLAN_QUERIES)
def test_no_python_rows_and_no_pair_explosion(spark, sf001, name):
    module = metrics if hasattr(metrics, name) else analysis
    plan = executed_plan(getattr(module, name)(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, f"{name} runs {node}"


def test_span_metric_is_one_shuffle(spark, sf001):
    plan = metrics.approval_time(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1


def test_all_milestone_spans_share_one_shuffle(spark, sf001):
    from dealscope.plans.cycle_times import milestone_cycle_times

    df = milestone_cycle_times(Tables(spark, sf001).milestones)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1
    assert plan.count("FileScan parquet") == 1


def test_neighbour_window_spreads_a_key_over_days(spark, sf001):
    plan = metrics.stage_change_log(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(opp_id#\d+L, _bucket#\d+", plan)


def test_filters_reach_the_scan(spark, sf001):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        metrics.design_team_time(spark, sf001).explain("formatted")
    plan = out.getvalue()
    pushed = re.search(r"PushedFilters: \[(.*)\]", plan).group(1)
    for f in ("IsNotNull(opp_id)", "IsNotNull(changed_ts)", "EqualTo(team,DA)", "EqualTo(new_value,Release to Sales/Pricing)", "In(stage"):
        assert f in pushed, f
    assert "ReadSchema: struct<change_id:bigint,new_value:string,changed_ts:timestamp,opp_id:bigint,team:string,form_ts:timestamp,stage:string>" in plan


def test_suite_writes_no_broadcast_hint(spark, sf001):
    # Broadcasts are left to measured sizes: no hint in any plan of the suite.
    t = Tables(spark, sf001)
    for name, build in runs.SUITE_GROUPS:
        assert "broadcast" not in build(t)._jdf.queryExecution().logical().toString().lower(), name


def test_suite_milestone_metrics_scan_the_log_once(spark, sf001):
    from dealscope.plans.cycle_times import milestone_opportunity_facts

    t = Tables(spark, sf001)
    plan = executed_plan(milestone_opportunity_facts(t.milestones, t.opportunities))
    assert plan.count("milestones.parquet") == 1
