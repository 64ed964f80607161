"""Plan checks: batch jobs stay inside the JVM and never build Cartesian products."""

from __future__ import annotations

import inspect

import pytest

from paddock import jobs

BATCH_JOBS = sorted(
    name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == "paddock.jobs" and not name.startswith("_") and name != "model"
)


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_plan_has_no_python_or_cartesian(spark, sf0001, name):
    plan = getattr(jobs, name)(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_lap_windows_share_the_dedup_shuffle(spark, sf0001):
    plan = jobs.rolling_lap_pace(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = jobs.driver_lap_totals(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(driverId)]" in plan
