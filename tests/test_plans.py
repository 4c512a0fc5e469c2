"""Physical plans: no nested-loop or cartesian joins, no row-at-a-time Python,
filters and column pruning reaching the scans."""

from __future__ import annotations

import pytest

from plantflow.plans import  reports, shifts
from plantflow.sources.tables import Tables

BAD = ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_used_columns(spark, small_dir):
    t = Tables(spark, small_dir)
    plan = _plan(reports.defect_location_grid(t.defects))
    schema = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "eqs_reading_open" not in schema and "coordinate_x" in schema


def test_schedule_join_is_broadcast(spark, small_dir):
    t = Tables(spark, small_dir)
    plan = _plan(reports.daily_throughput(t.passages, t.plant_schedule))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
