"""Physical plans keep the work distributed and the scans narrow; reports keep their order."""

from __future__ import annotations

import re

import pytest

from carelens import jobs
from carelens.plans import gold, silver
from tests.conftest import data_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized_text(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.fixture(scope="module")
def tables():
    return data_dir("sf0.01")


def test_panel_reading_rows_need_no_shuffle_and_push_filters(spark, tables):
    raw = jobs.readings(spark, tables)
    plan = plan_text(silver.panel_readings(raw))
    assert "Exchange" not in plan
    assert "PushedFilters: [IsNotNull(date), IsNotNull(user_id), GreaterThanOrEqual(date,2024-01-01)" in plan


def test_gap_rows_use_one_map_side_combined_aggregate(spark, tables):
    plan = plan_text(silver.panel_gaps(jobs.readings(spark, tables)))
    assert plan.count("Exchange") == 1 and "partial_bit_or" in plan
    assert "ObjectHashAggregate" not in plan and "SortMergeJoin" not in plan


def test_observed_rows_prune_the_gap_branch(spark, tables):
    weekly = gold.health_weekly(silver.clean_health_records(jobs.readings(spark, tables)))
    assert "bit_or" not in optimized_text(weekly)


def test_weekly_scan_reads_only_needed_columns(spark, tables):
    weekly = gold.health_weekly(silver.clean_health_records(jobs.readings(spark, tables)))
    plan = plan_text(weekly)
    assert "uploaded_at" not in plan.split("ReadSchema:")[1].split("\n")[0]


@pytest.mark.parametrize(
    "name",
    ["clean_health_records", "health_weekly", "health_capacity_cross", "quality_report", "spearman_test", "average_rank", "grouped_histogram", "hrv_welch_test"],
)
def test_no_python_udfs(spark, tables, name):
    plan = plan_text(getattr(jobs, name)(spark, tables))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert marker not in plan


def test_ranking_the_readings_uses_no_single_partition_window(spark, tables):
    plan = plan_text(jobs.average_rank(spark, tables))
    window_inputs = [seg for seg in plan.split("Window [")[1:]]
    assert window_inputs, "ranks are computed with windows over value ranges"
    assert "SinglePartition" not in plan.split("BroadcastExchange")[0]


def test_filling_gaps_compares_no_day_with_all_later_ones(spark, tables):
    assert "unboundedfollowing" not in plan_text(jobs.imputed_panel(spark, tables)).lower()


def test_coverage_keeps_one_row_per_account(spark, tables):
    plan = plan_text(jobs.weekly_coverage(spark, tables))
    assert "hashpartitioning(user_id" in plan and not re.search(r"hashpartitioning\(user_id#\d+, [a-z_]", plan)


def _is_sorted(values, descending=False):
    present = [v for v in values if v is not None]
    nulls_last = all(v is None for v in values[len(present):])
    ok = present == sorted(present, reverse=descending)
    return ok and nulls_last


def test_report_orders(spark, tables):
    gap = [r.beds_per_1000_seniors for r in jobs.capacity_gap(spark, tables).collect()]
    assert _is_sorted(gap)
    weekly = [(r.user_group, r.user_id, r.week_start) for r in jobs.health_weekly(spark, tables).collect()]
    assert weekly == sorted(weekly, key=lambda t: tuple((x is None, x) for x in t))
    cross = [(r.is_high_risk, r.avg_stress) for r in jobs.health_capacity_cross(spark, tables).collect()]
    assert cross == sorted(cross, key=lambda t: (not t[0], t[1] is None, -(t[1] or 0)))
    bottom = jobs.bottom_counties(spark, tables).collect()
    assert len(bottom) == 5 and _is_sorted([r.beds_per_1000_seniors for r in bottom])
