"""Tests for physical plans when inputs are large and lookup tables cannot be broadcast."""

import pytest

from pricepanel.jobs import JOBS, get_equivalent_sql
from pricepanel.operators import skew
from tests.support import assert_same_rows, run_sql, written_plans

_BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture
def plans_of(spark, messy, monkeypatch):
    """Yield a function that runs a job, checks its rows and returns its write and ``result`` plans."""
    monkeypatch.setattr(skew, "TASK_FILE_BYTES", 2000)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)

    def capture_plans(job_name: str) -> dict[str, str]:
        with written_plans() as plans:
            result_df = JOBS[job_name](spark, messy)
        assert_same_rows(result_df, run_sql(messy, get_equivalent_sql(JOBS[job_name])))
        return {
            **plans,
            "result": result_df._jdf.queryExecution().executedPlan().toString(),
        }

    spark.conf.set(_BROADCAST_THRESHOLD_KEY, "-1")
    yield capture_plans
    spark.conf.unset(_BROADCAST_THRESHOLD_KEY)


def _find_plan_lines(plan: str, *substrings: str) -> list[str]:
    """Return the plan lines that contain all the given substrings."""
    return [
        line
        for line in plan.splitlines()
        if all(substring in line for substring in substrings)
    ]


def test_price_index_aggregates_by_class_not_product(plans_of):
    plan = plans_of("chained_price_index")["result"]
    assert _find_plan_lines(plan, "Aggregate", "atc1", "since")
    assert not _find_plan_lines(plan, "Aggregate", "product_id", "since")
    assert not _find_plan_lines(plan, "SortMergeJoin")


def test_reconciliation_avoids_extra_shuffles_of_counts_and_panel(plans_of):
    plans = plans_of("evolution_stage_reconciliation")
    assert len(_find_plan_lines(plans["family_prices"], "Exchange")) == 1
    assert not _find_plan_lines(
        plans["evolution_rows"], "Exchange hashpartitioning", "subfamily", "period"
    )


def test_unfilled_evolution_avoids_observation_sort_and_semi_join(plans_of):
    plans = plans_of("price_evolution_staleness")
    assert _find_plan_lines(plans["group_picks"], "Join", "outlet_id")
    assert not _find_plan_lines(plans["group_picks"], "Sort [", "outlet_id")
    assert not _find_plan_lines(plans["evolution_rows"], "LeftSemi")


def test_outlier_median_join_uses_explicit_partition_count(plans_of):
    plan = plans_of("price_outliers")["result"]
    assert _find_plan_lines(
        plan, "Exchange hashpartitioning(product_id", "period", "REPARTITION_BY_NUM"
    )
    assert len(_find_plan_lines(plan, "Exchange")) == 2


def test_micro_batch_computes_alerts_and_latest_prices_in_one_pass(plans_of):
    plans = plans_of("stream_price_jump_alerts")
    assert not _find_plan_lines(plans["rows"], "Join") and not _find_plan_lines(
        plans["rows"], "Aggregate"
    )
    assert len(_find_plan_lines(plans["judged_reports"], "Exchange")) == 1
