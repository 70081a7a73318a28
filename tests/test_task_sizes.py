"""Tests that partition counts scale with input size without changing results."""

import re

import pytest

from pricepanel.jobs import JOBS, get_equivalent_sql
from pricepanel.operators import skew
from pricepanel.operators.running import row_position, running_totals
from tests.support import assert_same_rows, run_sql


@pytest.fixture
def first_step(spark, messy, monkeypatch):
    """Run a job as if its inputs were large and return the plan from its first amount aggregation down."""
    monkeypatch.setattr(skew, "TASK_FILE_BYTES", 2000)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)

    def run_job(job_name: str) -> str:
        result_df = JOBS[job_name](spark, messy)
        assert_same_rows(result_df, run_sql(messy, get_equivalent_sql(JOBS[job_name])))
        plan = result_df._jdf.queryExecution().executedPlan().toString()
        return plan[
            max(
                (match.start() for match in re.finditer("Aggregate.*amount", plan)),
                default=0,
            ) :
        ]

    return run_job


def _is_repartitioned_by(plan: str, *keys: str) -> bool:
    """Return whether the plan's top shuffle hashes these keys into an explicit number of partitions."""
    shuffle = re.search(r"Exchange hashpartitioning\((.*), \d+\), (\w+)", plan)
    return (*re.findall(r"(\w+)#", shuffle[1]), shuffle[2]) == (
        *keys,
        "REPARTITION_BY_NUM",
    )


def test_partition_count_scales_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(skew, "TASK_ROWS", 1000)

    def count_partitions(row_count: int) -> int:
        df = spark.range(row_count).selectExpr("id div 10 AS key", "id")
        numbered_df = running_totals(df, ["key"], ["id"], {"position": row_position()})
        return numbered_df.rdd.getNumPartitions()

    assert count_partitions(1_000_000) == pytest.approx(1000, rel=0.3)
    assert count_partitions(4_000_000) == pytest.approx(4000, rel=0.3)


def test_rest_of_family_median_repartitions_before_sorting(first_step):
    assert _is_repartitioned_by(
        first_step("rest_of_family_median"), "product_id", "period", "family"
    )


def test_drug_class_rollup_repartitions_before_aggregating(first_step):
    assert _is_repartitioned_by(
        first_step("drug_class_rollup"), "quarter_start", "amount"
    )
