"""Tests for the physical plan properties that let jobs scale to large tables."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, xxhash64

from pricepanel.jobs import JOBS
from pricepanel.operators.lookups import join_lookup
from tests.support import get_sample_tables_path


def _plan(df) -> str:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.startswith("AdaptiveSparkPlan")
    return plan


@pytest.fixture(scope="module")
def without_broadcasts(standard_spark):
    """Return a session that disables auto-broadcast joins and treats even small partitions as skewed."""
    session = standard_spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    return session


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("running_price_extremes", 1),
        ("outlet_price_spells", 1),
        ("approx_dominant_prices", 1),
        ("weekly_price_summary", 2),
        ("late_arrival_restatements", 2),
    ],
)
def test_job_has_expected_shuffle_count(without_broadcasts, name, shuffles):
    plan = _plan(JOBS[name](without_broadcasts, get_sample_tables_path("sf0.001")))
    assert plan.count("Exchange ") == shuffles


@pytest.mark.parametrize(
    "name",
    [
        "tax_flag_panel",
        "product_availability_panel",
        "report_fanout_audit",
        "net_of_tax_observations",
        "chain_price_matching",
        "drug_class_rollup",
    ],
)
def test_plan_has_no_cross_join_broadcast_single_partition_or_python_udf(
    without_broadcasts, name
):
    plan = _plan(JOBS[name](without_broadcasts, get_sample_tables_path("sf0.001")))
    assert not re.search("Cartesian|Broadcast|SinglePartition|EvalPython", plan)


def test_scan_uses_predicate_pushdown_and_column_pruning(without_broadcasts):
    plan = _plan(
        JOBS["monthly_price_changes"](
            without_broadcasts, get_sample_tables_path("sf0.001")
        )
    )
    assert re.search(r"PushedFilters: \[.*GreaterThan\(amount,0", plan)
    assert (
        "struct<product_id:string,amount:decimal(18,4),observed_at:timestamp_ntz>"
        in plan
    )


def test_join_to_own_aggregate_splits_skewed_partition(without_broadcasts):
    key = when(col("id") % 4 > 0, 0).otherwise(col("id")).alias("key")
    df = without_broadcasts.range(0, 100_000, 1, 8).select(
        key, xxhash64("id").alias("value")
    )
    joined_df = join_lookup(df, df.groupBy("key").count(), ["key"])
    totals_df = joined_df.groupBy("key", "count").agg(F.max("value").alias("top"))
    totals_df = totals_df.agg(F.max("top"), F.max("count"))
    totals_df.collect()
    assert "skew=true" in _plan(totals_df)


def test_exploded_tokens_and_signatures_are_not_broadcast(standard_spark):
    plan = _plan(
        JOBS["partner_item_matching"](standard_spark, get_sample_tables_path("sf0.001"))
    )
    for key in ("signature", "variant"):
        assert re.search(f"SortMergeJoin .*{key}", plan)
        assert not re.search(f"BroadcastHashJoin .*{key}", plan)
