"""Tests for globally sorted output, including skew where one key holds a third of the rows."""

import pytest
from pyspark.sql.functions import col, expr, lit, nullif, when

from pricepanel.operators.ordering import sort_rows
from tests.support import assert_stored_in_order


@pytest.fixture
def session(standard_spark):
    """Return a session that writes one file per shuffle partition, even for small inputs."""
    new_session = standard_spark.newSession()
    new_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return new_session


@pytest.mark.parametrize(
    "second_key", ["id", "0"], ids=["hot product", "identical rows"]
)
def test_output_files_are_globally_sorted_and_balanced_under_skew(
    session, output, second_key
):
    skewed_key = when(col("id") % 3 == 0, 500).otherwise(
        nullif(col("id") % 1000, lit(1))
    )
    df = (
        session.range(0, 60_000, 1, 12)
        .select(skewed_key, expr(second_key))
        .toDF("key", "second")
    )
    sort_rows(df, df.columns).write.parquet(output)
    rows_per_file = assert_stored_in_order(session.read.parquet(output), *df.columns)
    assert (
        sum(rows_per_file) == 60_000
        and len(rows_per_file) == 8
        and max(rows_per_file) < 12_000
    )
