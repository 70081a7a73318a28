"""Test that streaming jobs that append by time range shuffle each batch only once."""

import re

import pytest

from pricepanel.sources.inputs import scan_table
from pricepanel.streaming.deduplication import DeduplicatedLoad
from pricepanel.streaming.revision_response import RevisionResponse
from tests.support import written_plans


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (DeduplicatedLoad, "reports"),
        (RevisionResponse, "prices"),
    ],
)
def test_appends_new_months_without_join_or_shuffle(
    standard_spark, messy, output, job, table
):
    spark = standard_spark
    prices_df, revisions_df = (
        scan_table(spark, messy, name) for name in ("price_obs", "list_price_revisions")
    )
    with written_plans() as plans:
        job(spark, messy, output).apply_batch(
            prices_df.unionByName(revisions_df, True), 0
        )
    assert not re.search("Join|Exchange", plans[table].partition("FileScan")[0])
