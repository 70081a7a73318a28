"""Tests that sketches and samples stay within their documented error bounds."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pandas as pd
import pytest

from pricepanel.plans.market import sketches
from pricepanel.plans.outlets.monitoring import outlet_audit_sample
from pricepanel.plans.shared.observations import REPORT_COLUMNS
from pricepanel.sources.inputs import scan_tables
from tests.messy_tables import generate_messy_tables
from tests.support import assert_same_rows, run_sql, collect_sorted_tuples, write_tables


@pytest.fixture(scope="module")
def crowded(tmp_path_factory):
    """Write the messy tables plus a product with more prices and outlets than any sketch retains."""
    rng = random.Random(1)
    tables = generate_messy_tables(seed=2)
    tables["outlets"] += [(f"shop{n}", "cadena") for n in range(20_000)]
    for _ in range(40_000):
        amount = rng.choices(
            [5, 6, 7, rng.randrange(1, 10**6) / 100], [20, 5.5, 3.5, 71]
        )[0]
        day = f"2020-{rng.randrange(1, 5):02d}-{rng.randrange(1, 29):02d}"
        tables["price_obs"].append(
            ("crowded", f"shop{rng.randrange(20_000)}", amount, day)
        )
    return write_tables(tmp_path_factory.mktemp("crowded"), **tables)


@pytest.fixture(scope="module")
def dated_rows(crowded):
    sql = """
        SELECT product_id, year(observed_at) AS year, month(observed_at) AS month, outlet_id,
               amount, lower(rtrim(segment, ' ')) IN ('cadena', 'independiente') AS in_market
        FROM price_obs LEFT JOIN outlets USING (outlet_id)
        WHERE product_id IS NOT NULL AND observed_at IS NOT NULL
    """
    return collect_sorted_tuples(run_sql(crowded, sql))


def test_trailing_quantile_rank_error_is_within_one_percent(spark, crowded, dated_rows):
    windows = {row[:3]: [] for row in dated_rows}
    for product, year, month, _, amount, in_market in dated_rows:
        for month_offset in range(1, 12):
            year_offset, target_month = divmod(month - 1 + month_offset, 12)
            window_key = (product, year + year_offset, target_month + 1)
            if (
                in_market
                and amount is not None
                and month_offset <= max(6, target_month)
            ):
                windows.get(window_key, []).append(amount)

    actual = {
        row[:3]: row[3:]
        for row in collect_sorted_tuples(
            sketches.approx_trailing_median(spark, crowded)
        )
    }
    assert actual.keys() == {
        window_key for window_key, amounts in windows.items() if amounts
    }
    for window_key, (row_count, *estimates) in actual.items():
        amounts = sorted(windows[window_key])
        assert row_count == len(amounts)
        for quantile, estimate in zip((0.5, 0.9), estimates):
            assert amounts[0] <= estimate <= amounts[-1]
            assert bisect_left(amounts, estimate) <= math.ceil(
                (quantile + 0.01) * row_count
            )
            assert row_count - bisect_right(amounts, estimate) <= math.ceil(
                (1.01 - quantile) * row_count
            )


def test_outlet_reach_is_within_five_percent(spark, crowded, dated_rows):
    outlets_by_group = defaultdict(list)
    for product, year, month, outlet, amount, _ in dated_rows:
        if outlet is not None and (amount or 0) > 0:
            for rollup_key in ((year, month), (year, None), (None, None)):
                outlets_by_group[product, *rollup_key].append(outlet)

    actual = {
        row[:3]: row[3:]
        for row in collect_sorted_tuples(sketches.approx_outlet_reach(spark, crowded))
    }
    assert actual.keys() == outlets_by_group.keys()
    for rollup_key, (observation_count, estimate) in actual.items():
        assert observation_count == len(outlets_by_group[rollup_key])
        assert estimate == pytest.approx(
            len(set(outlets_by_group[rollup_key])), rel=0.05
        )


def test_dominant_prices_have_no_false_negatives(spark, crowded, dated_rows):
    counts_by_group = defaultdict(Counter)
    for product, year, _, _, amount, _ in dated_rows:
        if (amount or 0) > 0:
            counts_by_group[product, year][amount] += 1

    def get_frequent_prices(min_share):
        return {
            (*group_key, amount)
            for group_key, counts in counts_by_group.items()
            for total in [counts.total()]
            for amount, count in counts.items()
            if total >= 100 and count >= min_share * total
        }

    actual = {
        row[:3]: row[3:]
        for row in collect_sorted_tuples(
            sketches.approx_dominant_prices(spark, crowded)
        )
    }
    assert get_frequent_prices(0.05) <= actual.keys() <= get_frequent_prices(0.04)
    for (*group_key, amount), (row_count, estimate) in actual.items():
        counts = counts_by_group[tuple(group_key)]
        assert row_count == counts.total()
        assert abs(estimate - counts[amount]) <= 0.01 * row_count


def test_audit_sample_is_unbiased_and_deterministic(spark, crowded):
    sql = """
        SELECT DISTINCT product_id, outlet_id, amount, observed_at,
               lower(rtrim(segment, ' ')) AS segment, year(observed_at) AS year,
               month(observed_at) AS month
        FROM price_obs JOIN outlets USING (outlet_id)
    """
    stratum_cols = ["segment", "year", "month"]
    population_pdf = (
        run_sql(crowded, sql).drop_null().to_pandas().astype({"amount": float})
    )
    result = outlet_audit_sample(spark, crowded).toArrow()
    sample_pdf = result.to_pandas().astype({"amount": float})

    stratum_sizes = population_pdf.groupby(stratum_cols).size()
    assert (
        sample_pdf.groupby(stratum_cols).size().to_dict()
        == stratum_sizes.clip(upper=20).to_dict()
    )
    assert sample_pdf.groupby(
        stratum_cols
    ).sample_weight.sum().to_dict() == pytest.approx(stratum_sizes.to_dict())
    ranks_pdf = (
        population_pdf.groupby(stratum_cols)[REPORT_COLUMNS]
        .rank()
        .add_prefix("rank_of_")
    )
    ranked_sample_pdf = sample_pdf.drop_duplicates().merge(
        pd.concat([population_pdf, ranks_pdf], axis=1)
    )
    assert len(ranked_sample_pdf) == len(sample_pdf)
    for column in ranks_pdf:
        mean_percentile = (
            (ranked_sample_pdf[column] - 0.5) / ranked_sample_pdf.stratum_size
        ).mean()
        assert abs(mean_percentile - 0.5) <= 2 / math.sqrt(len(sample_pdf))

    tables = scan_tables(spark, crowded, "price_obs", "outlets")
    tables["price_obs"] = tables["price_obs"].repartition(5)
    assert_same_rows(outlet_audit_sample(spark, tables), result)
    assert collect_sorted_tuples(
        outlet_audit_sample(spark, crowded, seed=2)
    ) != collect_sorted_tuples(result)
