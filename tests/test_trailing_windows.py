"""Tests that trailing windows are computed per year rather than per exploded month."""

from statistics import median

import pytest

from pricepanel.operators.quantiles import trailing_quantiles
from tests.support import make_df, collect_sorted_tuples

_START_PERIOD = 2020 * 12
_COUNTS = [("A", _START_PERIOD + n % 15, n * 7 % 11, n % 3 + 1) for n in range(40)]


def _compute_trailing_medians(spark, **options):
    counts_df = make_df(
        spark, _COUNTS, "key string, period long, value long, frequency long"
    )
    return trailing_quantiles(
        counts_df, ["key"], "value", {"median": 0.5}, 6, True, "n", **options
    )


def test_counts_are_sorted_before_exploding_to_months(spark):
    plan = (
        _compute_trailing_medians(spark)._jdf.queryExecution().executedPlan().toString()
    )
    sorts = [line for line in plan.splitlines() if "Sort [" in line]
    assert len(sorts) == 1 and "period" not in sorts[0]


@pytest.mark.parametrize("session", ["spark", "slicing_spark"])
def test_only_requested_windows_are_computed(request, session):
    spark = request.getfixturevalue(session)
    months = [_START_PERIOD + n for n in (0, 1, 11, 12, 20, 21)]
    requested_windows = [
        *[("A", month) for month in months * 2],
        ("A", None),
        ("B", _START_PERIOD + 2),
    ]
    expected = []
    for month in months:
        start = month - max(6, month % 12)
        window = [
            v
            for _, period, v, frequency in _COUNTS
            if start <= period < month
            for _ in range(frequency)
        ]
        expected += [("A", month, median(window), len(window))] if window else []
    assert (
        collect_sorted_tuples(
            _compute_trailing_medians(
                spark, only=make_df(spark, requested_windows, "key string, period long")
            )
        )
        == expected
    )
