"""Tests for the market summary, time series and panel jobs."""

from tests.worked.rows import day, make_product, make_observations


def test_chained_index_links_only_ratios_from_half_to_double_and_spans_gaps(run):
    new_prices = {"o1": 5, "o2": 20, "o3": 20, "o4": 20.0001, "o5": 4.9999}
    prices = [("A", outlet_id, 10, day(1)) for outlet_id in new_prices]
    prices += [
        ("A", outlet_id, amount, day(4)) for outlet_id, amount in new_prices.items()
    ]
    assert run(
        "chained_price_index",
        price_obs=prices
        + make_observations(5, 7, at="o6")
        + make_observations(6, 9, product="B"),
        products=[make_product("A", atc1="N"), make_product("B")],
    ) == [
        ("N", 2020, 1, 0, 1, 100),
        ("N", 2020, 4, 3, 1.259921, 125.992105),
        ("N", 2020, 5, 0, 1, 125.992105),
    ]


def test_standing_price_uses_last_received_and_expires_after_two_months(run):
    resent = [("A", "o1", amount, day(1), day(2)) for amount in (12, 11)]
    prices = (
        make_observations(1, 5)
        + resent
        + make_observations(3, 20, at="o2")
        + make_observations(4, 1, product="B")
        + make_observations(9, 0)
    )
    assert run("standing_price_panel", price_obs=prices) == [
        ("A", 2020, 1, 1, 0, 11, 11, 11),
        ("A", 2020, 2, 1, 1, 11, 11, 11),
        ("A", 2020, 3, 2, 1, 11, 15.5, 20),
        ("A", 2020, 4, 1, 1, 20, 20, 20),
        ("B", 2020, 4, 1, 0, 1, 1, 1),
    ]


def test_class_rollup_pools_prices_and_keeps_null_class_separate(run):
    rows = run(
        "drug_class_rollup",
        "class_level atc1 product_count laboratory_count observation_count median_amount",
        price_obs=make_observations(1, 1, 1, 3, 0)
        + make_observations(3, 10, product="B")
        + make_observations(1, 7, product="unknown"),
        products=[make_product("A", atc1="N", laboratory="Lab"), make_product("B")],
    )
    class_rows = [(None, 1, 0, 1, 10), ("N", 1, 1, 3, 1)]
    assert rows == [
        (0, None, 2, 1, 4, 2),
        *[(level, *row) for level in range(1, 6) for row in class_rows],
    ]


def test_equivalents_break_ties_by_product_id_and_compare_to_group_max_price(run):
    prices = {"10": 2, "9": 2, "C": 4, "D": 8, "E": 1}
    strengths = {"10": "5 MG", "E": "6mg"}
    shared_attrs = {"active_ingredient": "X", "dosage_form": "tab"}
    assert run(
        "cheapest_equivalents",
        "price_rank product_id strength_key group_size ratio_to_dearest",
        price_obs=[
            row
            for code, amount in prices.items()
            for row in make_observations(1, amount, product=code)
        ],
        products=[
            make_product(code, strength=strengths.get(code, "5mg"), **shared_attrs)
            for code in prices
        ],
    ) == [(1, "10", "5mg", 4, 0.25), (2, "9", "5mg", 4, 0.25), (3, "C", "5mg", 4, 0.5)]


def test_availability_panel_classifies_months_without_valid_prices(run):
    prices = (
        make_observations(1, 0)
        + make_observations(2, 5, 5)
        + make_observations(4, None)
        + make_observations(5, 5, at=None)
        + make_observations(8, -1)
    )
    rows = run(
        "product_availability_panel", price_obs=prices, products=[("A",), ("B",)]
    )
    assert [row[2:] for row in rows[:6]] == [
        (1, 0, 0, "not_yet", None),
        (2, 2, 1, "offered", 0),
        (4, 0, 0, "gap", 2),
        (5, 1, 0, "offered", 0),
        (8, 0, 0, "gone", 3),
        (1, 0, 0, "never", None),
    ]


def test_partner_item_aggregates_latest_month_across_mapped_products(run):
    assert run(
        "partner_item_market_prices",
        price_obs=make_observations(1, 99)
        + make_observations(2, 10)
        + make_observations(2, 13.6, product="B")
        + make_observations(3, 0),
        partner_items=[("P", "a", 0), ("P", "b", 1), ("Q",), (None,)],
        partner_codes=[("A", "P"), ("A", "P"), ("B", "P"), (None, "Q")],
    ) == [("P", 1, 2, 2020, 2, 2, 11.8, 10), ("Q", None, 0, None, None, 0, None, None)]


def test_numbering_sorts_nulls_first_and_gives_duplicates_distinct_numbers(run):
    assert run(
        "observation_numbering",
        "id product_row series_row product_id outlet_id",
        price_obs=[
            ("873", "a"),
            ("1003", "b"),
            ("1003", "b"),
            ("1003", None),
            (None, "a"),
        ],
    ) == [
        (1, 1, 1, None, "a"),
        (2, 1, 1, "1003", None),
        (3, 2, 1, "1003", "b"),
        (4, 3, 2, "1003", "b"),
        (5, 1, 1, "873", "a"),
    ]


def test_reports_with_same_timestamp_share_running_extremes(run):
    assert run(
        "running_price_extremes",
        "observed_at amount highest_so_far lowest_from_here new_high",
        price_obs=make_observations(1, -1)
        + make_observations(2, 6, 7)
        + make_observations(3, 7)
        + make_observations(4, None),
    ) == [
        (day(1), -1, -1, -1, False),
        (day(2), 6, 7, 6, True),
        (day(2), 7, 7, 6, True),
        (day(3), 7, 7, 7, False),
        (day(4), None, 7, None, False),
    ]


def test_late_arriving_older_price_does_not_replace_latest(run):
    late_rows = [
        ("A", "o1", 1, day(1), day(9)),
        *[("A", "o1", amount, day(2), day(3)) for amount in (8, 7)],
    ]
    assert run(
        "latest_price_per_outlet",
        price_obs=late_rows
        + make_observations(2, 3)
        + make_observations(3, 4, at="o2"),
    ) == [
        ("A", "o1", 7, day(2), day(3), 4, 29),
        ("A", "o2", 4, day(3), day(3), 1, 0),
    ]


def test_reverting_to_earlier_price_starts_new_spell(run):
    prices = (
        make_observations(1, 5)
        + make_observations(6, 5, 9)
        + make_observations(7, 6)
        + make_observations(8, 5)
    )
    rows = run("outlet_price_spells", price_obs=prices)
    assert [row[2:] for row in rows] == [
        (1, 5, day(1), day(6), day(7), 2),
        (2, 6, day(7), day(7), day(8), 1),
        (3, 5, day(8), day(8), None, 1),
    ]


def test_price_change_is_null_when_comparison_month_is_missing(run):
    assert run(
        "monthly_price_changes",
        price_obs=make_observations(1, 2, 6)
        + make_observations(12, 5)
        + make_observations(13, 10),
    ) == [
        ("A", 2020, 1, 2, 4, None, None),
        ("A", 2020, 12, 1, 5, None, None),
        ("A", 2021, 1, 1, 10, 2, 2.5),
    ]


def test_weeks_are_split_at_year_boundary(run):
    days = ["2020-12-31", "2021-01-01", "2021-01-03 23:59", "2021-01-04"]
    rows = run(
        "weekly_price_summary", price_obs=[("A", "o1", *r) for r in enumerate(days, 1)]
    )
    assert [row[1:] for row in rows] == [
        (2020, 53, "2020-12-28", "2020-12-31", 1, 1, 1, 1, 1),
        (2021, 1, "2021-01-01", "2021-01-03", 2, 2, 2, 2.5, 3),
        (2021, 2, "2021-01-04", "2021-01-10", 1, 1, 4, 4, 4),
    ]


def test_rolling_quartiles_cover_six_months_excluding_current(run):
    assert run(
        "rolling_six_month_quartiles",
        price_obs=make_observations(1, 1, 2, 3, 10) + make_observations(8, 50),
    ) == [("A", 2020, month, 4, 1.75, 2.5, 4.75) for month in range(2, 8)]


def test_observation_has_month_median_even_when_ratio_is_null(run):
    assert run(
        "observation_against_month_median",
        "product_id amount month_median median_ratio",
        price_obs=make_observations(1, None, 2, 6)
        + make_observations(1, -1, 1, product=None),
    ) == [
        (None, -1, 0, None),
        (None, 1, 0, None),
        ("A", None, 4, None),
        ("A", 2, 4, 0.5),
        ("A", 6, 4, 1.5),
    ]


def test_report_is_late_from_start_of_next_month(run):
    prices = [
        ("A", "o1", 4, "2020-01-01", "2020-01-31 23:59:59"),
        ("A", "o1", 4, "2020-01-31 23:00", "2020-02-01"),
        ("A", "o1", 9, "2020-02-01", "2020-03-01"),
    ]
    assert run(
        "late_arrival_restatements", price_obs=prices + make_observations(3, 1)
    ) == [
        ("A", 2020, 1, 1, 1, 4, 4, False, 1),
        ("A", 2020, 2, 0, 1, None, 9, True, 29),
    ]


def test_trend_requires_six_months_and_forecasts_past_global_last_month(run):
    doubling_series = [
        row for month in range(1, 7) for row in make_observations(month, 2**month)
    ]
    short_series = [
        row for month in range(3, 8) for row in make_observations(month, 1, product="B")
    ]
    assert run("product_price_trend", price_obs=doubling_series + short_series) == [
        ("A", 6, 4096, 256)
    ]


def test_right_censored_spell_counts_as_at_risk_but_not_changed(run):
    daily_prices = {
        "o1": {1: 5, 2: 6, 4: 7, 9: 7},
        "o2": {1: 5, 2: 6, 4: 6},
        "o3": {1: 5, 2: 6, 9: 5},
    }
    rows = [
        ("A", outlet_id, price, f"2020-01-0{d}")
        for outlet_id in daily_prices
        for d, price in daily_prices[outlet_id].items()
    ]
    outlets = [("o1", "Cadena "), ("o2", "cadena")]
    assert run("price_survival_curves", price_obs=rows, outlets=outlets) == [
        (None, 0, 2, 0, 1, 1),
        (None, 7, 1, 1, 0, 0),
        ("cadena", 2, 3, 1, 1, 0.666667),
        ("cadena", 5, 1, 0, 1, 0.666667),
    ]
