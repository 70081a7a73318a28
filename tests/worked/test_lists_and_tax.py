"""Tests for the list price and sales tax jobs."""

from tests.worked.rows import make_product, make_observations


def test_price_equal_to_suggested_retail_is_not_counted_as_above(run):
    assert run(
        "above_suggested_retail",
        price_obs=make_observations(1, 99)
        + make_observations(2, 13.3, 13.3001)
        + make_observations(5, 15, 16, 16)
        + make_observations(2, 9, at=None),
        products=[make_product("A", units_per_pack=10)],
        crosswalk=[("A", "L"), ("A", "L"), ("A", "M")],
        list_prices=[
            ("L", 2020, 2, 100, -5),
            ("L", 2020, 3, 100, None),
            ("M", 2020, 3, 100, 150),
        ],
    ) == [("o1", 2020, 5, 3, 0.6, 1)]


def test_markup_uses_highest_list_price_of_latest_month(run):
    entries = [
        ("L", 2020, 2, 80),
        ("M", 2020, 2, 100),
        ("L", 2020, 3, -1),
        ("L", 2020, 5, 7),
    ]
    assert run(
        "market_markup_over_list",
        price_obs=make_observations(1, 9)
        + make_observations(4, 10, 20)
        + make_observations(4, 1, product="B"),
        products=[
            make_product("A", units_per_pack=10),
            make_product("B", units_per_pack=0),
        ],
        crosswalk=[("A", "L"), ("A", "M"), ("B", "L")],
        list_prices=entries,
    ) == [("A", 2020, 4, 15, 10, 1.5, 2)]


def test_list_price_change_is_paired_with_market_changes_up_to_six_months_later(run):
    price_by_month = {1: 10, 2: 10, 3: 10.5, 5: 20, 6: 19, 7: 19, 8: 38, 9: 1}
    assert run(
        "list_price_response_lags",
        "lag_months pair_count followed_count opposed_count pass_through",
        price_obs=[
            row
            for month, amount in price_by_month.items()
            for row in make_observations(month, amount)
        ],
        outlet_groups=[
            ("o1", "Cadena", "X", "Lima"),
            ("o1", "Cadena", "X"),
            ("o1", None, "Y"),
        ],
        crosswalk=[("A", "L"), ("A", "M")],
        list_prices=[("L", 2020, 1, 100), ("L", 2020, 2, 5), ("M", 2020, 2, 110)]
        + [("M", 2020, 3, 110), ("L", 2020, 5, 300)],
    ) == [
        (0, 1, 0, 0, 0),
        (1, 1, 1, 0, 0.5),
        (4, 1, 0, 1, -0.5),
        (5, 1, 0, 0, 0),
        (6, 1, 1, 0, 10),
    ]


def test_unit_prices_preserve_negative_prices_invalid_months_and_duplicates(run):
    rows = run(
        "list_unit_prices",
        products=[make_product("A", units_per_pack=4)],
        crosswalk=[("A", "L"), ("A", "L"), ("unknown", "L")],
        list_prices=[
            ("L", 2020, 13, -100, 0),
            ("L", None, 1, 8, 12),
            ("L", 2020, 1, 0, 5),
        ],
    )
    assert [row[3:] for row in rows] == [
        *[(None, 1, 8, 12, 2, 3, False)] * 2,
        *[(2020, 13, -100, -133, -25, -33.25, True)] * 2,
    ]


def test_prices_are_forward_filled_together_and_gaps_extend_to_last_month(run):
    entries = [("L", 2020, 11, 9, 20), ("L", 2020, 11, 10, 12), ("L", 2020, 12, 0, 1)]
    entries += [("L", 2021, 1, -3, None), ("M", 2021, 2, 7, 8), ("M", 2021, 13, 7, 8)]
    assert run("list_price_forward_fill", list_prices=entries) == [
        ("L", 2020, 11, 10, 12, 0),
        ("L", 2020, 12, 10, 12, 1),
        ("L", 2021, 1, -3, None, 0),
        ("L", 2021, 2, -3, None, 1),
        ("M", 2021, 2, 7, 8, 0),
    ]
    assert run("list_price_gap_runs", list_prices=entries) == [
        ("L", "2020-12-01", "2020-12-01", 1, 10, -3),
        ("L", "2021-02-01", "2021-02-01", 1, -3, None),
    ]


def test_price_step_is_assigned_to_later_year_and_counted_once_per_laboratory(run):
    assert run(
        "laboratory_list_price_moves",
        products=[
            make_product("A", laboratory=" Lab "),
            make_product("B", laboratory="LAB"),
        ],
        crosswalk=[("A", "L"), ("B", "L")],
        list_prices=[
            ("L", 2019, 3, 1),
            ("L", 2021, 1, 16),
            ("L", 2021, 2, 16),
            ("L", 2021, 9, 8),
        ],
    ) == [("lab", 2021, 1, 3, 1, 1, 2, 16)]


def test_tax_flag_falls_back_from_barcode_to_code_to_adjacent_observed_month(run):
    rows = run(
        "tax_flag_panel",
        price_obs=make_observations(1, 1)
        + make_observations(3, 1)
        + make_observations(4, 1)
        + make_observations(7, 1),
        products=[("A", "bar"), ("B",)],
        tax_flags=[("bar", 2020, 3, 0), ("A", 2020, 3, 1), ("bar", 2020, 4, None)]
        + [("A", 2020, 4, 1), ("A", 2020, 4, 2), ("A", 2020, 6, 0)],
    )
    assert [row[2:] for row in rows[:5]] == [
        (1, 0, "later", 2),
        (3, 0, "barcode", 0),
        (4, 2, "code", 0),
        (7, 2, "earlier", 3),
        (1, None, "none", None),
    ]


def test_tax_flag_conflict_requires_both_taxed_and_exempt_values(run):
    assert run(
        "tax_flag_conflicts",
        products=[("A", "bar")],
        tax_flags=[("bar", 2020, 1, 0), ("A", 2020, 1, 2), ("bar", 2020, 2, 1)]
        + [("A", 2020, 2, None), ("A", 2020, 13, 1), ("A", 2020, 13, 0)],
        partner_codes=[("A", "P")],
        partner_items=[("P", "item", 2)],
    ) == [
        ("A", 2020, 2, "taxed", None, "exempt"),
        ("A", 2020, 13, None, "mixed", "exempt"),
    ]


def test_net_amount_uses_latest_tax_flag_with_barcode_as_tiebreaker(run):
    prices = (
        make_observations(1, 1.18)
        + make_observations(2, 2.36)
        + make_observations(5, 3.54, None)
        + make_observations(1, 4.72, product="unknown")
    )
    assert run(
        "net_of_tax_observations",
        "amount taxable net_amount",
        price_obs=prices,
        products=[("A", "bar")],
        tax_flags=[("bar", 2020, 2, 0), ("A", 2020, 2, 1), ("A", 2020, 3, 1)]
        + [("unknown", 2019, 1, 1)],
    ) == [
        (None, 1, None),
        (1.18, None, 1.18),
        (2.36, 0, 2.36),
        (3.54, 1, 3),
        (4.72, 1, 4),
    ]


def test_tax_pass_through_compares_three_months_before_and_after_change(run):
    price_by_month = {1: 999, 2: 8, 4: 12, 5: 11, 7: 13, 8: 999}
    assert run(
        "tax_change_pass_through",
        price_obs=[
            row
            for month, amount in price_by_month.items()
            for row in make_observations(month, amount)
        ],
        products=[("A", "bar")],
        tax_flags=[
            ("A", 2019, 1, 0),
            ("A", 2019, 6, 2),
            ("bar", 2020, 5, 1),
            ("A", 2020, 5, 0),
        ]
        + [("A", 2020, 11, 1), ("A", 2020, 11, 2)],
    ) == [
        ("A", 2020, 5, True, 2, 10, 2, 12, 1.2),
        ("A", 2020, 11, False, 1, 999, 0, None, None),
    ]
