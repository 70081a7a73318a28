"""Tests for the jobs that compare outlets and outlet groups."""

from tests.worked.rows import day, make_product, make_observations

CHAIN_OUTLET_GROUPS = [("o1", "Cadena", "X", "Lima"), ("o2", "Cadena", "Y", "Lima")]


def test_chain_gap_is_median_over_products_priced_by_both_outlet_types(run):
    chain_prices = (
        make_observations(1, 6)
        + make_observations(1, 2, 4, product="B")
        + make_observations(1, 9, product="C")
    )
    assert run(
        "chain_independent_gap",
        price_obs=chain_prices
        + make_observations(1, 3, at="o2")
        + make_observations(1, 3, product="B", at="o2"),
        outlets=[("o1", "CADENA "), ("o2", "independiente")],
        products=[
            make_product("A", condition_id=9),
            make_product("B"),
            make_product("C"),
        ],
    ) == [(None, 2020, 1, 2, 1, 1.5)]


def test_parities_use_only_product_months_also_priced_in_lima(run):
    cusco_prices = (
        make_observations(1, 20, at="o2")
        + make_observations(2, 80, at="o2")
        + make_observations(3, 999, at="o2")
    )
    assert run(
        "department_price_parities",
        price_obs=make_observations(1, 10) + make_observations(2, 10) + cusco_prices,
        outlet_groups=[
            CHAIN_OUTLET_GROUPS[0],
            ("o2", None, None, "Cusco "),
            ("o2", None, None, "cusco"),
        ],
    ) == [("cusco", 2020, 2, 1, 4), ("lima", 2020, 2, 1, 1)]


def test_benchmark_excludes_partner_outlets_from_peers(run):
    assert run(
        "partner_price_benchmark",
        price_obs=make_observations(1, 4, 6)
        + make_observations(3, 4.9999, 5, 15, 20, at="o2")
        + make_observations(4, 1),
        outlet_groups=[
            *CHAIN_OUTLET_GROUPS,
            CHAIN_OUTLET_GROUPS[1],
            ("o1", "Clínica", "SANNA ", "lima"),
        ],
    ) == [("A", 2020, 1, 2, 4, 5, 10, 0.5, 1)]


def test_outlet_in_two_subfamilies_counts_twice_in_totals(run):
    rows = run(
        "outlet_group_rollup",
        price_obs=make_observations(1, 5, 3),
        outlet_groups=[
            CHAIN_OUTLET_GROUPS[0],
            CHAIN_OUTLET_GROUPS[0],
            ("o1", "Cadena", None, "Piura"),
        ],
    )
    assert [row[2:] for row in rows] == [
        ("all", None, None, 4, 2, 3, 2),
        ("family", "Cadena", None, 4, 2, 3, 2),
        ("subfamily", "Cadena", None, 2, 2, 3, 1),
        ("subfamily", "Cadena", "X", 2, 2, 3, 1),
    ]


def test_price_matrix_uses_lowest_mode_without_forward_fill(run):
    assert run(
        "subfamily_price_matrix",
        price_obs=make_observations(1, 9, 9, 2) + make_observations(12, 7, 4),
        outlet_groups=CHAIN_OUTLET_GROUPS,
    ) == [("A", "X", 2020, 9, *[None] * 10, 4)]


def test_chains_are_compared_only_in_overlapping_months(run):
    chain_y_prices = (
        make_observations(1, 5, at="o2")
        + make_observations(2, 4, at="o2")
        + make_observations(3, 4, at="o2")
        + make_observations(4, 9, at="o2")
    )
    chain_x_prices = (
        make_observations(1, 5, 6)
        + make_observations(2, 3)
        + make_observations(3, 3)
        + make_observations(4, 10)
        + make_observations(5, 1)
    )
    assert run(
        "chain_price_matching",
        price_obs=chain_x_prices + chain_y_prices,
        outlet_groups=CHAIN_OUTLET_GROUPS,
    ) == [("X", "Y", 2020, 4, 1, 2, 1, 0.25)]


def test_rest_of_family_median_excludes_own_subfamily(run):
    assert run(
        "rest_of_family_median",
        "month subfamily own_count own_median rest_count rest_median",
        price_obs=make_observations(1, 1, 2)
        + make_observations(1, 2, at="o2")
        + make_observations(1, 8, 9, at="o3")
        + make_observations(2, 5),
        outlet_groups=[
            *CHAIN_OUTLET_GROUPS,
            ("o1", "Cadena", "Z"),
            ("o3", "Cadena", "Z"),
        ],
    ) == [
        (1, "X", 2, 1.5, 3, 8),
        (1, "Y", 1, 2, 4, 5),
        (1, "Z", 2, 8.5, 3, 2),
        (2, "X", 1, 5, 0, None),
    ]


def test_least_frequent_price_is_classified_as_below_at_above_mode_or_null(run):
    prices_by_product = {
        "A": (4, 4, 2),
        "B": (3, 5),
        "C": (4, 4, 12),
        "D": (4, None),
        "E": (4, 4, 0),
    }
    assert run(
        "pick_rule_impact",
        price_obs=[
            row
            for code in prices_by_product
            for row in make_observations(1, *prices_by_product[code], product=code)
        ],
        products=[(code,) for code in prices_by_product],
        outlet_groups=CHAIN_OUTLET_GROUPS,
    ) == [("Cadena", 2020, 1, 5, 1, 2, 1, 1, 1)]


def test_month_counts_as_missed_only_if_another_outlet_reported(run):
    assert run(
        "outlet_reporting_gaps",
        price_obs=make_observations(1, None, 2)
        + make_observations(4, 1)
        + make_observations(2, 1, at="o2")
        + make_observations(5, 1, at="unknown"),
        outlets=[("o1", "cadena"), ("o2",), ("o3",)],
    ) == [
        ("o1", "cadena", 2, day(1), day(4), 91, 2, 30),
        ("o2", None, 1, day(2), day(2), None, 2, 90),
        ("o3", None, 0, None, None, None, None, None),
    ]
