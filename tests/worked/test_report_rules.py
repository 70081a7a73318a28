"""Tests for the corrected reports, both reports' intermediate steps, and the lineage and validation jobs."""

from tests.worked.rows import day, make_product, make_observations

CHAIN_OUTLET_GROUPS = [("o1", "Cadena", "X", "Lima")]
OUTLET_SEGMENTS = [("o1", "Cadena "), ("o2", "clínica")]


def test_competitor_memberships_map_outlet_to_subfamily_and_optional_family(run):
    other_outlet_groups = [
        ("o2", None, "Y", "lima"),
        ("o3", "Clínica", "Sanna", "Lima"),
        ("o4", "Cadena", "X"),
    ]
    assert run(
        "competitor_memberships",
        outlet_groups=CHAIN_OUTLET_GROUPS * 2 + other_outlet_groups,
    ) == [
        ("o1", "Cadena", "Resto Farmacias", True, 2),
        ("o1", "Cadena", "X", False, 2),
        ("o2", None, "Y", False, 1),
    ]


def test_reported_tax_flags_prefer_barcode_and_fan_out_on_multiple_matches(run):
    tax_flags = [
        ("bar", 2020, 1, 0),
        ("bar", 2020, 1, None),
        ("A", 2020, 1, 1),
        ("A", 2020, 1, 2),
    ]
    assert run(
        "reported_tax_flags",
        "month taxable",
        products=[("A", "bar")],
        tax_flags=[*tax_flags, ("A", 2020, 2, None), ("A", 2020, 13, 1)],
    ) == [(1, 0), (1, 0), (1, 1), (1, 2), (2, None)]


def test_price_history_origins_identify_direct_forward_filled_backfilled_and_fallback_flags(
    run,
):
    tables = {
        "price_obs": make_observations(1, 4, product="B")
        + make_observations(2, 6, product="B")
        + make_observations(3, 1),
        "outlets": OUTLET_SEGMENTS,
        "products": [("A",), ("B",), ("C",)],
        "crosswalk": [("A", "LA"), ("B", "LB"), ("C", "LC")],
        "list_prices": [("LB", 2020, 1, 100)],
        "tax_flags": [("B", 2020, 2, 1)],
    }
    january, february = "2020-01-01", "2020-02-01"
    assert [row[5:] for row in run("price_history_origins", **tables)] == [
        *[(None, None, None, 1, True, "B", february)] * 3,
        ("LB", january, None, 1, False, "B", february),
        *[("LB", january, february, 1, False, "B", february)] * 2,
        *[(None, None, None, None, False, None, None)] * 3,
    ]
    assert [
        row[3:] for row in run("price_history_unfilled", **tables) if row[0] == "B"
    ] == [
        (1, 100, 133, None, None),
        (2, None, None, 4, 1),
        (3, None, None, None, None),
    ]


def test_staleness_distinguishes_fresh_forward_filled_fallback_and_missing_prices(run):
    other_month_observations = make_observations(
        1, 1, at="elsewhere"
    ) + make_observations(5, 1, at="elsewhere")
    rows = run(
        "price_evolution_staleness",
        price_obs=[
            *make_observations(2, 5),
            ("A", "o2", 9, None),
            *other_month_observations,
        ],
        products=[("A",)],
        outlet_groups=[*CHAIN_OUTLET_GROUPS, ("o2", "Clínica", "X", "Lima")],
    )
    metrics_by_segment_month = {
        (row[0], row[3]): row[4:] for row in rows if row[1] == "X"
    }
    assert metrics_by_segment_month["Cadena", 1] == (0, 0, 0, 1, None)
    assert metrics_by_segment_month["Cadena", 2] == (1, 0, 0, 0, 0)
    assert metrics_by_segment_month["Cadena", 5] == (0, 1, 0, 0, 3)
    assert metrics_by_segment_month["Clínica", 2] == (0, 0, 1, 0, None)


def test_backtest_compares_each_price_with_all_later_prices(run):
    assert run(
        "carried_price_backtest",
        price_obs=make_observations(1, 4)
        + make_observations(2, 4)
        + make_observations(3, -1),
        outlets=OUTLET_SEGMENTS,
        products=[("A",)],
        outlet_groups=CHAIN_OUTLET_GROUPS,
        list_prices=[("L", 2020, 1, 10), ("L", 2020, 2, 5), ("L", 2020, 2, 40)]
        + [
            ("L", 2020, 3, 10),
            ("L", 2020, 4, -3),
            ("M", 2019, 1, 1),
            ("M", 2021, 1, 2),
        ],
    ) == [
        ("list", 1, 2, 1, 1, 1, 4),
        ("list", 2, 1, 0, 0, 1, 1),
        ("list", 24, 1, 1, 0, 0.5, 2),
        ("median", 1, 1, 0, 0, 1, 1),
        ("pick", 1, 2, 0, 0, 1, 1),
    ]


def test_calendar_covers_full_years_with_daily_counts(run):
    rows = run(
        "calendar_for_observed_years",
        price_obs=[
            ("A", outlet, None, "2021-01-02 23:59") for outlet in ("o1", "o1", None)
        ],
    )
    assert len(rows) == 365
    assert rows[1][:6] == ("2021-01-02", "sábado", "enero", 6, 2020, 53)
    assert rows[1][6:] == ("2021-01-01", "2021-01-31", 3, 1)
    assert rows[58][7:] == ("2021-02-28", 0, 0)


def test_daily_arrivals_include_days_with_no_arrivals(run):
    arrival_times = ["2020-02-28 23:00", "2020-03-01", "2020-03-01 05:00"]
    rows = run(
        "daily_arrivals",
        price_obs=[("A", "o1", 1, day(1), arrived_at) for arrived_at in arrival_times],
    )
    assert [(row[0], row[-2]) for row in rows] == [
        ("2020-02-28", 1),
        ("2020-02-29", 0),
        ("2020-03-01", 2),
    ]


def test_stage_reconciliation_covers_every_observed_product_code(run):
    rows = run(
        "evolution_stage_reconciliation",
        price_obs=[
            *[("A", "o1", amount, "2020-01-15") for amount in (5, 5, 6)],
            *[("A", "o1", None, None), ("A", "elsewhere", 5, "2020-01-15")],
            *[(code, "o1", 5, "2020-01-15") for code in ("unknown", None)],
        ],
        outlet_groups=[("o1", "Cadena", "X", "Lima")],
        products=[("A",), ("never observed",)],
        partner_codes=[("A", "P1"), ("A", "P2")],
    )
    assert rows == [
        (None, 1, 1, 0, 0, 0, 0, 0, 0, 0, None, None),
        ("A", 5, 1, 3, 3, 4, 2, 2, 4, 8, 1, 8),
        ("unknown", 1, 1, 0, 0, 0, 0, 0, 0, 0, None, None),
    ]


def test_price_mart_assigns_surrogate_keys_across_known_and_unknown_codes(run):
    observations = [
        ("873", "o1", 2, "2020-01-06"),
        ("873", "o1", None, "2020-01-06 23:00"),
    ]
    rows = run(
        "price_mart_build",
        "date product_key outlet_key week day_of_week observation_count amount_sum",
        price_obs=[
            *observations,
            ("1003", None, -1, "2019-12-31"),
            (None, "o1", None, None),
        ],
        products=[("873",), ("5",)],
    )
    assert rows == [
        (None, 0, 1, None, None, 1, None),
        ("2019-12-31", 1, 0, None, None, 1, -1),
        ("2020-01-06", 3, 1, 2, 1, 2, 2),
    ]
