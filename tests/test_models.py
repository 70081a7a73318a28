"""Tests that models beat baselines on holdout data, avoid data leakage and handle edge cases."""

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit, when

from pricepanel.plans.models.catalogue_models import (
    market_price_imputation,
    tax_flag_prediction,
)
from pricepanel.plans.models.holdout import is_holdout
from pricepanel.plans.models.item_matching import partner_item_matching
from pricepanel.plans.models.outlet_models import (
    SHARE_COLUMNS,
    outlet_pricing_clusters,
    outlet_segment_prediction,
)
from pricepanel.plans.models.price_trends import market_price_forecast
from pricepanel.sources.inputs import scan_tables
from pricepanel.sources.schemas import MONEY, SCHEMAS
from tests.support import get_sample_tables_path, collect_sorted_tuples


@pytest.fixture(scope="module")
def tables(standard_spark):
    return scan_tables(standard_spark, get_sample_tables_path("sf0.01"), *SCHEMAS)


def _replace_values_where(tables, table_name, column, condition, value):
    updated_col = when(condition, value).otherwise(col(column))
    return {**tables, table_name: tables[table_name].withColumn(column, updated_col)}


def _abs_log_errors(estimates, actuals):
    return np.abs(np.log(estimates / actuals))


def test_forecast_beats_carry_forward_baseline(standard_spark, tables):
    result = market_price_forecast(standard_spark, tables).toArrow()
    result_pdf = result.to_pandas().dropna()
    baseline_error = _abs_log_errors(
        result_pdf.carried_median, result_pdf.actual_median
    ).mean()
    assert len(result_pdf) >= 300
    assert (
        _abs_log_errors(result_pdf.forecast_amount, result_pdf.actual_median).mean()
        <= 0.95 * baseline_error
    )

    holdout_filter = expr("observed_at >= '2022-10-01' AND amount > 0")
    perturbed_tables = _replace_values_where(
        tables, "price_obs", "amount", holdout_filter, lit(1).cast(MONEY)
    )
    columns = ["product_id", "month", "forecast_amount"]
    rerun_df = market_price_forecast(standard_spark, perturbed_tables)
    assert collect_sorted_tuples(rerun_df, *columns) == collect_sorted_tuples(
        result, *columns
    )


def test_forecast_extrapolates_trend_despite_outlier_month(spark, inputs):
    def get_trend_price(month):
        return f"{100 * 1.02**month:.4f}"

    observations = [
        (product, None, get_trend_price(month), f"2020-{month:02d}-01")
        for product, month_count in {
            "steady": 12,
            "gone": 6,
            "wild": 12,
            "brief": 5,
        }.items()
        for month in range(1, month_count + 1)
    ]
    observations += [("wild", None, 9999, "2020-02-01")] * 2
    invalid_rows = [
        ("steady", None, 0, "2021-06-01"),
        (None, None, 5, "2021-06-01"),
        ("gone", None, 5),
    ]
    result_df = market_price_forecast(
        spark, inputs(price_obs=observations + invalid_rows)
    )
    rows = collect_sorted_tuples(
        result_df, "product_id", "month", "actual_median", "forecast_amount"
    )

    assert [row[:2] for row in rows] == [
        (product, month)
        for product in ("gone", "steady", "wild")
        for month in (10, 11, 12)
    ]
    for product, month, actual, forecast in rows:
        assert actual == (None if product == "gone" else float(get_trend_price(month)))
        assert forecast == pytest.approx(float(get_trend_price(month)), rel=0.02)


def test_imputation_applies_typical_markup_to_unobserved_products(spark, inputs):
    pack_sizes = {"1": 10, "2": 5, "3": 4, "10": 2, "4": 0}
    input_dir = inputs(
        price_obs=[
            (code, None, price, "2020-01-01")
            for code, price in zip(pack_sizes, (15, 30, 0, 9))
        ],
        products=[
            {"product_id": code, "units_per_pack": units}
            for code, units in pack_sizes.items()
        ],
        crosswalk=[(code, "L") for code in [*pack_sizes, "3", None]],
        list_prices=[("L", 2020, 1, 100), ("L", 2020, 13, 5), ("L", 2020, 2, -1)],
    )
    result_df = market_price_imputation(spark, input_dir)
    estimates = dict(collect_sorted_tuples(result_df, "product_id", "estimated_amount"))
    assert 15 < estimates.pop("4") < 30
    assert estimates == pytest.approx({"1": 15, "2": 30, "3": 37.5, "10": 75}, rel=1e-3)


def test_imputation_beats_global_median_baseline(standard_spark, tables):
    result = market_price_imputation(standard_spark, tables).toArrow()
    result_pdf = result.to_pandas().dropna()
    holdout_pdf = result_pdf[result_pdf.held_out]
    baseline_errors = _abs_log_errors(
        result_pdf[~result_pdf.held_out].actual_median.median(),
        holdout_pdf.actual_median,
    )
    assert len(holdout_pdf) >= 50
    errors = _abs_log_errors(holdout_pdf.estimated_amount, holdout_pdf.actual_median)
    assert errors.median() <= baseline_errors.median() / 3

    perturbed_tables = _replace_values_where(
        tables, "price_obs", "amount", is_holdout("product_id"), lit(1).cast(MONEY)
    )
    columns = ["product_id", "year", "estimated_amount"]
    rerun_df = market_price_imputation(standard_spark, perturbed_tables)
    assert collect_sorted_tuples(rerun_df, *columns) == collect_sorted_tuples(
        result, *columns
    )


def test_tax_flag_prediction_meets_minimum_auc(standard_spark):
    tables = scan_tables(
        standard_spark, get_sample_tables_path("sf0.1"), "products", "tax_flags"
    )
    holdout_df = tax_flag_prediction(standard_spark, tables).where("held_out")
    rows = collect_sorted_tuples(holdout_df, "known_taxed", "taxed_probability")
    taxed_scores = np.array([probability for is_taxed, probability in rows if is_taxed])
    exempt_scores = np.array(
        [probability for is_taxed, probability in rows if is_taxed is False]
    )
    assert min(len(taxed_scores), len(exempt_scores)) >= 50
    assert (np.sign(taxed_scores[:, None] - exempt_scores).mean() + 1) / 2 >= 0.65


def test_holdout_tax_flags_do_not_leak_into_training(spark, inputs):
    atc_classes = {"1": "A", "2": "B", "10": "A", "15": "B", "20": None}
    input_dir = inputs(
        products=[
            {"product_id": code, "atc1": atc_class}
            for code, atc_class in atc_classes.items()
        ],
        tax_flags=[
            ("1", 2020, 1, 0),
            ("1", 2020, 2, 1),
            ("2", 2020, 1, 2),
            ("15", 2020, 1, 1),
        ],
    )
    predictions = {
        code: rest
        for code, *rest in collect_sorted_tuples(tax_flag_prediction(spark, input_dir))
    }
    assert predictions["20"] == [True, None, 0.5]
    assert predictions["15"][:2] == [True, True]
    assert (
        predictions["15"][2]
        == predictions["2"][2]
        < 0.5
        < predictions["1"][2]
        == predictions["10"][2]
    )


def test_segment_prediction_beats_majority_class_baseline(standard_spark, tables):
    result = outlet_segment_prediction(standard_spark, tables).toArrow()
    result_pdf = result.to_pandas().dropna()
    holdout_pdf = result_pdf[result_pdf.held_out]
    baseline_error_count = (
        holdout_pdf.known_segment
        != result_pdf[~result_pdf.held_out].known_segment.mode()[0]
    ).sum()
    assert len(holdout_pdf) >= 40
    assert (
        holdout_pdf.known_segment != holdout_pdf.predicted_segment
    ).sum() <= 0.7 * baseline_error_count

    perturbed_tables = _replace_values_where(
        tables, "outlets", "segment", is_holdout("outlet_id"), lit("other")
    )
    columns = ["outlet_id", "predicted_segment"]
    rerun_df = outlet_segment_prediction(standard_spark, perturbed_tables)
    assert collect_sorted_tuples(rerun_df, *columns) == collect_sorted_tuples(
        result, *columns
    )


def test_unlabeled_outlets_are_assigned_segment_with_similar_prices(spark, inputs):
    prices = {"1": 6, "2": 7, "3": 14, "4": 15, "6": 10, "5": 6.5, "7": 14.5}
    segments = ["hospital", "HOSPITAL ", "clínica", "Clínica", "", "clínica", None]
    observations = [
        ("A", outlet, price, "2020-01-01") for outlet, price in prices.items()
    ]
    input_dir = inputs(
        price_obs=[*observations, ("A", "7", -1, "2020-01-01"), ("A", "5", 99)],
        outlets=list(zip(prices, segments)),
    )
    result_df = outlet_segment_prediction(spark, input_dir).where(
        "outlet_id IN ('5', '7')"
    )
    assert collect_sorted_tuples(result_df) == [
        ("5", True, "clínica", "hospital"),
        ("7", False, None, "clínica"),
    ]


@pytest.mark.parametrize(("segment", "expected"), [(" Cadena ", "cadena"), (" ", None)])
def test_segment_prediction_handles_zero_or_one_training_label(
    spark, inputs, segment, expected
):
    input_dir = inputs(
        price_obs=[("A", outlet, 5, "2020-01-01") for outlet in ("1", "5")],
        outlets=[("1", segment), ("5", "hospital"), ("7", "silent")],
    )
    predictions = collect_sorted_tuples(
        outlet_segment_prediction(spark, input_dir), "outlet_id", "predicted_segment"
    )
    assert predictions == [("1", expected), ("5", expected)]


def test_pricing_clusters_are_compact_ordered_and_deterministic(standard_spark, tables):
    result = outlet_pricing_clusters(standard_spark, tables).toArrow()
    result_pdf = result.to_pandas()
    centroids = result_pdf.groupby("cluster_number")[SHARE_COLUMNS].mean()
    points = result_pdf[SHARE_COLUMNS].to_numpy()
    labels = result_pdf.cluster_number.to_numpy() - 1
    squared_distances = ((points[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)

    assert list(centroids.index) == [1, 2, 3, 4]
    assert (centroids.high_share - centroids.low_share).is_monotonic_increasing
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert (
        squared_distances[range(len(labels)), labels].sum()
        <= 0.3 * len(points) * points.var(axis=0).sum()
    )
    repartitioned_tables = {"price_obs": tables["price_obs"].repartition(3)}
    assert collect_sorted_tuples(
        outlet_pricing_clusters(standard_spark, repartitioned_tables)
    ) == collect_sorted_tuples(result)


def test_cluster_count_is_capped_by_distinct_feature_vectors(spark, inputs):
    prices = {
        "cheap": [8] * 20,
        "edge": [9, 11] * 10,
        "usual": [10] * 60,
        "small": [99] * 19,
    }
    observations = [
        ("A", o, a, "2020-01-01") for o, amounts in prices.items() for a in amounts
    ]
    assert collect_sorted_tuples(
        outlet_pricing_clusters(spark, inputs(price_obs=observations))
    ) == [
        ("cheap", 1, 0, 1),
        ("edge", 0, 0, 2),
        ("usual", 0, 0, 2),
    ]


def test_empty_k_means_clusters_are_populated(spark, inputs, monkeypatch):
    monkeypatch.setattr(
        "pricepanel.plans.models.outlet_models._k_means",
        lambda outlets, seed: outlets.withColumn("cluster", lit(2)),
    )
    prices = {
        str(high_count): [20] * high_count + [10] * (20 - high_count)
        for high_count in range(5)
    }
    observations = [
        ("A", o, a, "2020-01-01") for o, amounts in prices.items() for a in amounts
    ]
    result_df = outlet_pricing_clusters(spark, inputs(price_obs=observations))
    assert [
        cluster_number for *_, cluster_number in collect_sorted_tuples(result_df)
    ] == [1, 1, 2, 3, 4]


def test_item_matching_agrees_with_manual_mappings(standard_spark, tables):
    holdout_df = partner_item_matching(standard_spark, tables).where(
        "held_out AND known_links > 0"
    )
    known_links = set(collect_sorted_tuples(tables["partner_codes"]))
    hits = [
        match in known_links
        for match in collect_sorted_tuples(
            holdout_df, "matched_product_id", "partner_code"
        )
    ]
    assert len(hits) >= 20
    assert np.mean(hits) >= 0.75


def test_item_matching_disambiguates_same_name_products_by_attributes(spark, inputs):
    columns = (
        "product_id product_name strength dosage_form units_per_pack laboratory".split()
    )
    # Product names, manufacturers and misspellings are synthetic test data.
    products = [
        *[(f"filler{n}", "Ñandúmol", "1 mg", "Crema", n, None) for n in range(200)],
        ("syrup", "Ñandúmol", "40 mg/5 mL", "Jarabe", 1, "Química Alfa"),
        ("alfa", "Ñandúmol", "500 mg", "Tableta", 30, "Química Alfa"),
        ("beta", "Ñandúmol", "500mg", " TABLETA", 30, "Química Beta"),
        ("nameless", None, None, None, None, None),
    ]
    expected_matches = {
        "nandumol 40MG/5ML JBE": "syrup",
        "ÑANDMOL 500 MG TAB X30 (ALFA)": "alfa",
        "sin dato " * 2000 + "Ñandúmol 500mg tab x30 (beta)": "beta",
        "GUANTES TALLA 4": None,
        "": None,
    }
    input_dir = inputs(
        products=[dict(zip(columns, product)) for product in products],
        partner_items=[
            (f"P{n}", description) for n, description in enumerate(expected_matches)
        ],
    )
    matches = collect_sorted_tuples(
        partner_item_matching(spark, input_dir), "partner_desc", "matched_product_id"
    )
    assert dict(matches) == expected_matches


@pytest.mark.parametrize(
    ("job", "column", "highest"),
    [
        (market_price_forecast, "forecast_amount", 1e30),
        (market_price_imputation, "estimated_amount", 1e30),
        (tax_flag_prediction, "taxed_probability", 1),
        (outlet_pricing_clusters, "cluster_number", 4),
    ],
)
def test_estimates_from_messy_tables_are_within_valid_range(
    spark, messy, job, column, highest
):
    estimates = [value for (value,) in collect_sorted_tuples(job(spark, messy), column)]
    assert estimates
    assert all(0 < value <= highest for value in estimates)
