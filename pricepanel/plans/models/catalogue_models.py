"""Predictions for products with little data beyond their catalogue attributes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    floor,
    log,
    max_by,
    median,
    struct,
    when,
    zeroifnull,
)

from pricepanel.functions.labels import compact_label
from pricepanel.operators.effects import predict_from_group_effects
from pricepanel.operators.fill import backward_fill, forward_fill
from pricepanel.operators.lookups import join_lookup
from pricepanel.operators.panel import densify_panel, stage_with_months
from pricepanel.operators.quantiles import group_median
from pricepanel.plans.models.holdout import is_holdout
from pricepanel.plans.shared.observations import PRODUCT_MONTH_KEY, filter_priced
from pricepanel.plans.shared.price_list import get_product_entries
from pricepanel.plans.shared.tax import resolve_tax_flags
from pricepanel.sources.inputs import Source, scan_table, scan_tables
from pricepanel.sources.schemas import DRUG_CLASS_LEVELS
from pricepanel.sources.staging import stage_result

_PRICE_ATTRIBUTES = ["dosage_form", "strength", "active_ingredient"]


def tax_flag_prediction(spark: SparkSession, source: Source) -> DataFrame:
    """Predict whether each product is taxed from its drug class, so no fallback flag is needed.

    The probability is the share of taxed products in the product's class, shrunk towards that of
    the parent classes when labels are sparse. ``known_taxed`` is the latest flag; it is excluded
    from training for ``held_out`` products.
    """
    tables = scan_tables(spark, source, "tax_flags", "products")
    latest_flags = (
        resolve_tax_flags(**tables)
        .groupBy("product_id")
        .agg((max_by("taxable", "period") == 1).alias("known_taxed"))
    )
    examples = (
        tables["products"]
        .select(
            "product_id", is_holdout("product_id").alias("held_out"), *DRUG_CLASS_LEVELS
        )
        .join(latest_flags, "product_id", "left")
        .withColumn("label", when(~col("held_out"), col("known_taxed").cast("double")))
    )
    nested_classes = [DRUG_CLASS_LEVELS[:depth] for depth in (1, 3, 5)]
    predictions = predict_from_group_effects(
        examples, "label", nested_classes, prior_rows=10, default=0.5
    )
    return predictions.select(
        "product_id",
        "held_out",
        "known_taxed",
        col("prediction").alias("taxed_probability"),
    )


def market_price_imputation(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate a yearly unit price for every product, whether it was observed or not.

    Listed products use the nearest year's factory price times the median markup for that list
    price age. Others are predicted from year, form, strength and ingredient effects.
    Actual medians of ``held_out`` products appear in the output but are excluded from training.
    """
    tables = scan_tables(spark, source, "list_prices", "crosswalk", "products")
    rows = _truncate_period_to_year(
        filter_priced(scan_table(spark, source, "price_obs"))
    )
    actuals = group_median(rows, PRODUCT_MONTH_KEY, "amount", "actual_median")
    actuals, years = stage_with_months(actuals, "yearly_medians")

    catalogue = tables["products"].select(
        "product_id",
        is_holdout("product_id").alias("held_out"),
        *[compact_label(name).alias(name) for name in _PRICE_ATTRIBUTES],
    )
    panel = (
        densify_panel(catalogue, years)
        .join(actuals, PRODUCT_MONTH_KEY, "left")
        .withColumn("known", when(~col("held_out"), log("actual_median")))
    )
    panel = _with_nearest_list_price(panel, get_product_entries(**tables))
    groupings = [["period"], ["dosage_form", "strength"], ["active_ingredient"]]
    predictions = predict_from_group_effects(
        panel, "known", groupings, prior_rows=2, default=0.0
    )
    predictions = stage_result(predictions, "attribute_prices")

    log_markup = (col("known") - col("listed")).cast("decimal(7,4)")
    markups = group_median(
        predictions.withColumn("markup", log_markup), ["list_age"], "markup", "markup"
    )
    list_based_estimate = col("listed") + zeroifnull("markup")
    return join_lookup(predictions, markups, ["list_age"]).select(
        "product_id",
        (col("period") / 12).cast("int").alias("year"),
        "held_out",
        col("actual_median").cast("double"),
        exp(coalesce(list_based_estimate, "prediction")).alias("estimated_amount"),
    )


def _truncate_period_to_year(rows: DataFrame) -> DataFrame:
    """Truncate ``period`` to January so that monthly operators can run at a yearly grain."""
    return rows.withColumn("period", floor(col("period") / 12) * 12)


def _with_nearest_list_price(panel: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``listed``, the log factory price per unit, and ``list_age`` in months."""
    yearly_groups = _truncate_period_to_year(entries).groupBy(
        *PRODUCT_MONTH_KEY, "units_per_pack"
    )
    unit_price = median("factory_price") / col("units_per_pack")
    listings = yearly_groups.agg(
        struct("period", log(unit_price).alias("price")).alias("listing")
    )
    timeline = panel.join(listings.drop("units_per_pack"), PRODUCT_MONTH_KEY, "full")
    for fill in (forward_fill, backward_fill):
        timeline = fill(timeline, ["product_id"], ["period"], ["listing"])
    return timeline.filter(col("held_out").isNotNull()).select(
        *panel.columns,
        col("listing.price").alias("listed"),
        (col("period") - col("listing.period")).alias("list_age"),
    )
