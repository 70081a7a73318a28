"""Compare observed prices with the list entry in effect at the time of observation."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when, year

from pricepanel.functions.months import year_and_month
from pricepanel.functions.pricing import RETAIL_MARKUP, safe_divide, unit_price
from pricepanel.operators.fill import as_of_join
from pricepanel.operators.lookups import all_not_null, join_lookup
from pricepanel.operators.panel import active_months
from pricepanel.plans.shared.observations import (
    PRODUCT_MONTH_KEY,
    compute_monthly_medians,
    filter_priced_with_outlet,
)
from pricepanel.plans.shared.price_list import get_product_entries
from pricepanel.sources.inputs import Source, scan_table, scan_tables
from pricepanel.sources.staging import stage_result


def market_markup_over_list(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the ratio of each product's monthly market median to its factory unit price."""
    medians = compute_monthly_medians(scan_table(spark, source, "price_obs"))
    with_list_prices = _join_effective_list_entry(spark, source, medians).withColumn(
        "factory_unit", unit_price("factory_price", col("units_per_pack"))
    )
    return with_list_prices.select(
        "product_id",
        *year_and_month(),
        col("median_amount").cast("double").alias("market_median"),
        "factory_unit",
        safe_divide("median_amount", "factory_unit").alias("markup"),
        (col("period") - col("entry_period")).cast("int").alias("list_age_months"),
    )


def above_suggested_retail(
    spark: SparkSession, source: Source, retail_markup: Decimal = RETAIL_MARKUP
) -> DataFrame:
    """Compute how often each outlet charges more than the suggested retail price, per year.

    Falls back to the factory price times ``retail_markup`` if the list has no positive retail price.
    """
    observations = filter_priced_with_outlet(scan_table(spark, source, "price_obs"))
    retail_price = when(col("retail_price") > 0, col("retail_price")).otherwise(
        col("factory_price") * lit(retail_markup)
    )
    entries = _join_effective_list_entry(
        spark, source, active_months(observations, ["product_id"], "observed_at")
    )
    suggested_prices = entries.select(
        *PRODUCT_MONTH_KEY, "units_per_pack", retail_price.alias("suggested")
    )
    suggested_prices = stage_result(suggested_prices, "suggested_prices")

    is_above_suggested = col("amount") * col("units_per_pack") > col("suggested")
    per_product = (
        join_lookup(observations, suggested_prices, PRODUCT_MONTH_KEY, "inner")
        .groupBy("outlet_id", year("observed_at").alias("year"), "product_id")
        .agg(count("*").alias("compared"), count_if(is_above_suggested).alias("above"))
    )
    return per_product.groupBy("outlet_id", "year").agg(
        F.sum("compared").alias("compared_count"),
        F.sum("above").alias("above_count"),
        (F.sum("above") / F.sum("compared")).alias("above_share"),
        count_if(col("above") > 0).alias("products_above"),
    )


def _join_effective_list_entry(
    spark: SparkSession, source: Source, product_months: DataFrame
) -> DataFrame:
    """As-of join product-months to their effective list entry, dropping unmatched rows."""
    entries = get_product_entries(
        **scan_tables(spark, source, "list_prices", "crosswalk", "products")
    )
    joined = as_of_join(product_months, entries, ["product_id"])
    return joined.filter(all_not_null("entry_period"))
