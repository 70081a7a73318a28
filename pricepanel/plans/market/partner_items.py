"""Market prices for the partner's item list."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull

from pricepanel.functions.months import to_month_index, year_and_month
from pricepanel.functions.pricing import remove_tax
from pricepanel.operators.frequencies import FREQUENCY_COL, value_frequencies
from pricepanel.operators.lookups import all_not_null, join_lookup
from pricepanel.operators.quantiles import weighted_median
from pricepanel.plans.shared.observations import (
    PRODUCT_MONTH_KEY,
    count_monthly_amounts,
    filter_priced,
)
from pricepanel.sources.inputs import Source, scan_tables
from pricepanel.sources.staging import stage_result


def partner_item_market_prices(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each partner item's latest market price, using its own tax flag for the net price.

    The price is the median over all linked products in the last month in which any was priced.
    """
    tables = scan_tables(spark, source, "partner_items", "partner_codes", "price_obs")
    items = (
        tables["partner_items"]
        .filter(all_not_null("partner_code"))
        .groupBy("partner_code")
        .agg(F.max("partner_taxable").alias("partner_taxable"))
    )
    latest_periods = (
        filter_priced(tables["price_obs"])
        .groupBy("product_id")
        .agg(to_month_index(F.max("observed_at")).alias("period"))
    )
    links = join_lookup(
        tables["partner_codes"].dropna().distinct(), latest_periods, ["product_id"]
    )
    links = stage_result(links, "partner_links")
    link_stats = links.groupBy("partner_code").agg(
        count("*").alias("product_count"), F.max("period").alias("period")
    )

    # An item's latest month is also the latest month of every linked product priced in that month.
    item_month_keys = ["partner_code", "period"]
    linked_counts = join_lookup(
        count_monthly_amounts(tables["price_obs"]), links, PRODUCT_MONTH_KEY, "inner"
    )
    item_counts = value_frequencies(
        linked_counts, item_month_keys, "amount", FREQUENCY_COL
    )
    medians = weighted_median(
        item_counts, item_month_keys, "amount", "gross_median", "observation_count"
    )

    rows = items.join(link_stats, "partner_code", "left").join(
        medians, item_month_keys, "left"
    )
    return rows.select(
        "partner_code",
        "partner_taxable",
        zeroifnull("product_count").alias("product_count"),
        *year_and_month(),
        zeroifnull("observation_count").alias("observation_count"),
        col("gross_median").cast("double"),
        remove_tax("gross_median", "partner_taxable").alias("net_median"),
    )
