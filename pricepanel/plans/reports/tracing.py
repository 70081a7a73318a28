"""Jobs that expose the reports' intermediate tables for tracing data lineage.

Each job runs the report's own code up to a given step, so its output matches what the report used.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from pricepanel.functions.months import month_start_date, year_and_month
from pricepanel.operators.lookups import join_lookup
from pricepanel.operators.panel import active_months, lookback_join
from pricepanel.plans.reports import evolution, history
from pricepanel.plans.reports.market_median import LOOKBACK_MONTHS
from pricepanel.plans.shared.observations import PRODUCT_MONTH_KEY, with_period
from pricepanel.plans.shared.outlets import (
    GROUP_KEY,
    add_family_rollup,
    filter_market_observations,
    get_competitor_groups,
)
from pricepanel.plans.shared.tax import (
    FiledFlags,
    filter_valid_flags,
    build_tax_lookup_keys,
)
from pricepanel.sources.inputs import Source, scan_table, scan_tables


def competitor_memberships(spark: SparkSession, source: Source) -> DataFrame:
    """List the price evolution groups that each outlet contributes to, and its weight in each."""
    groups = add_family_rollup(
        get_competitor_groups(scan_table(spark, source, "outlet_groups"))
    )
    return groups.select("outlet_id", *GROUP_KEY, "whole_family", "copies")


def median_window_months(spark: SparkSession, source: Source) -> DataFrame:
    """List the months in each trailing median's lookback window, with their price counts."""
    observations = scan_table(spark, source, "price_obs")
    market = filter_market_observations(
        with_period(observations), scan_table(spark, source, "outlets")
    )
    monthly = market.groupBy(PRODUCT_MONTH_KEY).agg(
        month_start_date(col("period")).alias("source_month"),
        count("amount").alias("price_count"),
    )
    targets = active_months(observations, ["product_id"], "observed_at")
    windows = lookback_join(
        monthly, targets, ["product_id"], LOOKBACK_MONTHS, year_to_date=True
    )
    return windows.select(
        "product_id", *year_and_month(), "source_month", "price_count"
    )


def reported_tax_flags(spark: SparkSession, source: Source) -> DataFrame:
    """List tax flags as both reports resolve them: barcode first, with duplicates fanning out."""
    tables = scan_tables(spark, source, "tax_flags", "products")
    keys = build_tax_lookup_keys(tables["products"])
    flags = filter_valid_flags(tables["tax_flags"])
    flag_periods = flags.select("tax_key", "period").distinct()
    product_months = (
        join_lookup(keys, flag_periods, ["tax_key"], "inner")
        .select(PRODUCT_MONTH_KEY)
        .distinct()
    )
    resolved_flags = FiledFlags.of(**tables).attach(product_months)
    return resolved_flags.select("product_id", *year_and_month(), "taxable")


def price_history_unfilled(spark: SparkSession, source: Source) -> DataFrame:
    """Return the price history's monthly values before gap filling and tax removal."""
    tables = scan_tables(spark, source, *history.HISTORY_INPUTS)
    rules = history.HistoryRules()
    unfilled = history.unfilled_history(
        tables, *history.summarise_market(tables, rules), rules
    )
    value_columns = ["factory_price", "retail_price", "median_amount", "taxable"]
    return unfilled.select("product_id", "list_code", *year_and_month(), *value_columns)


def price_history_origins(spark: SparkSession, source: Source) -> DataFrame:
    """Return the lineage of the prices and tax flag for each ``id`` in the price history.

    The flag comes from ``flag_product`` in ``flag_month``, which is later than the row's month if
    the flag was backward-filled. ``flag_borrowed`` marks a flag taken from another product.
    """
    tables = scan_tables(spark, source, *history.HISTORY_INPUTS)
    rules = history.HistoryRules()
    return history.history_panel(
        tables, *history.summarise_market(tables, rules), rules
    ).select(
        "id",
        "product_id",
        "list_code",
        *year_and_month(),
        col("entry_code").alias("priced_under"),
        month_start_date(col("entry_period")).alias("list_month"),
        month_start_date(col("median_period")).alias("median_month"),
        "taxable",
        "flag_borrowed",
        "flag_product",
        month_start_date(col("flag_period")).alias("flag_month"),
    )


def price_evolution_staleness(spark: SparkSession, source: Source) -> DataFrame:
    """Count fresh, forward-filled and null price evolution prices per outlet group and month.

    The report forward-fills prices without limit; ``oldest_months`` is the maximum price age.
    ``borrowed_rows`` counts prices filled from another family with the same subfamily label.
    """
    pipeline = evolution.Evolution(
        scan_tables(spark, source, *evolution.EVOLUTION_INPUTS)
    )
    filled = pipeline.filled(pipeline.unfilled())
    is_same_family = col("pick_family").eqNullSafe(col("family"))
    has_price = col("amount").isNotNull()
    age = when(has_price & is_same_family, col("period") - col("pick_period"))
    return filled.groupBy(*GROUP_KEY, *year_and_month()).agg(
        count_if(age == 0).alias("fresh_rows"),
        count_if(age > 0).alias("carried_rows"),
        count_if(has_price & ~coalesce(age >= 0, lit(False))).alias("borrowed_rows"),
        count_if(~has_price).alias("empty_rows"),
        F.max(when(age >= 0, age)).cast("int").alias("oldest_months"),
    )
