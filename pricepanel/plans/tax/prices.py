"""Net-of-tax prices and the pass-through of tax changes to observed prices."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count_if, explode, lag, sequence, zeroifnull

from pricepanel.functions.months import year_and_month
from pricepanel.functions.pricing import safe_divide, remove_tax
from pricepanel.operators.fill import as_of_join
from pricepanel.operators.lookups import join_lookup
from pricepanel.operators.panel import active_months
from pricepanel.operators.quantiles import subset_medians
from pricepanel.plans.shared.observations import (
    PRODUCT_MONTH_KEY,
    REPORT_COLUMNS,
    filter_priced,
    with_period,
)
from pricepanel.plans.shared.tax import resolve_tax_flags
from pricepanel.sources.inputs import Source, scan_table, scan_tables
from pricepanel.sources.staging import stage_result

MONTHS_EACH_SIDE = 3


def net_of_tax_observations(spark: SparkSession, source: Source) -> DataFrame:
    """Remove sales tax from each observation using the latest flag as of its month.

    Products missing from the catalogue can still match a flag by product code.
    """
    tables = scan_tables(spark, source, "price_obs", "products", "tax_flags")
    flags = resolve_tax_flags(
        tables["tax_flags"], tables["products"], catalogued_only=False
    )
    product_months = active_months(tables["price_obs"], ["product_id"], "observed_at")
    effective_flags = as_of_join(
        product_months, flags.drop("by_barcode"), ["product_id"]
    )
    return join_lookup(
        with_period(tables["price_obs"]), effective_flags, PRODUCT_MONTH_KEY
    ).select(
        *REPORT_COLUMNS, "taxable", remove_tax("amount", "taxable").alias("net_amount")
    )


def tax_change_pass_through(spark: SparkSession, source: Source) -> DataFrame:
    """Measure how market prices moved when a product became taxed or exempt.

    Compares the median price of the three months starting at the change with the previous three.
    """
    flags = resolve_tax_flags(**scan_tables(spark, source, "tax_flags", "products"))
    was_taxed = lag("now_taxed").over(
        Window.partitionBy("product_id").orderBy("period")
    )
    changes = (
        flags.withColumn("now_taxed", col("taxable") == 1)
        .withColumn("was_taxed", was_taxed)
        .filter("now_taxed != was_taxed")
        .select("product_id", col("period").alias("changed"), "now_taxed")
    )
    changes = stage_result(changes, "tax_changes")

    change_key = ["product_id", "changed"]
    change_period = col("changed")
    periods = sequence(
        change_period - MONTHS_EACH_SIDE, change_period + MONTHS_EACH_SIDE - 1
    )
    window_months = changes.select(*change_key, explode(periods).alias("period"))
    observations = filter_priced(scan_table(spark, source, "price_obs"))
    counts = (
        join_lookup(observations, window_months, PRODUCT_MONTH_KEY, "inner")
        .groupBy(*change_key, "amount")
        .agg(
            count_if(col("period") < change_period).alias("before_count"),
            count_if(col("period") >= change_period).alias("after_count"),
        )
    )
    medians = subset_medians(
        counts,
        change_key,
        "amount",
        {"before_median": "before_count", "after_median": "after_count"},
    )
    return changes.join(medians, change_key, "left").select(
        "product_id",
        *year_and_month("changed"),
        "now_taxed",
        zeroifnull("before_count").alias("before_count"),
        col("before_median").cast("double"),
        zeroifnull("after_count").alias("after_count"),
        col("after_median").cast("double"),
        safe_divide("after_median", "before_median").alias("price_ratio"),
    )
