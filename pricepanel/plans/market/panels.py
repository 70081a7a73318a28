"""Monthly panels of product availability and prices."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lead,
    least,
    sequence,
    when,
)

from pricepanel.functions.months import year_and_month
from pricepanel.operators.frequencies import value_frequencies
from pricepanel.operators.panel import densify_panel, observed_months, scalar_aggregate
from pricepanel.operators.quantiles import weighted_median
from pricepanel.operators.running import (
    WindowFrame,
    RunningAggregate,
    apply_with_shared_shuffle,
    in_window,
)
from pricepanel.plans.shared.observations import (
    ITEM_KEY,
    PRODUCT_MONTH_KEY,
    get_latest_reports,
    filter_priced,
    filter_priced_with_outlet,
)
from pricepanel.sources.inputs import Source, scan_table
from pricepanel.sources.staging import stage_result

# A price is valid in the month it is reported and for this many months afterwards.
PRICE_VALIDITY_MONTHS = 2


def product_availability_panel(spark: SparkSession, source: Source) -> DataFrame:
    """Report each product's outlet coverage and availability status per observed month.

    ``status`` is ``offered``, a ``gap`` between offers, ``gone`` after the last, ``not_yet``
    before the first, or ``never``.
    """
    observations = scan_table(spark, source, "price_obs")
    catalogue = scan_table(spark, source, "products").select("product_id")
    offer_counts = (
        filter_priced(observations)
        .groupBy(PRODUCT_MONTH_KEY)
        .agg(
            count("*").alias("observation_count"),
            count_distinct("outlet_id").alias("outlet_count"),
        )
    )
    panel = densify_panel(catalogue, observed_months(observations, "observed_at"))
    panel = panel.join(offer_counts, PRODUCT_MONTH_KEY, "left").fillna(0)

    is_offered = col("observation_count") > 0
    offer_month = when(is_offered, col("period"))
    window_aggs = {
        "latest_offer": RunningAggregate("max", offer_month),
        "final_offer": RunningAggregate("max", offer_month, WindowFrame.WHOLE),
    }
    status = (
        when(is_offered, "offered")
        .when(col("final_offer").isNull(), "never")
        .when(col("latest_offer").isNull(), "not_yet")
        .when(col("final_offer") > col("period"), "gap")
        .otherwise("gone")
    )
    return in_window(panel, ["product_id"], ["period"], window_aggs).select(
        "product_id",
        *year_and_month(),
        "observation_count",
        "outlet_count",
        status.alias("status"),
        (col("period") - col("latest_offer")).cast("int").alias("months_since_offered"),
    )


def standing_price_panel(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise the prices in effect at each month end, counting each outlet once.

    Uses each outlet's latest price, which expires two months after the month it was reported.
    """
    rows = filter_priced_with_outlet(scan_table(spark, source, "price_obs"))
    active_prices = apply_with_shared_shuffle(
        rows, ITEM_KEY, _forward_fill_closing_prices
    )
    carried_count = count_if(col("reported") < col("period")).alias("carried")
    counts = value_frequencies(
        active_prices, PRODUCT_MONTH_KEY, "amount", also=[carried_count]
    )
    counts = stage_result(counts, "standing_price_counts")
    extra_aggs = [
        F.sum("carried").alias("carried_count"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
    ]
    panel = weighted_median(
        counts, PRODUCT_MONTH_KEY, "amount", "median", "outlet_count", extra_aggs
    )
    panel = stage_result(panel, "standing_prices")
    last_month = scalar_aggregate(panel, F.max("period") - PRICE_VALIDITY_MONTHS)
    return panel.filter(col("period") <= last_month).select(
        "product_id",
        *year_and_month(),
        "outlet_count",
        "carried_count",
        "min_amount",
        col("median").cast("double").alias("median_amount"),
        "max_amount",
    )


def _forward_fill_closing_prices(rows: DataFrame) -> DataFrame:
    """Forward-fill each item's monthly closing price to every ``period`` in which it is valid."""
    closing_prices = get_latest_reports(rows, [*ITEM_KEY, "period"]).withColumnRenamed(
        "period", "reported"
    )
    next_report_month = lead("reported").over(
        Window.partitionBy(ITEM_KEY).orderBy("reported")
    )
    valid_until = least(col("reported") + PRICE_VALIDITY_MONTHS, next_report_month - 1)
    intervals = closing_prices.withColumn("until", valid_until)
    return intervals.withColumn("period", explode(sequence("reported", "until")))
