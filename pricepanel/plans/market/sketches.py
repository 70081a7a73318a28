"""Approximate aggregates using mergeable sketches, whose size does not grow with row count."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_n_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    xxhash64,
    year,
)

from pricepanel.functions.months import year_and_month
from pricepanel.operators.panel import active_months, explode_to_later_months
from pricepanel.plans.reports.market_median import LOOKBACK_MONTHS
from pricepanel.plans.shared.observations import (
    PRODUCT_MONTH_KEY,
    filter_priced,
    filter_priced_with_outlet,
    with_period,
)
from pricepanel.plans.shared.outlets import filter_market_observations
from pricepanel.plans.shared.publishing import full_refresh
from pricepanel.sources.inputs import Source, scan_table
from pricepanel.sources.schemas import MONEY

# Sketch sizes: a rank error of about 0.15%, a count error of about 0.8%, and a frequency error
# that never exceeds 0.2% of the group.
QUANTILE_SKETCH_K = 2000
DISTINCT_SKETCH_BITS = 14
MAX_TRACKED_PRICES = 2000

DOMINANT_MIN_GROUP_SIZE = 100
# Midpoint between the share that must be reported (5%) and the share that must be excluded (4%).
DOMINANT_SHARE = 0.045

_MIN_AMOUNT = Decimal("0.0001")


def approx_trailing_median(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the trailing market median and 90th percentile, with at most 1% rank error.

    Builds one KLL sketch per product-month, then merges the sketches in each window.
    """
    observations = scan_table(spark, source, "price_obs")
    rows = with_period(
        observations.dropna(subset=["product_id", "observed_at", "amount"])
    )
    rows = filter_market_observations(rows, scan_table(spark, source, "outlets"))
    scaled_amount = (col("amount") * int(1 / _MIN_AMOUNT)).cast("long")
    monthly_sketches = rows.groupBy(PRODUCT_MONTH_KEY).agg(
        kll_sketch_agg_bigint(scaled_amount, QUANTILE_SKETCH_K).alias("sketch")
    )
    window_sketches = (
        explode_to_later_months(monthly_sketches, LOOKBACK_MONTHS, year_to_date=True)
        .groupBy(PRODUCT_MONTH_KEY)
        .agg(kll_merge_agg_bigint("sketch", QUANTILE_SKETCH_K).alias("sketch"))
    )

    def estimate_quantile(fraction: float):
        scaled_quantile = kll_sketch_get_quantile_bigint("sketch", lit(fraction))
        return (scaled_quantile * lit(_MIN_AMOUNT)).cast(MONEY)

    target_months = active_months(observations, ["product_id"], "observed_at")
    return window_sketches.join(target_months, PRODUCT_MONTH_KEY, "left_semi").select(
        "product_id",
        *year_and_month(),
        kll_sketch_get_n_bigint("sketch").alias("price_count"),
        estimate_quantile(0.5).alias("approx_median"),
        estimate_quantile(0.9).alias("approx_p90"),
    )


def approx_outlet_reach(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Estimate each product's distinct outlet count per month, per year and over all time.

    The monthly sketches are stored as ``outlet_reach_sketches``; the yearly and all-time rollups,
    which have a null month or year, are merged from that table.
    """
    rows = filter_priced_with_outlet(scan_table(spark, source, "price_obs"))
    monthly_sketches = rows.groupBy(PRODUCT_MONTH_KEY).agg(
        count("*").alias("observation_count"),
        # Hash first: HLL sketches skip empty strings, which are valid outlet IDs here.
        hll_sketch_agg(xxhash64("outlet_id"), DISTINCT_SKETCH_BITS).alias("outlets"),
    )
    sketches = monthly_sketches.select(
        "product_id", *year_and_month(), "observation_count", "outlets"
    )
    stored_sketches = full_refresh(
        spark, output, "outlet_reach_sketches", lambda: sketches
    )
    keys = ["product_id", "year", "month"]
    return stored_sketches.groupingSets([keys, keys[:2], keys[:1]], *keys).agg(
        F.sum("observation_count").alias("observation_count"),
        hll_sketch_estimate(hll_union_agg("outlets")).alias("approx_outlets"),
    )


def approx_dominant_prices(spark: SparkSession, source: Source) -> DataFrame:
    """Find prices with a share of 5% or more in product-years with at least 100 observations."""
    max_candidates = int(1 / DOMINANT_SHARE) + 1
    top_prices = call_function(
        "approx_top_k", col("amount"), lit(max_candidates), lit(MAX_TRACKED_PRICES)
    )
    groups = (
        filter_priced(scan_table(spark, source, "price_obs"))
        .groupBy("product_id", year("observed_at").alias("year"))
        .agg(count("*").alias("group_count"), top_prices.alias("prices"))
        .filter(col("group_count") >= DOMINANT_MIN_GROUP_SIZE)
    )
    prices = groups.select("*", inline("prices").alias("amount", "approx_count"))
    return prices.filter(
        col("approx_count") >= DOMINANT_SHARE * col("group_count")
    ).select("product_id", "year", "amount", "group_count", "approx_count")
