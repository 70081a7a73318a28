"""Lag and pass-through of factory price changes to shelf prices."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence

from pricepanel.operators.frequencies import FREQUENCY_COL, value_frequencies
from pricepanel.operators.lookups import join_lookup
from pricepanel.operators.quantiles import group_median, weighted_median
from pricepanel.plans.shared.observations import PRODUCT_MONTH_KEY, filter_priced
from pricepanel.plans.shared.outlets import GROUP_KEY
from pricepanel.plans.shared.price_list import get_positive_entries
from pricepanel.sources.inputs import Source, scan_tables
from pricepanel.sources.staging import stage_result


def list_price_response_lags(
    spark: SparkSession, source: Source, longest_lag: int = 6
) -> DataFrame:
    """Measure how many months each outlet group takes to respond to a factory price change.

    Each change in a product's maximum factory price is compared with the change in a group's median
    price 0 to ``longest_lag`` months later. ``pass_through`` is the median ratio of market change to
    list change: 1 means the change is fully passed through in that month.
    """
    tables = scan_tables(
        spark, source, "price_obs", "outlet_groups", "crosswalk", "list_prices"
    )
    members = (
        tables["outlet_groups"].select("outlet_id", *GROUP_KEY).dropna().distinct()
    )
    prices = join_lookup(
        filter_priced(tables["price_obs"]), members, ["outlet_id"], "inner"
    )
    medians = group_median(prices, [*GROUP_KEY, *PRODUCT_MONTH_KEY], "amount", "price")
    market_changes = _compute_monthly_changes(
        medians, [*GROUP_KEY, "product_id"], "market_change"
    )

    entries = get_positive_entries(tables["list_prices"])
    product_entries = join_lookup(
        tables["crosswalk"].dropna().distinct(), entries, ["list_code"], "inner"
    )
    max_prices = product_entries.groupBy(PRODUCT_MONTH_KEY).agg(
        F.max("factory_price").alias("price")
    )
    lagged_list_changes = (
        _compute_monthly_changes(max_prices, ["product_id"], "list_change")
        .filter("list_change != 0")
        .withColumn("lag_months", explode(sequence(lit(0), lit(longest_lag))))
        .withColumn("period", col("period") + col("lag_months"))
    )

    keys = [*GROUP_KEY, "lag_months"]
    pairs = join_lookup(market_changes, lagged_list_changes, PRODUCT_MONTH_KEY, "inner")
    pairs = pairs.withColumn("ratio", col("market_change") / col("list_change"))
    ratios = stage_result(value_frequencies(pairs, keys, "ratio"), "response_ratios")
    directions = {"followed_count": col("ratio") > 0, "opposed_count": col("ratio") < 0}
    count_exprs = [
        F.sum(condition.cast("int") * col(FREQUENCY_COL)).alias(name)
        for name, condition in directions.items()
    ]
    summary = weighted_median(
        ratios, keys, "ratio", "pass_through", "pair_count", count_exprs
    )
    return summary.select(*keys, "pair_count", *directions, "pass_through")


def _compute_monthly_changes(
    prices: DataFrame, keys: list[str], output_col: str
) -> DataFrame:
    """Compute the relative month-over-month change in ``price`` where the prior month has a price."""
    previous_month_window = (
        Window.partitionBy(keys).orderBy("period").rangeBetween(-1, -1)
    )
    with_previous = prices.withColumn(
        "before", F.max("price").over(previous_month_window)
    )
    change = (col("price") - col("before")).cast("double") / col("before").cast(
        "double"
    )
    return with_previous.filter("before IS NOT NULL").select(
        *keys, "period", change.alias(output_col)
    )
