"""Backtest of the error in the reports' forward-filled prices, by price age."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    exp,
    explode,
    expr,
    lit,
    log,
    posexplode,
    sort_array,
    struct,
)

from pricepanel.plans.reports.market_median import market_medians
from pricepanel.plans.reports.picks import PICK_INPUTS, SERIES, group_picks
from pricepanel.plans.shared.price_list import get_positive_entries
from pricepanel.sources.inputs import Source, scan_tables

# Represents any amount, or the midpoint of any two amounts, without loss of precision.
_EXACT_PRICE = "decimal(19,5)"


def carried_price_backtest(spark: SparkSession, source: Source) -> DataFrame:
    """Backtest forward-filled prices against actual prices, grouped by age in months.

    Each value in a series is evaluated as a forecast of every later value, for list prices,
    trailing medians and group picks. ``bias_ratio`` is the geometric mean of forecast / actual,
    and ``error_factor`` is the geometric mean of the larger value divided by the smaller.
    """
    tables = scan_tables(spark, source, *PICK_INPUTS, "outlets", "list_prices")
    medians = market_medians(tables["price_obs"], tables["outlets"])
    picks = group_picks(*[tables[name] for name in PICK_INPUTS])
    series = [
        _collect_monthly_series(
            "list",
            get_positive_entries(tables["list_prices"]),
            ["list_code"],
            "factory_price",
        ),
        _collect_monthly_series("median", medians, ["product_id"], "median_amount"),
        _collect_monthly_series("pick", picks, SERIES, "amount"),
    ]

    # Series length is bounded by the month count, and each task pre-aggregates its own pairs.
    pairs = (
        reduce(DataFrame.union, series)
        .select("measure", "points", posexplode("points").alias("earlier", "actual"))
        .select(
            "measure",
            "actual",
            explode(F.slice("points", 1, "earlier")).alias("carried"),
        )
    )
    age = (col("actual.period") - col("carried.period")).cast("int")
    log_error = col("carried.log") - col("actual.log")
    return pairs.groupBy("measure", age.alias("age_months")).agg(
        count("*").alias("trial_count"),
        count_if(expr("carried.price < actual.price")).alias("too_low_count"),
        count_if(expr("carried.price > actual.price")).alias("too_high_count"),
        exp(avg(log_error)).alias("bias_ratio"),
        exp(avg(F.abs(log_error))).alias("error_factor"),
    )


def _collect_monthly_series(
    measure: str, df: DataFrame, keys: list[str], value: str
) -> DataFrame:
    """Return one row per series, with each month's minimum positive value, sorted by month."""
    valid = df.filter(col("period").isNotNull() & (col(value) > 0))
    monthly = valid.groupBy(*keys, "period").agg(
        F.min(value).cast(_EXACT_PRICE).alias("price")
    )
    point = struct("period", "price", log("price").alias("log"))
    series = monthly.groupBy(keys).agg(sort_array(collect_list(point)).alias("points"))
    return series.select(lit(measure).alias("measure"), "points")
