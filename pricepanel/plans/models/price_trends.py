"""Product price trends and forecasts. Growth is multiplicative, so the models use log prices."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    lit,
    log,
    max_by,
    median,
    regr_slope,
    sqrt,
)

from pricepanel.functions.months import year_and_month
from pricepanel.functions.pricing import clip
from pricepanel.functions.repeatable import deterministic_sum
from pricepanel.operators.panel import densify_panel, scalar_aggregate
from pricepanel.operators.quantiles import group_median
from pricepanel.plans.shared.observations import (
    PRODUCT_MONTH_KEY,
    compute_monthly_medians,
)
from pricepanel.sources.inputs import Source, scan_table
from pricepanel.sources.staging import stage_result

MIN_MONTHS = 6
FORECAST_MONTHS = 3

# Exponential decay factor per month of age, used to estimate a product's current level.
MONTHLY_DECAY = 0.75
# Clip each monthly level to within this distance of the product's median level, in log space.
MAX_ADJUSTMENT = 0.3
# Keeps a forecast finite even if a mistyped year puts it centuries ahead.
_LOG_PRICE_LIMIT = 40


def product_price_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each product's annual price growth and project its price for the next month.

    Fits a least-squares regression to log monthly medians. Requires at least six months of data.
    """
    observations = scan_table(spark, source, "price_obs")
    log_price = log("median_amount")
    trends = (
        compute_monthly_medians(observations)
        .groupBy("product_id")
        .agg(
            count("*").alias("month_count"),
            regr_slope(log_price, "period").alias("slope"),
            avg(log_price).alias("mean_price"),
            avg("period").alias("mean_period"),
            F.max("period").alias("last_period"),
        )
    )
    trends = stage_result(trends, "trend_lines")
    next_period = scalar_aggregate(trends, F.max("last_period") + 1)
    log_projection = col("mean_price") + col("slope") * (
        next_period - col("mean_period")
    )
    return trends.filter(col("month_count") >= MIN_MONTHS).select(
        "product_id",
        "month_count",
        exp(12 * col("slope")).alias("yearly_factor"),
        exp(log_projection).alias("projected_amount"),
    )


def market_price_forecast(spark: SparkSession, source: Source) -> DataFrame:
    """Backtest a forecast of each product's median price, holding out the last three months.

    The output includes the forecast, the actual median and the last price carried forward.
    A single month's median is noisy, so the forecast starts from a smoothed level and applies
    the median growth rate across products.
    """
    medians = compute_monthly_medians(scan_table(spark, source, "price_obs"))
    medians = medians.withColumn("median_amount", col("median_amount").cast("double"))
    medians = stage_result(medians, "monthly_medians")
    last_period = medians.agg(F.max("period")).first()[0] or 0
    holdout_periods = range(last_period - FORECAST_MONTHS + 1, last_period + 1)

    history = medians.filter(col("period") < holdout_periods.start)
    growth_rate = _compute_median_growth(history)
    trend = growth_rate * (col("period") - holdout_periods.start)
    levels = _estimate_current_levels(
        history.withColumn("level", log("median_amount") - trend)
    )
    forecasts = densify_panel(levels, holdout_periods).join(
        medians, PRODUCT_MONTH_KEY, "left"
    )
    log_forecast = clip(col("level") + trend, -_LOG_PRICE_LIMIT, _LOG_PRICE_LIMIT)
    return forecasts.select(
        "product_id",
        *year_and_month(),
        col("median_amount").alias("actual_median"),
        "carried_median",
        exp(log_forecast).alias("forecast_amount"),
    )


def _compute_median_growth(history: DataFrame) -> float:
    """Return the median of per-product monthly log growth rates, each rounded to five decimals."""
    slope = regr_slope(log("median_amount"), "period").cast("decimal(8,5)")
    slopes = history.groupBy("product_id").agg(
        slope.alias("slope"), count("*").alias("months")
    )
    growth = group_median(
        slopes.filter(col("months") >= MIN_MONTHS), [], "slope", "growth"
    )
    return float(growth.first()[0] or 0)


def _estimate_current_levels(history: DataFrame) -> DataFrame:
    """Average each product's monthly ``level``, weighted by recency and sqrt(observation count)."""
    product_window = Window.partitionBy("product_id")
    median_level = median("level").over(product_window)
    age_months = F.max("period").over(product_window) - col("period")
    weighted = history.withColumns(
        {
            "level": clip(
                col("level"),
                median_level - MAX_ADJUSTMENT,
                median_level + MAX_ADJUSTMENT,
            ),
            "weight": sqrt("observation_count") * F.pow(lit(MONTHLY_DECAY), age_months),
        }
    )
    weight = col("weight")
    levels = weighted.groupBy("product_id").agg(
        (deterministic_sum(weight * col("level")) / deterministic_sum(weight)).alias(
            "level"
        ),
        max_by("median_amount", "period").alias("carried_median"),
        count("*").alias("months"),
    )
    return levels.filter(col("months") >= MIN_MONTHS)
