"""Price summaries per product and week or month.

Unless stated otherwise, jobs use observations that have a product, a timestamp and a positive
amount, and do not deduplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count_if,
    datediff,
    expr,
    when,
    year,
)

from pricepanel.functions.dates import calendar_week, week_bounds
from pricepanel.functions.months import to_month_index, year_and_month
from pricepanel.functions.pricing import safe_divide
from pricepanel.operators.frequencies import FREQUENCY_COL, value_frequencies
from pricepanel.operators.panel import scalar_aggregate
from pricepanel.operators.quantiles import (
    subset_medians,
    trailing_quantiles,
    weighted_median,
    window_percentile,
)
from pricepanel.plans.shared.observations import (
    PRODUCT_MONTH_KEY,
    REPORT_COLUMNS,
    count_monthly_amounts,
    compute_monthly_medians,
    filter_priced,
    with_period,
)
from pricepanel.sources.inputs import Source, scan_table
from pricepanel.sources.staging import stage_result

BAND_MONTHS = 6
QUARTILES = {"lower_quartile": 0.25, "median_amount": 0.5, "upper_quartile": 0.75}


def monthly_price_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Compute month-over-month and year-over-year ratios of each product's median price.

    A ratio is null if the comparison month has no prices; there is no fallback to another month.
    """
    medians = compute_monthly_medians(scan_table(spark, source, "price_obs"))
    median = col("median_amount").cast("double")
    product_window = Window.partitionBy("product_id").orderBy("period")

    def compute_lag_ratio(lag_months: int):
        return median / F.max(median).over(
            product_window.rangeBetween(-lag_months, -lag_months)
        )

    return medians.select(
        "product_id",
        *year_and_month(),
        "observation_count",
        median.alias("median_amount"),
        compute_lag_ratio(1).alias("month_ratio"),
        compute_lag_ratio(12).alias("year_ratio"),
    )


def weekly_price_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise each product's prices by the date dimension's weeks, which never span two years."""
    observed_date = col("observed_at").cast("date")
    keys = ["product_id", "week_start"]
    rows = filter_priced(scan_table(spark, source, "price_obs"))
    rows = rows.withColumn("week_start", week_bounds(observed_date)[0])
    # Count distinct days with a weekday bitmask to avoid an extra shuffle.
    weekday_mask = bit_or(expr("shiftleft(1, weekday(observed_at))")).alias("weekdays")
    extra_aggs = [
        bit_count(bit_or("weekdays")).cast("long").alias("day_count"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
    ]
    counts = value_frequencies(rows, keys, "amount", also=[weekday_mask])
    weekly_stats = weighted_median(
        counts, keys, "amount", "median_amount", "observation_count", extra_aggs
    )
    week_start = col("week_start")
    return weekly_stats.select(
        "product_id",
        year(week_start).alias("year"),
        calendar_week(week_start).alias("week"),
        week_start,
        week_bounds(week_start)[1].alias("week_end"),
        "observation_count",
        "day_count",
        "min_amount",
        col("median_amount").cast("double"),
        "max_amount",
    )


def rolling_six_month_quartiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute exact price quartiles per product and month over the preceding six months."""
    observations = scan_table(spark, source, "price_obs")
    bands = trailing_quantiles(
        count_monthly_amounts(observations),
        ["product_id"],
        "amount",
        QUARTILES,
        months=BAND_MONTHS,
        year_to_date=False,
        size="price_count",
    )
    bands = stage_result(bands, "price_bands")
    last_month = scalar_aggregate(bands, F.max("period") - BAND_MONTHS)
    return bands.filter(col("period") <= last_month).select(
        "product_id",
        *year_and_month(),
        "price_count",
        *[col(name).cast("double") for name in QUARTILES],
    )


def observation_against_month_median(spark: SparkSession, source: Source) -> DataFrame:
    """Add the exact product-month median to every observation, including invalid ones."""
    rows = with_period(scan_table(spark, source, "price_obs"))
    return window_percentile(rows, PRODUCT_MONTH_KEY, "amount", "month_median").select(
        *REPORT_COLUMNS,
        "month_median",
        safe_divide("amount", "month_median").alias("median_ratio"),
    )


def late_arrival_restatements(spark: SparkSession, source: Source) -> DataFrame:
    """Report which monthly medians changed because observations arrived after month close."""
    is_late = to_month_index("received_at") > col("period")
    delay_days = datediff(
        col("received_at").cast("date"), col("observed_at").cast("date")
    )
    counts = value_frequencies(
        filter_priced(scan_table(spark, source, "price_obs")),
        PRODUCT_MONTH_KEY,
        "amount",
        also=[
            count_if(~is_late).alias("on_time_count"),
            F.max(when(is_late, delay_days)).alias("delay"),
        ],
    )
    medians = subset_medians(
        counts,
        PRODUCT_MONTH_KEY,
        "amount",
        {"median_at_close": "on_time_count", "final_median": FREQUENCY_COL},
        also=[F.max("delay").alias("max_delay_days")],
    )
    return medians.filter(col("max_delay_days").isNotNull()).select(
        "product_id",
        *year_and_month(),
        "on_time_count",
        (col(FREQUENCY_COL) - col("on_time_count")).alias("late_count"),
        col("median_at_close").cast("double"),
        col("final_median").cast("double"),
        expr("median_at_close IS DISTINCT FROM final_median").alias("restated"),
        "max_delay_days",
    )
