"""Monitor outlet reporting activity and sample reports for field audits."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_if,
    datediff,
    lag,
    least,
    lit,
    xxhash64,
    zeroifnull,
)

from pricepanel.functions.labels import normalize_label
from pricepanel.functions.months import to_month_index, year_and_month
from pricepanel.operators.lookups import all_not_null, join_lookup
from pricepanel.operators.numbering import top_per_group
from pricepanel.operators.panel import (
    month_axis_array,
    observed_months,
    scalar_aggregate,
)
from pricepanel.plans.shared.observations import REPORT_COLUMNS, with_period
from pricepanel.sources.inputs import Source, scan_table
from pricepanel.sources.staging import stage_result


def outlet_reporting_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize reporting frequency and inactivity for each registered outlet.

    A month counts as missed only if the dataset has other observations for it, so a global outage
    does not count against an outlet.
    """
    observations = scan_table(spark, source, "price_obs").filter(
        all_not_null("observed_at")
    )
    days = observations.select(
        "outlet_id", col("observed_at").cast("date").alias("day")
    )
    days = stage_result(days.distinct(), "reporting_days")
    months = observed_months(days, "day")

    previous_day = lag("day").over(Window.partitionBy("outlet_id").orderBy("day"))
    activity = (
        days.withColumn("previous", previous_day)
        .groupBy("outlet_id")
        .agg(
            count("*").alias("day_count"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.max(datediff("day", "previous")).alias("longest_gap_days"),
            count_if(to_month_index("day") > to_month_index("previous")).alias(
                "later_months"
            ),
        )
    )
    months_after_first = len(months) - array_position(
        month_axis_array(months), to_month_index("first_day")
    )
    outlets = scan_table(spark, source, "outlets").join(activity, "outlet_id", "left")
    return outlets.select(
        "outlet_id",
        "segment",
        zeroifnull("day_count").alias("day_count"),
        "first_day",
        "last_day",
        "longest_gap_days",
        (months_after_first - col("later_months")).alias("missed_months"),
        datediff(scalar_aggregate(days, F.max("day")), "last_day").alias("silent_days"),
    )


def outlet_audit_sample(
    spark: SparkSession, source: Source, per_stratum: int = 20, seed: int = 1
) -> DataFrame:
    """Draw a reproducible random sample of distinct reports, stratified by outlet segment and month.

    Reports are ranked by a hash of their content and the seed, so the sample does not depend on
    input order or partitioning. ``sample_weight`` is the number of reports each row represents.
    """
    outlets = scan_table(spark, source, "outlets")
    segments = outlets.select(
        "outlet_id", normalize_label("segment").alias("segment")
    ).dropna()
    reports = scan_table(spark, source, "price_obs").select(REPORT_COLUMNS)
    reports = reports.filter(all_not_null(*REPORT_COLUMNS))
    candidates = with_period(
        join_lookup(reports, segments, ["outlet_id"], "inner").distinct()
    )

    stratum_key = ["segment", "period"]
    row_hash = xxhash64(lit(seed), *REPORT_COLUMNS)
    sample = top_per_group(
        candidates, stratum_key, [row_hash, *REPORT_COLUMNS], per_stratum, "draw"
    )
    sizes = candidates.groupBy(stratum_key).agg(count("*").alias("stratum_size"))
    size = col("stratum_size")
    return join_lookup(sample, sizes, stratum_key, match_nulls=True).select(
        *REPORT_COLUMNS,
        "segment",
        *year_and_month(),
        size,
        (size / least(size, lit(per_stratum))).alias("sample_weight"),
    )
