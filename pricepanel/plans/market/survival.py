"""Survival analysis of posted prices."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    product,
)

from pricepanel.functions.labels import normalize_label
from pricepanel.operators.lookups import join_lookup
from pricepanel.plans.market.series import outlet_price_spells
from pricepanel.sources.inputs import Source, scan_table


def price_survival_curves(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate per outlet segment how long a posted price stays unchanged.

    ``survival`` is the Kaplan-Meier estimate of the share of prices that last beyond
    ``duration_days``. A price with no observed end is right-censored: it counts as at risk until
    its last report, but not as changed. An outlet's first price for a product is excluded, since
    its start is unknown. Outlets without a known segment form the null group.
    """
    outlets = scan_table(spark, source, "outlets")
    segments = outlets.select("outlet_id", normalize_label("segment").alias("segment"))
    end_date = coalesce("valid_to", "last_seen_at").cast("date")
    duration = datediff(end_date, col("valid_from").cast("date")).alias("duration_days")
    spells = outlet_price_spells(spark, source).filter("spell_number > 1")
    spell_durations = spells.select(
        "outlet_id", duration, col("valid_to").isNotNull().alias("changed")
    )
    counts = (
        join_lookup(spell_durations, segments, ["outlet_id"])
        .groupBy("segment", "duration_days")
        .agg(count("*").alias("spells"), count_if("changed").alias("changed_count"))
    )

    # Distinct durations per segment are bounded by the date range, so plain windows are safe.
    segment_window = Window.partitionBy("segment")
    changed_count = col("changed_count")
    at_risk_count = F.sum("spells").over(segment_window.orderBy(desc("duration_days")))
    conditional_survival = (col("at_risk_count") - changed_count) / col("at_risk_count")
    return counts.withColumn("at_risk_count", at_risk_count).select(
        "segment",
        "duration_days",
        "at_risk_count",
        changed_count,
        (col("spells") - changed_count).alias("censored_count"),
        product(conditional_survival)
        .over(segment_window.orderBy("duration_days"))
        .alias("survival"),
    )
