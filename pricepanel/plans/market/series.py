"""Time series jobs, with one series per product and outlet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    datediff,
    lit,
    struct,
    substr,
    when,
)

from pricepanel.functions.dates import ntz_epoch_micros
from pricepanel.operators.lookups import all_not_null, join_lookup
from pricepanel.operators.numbering import add_series_offsets
from pricepanel.operators.panel import scalar_aggregate
from pricepanel.operators.running import (
    WindowFrame,
    RunningAggregate,
    Scan,
    TiePolicy,
    apply_per_series,
    row_position,
    running_totals,
)
from pricepanel.plans.shared.observations import (
    ITEM_KEY,
    REPORT_COLUMNS,
    get_latest_reports,
    filter_priced_with_outlet,
)
from pricepanel.sources.inputs import Source, scan_table
from pricepanel.sources.staging import stage_result, stage_with_cleanup


def observation_numbering(spark: SparkSession, source: Source) -> DataFrame:
    """Number all observations without gaps: overall, per product, and per product and outlet.

    Rows are ordered by product, outlet, time observed, time received and amount, nulls first. Only
    the per-series row number needs a sort; the other two offset it by the sizes of earlier series.
    """
    order_cols = ["observed_at", "received_at", "amount"]
    # Prefix each key so "" can be a null sentinel that also sorts first. The offsets can then use
    # a plain equi-join, which reuses the window's partitioning and avoids another shuffle.
    rows = scan_table(spark, source, "price_obs").withColumns(
        {key: coalesce(concat(lit("="), key), lit("")) for key in ITEM_KEY}
    )
    offsets = stage_with_cleanup(
        spark, "series_offsets", lambda: _compute_row_offsets(rows)
    )

    def add_row_numbers(df: DataFrame, scan: Scan) -> DataFrame:
        return scan(
            df, ITEM_KEY, order_cols, {"series_row": row_position()}, TiePolicy.MANY
        )

    global_position = col("rows_before") + col("series_row")
    return apply_per_series(rows, ITEM_KEY, add_row_numbers, attach=offsets).select(
        global_position.alias("id"),
        (global_position - col("before_product")).alias("product_row"),
        "series_row",
        *[when(col(key) != "", substr(key, lit(2))).alias(key) for key in ITEM_KEY],
        "amount",
        "observed_at",
        "received_at",
    )


def _compute_row_offsets(rows: DataFrame) -> DataFrame:
    """Return the starting row offsets of each product-outlet series and of its product."""
    series_offsets = add_series_offsets(rows.groupBy(ITEM_KEY).count(), ITEM_KEY)
    product_offsets = series_offsets.groupBy("product_id").agg(
        F.min("rows_before").alias("before_product")
    )
    return join_lookup(series_offsets, product_offsets, ["product_id"])


def running_price_extremes(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each series' running maximum and reverse running minimum price, and flag new highs.

    Rows with the same timestamp get the same results. A series' first price is not a new high.
    """
    rows = scan_table(spark, source, "price_obs").filter(
        all_not_null(*ITEM_KEY, "observed_at")
    )
    rows = rows.select(
        *REPORT_COLUMNS, ntz_epoch_micros("observed_at").alias("instant")
    )
    amount = col("amount")
    window_aggs = {
        "highest_so_far": RunningAggregate("max", amount),
        "highest_before": RunningAggregate("max", amount, WindowFrame.BEFORE),
        "lowest_from_here": RunningAggregate("min", amount, WindowFrame.FROM_HERE),
    }
    return running_totals(
        rows, ITEM_KEY, ["instant"], window_aggs, TiePolicy.SHARED
    ).select(
        *REPORT_COLUMNS,
        "highest_so_far",
        "lowest_from_here",
        coalesce(amount > col("highest_before"), lit(False)).alias("new_high"),
    )


def latest_price_per_outlet(spark: SparkSession, source: Source) -> DataFrame:
    """Take a snapshot of each outlet's latest price for each product, with its age in days."""
    rows = filter_priced_with_outlet(scan_table(spark, source, "price_obs"))
    latest = stage_result(
        get_latest_reports(rows, ITEM_KEY, count("*").alias("report_count")), "latest"
    )
    snapshot_date = scalar_aggregate(latest, F.max("observed_at").cast("date"))
    return latest.withColumn(
        "age_days", datediff(snapshot_date, col("observed_at").cast("date"))
    )


def outlet_price_spells(spark: SparkSession, source: Source) -> DataFrame:
    """Collapse repeated reports into price spells, the validity intervals between price changes.

    Reports with the same timestamp are deduplicated by latest ``received_at``, then lowest amount.
    """
    rows = filter_priced_with_outlet(scan_table(spark, source, "price_obs"))
    return apply_per_series(rows.drop("period"), ITEM_KEY, _build_price_intervals)


def _build_price_intervals(rows: DataFrame, scan: Scan) -> DataFrame:
    """Build one validity interval per price change, ending at the next change."""
    observed_at = col("observed_at")
    window_aggs = {
        "position": row_position(),
        "previous_amount": RunningAggregate(
            "nearest", col("amount"), WindowFrame.BEFORE
        ),
        "previous_time": RunningAggregate("nearest", observed_at, WindowFrame.BEFORE),
        "reports": RunningAggregate("sum", lit(1), WindowFrame.WHOLE),
        "final_time": RunningAggregate("max", observed_at, WindowFrame.WHOLE),
    }
    reports = scan(
        get_latest_reports(rows, [*ITEM_KEY, "observed_at"]),
        ITEM_KEY,
        ["observed_at"],
        window_aggs,
    )
    changes = reports.filter("amount IS DISTINCT FROM previous_amount")

    next_change = RunningAggregate(
        "nearest", struct(observed_at, "previous_time", "position"), WindowFrame.AFTER
    )
    spells = scan(
        changes,
        ITEM_KEY,
        ["observed_at"],
        {"number": row_position(), "next": next_change},
    )
    end_position = coalesce("next.position", col("reports") + 1)
    return spells.select(
        *ITEM_KEY,
        col("number").alias("spell_number"),
        "amount",
        observed_at.alias("valid_from"),
        coalesce("next.previous_time", "final_time").alias("last_seen_at"),
        col("next.observed_at").alias("valid_to"),
        (end_position - col("position")).alias("report_count"),
    )
