"""Trailing market medians, maintained incrementally without recounting old observations."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, expr, lit, shiftright, when, zeroifnull

from pricepanel.functions.months import (
    month_bitmask,
    month_range_bitmask,
    year_and_month,
    year_of,
)
from pricepanel.operators.frequencies import FREQUENCY_COL, value_frequencies
from pricepanel.operators.lookups import all_not_null, is_broadcastable, filter_by_keys
from pricepanel.operators.panel import (
    MonthAxis,
    lookback_target_bounds,
    explode_month_bitmask,
)
from pricepanel.operators.quantiles import trailing_quantiles
from pricepanel.plans.reports.market_median import LOOKBACK_MONTHS, market_amounts
from pricepanel.plans.shared.observations import PRODUCT_MONTH_KEY
from pricepanel.plans.shared.outlets import filter_market_outlets
from pricepanel.sources.inputs import Source, scan_arrivals, scan_table
from pricepanel.sources.loads import (
    ArrivalLog,
    Delivery,
    split_into_loads,
    compute_yearly_cutoffs,
)
from pricepanel.sources.partitions import PartitionedTable
from pricepanel.sources.schemas import MONEY, TIME
from pricepanel.sources.staging import (
    resolve_output_folder,
    stage_result,
    temporary_staging,
)
from pricepanel.sources.tables import SnapshotTable

# The longest window is December's, which looks back to January.
_MAX_LOOKBACK_MONTHS = 11
_BASE_SCHEMA = f"product_id string, period bigint, last_received_at {TIME}"
_COUNTS_SCHEMA = f"{_BASE_SCHEMA}, amount {MONEY}, {FREQUENCY_COL} bigint, load bigint"
_MEDIANS_SCHEMA = f"{_BASE_SCHEMA}, price_count bigint, median_amount double"


class IncrementalMedians:
    """Maintains the medians and the loads, price counts and market outlets they derive from.

    Medians are not mergeable, so each load appends its price counts by month, then rewrites only
    the affected month partitions of the medians. Previously loaded rows are recounted only for the
    products of an outlet that has joined or left the market.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.loaded = ArrivalLog(spark, f"{output}/loaded_observations", "price_obs")
        self.counts = PartitionedTable(
            spark, f"{output}/market_price_counts", _COUNTS_SCHEMA
        )
        self.medians = PartitionedTable(
            spark, f"{output}/trailing_medians", _MEDIANS_SCHEMA
        )
        membership_schema = "outlet_id string, in_market boolean, to_recount boolean"
        self.market = SnapshotTable(
            spark, f"{output}/market_outlets", schema=membership_schema
        )

    def catch_up(self, outlets_df: DataFrame) -> None:
        """Apply outlet segment changes and complete any interrupted loads."""
        self._follow_outlets(outlets_df)
        for load_id in self.loaded.open_loads():
            self._finish(load_id, outlets_df)

    def apply_load(
        self, batch_df: DataFrame, outlets_df: DataFrame, delivery: Delivery
    ) -> None:
        """Ingest new observations as the next load. Call ``catch_up`` with the same outlets first."""
        self._finish(self.loaded.add(batch_df, delivery), outlets_df)

    def months(self) -> MonthAxis:
        """Return the months of all observations ingested so far."""
        return self.counts.partitions()

    def _finish(self, load_id: int, outlets_df: DataFrame) -> None:
        """Update counts and medians for a load, then mark it complete. Every step is idempotent."""
        batch_df = self.loaded.rows.read_load(load_id).withColumn("load", lit(load_id))
        with temporary_staging(self.spark):
            new_counts_df, months = self.counts.append_missing(
                _count_market_amounts(batch_df, outlets_df), col("load") == load_id
            )
            self._revise(
                self._due(
                    new_counts_df.filter(all_not_null(*PRODUCT_MONTH_KEY)),
                    months,
                    load_id,
                )
            )
        self.loaded.close(load_id)

    def _follow_outlets(self, outlets_df: DataFrame) -> None:
        """Sync market membership. Changed outlets stay flagged until their products are recounted."""
        members_df = filter_market_outlets(outlets_df).select(
            "outlet_id", lit(True).alias("in_market")
        )
        synced_df = members_df.withColumn("to_recount", lit(False))
        if not self.loaded.rows.last:
            self.market.replace(synced_df)
            return
        previous_df = self.market.read().toDF(
            "outlet_id", "was_in_market", "was_marked"
        )
        joined_df = members_df.join(previous_df, "outlet_id", "full").fillna(False)
        needs_recount = col("was_marked") | (col("in_market") != col("was_in_market"))
        flagged_df = joined_df.select(
            "outlet_id", "in_market", needs_recount.alias("to_recount")
        )
        if flagged_df.filter("to_recount").isEmpty():
            return
        self.market.replace(flagged_df)
        with temporary_staging(self.spark):
            observations_df = self.loaded.rows.read()
            changed_outlets_df = self.market.read().filter("to_recount")
            affected_df = observations_df.transform(
                filter_by_keys(changed_outlets_df, ["outlet_id"])
            )
            products_df = stage_result(
                affected_df.select("product_id").distinct(), "recounted"
            )
            recounted_df = _count_market_amounts(
                observations_df.transform(filter_by_keys(products_df, ["product_id"])),
                outlets_df,
            )
            counts_df, _ = self.counts.upsert(recounted_df, PRODUCT_MONTH_KEY)
            self._revise(counts_df.select(PRODUCT_MONTH_KEY).dropna().distinct())
        self.market.replace(synced_df)

    def _due(
        self, new_counts_df: DataFrame, months: MonthAxis, load_id: int
    ) -> DataFrame:
        """Return product-months that are new in this load, or whose lookback window gains data.

        The stored counts already include this load. A single pass aggregates them to one row per
        product and year, with months encoded as bitmasks; bits past December belong to the next year.
        """
        counts_df = self.counts.current(_expand_months(months, 0, _MAX_LOOKBACK_MONTHS))
        counts_df = _prefilter_counts(
            counts_df.filter(all_not_null("product_id")), new_counts_df
        )
        period = col("period")
        is_new = col("load") == load_id
        affected_mask = month_range_bitmask(
            *lookback_target_bounds(LOOKBACK_MONTHS, year_to_date=True), year_of(period)
        )

        def bit_or_if(condition: Column, bitmask: Column) -> Column:
            return bit_or(when(condition, bitmask).otherwise(0))

        yearly_masks_df = counts_df.groupBy(
            "product_id", year_of(period).alias("year")
        ).agg(
            bit_or(month_bitmask(period)).alias("seen"),
            bit_or_if(is_new, month_bitmask(period)).alias("seen_now"),
            bit_or_if(col("load") < load_id, month_bitmask(period)).alias(
                "seen_before"
            ),
            bit_or_if(is_new & (col(FREQUENCY_COL) > 0), affected_mask).alias("grown"),
        )
        previous_year_window = (
            Window.partitionBy("product_id").orderBy("year").rangeBetween(-1, -1)
        )
        carry_mask = shiftright(
            zeroifnull(F.max("grown").over(previous_year_window)), 12
        )
        stale_mask = expr("(seen_now & ~seen_before) | (seen & (grown | carried))")
        stale_df = yearly_masks_df.withColumn("carried", carry_mask).withColumn(
            "due", stale_mask
        )
        return explode_month_bitmask(stale_df, "year", "due").select(PRODUCT_MONTH_KEY)

    def _revise(self, stale_df: DataFrame) -> None:
        """Recompute and replace these product-months' medians, reading only their lookback months."""
        stale_df, months = self.medians.locate(stale_df)
        lookback_df = self.counts.current(
            _expand_months(months, -_MAX_LOOKBACK_MONTHS, -1)
        )
        medians_df = trailing_quantiles(
            _prefilter_counts(lookback_df.filter(col(FREQUENCY_COL) > 0), stale_df),
            ["product_id"],
            "amount",
            {"median_amount": 0.5},
            LOOKBACK_MONTHS,
            year_to_date=True,
            size="price_count",
            also=[F.max("last_received_at").alias("last_received_at")],
            only=stale_df,
        )
        self.medians.merge(medians_df, stale_df, months)


def trailing_median_incremental_refresh(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    delivery: Delivery = Delivery(),
) -> DataFrame:
    """Incrementally refresh the trailing market medians, with one load per arrival year.

    Each load recomputes only the medians it affects, including for late-arriving observations, and
    the result matches a full rebuild with the current outlets. ``delivery`` determines which source
    rows are new to the tables in ``output``; a numbered delivery is processed as a single load.
    """
    observations_df = scan_arrivals(spark, source, "price_obs", delivery.since)
    outlets_df = scan_table(spark, source, "outlets")
    state = IncrementalMedians(spark, resolve_output_folder(spark, output))
    state.catch_up(outlets_df)
    with temporary_staging(spark):
        new_observations_df = state.loaded.unseen(observations_df, delivery)
        cutoffs = delivery.allowed(
            compute_yearly_cutoffs(new_observations_df, "received_at")
        )
        for batch_df in split_into_loads(new_observations_df, "received_at", cutoffs):
            state.apply_load(batch_df, outlets_df, delivery)
    metric_cols = ["price_count", "median_amount", "last_received_at"]
    return state.medians.read().select("product_id", *year_and_month(), *metric_cols)


def _count_market_amounts(
    observations_df: DataFrame, outlets_df: DataFrame
) -> DataFrame:
    group_keys = [*PRODUCT_MONTH_KEY, "load"]
    last_received = F.max("received_at").alias("last_received_at")
    return value_frequencies(
        market_amounts(observations_df, outlets_df),
        group_keys,
        "amount",
        also=[last_received],
    )


def _prefilter_counts(counts_df: DataFrame, affected_df: DataFrame) -> DataFrame:
    """Filter counts to the affected products if they can be broadcast, which needs no shuffle."""
    if not is_broadcastable(affected_df):
        return counts_df
    return counts_df.transform(filter_by_keys(affected_df, ["product_id"]))


def _expand_months(months: MonthAxis, min_offset: int, max_offset: int) -> set[int]:
    """Shift each non-null month by every offset from ``min_offset`` to ``max_offset`` inclusive."""
    return {
        month + offset
        for month in months
        if month is not None
        for offset in range(min_offset, max_offset + 1)
    }
