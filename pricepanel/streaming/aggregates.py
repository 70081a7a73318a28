"""Streaming aggregates that are updated incrementally by each micro-batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from pricepanel.functions.dates import MICROS_PER_DAY, ntz_epoch_micros
from pricepanel.functions.labels import normalize_label
from pricepanel.functions.months import to_month_index, year_and_month
from pricepanel.operators.frequencies import (
    FREQUENCY_COL,
    least_frequent,
    most_frequent,
    value_frequencies,
)
from pricepanel.operators.lookups import join_lookup, filter_by_keys
from pricepanel.plans.shared.observations import with_period
from pricepanel.plans.shared.outlets import get_competitor_groups
from pricepanel.sources.inputs import Source
from pricepanel.sources.loads import DEFAULT_NUM_LOADS, Delivery
from pricepanel.sources.partitions import PartitionedTable
from pricepanel.sources.schemas import MONEY, MONEY_SUM
from pricepanel.streaming.job import StreamingJob, join_static_lookup

_DAY_KEY = ["observed_date", "segment", "atc1"]
_FAMILY_MONTH_KEY = ["product_id", "family", "period"]
_DAILY_SUMMARY_SCHEMA = (
    "observed_date date, segment string, atc1 string, report_count bigint, priced_count bigint, "
    f"min_amount {MONEY}, max_amount {MONEY}, amount_sum {MONEY_SUM}, late_count bigint"
)
_FAMILY_MONTH_SCHEMA = "product_id string, family string, period bigint"
_COUNTS_SCHEMA = f"{_FAMILY_MONTH_SCHEMA}, amount {MONEY}, {FREQUENCY_COL} bigint"
_PICKS_SCHEMA = f"{_FAMILY_MONTH_SCHEMA}, price_count bigint, rarest_amount {MONEY}, modal_amount {MONEY}"


class DailyPriceSummary(StreamingJob):
    """Aggregates daily price metrics and upserts the changed rows into the summary table."""

    name = "daily_price_summary"
    lookups = ("outlets", "products")

    def __init__(self, spark: SparkSession, source: Source, output: str):
        super().__init__(spark, source, output)
        month = to_month_index("observed_date")
        self.days = PartitionedTable(
            spark, f"{output}/days", _DAILY_SUMMARY_SCHEMA, derived=month
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        segments = self.fixed["outlets"].select(
            "outlet_id", normalize_label("segment").alias("segment")
        )
        drug_classes = self.fixed["products"].select("product_id", "atc1")
        timestamped = stream.dropna(subset=["observed_at"])
        enriched = join_static_lookup(
            join_static_lookup(timestamped, segments, "outlet_id"),
            drug_classes,
            "product_id",
        )
        price = when(col("amount") > 0, col("amount"))
        delay_micros = ntz_epoch_micros("received_at") - ntz_epoch_micros("observed_at")
        with_date = enriched.withColumn(
            "observed_date", col("observed_at").cast("date")
        )
        return with_date.groupBy(_DAY_KEY).agg(
            count("*").alias("report_count"),
            count(price).alias("priced_count"),
            F.min(price).alias("min_amount"),
            F.max(price).alias("max_amount"),
            F.sum(price).alias("amount_sum"),
            count_if(delay_micros > MICROS_PER_DAY).alias("late_count"),
        )

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.days.upsert(batch, _DAY_KEY)

    def result(self) -> DataFrame:
        return self.days.read()


class FrequencyPick(StreamingJob):
    """Counts prices and recomputes the least and most frequent for months whose counts changed.

    The state key includes the price, which spreads a hot product across all tasks.
    """

    name = "frequency_pick"
    lookups = ("products", "outlet_groups")

    def __init__(self, spark: SparkSession, source: Source, output: str):
        super().__init__(spark, source, output)
        self.counts = PartitionedTable(spark, f"{output}/price_counts", _COUNTS_SCHEMA)
        self.picks = PartitionedTable(spark, f"{output}/picks", _PICKS_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        groups = get_competitor_groups(self.fixed["outlet_groups"])
        enriched = join_static_lookup(with_period(stream), groups, "outlet_id").dropna(
            subset=_FAMILY_MONTH_KEY
        )
        return value_frequencies(enriched, _FAMILY_MONTH_KEY, "amount", "copies")

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        changed, months = self.counts.upsert(batch, [*_FAMILY_MONTH_KEY, "amount"])
        changed_in_catalog = join_lookup(
            changed, self.fixed["products"], ["product_id"], "left_semi"
        )
        counts = self.counts.current(months).transform(
            filter_by_keys(changed_in_catalog, _FAMILY_MONTH_KEY)
        )
        frequency_stats = counts.groupBy(_FAMILY_MONTH_KEY).agg(
            F.sum(FREQUENCY_COL).alias("price_count"),
            least_frequent("amount").alias("rarest_amount"),
            most_frequent("amount").alias("modal_amount"),
        )
        self.picks.merge(
            frequency_stats, changed.select(_FAMILY_MONTH_KEY).distinct(), months
        )

    def result(self) -> DataFrame:
        metric_cols = ["price_count", "rarest_amount", "modal_amount"]
        return self.picks.read().select(
            "product_id", "family", *year_and_month(), *metric_cols
        )


def stream_daily_price_summary(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    loads: int = DEFAULT_NUM_LOADS,
    delivery: Delivery = Delivery(),
) -> DataFrame:
    """Maintain daily price metrics per outlet segment and top-level drug class.

    Reports are grouped by observation date and count as late if they took over 24 hours to arrive.
    """
    return DailyPriceSummary.replay(spark, source, output, loads, delivery)


def stream_frequency_pick(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    loads: int = DEFAULT_NUM_LOADS,
    delivery: Delivery = Delivery(),
) -> DataFrame:
    """Maintain the least and most frequent price per product, competitor family and month."""
    return FrequencyPick.replay(spark, source, output, loads, delivery)
