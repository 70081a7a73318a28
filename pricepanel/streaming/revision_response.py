"""Aggregate market prices over the week following each list price revision."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    lit,
    make_dt_interval,
    unix_date,
    when,
)

from pricepanel.functions.dates import ntz_epoch_micros
from pricepanel.functions.months import to_month_index
from pricepanel.operators.lookups import join_lookup, filter_by_keys
from pricepanel.operators.running import (
    WindowFrame,
    RunningAggregate,
    TiePolicy,
    apply_with_shared_shuffle,
    running_totals,
)
from pricepanel.plans.shared.observations import filter_priced
from pricepanel.sources.inputs import Source
from pricepanel.sources.loads import DEFAULT_NUM_LOADS, Delivery
from pricepanel.sources.partitions import PartitionedTable
from pricepanel.sources.schemas import MONEY, TIME
from pricepanel.sources.staging import stage_with_distinct_values
from pricepanel.streaming.job import StreamingJob

RESPONSE_DAYS = 7

_WATCH_COLUMNS = [
    "revision_id",
    "product_id",
    "list_code",
    "issued_at",
    "factory_price",
]
_PRODUCT_BUCKET_KEY = ["product_id", "block"]
_WATCHES_SCHEMA = (
    f"revision_id bigint, product_id string, list_code string, issued_at {TIME}, "
    f"factory_price {MONEY}"
)
_METRICS_SCHEMA = f"observation_count bigint, min_amount {MONEY}, max_amount {MONEY}"
_PRICES_SCHEMA = f"product_id string, at {TIME}, {_METRICS_SCHEMA}, batch bigint"
_METRIC_BY_AGGREGATE = {
    "sum": "observation_count",
    "min": "min_amount",
    "max": "max_amount",
}


class RevisionResponse(StreamingJob):
    """Persists both streams and recomputes the responses affected by new rows in either one.

    A *watch* is the response window of one revision for one linked product. Time buckets have the
    same length as a watch, so each watch spans the tail of one bucket and the head of the next.
    Running aggregates per bucket give both parts, avoiding a range join of revisions to prices.
    """

    name = "revision_response"
    streams = ("price_obs", "list_price_revisions")
    lookups = ("crosswalk",)

    def __init__(self, spark: SparkSession, source: Source, output: str):
        super().__init__(spark, source, output)
        issue_month = to_month_index("issued_at")
        response_schema = f"{_WATCHES_SCHEMA}, {_METRICS_SCHEMA}"
        self.prices = PartitionedTable(
            spark, f"{output}/prices", _PRICES_SCHEMA, derived=to_month_index("at")
        )
        self.watches = PartitionedTable(
            spark, f"{output}/watches", _WATCHES_SCHEMA, derived=issue_month
        )
        self.responses = PartitionedTable(
            spark, f"{output}/responses", response_schema, derived=issue_month
        )

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        group_keys = ["at", "product_id"]

        def aggregate_prices(prices: DataFrame) -> DataFrame:
            return prices.groupBy(group_keys).agg(
                count("*").alias("observation_count"),
                F.min("amount").alias("min_amount"),
                F.max("amount").alias("max_amount"),
                lit(batch_id).alias("batch"),
            )

        # Range partitioning by time co-locates each group and clusters months in a single shuffle.
        prices = filter_priced(batch).select(
            "product_id", col("observed_at").alias("at"), "amount"
        )
        price_metrics = apply_with_shared_shuffle(
            prices, group_keys, aggregate_prices, by_range=True
        )
        is_current_batch = col("batch") == batch_id
        new_prices, months = self.prices.append_missing(
            price_metrics, is_current_batch, in_ranges=True
        )
        revisions = batch.filter("NOT withdrawn AND factory_price > 0").drop(
            "product_id"
        )
        crosswalk = self.fixed["crosswalk"].distinct()
        watches = join_lookup(revisions.distinct(), crosswalk, ["list_code"], "inner")
        new_watches, _ = self.watches.append_missing(watches)

        # A price can only affect watches that started in the same month or the previous one.
        candidate_watches = self.watches.current(
            {month - offset for month in months for offset in (0, 1)}
        )
        new_prices = new_prices.withColumn("block", _get_time_bucket("at"))
        affected_watches = _explode_watch_endpoints(candidate_watches).transform(
            filter_by_keys(new_prices, _PRODUCT_BUCKET_KEY)
        )
        to_recompute = (
            affected_watches.select(_WATCH_COLUMNS).union(new_watches).distinct()
        )
        self.responses.upsert(self._respond(to_recompute), _WATCH_COLUMNS[:2])

    def result(self) -> DataFrame:
        return self.responses.read()

    def _respond(self, watches: DataFrame) -> DataFrame:
        endpoints, months = stage_with_distinct_values(
            _explode_watch_endpoints(watches), "due_watches", to_month_index("at")
        )
        prices = (
            self.prices.current(months)
            .drop("batch")
            .withColumn("block", _get_time_bucket("at"))
        )
        prices = prices.transform(filter_by_keys(endpoints, _PRODUCT_BUCKET_KEY))
        timeline = endpoints.unionByName(prices, allowMissingColumns=True)
        timeline = timeline.withColumn("instant", ntz_epoch_micros("at"))
        aggregates = {
            f"{part}_{agg_name}": RunningAggregate(agg_name, col(column), frame)
            for part, frame in (
                ("tail", WindowFrame.FROM_HERE),
                ("head", WindowFrame.BEFORE),
            )
            for agg_name, column in _METRIC_BY_AGGREGATE.items()
        }
        with_aggregates = running_totals(
            timeline, _PRODUCT_BUCKET_KEY, ["instant"], aggregates, TiePolicy.SHARED
        )

        def get_partial_aggregate(agg_name: str) -> Column:
            return when(col("is_start"), col(f"tail_{agg_name}")).otherwise(
                col(f"head_{agg_name}")
            )

        responses = (
            with_aggregates.filter(col("is_start").isNotNull())
            .groupBy(_WATCH_COLUMNS)
            .agg(
                F.sum(get_partial_aggregate("sum")).alias("observation_count"),
                F.min(get_partial_aggregate("min")).alias("min_amount"),
                F.max(get_partial_aggregate("max")).alias("max_amount"),
            )
        )
        return responses.filter("observation_count > 0")


def stream_revision_response(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    loads: int = DEFAULT_NUM_LOADS,
    delivery: Delivery = Delivery(),
) -> DataFrame:
    """Aggregate the prices observed in the seven days after each list price revision is issued.

    Revisions and observations are separate streams and may arrive in any order, with any delay.
    """
    return RevisionResponse.replay(spark, source, output, loads, delivery)


def _get_time_bucket(time_col: str) -> Column:
    return floor(unix_date(col(time_col).cast("date")) / RESPONSE_DAYS)


def _explode_watch_endpoints(watches: DataFrame) -> DataFrame:
    """Explode each watch into start and end rows, with timestamp ``at`` and its bucket ``block``."""
    endpoints = watches.withColumn("is_start", explode(lit([True, False])))
    offset = make_dt_interval(when(col("is_start"), 0).otherwise(RESPONSE_DAYS))
    return endpoints.withColumn("at", col("issued_at") + offset).withColumn(
        "block", _get_time_bucket("at")
    )
