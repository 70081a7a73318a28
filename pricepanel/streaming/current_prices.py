"""Streaming jobs that track the current price of each product at each outlet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, greatest, lit, struct, when

from pricepanel.functions.months import to_month_index
from pricepanel.operators.lookups import join_lookup, filter_by_keys
from pricepanel.operators.numbering import top_per_group
from pricepanel.operators.running import (
    WindowFrame,
    RunningAggregate,
    TiePolicy,
    row_position,
    running_totals,
)
from pricepanel.plans.shared.observations import (
    ITEM_KEY,
    get_latest_reports,
    filter_priced_with_outlet,
)
from pricepanel.plans.shared.outlets import get_outlet_departments
from pricepanel.sources.inputs import Source
from pricepanel.sources.loads import DEFAULT_NUM_LOADS, Delivery
from pricepanel.sources.partitions import PartitionedTable, hash_bucket
from pricepanel.sources.schemas import MONEY, TIME, get_schema_ddl
from pricepanel.sources.staging import stage_result
from pricepanel.streaming.job import StreamingJob

TOP_N_CHEAPEST = 3

_MARKET_KEY = ["product_id", "department"]
_RANKING_SCHEMA = (
    "product_id string, department string, price_rank int, outlet_id string, "
    f"amount {MONEY}, observed_at {TIME}"
)
_ALERTS_SCHEMA = (
    f"product_id string, outlet_id string, observed_at {TIME}, received_at {TIME}, "
    f"amount {MONEY}, previous_observed_at {TIME}, previous_amount {MONEY}"
)


class CheapestOutlets(StreamingJob):
    """Upserts current prices from each batch and re-ranks outlets in the affected departments.

    All current prices are kept, since any outlet may move up when a cheaper one raises its price.
    """

    name = "cheapest_outlets"
    lookups = ("outlet_groups",)

    def __init__(self, spark: SparkSession, source: Source, output: str):
        super().__init__(spark, source, output)
        partition_spec = ("bucket", hash_bucket("product_id"))
        report_schema = get_schema_ddl("price_obs")
        self.prices = PartitionedTable(
            spark, f"{output}/current_prices", report_schema, *partition_spec
        )
        self.ranking = PartitionedTable(
            spark, f"{output}/ranking", _RANKING_SCHEMA, *partition_spec
        )

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        reports, buckets = self.prices.locate(
            get_latest_reports(filter_priced_with_outlet(batch), ITEM_KEY)
        )
        stored = self.prices.current(buckets).transform(
            filter_by_keys(reports, ITEM_KEY)
        )
        latest = get_latest_reports(reports.unionByName(stored), ITEM_KEY)
        self.prices.merge(latest, reports.select(ITEM_KEY), buckets)

        departments = get_outlet_departments(self.fixed["outlet_groups"])
        affected_markets = join_lookup(
            reports, departments, ["outlet_id"], "inner"
        ).select(_MARKET_KEY)
        prices = self.prices.current(buckets).transform(
            filter_by_keys(reports, ["product_id"])
        )
        offers = join_lookup(prices, departments, ["outlet_id"], "inner")
        offers = offers.transform(filter_by_keys(affected_markets, _MARKET_KEY))
        order_by = ["amount", "outlet_id"]
        ranked = top_per_group(
            offers, _MARKET_KEY, order_by, TOP_N_CHEAPEST, "price_rank"
        )
        self.ranking.merge(ranked, affected_markets.distinct(), buckets)

    def result(self) -> DataFrame:
        return self.ranking.read()


class PriceJumpAlerts(StreamingJob):
    """Compares each report with the last accepted report for its product and outlet.

    The last accepted report has the latest observation time so far, with ties broken by earliest
    arrival, so a running maximum in arrival order finds it without iterating over reports. A single
    pass over the batch and its affected buckets produces both the alerts and the updated prices.
    """

    name = "price_jump_alerts"

    def __init__(self, spark: SparkSession, source: Source, output: str):
        super().__init__(spark, source, output)
        month = to_month_index("observed_at")
        report_schema = get_schema_ddl("price_obs")
        self.alerts = PartitionedTable(
            spark, f"{output}/alerts", _ALERTS_SCHEMA, derived=month
        )
        partition_spec = "bucket", hash_bucket(*ITEM_KEY)
        self.accepted = PartitionedTable(
            spark, f"{output}/last_accepted", report_schema, *partition_spec
        )

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        incoming = filter_priced_with_outlet(batch).drop("period")
        buckets = self.accepted.partitions_of(incoming)
        stored = self.accepted.current(buckets).withColumn("is_new", lit(False))
        reports = stored.unionByName(incoming.withColumn("is_new", lit(True)))
        # Later observations sort higher; on a tie, the earliest arrival sorts higher.
        precedence = struct(
            "observed_at",
            ~col("is_new"),
            col("observed_at") - col("received_at"),
            -col("amount"),
            "received_at",
            "amount",
        )

        arrival_order = ["is_new", "received_at", "observed_at", "amount"]
        aggregates = {
            "previous": RunningAggregate("max", precedence, WindowFrame.BEFORE),
            "position": row_position(),
            "reports": RunningAggregate("sum", lit(1), WindowFrame.WHOLE),
        }
        is_jump = expr(
            "observed_at > previous.observed_at "
            "AND (amount > 1.25 * previous.amount OR amount < 0.75 * previous.amount)"
        )
        last_accepted = when(
            col("position") == col("reports"), greatest("previous", precedence)
        )
        flagged = running_totals(
            reports, ITEM_KEY, arrival_order, aggregates, TiePolicy.MANY
        ).select(
            *incoming.columns,
            "previous",
            is_jump.alias("is_jump"),
            last_accepted.alias("last"),
        )
        staged = stage_result(
            flagged.filter("is_jump OR last IS NOT NULL"), "judged_reports"
        )
        alerts = staged.filter("is_jump").select(
            *ITEM_KEY,
            "observed_at",
            "received_at",
            "amount",
            col("previous.observed_at").alias("previous_observed_at"),
            col("previous.amount").alias("previous_amount"),
        )
        # Write alerts first: a retried batch must see the old prices until all alerts are stored.
        self.alerts.append_missing(alerts)
        latest = staged.filter("last IS NOT NULL")
        accepted = latest.select(
            *ITEM_KEY, "last.amount", "last.observed_at", "last.received_at"
        )
        self.accepted.rewrite(accepted, buckets)

    def result(self) -> DataFrame:
        return self.alerts.read()


def stream_cheapest_outlets(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    loads: int = DEFAULT_NUM_LOADS,
    delivery: Delivery = Delivery(),
) -> DataFrame:
    """Maintain a ranking of the three cheapest outlets per product and department."""
    return CheapestOutlets.replay(spark, source, output, loads, delivery)


def stream_price_jump_alerts(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    loads: int = DEFAULT_NUM_LOADS,
    delivery: Delivery = Delivery(),
) -> DataFrame:
    """Emit an alert when an outlet's new price differs from its previous price by more than 25%.

    Reports that are not newer than all earlier arrivals for their product and outlet are skipped.
    """
    return PriceJumpAlerts.replay(spark, source, output, loads, delivery)
