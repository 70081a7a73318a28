"""Streaming ingestion of observations with deduplication."""

from pyspark.sql import DataFrame, SparkSession

from pricepanel.functions.months import to_month_index
from pricepanel.operators.running import apply_with_shared_shuffle
from pricepanel.plans.shared.observations import ITEM_KEY, REPORT_COLUMNS
from pricepanel.sources.inputs import Source
from pricepanel.sources.loads import DEFAULT_NUM_LOADS, Delivery
from pricepanel.sources.partitions import PartitionedTable
from pricepanel.sources.schemas import SCHEMAS, columns_to_ddl
from pricepanel.streaming.job import StreamingJob


class DeduplicatedLoad(StreamingJob):
    """Appends reports not already in the table, scanning only the batch's month partitions."""

    name = "deduplicated_load"

    def __init__(self, spark: SparkSession, source: Source, output: str):
        super().__init__(spark, source, output)
        report_schema = columns_to_ddl(
            {name: SCHEMAS["price_obs"][name] for name in REPORT_COLUMNS}
        )
        month = to_month_index("observed_at")
        self.reports = PartitionedTable(
            spark, f"{output}/reports", report_schema, derived=month
        )

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Range partitioning by time co-locates duplicates and clusters months in a single shuffle.
        reports = batch.select(REPORT_COLUMNS)
        range_keys = ["observed_at", *ITEM_KEY, "amount"]
        deduplicated = apply_with_shared_shuffle(
            reports, range_keys, lambda df: df.distinct(), by_range=True
        )
        self.reports.append_missing(deduplicated, in_ranges=True)

    def result(self) -> DataFrame:
        return self.reports.read()


def stream_deduplicated_load(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    loads: int = DEFAULT_NUM_LOADS,
    delivery: Delivery = Delivery(),
) -> DataFrame:
    """Ingest observations as a stream, dropping duplicate reports however late they arrive."""
    return DeduplicatedLoad.replay(spark, source, output, loads, delivery)
