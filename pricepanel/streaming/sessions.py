"""Sessionization of each outlet's price reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, floor, lit

from pricepanel.functions.dates import MICROS_PER_MINUTE, ntz_epoch_micros
from pricepanel.functions.months import to_month_index
from pricepanel.operators.lookups import join_lookup
from pricepanel.sources.inputs import Source
from pricepanel.sources.loads import DEFAULT_NUM_LOADS, Delivery
from pricepanel.sources.partitions import PartitionedTable
from pricepanel.sources.schemas import TIME
from pricepanel.sources.staging import stage_result
from pricepanel.streaming.job import StreamingJob

SESSION_GAP_MICROS = 30 * MICROS_PER_MINUTE

_SESSIONS_SCHEMA = (
    f"outlet_id string, session_start {TIME}, session_end {TIME}, report_count bigint, "
    "unpriced_count bigint, batch bigint"
)


class ReportingSessions(StreamingJob):
    """Merges each batch into its outlets' stored sessions; a late report may merge two sessions.

    Reports are pre-aggregated into 30-minute tumbling windows, since reports in one window always
    share a session. This leaves at most 48 intervals to sort per outlet and day, at any volume.
    """

    name = "reporting_sessions"

    def __init__(self, spark: SparkSession, source: Source, output: str):
        super().__init__(spark, source, output)
        month = to_month_index("session_end")
        self.sessions = PartitionedTable(
            spark, f"{output}/sessions", _SESSIONS_SCHEMA, derived=month
        )

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        intervals = _aggregate_by_half_hour(
            batch.dropna(subset=["outlet_id", "observed_at"])
        )
        incoming, months = self.sessions.locate(
            intervals.withColumn("batch", lit(batch_id))
        )
        if not months:
            return
        # Sessions are partitioned by end month, so earlier partitions are pruned.
        recent = self.sessions.current(col("period") >= min(months) - 1)
        stored = stage_result(
            _filter_mergeable_sessions(recent, incoming), "nearby_sessions"
        )
        # Skip a batch that was already applied: its sessions are written atomically with its ID.
        if stored.filter(col("batch") == batch_id).isEmpty():
            parts, affected_months = self.sessions.locate(
                _filter_changed_sessions(incoming.unionByName(stored), batch_id)
            )
            superseded_keys = parts.filter(col("batch") < batch_id).select(
                "outlet_id", "session_start"
            )
            self.sessions.merge(
                _merge_session_parts(parts), superseded_keys, affected_months
            )

    def result(self) -> DataFrame:
        return self.sessions.read().drop("batch")


def stream_reporting_sessions(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    loads: int = DEFAULT_NUM_LOADS,
    delivery: Delivery = Delivery(),
) -> DataFrame:
    """Group each outlet's reports into sessions separated by gaps of more than 30 minutes."""
    return ReportingSessions.replay(spark, source, output, loads, delivery)


def _filter_mergeable_sessions(sessions: DataFrame, intervals: DataFrame) -> DataFrame:
    """Keep sessions that had not timed out before their outlet's earliest new report."""
    earliest = intervals.groupBy("outlet_id").agg(
        F.min("session_start").alias("earliest")
    )
    gap_micros = ntz_epoch_micros("earliest") - ntz_epoch_micros("session_end")
    joined = join_lookup(sessions, earliest, ["outlet_id"], "inner")
    return joined.filter(gap_micros <= SESSION_GAP_MICROS).drop("earliest")


def _aggregate_by_half_hour(reports: DataFrame) -> DataFrame:
    time_bucket = floor(ntz_epoch_micros("observed_at") / SESSION_GAP_MICROS).alias(
        "slot"
    )
    intervals = reports.groupBy("outlet_id", time_bucket).agg(
        F.min("observed_at").alias("session_start"),
        F.max("observed_at").alias("session_end"),
        count("*").alias("report_count"),
        count_if(expr("amount IS NULL OR amount <= 0")).alias("unpriced_count"),
    )
    return intervals.drop("slot")


def _filter_changed_sessions(intervals: DataFrame, batch_id: int) -> DataFrame:
    """Assign each interval a ``session`` number and keep the sessions with data from this batch."""
    outlet_window = Window.partitionBy("outlet_id").orderBy("session_start", "batch")
    preceding_window = outlet_window.rowsBetween(Window.unboundedPreceding, -1)
    max_previous_end = F.max(ntz_epoch_micros("session_end")).over(preceding_window)
    gap_micros = ntz_epoch_micros("session_start") - max_previous_end
    flagged = intervals.withColumn(
        "opens", coalesce(gap_micros > SESSION_GAP_MICROS, lit(True))
    )
    sessionized = flagged.withColumn("session", count_if("opens").over(outlet_window))
    latest_batch = F.max("batch").over(Window.partitionBy("outlet_id", "session"))
    return sessionized.withColumn("latest", latest_batch).filter(
        col("latest") == batch_id
    )


def _merge_session_parts(parts: DataFrame) -> DataFrame:
    return parts.groupBy("outlet_id", "session").agg(
        F.min("session_start").alias("session_start"),
        *[F.max(name).alias(name) for name in ("session_end", "batch")],
        *[F.sum(name).alias(name) for name in ("report_count", "unpriced_count")],
    )
