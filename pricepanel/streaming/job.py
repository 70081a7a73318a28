"""Shared support for streaming jobs: landing folders, checkpointing and historical replay."""

from abc import ABC, abstractmethod
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, pmod, sequence
from pyspark.sql.streaming import StreamingQuery

from pricepanel.operators.lookups import is_broadcastable
from pricepanel.sources.folders import Folder
from pricepanel.sources.inputs import (
    ARRIVAL_TIME_COLUMNS,
    Source,
    scan_arrivals,
    scan_tables,
)
from pricepanel.sources.loads import (
    ArrivalLog,
    Delivery,
    split_into_loads,
    compute_equal_width_cutoffs,
)
from pricepanel.sources.schemas import get_schema_ddl
from pricepanel.sources.staging import resolve_output_folder, temporary_staging

_NUM_SALT_BUCKETS = 32


def join_static_lookup(
    stream: DataFrame, lookup: DataFrame, join_key: str
) -> DataFrame:
    """Left-join a static lookup table to a stream ahead of an aggregation.

    Adaptive query execution does not apply to such queries, so a skewed key would end up in one
    task. To avoid this, the join key is salted when the lookup is too large to broadcast.
    """
    if is_broadcastable(lookup):
        return stream.join(lookup, join_key, "left")
    salted_stream = stream.withColumn(
        "_salt", pmod(F.hash(*stream.columns), _NUM_SALT_BUCKETS)
    )
    salted_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), lit(_NUM_SALT_BUCKETS - 1)))
    )
    return salted_stream.join(salted_lookup, [join_key, "_salt"], "left").drop("_salt")


class StreamingJob(ABC):
    """Base class for jobs that stream from landing folders and maintain tables in ``output``.

    After a restart, Spark retries the unfinished batch with the same rows. Every job applies
    batches idempotently, even after a partial write, which gives exactly-once semantics.
    The checkpoint is stored alongside the tables and is only valid together with them.
    """

    # Output subfolder used by ``replay``.
    name: str
    # Streaming input tables, and lookup tables that stay static while the job runs.
    streams: tuple[str, ...] = ("price_obs",)
    lookups: tuple[str, ...] = ()

    def __init__(self, spark: SparkSession, source: Source, output: str):
        self.spark = spark
        self.output = output
        self.fixed = scan_tables(spark, source, *self.lookups)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Transform the input stream. If this aggregates, batches hold only the updated groups."""
        return stream

    @abstractmethod
    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the output tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result as of the last completed batch. Read it before the next one starts."""

    def start(
        self, landing_path: str, files_per_batch: int | None = None, **trigger
    ) -> StreamingQuery:
        """Stream from ``landing_path/<table>``. Without a ``trigger``, stop once all files are read.

        ``files_per_batch`` limits the batch size when processing a backlog, oldest files first.
        """
        options = {"recursiveFileLookup": True}
        if files_per_batch:
            options["maxFilesPerTrigger"] = files_per_batch
        stream = None
        for table in self.streams:
            Folder(self.spark, f"{landing_path}/{table}").create()
            reader = self.spark.readStream.schema(get_schema_ddl(table))
            df = reader.options(**options).parquet(f"{landing_path}/{table}")
            stream = (
                df
                if stream is None
                else stream.unionByName(df, allowMissingColumns=True)
            )

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with temporary_staging(self.spark):
                self.apply_batch(batch, batch_id)

        return (
            self.prepare(stream)
            .writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .option("checkpointLocation", f"{self.output}/checkpoint")
            .trigger(**(trigger or {"availableNow": True}))
            .start()
        )

    @classmethod
    def replay(
        cls,
        spark: SparkSession,
        source: Source,
        output: str | None,
        loads: int,
        delivery: Delivery = Delivery(),
    ) -> DataFrame:
        """Replay historical rows through the job in arrival order, in up to ``loads`` batches.

        A rerun with the same ``output`` processes the rows that are new according to ``delivery``,
        regardless of their arrival timestamps.
        """
        job = cls(spark, source, f"{resolve_output_folder(spark, output)}/{cls.name}")
        landing_path = f"{job.output}/landing"
        logs = [
            ArrivalLog(spark, f"{landing_path}/{table}", table) for table in cls.streams
        ]
        with temporary_staging(spark):
            pending_loads = []
            for table, log in zip(cls.streams, logs):
                new_rows = log.unseen(
                    scan_arrivals(spark, source, table, delivery.since), delivery
                )
                cutoffs = delivery.allowed(
                    compute_equal_width_cutoffs(
                        new_rows, ARRIVAL_TIME_COLUMNS[table], loads
                    )
                )
                pending_loads.append(
                    list(
                        split_into_loads(new_rows, ARRIVAL_TIME_COLUMNS[table], cutoffs)
                    )
                )
            for batch in zip_longest(*pending_loads):
                for log, load in zip(logs, batch):
                    if load is not None:
                        log.add(load, delivery)
                job.start(landing_path).awaitTermination()
        if not any(pending_loads):
            job.start(landing_path).awaitTermination()
        return job.result()
