"""Plain partitioned Parquet tables, updated by rewriting only the affected partitions.

Rewrites use Spark's dynamic partition overwrite, which is not atomic: it replaces partitions one
at a time, deleting each before its replacement is in place. The new rows for all affected
partitions are therefore staged inside the table folder first, and replayed after an interruption.
"""

import logging
import uuid
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from pricepanel.functions.repeatable import checksum, row_hash
from pricepanel.operators.lookups import join_lookup, null_safe_isin
from pricepanel.sources.folders import Folder, ScratchFolder
from pricepanel.sources.staging import (
    stage_with_distinct_values,
    write_with_distinct_values,
)
from pricepanel.sources.tables import publish_folder, read_folder, cast_to_schema

NUM_HASH_BUCKETS = 16

_PENDING_NAME = "_pending"
# Spark's placeholder for a null partition value in folder names.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_log = logging.getLogger(__name__)

PartitionValues = Collection[int | None]


def hash_bucket(*keys: str) -> Column:
    """Hash ``keys`` to a partition value, for tables that cannot be partitioned by month."""
    return pmod(xxhash64(*keys), NUM_HASH_BUCKETS)


class PartitionedTable:
    """A Parquet table partitioned by the integer column ``partition``.

    The partition column is either part of ``schema`` or ``derived`` from its columns. It must have
    low cardinality at any data volume (e.g. months). Columns are matched by name on write, and
    missing ones are filled with null. Only one writer at a time is supported, and a DataFrame read
    from the table is valid only until its partitions are next rewritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition: str = "period",
        derived: Column | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = StructType.fromDDL(schema)
        self.partition = partition
        self._value = col(partition) if derived is None else derived.cast("long")
        self._stored_schema = StructType(list(self.schema))
        if derived is not None:
            self._stored_schema.add(partition, "long")

    @property
    def exists(self) -> bool:
        """Whether anything has been written; until then the table reads as empty."""
        return self.folder.exists()

    def read(self) -> DataFrame:
        """Read all rows as currently stored, without recovering an interrupted rewrite."""
        return self._stored().select(self.schema.names)

    def current(
        self, partition_filter: PartitionValues | Column | None = None
    ) -> DataFrame:
        """Complete any interrupted rewrite, then read the table. Intended for the writer.

        ``partition_filter`` is an optional predicate or collection of partition values. Passing
        values skips file listing for other partitions, so the cost of a small load does not grow
        with the table.
        """
        if self.folder.holds(_PENDING_NAME):
            self._overwrite_from_pending().move_to(self._retired_path())
        if partition_filter is None:
            return self.read()
        if isinstance(partition_filter, Column):
            return self._stored().filter(partition_filter).select(self.schema.names)
        folder_names = sorted(
            {*map(self._folder_name, partition_filter)} & {*self.folder.names()}
        )
        df = read_folder(
            self.spark, self.folder.path, self._stored_schema, folder_names
        )
        return df.select(self.schema.names)

    def partitions(self) -> list[int | None]:
        """Return the sorted partition values, null first, without opening any files."""
        values = [name.partition("=")[2] for name in self.folder.names()]
        non_null_values = sorted(
            int(value) for value in values if value != _NULL_PARTITION
        )
        return [None] * (_NULL_PARTITION in values) + non_null_values

    def partitions_of(self, df: DataFrame) -> PartitionValues:
        """Return the distinct partition values in ``df``."""
        return [value for (value,) in df.select(self._value).distinct().collect()]

    def locate(self, df: DataFrame) -> tuple[DataFrame, PartitionValues]:
        """Stage ``df`` and collect its partition values in a single pass, returning both."""
        return stage_with_distinct_values(df, "changes", self._value, self.spark)

    def create(self, df: DataFrame) -> None:
        """Atomically create the table from ``df``; fails if it already exists."""
        publish_folder(self._gathered(df), self.folder.path, [self.partition])

    def upsert(
        self, df: DataFrame, keys: Sequence[str]
    ) -> tuple[DataFrame, PartitionValues]:
        """Upsert ``df`` on ``keys`` and return the staged input and its partition values.

        The keys must determine a row's partition. Key matching is null-safe.
        """
        df, partitions = self.locate(df)
        self.merge(df, df.select(*keys), partitions)
        return df, partitions

    def merge(
        self, df: DataFrame, delete_keys: DataFrame, partitions: PartitionValues
    ) -> None:
        """Delete the rows that match ``delete_keys`` on all of its columns, and insert ``df``.

        Both the deleted and the inserted rows must fall within ``partitions``.
        """
        existing_df = self.current(partitions)
        retained_df = join_lookup(
            existing_df, delete_keys, delete_keys.columns, "left_anti", match_nulls=True
        )
        self.rewrite(retained_df.union(cast_to_schema(df, self.schema)), partitions)

    def update(self, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Apply ``transform``, rewriting only the partitions in which it changes a row.

        The transform must not move rows between partitions, and must pass through extra columns.
        """
        row_struct = struct(*self.schema.names)
        updated_df = transform(self.current().withColumn("_before", row_struct))
        partitions = self.partitions_of(
            updated_df.filter(~row_struct.eqNullSafe(col("_before")))
        )
        self.rewrite(transform(self.current(partitions)), partitions)

    def mirror(self, df: DataFrame, compare_cols: Sequence[str]) -> None:
        """Sync from ``df`` the partitions whose row count or ``compare_cols`` checksum differs."""
        agg_exprs = count("*"), checksum(row_hash(compare_cols))
        grouped_sides = (
            side.groupBy(self._value.alias("_value")) for side in (df, self.current())
        )
        source_stats, target_stats = (
            set(side.agg(*agg_exprs).collect()) for side in grouped_sides
        )
        partitions = {value for value, *_ in source_stats ^ target_stats}
        self.rewrite(
            self._placed(df).filter(null_safe_isin(self.partition, partitions)),
            partitions,
        )

    def append_missing(
        self, df: DataFrame, predicate: Column | None = None, in_ranges: bool = False
    ) -> tuple[DataFrame, PartitionValues]:
        """Append rows not already in the table; return the staged input and its partition values.

        ``df`` must be deduplicated. No files are rewritten, and retrying an interrupted call
        appends only the remaining rows. ``predicate`` optionally limits the existing rows checked
        for duplicates. Set ``in_ranges`` if the input is already range-partitioned on the
        partition column, with few values per task, to write new partitions without another shuffle.
        """
        df, partitions = self.locate(cast_to_schema(df, self.schema))
        existing_df = self.current(partitions).filter(
            lit(True) if predicate is None else predicate
        )
        existing_partitions = {*partitions} & {*self.partitions()}
        partition_exists = coalesce(
            null_safe_isin(self.partition, existing_partitions), lit(False)
        )
        candidate_df, new_partition_df = (
            self._placed(df).filter(condition).select(df.columns)
            for condition in (partition_exists, ~partition_exists)
        )
        # Semi join first so a small batch is broadcast; an anti join alone shuffles existing rows.
        matched_df = join_lookup(
            existing_df, candidate_df, df.columns, "left_semi", match_nulls=True
        )
        missing_df = join_lookup(
            candidate_df, matched_df, df.columns, "left_anti", match_nulls=True
        )
        if partitions:
            partitioned_df = (
                self._placed(new_partition_df)
                if in_ranges
                else self._gathered(new_partition_df)
            )
            append_df = partitioned_df.union(self._gathered(missing_df))
            append_df.write.parquet(self.folder.path, "append", self.partition)
        return df, partitions

    def rewrite(self, df: DataFrame, partitions: PartitionValues) -> None:
        """Overwrite the entire contents of ``partitions`` with ``df``."""
        if not partitions:
            return
        if not self.exists:
            self.create(df)
            return
        with ScratchFolder(self.spark, f"{self.folder.path}/_drafts") as staging:
            rebalanced_df = self._gathered(df)
            _, written_partitions = write_with_distinct_values(
                rebalanced_df, f"{staging.path}/rows", col(self.partition)
            )
            for value in set(partitions) - set(written_partitions):
                staging.touch(f"emptied/{self._folder_name(value)}")
            staging.move_to(f"{self.folder.path}/{_PENDING_NAME}")
            self._overwrite_from_pending().move_to(staging.path)
        _log.info("rewrote %d partitions of %s", len(partitions), self.folder.path)

    def _stored(self) -> DataFrame:
        return read_folder(self.spark, self.folder.path, self._stored_schema)

    def _folder_name(self, value: int | None) -> str:
        return f"{self.partition}={_NULL_PARTITION if value is None else value}"

    def _placed(self, df: DataFrame) -> DataFrame:
        return cast_to_schema(df, self.schema).withColumn(self.partition, self._value)

    def _gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance on the partition column; AQE splits large partitions across tasks."""
        return self._placed(df).hint("rebalance", self.partition)

    def _overwrite_from_pending(self) -> Folder:
        """Idempotently apply the staged rewrite and return its folder."""
        pending = Folder(self.spark, f"{self.folder.path}/{_PENDING_NAME}")
        staged_df = read_folder(self.spark, f"{pending.path}/rows", self._stored_schema)
        writer = staged_df.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.folder.path, "overwrite", self.partition)
        # Dynamic overwrite skips partitions with no new rows, so move those out explicitly.
        for name in Folder(self.spark, f"{pending.path}/emptied").names():
            if self.folder.holds(name):
                Folder(self.spark, f"{self.folder.path}/{name}").move_to(
                    self._retired_path()
                )
        return pending

    def _retired_path(self) -> str:
        """Return a unique path hidden from readers; cleanup is left to the retention job."""
        return f"{self.folder.path}/_retired/{uuid.uuid4().hex}"
