"""Plain Parquet tables with atomic writes.

Overwriting a folder deletes the old data before the new data is committed. These tables only add
folders, so a job can safely be interrupted at any time. Concurrent writers are not supported.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pricepanel.sources.folders import Folder, ScratchFolder
from pricepanel.sources.staging import NO_SUCCESS_FILE_OPTIONS

_SUCCESS_MARKER = "_SUCCESS"

_log = logging.getLogger(__name__)


def publish_folder(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` to a hidden temporary folder, then rename it to ``path``, which must not exist."""
    parent, _, name = path.rpartition("/")
    with ScratchFolder(df.sparkSession, f"{parent}/_drafts") as scratch:
        temp_folder = Folder(df.sparkSession, f"{scratch.path}/{name}")
        df.write.partitionBy(*partition_by).parquet(temp_folder.path)
        temp_folder.move_to(path)
    _log.info("published %s", path)


def read_folder(
    spark: SparkSession,
    path: str,
    schema: StructType,
    partitions: Sequence[str] | None = None,
) -> DataFrame:
    """Read a Parquet folder in ``schema`` column order, or return an empty DataFrame if missing.

    If given, ``partitions`` restricts the read to the named partition folders.
    """
    paths = [path] if partitions is None else [f"{path}/{name}" for name in partitions]
    if not paths or not Folder(spark, path).exists():
        return cast_to_schema(spark.range(0).select(), schema)
    return (
        spark.read.schema(schema)
        .option("basePath", path)
        .parquet(*paths)
        .select(schema.names)
    )


def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns by name to match ``schema``, filling missing columns with null."""
    quoted_cols = {name: f"`{name}`" for name in df.columns}
    casts = (
        f"CAST({quoted_cols.get(f.name, 'NULL')} AS {f.dataType.simpleString()})"
        for f in schema
    )
    return df.selectExpr(*casts).toDF(*schema.names)


@dataclass(frozen=True)
class PendingVersion:
    """A table version that is fully written but not yet visible to readers."""

    spark: SparkSession
    location: str
    schema: StructType

    def read(self) -> DataFrame:
        """Read this version's data."""
        return read_folder(self.spark, self.location, self.schema)


class SnapshotTable:
    """A versioned table that writes each full snapshot to a new ``version=N`` folder.

    The current version is the highest one with a ``_SUCCESS`` file. If ``schema`` is omitted, it
    is inferred from the files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        schema: str | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.partition_by = partition_by
        self._schema = StructType.fromDDL(schema) if schema else None

    @property
    def location(self) -> str | None:
        """The path of the current version, or None if no version has been published."""
        published = (
            path
            for path in self._versions()
            if Folder(self.spark, path).holds(_SUCCESS_MARKER)
        )
        return next(published, None)

    def next_location(self) -> str:
        """Return the path for the next version."""
        return f"{self.folder.path}/version={max(self.folder.numbers('version'), default=0) + 1}"

    def read(self) -> DataFrame:
        """Read the current snapshot, which stays readable after the table is replaced."""
        if not (location := self.location):
            raise FileNotFoundError(f"table {self.folder.path} has no completed write")
        if self._schema:
            return read_folder(self.spark, location, self._schema)
        return self.spark.read.parquet(location)

    def replace(
        self, df: DataFrame, check: Callable[[DataFrame], None] | None = None
    ) -> None:
        """Replace the table's contents with ``df``, preserving its row order and file layout.

        ``check`` validates the written data before it is published, and may raise to abort.
        """
        pending = self.draft(df)
        if check:
            check(pending.read())
        self.publish(pending)

    def draft(self, df: DataFrame) -> PendingVersion:
        """Write the next version without publishing it."""
        location = self.next_location()
        df.write.options(**NO_SUCCESS_FILE_OPTIONS).partitionBy(
            *self.partition_by
        ).parquet(location)
        return PendingVersion(self.spark, location, df.schema)

    def publish(self, pending: PendingVersion) -> None:
        """Commit the latest pending version as the table's current version."""
        Folder(self.spark, pending.location).touch(_SUCCESS_MARKER)
        self._schema = pending.schema
        _log.info("published %s", pending.location)

    def superseded_folders(self) -> list[str]:
        """Return the folders of replaced or abandoned versions, which a retention job may delete."""
        versions = self._versions()
        current = self.location
        return versions[versions.index(current) + 1 :] if current else []

    def _versions(self) -> list[str]:
        newest_first = reversed(self.folder.numbers("version"))
        return [f"{self.folder.path}/version={version}" for version in newest_first]


class LoadLog:
    """An append-only table that stores each load in its own ``load=N`` folder."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = StructType.fromDDL(schema)
        self.partition_by = partition_by

    def loads(self) -> list[int]:
        """Return the load numbers in ascending order."""
        return self.folder.numbers("load")

    @property
    def last(self) -> int:
        """The latest load number, or 0 if there are no loads."""
        return max(self.loads(), default=0)

    def add(self, df: DataFrame, load: int | None = None) -> int:
        """Publish ``df`` under an unused load number (default: the next) and return that number."""
        load = self.last + 1 if load is None else load
        publish_folder(
            cast_to_schema(df, self.schema), self._path_of(load), self.partition_by
        )
        return load

    def read(self) -> DataFrame:
        """Read all loads, including the ``load`` partition column."""
        schema_with_load = StructType(list(self.schema)).add("load", "long")
        return read_folder(self.spark, self.folder.path, schema_with_load)

    def read_load(self, load: int) -> DataFrame:
        """Read a single load."""
        return read_folder(self.spark, self._path_of(load), self.schema)

    def _path_of(self, load: int) -> str:
        return f"{self.folder.path}/load={load}"
