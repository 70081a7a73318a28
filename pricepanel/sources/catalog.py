"""Tables registered in the Spark catalog so they can be queried by name in SQL."""

import json
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession

from pricepanel.sources.folders import Folder
from pricepanel.sources.tables import PendingVersion, SnapshotTable

_OVERWRITE_MODE_KEY = "spark.sql.sources.partitionOverwriteMode"

_log = logging.getLogger(__name__)


def resolve_catalog_folder(
    spark: SparkSession, folder: str | None, database: str | None
) -> str:
    """Return ``folder`` if given, otherwise a unique path under the database location."""
    if folder:
        return str(folder).rstrip("/")
    db = spark.catalog.getDatabase(
        _quote_identifier(database or spark.catalog.currentDatabase())
    )
    return f"{db.locationUri}/output-{uuid.uuid4().hex}"


def register_snapshot_tables(
    spark: SparkSession, folder: str, database: str | None = None
) -> list[str]:
    """Register an output folder's snapshot tables in the catalog and return the names added.

    Intended for sessions without a persistent metastore. No data is written, and names that
    already exist are skipped.
    """
    registered = []
    for name in Folder(spark, folder).names():
        table = CatalogTable(spark, name, folder, database)
        if table.files.location and not spark.catalog.tableExists(table.name):
            table.show_latest_files()
            registered.append(name)
    return registered


class CatalogTable:
    """A catalog table in ``database`` (default: the current one), stored under ``folder/table``.

    ``name`` is its quoted identifier for use in SQL.
    """

    def __init__(
        self, spark: SparkSession, table: str, folder: str, database: str | None = None
    ):
        self.spark = spark
        self.table, self.database = table, database
        self.name = _quote_identifier(database, table)
        # Use an absolute URI: the catalog resolves relative paths against the warehouse directory.
        self.files = SnapshotTable(spark, f"{Folder(spark, folder).uri}/{table}")

    @property
    def exists(self) -> bool:
        """Whether a table with this name exists, excluding views."""
        return self._details().get("type", "VIEW") != "VIEW"

    def read(self) -> DataFrame:
        """Read the table through the catalog."""
        return self.spark.table(self.name)

    def create(self, df: DataFrame) -> None:
        """Create the table from ``df``, preserving row order; if it exists, fail and keep it."""
        self._drop_views()
        first_version = PendingVersion(
            self.spark, self.files.next_location(), df.schema
        )
        df.write.saveAsTable(
            self.name, "parquet", "errorifexists", path=first_version.location
        )
        self.files.publish(first_version)

    def create_if_missing(self, df: DataFrame) -> None:
        """If the table is missing, register its existing snapshot or else create it from ``df``."""
        self._drop_views()
        if self.exists:
            return
        if self.files.location:
            self.show_latest_files()
        else:
            self.create(df)

    def refresh(self, df: DataFrame) -> None:
        """Overwrite all rows, preserving the table and its column order, or create it if missing.

        Queries see the old data until the new data is fully written.
        """
        self.publish(self.files.draft(df))

    def publish(self, version: PendingVersion) -> None:
        """Point the catalog at a pending version of ``files``, then publish it to path readers.

        This order ensures that a crash never leaves the catalog pointing at a superseded version.
        """
        self._show(version.read(), version.location)
        self.files.publish(version)

    def show_latest_files(self) -> None:
        """Point the catalog table at the latest published version."""
        self._show(self.files.read(), self.files.location)

    def _show(self, df: DataFrame, folder: str) -> None:
        """Create or update the catalog table to expose ``df``, which is stored in ``folder``.

        A plain external Parquet table switches location atomically. Managed tables and other
        layouts use insert overwrite. A table with a different schema is renamed and replaced.
        """
        self._drop_views()
        metadata = self._details()
        if metadata and sorted(self.read().dtypes) != sorted(df.dtypes):
            backup_name = _quote_identifier(
                self.database, f"{self.table}_superseded_{uuid.uuid4().hex[:8]}"
            )
            self.spark.sql(f"ALTER TABLE {self.name} RENAME TO {backup_name}")
            _log.warning(
                "table %s had other columns, and is now called %s",
                self.name,
                backup_name,
            )
            metadata = {}
        location = folder.replace("\\", "\\\\").replace("'", "\\'")
        if not metadata:
            self.spark.sql(
                f"CREATE TABLE {self.name} USING parquet LOCATION '{location}'"
            )
            if "partition_columns" in self._details():
                self.spark.catalog.recoverPartitions(self.name)
        elif _is_plain_external_parquet(metadata):
            self.spark.sql(f"ALTER TABLE {self.name} SET LOCATION '{location}'")
        else:
            _overwrite_all_partitions(df.select(self.read().columns), self.name)
        self.spark.catalog.refreshTable(self.name)

    def _details(self) -> dict:
        """Return the catalog metadata, or an empty dict if not found; ignores temporary views."""
        qualified_name = _quote_identifier(
            self.database or self.spark.catalog.currentDatabase(), self.table
        )
        if not self.spark.catalog.tableExists(qualified_name):
            return {}
        return json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {qualified_name} AS JSON").first()[0]
        )

    def _drop_views(self) -> None:
        """Drop any views with this name; they store no data, so none is lost."""
        if not self.database:
            self.spark.catalog.dropTempView(self.table)
        if self._details().get("type") == "VIEW":
            self.spark.sql(f"DROP VIEW {self.name}")


def _quote_identifier(*parts: str | None) -> str:
    return ".".join(f"`{part.replace('`', '``')}`" for part in parts if part)


def _overwrite_all_partitions(df: DataFrame, table_name: str) -> None:
    """Overwrite in static mode, since dynamic mode would keep partitions that have no new rows."""
    conf = df.sparkSession.conf
    previous_mode = conf.get(_OVERWRITE_MODE_KEY)
    conf.set(_OVERWRITE_MODE_KEY, "static")
    try:
        df.write.insertInto(table_name, overwrite=True)
    finally:
        conf.set(_OVERWRITE_MODE_KEY, previous_mode)


def _is_plain_external_parquet(metadata: dict) -> bool:
    is_plain = not metadata.keys() & {"partition_columns", "bucket_columns"}
    return (
        is_plain
        and metadata["type"] == "EXTERNAL"
        and metadata["provider"].lower() == "parquet"
    )
