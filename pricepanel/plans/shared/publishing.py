"""Helpers for writing job results to tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pricepanel.sources.catalog import CatalogTable, resolve_catalog_folder
from pricepanel.sources.staging import resolve_output_folder, temporary_staging
from pricepanel.sources.tables import SnapshotTable


def full_refresh(
    spark: SparkSession,
    output: str | None,
    name: str,
    build_fn: Callable[[], DataFrame],
    database: str | None = None,
) -> DataFrame:
    """Overwrite table ``name`` in folder ``output`` and return the written rows.

    Readers see the previous snapshot until the write completes. If ``database`` is given, the
    table is registered there as a catalog table.
    """
    with temporary_staging(spark):
        if database:
            table = CatalogTable(
                spark, name, resolve_catalog_folder(spark, output, database), database
            )
            table.refresh(build_fn())
        else:
            table = SnapshotTable(
                spark, f"{resolve_output_folder(spark, output)}/{name}"
            )
            table.replace(build_fn())
    return table.read()
