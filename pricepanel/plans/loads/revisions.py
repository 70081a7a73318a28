"""Jobs that apply the revision log to the stored price list."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from pricepanel.functions.months import make_month_index
from pricepanel.functions.pricing import is_missing_price
from pricepanel.operators.lookups import all_not_null, update_from
from pricepanel.plans.shared.price_list import (
    LIST_KEY,
    PACK_PRICE_COLUMNS,
    deduplicate_by_highest_price,
    build_revision_sort_key,
    get_latest_revisions,
)
from pricepanel.sources.inputs import Source, scan_table
from pricepanel.sources.partitions import PartitionedTable
from pricepanel.sources.schemas import MONEY, get_schema_ddl
from pricepanel.sources.staging import resolve_output_folder, temporary_staging

# Columns in the repaired list that preserve the originally published prices.
_PUBLISHED_COLUMN_NAMES = {name: f"published_{name}" for name in PACK_PRICE_COLUMNS}


class RevisedPriceList:
    """The price list with one entry per code and month, each with its last applied revision.

    Withdrawn entries are kept as tombstones, so that a late-arriving older revision cannot
    restore them.
    """

    def __init__(self, spark: SparkSession, output: str):
        path = f"{output}/revised_list_prices"
        schema = get_schema_ddl("list_price_revisions")
        self.table = PartitionedTable(spark, path, schema, "year")

    def take_in(self, list_prices_df: DataFrame) -> None:
        """Upsert new or changed published entries, unless a revision overrides them."""
        entries_df = deduplicate_by_highest_price(
            list_prices_df.filter(all_not_null(*LIST_KEY)), LIST_KEY
        )
        entries_df = entries_df.withColumn("withdrawn", lit(False))
        if not self.table.exists:
            self.table.create(entries_df)
            return
        prices = struct(*PACK_PRICE_COLUMNS)
        existing_df = self.table.current().select(
            *LIST_KEY, "revision_id", prices.alias("held")
        )
        needs_upsert = col("revision_id").isNull() & ~prices.eqNullSafe(col("held"))
        self.table.upsert(
            entries_df.join(existing_df, LIST_KEY, "left").filter(needs_upsert),
            LIST_KEY,
        )

    def overriding(self, revisions_df: DataFrame) -> DataFrame:
        """Return the latest revision for each entry, if it is newer than any stored revision."""
        revised_df = self.table.current().filter(all_not_null("revision_id"))
        existing_df = revised_df.select(
            *LIST_KEY, build_revision_sort_key().alias("held")
        )
        joined_df = get_latest_revisions(revisions_df).join(
            existing_df, LIST_KEY, "left"
        )
        is_newer = col("held").isNull() | (build_revision_sort_key() > col("held"))
        return joined_df.filter(is_newer).drop("held")

    def merge(self, revisions_df: DataFrame) -> None:
        """Upsert the revisions that are newer than the stored ones."""
        self.table.upsert(self.overriding(revisions_df), LIST_KEY)

    def entries(self) -> DataFrame:
        """Return the entries that are not withdrawn."""
        active_df = self.table.read().filter(~col("withdrawn"))
        return active_df.select(*LIST_KEY, *PACK_PRICE_COLUMNS, "revision_id")


def list_price_upsert(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Merge revisions into the stored price list: update, insert and delete by code and month.

    The result does not depend on how revisions are ordered or batched. Later runs also ingest
    newly published entries; a stored entry is deleted only when it is withdrawn.
    """
    list_prices_df = scan_table(spark, source, "list_prices")
    revisions_df = scan_table(spark, source, "list_price_revisions")
    price_list = RevisedPriceList(spark, resolve_output_folder(spark, output))
    with temporary_staging(spark):
        price_list.take_in(list_prices_df)
        price_list.merge(revisions_df)
    return price_list.entries()


def list_price_update_from(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Repair missing prices in the stored list from the latest revision, leaving other rows as is.

    A revision applies only if it is not withdrawn and has a positive factory price. Repaired rows
    are flagged as ``updated``. The table is partitioned by month. Each run first syncs partitions
    whose published rows have changed, then rewrites those in which a repair changes a row. Files
    in all other partitions are untouched.
    """
    list_prices_df = scan_table(spark, source, "list_prices")
    latest_revisions_df = get_latest_revisions(
        scan_table(spark, source, "list_price_revisions")
    )
    updates_df = latest_revisions_df.filter(
        "NOT withdrawn AND factory_price > 0"
    ).select(*LIST_KEY, *PACK_PRICE_COLUMNS, lit(True).alias("updated"))
    backup_cols = {
        backup_name: col(name) for name, backup_name in _PUBLISHED_COLUMN_NAMES.items()
    }
    restored_cols = {
        name: col(backup_name) for name, backup_name in _PUBLISHED_COLUMN_NAMES.items()
    }

    def repair_prices(df: DataFrame) -> DataFrame:
        published_df = df.withColumns({**restored_cols, "updated": lit(False)})
        return update_from(
            published_df, updates_df, LIST_KEY, where=is_missing_price("factory_price")
        )

    table = get_repaired_price_list_table(spark, resolve_output_folder(spark, output))
    table.mirror(
        list_prices_df.withColumns({**backup_cols, "updated": lit(False)}),
        [*LIST_KEY, *backup_cols],
    )
    table.update(repair_prices)
    return table.read().drop(*backup_cols)


def get_repaired_price_list_table(spark: SparkSession, output: str) -> PartitionedTable:
    """Return the ``list_price_update_from`` table; rows without a valid month share a partition."""
    published_ddl = ", ".join(
        f"{name} {MONEY}" for name in _PUBLISHED_COLUMN_NAMES.values()
    )
    schema = f"{get_schema_ddl('list_prices')}, updated boolean, {published_ddl}"
    return PartitionedTable(
        spark, f"{output}/repaired_list_prices", schema, derived=make_month_index()
    )
