"""Helpers for the published price list, which uses its own codes and contains duplicate keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from pricepanel.functions.months import make_month_index
from pricepanel.operators.lookups import all_not_null, join_lookup
from pricepanel.operators.numbering import first_per_group

LIST_KEY = ["list_code", "year", "month"]
PACK_PRICE_COLUMNS = ["factory_price", "retail_price"]


def filter_published(list_prices: DataFrame) -> DataFrame:
    """Keep rows whose factory price is neither null nor zero."""
    return list_prices.filter(col("factory_price") != 0)


def deduplicate_by_highest_price(entries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the entry with the highest factory price per key; ties go to the higher retail price."""
    highest = F.max(struct(*PACK_PRICE_COLUMNS))
    return entries.groupBy(*keys).agg(
        *[highest[name].alias(name) for name in PACK_PRICE_COLUMNS]
    )


def get_monthly_entries(list_prices: DataFrame) -> DataFrame:
    """Deduplicate by ``list_code`` and ``period``, dropping null codes and invalid months."""
    entries = list_prices.withColumn("period", make_month_index())
    return deduplicate_by_highest_price(
        entries.filter(all_not_null("list_code", "period")), ["list_code", "period"]
    )


def get_positive_entries(list_prices: DataFrame) -> DataFrame:
    """Return the deduplicated monthly entries that have a positive factory price."""
    return get_monthly_entries(list_prices.filter(col("factory_price") > 0))


def get_product_entries(
    list_prices: DataFrame, crosswalk: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the highest-priced entry per product and month, across all of its list codes.

    Only positive factory prices and positive pack sizes are included.
    """
    pack_sizes = products.filter(col("units_per_pack") > 0).select(
        "product_id", "units_per_pack"
    )
    code_mapping = join_lookup(
        crosswalk.distinct(), pack_sizes, ["product_id"], "inner"
    )
    entries = join_lookup(
        code_mapping, get_positive_entries(list_prices), ["list_code"], "inner"
    )
    return deduplicate_by_highest_price(
        entries, ["product_id", "period", "units_per_pack"]
    )


def build_revision_sort_key() -> Column:
    """Return a sort key for revisions, where the larger value takes precedence."""
    return struct("issued_at", "revision_id")


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest issued revision per non-null key, breaking ties by highest revision ID."""
    valid_revisions = revisions.filter(all_not_null(*LIST_KEY))
    return first_per_group(
        valid_revisions, LIST_KEY, [build_revision_sort_key().desc()]
    )
