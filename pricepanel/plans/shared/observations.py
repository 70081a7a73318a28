"""Shared filters and aggregations for price observations."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from pricepanel.functions.months import to_month_index
from pricepanel.operators.frequencies import value_frequencies
from pricepanel.operators.lookups import all_not_null
from pricepanel.operators.quantiles import high_cardinality_median, weighted_median
from pricepanel.operators.running import apply_with_shared_shuffle
from pricepanel.operators.skew import estimate_num_partitions

ITEM_KEY = ["product_id", "outlet_id"]
PRODUCT_MONTH_KEY = ["product_id", "period"]
REPORT_COLUMNS = ["product_id", "outlet_id", "amount", "observed_at"]


def with_period(observations: DataFrame) -> DataFrame:
    """Add ``period``, the month in which each row was observed."""
    return observations.withColumn("period", to_month_index("observed_at"))


def filter_priced(observations: DataFrame) -> DataFrame:
    """Keep rows with a product ID, a timestamp and a positive amount, and add ``period``."""
    is_valid = all_not_null("product_id", "observed_at") & (col("amount") > 0)
    return with_period(observations.filter(is_valid))


def filter_priced_with_outlet(observations: DataFrame) -> DataFrame:
    """Apply ``filter_priced`` to the rows with a non-null ``outlet_id``."""
    return filter_priced(observations.filter(all_not_null("outlet_id")))


def aggregate_by_product_month(
    df: DataFrame,
    agg_fn: Callable[[DataFrame], DataFrame],
    drawn_from: DataFrame | None = None,
) -> DataFrame:
    """Apply an aggregation within product-months; see ``apply_per_series`` for ``drawn_from``.

    Prices rarely repeat within a file, so map-side aggregation would hold most rows in memory.
    Large tables are therefore repartitioned first and aggregated in small partitions.
    """
    if estimate_num_partitions(df) is None:
        return agg_fn(df)
    return apply_with_shared_shuffle(
        df, PRODUCT_MONTH_KEY, agg_fn, drawn_from=drawn_from
    )


def count_amounts(
    df: DataFrame,
    keys: Sequence[str] = PRODUCT_MONTH_KEY,
    drawn_from: DataFrame | None = None,
) -> DataFrame:
    """Count occurrences of each amount by ``keys``, which must include the product and month."""
    count_frequencies = partial(value_frequencies, keys=keys, value="amount")
    return aggregate_by_product_month(df, count_frequencies, drawn_from)


def count_monthly_amounts(observations: DataFrame) -> DataFrame:
    """Count occurrences of each positive amount per product and month."""
    return count_amounts(filter_priced(observations))


def compute_monthly_medians(observations: DataFrame) -> DataFrame:
    """Compute ``median_amount`` and ``observation_count`` per product and month."""
    counts = count_monthly_amounts(observations)
    return weighted_median(
        counts, PRODUCT_MONTH_KEY, "amount", "median_amount", "observation_count"
    )


def compute_item_medians(observations: DataFrame) -> DataFrame:
    """Compute ``price``, the median amount per product, outlet and month."""
    df = filter_priced_with_outlet(observations).select(*ITEM_KEY, "period", "amount")
    return high_cardinality_median(
        df, [*ITEM_KEY, "period"], "amount", "price", shuffle_by=ITEM_KEY
    )


def get_latest_reports(
    df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the latest observation per key, breaking ties by last received, then lowest amount."""
    latest = F.max(struct("observed_at", "received_at", -col("amount"), "amount"))
    fields = [
        name for name in ("amount", "observed_at", "received_at") if name not in keys
    ]
    return df.groupBy(*keys).agg(
        *[latest[name].alias(name) for name in fields], *extra_aggs
    )
