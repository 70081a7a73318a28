"""Skew detection and shuffle partition sizing.

A single product, outlet or duplicated row can account for a third of a table. Aggregations handle
this by combining rows before the shuffle, and adaptive query execution splits skewed joins. Window
functions get neither benefit, so operators that use them isolate the skewed groups first. The
remaining groups are distributed over a number of partitions that scales with the table.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, xxhash64

from pricepanel.operators.lookups import join_lookup
from pricepanel.sources.staging import stage_result

MAX_GROUP_ROWS_KEY = "spark.pricepanel.maxGroupRowsPerTask"
DEFAULT_MAX_GROUP_ROWS = 1_000_000

# Expected sample size for a group exactly at the limit, giving an estimation error of about 7%.
_SAMPLE_ROWS_AT_LIMIT = 200

# Target size of a shuffle partition, in rows and in bytes of source Parquet files.
TASK_ROWS = 500_000
TASK_FILE_BYTES = 4 << 20


def find_skewed_keys(
    df: DataFrame, keys: Sequence[str], counted_by: str | None = None, fan_out: int = 1
) -> DataFrame | None:
    """Return the keys of groups that exceed the per-task row limit, or None if there are none.

    Sizes are estimated from a small sample. Sampling only affects a group's execution strategy,
    never which rows are included. ``fan_out`` is the maximum number of rows that the task
    produces per input row.

    If ``df`` holds counts per group and value, pass the value column as ``counted_by``. Values
    are then sampled instead of rows, using a filter that Spark pushes below the aggregation.
    """
    return estimate_skew(df, keys, counted_by, fan_out)[0]


def estimate_skew(
    df: DataFrame, keys: Sequence[str], counted_by: str | None = None, fan_out: int = 1
) -> tuple[DataFrame | None, int]:
    """Return the ``find_skewed_keys`` result and an estimated row count (0 if sampling values)."""
    max_rows = int(
        df.sparkSession.conf.get(MAX_GROUP_ROWS_KEY, str(DEFAULT_MAX_GROUP_ROWS))
    )
    max_rows = max(1, max_rows // fan_out)
    fraction = min(1.0, _SAMPLE_ROWS_AT_LIMIT / max_rows)
    if counted_by:
        sample_df = df.filter(F.abs(xxhash64(counted_by) / 2.0**63) <= fraction)
    else:
        sample_df = df.select(*keys).sample(fraction, seed=0)
    counts_df = sample_df.groupBy(*keys).count()
    is_skewed = col("count") > max_rows * fraction
    has_skew, sample_count = counts_df.agg(bool_or(is_skewed), F.sum("count")).first()
    skewed_keys_df = counts_df.filter(is_skewed).select(*keys)
    staged_keys_df = (
        stage_result(skewed_keys_df, "oversized_groups") if has_skew else None
    )
    return staged_keys_df, 0 if counted_by else round((sample_count or 0) / fraction)


def estimate_num_partitions(
    df: DataFrame, row_count: int = 0, sorts: int = 1
) -> int | None:
    """Estimate the shuffle partition count for ``df``, or return None if one per core is enough.

    By default, adaptive query execution sizes partitions by compressed bytes. Price rows compress
    so well that a task then receives millions of them and spills when sorting or counting. If a
    task buffers its rows in several sorts at once, the target size is divided by ``sorts``.
    """
    spark = df.sparkSession
    leaf_nodes = df._jdf.queryExecution().analyzed().collectLeaves()
    leaf_sizes = [
        int(str(leaf_nodes.apply(i).stats().sizeInBytes()))
        for i in range(leaf_nodes.size())
    ]
    known_bytes = sum(
        size for size in leaf_sizes if size < spark._jconf.defaultSizeInBytes()
    )
    num_partitions = math.ceil(
        sorts * max(known_bytes / TASK_FILE_BYTES, row_count / TASK_ROWS)
    )
    return (
        num_partitions
        if num_partitions > spark.sparkContext.defaultParallelism
        else None
    )


def repartition_by_row_count(
    df: DataFrame, keys: Sequence[str], row_count: int = 0
) -> DataFrame:
    """Repartition groups known to be small, using the count from ``estimate_num_partitions``."""
    num_partitions = estimate_num_partitions(df, row_count)
    return df.repartition(num_partitions, *keys) if num_partitions else df


def split_by_keys(df: DataFrame, keys_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into (unmatched, matched) rows using null-safe joins against ``keys_df``."""
    return (
        join_lookup(df, keys_df, keys_df.columns, "left_anti", match_nulls=True),
        join_lookup(df, keys_df, keys_df.columns, "left_semi", match_nulls=True),
    )
