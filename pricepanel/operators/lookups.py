"""Lookup joins for large, skewed tables.

None of these force a broadcast: lookup tables grow with the data, so Spark decides based on size.
"""

from collections.abc import Callable, Collection, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, struct, when


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Equi-join in a way that lets adaptive query execution (AQE) split skewed keys across tasks.

    Spark only does this if both sides come directly from a shuffle and no downstream step relies
    on the join's partitioning. Null-safe equality hashes expressions rather than the raw columns,
    which ensures both. Null keys still do not match unless ``match_nulls`` is set.
    """
    if not match_nulls:
        lookup = lookup.filter(all_not_null(*keys))
        if how in ("inner", "left_semi"):
            df = df.filter(all_not_null(*keys))
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(lookup.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that ``df`` is shuffled regardless of its estimated size.

    Spark estimates size from the source files. Once rows are exploded, or decoded from a few
    highly compressed columns, a broadcast can need hundreds of times that much driver memory.
    """
    return df.hint("merge")


def is_broadcastable(lookup: DataFrame) -> bool:
    """Return whether the table's estimated size is within Spark's auto-broadcast threshold."""
    size_in_bytes = lookup._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        int(str(size_in_bytes))
        <= lookup.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def hint_hash_join(lookup: DataFrame) -> DataFrame:
    """Hint a shuffle hash join if ``lookup`` is too large to broadcast.

    Spark would otherwise sort, and spill, the much larger side of the join. Each task holds its
    partition of ``lookup`` in memory, so use this only for tables with one or a few rows per key.
    """
    return lookup if is_broadcastable(lookup) else lookup.hint("shuffle_hash")


def filter_by_keys(
    keys_df: DataFrame, keys: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that keeps rows whose keys occur in ``keys_df`` (null-safe semi join)."""
    distinct_keys = keys_df.select(*keys).distinct()
    return lambda df: join_lookup(
        df, distinct_keys, keys, "left_semi", match_nulls=True
    )


def all_not_null(*columns: str) -> Column:
    """Return a predicate requiring all columns to be non-null that supports filter pushdown."""
    return reduce(
        lambda left, right: left & right, (col(name).isNotNull() for name in columns)
    )


def null_safe_isin(column: str, values: Collection[int | date | None]) -> Column:
    """Return an ``IN`` predicate that can also match null and supports partition pruning."""
    non_null_values = sorted(value for value in values if value is not None)
    sql_literals = ", ".join(
        f"DATE '{value}'" if isinstance(value, date) else str(value)
        for value in non_null_values
    )
    predicate = expr(f"{column} IN ({sql_literals})") if non_null_values else lit(False)
    return predicate | col(column).isNull() if None in values else predicate


def update_from(
    df: DataFrame, updates: DataFrame, keys: Sequence[str], where: Column
) -> DataFrame:
    """Overwrite matching rows that satisfy ``where`` with all non-key columns of ``updates``.

    Keys must be unique in ``updates``. No rows are inserted or deleted, and ``where`` is evaluated
    against the original values.
    """
    update_cols = [name for name in updates.columns if name not in keys]
    joined = join_lookup(
        df, updates.select(*keys, struct(*update_cols).alias("_patch")), keys
    )
    should_update = col("_patch").isNotNull() & where
    return joined.withColumns(
        {
            name: when(should_update, col("_patch")[name]).otherwise(col(name))
            for name in update_cols
        }
    ).drop("_patch")
