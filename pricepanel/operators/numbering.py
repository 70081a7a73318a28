"""Consecutive row numbers across a whole table, without a single-partition sort."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from pricepanel.operators.lookups import join_lookup
from pricepanel.operators.running import (
    WindowFrame,
    RunningAggregate,
    TiePolicy,
    in_slices,
    row_position,
    running_totals,
)


def add_global_row_id(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], position_col: str
) -> DataFrame:
    """Add a global ``id`` and a per-series ``position_col``, ordered by ``keys`` then ``order``."""
    numbered = running_totals(
        df, keys, order, {position_col: row_position()}, TiePolicy.MANY
    )
    offsets = add_series_offsets(df.groupBy(*keys).count(), keys).drop("count")
    joined = join_lookup(numbered, offsets, keys, match_nulls=True)
    return joined.withColumn("id", col("rows_before") + col(position_col)).drop(
        "rows_before"
    )


def add_series_offsets(
    counts: DataFrame,
    keys: Sequence[str],
    extra_aggs: Mapping[str, RunningAggregate] | None = None,
) -> DataFrame:
    """Add ``rows_before``, the total row count of all preceding series.

    ``counts`` has the ``keys`` columns and ``count``. A row's global number is its position in its
    series plus this offset. ``extra_aggs`` names additional running aggregates to compute across
    the series in the same pass.
    """
    running_aggs = {
        "rows_before": RunningAggregate("sum", col("count"), WindowFrame.BEFORE),
        **(extra_aggs or {}),
    }
    return in_slices(counts, [], keys, running_aggs).fillna(0, ["rows_before"])


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    Spark also applies limits of up to 1,000 before the shuffle, so each task shuffles at most
    ``limit`` rows of a skewed group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(df, keys, order, 1, "_rank").drop("_rank")
