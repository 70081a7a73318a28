"""Build month axes and expand rows along them.

An axis is a list of month indexes. Its length depends on the date range, not the data volume, so it
is embedded in the query plan as a literal and each task expands its rows without a join or shuffle.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    from_json,
    getbit,
    greatest,
    lit,
    sequence,
)

from pricepanel.functions.months import month_of, to_month_index
from pricepanel.operators.lookups import join_lookup
from pricepanel.sources.staging import stage_with_distinct_values

MonthAxis = Sequence[int | None]


def stage_with_months(df: DataFrame, name: str) -> tuple[DataFrame, MonthAxis]:
    """Stage ``df`` and collect its distinct ``period`` values during the same write."""
    return stage_with_distinct_values(df, name, col("period"))


def observed_months(df: DataFrame, time_col: str) -> list[int]:
    """Return the sorted distinct month indexes present in ``time_col``."""
    months = df.select(to_month_index(time_col).alias("period")).dropna().distinct()
    return sorted(month for (month,) in months.collect())


def continuous_months(df: DataFrame, time_col: str) -> range:
    """Return every month from the earliest to the latest, including months with no data."""
    first, last = df.agg(
        to_month_index(F.min(time_col)), to_month_index(F.max(time_col))
    ).first()
    return range(0) if first is None else range(first, last + 1)


def active_months(df: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
    """Return the distinct combinations of ``keys`` and ``period``, excluding any with nulls."""
    return (
        df.select(*keys, to_month_index(time_col).alias("period")).dropna().distinct()
    )


def month_axis_array(months: MonthAxis) -> Column:
    """Return the month axis as a constant array column."""
    return from_json(lit(json.dumps(list(months))), "array<bigint>")


def densify_panel(df: DataFrame, months: MonthAxis) -> DataFrame:
    """Explode each row into one row per month of the axis, stored in ``period``."""
    return df.withColumn("period", explode(month_axis_array(months)))


def explode_month_bitmask(df: DataFrame, year_col: str, bitmask_col: str) -> DataFrame:
    """Explode each row into one ``period`` per month of its year that is set in ``bitmask_col``."""
    exploded = df.withColumn("_month", explode(month_axis_array(range(12))))
    filtered = exploded.filter(getbit(bitmask_col, col("_month").cast("int")) == 1)
    return filtered.withColumn("period", col(year_col) * 12 + col("_month")).drop(
        "_month"
    )


def lookback_target_bounds(
    months: int, year_to_date: bool = False
) -> tuple[Column, Column]:
    """Return the first and last month whose lookback window contains a row's ``period``.

    A month's window covers the preceding ``months`` months. With ``year_to_date`` it extends to
    January if that is earlier. The current month is always excluded.
    """
    if months < 1:
        raise ValueError(f"a look-back needs at least one month, not {months}")
    period = col("period")
    max_offset = (
        greatest(lit(months), 12 - month_of(period)) if year_to_date else months
    )
    return period + 1, period + max_offset


def explode_to_later_months(
    df: DataFrame, months: int, year_to_date: bool = False
) -> DataFrame:
    """Explode each row into every later ``period`` whose lookback window contains it."""
    return df.withColumn(
        "period", explode(sequence(*lookback_target_bounds(months, year_to_date)))
    )


def lookback_join(
    df: DataFrame,
    targets: DataFrame,
    keys: Sequence[str],
    months: int,
    year_to_date: bool,
) -> DataFrame:
    """Return each row once per target with the same keys whose lookback window contains it.

    The output ``period`` is the target's. This is a range join implemented as an equi-join, so
    rows are never paired with out-of-range targets.
    """
    exploded = explode_to_later_months(df, months, year_to_date)
    return join_lookup(exploded, targets, [*keys, "period"], "left_semi")


def scalar_aggregate(df: DataFrame, aggregate: Column) -> Column:
    """Return a global aggregate, such as the latest month, as a scalar subquery."""
    return df.agg(aggregate).scalar()
