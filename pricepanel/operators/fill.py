"""Gap filling for monthly time series.

These functions default to a standard window, which suits series with one row per month. Pass a
different ``scan`` for series whose length is not bounded by the number of months.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, when

from pricepanel.operators.running import WindowFrame, RunningAggregate, Scan, in_window
from pricepanel.operators.skew import repartition_by_row_count


def anchor_struct(is_anchor: Column, columns: Sequence[str]) -> Column:
    """Return a struct of ``columns`` on anchor rows (the rows a fill copies from), else null.

    The struct is non-null even if its fields are null, so an anchor's nulls are propagated too.
    """
    return when(is_anchor, struct(*columns))


def forward_fill(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    scan: Scan = in_window,
) -> DataFrame:
    """Fill nulls in each column with the previous non-null value; leading nulls remain."""
    return scan(
        rows,
        keys,
        order,
        {name: RunningAggregate("nearest", col(name)) for name in columns},
    )


def backward_fill(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    scan: Scan = in_window,
) -> DataFrame:
    """Fill nulls in each column with the next non-null value; trailing nulls remain."""
    fill_aggs = {
        name: RunningAggregate("nearest", col(name), WindowFrame.FROM_HERE)
        for name in columns
    }
    return scan(rows, keys, order, fill_aggs)


def forward_fill_record(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    is_anchor: Column,
    columns: Sequence[str],
    scan: Scan = in_window,
) -> DataFrame:
    """Overwrite all ``columns`` with their values from the latest anchor row, including nulls."""
    fill_aggs = {
        "_record": RunningAggregate("nearest", anchor_struct(is_anchor, columns))
    }
    filled = scan(rows, keys, order, fill_aggs)
    return filled.withColumns({name: col("_record")[name] for name in columns}).drop(
        "_record"
    )


def as_of_join(
    targets: DataFrame, entries: DataFrame, keys: Sequence[str], row_count: int = 0
) -> DataFrame:
    """Join each target to the latest entry with the same keys at or before its ``period``.

    Both inputs must have at most one row per key and month. The matched entry's month is returned
    as ``entry_period``; unmatched targets get nulls. Pass an estimated ``row_count`` when there
    are far more rows than the input file sizes suggest.
    """
    value_cols = [name for name in entries.columns if name not in (*keys, "period")]
    entry_struct = struct(col("period").alias("entry_period"), *value_cols)
    timeline = targets.withColumn("_is_target", lit(True)).unionByName(
        entries.select(*keys, "period", entry_struct.alias("_entry")),
        allowMissingColumns=True,
    )
    repartitioned = repartition_by_row_count(timeline, keys, row_count)
    filled = forward_fill(repartitioned, keys, ["period", "_is_target"], ["_entry"])
    return filled.filter("_is_target").select(*targets.columns, "_entry.*")
