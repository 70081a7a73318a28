"""Running aggregates over ordered series of any length.

``in_window`` uses a standard window, with one task per series. ``in_slices`` produces the same
result with a series distributed across tasks. ``apply_per_series`` chooses by series size.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from enum import Enum
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    greatest,
    last,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from pricepanel.operators.lookups import join_lookup
from pricepanel.operators.skew import (
    estimate_skew,
    split_by_keys,
    estimate_num_partitions,
)
from pricepanel.sources.staging import stage_result

_SLICE_COL = "_slice"


class WindowFrame(Enum):
    """The rows of a series that an aggregate covers, relative to the current row."""

    SO_FAR = "this row and the earlier ones"
    BEFORE = "the earlier rows"
    FROM_HERE = "this row and the later ones"
    AFTER = "the later rows"
    WHOLE = "all rows"


class TiePolicy(Enum):
    """How many ties to expect in the ordering columns, and how to handle them."""

    FEW = "taken one by one; never more than a task can sort"
    MANY = "taken one by one; possibly a large share of the table"
    SHARED = "taken together, so that they get the same result; needs one integer order column"


@dataclass(frozen=True)
class RunningAggregate:
    """A ``sum``, ``min``, ``max`` or ``nearest`` value over a window frame, ignoring nulls."""

    kind: str
    value: Column
    reach: WindowFrame = WindowFrame.SO_FAR

    @property
    def looks_ahead(self) -> bool:
        """Whether the frame is forward-looking."""
        return self.reach in (WindowFrame.FROM_HERE, WindowFrame.AFTER)

    def over(
        self, keys: Sequence[str], order: Sequence[str], ties: TiePolicy = TiePolicy.FEW
    ) -> Column:
        """Return the aggregate as a window expression."""
        # Frames that end at the last row take quadratic time, so look ahead by sorting descending.
        direction = desc if self.looks_ahead else asc
        window = Window.partitionBy(*keys).orderBy(*map(direction, order))
        frame_ends = {
            WindowFrame.BEFORE: -1,
            WindowFrame.AFTER: -1,
            WindowFrame.WHOLE: Window.unboundedFollowing,
        }
        frame_between = (
            window.rangeBetween if ties is TiePolicy.SHARED else window.rowsBetween
        )
        frame = frame_between(
            Window.unboundedPreceding, frame_ends.get(self.reach, Window.currentRow)
        )
        if self.kind == "nearest":
            return last(self.value, ignorenulls=True).over(frame)
        return self.summary(order).over(frame)

    def summary(self, order: Sequence[str]) -> Column:
        """Return the partial aggregate for a block of consecutive rows."""
        if self.kind == "nearest":
            sort_key = when(self.value.isNotNull(), struct(*order))
            return (min_by if self.looks_ahead else max_by)(self.value, sort_key)
        return {"sum": F.sum, "min": F.min, "max": F.max}[self.kind](self.value)

    def merge(self, local: Column, carry: Column) -> Column:
        """Combine a slice's local result with the carry from the other slices."""
        if self.reach is WindowFrame.WHOLE:
            return coalesce(carry, local)
        if self.kind == "sum":
            return coalesce(local + carry, local, carry)
        return {"min": least, "max": greatest, "nearest": coalesce}[self.kind](
            local, carry
        )


ColumnNames = Sequence[str]
RunningAggregates = Mapping[str, RunningAggregate]


class Scan(Protocol):
    """A callable that adds one column per entry in ``totals``. Order is ascending, nulls first."""

    def __call__(
        self,
        rows: DataFrame,
        keys: ColumnNames,
        order: ColumnNames,
        totals: RunningAggregates,
        ties: TiePolicy = TiePolicy.FEW,
    ) -> DataFrame: ...


def row_position() -> RunningAggregate:
    """Return an aggregate for the 1-based row number within a series."""
    return RunningAggregate("sum", lit(1))


def in_window(
    rows: DataFrame,
    keys: ColumnNames,
    order: ColumnNames,
    totals: RunningAggregates,
    ties: TiePolicy = TiePolicy.FEW,
) -> DataFrame:
    """Run a ``Scan`` with a standard window, for series that fit in one task."""
    return rows.withColumns(
        {name: agg.over(keys, order, ties) for name, agg in totals.items()}
    )


def in_slices(
    rows: DataFrame,
    keys: ColumnNames,
    order: ColumnNames,
    totals: RunningAggregates,
    ties: TiePolicy = TiePolicy.FEW,
) -> DataFrame:
    """Run a ``Scan`` over series of any length; without ``keys`` the whole table is one series.

    Rows are range-partitioned into ordered slices. Each slice is scanned independently, then
    combined with the partial aggregates of the preceding or following slices.
    """
    if ties is TiePolicy.SHARED:
        return _scan_with_ties(rows, keys, order, totals)
    if ties is TiePolicy.MANY:
        # Stage the nondeterministic tiebreaker so a retried task shuffles its rows the same way.
        tiebroken_df = stage_result(
            rows.withColumn("_tie", monotonically_increasing_id()), "untied"
        )
        return in_slices(tiebroken_df, keys, [*order, "_tie"], totals).drop("_tie")

    # Range bounds come from a sample; staging ensures both readers below see the same slices.
    partitioned_df = rows.repartitionByRange(*keys, *order).withColumn(
        _SLICE_COL, spark_partition_id()
    )
    sliced_df = stage_result(partitioned_df, "slices")
    slice_keys = [*keys, _SLICE_COL]
    num_slices = len(sliced_df.inputFiles())
    if num_slices <= 1:
        return in_window(sliced_df, slice_keys, order, totals).drop(_SLICE_COL)

    carries_df = broadcast(_compute_slice_carries(sliced_df, keys, order, totals))
    merged_cols = {
        name: agg.merge(agg.over(slice_keys, order), col(f"_carry_{name}"))
        for name, agg in totals.items()
    }
    repartitioned_df = sliced_df.repartitionById(num_slices, _SLICE_COL)
    scanned_df = join_lookup(
        repartitioned_df, carries_df, slice_keys, match_nulls=True
    ).withColumns(merged_cols)
    return scanned_df.drop(_SLICE_COL, *[f"_carry_{name}" for name in totals])


def apply_per_series(
    rows: DataFrame,
    keys: ColumnNames,
    transform: Callable[[DataFrame, Scan], DataFrame],
    counted_by: str | None = None,
    attach: DataFrame | None = None,
    fan_out: int = 1,
    by_range: bool = False,
    drawn_from: DataFrame | None = None,
    sorts: int = 1,
) -> DataFrame:
    """Apply ``transform`` to complete series, passing it the scan suited to their size.

    All scans that ``transform`` runs on non-skewed series share one shuffle. So does the join to
    ``attach``, a lookup table with one row per series and no null keys. With ``by_range``, the
    shuffle uses range partitioning, so a later ``orderBy`` that starts with the keys needs no
    extra shuffle. If ``rows`` is the result of a join, pass the pre-join input as ``drawn_from``
    so that skew sampling does not repeat the join. See ``find_skewed_keys`` for ``counted_by``
    and ``fan_out``, and ``estimate_num_partitions`` for ``sorts``.
    """
    if not keys:
        return transform(rows, in_slices)

    skewed_keys_df, row_count = estimate_skew(
        rows if drawn_from is None else drawn_from, keys, counted_by, fan_out
    )
    num_partitions = estimate_num_partitions(rows, row_count, sorts)

    def transform_and_join(
        df: DataFrame, scan: Scan, lookup_df: DataFrame | None
    ) -> DataFrame:
        result_df = transform(df, scan)
        return (
            result_df
            if lookup_df is None
            else result_df.join(lookup_df, list(keys), "left")
        )

    def process_non_skewed(df: DataFrame) -> DataFrame:
        repartition = df.repartitionByRange if by_range else df.repartition
        return transform_and_join(
            (
                repartition(num_partitions, *keys)
                if num_partitions
                else repartition(*keys)
            ),
            in_window,
            attach,
        )

    if skewed_keys_df is None:
        return process_non_skewed(rows)

    non_skewed_df, skewed_df = split_by_keys(
        stage_result(rows, "counts") if counted_by else rows, skewed_keys_df
    )
    # Stage the lookup rows for skewed keys separately so Spark sees they are small enough to broadcast.
    skewed_lookup_df = (
        None
        if attach is None
        else stage_result(split_by_keys(attach, skewed_keys_df)[1], "attached")
    )
    return process_non_skewed(non_skewed_df).unionByName(
        transform_and_join(skewed_df, in_slices, skewed_lookup_df)
    )


def apply_with_shared_shuffle(
    rows: DataFrame,
    keys: ColumnNames,
    transform: Callable[[DataFrame], DataFrame],
    by_range: bool = False,
    drawn_from: DataFrame | None = None,
) -> DataFrame:
    """Share a shuffle across aggregations within ``keys`` when the first barely reduces row count.

    Skewed groups bypass this shuffle, so they still benefit from map-side aggregation. See
    ``apply_per_series`` for the options.
    """
    return apply_per_series(
        rows,
        keys,
        lambda df, _: transform(df),
        by_range=by_range,
        drawn_from=drawn_from,
    )


def join_large_lookup(
    rows: DataFrame, lookup_df: DataFrame, keys: ColumnNames
) -> DataFrame:
    """Left-join a large ``lookup_df`` with unique, non-null keys, using fixed-size partitions."""
    return apply_per_series(rows, keys, lambda df, _: df, attach=lookup_df)


def running_totals(
    rows: DataFrame,
    keys: ColumnNames,
    order: ColumnNames,
    totals: RunningAggregates,
    ties: TiePolicy = TiePolicy.FEW,
) -> DataFrame:
    """Run a ``Scan``, choosing ``in_window`` or ``in_slices`` for each series by its size."""
    return apply_per_series(
        rows, keys, lambda df, scan: scan(df, keys, order, totals, ties)
    )


def _compute_slice_carries(
    sliced_df: DataFrame,
    keys: ColumnNames,
    order: ColumnNames,
    totals: RunningAggregates,
) -> DataFrame:
    """For series that span multiple slices, compute each slice's carry from the other slices.

    Only a slice's first and last series can cross a boundary, so there are at most two rows per
    shuffle partition, regardless of data size.
    """
    partials_df = sliced_df.groupBy(*keys, _SLICE_COL).agg(
        *[agg.summary(order).alias(f"_carry_{name}") for name, agg in totals.items()]
    )
    exclusive_frames = {
        WindowFrame.SO_FAR: WindowFrame.BEFORE,
        WindowFrame.FROM_HERE: WindowFrame.AFTER,
    }
    carry_aggs = {"_pieces": RunningAggregate("sum", lit(1), WindowFrame.WHOLE)}
    for name, agg in totals.items():
        frame = exclusive_frames.get(agg.reach, agg.reach)
        carry_aggs[f"_carry_{name}"] = RunningAggregate(
            agg.kind, col(f"_carry_{name}"), frame
        )
    return (
        in_window(partials_df, keys, [_SLICE_COL], carry_aggs)
        .filter("_pieces > 1")
        .drop("_pieces")
    )


def _scan_with_ties(
    rows: DataFrame, keys: ColumnNames, order: ColumnNames, totals: RunningAggregates
) -> DataFrame:
    """Aggregate each group of tied rows, scan the groups, and join the results back to every row."""
    group_keys = [*keys, *order]
    partials_df = rows.groupBy(*group_keys).agg(
        *[agg.summary(order).alias(name) for name, agg in totals.items()]
    )
    group_aggs = {name: replace(agg, value=col(name)) for name, agg in totals.items()}
    scanned_df = in_slices(partials_df, keys, order, group_aggs)
    return join_lookup(rows.drop(*totals), scanned_df, group_keys, match_nulls=True)
