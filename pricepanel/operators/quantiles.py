"""Exact interpolated quantiles for groups of any size.

Spark's built-in ``percentile`` keeps all distinct values of a group in one task's memory and
returns floating point. This module uses a cumulative count over the sorted values to find the two
that bracket each quantile, so values are not buffered in memory, oversized groups are distributed
across tasks, and quantiles of decimals are exact decimals.

Most functions take ``counts``, a frequency table as returned by ``value_frequencies``. A value may
appear in a few rows, and null values must have frequency 0.
"""

from collections.abc import Callable, Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    shiftright,
    when,
)

from pricepanel.functions.months import month_bitmask, month_range_bitmask, year_of
from pricepanel.operators.frequencies import FREQUENCY_COL, value_frequencies
from pricepanel.operators.lookups import join_lookup
from pricepanel.operators.panel import lookback_target_bounds, explode_month_bitmask
from pricepanel.operators.running import (
    WindowFrame,
    RunningAggregate,
    Scan,
    TiePolicy,
    apply_per_series,
)

_HALF = Decimal("0.5")
# Approximate size of a row with twelve months of cumulative weights, relative to a plain count row.
_YEAR_WIDTH = 4


class CumulativeWeights:
    """Builds cumulative weight, total weight and quantile expressions over sorted group values."""

    def __init__(self, value: str, weight: str = FREQUENCY_COL, tag: str = ""):
        self._value = value
        self._weight = weight
        self.through = f"_{tag}{weight}_through"
        self.size = f"_{tag}{weight}_size"

    def totals(self) -> dict[str, RunningAggregate]:
        """Return the aggregates that a scan ordered by value must add before using other methods."""
        weight = col(self._weight)
        return {
            self.through: RunningAggregate("sum", weight),
            self.size: RunningAggregate("sum", weight, WindowFrame.WHOLE),
        }

    def quantile(self, fraction: float) -> Column:
        """Return an aggregate for the value at zero-based position ``fraction * (size - 1)``."""
        lower, upper = map(F.min, self._candidates(fraction))
        size = F.max(self.size)
        remainder = (size - 1) * lit(Decimal(str(fraction))) % 1
        return when(size > 0, lower + (upper - lower) * remainder)

    def attach_median(
        self, df: DataFrame, keys: Sequence[str], output_col: str, scan: Scan
    ) -> DataFrame:
        """Add the group median to each row; ``df`` must already have the ``totals`` columns."""
        lower, upper = (
            RunningAggregate("min", value, WindowFrame.WHOLE)
            for value in self._candidates(0.5)
        )
        with_bounds = scan(df, keys, [self._value], {"_below": lower, "_above": upper})
        median = when(col(self.size) > 0, (col("_below") + col("_above")) * lit(_HALF))
        return with_bounds.withColumn(output_col, median).drop("_below", "_above")

    def _candidates(self, fraction: float) -> tuple[Column, Column]:
        """Return two expressions whose minimums are the lower and upper interpolation bounds."""
        if not 0 <= fraction <= 1:
            raise ValueError(f"a quantile must be from 0 to 1, not {fraction}")
        numerator, denominator = Decimal(str(fraction)).as_integer_ratio()
        position = (col(self.size) - 1) * numerator
        cumulative_weight = col(self.through)
        value = col(self._value)
        return (
            when(cumulative_weight * denominator > position, value),
            when((cumulative_weight - 1) * denominator >= position, value),
        )


def weighted_quantiles(
    counts: DataFrame,
    keys: Sequence[str],
    value: str,
    fractions: Mapping[str, float],
    size: str | None = None,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Return one row per group with a quantile column for each entry in ``fractions``.

    ``size`` names an output column for the total frequency; ``also`` lists additional aggregates.
    """
    summarise = _make_summariser(keys, value, fractions, size, also, TiePolicy.FEW)
    return apply_per_series(counts, keys, summarise, counted_by=value)


def weighted_median(
    counts: DataFrame,
    keys: Sequence[str],
    value: str,
    output_col: str,
    size: str | None = None,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Return one row per group with its weighted median in ``output_col``."""
    return weighted_quantiles(counts, keys, value, {output_col: 0.5}, size, also)


def group_median(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    output_col: str,
    size: str | None = None,
) -> DataFrame:
    """Return the median of the non-null values in each group of unaggregated rows."""
    return weighted_median(
        value_frequencies(df, keys, value), keys, value, output_col, size
    )


def high_cardinality_median(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    output_col: str,
    size: str | None = None,
    also: Sequence[Column] = (),
    shuffle_by: Sequence[str] = (),
) -> DataFrame:
    """Like ``group_median``, but skip counting, which wastes a shuffle on mostly unique values.

    Set ``shuffle_by`` to a subset of the keys if the next step needs that partitioning.
    """
    weighted = df.withColumn(FREQUENCY_COL, col(value).isNotNull().cast("long"))
    summarise = _make_summariser(
        keys, value, {output_col: 0.5}, size, also, TiePolicy.MANY
    )
    return apply_per_series(weighted, shuffle_by or keys, summarise)


def window_percentile(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    output_col: str,
    fraction: float = 0.5,
) -> DataFrame:
    """Add the group quantile to every input row; null keys are grouped like any other value."""
    counts = value_frequencies(df, keys, value)
    quantiles = weighted_quantiles(counts, keys, value, {output_col: fraction})
    as_double = quantiles.withColumn(output_col, col(output_col).cast("double"))
    return join_lookup(df, as_double, keys, match_nulls=True)


def subset_medians(
    counts: DataFrame,
    keys: Sequence[str],
    value: str,
    weights: Mapping[str, str],
    also: Sequence[Column] = (),
) -> DataFrame:
    """Compute medians for several subsets of each group with a single sort.

    ``weights`` maps each median's output column to the frequency column of its subset. The sum of
    that column is also returned. The median of an empty subset is null.
    """
    running_aggs, agg_exprs = {}, []
    for name, weight in weights.items():
        cum_weights = CumulativeWeights(value, weight)
        running_aggs |= cum_weights.totals()
        agg_exprs += [
            F.sum(weight).alias(weight),
            cum_weights.quantile(0.5).alias(name),
        ]

    def summarise(df: DataFrame, scan: Scan) -> DataFrame:
        return (
            scan(df, keys, [value], running_aggs).groupBy(*keys).agg(*agg_exprs, *also)
        )

    return apply_per_series(counts, keys, summarise, counted_by=value)


def trailing_quantiles(
    counts: DataFrame,
    keys: Sequence[str],
    value: str,
    fractions: Mapping[str, float],
    months: int,
    year_to_date: bool,
    size: str,
    also: Sequence[Column] = (),
    only: DataFrame | None = None,
) -> DataFrame:
    """Compute rolling quantiles for every ``period`` with a non-empty lookback window.

    ``counts`` holds frequencies per key and ``period``. Monthly quantiles cannot be merged, but
    counts can. Each count row is shuffled and sorted once per target year, and a single scan ranks
    it in all twelve windows of that year. ``only`` optionally limits the keys and periods computed.
    """
    first, last = lookback_target_bounds(months, year_to_date)
    series_keys = [*keys, "_year"]
    year = col("_year")
    yearly = counts.withColumn(
        "_year", explode(sequence(year_of(first), year_of(last)))
    )
    target_mask = month_range_bitmask(
        greatest(first, year * 12), least(last, year * 12 + 11), year
    )
    yearly = yearly.withColumn("_targets", target_mask).drop("period")

    weights = {
        f"_in_{n}": expr(f"{FREQUENCY_COL} * getbit(_targets, {n})") for n in range(12)
    }
    cum_weights = CumulativeWeights(value)
    monthly_cum_weights = [CumulativeWeights(value, weight) for weight in weights]
    running_aggs = {
        name: agg
        for month in monthly_cum_weights
        for name, agg in month.totals().items()
    }
    period_totals = {
        cum_weights.through: _select_month_column(
            [month.through for month in monthly_cum_weights]
        ),
        cum_weights.size: _select_month_column(
            [month.size for month in monthly_cum_weights]
        ),
    }
    quantile_exprs = [
        cum_weights.quantile(fraction).alias(name)
        for name, fraction in fractions.items()
    ]

    def summarise(df: DataFrame, scan: Scan) -> DataFrame:
        if only is not None:
            df = _filter_target_months(df, only, keys)
        ranked = scan(df.withColumns(weights), series_keys, [value], running_aggs)
        exploded = explode_month_bitmask(ranked, "_year", "_targets").withColumns(
            period_totals
        )
        agg_exprs = *quantile_exprs, F.max(cum_weights.size).alias(size), *also
        return exploded.groupBy(*series_keys, "period").agg(*agg_exprs).drop("_year")

    return apply_per_series(
        yearly, series_keys, summarise, counted_by=value, fan_out=_YEAR_WIDTH
    )


def median_and_deviation(
    counts: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    """Return each group's ``median``, median absolute ``deviation`` and total ``frequency``."""
    value_weights = CumulativeWeights(value)
    deviation_weights = CumulativeWeights("_distance")

    def summarise(df: DataFrame, scan: Scan) -> DataFrame:
        ranked = scan(df, keys, [value], value_weights.totals())
        deviations = value_weights.attach_median(ranked, keys, "median", scan).select(
            *keys,
            FREQUENCY_COL,
            "median",
            F.abs(col(value) - col("median")).alias("_distance"),
        )
        return (
            scan(deviations, keys, ["_distance"], deviation_weights.totals())
            .groupBy(*keys, "median")
            .agg(
                deviation_weights.quantile(0.5).alias("deviation"),
                F.sum(FREQUENCY_COL).alias(FREQUENCY_COL),
            )
        )

    return apply_per_series(counts, keys, summarise, counted_by=value)


def leave_one_out_medians(
    counts: DataFrame, keys: Sequence[str], member_col: str, value: str
) -> DataFrame:
    """Compute each member's own median and the median of the rest of its group.

    Returns ``own_count``, ``own_median``, ``rest_count`` and ``rest_median``; values must not be
    null. The cost is linear rather than O(members * values): the r-th value excluding a member is
    the group's (r + k)-th, where k is the number of that member's values that precede it.
    """
    member_keys = [*keys, member_col]
    member_weights = CumulativeWeights(value)
    group_weights = CumulativeWeights(value, tag="group_")
    rest_size = col(group_weights.size) - col(member_weights.size)
    rest_cum_weight = col(group_weights.through) - col(member_weights.through)
    ranks_in_group = [
        F.max(median_rank)
        + F.sum(when(rest_cum_weight < median_rank, col(FREQUENCY_COL)).otherwise(0))
        for median_rank in (shiftright(rest_size + 1, 1), shiftright(rest_size, 1) + 1)
    ]

    def summarise(df: DataFrame, scan: Scan) -> DataFrame:
        ranked = scan(df, keys, [value, member_col], group_weights.totals())
        ranked_by_member = scan(ranked, member_keys, [value], member_weights.totals())
        member_stats = ranked_by_member.groupBy(*member_keys).agg(
            F.sum(FREQUENCY_COL).alias("own_count"),
            member_weights.quantile(0.5).alias("own_median"),
            F.max(rest_size).alias("rest_count"),
            array(*ranks_in_group).alias("_ranks"),
        )
        # Each target rank sorts just before the value at that rank, so a backward fill finds it.
        target_ranks = member_stats.withColumn("_rank", explode("_ranks")).drop(
            "_ranks"
        )
        value_ranks = ranked.select(
            *keys, col(group_weights.through).alias("_rank"), value
        )
        filled = scan(
            target_ranks.unionByName(value_ranks, allowMissingColumns=True),
            keys,
            ["_rank", value],
            {"_found": RunningAggregate("nearest", col(value), WindowFrame.FROM_HERE)},
        )
        midpoint = (F.min("_found") + F.max("_found")) * lit(_HALF)
        return (
            filled.filter(col(value).isNull())
            .groupBy(*member_keys, "own_count", "own_median", "rest_count")
            .agg(when(col("rest_count") > 0, midpoint).alias("rest_median"))
        )

    return apply_per_series(counts, keys, summarise, counted_by=value, sorts=4)


def _select_month_column(columns: Sequence[str]) -> Column:
    """Select the column for each row's ``period`` from twelve monthly columns, January first."""
    cases = " ".join(f"WHEN {month} THEN {name}" for month, name in enumerate(columns))
    return expr(f"CASE period - _year * 12 {cases} END")


def _filter_target_months(
    df: DataFrame, only: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Restrict ``_targets`` to the months in ``only`` by joining one bitmask per key and year."""
    period = col("period")
    by_year = only.groupBy(*keys, year_of(period).alias("_year"))
    month_masks = by_year.agg(bit_or(month_bitmask(period)).alias("_wanted"))
    joined = df.join(month_masks.hint("shuffle_hash"), [*keys, "_year"])
    return joined.withColumn("_targets", expr("_targets & _wanted")).filter(
        "_targets != 0"
    )


def _make_summariser(
    keys: Sequence[str],
    value: str,
    fractions: Mapping[str, float],
    size: str | None,
    also: Sequence[Column],
    tie_policy: TiePolicy,
) -> Callable[[DataFrame, Scan], DataFrame]:
    cum_weights = CumulativeWeights(value)
    agg_exprs = [
        cum_weights.quantile(fraction).alias(name)
        for name, fraction in fractions.items()
    ]
    if size:
        agg_exprs.append(F.max(cum_weights.size).alias(size))

    def summarise(df: DataFrame, scan: Scan) -> DataFrame:
        return (
            scan(df, keys, [value], cum_weights.totals(), tie_policy)
            .groupBy(*keys)
            .agg(*agg_exprs, *also)
        )

    return summarise
