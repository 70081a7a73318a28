"""Value counts per group, and selection of the most or least frequent value.

Most query plans start by counting. This pre-aggregates duplicate prices before the shuffle and
distributes a skewed group across all tasks, since the value is part of the shuffle key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

FREQUENCY_COL = "frequency"


def value_frequencies(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    weight: str | None = None,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Return one row per group and value with its ``frequency``, which is 0 for nulls.

    If ``weight`` is set, sum that column instead of counting. ``also`` lists additional aggregates.
    """
    if weight:
        frequency = F.sum(when(col(value).isNull(), 0).otherwise(col(weight)))
    else:
        frequency = count(value)
    return rows.groupBy(*keys, value).agg(frequency.alias(FREQUENCY_COL), *also)


def frequency_sort_key(value: str, strategy: str) -> Column:
    """Return a struct that sorts the least or most frequent value first, lowest value on ties.

    Null has frequency 0, so ``"least"`` always selects it if present, and ``"most"`` selects it
    only if there is no other value.
    """
    signs = {"least": 1, "most": -1}
    if strategy not in signs:
        raise ValueError(f"pick must be 'least' or 'most', not {strategy!r}")
    return struct(col(FREQUENCY_COL) * signs[strategy], value)


def least_frequent(value: str) -> Column:
    """Return an aggregate expression for the least frequent value in a frequency table."""
    return F.min(frequency_sort_key(value, "least"))[value]


def most_frequent(value: str) -> Column:
    """Return an aggregate expression for the most frequent value (mode) in a frequency table."""
    return F.min(frequency_sort_key(value, "most"))[value]


def select_by_frequency(
    rows: DataFrame, keys: Sequence[str], value: str, strategy: str
) -> DataFrame:
    """Return the ``"least"`` or ``"most"`` frequent value in each group of unaggregated rows."""
    selected_value = F.min(frequency_sort_key(value, strategy))[value]
    return (
        value_frequencies(rows, keys, value)
        .groupBy(*keys)
        .agg(selected_value.alias(value))
    )
