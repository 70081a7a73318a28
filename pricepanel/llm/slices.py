"""Range partitioning on a sort key, for parallel scans over sorted data."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, get, lit, when

from pricepanel.session import get_shuffle_partitions

_SAMPLED_KEYS_PER_SLICE = 20


@dataclass(frozen=True)
class KeySlices:
    """Key ranges: slice 0 is below the first bound, and slice ``i`` starts at ``bounds[i - 1]``.

    Unlike with ``repartitionByRange``, the bounds are exposed, so a row can also be routed to other
    slices. There is about one bound per shuffle partition, and never more than two.
    """

    bounds: tuple

    @classmethod
    def balancing(cls, keys: DataFrame) -> "KeySlices":
        """Build roughly equal-sized slices by sampling bounds from one column of non-null keys."""
        sample_size = get_shuffle_partitions(keys) * _SAMPLED_KEYS_PER_SLICE
        sampled = keys.sample(
            min(1.0, sample_size / max(keys.count(), 1)), seed=0
        ).take(2 * sample_size)
        sorted_keys = sorted(key for (key,) in sampled)
        return cls(tuple(sorted_keys[_SAMPLED_KEYS_PER_SLICE::_SAMPLED_KEYS_PER_SLICE]))

    def number_of(self, key: Column) -> Column:
        """Return the index of the slice containing ``key``, using binary search."""
        if not self.bounds:
            return lit(0)
        bounds = lit(list(self.bounds))
        strides = lit(
            [1 << bit for bit in reversed(range(len(self.bounds).bit_length()))]
        )
        return aggregate(
            strides,
            lit(0),
            lambda idx, step: when(
                get(bounds, idx + step - 1) <= key, idx + step
            ).otherwise(idx),
        )

    def spread(self, df: DataFrame, slice_col: str) -> DataFrame:
        """Repartition to one partition per slice, so windows over ``slice_col`` need no shuffle."""
        return df.repartitionById(len(self.bounds) + 1, slice_col)
