"""Deterministic sums, means and checksums that do not depend on row order.

Floating-point addition is not associative, and Spark's aggregation order varies between runs. The
sums and means use fixed-point arithmetic with nine decimal places instead, so refitting a model
gives identical predictions.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, try_divide, xxhash64

_FIXED_POINT_SCALE = 1e9


def deterministic_sum(value: Column) -> Column:
    """Aggregate function: sum values below one billion, each truncated to nine decimal places."""
    scaled = (value * _FIXED_POINT_SCALE).cast("long").cast("decimal(18,0)")
    return F.sum(scaled).cast("double") / _FIXED_POINT_SCALE


def deterministic_mean(value: Column) -> Column:
    """Aggregate function: return the mean of the non-null values, or null if there are none."""
    return try_divide(deterministic_sum(value), count(value))


def row_hash(columns: Sequence[str]) -> Column:
    """Return a 64-bit hash of the columns that, unlike Spark's own, encodes which ones are null."""
    return xxhash64(*columns, *map(isnull, columns))


def checksum(hashes: Column) -> Column:
    """Aggregate function: sum 64-bit hashes, including duplicates."""
    return F.sum(hashes.cast("decimal(28,0)"))
