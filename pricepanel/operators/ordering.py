"""Global sorting for writes: rows are ordered within each file and across files by file name."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id


def sort_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort by ``keys`` in ascending order, nulls first, within and across partitions.

    Range boundaries are sampled from the full composite key, so a skewed leading key spans many
    partitions. The source partition id breaks ties, so even a large number of identical rows does
    not end up in a single task.
    """
    with_partition_id = df.withColumn("_origin", spark_partition_id())
    return (
        with_partition_id.repartitionByRange(*keys, "_origin")
        .drop("_origin")
        .sortWithinPartitions(*keys)
    )
