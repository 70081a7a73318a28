"""Column helpers shared by the corpus operators."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lit,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, however often the array lambdas in ``body`` refer to it."""
    return transform(array(value), lambda bound: body(bound))[0]


def uniform_hash(*values: Column | str) -> Column:
    """Hash ``values`` to a number in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(*values), 11) / 2.0**53


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def add_lookup_column(
    df: DataFrame, key: Column, lookup_df: DataFrame
) -> tuple[DataFrame, str]:
    """Left-join a two-column (key, value) lookup table with unique keys to ``df`` on ``key``.

    Returns the joined DataFrame and the name of the added column, which is null for unmatched rows.
    Null keys match each other. Spark broadcasts the lookup table only if it is small; otherwise
    the null-safe comparison still lets adaptive query execution split a skewed key.
    """
    key_col = unique_column_name(df, "listed_key")
    value_col = unique_column_name(df, "listed_value")
    joined = df.join(
        lookup_df.toDF(key_col, value_col), key.eqNullSafe(col(key_col)), "left"
    )
    return joined.drop(key_col), value_col


def literal_table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Inline a few rows in the query plan; unlike ``createDataFrame``, starts no Python worker."""
    structs = array(*[struct(*map(lit, row)) for row in rows])
    typed_structs = structs.cast(f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(inline(typed_structs))
