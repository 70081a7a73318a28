"""Integer series and date spines."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from pricepanel.functions.dates import shift_date

_ROWS_PER_PARTITION = 1_000_000


def build_integer_series(spark: SparkSession, end: int) -> DataFrame:
    """Return column ``n`` from 0 to ``end`` inclusive, with no rows if ``end`` is negative."""
    row_count = max(end + 1, 0)
    return spark.range(0, row_count, 1, row_count // _ROWS_PER_PARTITION + 1).toDF("n")


def build_date_spine(spark: SparkSession, start: date, end: date) -> DataFrame:
    """Return column ``date`` with one row per day from ``start`` to ``end`` inclusive."""
    start_date = lit(start.isoformat()).cast("date")
    offsets_df = build_integer_series(spark, (end - start).days)
    return offsets_df.select(shift_date(start_date, col("n").cast("int")).alias("date"))
