"""Access to input tables provided as Parquet files, catalog tables or DataFrames."""

import os
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pricepanel.sources.schemas import conform_to_schema

# A folder with one ``<table>.parquet`` per input, or a mapping from table name to a DataFrame or
# to the name of a catalog table.
Source = str | os.PathLike | Mapping[str, DataFrame | str]

# The arrival timestamp column of each incrementally loaded input table.
ARRIVAL_TIME_COLUMNS = {"price_obs": "received_at", "list_price_revisions": "issued_at"}
ARRIVAL_DATE = "arrival_date"


def scan_table(spark: SparkSession, source: Source, table: str) -> DataFrame:
    """Read one input table and validate it against its declared schema."""
    return conform_to_schema(_read_source_table(spark, source, table), table)


def scan_tables(
    spark: SparkSession, source: Source, *tables: str
) -> dict[str, DataFrame]:
    """Read and validate several tables, so that an invalid input fails the job before it writes."""
    return {table: scan_table(spark, source, table) for table in tables}


def scan_arrivals(
    spark: SparkSession, source: Source, table: str, since: date | None = None
) -> DataFrame:
    """Read an incremental input with its ``arrival_date``, optionally on or after ``since``.

    If the input is partitioned by that column, as written by ``append_by_arrival``, filters on it
    benefit from partition pruning.
    """
    raw_df = _read_source_table(spark, source, table)
    arrival_col = (
        ARRIVAL_DATE if ARRIVAL_DATE in raw_df.columns else ARRIVAL_TIME_COLUMNS[table]
    )
    df = conform_to_schema(
        raw_df, table, f"CAST({arrival_col} AS date) AS {ARRIVAL_DATE}"
    )
    return df.filter(col(ARRIVAL_DATE) >= since.isoformat()) if since else df


def append_by_arrival(df: DataFrame, folder: str, table: str) -> None:
    """Append rows to an incremental input in ``folder``, partitioned by arrival date."""
    dated_df = conform_to_schema(
        df, table, f"CAST({ARRIVAL_TIME_COLUMNS[table]} AS date) AS {ARRIVAL_DATE}"
    )
    rebalanced_df = dated_df.hint("rebalance", ARRIVAL_DATE)
    rebalanced_df.write.parquet(f"{folder}/{table}.parquet", "append", ARRIVAL_DATE)


def _read_source_table(spark: SparkSession, source: Source, table: str) -> DataFrame:
    if isinstance(source, Mapping):
        df_or_name = source[table]
        return spark.table(df_or_name) if isinstance(df_or_name, str) else df_or_name
    return spark.read.parquet(f"{os.fspath(source)}/{table}.parquet")
