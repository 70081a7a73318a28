"""Incremental ingestion: detect new source rows and split them into loads by arrival time.

Arrival times only determine how new rows are grouped. Late-arriving rows are ingested regardless
of how old their timestamps are.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, lit, year

from pricepanel.functions.dates import ntz_epoch_micros
from pricepanel.functions.repeatable import checksum, row_hash
from pricepanel.operators.lookups import null_safe_isin
from pricepanel.sources.inputs import ARRIVAL_DATE
from pricepanel.sources.schemas import SCHEMAS, get_schema_ddl
from pricepanel.sources.staging import stage_result
from pricepanel.sources.tables import LoadLog

DEFAULT_NUM_LOADS = 3

_EPOCH = datetime(1970, 1, 1)
_ORIGIN_SCHEMA = f"{ARRIVAL_DATE} date, delivery bigint"


@dataclass(frozen=True)
class Delivery:
    """Describes how an incremental job should interpret its source data.

    By default, the source contains the full history for each arrival date it includes, and only
    rows not yet ingested are new. With a ``number``, it is a single load: all its rows are new,
    even exact duplicates of earlier rows, unless that delivery number was already ingested.

    With ``since``, rows that arrived before that date are not read.
    """

    number: int | None = None
    since: date | None = None

    def allowed(self, cutoffs: list[int]) -> list[int]:
        """Return all cutoffs, or only the last for a numbered delivery, which is never split."""
        return cutoffs if self.number is None else cutoffs[-1:]


class ArrivalLog:
    """A log of the rows ingested from one input table, stored as one folder per load.

    A load is *closed* by recording its row count and checksum per arrival date. The source is
    compared with these totals, so ingested rows are reread only for dates that have changed.
    """

    def __init__(self, spark: SparkSession, path: str, table: str):
        self.columns = list(SCHEMAS[table])
        self.rows = LoadLog(spark, path, f"{get_schema_ddl(table)}, {_ORIGIN_SCHEMA}")
        totals_schema = f"{_ORIGIN_SCHEMA}, row_count bigint, checksum decimal(38,0)"
        self.days = LoadLog(spark, f"{path}_days", totals_schema)

    def add(self, df: DataFrame, delivery: Delivery) -> int:
        """Append new rows as the next load and return its ID."""
        return self.rows.add(df.withColumn("delivery", lit(delivery.number)))

    def open_loads(self) -> list[int]:
        """Return the IDs of loads that have not been closed, oldest first."""
        return sorted({*self.rows.loads()} - {*self.days.loads()})

    def close(self, load_id: int) -> None:
        """Record a load's row count and checksum per arrival date."""
        self.days.add(self._totals(self.rows.read_load(load_id), "delivery"), load_id)

    def unseen(self, df: DataFrame, delivery: Delivery) -> DataFrame:
        """Return the rows not yet ingested, including duplicates beyond those already loaded."""
        if not self.rows.last:
            return df
        for load_id in self.open_loads():
            self.close(load_id)
        load_totals = self.days.read()
        if delivery.number is not None:
            return df.filter(
                lit(load_totals.filter(col("delivery") == delivery.number).isEmpty())
            )

        daily_totals = load_totals.groupBy(ARRIVAL_DATE).agg(
            F.sum("row_count"), F.sum("checksum")
        )
        changed_df = (
            self._totals(df)
            .subtract(daily_totals)
            .join(load_totals, ARRIVAL_DATE, "left")
        )
        loads_by_date = dict(
            changed_df.groupBy(ARRIVAL_DATE).agg(collect_set("load")).collect()
        )
        date_filter = null_safe_isin(ARRIVAL_DATE, loads_by_date)
        incoming_df = df.filter(date_filter)
        load_ids = set().union(*loads_by_date.values())
        if not load_ids:
            return incoming_df
        ingested_df = self.rows.read().filter(
            null_safe_isin("load", load_ids) & date_filter
        )
        return stage_result(
            incoming_df.exceptAll(ingested_df.select(df.columns)), "unseen"
        )

    def _totals(self, df: DataFrame, *extra_keys: str) -> DataFrame:
        return df.groupBy(ARRIVAL_DATE, *extra_keys).agg(
            count("*").alias("row_count"),
            checksum(row_hash(self.columns)).alias("checksum"),
        )


def compute_yearly_cutoffs(df: DataFrame, arrival_col: str) -> list[int]:
    """Return each calendar year's latest arrival time in epoch microseconds, oldest first."""
    yearly_max = df.groupBy(year(arrival_col)).agg(F.max(arrival_col).alias("end"))
    return sorted(
        cutoff for (cutoff,) in yearly_max.select(ntz_epoch_micros("end")).collect()
    )


def compute_equal_width_cutoffs(
    df: DataFrame, arrival_col: str, num_loads: int
) -> list[int]:
    """Return upper bounds of ``num_loads`` equal arrival time intervals, or ``[]`` for no rows."""
    bounds = df.agg(F.min(arrival_col).alias("first"), F.max(arrival_col).alias("last"))
    first, last = bounds.select(
        ntz_epoch_micros("first"), ntz_epoch_micros("last")
    ).first()
    if first is None:
        return []
    return sorted(
        {first + (last - first) * step // num_loads for step in range(1, num_loads + 1)}
    )


def split_into_loads(
    df: DataFrame, arrival_col: str, cutoffs: list[int]
) -> Iterator[DataFrame]:
    """For each cutoff, yield the rows that arrived in ``(previous cutoff, cutoff]``.

    The bounds are also applied to the arrival date to enable partition pruning.
    """
    arrival_time = col(arrival_col)
    arrival_date = col(ARRIVAL_DATE)
    for end in map(time_of_cut, cutoffs):
        yield df.filter((arrival_time <= end) & (arrival_date <= end.cast("date")))
        df = df.filter((arrival_time > end) & (arrival_date >= end.cast("date")))


def time_of_cut(cut: int | None) -> Column:
    """Convert a cutoff in epoch microseconds to a ``timestamp_ntz`` literal."""
    iso_timestamp = (
        None if cut is None else (_EPOCH + timedelta(microseconds=cut)).isoformat()
    )
    return lit(iso_timestamp).cast("timestamp_ntz")
