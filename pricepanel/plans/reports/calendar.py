"""Date dimensions."""

from calendar import monthrange
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, datediff

from pricepanel.functions import dates
from pricepanel.operators.ordering import sort_rows
from pricepanel.operators.spines import build_date_spine
from pricepanel.sources.catalog import CatalogTable
from pricepanel.sources.inputs import Source, scan_table
from pricepanel.sources.staging import stage_result

CALENDAR_COLUMNS = (
    "date day_of_month day_name week iso_week day_of_week month month_name quarter year "
    "month_start period_end day_of_year"
).split()


def build_calendar_attributes(
    date_col: Column,
    language: str = "en",
    first_day: int = dates.MONDAY,
    period_end: str = "year",
) -> dict[str, Column]:
    """Return the expressions for all date dimension attributes, keyed by column name."""
    day_name, month_name = dates.date_names(date_col, language)
    iso_year, iso_week = dates.iso_week(date_col)
    month_start, month_end = dates.period_bounds(date_col, "month")
    return {
        **dates.date_parts(date_col),
        "day_name": day_name,
        "month_name": month_name,
        "day_of_week": dates.weekday_number(date_col, first_day),
        "week": dates.calendar_week(date_col, first_day),
        "iso_year": iso_year,
        "iso_week": iso_week,
        "month_start": month_start,
        "month_end": month_end,
        "period_end": dates.period_bounds(date_col, period_end)[1],
    }


def calendar_dimension(
    spark: SparkSession,
    start: date = date(2020, 1, 1),
    years: int = 11,
    language: str = "en",
    first_day: int = dates.MONDAY,
    period_end: str = "year",
) -> DataFrame:
    """Build a 13-column date dimension with one row per day for ``years`` years from ``start``.

    The ``period_end`` column defaults to 31 December, which downstream users expect. Pass
    ``period_end="month"`` to use the last day of the month.
    """
    if years < 1:
        raise ValueError(f"a calendar needs at least one year, not {years}")
    end_year = start.year + years
    end_exclusive = date(
        end_year, start.month, min(start.day, monthrange(end_year, start.month)[1])
    )
    date_spine = build_date_spine(spark, start, end_exclusive - timedelta(days=1))
    attributes = build_calendar_attributes(col("date"), language, first_day, period_end)
    return date_spine.withColumns(attributes).select(CALENDAR_COLUMNS)


def get_or_create_calendar_table(
    spark: SparkSession, folder: str, database: str | None
) -> CatalogTable:
    """Return the ``calendar_dimension`` catalog table, creating it in date order if missing."""
    table = CatalogTable(spark, "calendar_dimension", folder, database)
    table.create_if_missing(sort_rows(calendar_dimension(spark), ["date"]))
    return table


def calendar_for_observed_years(spark: SparkSession, source: Source) -> DataFrame:
    """Build a Spanish date dimension for the observed years, with daily counts to spot outages."""
    observations = scan_table(spark, source, "price_obs").filter(
        col("observed_at").isNotNull()
    )
    daily_counts = observations.groupBy(
        col("observed_at").cast("date").alias("date")
    ).agg(
        count("*").alias("observation_count"),
        count_distinct("outlet_id").alias("outlet_count"),
    )
    year_start, year_end = dates.period_bounds(col("date"), "year")
    daily_counts = _fill_missing_dates(
        daily_counts, F.min(year_start), F.max(year_end)
    ).fillna(0)
    return daily_counts.withColumns(
        build_calendar_attributes(col("date"), "es")
    ).select(
        "date",
        "day_name",
        "month_name",
        "day_of_week",
        "iso_year",
        "iso_week",
        "month_start",
        "month_end",
        "observation_count",
        "outlet_count",
    )


def daily_arrivals(spark: SparkSession, source: Source) -> DataFrame:
    """Count observations received per day, with the 13 calendar columns, to spot missed loads.

    Includes every day from the first load to the last, along with its maximum ingestion delay.
    """
    received_date = col("received_at").cast("date")
    delay = datediff(received_date, col("observed_at").cast("date"))
    daily_loads = (
        scan_table(spark, source, "price_obs")
        .groupBy(received_date.alias("date"))
        .agg(
            count("*").alias("received_count"), F.max(delay).alias("longest_delay_days")
        )
    )
    filled = _fill_missing_dates(daily_loads, F.min("date"), F.max("date")).fillna(
        0, ["received_count"]
    )
    enriched = filled.withColumns(build_calendar_attributes(col("date")))
    return enriched.select(*CALENDAR_COLUMNS, "received_count", "longest_delay_days")


def _fill_missing_dates(
    daily: DataFrame, start_expr: Column, end_expr: Column
) -> DataFrame:
    """Add null rows for missing dates in the range given by two aggregate expressions."""
    daily = stage_result(daily, "daily_figures")
    start, end = daily.agg(start_expr, end_expr).first()
    if start is None:
        return daily
    return build_date_spine(daily.sparkSession, start, end).join(daily, "date", "left")
