"""Tests for the calendar dimension and its underlying date functions."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import explode, lit

from pricepanel.functions import dates
from pricepanel.operators.spines import build_date_spine, build_integer_series
from pricepanel.plans.reports.calendar import calendar_dimension
from tests.support import collect_sorted_tuples


def test_default_calendar_covers_eleven_years(spark):
    calendar = calendar_dimension(spark).toArrow()
    columns = [
        "date",
        "day_name",
        "day_of_week",
        "week",
        "iso_week",
        "day_of_year",
        "period_end",
    ]
    days = {day: rest for day, *rest in collect_sorted_tuples(calendar, *columns)}

    assert calendar.shape == (4018, 13)
    assert (min(days), max(days)) == (date(2020, 1, 1), date(2030, 12, 31))
    assert days[date(2020, 1, 5)] == ["Sunday", 7, 1, 1, 5, date(2020, 12, 31)]
    assert days[date(2020, 1, 6)] == ["Monday", 1, 2, 2, 6, date(2020, 12, 31)]
    assert days[date(2020, 2, 29)] == ["Saturday", 6, 9, 9, 60, date(2020, 12, 31)]
    assert days[date(2021, 1, 1)] == ["Friday", 5, 1, 53, 1, date(2021, 12, 31)]
    assert days[date(2023, 1, 2)] == ["Monday", 1, 2, 1, 2, date(2023, 12, 31)]
    assert days[date(2024, 12, 30)] == ["Monday", 1, 53, 1, 365, date(2024, 12, 31)]


def test_calendar_options(spark):
    calendar_df = calendar_dimension(
        spark, date(2020, 2, 29), 1, language="es", period_end="month"
    )
    days = collect_sorted_tuples(
        calendar_df, "date", "day_name", "month_name", "period_end"
    )
    assert days[0] == (date(2020, 2, 29), "sábado", "febrero", date(2020, 2, 29))
    assert days[-1] == (date(2021, 2, 27), "sábado", "febrero", date(2021, 2, 28))


@pytest.mark.parametrize(
    "option",
    [{"years": 0}, {"language": "fr"}, {"first_day": 0}, {"period_end": "week"}],
)
def test_calendar_rejects_invalid_options(spark, option):
    with pytest.raises(ValueError):
        calendar_dimension(spark, **option)


@pytest.mark.parametrize("first_day", [dates.MONDAY, 4, dates.SUNDAY])
def test_week_numbers_match_iterative_count(spark, first_day):
    calendar_df = calendar_dimension(
        spark, date(2000, 1, 1), years=28, first_day=first_day
    )
    expected_week = max_week = 0
    for day, week, day_of_week in collect_sorted_tuples(
        calendar_df, "date", "week", "day_of_week"
    ):
        is_week_start = day.isoweekday() == first_day
        expected_week = (
            1 if (day.month, day.day) == (1, 1) else expected_week + is_week_start
        )
        max_week = max(max_week, expected_week)
        assert (week, day_of_week == 1) == (expected_week, is_week_start)
    assert max_week == 54


def test_spine_bounds_are_inclusive(spark):
    assert collect_sorted_tuples(build_integer_series(spark, 2)) == [(0,), (1,), (2,)]
    assert collect_sorted_tuples(
        build_date_spine(spark, date(2020, 1, 1), date(2020, 1, 1))
    ) == [(date(2020, 1, 1),)]
    assert (
        collect_sorted_tuples(
            build_date_spine(spark, date(2020, 1, 3), date(2020, 1, 1))
        )
        == []
    )


def test_shift_date_handles_leap_day(spark):
    leap_day = lit("2020-02-29").cast("date")
    shifted_cols = [
        dates.shift_date(leap_day, 1, unit).alias(unit)
        for unit in ("day", "month", "year")
    ]
    assert collect_sorted_tuples(spark.range(1).select(shifted_cols)) == [
        (date(2020, 3, 1), date(2020, 3, 29), date(2021, 2, 28))
    ]


def test_ntz_epoch_micros_ignores_daylight_saving(slicing_spark):
    timestamps = [
        "0001-01-01 00:00",
        "1969-12-31 23:59:59.999999",
        "2021-03-14 02:30:00.000001",
    ]
    df = slicing_spark.range(1).select(
        explode(lit(timestamps).cast("array<timestamp_ntz>"))
    )
    epoch = datetime(1970, 1, 1)
    microsecond = timedelta(microseconds=1)
    assert collect_sorted_tuples(df.select(dates.ntz_epoch_micros("col"))) == [
        ((datetime.fromisoformat(timestamp) - epoch) // microsecond,)
        for timestamp in timestamps
    ]
