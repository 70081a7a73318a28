"""Calendar attributes of a date, independent of the session time zone and locale."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    ceil,
    col,
    date_add,
    date_sub,
    dayofmonth,
    dayofyear,
    get,
    greatest,
    last_day,
    least,
    lit,
    make_date,
    month,
    pmod,
    quarter,
    trunc,
    unix_date,
    weekday,
    weekofyear,
    year,
)

MONDAY = 1
SUNDAY = 7

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_DAY = 24 * 60 * MICROS_PER_MINUTE

# Full weekday and month names by language, starting with Monday and January.
DAY_NAMES = {
    "en": "Monday Tuesday Wednesday Thursday Friday Saturday Sunday".split(),
    "es": "lunes martes miércoles jueves viernes sábado domingo".split(),
}
MONTH_NAMES = {
    "en": (
        "January February March April May June July August September October November December"
    ).split(),
    "es": (
        "enero febrero marzo abril mayo junio julio agosto septiembre octubre noviembre diciembre"
    ).split(),
}


def shift_date(day: Column, amount: Column | int, unit: str = "day") -> Column:
    """Shift a date by days, months or years, clamping to month end if the day does not exist."""
    if unit == "day":
        return date_add(day, amount)
    if unit == "month":
        return add_months(day, amount)
    if unit == "year":
        return add_months(day, amount * 12)
    raise ValueError(f"unit must be 'day', 'month' or 'year', not {unit!r}")


def date_parts(day: Column) -> dict[str, Column]:
    """Return the year, quarter, month, day of month and day of year, keyed by column name."""
    return {
        "year": year(day),
        "quarter": quarter(day),
        "month": month(day),
        "day_of_month": dayofmonth(day),
        "day_of_year": dayofyear(day),
    }


def weekday_number(day: Column, first_day: int = MONDAY) -> Column:
    """Return the day of the week (1 to 7), counted from ``first_day`` (1 = Monday, 7 = Sunday)."""
    if not MONDAY <= first_day <= SUNDAY:
        raise ValueError(f"first_day must be from 1 to 7, not {first_day}")
    return pmod(weekday(day) + 1 - first_day, lit(7)) + 1


def week_bounds(day: Column, first_day: int = MONDAY) -> tuple[Column, Column]:
    """Return the first and last date of the week containing ``day``, clamped to its year."""
    week_start = date_sub(day, weekday_number(day, first_day) - 1)
    year_start, year_end = period_bounds(day, "year")
    return greatest(week_start, year_start), least(date_add(week_start, 6), year_end)


def calendar_week(day: Column, first_day: int = MONDAY) -> Column:
    """Return the week of the year (1 to 54).

    Week 1 contains 1 January, and each following week starts on ``first_day``.
    """
    days_before_new_year = weekday_number(trunc(day, "year"), first_day) - 1
    return ceil((dayofyear(day) + days_before_new_year) / 7).cast("int")


def iso_week(day: Column) -> tuple[Column, Column]:
    """Return the ISO 8601 week-year and week; a week belongs to the year of its Thursday."""
    return year(date_add(day, 3 - weekday(day))), weekofyear(day)


def date_names(day: Column, language: str = "en") -> tuple[Column, Column]:
    """Return the full weekday and month names in the given language."""
    if language not in DAY_NAMES:
        raise ValueError(
            f"language must be one of {sorted(DAY_NAMES)}, not {language!r}"
        )
    return (
        get(lit(DAY_NAMES[language]), weekday(day)),
        get(lit(MONTH_NAMES[language]), month(day) - 1),
    )


def period_bounds(day: Column, period: str = "month") -> tuple[Column, Column]:
    """Return the first and last date of the month or year containing ``day``."""
    if period == "month":
        return trunc(day, "month"), last_day(day)
    if period == "year":
        return trunc(day, "year"), make_date(year(day), lit(12), lit(31))
    raise ValueError(f"period must be 'month' or 'year', not {period!r}")


def ntz_epoch_micros(timestamp_col: str) -> Column:
    """Convert a timestamp without time zone to microseconds since 1970-01-01 00:00."""
    day = col(timestamp_col).cast("date")
    # Casting an interval to long truncates to seconds, so scale it first to get microseconds.
    time_of_day = (col(timestamp_col) - day.cast("timestamp_ntz")) * 1_000_000
    return unix_date(day) * MICROS_PER_DAY + time_of_day.cast("long")
