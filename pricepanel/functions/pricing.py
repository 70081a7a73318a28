"""Price arithmetic: retail price imputation, unit prices and sales tax. Nothing is rounded."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import (
    avg,
    col,
    exp,
    greatest,
    least,
    lit,
    log,
    raise_error,
    try_divide,
    when,
)

# Ratio of suggested retail to factory price, used when no retail price is published; 18% sales tax.
RETAIL_MARKUP = Decimal("1.33")
TAX_DIVISOR = 1.18


def is_missing_price(price_col: str) -> Column:
    """Check whether a price is null or zero; price lists use both to mean "not published"."""
    return col(price_col).isNull() | (col(price_col) == 0)


def impute_markup(
    price_col: str, base_col: str, factor: Decimal = RETAIL_MARKUP
) -> Column:
    """Fill missing prices with ``base_col`` times ``factor``; exact for decimal columns."""
    return when(is_missing_price(price_col), col(base_col) * lit(factor)).otherwise(
        col(price_col)
    )


def unit_price(pack_price_col: str, units: Column, on_zero: str = "null") -> Column:
    """Compute the price per unit. Zero units gives null, or raises with ``on_zero="error"``."""
    price = col(pack_price_col).cast("double")
    price_per_unit = try_divide(price, units)
    if on_zero == "null":
        return price_per_unit
    if on_zero == "error":
        error = raise_error("a priced pack has zero units")
        return when(price.isNotNull() & (units == 0), error).otherwise(price_per_unit)
    raise ValueError(f"on_zero must be 'null' or 'error', not {on_zero!r}")


def remove_tax(price_col: str, flag_col: str, divisor: float = TAX_DIVISOR) -> Column:
    """Remove sales tax where the flag is 1; any other flag or null leaves the price unchanged."""
    gross = col(price_col).cast("double")
    return when(col(flag_col) == 1, gross / divisor).otherwise(gross)


def safe_divide(numerator: str, denominator: str) -> Column:
    """Divide two columns as doubles, returning null where the denominator is zero."""
    return try_divide(col(numerator).cast("double"), col(denominator).cast("double"))


def clip(value: Column, lower: Column | float, upper: Column | float) -> Column:
    """Clamp a non-null value to the range ``[lower, upper]``."""
    return least(greatest(value, lit(lower)), lit(upper))


def geometric_mean(value: Column | str) -> Column:
    """Aggregate function: return the geometric mean of positive values."""
    return exp(avg(log(value)))
