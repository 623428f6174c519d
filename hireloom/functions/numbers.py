"""Column expressions for percentages, clamping and rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hireloom.functions.expressions import as_column


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``100 * numerator / denominator``, or null if the denominator is zero.

    Dividing last ensures that equal fractions give the same floating-point result.
    """
    return F.try_divide(as_column(numerator) * 100.0, denominator)


def clamp(value: Column | str, lower_bound: float, upper_bound: float) -> Column:
    return F.least(F.greatest(value, F.lit(lower_bound)), F.lit(upper_bound))


def round_one_decimal(value: Column) -> Column:
    """Round to one decimal place for reporting, with ties rounded away from zero."""
    return F.round(value, 1)


def rounded_percent(numerator: Column | str, denominator: Column | str) -> Column:
    return round_one_decimal(percent(numerator, denominator))


def round_one_decimal_exact(percentage: Column) -> Column:
    """Round to one decimal place using the double's exact binary value.

    For example, 0.15 is stored as slightly less than 0.15 and rounds to 0.1. ``round`` and
    ``bround`` use the decimal string representation instead.
    """
    return F.format_number(percentage, 1).cast("double")
