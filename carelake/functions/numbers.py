"""Ratios and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    signum,
    try_divide,
    when,
)


def percentage(part: Column, total: Column) -> Column:
    """Return `part` as a percentage of `total`, or null if `total` is null or zero."""
    return try_divide(part * 100.0, total)


def percentage_where(condition: Column) -> Column:
    """Aggregate the percentage of rows matching `condition`, treating null as false."""
    return percentage(count_if(condition), count("*"))


def rounded_ratio(numerator: Column, denominator: Column, digits: int) -> Column:
    """Divide an integer or decimal by a positive count, rounding half up; null if the count is 0.

    Integer division determines the last digit, so ties are unaffected by floating-point error or
    by the order in which partitions are summed.
    """
    scale = 10**digits
    scaled_numerator = F.abs(numerator) * (2 * scale) + denominator
    quotient = call_function(
        "div", scaled_numerator, when(denominator > 0, denominator * 2)
    )
    return signum(numerator).cast("long") * quotient / float(scale)


def to_decimal(number: Column | str) -> Column:
    """Cast a double to decimal for exact sums. Magnitudes of 10^12 or more become null."""
    column = col(number) if isinstance(number, str) else number
    return column.try_cast("decimal(24, 12)")


def decimal_overflow_value(number: Column) -> Column:
    """Return the double if it overflows `to_decimal`, else null. Sum these values separately."""
    return when(to_decimal(number).isNull(), number)
