"""Overflow-checked integer arithmetic and rounding for floating-point comparisons."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkworks.functions import ColumnOrName

# Floats that match to this many digits are ties; smaller differences come from summation order.
TIE_DIGITS = 9


def _raise_on_overflow(value: Column) -> Column:
    return F.coalesce(
        value, F.raise_error(F.lit("64-bit integer overflow")).cast("bigint")
    )


def checked_sum(value: ColumnOrName) -> Column:
    """Sum non-null integers, failing on overflow even when ANSI mode is off."""
    return _raise_on_overflow(F.try_sum(value))


def checked_product(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Multiply non-null integers, failing on overflow even when ANSI mode is off."""
    return _raise_on_overflow(F.try_multiply(left, right))


def decimal_sort_key(value: ColumnOrName) -> Column:
    """Return a sort key rounded to nine decimal places, so near-equal values tie."""
    return F.round(value, TIE_DIGITS)


def significant_digits_sort_key(value: ColumnOrName) -> Column:
    """Return a sort key rounded to nine significant digits, so near-equal values tie."""
    return F.format_string(f"%.{TIE_DIGITS - 1}e", value).cast("double")
