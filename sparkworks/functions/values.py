"""Strict string parsers that return null for invalid input.

Spark's casts are more lenient (they accept padding, ``NaN`` and ``1d``), so values are validated
against a regex before they are cast.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkworks.functions import ColumnOrName, as_column

# Eighteen digits always fit in 64 bits.
_INTEGER_PATTERN = r"[+-]?[0-9]{1,18}"
_PLAIN_DECIMAL_PATTERN = rf"{_INTEGER_PATTERN}(?:\.[0-9]++)?"
_NUMBER_PATTERN = r"[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
# Month/day/year. Year 0000 is not a valid calendar year.
_DATE_PATTERN = r"([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4})"


def _is_full_match(text: ColumnOrName, pattern: str) -> Column:
    return as_column(text).rlike(rf"\A{pattern}\z")


def to_integer(text: ColumnOrName) -> Column:
    """Parse an optional sign and 1 to 18 ASCII digits as a ``bigint``."""
    return F.when(
        _is_full_match(text, _INTEGER_PATTERN), as_column(text).try_cast("bigint")
    )


def to_integers(tokens: ColumnOrName) -> Column:
    """Parse an array of tokens as ``array<bigint>``, returning null unless all are integers."""
    all_integers = _is_full_match(
        F.array_join(tokens, " "), rf"(?:{_INTEGER_PATTERN}(?: |\z))*+"
    )
    return F.when(all_integers, as_column(tokens).try_cast("array<bigint>"))


def to_number(text: ColumnOrName) -> Column:
    """Parse a finite decimal number with an optional exponent as a ``double``."""
    value = as_column(text).try_cast("double")
    # Plain decimals cannot overflow, so most values skip the extra cast in the finiteness check.
    is_finite_number = _is_full_match(text, _NUMBER_PATTERN) & is_finite(value)
    return F.when(
        _is_full_match(text, _PLAIN_DECIMAL_PATTERN) | is_finite_number, value
    )


def to_date(text: ColumnOrName) -> Column:
    """Parse a valid Gregorian date in month/day/year format with a four-digit year."""
    year_first = F.regexp_replace(text, _DATE_PATTERN, "$3-$1-$2")
    return F.when(_is_full_match(text, _DATE_PATTERN), year_first.try_cast("date"))


def is_finite(value: ColumnOrName) -> Column:
    """Return whether a value is finite. NaN is excluded because Spark orders it above infinity."""
    return F.abs(value) < float("inf")


@dataclass(frozen=True)
class ValueType:
    """A parser and a regex for its common input formats. The parser must accept every match."""

    convert: Callable[[Column], Column]
    everyday: str


INTEGER = ValueType(to_integer, _INTEGER_PATTERN)
INTEGERS = ValueType(to_integers, _INTEGER_PATTERN)
NUMBER = ValueType(to_number, _PLAIN_DECIMAL_PATTERN)
DATE = ValueType(to_date, r"(?:0?[1-9]|1[0-2])/(?:0?[1-9]|1[0-9]|2[0-8])/[1-9][0-9]{3}")
