"""Parse delimited lines, with no header or quoting, into typed records."""

import re
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkworks.functions.text import (
    has_fields,
    packed_fields,
    positional_fields,
    trim,
    words,
)
from sparkworks.functions.values import ValueType
from sparkworks.plans.evaluation import evaluate_once

OK = "ok"
TOO_SHORT = "too_short"
BAD_VALUE = "bad_value"
REJECT_SCHEMA = "file_name string, line_no bigint, line string, status string"

_TOKENS_COLUMN = "_pieces"


@dataclass(frozen=True)
class Field:
    """A record column, read from the token at the zero-based ``position``.

    A field without a ``type`` is a string. If type conversion fails, the line's status is set to
    ``problem``. With ``rest``, the field is an array of all tokens from ``position`` onwards.
    """

    name: str
    position: int
    type: ValueType | None = None
    trimmed: bool = False
    rest: bool = False
    problem: str = BAD_VALUE

    def value(self, tokens_col: str) -> Column:
        """Extract the field's value from the token array column."""
        if self.rest:
            raw_value = F.slice(tokens_col, self.position + 1, F.size(tokens_col))
        else:
            raw_value = F.get(tokens_col, self.position)
            raw_value = trim(raw_value) if self.trimmed else raw_value
        return self.type.convert(raw_value) if self.type else raw_value


@dataclass(frozen=True)
class Layout:
    """Schema and tokenization rules for a delimited line. Extra trailing tokens are ignored.

    Without a ``separator``, lines are split on whitespace. If ``packed``, empty tokens are dropped
    and later ones shift left; otherwise only trailing empty tokens are dropped.
    """

    name: str
    fields: tuple[Field, ...]
    separator: str | None = None
    packed: bool = False

    @property
    def columns(self) -> list[str]:
        """The names of the fields."""
        return [field.name for field in self.fields]

    def parse(self, lines_df: DataFrame) -> DataFrame:
        """Add the parsed fields and a ``status`` column: ``ok`` or the first validation error."""
        df = evaluate_once(lines_df, {_TOKENS_COLUMN: self._pieces})
        df = evaluate_once(df, self._typed)
        return df.withColumns({**self._verbatim, "status": self._status}).drop(
            _TOKENS_COLUMN
        )

    def records(self, lines_df: DataFrame) -> DataFrame:
        """Return the valid records, with parsed fields replacing the raw text."""
        return (
            self.parse(lines_df)
            .where(F.col("status") == OK)
            .drop("status", "line", "line_end")
        )

    def rejects(self, lines_df: DataFrame, skip_short: bool = False) -> DataFrame:
        """Return malformed lines in ``REJECT_SCHEMA``, optionally excluding ``too_short`` ones.

        A regex prefilter removes most valid lines, so only the remainder need full parsing.
        """
        unmatched_df = lines_df.where(
            F.isnull("line") | ~F.col("line").rlike(self._everyday_line)
        )
        ignored_statuses = [OK, TOO_SHORT] if skip_short else [OK]
        malformed_df = self.parse(unmatched_df).where(
            ~F.col("status").isin(ignored_statuses)
        )
        return malformed_df.select("file_name", "line_no", "line", "status")

    @property
    def _pieces_needed(self) -> int:
        return max(field.position + (not field.rest) for field in self.fields)

    @property
    def _everyday_line(self) -> str:
        """A fast-path regex that matches most valid lines and no invalid ones."""
        separator = re.escape(self.separator or " ")
        any_token = f"[^{separator}]++" if self.separator else r"\S++"
        patterns = {
            field.position: field.type.everyday for field in self.fields if field.type
        }
        required = separator.join(
            patterns.get(i, any_token) for i in range(self._pieces_needed)
        )
        if any(field.rest for field in self.fields):
            return rf"\A{required}(?:{separator}{patterns.get(self._pieces_needed, any_token)})*+\z"
        return rf"\A{required}(?:{separator}|\z)"

    @cached_property
    def _pieces(self) -> Column:
        if self.separator is None:
            return words("line")
        return (packed_fields if self.packed else positional_fields)(
            "line", self.separator
        )

    @cached_property
    def _typed(self) -> dict[str, Column]:
        return {
            field.name: field.value(_TOKENS_COLUMN)
            for field in self.fields
            if field.type
        }

    @cached_property
    def _verbatim(self) -> dict[str, Column]:
        return {
            field.name: field.value(_TOKENS_COLUMN)
            for field in self.fields
            if not field.type
        }

    @cached_property
    def _status(self) -> Column:
        status = F.when(~has_fields(_TOKENS_COLUMN, self._pieces_needed), TOO_SHORT)
        for field in self.fields:
            if field.type:
                status = status.when(F.isnull(field.name), field.problem)
        return status.otherwise(OK)
