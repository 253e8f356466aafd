"""Readers for typed records, with configurable handling of malformed lines."""

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import Literal, get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkworks import filesystem
from sparkworks.plans.concurrency import Action, in_background
from sparkworks.plans.staging import keep_with_totals, stage
from sparkworks.sources.delimited import OK, Layout
from sparkworks.sources.layouts import ADJACENCY, MATRIX_CELL, vector_layout
from sparkworks.sources.lines import LINE_KEY, read_lines
from sparkworks.sources.sinks import write_table

logger = logging.getLogger(__name__)

OnError = Literal["quarantine", "fail", "drop"]


class MalformedLineError(ValueError):
    """Raised when a line does not match its layout and ``on_error`` is ``"fail"``."""


@dataclass(frozen=True)
class RecordValidator:
    """Returns valid records and applies an error policy to malformed lines."""

    on_error: OnError
    quarantine_path: str | None
    start: Callable[[Action], object]

    def records(
        self, lines: DataFrame, layout: Layout, skip_short: bool = False
    ) -> DataFrame:
        """Return the valid records. ``skip_short`` silently skips lines with too few fields."""
        self._deal_with(layout, partial(layout.rejects, lines, skip_short))
        return layout.records(lines)

    def stored_records(self, lines: DataFrame, layout: Layout) -> DataFrame:
        """Materialize valid records (layout fields only) and detect malformed lines in one pass."""
        is_valid = F.col("status") == OK
        error_cols = [
            F.when(~is_valid, F.col(name)).alias(name) for name in (*LINE_KEY, "line")
        ]
        parsed = stage(
            layout.parse(lines).select(*error_cols, "status", *layout.columns)
        )
        self._deal_with(layout, lambda: parsed.where(~is_valid).drop(*layout.columns))
        return parsed.where(is_valid).select(*layout.columns)

    def _deal_with(
        self, layout: Layout, get_malformed: Callable[[], DataFrame]
    ) -> None:
        if self.on_error == "fail":
            if (row := get_malformed().first()) is not None:
                location = (
                    f"{row.file_name}:{row.line_no}" if row.line_no else row.file_name
                )
                raise MalformedLineError(
                    f"{layout.name}, {location}: {row.status}: {row.line!r}"
                )
        elif self.on_error == "quarantine":
            path = filesystem.join(self.quarantine_path, layout.name)
            self.start(lambda: _write_quarantine(get_malformed(), path))


def _write_quarantine(malformed: DataFrame, path: str) -> None:
    _, metrics = keep_with_totals(
        malformed, partial(write_table, path=path), lines=F.count("*")
    )
    logger.info("set %d malformed lines aside in %s", metrics["lines"], path)


@contextmanager
def screening(
    spark: SparkSession, on_error: OnError, quarantine_path: str | None = None
) -> Iterator[RecordValidator]:
    """Yield a :class:`RecordValidator` with the given error policy.

    ``fail`` raises before any result is written, and ``drop`` ignores malformed lines.
    ``quarantine`` writes them to one table per layout under ``quarantine_path``; these writes run
    in the background and finish before the context exits.
    """
    if on_error not in get_args(OnError):
        raise ValueError(
            f"on_error must be one of {get_args(OnError)}, not {on_error!r}"
        )
    if on_error == "quarantine" and not quarantine_path:
        raise ValueError("on_error='quarantine' needs a quarantine_path")
    with in_background(spark) as submit:
        yield RecordValidator(on_error, quarantine_path, submit)


def read_delimited(
    spark: SparkSession,
    path: str,
    layout: Layout,
    on_error: OnError = "fail",
    quarantine_path: str | None = None,
    skip_short: bool = False,
) -> DataFrame:
    """Read records from a text directory or line table, selecting only the layout's fields."""
    with screening(spark, on_error, quarantine_path) as validator:
        records = validator.records(read_lines(spark, path), layout, skip_short)
    return records.select(*layout.columns)


def read_matrix(
    spark: SparkSession,
    path: str,
    on_error: OnError = "fail",
    quarantine_path: str | None = None,
) -> DataFrame:
    """Read matrix cells ``(i, j, v)``. Lines with fewer than three tokens are skipped."""
    return read_delimited(
        spark, path, MATRIX_CELL, on_error, quarantine_path, skip_short=True
    )


def read_adjacency(
    spark: SparkSession,
    path: str,
    on_error: OnError = "fail",
    quarantine_path: str | None = None,
) -> DataFrame:
    """Read adjacency lists ``(src, targets)``, one per line."""
    return read_delimited(spark, path, ADJACENCY, on_error, quarantine_path)


def read_points(
    spark: SparkSession,
    path: str,
    dimensions: int = 2,
    on_error: OnError = "fail",
    quarantine_path: str | None = None,
) -> DataFrame:
    """Read points into a ``features`` array column. Lines with too few tokens are skipped."""
    layout = vector_layout(dimensions)
    points = read_delimited(
        spark, path, layout, on_error, quarantine_path, skip_short=True
    )
    return points.select(F.array(*points.columns).alias("features"))
