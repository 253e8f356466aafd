"""Persistent tables that are updated incrementally from batches of lines.

Merges are idempotent, and the result is independent of batch boundaries and order. If a merge is
interrupted, the last committed version of the table remains readable.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from functools import partial
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkworks.analytics import trips
from sparkworks.analytics.employees import current_records
from sparkworks.operators.joins import last_per_key
from sparkworks.operators.words import explode_words
from sparkworks.sources.delimited import REJECT_SCHEMA
from sparkworks.sources.layouts import CODE, EMPLOYEE, TRIP
from sparkworks.sources.ledger import (
    SIDE_TABLES,
    to_file_fingerprints,
    to_ledger_entries,
    check_append_only,
    prune_ledger,
    not_in_ledger,
)
from sparkworks.sources.lines import LINE_KEY, read_lines
from sparkworks.sources.merge_store import MergeRule, MergeStore, sum_merge_rule
from sparkworks.sources.versions import VersionedFolder


class IncrementalTable(ABC):
    """A main table, ``rows``, and its side tables, stored together under one path."""

    TABLES: ClassVar[Mapping[str, MergeRule]]

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.store = MergeStore(spark, path, self.TABLES)

    def merge(self, lines: DataFrame) -> None:
        """Merge one batch of numbered lines."""
        self.store.merge(self._changes(lines))

    def apply(self, *batches: DataFrame) -> DataFrame:
        """Merge batches sequentially and return the main table."""
        for lines in batches:
            self.merge(lines)
        return self.read()

    def read(self, name: str = "rows") -> DataFrame:
        """Read a table as of the last committed merge."""
        return self.store.read(name)

    @abstractmethod
    def _changes(self, lines: DataFrame) -> Mapping[str, DataFrame]:
        """Return the rows to merge for a batch, keyed by table name."""


class EmployeeTable(IncrementalTable):
    """The latest record per employee by arrival time. Malformed lines go to ``quarantine``."""

    TABLES = {
        "rows": MergeRule(
            "emp_id bigint, dept_id string, salary bigint, emp_info string, "
            "file_name string, line_no bigint, landed_at timestamp",
            current_records,
        ),
        "quarantine": MergeRule(REJECT_SCHEMA, lambda df: df.distinct()),
    }

    def _changes(self, lines: DataFrame) -> Mapping[str, DataFrame]:
        return {"rows": EMPLOYEE.records(lines), "quarantine": EMPLOYEE.rejects(lines)}


class CodeTable(IncrementalTable):
    """The latest name per product code, determined by file name and line number."""

    TABLES = {
        "rows": MergeRule(
            "code string, name string, file_name string, line_no bigint",
            partial(last_per_key, keys=["code"], order_by=LINE_KEY),
        )
    }

    def _changes(self, lines: DataFrame) -> Mapping[str, DataFrame]:
        return {"rows": CODE.records(lines)}


class AggregateTable(IncrementalTable):
    """Running totals over input lines, with side tables that deduplicate lines across batches.

    Aggregated values cannot be retracted, so a text file is rejected if any previously merged line
    has changed. This includes text appended to its last line.
    """

    def _changes(self, lines: DataFrame) -> Mapping[str, DataFrame]:
        records = self._records(lines)
        is_text_source = "byte_offset" in lines.columns
        if not self.store.is_new():
            if is_text_source:
                check_append_only(lines, self.read("editions"))
            records = not_in_ledger(records, prune_ledger(self.read("ledger"), lines))
        return {
            "rows": self._addends(records),
            "ledger": to_ledger_entries(lines),
            "editions": to_file_fingerprints(lines.where(F.lit(is_text_source))),
        }

    def _records(self, lines: DataFrame) -> DataFrame:
        """Return the records to aggregate from a batch. Each must appear only once."""
        return lines

    @abstractmethod
    def _addends(self, records: DataFrame) -> DataFrame:
        """Return the increments that new records contribute to the totals."""


class TripAggregateTable(AggregateTable):
    """Running totals over valid dispatch records, also deduplicated within each batch."""

    def _records(self, lines: DataFrame) -> DataFrame:
        return trips.deduplicate_records(TRIP.records(lines))


class DailyTripTable(TripAggregateTable):
    """Report, trip and vehicle totals per region and day."""

    TABLES = {
        "rows": sum_merge_rule(
            {"region": "string", "trip_date": "date"}, ["reports", *trips.MEASURES]
        ),
        **SIDE_TABLES,
    }

    def _addends(self, records: DataFrame) -> DataFrame:
        return records.withColumn("reports", F.lit(1))


class WeekdayTripTable(TripAggregateTable):
    """Trip and vehicle totals per region and weekday."""

    TABLES = {
        "rows": sum_merge_rule({"region": "string", "day": "string"}, trips.MEASURES),
        **SIDE_TABLES,
    }

    def _addends(self, records: DataFrame) -> DataFrame:
        return trips.build_weekday_report(records)


class WeeklyTripTable(TripAggregateTable):
    """Trip, vehicle and late report totals per region and calendar week."""

    TABLES = {
        "rows": sum_merge_rule(
            {"region": "string", "week_start": "date"},
            [*trips.MEASURES, "late_reports"],
        ),
        **SIDE_TABLES,
    }

    def _addends(self, records: DataFrame) -> DataFrame:
        return trips.build_weekly_report(records)


def _aggregate_index_entries(entries: DataFrame) -> DataFrame:
    return entries.groupBy("word", "file_name").agg(
        F.sum("occurrences").alias("occurrences"),
        F.min("first_line_no").alias("first_line_no"),
    )


class WordIndexTable(AggregateTable):
    """Occurrence count and first line per word and file, updated without rereading earlier text."""

    TABLES = {
        "rows": MergeRule(
            "word string, file_name string, occurrences bigint, first_line_no bigint",
            _aggregate_index_entries,
        ),
        **SIDE_TABLES,
    }

    def _addends(self, records: DataFrame) -> DataFrame:
        words = explode_words(records)
        return words.selectExpr(
            "word", "file_name", "1 AS occurrences", "line_no AS first_line_no"
        )


def upsert_employees(
    spark: SparkSession, input_path: str, table_path: str
) -> DataFrame:
    """Upsert export files into the table of current employee records."""
    return EmployeeTable(spark, table_path).apply(
        read_lines(spark, input_path, numbered=True)
    )


def upsert_codes(spark: SparkSession, input_path: str, table_path: str) -> DataFrame:
    """Upsert product code files into the category name lookup table."""
    return CodeTable(spark, table_path).apply(
        read_lines(spark, input_path, numbered=True)
    )


def merge_daily_trips(
    spark: SparkSession, input_path: str, table_path: str
) -> DataFrame:
    """Merge dispatch records into the daily totals, handling late and redelivered records."""
    return DailyTripTable(spark, table_path).apply(
        read_lines(spark, input_path, numbered=True)
    )


def merge_word_index(
    spark: SparkSession, input_path: str, table_path: str
) -> DataFrame:
    """Merge new files and appended lines into the stored word-to-file index."""
    return WordIndexTable(spark, table_path).apply(
        read_lines(spark, input_path, numbered=True)
    )


def list_superseded(spark: SparkSession, table_path: str) -> None:
    """Print the superseded directories of a table or report, which new readers no longer need.

    Nothing is deleted, because only the table owner knows when in-flight reads have finished.
    """
    for path in VersionedFolder(spark, table_path).superseded_paths():
        print(path)
