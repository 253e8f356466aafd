"""File sources for streaming jobs."""

import math
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from sparkworks import filesystem
from sparkworks.plans.staging import scratch_path
from sparkworks.sources.lines import LINE_SCHEMA, require_line_numbers
from sparkworks.sources.text_files import RECURSIVE_LOOKUP_OPTIONS, text_as_lines

FeedFormat = Literal["parquet", "text"]


@dataclass(frozen=True)
class Feed:
    """A landing directory, scanned recursively for line table part files or text files.

    With a trigger ``interval`` such as ``"1 minute"``, a job runs until stopped. Without one, it
    processes the files that have arrived since its last run and then stops.
    """

    path: str
    format: FeedFormat = "parquet"
    files_per_batch: int | None = None
    interval: str | None = None

    def lines(self, spark: SparkSession, numbered: bool = False) -> DataFrame:
        """Return a streaming DataFrame of lines. ``numbered`` requires a line table source."""
        filesystem.check_all_visible(spark, self.path)
        reader = spark.readStream.options(**RECURSIVE_LOOKUP_OPTIONS)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        # By default, Spark ignores files more than a week older than the newest it has seen.
        reader = reader.option("maxFileAge", "36500d")
        if self.format == "parquet":
            lines = reader.schema(LINE_SCHEMA).parquet(self.path)
            return require_line_numbers(lines) if numbered else lines
        if numbered:
            raise ValueError(
                "this job needs line numbers: land the text as a line table first"
            )
        return text_as_lines(reader.text(self.path))

    @property
    def trigger(self) -> dict[str, str | bool]:
        """Keyword arguments for ``DataStreamWriter.trigger``."""
        return (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )


def replay(spark: SparkSession, table_path: str, num_batches: int = 3) -> Feed:
    """Create a feed that replays a line table in about ``num_batches`` batches, for backfills.

    A table with enough files is read in place; otherwise it is first copied into more files.
    """
    table = spark.read.schema(LINE_SCHEMA).parquet(
        table_path, **RECURSIVE_LOOKUP_OPTIONS
    )
    if len(table.inputFiles()) < max(num_batches, 2):
        table_path = scratch_path(spark, "feed")
        rows_per_file = math.ceil(table.count() / num_batches)
        table.write.option("maxRecordsPerFile", rows_per_file).parquet(table_path)
        table = spark.read.schema(LINE_SCHEMA).parquet(table_path)
    return Feed(
        table_path, files_per_batch=max(round(len(table.inputFiles()) / num_batches), 1)
    )
