"""Helpers for loading tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from sparkworks import filesystem
from sparkworks.jobs.validation import INPUT_LAYOUTS
from sparkworks.sources.lines import read_lines
from sparkworks.streaming.feed import Feed, replay


def table_path(data_dir: str, table: str) -> str:
    """Return the Parquet path of a table."""
    return filesystem.join(str(data_dir), f"{table}.parquet")


def load_lines(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Load the raw lines of a table."""
    return read_lines(spark, table_path(data_dir, table))


def load_records(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Parse a table with its default layout and return the valid records."""
    return INPUT_LAYOUTS[table].records(load_lines(spark, data_dir, table))


def load_feed(spark: SparkSession, data_dir: str, table: str) -> Feed:
    """Replay a table as a stream of micro-batches."""
    return replay(spark, table_path(data_dir, table))
