"""Sizing helpers that decide when to broadcast a table or split a skewed group."""

import math
import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from sparkworks.functions.text import utf8_length
from sparkworks.plans.staging import keep_with_totals

# Groups up to this many rows are never split: planning would take longer than processing them.
MIN_SHARE_SETTING = "spark.sparkworks.minShareRows"
_DEFAULT_MIN_SHARE = 20_000
# Shares (units of work) are hashed to tasks; several small ones balance better than one large one.
_SHARES_PER_TASK = 4
_MIN_SHARES_PER_TASK = 2
_MAX_TASK_ROWS = 5_000_000
_WORD_BYTES = 8


def shuffle_width(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def min_share(spark: SparkSession) -> int:
    """Return the row count below which splitting is not worth the overhead."""
    return int(spark.conf.get(MIN_SHARE_SETTING, str(_DEFAULT_MIN_SHARE)))


def max_shares(spark: SparkSession) -> int:
    """Return the number of shares a large input is split into; there are always fewer hot keys."""
    return _SHARES_PER_TASK * shuffle_width(spark)


def hot_key_threshold(spark: SparkSession, total_rows: int) -> int:
    """Return the maximum rows per key for a single task. A key with more rows is *hot*."""
    return max(min_share(spark), math.ceil(total_rows / max_shares(spark)))


def task_count(spark: SparkSession, total_rows: int) -> int:
    """Return a task count for narrow rows that avoids both idle and overloaded tasks."""
    max_useful_tasks = math.ceil(total_rows / (_MIN_SHARES_PER_TASK * min_share(spark)))
    min_tasks = math.ceil(total_rows / _MAX_TASK_ROWS)
    return max(min(shuffle_width(spark), max_useful_tasks), min_tasks, 1)


def broadcast_limit(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasts are off."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(amount) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


@dataclass(frozen=True)
class MeasuredTable:
    """A DataFrame whose size was measured from its data rather than estimated by the optimizer."""

    rows: DataFrame
    count: int
    bytes: int

    @property
    def can_broadcast(self) -> bool:
        """Whether the table is within the session's broadcast threshold."""
        return self.bytes <= broadcast_limit(self.rows.sparkSession)

    def renamed(self, *columns: str) -> Self:
        """Return a copy with the columns renamed."""
        return replace(self, rows=self.rows.toDF(*columns))


def measure(df: DataFrame) -> MeasuredTable:
    """Checkpoint ``df`` and compute its row count and size in bytes in the same pass."""
    row_bytes = sum(map(_field_bytes, df.schema), F.lit(_WORD_BYTES))
    checkpointed_df, totals = keep_with_totals(
        df, count=F.count("*"), bytes=F.sum(row_bytes)
    )
    return MeasuredTable(checkpointed_df, totals["count"], totals["bytes"] or 0)


def _field_bytes(field: StructField) -> Column | int:
    if isinstance(field.dataType, (StringType, BinaryType)):
        return utf8_length(field.name) + _WORD_BYTES
    if isinstance(field.dataType, (ArrayType, MapType, StructType)):
        # Upper bound: one machine word per character of the string representation.
        return utf8_length(F.col(field.name).cast("string")) * _WORD_BYTES
    return _WORD_BYTES


def small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which needs no Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
