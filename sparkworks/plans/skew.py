"""A salted shuffle join for skewed keys.

Adaptive query execution (AQE) splits skewed partitions by input size only, on one side of an outer
join and never in a full outer join. Here, hot keys are detected by their input and output row
counts and salted over a grid: each left row is assigned to one grid row and replicated across it,
and each right row likewise to one grid column. Every pair is joined in exactly one cell.
"""

import logging
import math
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    StructType,
    TimestampType,
)

from sparkworks.plans.sizing import max_shares, min_share, shuffle_width, small_table

logger = logging.getLogger(__name__)


class _Axis(NamedTuple):
    """Column names for a row's index along one axis of the salt grid and for that axis's length."""

    place: str
    length: str


_ROWS = _Axis("_grid_row", "_grid_height")
_COLUMNS = _Axis("_grid_column", "_grid_width")
# Salt only on stable types: floating-point sums and collected lists can change on a task retry.
_SALT_TYPES = (StringType, IntegralType, DecimalType, DateType, TimestampType)


def balanced_join(
    left: DataFrame, right: DataFrame, on: str, how: str = "inner", hint: str = "merge"
) -> DataFrame:
    """Compute ``left.join(right, on, how)`` (inner, left, right or full), salting hot keys.

    Both sides are read twice, first to count their keys, so pass materialized or cheap inputs.
    """
    hot_keys = _find_hot_keys(left, right, on)
    if not hot_keys:
        return left.join(right.hint(hint), on, how)

    spark = left.sparkSession
    logger.info("spreading %d hot values of %s over several tasks", len(hot_keys), on)
    shapes = [
        (row.key, *_grid_shape(row.left, row.right, row.cells)) for row in hot_keys
    ]
    schema = StructType().add(
        on, left.select(on).union(right.select(on)).schema[0].dataType
    )
    grid_df = small_table(
        spark, shapes, schema.add(_ROWS.length, "long").add(_COLUMNS.length, "long")
    )

    # An explicit partition count stops AQE from coalescing cells that have a small input but
    # a large output.
    num_partitions = min(
        shuffle_width(spark), math.ceil(hot_keys[0].total_work / min_share(spark))
    )
    join_keys = [on, _ROWS.place, _COLUMNS.place]
    salted_left = _salt_and_replicate(left, grid_df, on, _ROWS, _COLUMNS).repartition(
        num_partitions, *join_keys
    )
    salted_right = _salt_and_replicate(right, grid_df, on, _COLUMNS, _ROWS).repartition(
        num_partitions, *join_keys
    )
    joined_df = salted_left.join(salted_right.hint(hint), join_keys, how)

    # Drop unmatched replicas: a row is replicated only if its key has a match in some cell.
    left_replicas = F.col(_COLUMNS.length)
    right_replicas = F.col(_ROWS.length)
    is_matched = left_replicas.isNotNull() & right_replicas.isNotNull()
    is_unreplicated = F.coalesce(left_replicas, right_replicas) == 1
    return joined_df.where(is_matched | is_unreplicated).drop(*_ROWS, *_COLUMNS)


def _find_hot_keys(left: DataFrame, right: DataFrame, on: str) -> list[Row]:
    """Collect the join keys that exceed one share of the work (fewer than ``max_shares`` keys)."""
    spark = left.sparkSession
    keys_df = left.select(on, F.lit(True)).union(right.select(on, F.lit(False)))
    key_stats_df = (
        keys_df.toDF("key", "is_left")
        .groupBy("key")
        .agg(
            F.count_if("is_left").alias("left"),
            F.count_if(~F.col("is_left")).alias("right"),
        )
        .selectExpr(
            "*", "nvl2(key, double(`left`) * `right`, 0) + `left` + `right` AS work"
        )
    )
    threshold = F.greatest(
        F.col("total_work") / max_shares(spark), F.lit(min_share(spark))
    )
    return (
        key_stats_df.withColumn("total_work", key_stats_df.agg(F.sum("work")).scalar())
        .withColumn("cells", F.ceil(F.col("work") / threshold))
        .where("cells > 1")
        .collect()
    )


def _grid_shape(left_count: int, right_count: int, num_cells: int) -> tuple[int, int]:
    """Return the (height, width) with about ``num_cells`` cells that minimizes replication."""
    if not left_count or not right_count:
        return (num_cells, 1) if left_count else (1, num_cells)
    height = math.ceil(math.sqrt(num_cells * left_count / right_count))
    height = min(height, num_cells, left_count)
    return height, min(math.ceil(num_cells / height), right_count)


def _salt_and_replicate(
    df: DataFrame, grid_df: DataFrame, on: str, salt_axis: _Axis, replica_axis: _Axis
) -> DataFrame:
    """Assign each row a salt bucket on ``salt_axis`` and replicate it along ``replica_axis``."""
    # The partition ID also spreads duplicate rows and, unlike a random number, is stable on retry.
    stable_cols = [
        field.name for field in df.schema if isinstance(field.dataType, _SALT_TYPES)
    ]
    salt = F.xxhash64(F.spark_partition_id(), *stable_cols)
    salt_bucket = (
        F.when(F.isnull(on), salt)
        .when(F.col(salt_axis.length) > 1, F.pmod(salt, salt_axis.length))
        .otherwise(0)
    )
    num_replicas = F.coalesce(replica_axis.length, F.lit(1))
    return df.join(F.broadcast(grid_df), on, "left").select(
        *df.columns,
        salt_bucket.alias(salt_axis.place),
        F.explode(F.sequence(F.lit(0), num_replicas - 1)).alias(replica_axis.place),
        num_replicas.alias(replica_axis.length),
    )
