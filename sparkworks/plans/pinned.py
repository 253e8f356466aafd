"""Repeated joins on either of a large table's two keys without reshuffling it.

The table is partitioned into blocks once and cached, with each group's rows co-located. A join
replicates each row of the other table to the blocks that contain its key. That table is never
broadcast, so the plan is the same at any scale, and even the hottest key costs one row per block.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkworks.plans.iteration import Loop
from sparkworks.plans.sizing import task_count
from sparkworks.plans.staging import stage

_BLOCK, _IS_LARGE = "_block", "_is_large"
# Rows replicated to a block are loaded into a hash table, which cannot spill.
_BLOCK_ROWS = 2_000_000
# A group that would fill more than this fraction of a block is spread over all blocks.
_MAX_GROUP_FRACTION = 1 / 32


def block_count(spark: SparkSession, row_count: int) -> int:
    """Return the fewest blocks that fit in tasks and keep the cores busy, to limit replication."""
    parallelism = min(
        task_count(spark, row_count), spark.sparkContext.defaultParallelism
    )
    return max(parallelism, math.ceil(row_count / _BLOCK_ROWS))


@dataclass(frozen=True)
class PinnedTable:
    """A table cached with one block per loop partition for the lifetime of the loop."""

    rows: DataFrame
    loop: Loop
    routes: dict[str, DataFrame]

    @classmethod
    def of(
        cls,
        loop: Loop,
        df: DataFrame,
        group_key: str,
        item_key: str,
        sizes_df: DataFrame,
    ) -> Self:
        """Partition and cache a staged DataFrame with one row per ``group_key`` and ``item_key``.

        ``sizes_df`` holds each group's ``size``. ``df`` must not be a checkpoint: the routing
        tables are derived from it and joined back to it, and Spark ignores a cache whose plan
        contains a checkpoint on both sides of a join.
        """
        # Only a few groups per block can be large, so these are safe to broadcast.
        threshold = sizes_df.agg(
            F.sum("size") * _MAX_GROUP_FRACTION / loop.partitions
        ).scalar()
        large_df = sizes_df.where(F.col("size") > threshold).select(
            group_key, F.lit(True).alias(_IS_LARGE)
        )
        flagged_df = df.join(F.broadcast(stage(large_df)), group_key, "left")
        key_hash = F.when(F.col(_IS_LARGE), F.xxhash64(item_key)).otherwise(
            F.xxhash64(group_key)
        )
        block_id = F.pmod(key_hash, F.lit(loop.partitions)).cast("int").alias(_BLOCK)
        df = loop.bring_in(flagged_df.select(*df.columns, block_id))
        df = loop.cache(
            df.repartitionById(loop.partitions, _BLOCK).sortWithinPartitions(group_key)
        )
        routes = {
            key: loop.cache(df.select(key, _BLOCK).distinct().repartition(key))
            for key in (group_key, item_key)
        }
        return cls(df, loop, routes)

    def join(self, dimension_df: DataFrame, on: str, reused: bool = False) -> Self:
        """Inner join with a dimension table that has one row per group or per item.

        Set ``reused`` to cache the replicated rows so that they are shuffled only once.
        """
        replicated_df = self.routes[on].join(
            self.loop.bring_in(dimension_df).hint("shuffle_hash"), on
        )
        replicated_df = replicated_df.repartitionById(self.loop.partitions, _BLOCK)
        if reused:
            replicated_df = self.loop.cache(replicated_df)
        return replace(
            self, rows=self.rows.join(replicated_df.hint("shuffle_hash"), [_BLOCK, on])
        )

    def totals(
        self, key: str, *group_cols: str, **aggregations: tuple[Callable, Column]
    ) -> DataFrame:
        """Aggregate each column with its sum, min or max, grouped by ``key`` and ``group_cols``.

        The result is partitioned by ``key`` alone, so later per-key operations need no shuffle.
        """
        partial_aggs = [
            agg_func(column).alias(name)
            for name, (agg_func, column) in aggregations.items()
        ]
        final_aggs = [
            agg_func(name).alias(name) for name, (agg_func, _) in aggregations.items()
        ]
        partial_df = (
            self.rows.groupBy(_BLOCK, key, *group_cols).agg(*partial_aggs).drop(_BLOCK)
        )
        return partial_df.repartition(key).groupBy(key, *group_cols).agg(*final_aggs)
