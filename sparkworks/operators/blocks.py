"""Ordered lists per key, split into blocks to keep row size bounded for large groups.

Rows are first sorted by the ordering columns alone, which avoids skew from hot keys, and each task
concatenates its items per key into chunks. Only chunks are shuffled by key, and there are far fewer
chunks than items. A running count then assigns each chunk to its blocks.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkworks.functions.kernels import Batches, gather_items
from sparkworks.operators.relational import secondary_sort
from sparkworks.plans.ordered_groups import OrderedGroups


def concat_in_blocks(
    df: DataFrame, key: str, order_by: Sequence[str], item_col: str, block_size: int
) -> DataFrame:
    """Concatenate each key's ``item_col`` strings into blocks, sorted by ``order_by``.

    Returns ``(key, block, size, items)``. Blocks are numbered from 0, and all but the last block
    of a key contain ``block_size`` items.
    """
    sorted_df = secondary_sort(df, [], order_by).select(key, item_col)
    key_type = df.schema[key].dataType.simpleString()
    return blocks_from_sorted(sorted_df, iter, key_type, block_size).withColumnRenamed(
        "key", key
    )


def blocks_from_sorted(
    df: DataFrame,
    to_items: Callable[[Batches], Batches],
    key_type: str,
    block_size: int,
) -> DataFrame:
    """Like :func:`concat_in_blocks`, for sorted rows that a kernel expands into ``(key, item)``."""
    if block_size < 1:
        raise ValueError(f"block_size must be at least 1, not {block_size}")
    build_chunks = partial(gather_items, to_items=to_items, limit=block_size)
    chunks = df.mapInArrow(
        build_chunks, f"key {key_type}, text string, starts array<int>"
    )
    chunks = chunks.withColumns(
        {"size": F.size("starts"), "piece": F.monotonically_increasing_id()}
    )
    ordered_chunks = OrderedGroups.of(chunks, ["key"], ["piece"], weight="size")
    ordered_chunks = ordered_chunks.with_total_before("before", "size").rows

    # A chunk is no larger than a block, so it spans at most two consecutive blocks.
    block_parts = (
        ordered_chunks.selectExpr(
            "*",
            f"before div {block_size:d} AS first_block",
            f"int(least(size, {block_size:d} - before % {block_size:d})) AS fitting",
        )
        .selectExpr("*", "get(starts, fitting) AS cut")
        .selectExpr(
            "key",
            "piece",
            """stack(2, first_block, fitting, nvl2(cut, left(text, cut), text),
                        first_block + 1, size - fitting, substring(text, cut + 1))
               AS (block, size, text)""",
        )
        .where("size > 0")
    )
    items = F.array_join(
        F.sort_array(F.collect_list(F.struct("piece", "text")))["text"], ""
    )
    return block_parts.groupBy("key", "block").agg(
        F.sum("size").alias("size"), items.alias("items")
    )
