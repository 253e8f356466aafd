"""Equi-joins and lookups on a single join key. Null keys never match."""

import logging
from collections.abc import Callable, Sequence
from typing import Literal, get_args

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkworks.plans.sizing import MeasuredTable, measure, shuffle_width
from sparkworks.plans.skew import balanced_join
from sparkworks.plans.staging import stage

logger = logging.getLogger(__name__)

JoinType = Literal["inner", "left", "right", "full"]
Strategy = Literal["broadcast", "shuffle", "merge"]

# A task's hash table cannot spill, so fall back to a sort-merge join above this size.
_MAX_HASH_TABLE_BYTES = 64 * 1024**2


def equi_join(
    left: DataFrame, right: DataFrame, on: str, how: JoinType = "inner"
) -> DataFrame:
    """Join two tables of any size and skew. Duplicate keys produce one row per matching pair."""
    if how not in get_args(JoinType):
        raise ValueError(f"how must be one of {get_args(JoinType)}, not {how!r}")
    return balanced_join(left, right, on, how)


def all_joins(left: DataFrame, right: DataFrame, on: str) -> dict[JoinType, DataFrame]:
    """Return the inner, left, right and full joins as views of one materialized full join."""
    in_left, in_right = "_in_left", "_in_right"
    left = left.withColumn(in_left, F.lit(True))
    right = right.withColumn(in_right, F.lit(True))
    joined = stage(equi_join(left, right, on, "full"))
    conditions = {
        "inner": F.col(in_left) & F.col(in_right),
        "left": F.col(in_left),
        "right": F.col(in_right),
        "full": F.lit(True),
    }
    return {
        how: joined.where(condition).drop(in_left, in_right)
        for how, condition in conditions.items()
    }


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate by key, keeping the greatest row by ``order_by``, then by the other columns."""
    other_cols = [name for name in rows.columns if name not in (*keys, *order_by)]
    if not order_by and not other_cols:
        return rows.distinct()
    last_row = F.max(F.struct(*order_by, *other_cols)).alias("_last")
    return (
        rows.groupBy(*keys).agg(last_row).select(*keys, "_last.*").select(*rows.columns)
    )


def join_unique(
    facts: DataFrame,
    dimension: DataFrame | MeasuredTable,
    on: str,
    how: Literal["inner", "left"] = "left",
    strategy: Strategy = "broadcast",
    keep: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Join facts to a dimension table with one row per key.

    ``strategy`` is the preferred choice among broadcast, shuffled hash and sort-merge join. If the
    dimension's measured size is too large for it, the join falls back to the next in that order.
    Both shuffle joins redistribute hot keys, which requires reading the facts twice. Pass ``keep``
    to materialize facts that are expensive to recompute in that case.
    """
    if strategy not in get_args(Strategy):
        raise ValueError(
            f"strategy must be one of {get_args(Strategy)}, not {strategy!r}"
        )
    if not isinstance(dimension, MeasuredTable):
        dimension = measure(dimension)
    if strategy == "broadcast" and dimension.can_broadcast:
        return facts.join(F.broadcast(dimension.rows), on, how)
    fits_in_memory = dimension.bytes <= _MAX_HASH_TABLE_BYTES * shuffle_width(
        facts.sparkSession
    )
    hint = "shuffle_hash" if strategy != "merge" and fits_in_memory else "merge"
    logger.info(
        "%s join on %s with %d rows, %d bytes",
        hint,
        on,
        dimension.count,
        dimension.bytes,
    )
    return balanced_join(keep(facts) if keep else facts, dimension.rows, on, how, hint)


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: str,
    order_by: Sequence[str] = (),
    fill: object = None,
    strategy: Strategy = "broadcast",
) -> DataFrame:
    """Enrich facts with the dimension's columns, returning exactly one row per fact.

    Duplicate dimension keys resolve to the last row by ``order_by``. Unmatched facts get ``fill``.
    """
    deduplicated = last_per_key(dimension, [on], order_by).drop(*order_by)
    enriched = join_unique(facts, deduplicated, on, strategy=strategy, keep=stage)
    if fill is None:
        return enriched
    dimension_cols = [name for name in deduplicated.columns if name != on]
    return enriched.withColumns(
        {name: F.coalesce(name, F.lit(fill)) for name in dimension_cols}
    )
