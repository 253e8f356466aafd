"""Mix sources to target weights by capped water-filling, using only DataFrame operations."""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkworks.llm.tables import (
    select_id_and_text,
    deduplicate_by_id,
    store,
    store_with_metric,
)
from sparkworks.plans.ordered_groups import OrderedGroups
from sparkworks.plans.sizing import max_shares

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
WeightFunction = Callable[[DataFrame], DataFrame]

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_DRAW_BITS = 31


def weights_by_name(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Return a function that assigns weights by source name, falling back to ``default``."""
    _check_weights([*weights.values(), default])

    def add_weights(sources: DataFrame) -> DataFrame:
        cases = (
            F.when(F.col("source").eqNullSafe(name), w) for name, w in weights.items()
        )
        return sources.withColumn(
            "weight", F.coalesce(*cases, F.lit(default)).cast("double")
        )

    return add_weights


def round_robin_weights(weights: Sequence[float]) -> WeightFunction:
    """Return a function that cycles weights over the sources in code point order, nulls last."""
    _check_weights(weights)

    def add_weights(sources: DataFrame) -> DataFrame:
        flagged = sources.withColumn("_is_null", F.isnull("source"))
        ranked = (
            OrderedGroups.of(flagged, [], ["_is_null", "source"])
            .with_position("_rank")
            .rows
        )
        weight_index = ((F.col("_rank") - 1) % len(weights)).cast("int")
        weight = F.get(F.lit(list(map(float, weights))), weight_index)
        return ranked.withColumn("weight", weight).drop("_is_null", "_rank")

    return add_weights


def plan_mix(
    docs: DataFrame,
    weight_fn: WeightFunction,
    share: float = 1.0,
    max_epochs: float = 3,
    seed: int = 0,
) -> DataFrame:
    """Return the sampling plan as ``(doc_id, source, size, source_size, target, copies)``.

    Sizes are word counts; null text has size 0. The budget is ``share`` of the total word count,
    split across sources by weight. Each target is capped at ``max_epochs`` times its source's size,
    and the excess is redistributed by weight. Every document gets one copy per full epoch. The
    remaining partial epoch samples whole documents in a seeded order, so a source misses its target
    by at most half a document, and the result is deterministic regardless of partitioning.

    Null is treated as a regular source. A source with no words or zero weight gets no copies. Rows
    with a null id are dropped, and the rest are deduplicated by id.
    """
    if share < 0 or max_epochs < 0:
        raise ValueError("share and max_epochs must not be negative")
    doc_sizes, total_size = store_with_metric(
        _compute_size_and_draw(deduplicate_by_id(docs), seed), F.sum("size")
    )
    slices = store(
        doc_sizes.groupBy("key", "source", "slice").agg(
            F.sum("size").alias("slice_size")
        )
    )
    sources = slices.groupBy("key", "source").agg(
        F.sum("slice_size").alias("source_size")
    )
    targets = allocate_capped_budget(
        store(weight_fn(sources)), share * total_size, max_epochs
    )

    # Compute the running total in two levels so that no single task processes an entire source.
    source_window = Window.partitionBy("key").orderBy("slice")
    slice_window = Window.partitionBy("key", "slice").orderBy("draw", "doc_id")
    slices = slices.join(
        targets.select("key", "source_size", "target"), "key"
    ).withColumn(
        "earlier", F.sum("slice_size").over(source_window) - F.col("slice_size")
    )
    midpoint = F.col("earlier") + F.sum("size").over(slice_window) - F.col("size") / 2
    full_epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    in_partial_epoch = midpoint < F.col("target") - full_epochs * F.col("source_size")
    return doc_sizes.join(slices.drop("source"), ["key", "slice"]).select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        (full_epochs + in_partial_epoch.cast("bigint")).alias("copies"),
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each document by its ``copies`` count from :func:`plan_mix`, keeping all columns."""
    exploded_id = F.explode(
        F.array_repeat("doc_id", F.col("copies").cast("int"))
    ).alias("doc_id")
    docs = deduplicate_by_id(docs)
    repeated_ids = store(plan.select(exploded_id))
    return docs.join(repeated_ids, docs["doc_id"] == repeated_ids["doc_id"]).select(
        docs["*"]
    )


def allocate_capped_budget(
    sources: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Add a ``target`` column to a materialised DataFrame with ``source_size`` and ``weight``.

    Each iteration clamps the sources that reach their cap at the current water level and splits the
    remaining budget among the others, until no more are capped. Only three aggregates are collected
    to the driver, so any number of sources is supported. If all are capped, some budget is unused.
    """
    cap = F.col("source_size") * float(max_epochs)
    weighted_sources = sources.where("weight > 0")
    level, prev_num_capped = 0.0, -1
    while True:
        is_capped = cap <= level * F.col("weight")
        num_capped, capped_total, uncapped_weight = weighted_sources.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap).otherwise(0.0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources.withColumn("target", F.least(cap, level * F.col("weight")))
        level = max(level, (budget - capped_total) / uncapped_weight)
        prev_num_capped = num_capped


def _compute_size_and_draw(docs: DataFrame, seed: int) -> DataFrame:
    """Compute each document's word count, seeded random draw, and the draw's range bucket."""
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 64 - _DRAW_BITS)
    return select_id_and_text(docs, "source").select(
        "doc_id",
        "source",
        # The source can be null, so derive a non-null join key.
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("key"),
        F.regexp_count("text", F.lit(_WORD_PATTERN)).cast("bigint").alias("size"),
        draw.alias("draw"),
        F.shiftright(draw * max_shares(docs.sparkSession), _DRAW_BITS).alias("slice"),
    )


def _check_weights(weights: Sequence[float]) -> None:
    if not weights or not all(0 <= weight < math.inf for weight in weights):
        raise ValueError(f"need finite weights that are not negative, not {weights}")
