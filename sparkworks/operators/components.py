"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each iteration, every task contracts its local edges to their lowest-ranked nodes. A node that
appears in several tasks takes its lowest-ranked root as its parent, and the next iteration's edges
connect its other roots to that parent. Ranks are hashes, so two iterations remove a constant
fraction of the nodes in any graph: a chain of n pages takes about log n iterations rather than n.
Edges are never collected to the driver.
"""

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkworks.functions.kernels import local_roots
from sparkworks.operators.graph import LinkGraph
from sparkworks.operators.joins import join_unique
from sparkworks.plans.sizing import task_count
from sparkworks.plans.staging import keep_with_totals, stage

logger = logging.getLogger(__name__)


def connected_components(graph: LinkGraph) -> DataFrame:
    """Return weakly connected components as ``(page, component, component_size)``.

    Each component is identified by its lowest page id.
    """
    edges = graph.pairs.selectExpr("src", "coalesce(dst, src) AS dst")
    pages = component_labels(edges, edges.count()).toDF("page", "label")
    components = pages.groupBy("label").agg(
        F.min("page").alias("component"), F.count("*").alias("component_size")
    )
    return join_unique(pages, components, "label", "inner").drop("label")


def component_labels(edges: DataFrame, edge_count: int) -> DataFrame:
    """Return ``(node, label)`` for each endpoint of the ``(src, dst)`` edges.

    Connected nodes share a label, which is the id of one node in their component. ``edge_count``
    is only used to choose the number of partitions.
    """
    spark = edges.sparkSession
    edges = edges.coalesce(task_count(spark, edge_count))
    needs_merge = F.col("root") != F.col("parent")
    levels: list[DataFrame] = []
    while not levels or edge_count:
        candidates = _choose_parents(edges, salt=len(levels) // 2)
        candidates, totals = keep_with_totals(
            candidates, stage, ties=F.count_if(needs_merge)
        )
        levels.append(
            candidates.where("is_first").selectExpr("node", "parent AS label")
        )
        edge_count = totals["ties"]
        logger.info("%d edges are left after %d contractions", edge_count, len(levels))
        # Range partitioning co-locates a parent's edges but still splits high-degree nodes.
        next_edges = (
            candidates.where(needs_merge)
            .selectExpr("root AS src", "parent AS dst")
            .distinct()
        )
        edges = next_edges.repartitionByRange(
            task_count(spark, edge_count), "dst", "src"
        )

    labels = levels.pop()
    for parents in reversed(levels):
        joined = join_unique(parents, labels.toDF("label", "final"), "label")
        labels = stage(joined.selectExpr("node", "coalesce(final, label) AS label"))
    return labels


def _choose_parents(edges: DataFrame, salt: int) -> DataFrame:
    """Return ``(node, root, parent, is_first)`` for each partition-local root of a node."""
    ranks = (
        F.xxhash64(F.lit(salt), endpoint).alias(f"{endpoint}_rank")
        for endpoint in ("src", "dst")
    )
    roots = edges.select("src", "dst", *ranks).mapInArrow(
        local_roots, "node bigint, root bigint, rank bigint"
    )
    rank_window = Window.partitionBy("node").orderBy("rank")
    return roots.select(
        "node",
        "root",
        F.first("root").over(rank_window).alias("parent"),
        (F.row_number().over(rank_window) == 1).alias("is_first"),
    )
