"""Two PageRank variants. Both initialize all N pages with rank 1/N.

:func:`pagerank` updates only pages that have in-links. Other pages keep rank 1/N and contribute it
in every iteration. Each adjacency list distributes its page's full rank, and rank that reaches a
dangling page (one with no out-links) is lost, so the ranks may not sum to 1.

:func:`standard_pagerank` is the textbook algorithm: every page is updated, a page's rank is split
across all its out-links, and the rank of dangling pages is redistributed uniformly.
"""

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkworks.operators.graph import LinkGraph
from sparkworks.operators.joins import join_unique
from sparkworks.operators.propagation import EdgeIndex
from sparkworks.plans.iteration import Loop
from sparkworks.plans.sizing import small_table
from sparkworks.plans.staging import keep_with_totals

logger = logging.getLogger(__name__)

DAMPING = 0.85
RANK_SCHEMA = "page bigint, rank double"


def rank_contributions(graph: LinkGraph, ranks: DataFrame | None = None) -> DataFrame:
    """Return each edge's undamped rank contribution as ``(src, dst, links, contribution)``.

    Pages missing from ``ranks``, or all pages if it is omitted, use the initial rank.
    """
    if ranks is None:
        edges = graph.edges.withColumn("rank", F.lit(None))
    else:
        edges = join_unique(graph.edges, ranks.selectExpr("page AS src", "rank"), "src")
    return edges.select("src", "dst", "links", _carried(graph).alias("contribution"))


def pagerank_step(
    graph: LinkGraph, ranks: DataFrame | None = None, damping: float = DAMPING
) -> DataFrame:
    """Run one iteration of :func:`pagerank` and return ``(page, rank)``."""
    return pagerank(graph, 1, damping, start=ranks)


def pagerank(
    graph: LinkGraph,
    iterations: int = 3,
    damping: float = DAMPING,
    start: DataFrame | None = None,
    keep: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return ``(page, rank)`` for pages with in-links after a fixed number of iterations.

    Pass ``start`` to resume from earlier ranks. ``keep`` is a callback that materializes and
    returns each iteration's ranks. By default, only the latest ranks are retained, as a checkpoint.
    """
    _validate_params(iterations, damping)
    spark = graph.pairs.sparkSession
    rank_expr = (1 - damping) * _initial_rank(graph) + damping * F.sum(_carried(graph))
    with Loop(spark, graph.edge_count) as loop:
        keep = keep or loop.keep
        index = _index(loop, graph, "share")
        ranks = loop.bring_in(
            small_table(spark, [], RANK_SCHEMA) if start is None else start
        )
        for iteration in range(1, iterations + 1):
            logger.info("step %d of %d", iteration, iterations)
            messages = index.send(ranks.selectExpr("page AS src", "rank"), "left")
            ranks = keep(messages.groupBy("dst").agg(rank_expr).toDF("page", "rank"))
        return loop.hand_back(ranks)


def standard_pagerank(
    graph: LinkGraph,
    max_iterations: int = 100,
    tolerance: float = 1e-4,
    damping: float = DAMPING,
) -> tuple[DataFrame, int]:
    """Return ``(page, rank)`` for all pages, along with the number of iterations run.

    Stops once the sum of absolute rank changes (L1 norm) in an iteration is below ``tolerance``.
    """
    _validate_params(max_iterations, damping)
    initial_rank = _initial_rank(graph)
    dangling_mass = F.expr("sum(if(out_links = 0, rank, 0D))")
    delta = F.expr("sum(abs(rank - previous))")
    agg_exprs = [
        F.sum(name).alias(name) for name in ("out_links", "previous", "received")
    ]

    with Loop(
        graph.pairs.sparkSession, max(graph.edge_count, graph.pages.count)
    ) as loop:
        index = _index(loop, graph, "links")
        pages = loop.bring_in(graph.pages.rows).select("page", "out_links")
        pages = pages.withColumn("rank", F.lit(initial_rank))
        pages, totals = keep_with_totals(pages, loop.keep, stranded=dangling_mass)
        for iteration in range(1, max_iterations + 1):
            contribs = pages.selectExpr(
                "page AS src", "try_divide(rank, out_links) AS flow"
            )
            state = pages.selectExpr(
                "page", "out_links", "rank AS previous", "0D AS received"
            )
            messages = state.union(
                index.send(contribs).selectExpr("dst", "0L", "0D", "links * flow")
            )
            base_rank = (
                1 - damping + damping * (totals["stranded"] or 0.0)
            ) * initial_rank
            pages = messages.groupBy("page").agg(*agg_exprs)
            pages = pages.withColumn("rank", base_rank + damping * F.col("received"))
            pages, totals = keep_with_totals(
                pages, loop.keep, stranded=dangling_mass, change=delta
            )
            logger.info("step %d changed the ranks by %s", iteration, totals["change"])
            if (totals["change"] or 0.0) < tolerance:
                break
        return loop.hand_back(pages.select("page", "rank")), iteration


def _index(loop: Loop, graph: LinkGraph, weight_col: str) -> EdgeIndex:
    degrees = graph.pages.rows.select("page", "linked_pages")
    return EdgeIndex(
        loop, graph.edges.select("src", "dst", weight_col), graph.edge_count, degrees
    )


def _initial_rank(graph: LinkGraph) -> float:
    return 1 / max(graph.pages.count, 1)


def _carried(graph: LinkGraph) -> Column:
    return F.coalesce("rank", F.lit(_initial_rank(graph))) * F.col("share")


def _validate_params(iterations: int, damping: float) -> None:
    if iterations < 1:
        raise ValueError(f"need at least one iteration, not {iterations}")
    if not 0 <= damping <= 1:
        raise ValueError(f"damping must lie between 0 and 1, not {damping}")
