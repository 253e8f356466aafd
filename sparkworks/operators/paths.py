"""Shortest paths using breadth-first search (BFS).

One BFS level per job works well for the shallow core of a link graph but is slow on long chains,
so the search runs in phases. After each phase it prunes edges that lead to visited nodes. If the
remaining edges are sparse enough, it joins them pairwise (path doubling), which doubles the number
of levels covered per job.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkworks.operators.graph import LinkGraph
from sparkworks.operators.joins import join_unique
from sparkworks.operators.propagation import EdgeIndex
from sparkworks.operators.relational import union_all
from sparkworks.plans.iteration import Loop
from sparkworks.plans.sizing import small_table
from sparkworks.plans.skew import balanced_join
from sparkworks.plans.staging import checkpoint, keep_with_totals, stage

_STEPS_PER_PHASE = 8
# Apply path doubling only if the join yields at most this many rows per edge of the graph.
_MAX_PAIRS_PER_EDGE = 4
_MAX_FINISHED_PARTS = 4


@dataclass(frozen=True)
class _PathPairs:
    """``(src, dst)`` pairs connected by a path of exactly ``length`` edges."""

    pairs: DataFrame
    count: int
    length: int


def hops_to(graph: LinkGraph, target: int) -> DataFrame:
    """Return each page's distance to ``target`` as ``(page, hops)``, or null hops if unreachable."""
    paths = _PathPairs(
        graph.edges.selectExpr("dst AS src", "src AS dst"), graph.edge_count, 1
    )
    frontier = small_table(
        graph.pairs.sparkSession, [(target, 0)], "page bigint, hops int"
    )
    finished_parts = [graph.pages.rows.selectExpr("page", "int(NULL) AS hops")]
    # Invariant: every page with hops < depth has been visited.
    depth = 1
    while True:
        frontier, depth = _run_bfs_phase(paths, frontier, depth)
        if depth is None:
            return (
                union_all(*finished_parts, frontier)
                .groupBy("page")
                .agg(F.min("hops").alias("hops"))
            )
        paths = _next_path_pairs(
            paths, frontier, _MAX_PAIRS_PER_EDGE * graph.edge_count
        )
        is_active = F.col("hops") >= depth - paths.length
        finished_parts.append(frontier.where(~is_active))
        frontier = frontier.where(is_active)
        if len(finished_parts) > _MAX_FINISHED_PARTS:
            finished_parts = [checkpoint(union_all(*finished_parts))]


def _run_bfs_phase(
    paths: _PathPairs, visited: DataFrame, depth: int
) -> tuple[DataFrame, int | None]:
    """Run one BFS phase and return the visited pages and new depth (None if the search is done).

    With paths of length n, each step discovers n levels at once: every page in those levels has a
    shortest path through a page in the previous n levels that is exactly n edges away.
    """
    with Loop(visited.sparkSession, max(paths.count, visited.count())) as loop:
        index = EdgeIndex(loop, paths.pairs, paths.count)
        # Each step materializes only newly discovered pages, co-partitioned with earlier levels.
        levels = [checkpoint(loop.bring_in(visited).repartition("page"))]
        for _ in range(_STEPS_PER_PHASE):
            frontier = (
                levels[-1].where(f"hops >= {depth - paths.length}").toDF("src", "hops")
            )
            discovered = (
                index.send(frontier).groupBy("dst").agg(F.min("hops") + paths.length)
            )
            discovered = discovered.toDF("page", "hops")
            for level in levels:
                discovered = discovered.join(
                    level.hint("shuffle_hash"), "page", "left_anti"
                )
            discovered, totals = keep_with_totals(discovered, farthest=F.max("hops"))
            levels.append(discovered)
            depth += paths.length
            if totals["farthest"] != depth - 1:
                return loop.hand_back(union_all(*levels)), None
        return loop.hand_back(union_all(*levels)), depth


def _next_path_pairs(
    paths: _PathPairs, visited: DataFrame, max_pairs: int
) -> _PathPairs:
    """Return paths to unvisited pages, doubled in length if the join fits within ``max_pairs``."""
    with_hops = join_unique(paths.pairs, visited.toDF("dst", "hops"), "dst")
    pruned = _materialize_path_pairs(with_hops.where(F.isnull("hops")), paths.length)

    join_keys = paths.pairs.selectExpr(
        "dst AS via", "1D AS first", "0D AS second"
    ).union(pruned.pairs.selectExpr("src", "0D", "1D"))
    pair_counts = join_keys.groupBy("via").agg(
        (F.sum("first") * F.sum("second")).alias("pairs")
    )
    if (pair_counts.agg(F.sum("pairs")).first()[0] or 0) > max_pairs:
        return pruned
    joined = balanced_join(
        paths.pairs.toDF("src", "via"), pruned.pairs.toDF("via", "dst"), "via"
    )
    return _materialize_path_pairs(
        joined.where("src <> dst").drop("via").distinct(), 2 * paths.length
    )


def _materialize_path_pairs(pairs: DataFrame, length: int) -> _PathPairs:
    pairs, totals = keep_with_totals(
        pairs.select("src", "dst"), stage, count=F.count("*")
    )
    return _PathPairs(pairs, totals["count"], length)
