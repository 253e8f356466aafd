"""Exact triangle counts (Suri and Vassilvitskii, 2011).

Each edge is oriented towards its higher-degree endpoint. With m edges, this bounds every page's
out-degree by sqrt(2m), even for hubs. Each triangle is found once, as a common out-neighbour of an
edge's endpoints, so pairs of a hub's neighbours are never enumerated.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkworks.operators.graph import LinkGraph
from sparkworks.operators.joins import join_unique
from sparkworks.plans.evaluation import evaluate_once
from sparkworks.plans.sizing import measure
from sparkworks.plans.staging import stage


def triangle_counts(graph: LinkGraph) -> DataFrame:
    """Return ``(page, neighbours, triangles, closure)`` for every page.

    Edge direction, duplicate edges and self-loops are ignored. ``closure`` is the local clustering
    coefficient: the fraction of a page's neighbour pairs that are connected, or 0 if it has fewer
    than two neighbours.
    """
    pairs = graph.edges.where("src <> dst")
    edges = stage(
        pairs.selectExpr("least(src, dst) AS a", "greatest(src, dst) AS b").distinct()
    )
    degrees = measure(edges.select(F.explode(F.array("a", "b"))).groupBy("col").count())
    edges = join_unique(edges, degrees.renamed("a", "a_degree"), "a", "inner")
    edges = join_unique(
        edges, degrees.renamed("b", "b_degree"), "b", "inner", keep=stage
    )
    adjacency = measure(
        edges.groupBy(F.expr("if(a_degree <= b_degree, a, b) AS low")).agg(
            F.expr("collect_list(if(a_degree <= b_degree, b, a)) AS above")
        )
    )

    oriented = adjacency.rows.withColumn("middle", F.explode("above"))
    oriented = join_unique(
        oriented, adjacency.renamed("middle", "further"), "middle", "inner"
    )
    common_neighbours = evaluate_once(
        oriented, {"tops": F.array_intersect("above", "further")}
    )
    vertices = common_neighbours.where("size(tops) > 0").selectExpr(
        "posexplode(concat(array(low, middle), tops)) AS (corner, page)",
        "size(tops) AS found",
    )
    return (
        vertices.selectExpr(
            "page", "0L AS neighbours", "if(corner < 2, found, 1L) AS triangles"
        )
        .union(degrees.rows.selectExpr("*", "0L"))
        .union(
            graph.pairs.where("dst IS NULL OR dst = src").selectExpr("src", "0L", "0L")
        )
        .groupBy("page")
        .agg(
            F.sum("neighbours").alias("neighbours"),
            F.sum("triangles").alias("triangles"),
        )
        .selectExpr(
            "*",
            "if(neighbours < 2, 0D, 2 * triangles / neighbours / (neighbours - 1)) AS closure",
        )
    )
