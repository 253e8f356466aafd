"""Reports on a link graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkworks.functions.arithmetic import significant_digits_sort_key
from sparkworks.operators.graph import LinkGraph
from sparkworks.operators.joins import join_unique
from sparkworks.operators.pagerank import pagerank
from sparkworks.operators.paths import hops_to
from sparkworks.operators.ranking import top_k
from sparkworks.plans.sizing import small_table


def get_top_pages(graph: LinkGraph, k: int = 100, iterations: int = 3) -> DataFrame:
    """Return ``(position, page, rank, in_links)`` for the top pages with in-links, by PageRank."""
    order = [significant_digits_sort_key("rank").desc(), "page"]
    top_pages = top_k(pagerank(graph, iterations), order, k, rank="position")
    with_degrees = join_unique(graph.pages.rows, top_pages, "page", "inner")
    return with_degrees.select("position", "page", "rank", "in_links")


def compute_hops_to_most_linked(graph: LinkGraph) -> DataFrame:
    """Return ``(page, goal, hops)``: each page's distance to the page of highest in-degree."""
    target = graph.pages.rows.orderBy(F.desc("in_links"), "page").first()
    if target is None:
        return small_table(
            graph.pairs.sparkSession, [], "page bigint, goal bigint, hops int"
        )
    target_column = F.lit(target.page).cast("bigint").alias("goal")
    return hops_to(graph, target.page).select("page", target_column, "hops")
