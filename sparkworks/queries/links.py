"""Queries on ``link_lines``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkworks.analytics import links
from sparkworks.jobs.links import rank_pages, rank_pages_resumably, read_ranks
from sparkworks.operators.components import connected_components
from sparkworks.operators.graph import (
    LinkGraph,
    link_pairs,
    page_degrees,
    two_hop_audience,
)
from sparkworks.operators.pagerank import rank_contributions, standard_pagerank
from sparkworks.operators.triangles import triangle_counts
from sparkworks.plans.staging import scratch_path
from sparkworks.queries import sql
from sparkworks.queries.tables import load_records, table_path

TABLE = "link_lines"

_GRAPH = f"""lists AS MATERIALIZED (
    SELECT ids
    FROM (SELECT list_transform({sql.words("line")}, lambda t: {sql.integer("t")}) AS ids
          FROM link_lines)
    WHERE len(ids) > 0 AND list_count(ids) = len(ids)
),
links AS MATERIALIZED (
    SELECT ids[1] AS src, unnest(ids[2:]) AS dst, len(ids) - 1 AS degree FROM lists
),
ranks_0 AS MATERIALIZED (
    SELECT page, 1 / count(*) OVER () AS rank FROM (SELECT DISTINCT unnest(ids) AS page FROM lists)
)"""


def _rank_step_sql(step: int) -> str:
    return f"""ranks_{step + 1} AS MATERIALIZED (
    SELECT page, coalesce(0.15 * rank + 0.85 * received, rank) AS rank, in_links
    FROM ranks_0 LEFT JOIN (
        SELECT dst AS page, sum(rank / degree) AS received, count(*) AS in_links
        FROM links JOIN ranks_{step} r ON src = r.page GROUP BY dst
    ) USING (page)
)"""


def _ranks_sql(iterations: int) -> str:
    return f"""
WITH {_GRAPH}, {", ".join(map(_rank_step_sql, range(iterations)))}
SELECT * FROM ranks_{iterations} WHERE in_links > 0
"""


def pagerank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three iterations of damped PageRank and write the ranks."""
    return rank_pages(spark, table_path(data_dir, TABLE), scratch_path(spark, "ranks"))


THREE_STEP_RANKS_SQL = f"SELECT page, rank FROM ({_ranks_sql(3)})"


def pagerank_from_written_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three PageRank iterations, then warm-start three more from that run's text output."""
    input_path = table_path(data_dir, TABLE)
    first_output = scratch_path(spark, "ranks")
    rank_pages(spark, input_path, first_output, on_error="drop")
    second_output = scratch_path(spark, "ranks")
    ranks_df = rank_pages(
        spark, input_path, second_output, on_error="drop", start_path=first_output
    )
    return (
        read_ranks(spark, first_output)
        .toDF("page", "start_rank")
        .join(ranks_df, "page")
    )


CONTINUED_RANKS_SQL = f"""
SELECT page, earlier.rank AS start_rank, later.rank
FROM ({_ranks_sql(3)}) earlier JOIN ({_ranks_sql(6)}) later USING (page)
"""


def pagerank_resumable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ten PageRank iterations in two runs, resuming from the state saved after the fifth."""
    input_path = table_path(data_dir, TABLE)
    state_path = scratch_path(spark, "ranks")
    rank_pages_resumably(spark, input_path, state_path, iterations=5, on_error="drop")
    return rank_pages_resumably(
        spark, input_path, state_path, iterations=10, on_error="drop"
    )


TEN_STEP_RANKS_SQL = f"SELECT page, rank FROM ({_ranks_sql(10)})"


def pagerank_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run PageRank on all pages until convergence, redistributing the rank of dangling nodes."""
    ranks_df, iterations = standard_pagerank(_load_graph(spark, data_dir))
    return ranks_df.withColumn("rounds", F.lit(iterations))


def top_ranked_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 pages by PageRank with their in-degrees."""
    return links.get_top_pages(_load_graph(spark, data_dir))


TOP_PAGES_SQL = f"""
SELECT (row_number() OVER (ORDER BY printf('%.8e', rank)::DOUBLE DESC, page))::INTEGER AS position,
       page, rank, in_links
FROM ({_ranks_sql(3)}) QUALIFY position <= 100
"""


def link_rank_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each edge's rank contribution in the first PageRank iteration."""
    return rank_contributions(_load_graph(spark, data_dir))


RANK_CONTRIBUTIONS_SQL = f"""
WITH {_GRAPH}
SELECT src, dst, count(*) AS links, sum(rank / degree) AS contribution
FROM links JOIN ranks_0 ON src = page GROUP BY src, dst
"""


def page_link_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the in-degree and out-degree of every page, including dangling and orphan pages."""
    return page_degrees(link_pairs(load_records(spark, data_dir, TABLE))).drop(
        "linked_pages"
    )


PAGE_DEGREES_SQL = f"""
WITH {_GRAPH},
sent AS (SELECT src AS page, count(*) AS outgoing FROM links GROUP BY src),
received AS (
    SELECT dst AS page, count(*) AS incoming, count(DISTINCT src) AS sources FROM links GROUP BY dst
)
SELECT page, coalesce(outgoing, 0) AS out_links, coalesce(incoming, 0) AS in_links,
       coalesce(sources, 0) AS linking_pages
FROM ranks_0 LEFT JOIN sent USING (page) LEFT JOIN received USING (page)
"""


def page_triangle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count triangles per page to distinguish densely connected sites from hubs."""
    return triangle_counts(_load_graph(spark, data_dir))


TRIANGLE_COUNTS_SQL = f"""
WITH {_GRAPH},
sides AS MATERIALIZED (
    SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM links WHERE src <> dst
),
ends AS (SELECT page, count(*) AS n FROM (SELECT unnest([a, b]) AS page FROM sides) GROUP BY page),
corners AS (
    SELECT page, count(*) AS t
    FROM (SELECT unnest([x.a, x.b, y.b]) AS page
          FROM sides x JOIN sides y ON y.a = x.b JOIN sides z ON z.a = x.a AND z.b = y.b)
    GROUP BY page
)
SELECT page, coalesce(n, 0) AS neighbours, coalesce(t, 0) AS triangles,
       coalesce(t / (n * (n - 1) / 2), 0) AS closure
FROM ranks_0 LEFT JOIN ends USING (page) LEFT JOIN corners USING (page)
"""


def link_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the link graph."""
    return connected_components(_load_graph(spark, data_dir))


def hops_to_most_linked_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hop distance from each page to the most linked page."""
    return links.compute_hops_to_most_linked(_load_graph(spark, data_dir))


def approx_two_hop_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many pages can reach each page within two hops."""
    return two_hop_audience(_load_graph(spark, data_dir))


def _load_graph(spark: SparkSession, data_dir: str) -> LinkGraph:
    return LinkGraph.of(load_records(spark, data_dir, TABLE))
