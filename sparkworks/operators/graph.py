"""Link graphs built from adjacency lists ``(src, targets)``.

Every target counts as a link, including duplicates and self-loops. A page may have zero or more
adjacency lists.
"""

from dataclasses import dataclass
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkworks.operators.joins import join_unique
from sparkworks.plans.sizing import MeasuredTable, measure
from sparkworks.plans.staging import keep_with_totals, stage


def links(adjacency: DataFrame) -> DataFrame:
    """Explode adjacency lists into one ``(src, dst, out_degree)`` row per link.

    ``out_degree`` is the length of the list the link came from. An empty list produces one row
    with a null ``dst``, so that its page is preserved.
    """
    return adjacency.withColumn("out_degree", F.size("targets")).select(
        "src", F.explode_outer("targets").alias("dst"), "out_degree"
    )


def link_pairs(adjacency: DataFrame) -> DataFrame:
    """Aggregate links into one ``(src, dst, links, share, degree_hash)`` row per page pair.

    Each link contributes ``1 / out_degree`` to ``share``. ``degree_hash`` summarises the same
    degrees, but is exact, unlike a floating-point sum.
    """
    return (
        links(adjacency)
        .groupBy("src", "dst")
        .agg(
            F.count("dst").alias("links"),
            F.expr("sum(try_divide(1, out_degree)) AS share"),
            F.expr("sum(hash(bigint(out_degree))) AS degree_hash"),
        )
    )


def page_degrees(pairs: DataFrame) -> DataFrame:
    """Compute each page's in- and out-degrees from the output of :func:`link_pairs`.

    Returns ``(page, out_links, in_links, linking_pages, linked_pages)``.
    """
    endpoints = pairs.selectExpr(
        "stack(2, src, links, 0L, dst, 0L, links) AS (page, out_links, in_links)"
    )
    return (
        endpoints.where(F.isnotnull("page"))
        .groupBy("page")
        .agg(
            F.sum("out_links").alias("out_links"),
            F.sum("in_links").alias("in_links"),
            F.count_if(F.col("in_links") > 0).alias("linking_pages"),
            F.count_if(F.col("out_links") > 0).alias("linked_pages"),
        )
    )


@dataclass(frozen=True)
class LinkGraph:
    """A graph that is parsed and materialized once for reuse by iterative algorithms.

    Graphs with the same links and degrees have the same ``fingerprint``.
    """

    pairs: DataFrame
    edge_count: int
    fingerprint: int

    @classmethod
    def of(cls, adjacency: DataFrame) -> Self:
        """Build a graph from adjacency lists ``(src, targets)``."""
        return cls._stored(link_pairs(adjacency))

    @classmethod
    def from_edges(cls, edges: DataFrame, pages: DataFrame | None = None) -> Self:
        """Build a graph from ``(src, dst)`` edges, treating a page's links as one adjacency list.

        ``pages`` is a single-column DataFrame of ids, used to include isolated pages.
        """
        link_counts = stage(
            edges.groupBy("src", "dst").agg(F.count("*").alias("links"))
        )
        degrees = link_counts.groupBy("src").agg(F.sum("links").alias("out_degree"))
        pairs = join_unique(link_counts, degrees, "src").selectExpr(
            *link_counts.columns,
            "links / out_degree AS share",
            "links * hash(out_degree) degree_hash"
        )
        if pages is not None:
            pairs = pairs.union(
                pages.distinct().selectExpr("*", "NULL", "0", "NULL", "hash(0L)")
            )
        return cls._stored(pairs)

    @classmethod
    def _stored(cls, pairs: DataFrame) -> Self:
        pairs, totals = keep_with_totals(
            pairs,
            lambda observed: stage(observed.drop("degree_hash")),
            edges=F.count("dst"),
            fingerprint=F.bit_xor(F.xxhash64("src", "dst", "links", "degree_hash")),
        )
        return cls(pairs, totals["edges"], totals["fingerprint"] or 0)

    @property
    def edges(self) -> DataFrame:
        """The edges as ``(src, dst, links, share)``, one row per linked pair."""
        return self.pairs.where(F.isnotnull("dst"))

    @cached_property
    def pages(self) -> MeasuredTable:
        """All pages with their degrees, counted and materialized on first access."""
        return measure(page_degrees(self.pairs))


def two_hop_audience(graph: LinkGraph, precision: int = 12) -> DataFrame:
    """Estimate how many pages can reach each page within two hops, including the page itself.

    Returns ``(page, audience)``. Each page's in-neighbours are aggregated into a HyperLogLog
    sketch, and sketches are merged along the edges. This avoids enumerating two-hop paths, whose
    number is quadratic in the degrees. A sketch has up to ``2**precision`` registers; the default
    gives a standard error of 1.6%.
    """
    self_loops = graph.pages.rows.selectExpr("page AS src", "page AS dst")
    edges = graph.edges.where("src <> dst").select("src", "dst").union(self_loops)
    sketches = (
        edges.groupBy("dst")
        .agg(F.hll_sketch_agg("src", precision))
        .toDF("src", "sketch")
    )
    return (
        join_unique(edges, sketches, "src", "inner")
        .groupBy(F.col("dst").alias("page"))
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("audience"))
    )
