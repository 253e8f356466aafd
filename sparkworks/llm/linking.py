"""Near-duplicate clustering using LSH banding, candidate verification and connected components.

Texts with identical shingle sets are deduplicated first. Texts whose signatures match in a band
share a bucket, whose *leader* is its smallest id. All buckets with the same leader form a *group*,
so every candidate pair belongs to some group. Candidate pairs are never materialized. Instead, the
texts in a group are compared in *cells* of bounded size, which emit only the edges needed to
connect them. There are three passes, each limited to groups that still span multiple components:

1. Each text is assigned to its first group only. This shuffles it once and resolves nearly all
   groups.
2. Each text is assigned to all its groups. Large groups are split into blocks, and as in the first
   pass each block is compared only with itself and its neighbours. This connects a large cluster of
   near-duplicates in linear time.
3. In large groups, texts outside the main *class* are compared with all others. A class is either a
   component or the set of texts with too many unique shingles to match one another, such as pages
   that share a template. No edge is missed, and the cost is the number of texts outside the main
   class times the group size.
"""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkworks.llm.cells import (
    LINK_SCHEMA,
    SHINGLE_SCHEMA,
    SKETCH_SCHEMA,
    link_cells,
    list_shingles,
    sketch_texts,
)
from sparkworks.llm.sketches import SimilarityConfig, Sketch
from sparkworks.llm.tables import SkewAwareAggregate, store, store_with_metric
from sparkworks.operators.components import component_labels
from sparkworks.plans.staging import release_stage

logger = logging.getLogger(__name__)

# Target weight per block. A text's weight is its shingle count plus a constant for its signature.
BLOCK_WEIGHT_SETTING = "spark.sparkworks.llm.blockWeight"
_DEFAULT_BLOCK_WEIGHT = 250_000
_TEXT_WEIGHT = 256
_BYTES_PER_VALUE = 2
# A distributed count of a text's shingles costs about as much as replicating it to this many cells.
_OUTER_BLOCK_THRESHOLD = 8

# Returns a group member's own block and the blocks it must be compared with.
Tiling = Callable[[], tuple[Column, Column]]


def link_similar_texts(
    texts: DataFrame, sketch: Sketch, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``(id, size, label)`` for ``(id, text)`` rows with unique ids and no nulls.

    Texts connected by a path of verified edges share a label, which is the id of one of them.
    ``size`` is the number of distinct shingles; a text with no shingles is never linked. The input
    is scanned twice.
    """
    texts = texts.select("id", "text")
    sketches = store(
        texts.mapInArrow(partial(sketch_texts, sketch, similarity), SKETCH_SCHEMA)
    )
    shingle_sets = store(
        sketches.where("size > 0")
        .groupBy("digest", "size")
        .agg(
            F.min("id").alias("id"),
            F.count("*").alias("members"),
            F.any_value("signature").alias("signature"),
        )
    )
    digests = store(sketches.drop("signature"))
    release_stage(sketches)
    labels = _label_sets(shingle_sets, texts, sketch, similarity)

    digest_labels = shingle_sets.join(labels, "id", "left").where(
        "members > 1 OR label IS NOT NULL"
    )
    digest_labels = SkewAwareAggregate.of(
        digest_labels.selectExpr("digest", "members", "coalesce(label, id) AS label")
    )
    labelled = digest_labels.join(digests.where("size > 0"), spread_by="id", how="left")
    result = store(
        labelled.selectExpr("id", "size", "coalesce(label, id) AS label").union(
            digests.where("size = 0").select("id", "size", "id")
        )
    )
    release_stage(digests, shingle_sets)
    return result


def _label_sets(
    shingle_sets: DataFrame,
    texts: DataFrame,
    sketch: Sketch,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return ``(id, label)`` for the distinct shingle sets that have at least one edge."""
    members = _find_lsh_group_members(shingle_sets, *similarity.bands(sketch.size))
    first_groups = store(
        members.groupBy("id", "weight").agg(F.min("leader").alias("leader"))
    )
    signatures = shingle_sets.select("id", "signature").join(
        first_groups.hint("merge"), "id", "left_semi"
    )
    contents = store(texts.join(signatures, "id"))

    graph = _LinkGraph(contents, sketch, similarity)
    graph.compare(graph.classify(first_groups), _tile_neighbouring_blocks)
    large_groups = graph.compare(
        graph.classify(members), _tile_neighbouring_blocks
    ).where("blocks > 1")
    if max_outer_blocks := large_groups.agg(F.max("outer_blocks")).first()[0]:
        unresolved = graph.classify(members.join(large_groups, "leader", "left_semi"))
        if max_outer_blocks > _OUTER_BLOCK_THRESHOLD:
            unresolved = graph.set_loners_apart(unresolved)
        graph.compare(unresolved, _tile_outer_blocks)
    release_stage(members, first_groups, contents)
    return graph.labels


def _find_lsh_group_members(
    shingle_sets: DataFrame, bands: int, rows: int
) -> DataFrame:
    """Return ``(leader, id, weight)`` for each shingle set in each group with multiple members."""
    band_bytes = rows * _BYTES_PER_VALUE
    band_values = F.substring("signature", F.col("band") * band_bytes + 1, band_bytes)
    banded = shingle_sets.withColumn(
        "band", F.explode(F.lit(list(range(bands))))
    ).select(
        F.xxhash64("band", band_values).alias("bucket"),
        "id",
        (F.col("size") + _TEXT_WEIGHT).alias("weight"),
    )
    buckets = banded.groupBy("bucket").agg(
        F.min("id").alias("leader"), F.count("*").alias("members")
    )
    candidates = SkewAwareAggregate.of(buckets.where("members > 1")).join(
        banded, spread_by="id"
    )
    return store(candidates.select("leader", "id", "weight").distinct())


class _LinkGraph:
    """The similarity edges found so far, and their connected component labels."""

    def __init__(
        self, contents: DataFrame, sketch: Sketch, similarity: SimilarityConfig
    ) -> None:
        spark = contents.sparkSession
        self._contents = contents
        self._similarity = similarity
        self._link = partial(link_cells, sketch, similarity)
        self._block_weight = int(
            spark.conf.get(BLOCK_WEIGHT_SETTING, str(_DEFAULT_BLOCK_WEIGHT))
        )
        self._edges = contents.limit(0).selectExpr("id AS src", "id AS dst")
        self._edge_count = 0
        self.labels = self._edges.toDF("id", "label")

    def classify(self, members: DataFrame) -> DataFrame:
        """Add ``label`` and ``class`` columns. Members of the same class need not be compared."""
        labelled = members.join(self.labels, "id", "left")
        return labelled.withColumns(
            dict.fromkeys(("label", "class"), F.coalesce("label", "id"))
        )

    def compare(self, members: DataFrame, tiling: Tiling) -> DataFrame:
        """Add the edges found within groups that have multiple classes, and return those groups."""
        groups = SkewAwareAggregate.of(self._open_groups(members))
        logger.info("%d groups have more than one class", groups.keys)
        if not groups.keys:
            return groups.rows

        cells = _deal(
            groups.join(members, spread_by="id").join(self._contents, "id"), tiling
        )
        edges, edge_count = store_with_metric(
            cells.mapInArrow(self._link, LINK_SCHEMA), F.count("*")
        )
        if edge_count:
            self._edges, self._edge_count = (
                self._edges.union(edges),
                self._edge_count + edge_count,
            )
            self.labels = component_labels(self._edges, self._edge_count).toDF(
                "id", "label"
            )
        return groups.rows

    def set_loners_apart(self, members: DataFrame) -> DataFrame:
        """Drop members that cannot gain an edge, and set ``class`` to null for low-overlap texts.

        A text's *private* shingles occur in no other component, so they contribute to the union but
        never to the intersection. A low-overlap text would fall below the similarity threshold if
        its private shingles were counted twice, so two such texts cannot match each other.
        """
        members = store(members)
        texts = members.select("id", "label").distinct().join(self._contents, "id")
        shingles = store(
            texts.mapInArrow(partial(list_shingles, self._similarity), SHINGLE_SCHEMA)
        )
        shingle_stats = shingles.groupBy("shingle").agg(
            F.count("*").alias("members"),
            (F.min("label") == F.max("label")).alias("is_private"),
        )
        text_stats = (
            SkewAwareAggregate.of(shingle_stats)
            .join(shingles, spread_by="id")
            .groupBy("id")
        )
        text_stats = text_stats.agg(
            F.count("*").alias("size"), F.count_if("is_private").alias("private")
        )
        shared_count = F.expr("size - private")
        can_match = self._similarity.is_reached(shared_count, F.col("size"))
        has_high_overlap = self._similarity.is_reached(
            shared_count, F.expr("size + private")
        )
        candidates = members.join(text_stats.where(can_match), "id")
        result = store(
            candidates.withColumn("class", F.when(has_high_overlap, F.col("label")))
        )
        release_stage(shingles, members)
        return result

    def _open_groups(self, members: DataFrame) -> DataFrame:
        # Cap the weight: a very large text cannot be split, and the extra empty blocks would only
        # increase its replication.
        capped_weight = F.least("weight", F.lit(self._block_weight / 2))
        class_stats = members.groupBy("leader", "class").agg(
            F.sum(capped_weight).alias("weight"), F.count("*").alias("members")
        )
        outer_weight = F.sum("weight") - F.max("weight")
        return (
            class_stats.groupBy("leader")
            .agg(
                F.sum("members").alias("members"),
                F.max_by("class", "weight").alias("main_class"),
                F.ceil(F.sum("weight") / self._block_weight).alias("blocks"),
                F.ceil(outer_weight / self._block_weight).alias("outer_blocks"),
            )
            .where("outer_blocks > 0")
        )


def _tile_neighbouring_blocks() -> tuple[Column, Column]:
    block = F.pmod(F.xxhash64("id"), "blocks")
    last_block = F.col("blocks") - 1
    return block, F.sequence(
        F.greatest(block - 1, F.lit(0)), F.least(block + 1, last_block)
    )


def _tile_outer_blocks() -> tuple[Column, Column]:
    """Pair outer blocks with all blocks, and main-class blocks with outer blocks only.

    Outer blocks hold the texts outside the main class and are numbered first.
    """
    is_main = F.col("class").eqNullSafe(F.col("main_class"))
    outer_blocks = F.col("outer_blocks")
    block = F.when(is_main, outer_blocks + F.pmod(F.xxhash64("id"), "blocks"))
    num_partners = F.when(is_main, outer_blocks).otherwise(
        outer_blocks + F.col("blocks")
    )
    return block.otherwise(F.pmod(F.xxhash64("id"), outer_blocks)), F.sequence(
        F.lit(0), num_partners - 1
    )


def _deal(members: DataFrame, tiling: Tiling) -> DataFrame:
    """Replicate each member to one cell per partner block, then repartition and sort by cell."""
    block, partner_blocks = tiling()
    partner = F.col("partner")
    cell = F.xxhash64("leader", F.least(block, partner), F.greatest(block, partner))
    side = F.signum(block - partner).cast("int")
    return (
        members.withColumn("partner", F.explode(partner_blocks))
        .select(cell.alias("cell"), side.alias("side"), "label", "signature", "text")
        .repartition("cell")
        .sortWithinPartitions("cell")
    )
