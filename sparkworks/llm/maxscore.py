"""Exact top-k inner product search with MaxScore (Turtle and Flood, 1995).

Vectors are sparse and have signed integer weights. Candidates are hash-partitioned into shards and
queries into blocks, and each task searches one shard for one block using an inverted index. Each
term has an upper bound on its score contribution. Terms whose combined bounds cannot exceed the
current k-th score are *non-essential*. Only the posting lists of essential terms are traversed; the
non-essential ones are probed only while a candidate can still reach the top k. The per-shard
results are then merged.
"""

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkworks.llm.arrays import (
    RaggedArray,
    find,
    lengths_to_offsets,
    find_run_boundaries,
)
from sparkworks.llm.tables import deduplicate_by_id, store_with_metric

# Shards are searched in segments of increasing size, so a small one sets the initial threshold.
_FIRST_SEGMENT, _SEGMENT_GROWTH = 512, 8
# With fewer queries than this, building the index would dominate a task's runtime.
_MIN_BLOCK_ROWS = 64
# Queries whose scores could exceed this use Python's arbitrary-precision integers.
_MAX_SAFE_SCORE = 2.0**61
_HIT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)


def quantise(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Quantise ``(vec_id, embedding)`` to ``(vec_id, terms, weights)`` using floor(scale * x).

    Each dimension is a term. Rows with a null id, a null vector, or a null or non-finite component
    are dropped. For duplicate ids, the greatest vector is kept.
    """
    vectors = embeddings.select(
        F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    return (
        deduplicate_by_id(vectors, "vec_id", "embedding")
        .where(is_finite)
        .select(
            "vec_id",
            F.transform("embedding", lambda _, dimension: dimension).alias("terms"),
            F.transform("embedding", lambda x: F.floor(x * scale)).alias("weights"),
        )
    )


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    skip_own_id: bool = True,
    shard_rows: int = 16_384,
    block_rows: int = 8_192,
) -> DataFrame:
    """Return up to ``k`` top candidates per query as ``(query_id, rank, vec_id, score)``.

    Both inputs are ``(vec_id, terms, weights)`` as produced by :func:`quantise`: unique ids, no
    nulls, and no duplicate terms within a row. A missing term has weight 0, so vectors may differ
    in length and an empty one scores 0. Ties go to the smaller id. Scores are exact; the job fails
    if a score in a shard's top k overflows 64 bits.

    Each task holds about ``shard_rows`` candidates and ``block_rows`` queries.
    """
    if min(k, shard_rows, block_rows) < 1:
        raise ValueError("k, shard_rows and block_rows must be positive")
    columns = ["vec_id", "terms", "weights"]
    queries, query_count = store_with_metric(queries.select(columns), F.count("*"))
    candidates, candidate_count = store_with_metric(
        candidates.select(columns), F.count("*")
    )

    num_shards = max(1, math.ceil(candidate_count / shard_rows))
    target_blocks = math.ceil(
        queries.sparkSession.sparkContext.defaultParallelism / num_shards
    )
    capped_blocks = min(target_blocks, query_count // _MIN_BLOCK_ROWS)
    num_blocks = max(1, capped_blocks, math.ceil(query_count / block_rows))

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return search_shard(block, shard, k, skip_own_id)

    query_groups = _deal(queries, "block", num_blocks, "shard", num_shards).groupBy(
        "block", "shard"
    )
    candidate_groups = _deal(
        candidates, "shard", num_shards, "block", num_blocks
    ).groupBy("block", "shard")
    hits = query_groups.cogroup(candidate_groups).applyInArrow(
        search, "query_id bigint, vec_id bigint, score bigint"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _deal(
    vectors: DataFrame,
    bucket_col: str,
    num_buckets: int,
    replica_col: str,
    num_replicas: int,
) -> DataFrame:
    """Hash each vector to one ``bucket_col`` value and replicate it across ``replica_col``."""
    return vectors.withColumns(
        {
            bucket_col: F.pmod(F.xxhash64("vec_id"), num_buckets).cast("int"),
            replica_col: F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1))),
        }
    )


def search_shard(
    queries: pa.Table, shard: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    """Return each query's top ``k`` hits within one shard as ``(query_id, vec_id, score)``."""
    shard = shard.sort_by("vec_id")
    offsets = [0]
    while offsets[-1] < len(shard):
        offsets.append(max(_FIRST_SEGMENT, _SEGMENT_GROWTH * offsets[-1]))
    segments = [Segment(shard[start:end]) for start, end in pairwise(offsets)]

    hit_batches = []
    query_vectors = zip(
        _to_ragged_array(queries["terms"]).lists(),
        _to_ragged_array(queries["weights"]).lists(),
    )
    for query_id, (terms, weights) in zip(queries["vec_id"].to_pylist(), query_vectors):
        ids = scores = np.empty(0, dtype=np.int64)
        for segment in segments:
            # Ids increase across segments, so a later candidate loses a tie.
            threshold = int(scores[-1]) if len(scores) == k else None
            new_ids, new_scores = segment.above(terms, weights, threshold)
            is_eligible = (new_ids != query_id) | (not skip_own_id)
            ids = np.append(ids, new_ids[is_eligible])
            scores = np.append(scores, new_scores[is_eligible])
            top_k = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[top_k], scores[top_k]
        hits = [np.full(len(ids), query_id), ids, scores.astype(np.int64)]
        hit_batches.append(pa.record_batch(hits, _HIT_SCHEMA))
    return pa.Table.from_batches(hit_batches, _HIT_SCHEMA).combine_chunks()


class Segment:
    """An inverted index over a subset of candidates, with each term's min and max weight."""

    def __init__(self, vectors: pa.Table) -> None:
        self._ids = vectors["vec_id"].to_numpy()
        terms = _to_ragged_array(vectors["terms"])
        term_order = np.argsort(terms.values, kind="stable")
        offsets = find_run_boundaries(terms.values[term_order])
        weights = _to_ragged_array(vectors["weights"]).values[term_order]
        self._terms = terms.values[term_order[offsets[:-1]]]
        self._rows = list(RaggedArray(terms.owners[term_order], offsets).lists())
        self._weights = list(RaggedArray(weights, offsets).lists())
        # A candidate without the term counts as weight 0.
        self._highest = np.maximum.reduceat(weights, offsets[:-1]).clip(min=0)
        self._lowest = np.minimum.reduceat(weights, offsets[:-1]).clip(max=0)

    def above(
        self, terms: np.ndarray, weights: np.ndarray, to_beat: int | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and exact scores of candidates that score above ``to_beat``."""
        is_indexed, term_indices = find(self._terms, terms)
        weights = weights[is_indexed]
        max_weights = self._highest[term_indices]
        min_weights = self._lowest[term_indices]
        if (
            np.abs(weights.astype(float)) @ (max_weights - min_weights.astype(float))
            >= _MAX_SAFE_SCORE
        ):
            weights = weights.astype(object)
        upper_bounds = np.maximum(weights * max_weights, weights * min_weights)
        bound_order = np.argsort(upper_bounds)
        query_terms = list(
            zip(term_indices[bound_order].tolist(), weights[bound_order, None])
        )
        cumulative_bounds = np.cumsum(upper_bounds[bound_order])

        # Even a candidate with no matching terms beats a negative threshold.
        score_all = to_beat is None or to_beat < 0
        num_non_essential = (
            0
            if score_all
            else int(np.searchsorted(cumulative_bounds, to_beat, side="right"))
        )
        scores = self._traverse(query_terms[num_non_essential:], weights.dtype)
        # A candidate needs a positive score from the essential terms to beat the threshold.
        rows = np.flatnonzero((scores > 0) | score_all)
        scores = scores[rows]
        for i in reversed(range(num_non_essential)):
            is_competitive = scores > to_beat - cumulative_bounds[i]
            rows = rows[is_competitive]
            scores = scores[is_competitive]
            if not len(rows):
                break
            term_index, weight = query_terms[i]
            has_term, positions = find(self._rows[term_index], rows)
            scores[has_term] += weight * self._weights[term_index][positions]
        above_threshold = slice(None) if to_beat is None else scores > to_beat
        return self._ids[rows[above_threshold]], scores[above_threshold]

    def _traverse(
        self, essential_terms: list[tuple[int, np.ndarray]], dtype: np.dtype
    ) -> np.ndarray:
        """Accumulate each candidate's partial score over the essential terms' posting lists."""
        scores = np.zeros(len(self._ids), dtype)
        for term_index, weight in essential_terms:
            np.add.at(
                scores, self._rows[term_index], weight * self._weights[term_index]
            )
        return scores


def _to_ragged_array(column: pa.ChunkedArray) -> RaggedArray:
    list_array = column.combine_chunks()
    values = list_array.flatten().to_numpy().astype(np.int64, copy=False)
    return RaggedArray(
        values, lengths_to_offsets(list_array.value_lengths().to_numpy())
    )
