import math

import numpy as np
import pyarrow as pa
import pytest

from sparkworks.llm import queries
from sparkworks.llm.maxscore import Segment, quantise, search_shard, top_k_search
from sparkworks.plans.sizing import small_table
from tests.llm.support import with_clashing_columns
from tests.support import assert_matches_sql, assert_rows


def embeddings(spark, rows):
    return small_table(spark, rows, "vec_id bigint, embedding array<float>")


def to_sparse_table(matrix):
    terms = [np.flatnonzero(row) for row in matrix]
    weights = [row[indices] for row, indices in zip(matrix, terms)]
    return pa.table(
        {"vec_id": np.arange(len(matrix)), "terms": terms, "weights": weights}
    )


def brute_force_top_k(matrix, query_ids, k):
    for query_id in query_ids:
        scores = (matrix @ matrix[query_id]).tolist()
        ranked = sorted((-score, i) for i, score in enumerate(scores) if i != query_id)
        yield from (
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(ranked[:k], 1)
        )


def test_query_matches_reference_sql(spark, data_dir):
    result_df = queries.nearest_embeddings(spark, data_dir)
    assert_matches_sql(result_df, queries.NEAREST_EMBEDDINGS_SQL, data_dir)


@pytest.mark.parametrize(
    ("low", "high", "density", "k"),
    [
        (-99, 99, 1, 10),
        (-1, 1, 1, 10),
        (1, 50, 0.1, 10),
        (-9, 9, 0.002, 10),
        (-9, 9, 0.5, 500),
    ],
)
def test_search_shard_returns_exact_top_k_with_ties_zeros_and_negatives(
    low, high, density, k
):
    rng = np.random.default_rng(0)
    matrix = rng.integers(low, high + 1, (5000, 24)) * (
        rng.random((5000, 24)) < density
    )
    table = to_sparse_table(matrix)
    query_ids = list(range(0, 5000, 170))
    actual = search_shard(
        table.take(query_ids), table.take(rng.permutation(5000)), k, True
    )
    expected = [
        (query_id, i, score)
        for query_id, _, i, score in brute_force_top_k(matrix, query_ids, k)
    ]
    assert [tuple(row.values()) for row in actual.to_pylist()] == expected


def test_non_essential_terms_are_not_traversed(monkeypatch):
    traversed = []
    original_traverse = Segment._traverse

    def traverse_spy(segment, essential, dtype):
        traversed.extend(posting for posting, _ in essential)
        return original_traverse(segment, essential, dtype)

    monkeypatch.setattr(Segment, "_traverse", traverse_spy)
    segment = Segment(to_sparse_table(np.array([[1, 2, 0], [1, 1, 90], [2, 0, 40]])))
    ids, scores = segment.above(np.arange(3), np.ones(3, dtype=np.int64), to_beat=41)
    assert (traversed, ids.tolist(), scores.tolist()) == ([2], [1, 2], [92, 42])


def test_int64_overflow_is_exact_in_partial_sums_and_raises_in_final_scores():
    matrix = np.random.default_rng(2).integers(-9, 9, (700, 3)).astype(object)
    matrix[0], matrix[600] = (2**40, 2**40, 1), (2**40, 99 - 2**40, 1)
    table = to_sparse_table(matrix.astype(np.int64))
    actual = search_shard(table[:1], table, 3, skip_own_id=True)
    assert actual["score"].to_pylist() == [
        score for *_, score in brute_force_top_k(matrix, [0], 3)
    ]
    with pytest.raises(OverflowError):
        search_shard(table[:1], table, 3, skip_own_id=False)


def test_search_across_shards_and_blocks_matches_brute_force(spark):
    matrix = np.random.default_rng(1).integers(-2, 3, (900, 6))
    matrix[::3] = matrix[0]
    vectors_df = quantise(embeddings(spark, enumerate((matrix / 1024).tolist())))
    result_df = top_k_search(
        vectors_df.where("vec_id % 100 = 0"), vectors_df, shard_rows=200, block_rows=4
    )
    assert_rows(result_df, brute_force_top_k(matrix, range(0, 900, 100), 10))


def test_edge_case_rows(spark):
    valid = [
        (-100, [1.0, -0.0001]),
        (1, [0.5]),
        (2, []),
        (3, [-1.0, 1.0, 7.0] + [1.0] * 20_000),
    ]
    invalid = [
        (0, None),
        (4, [1.0, None]),
        (5, [math.nan]),
        (6, [-math.inf]),
        (None, [1.0]),
    ]
    vectors_df = quantise(
        with_clashing_columns(embeddings(spark, [*valid, valid[1], *invalid]))
    )
    expected = [(-100, 1, 1, 1024 * 512), (-100, 2, 2, 0), (-100, 3, 3, -1024 * 1025)]
    assert_rows(
        top_k_search(vectors_df.where("vec_id % 100 = 0"), vectors_df), expected
    )


def test_no_queries_or_no_candidates(spark):
    single_df = quantise(embeddings(spark, [(1, [1.0])]))
    empty_df = quantise(embeddings(spark, []))
    assert (
        top_k_search(empty_df, single_df).count()
        == top_k_search(single_df, empty_df).count()
        == 0
    )
    assert_rows(
        top_k_search(single_df, single_df, skip_own_id=False), [(1, 1, 1, 1024**2)]
    )
