import random
from collections import Counter

import numpy as np
import pytest

from sparkworks.llm import linking, queries
from sparkworks.llm.arrays import RaggedArray, lengths_to_offsets
from sparkworks.llm.linking import BLOCK_WEIGHT_SETTING
from sparkworks.llm.near_dedup import find_near_duplicates
from sparkworks.llm.sketches import MinHash, SetSketch, SimilarityConfig
from tests.llm.support import (
    documents,
    replace_random_words,
    generate_words,
    generate_text,
    get_shingles,
    get_expected_cluster_ids,
    with_clashing_columns,
)
from tests.support import assert_rows


def brute_force_components(texts, width):
    shingle_sets = {doc_id: get_shingles(text, width) for doc_id, text in texts.items()}
    cluster_ids = get_expected_cluster_ids(shingle_sets)
    sizes = Counter(cluster_ids.values())
    return [
        (i, len(shingle_sets[i]), root, i == root, sizes[root])
        for i, root in cluster_ids.items()
    ]


def signatures(sketch, sets):
    return sketch.signatures(
        RaggedArray(np.concatenate(sets), lengths_to_offsets(list(map(len, sets))))
    )


def generate_signature_pairs(
    sketch, num_pairs, num_left_only, num_shared, num_right_only
):
    size = num_left_only + num_shared + num_right_only
    elements = np.random.default_rng(size).integers(
        0, 2**64, (num_pairs, size), dtype=np.uint64
    )
    sides = elements[:, : num_left_only + num_shared], elements[:, num_left_only:]
    return [signatures(sketch, list(side)) for side in sides]


def test_query_matches_brute_force(spark, data_dir, sample_texts):
    expected = brute_force_components(sample_texts, 4)
    assert not all(is_canonical for _, _, _, is_canonical, _ in expected)
    assert_rows(queries.near_duplicate_components(spark, data_dir), expected)


def test_edge_case_rows_and_similarity_threshold_boundary(spark):
    long_text = generate_text(1, 100_000)
    words = generate_words(2, 104)
    texts = {
        -9: None,
        1: "",
        2: " \n",
        3: "Two\vWORDS",
        4: "two words",
        5: "words two",
        6: "two",
    }
    texts |= {
        7: "É",
        8: "é",
        9: long_text,
        10: f"new start {long_text}",
        11: f"{long_text} {generate_text(3, 30_000)}",
    }
    texts |= {12: " ".join(words), 13: " ".join(words[:84]), 14: " ".join(words[-83:])}
    texts |= {15: "a b " * 10, 16: "b a " * 500}
    docs_df = with_clashing_columns(
        documents(spark, [*texts.items(), (6, "two"), (None, "two")])
    )
    expected = brute_force_components(texts, 5)
    assert {i for i, _, _, is_canonical, _ in expected if not is_canonical} == {
        4,
        10,
        13,
        16,
    }
    assert_rows(find_near_duplicates(docs_df), expected)


def test_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).count() == 0


def test_no_edges_are_missed_in_buckets_spanning_many_blocks(spark, configure):
    configure(BLOCK_WEIGHT_SETTING, "4000")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    rng = random.Random(0)
    base_words = generate_words(1, 150)
    chain_words = generate_words(2, 400)
    # Most pairs fall just below the similarity threshold, so the few edges are easy to miss.
    variants = [
        replace_random_words(base_words, rng, rng.choice([2, 3, 3, 3]))
        for _ in range(220)
    ]
    variants += [chain_words[start : start + 100] for start in range(0, 300, 8)]
    variants += [variants[0]] * 130
    rng.shuffle(variants)
    texts = dict(enumerate(map(" ".join, variants)))
    expected = brute_force_components(texts, 5)
    assert 5 < sum(is_canonical for _, _, _, is_canonical, _ in expected) < 200
    assert_rows(find_near_duplicates(documents(spark, texts)), expected)


def test_shared_boilerplate_does_not_cause_all_pairs_comparison(
    spark, configure, monkeypatch
):
    configure(BLOCK_WEIGHT_SETTING, "4000")
    row_counts = []
    original_assign_cells = linking._deal

    def assign_cells_spy(members_df, tiling):
        cells_df = original_assign_cells(members_df, tiling)
        row_counts.append(cells_df.count())
        return cells_df

    monkeypatch.setattr(linking, "_deal", assign_cells_spy)
    texts = {
        doc_id: f"{generate_text(0, 100)} {generate_text(doc_id, 20)}"
        for doc_id in range(1, 400)
    }
    texts |= {1000 + doc_id: f"{texts[doc_id]} again" for doc_id in range(1, 400, 10)}
    texts |= {
        2000: f"{generate_text(0, 100)} {generate_text(2000, 14)}",
        2001: f"{generate_text(0, 100)} {generate_text(2001, 9)}",
    }
    assert_rows(
        find_near_duplicates(documents(spark, texts)), brute_force_components(texts, 5)
    )
    assert len(row_counts) == 3 and row_counts[2] < row_counts[1]


@pytest.mark.parametrize("sketch", [SetSketch(), MinHash()])
@pytest.mark.parametrize("shape", [(0, 4, 1), (10, 80, 10), (200, 800, 0)])
def test_pairs_at_threshold_share_lsh_band_and_pass_similarity_filter(sketch, shape):
    left, right = generate_signature_pairs(sketch, 500, *shape)
    num_bands, rows_per_band = SimilarityConfig().bands(sketch.size)
    matches = (left == right)[:, : num_bands * rows_per_band].reshape(
        -1, num_bands, rows_per_band
    )
    assert matches.mean() == pytest.approx(0.8, abs=0.01)
    assert matches.all(axis=2).mean() == pytest.approx(0.8**rows_per_band, abs=0.02)
    assert matches.all(axis=2).any(axis=1).all()
    left_size = sum(shape[:2])
    right_sizes = np.array([sum(shape[1:])])
    assert all(
        sketch.may_reach(0.8, a, left_size, b[None], right_sizes)
        for a, b in zip(left, right)
    )


def test_joint_estimate_maximises_likelihood_with_lower_variance_than_match_rate():
    sketch = SetSketch()
    sizes = np.array([55])
    grid = np.linspace(0, 0.55, 551)
    left, right = generate_signature_pairs(sketch, 300, 45, 50, 5)
    estimates = np.array(
        [sketch.estimate(a, 95, b[None], sizes) for a, b in zip(left, right)]
    )
    likelihoods = sketch.log_likelihood(grid, left[0], 95, right[:1], sizes)
    assert grid[likelihoods.argmax()] == pytest.approx(estimates[0, 0], abs=0.002)
    assert estimates.mean() == pytest.approx(0.5, abs=0.01)
    assert estimates.std() < 0.8 * (left == right).mean(axis=1).std()
    assert not sketch.may_reach(0.8, left[0], 95, right[:1], sizes)


def test_merged_registers_match_set_union_regardless_of_batch():
    sketch = SetSketch()
    elements = np.random.default_rng(0).integers(0, 2**64, 150_000, dtype=np.uint64)
    single, small, large, empty = signatures(
        sketch, [*np.split(elements, [1, 40]), elements[:0]]
    )
    assert not empty.any()
    assert np.array_equal(
        sketch.merge(single, small), signatures(sketch, [elements[:40]])[0]
    )
    assert np.array_equal(
        sketch.merge(small, large), signatures(sketch, [elements[1:]])[0]
    )


def test_rows_per_band_is_maximised_within_miss_rate():
    assert SimilarityConfig().bands(256) == (42, 6)
    assert SimilarityConfig(threshold=1).bands(16) == (1, 16)
    with pytest.raises(ValueError, match="cannot reach"):
        SimilarityConfig(threshold=0.1).bands(16)
