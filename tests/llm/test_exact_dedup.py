import random
from collections import defaultdict

import numpy as np
import pyarrow as pa

from sparkworks.llm import exact_dedup, queries
from sparkworks.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    find_first_occurrences,
)
from tests.llm.support import documents, generate_text, with_clashing_columns
from tests.support import assert_matches_sql, assert_rows


def get_expected_duplicate_groups(texts):
    ids_by_text = defaultdict(list)
    for doc_id, text in texts.items():
        ids_by_text[text or ""].append(doc_id)
    return [
        (i, max(ids), len(ids), i == max(ids))
        for ids in ids_by_text.values()
        for i in ids
    ]


def test_query_matches_reference_sql(spark, data_dir):
    result_df = queries.exact_duplicate_groups(spark, data_dir)
    assert_matches_sql(result_df, queries.EXACT_DUPLICATE_GROUPS_SQL, data_dir)


def test_edge_case_rows(spark):
    long_text = generate_text(1, 200_000)
    texts = {
        -5: None,
        1: "",
        2: "a",
        3: "A",
        4: "a ",
        5: "a",
        6: long_text,
        7: long_text + ".",
        8: long_text,
    }
    docs_df = with_clashing_columns(
        documents(spark, [*texts.items(), (5, "a"), (None, "a")])
    )
    assert_rows(find_exact_duplicates(docs_df), get_expected_duplicate_groups(texts))
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert_rows(deduped_df.select("doc_id"), [(1,), (3,), (4,), (5,), (7,), (8,)])


def test_empty_input(spark):
    assert find_exact_duplicates(documents(spark, [])).count() == 0


def test_oversized_buckets_are_recursively_repartitioned(spark, monkeypatch):
    depths = []
    original_resolve = exact_dedup._resolve

    def resolve_spy(collapsed_df, bucket_bytes, depth):
        depths.append(depth)
        return original_resolve(collapsed_df, bucket_bytes, depth)

    monkeypatch.setattr(exact_dedup, "_resolve", resolve_spy)
    rng = random.Random(0)
    texts = {
        i: "hot" * 100 if i % 3 else f"text {rng.randrange(60)}" for i in range(600)
    }
    result_df = find_exact_duplicates(
        documents(spark, texts).repartition(8), bucket_bytes=300
    )
    assert_rows(result_df, get_expected_duplicate_groups(texts))
    assert max(depths) >= 2


def test_hash_collisions_do_not_merge_distinct_texts(monkeypatch):
    monkeypatch.setattr(
        exact_dedup, "hash_strings", lambda texts: np.full(len(texts), 11)
    )
    assert find_first_occurrences(pa.array(["a", "b", "a", "", "b", ""])) == [
        0,
        1,
        0,
        3,
        1,
        3,
    ]
