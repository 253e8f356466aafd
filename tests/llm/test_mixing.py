import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle

import pytest

from sparkworks.llm import queries
from sparkworks.llm.mixing import (
    apply_mix,
    plan_mix,
    weights_by_name,
    round_robin_weights,
)
from tests.llm.support import documents, with_clashing_columns, split_words
from tests.support import (
    assert_rows,
    get_largest_partition_share,
    get_executed_plan,
    collect_sorted_rows,
)


def compute_exact_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    uncapped = dict(zip(sorted_sources, cycle((5, 2, 1))))
    targets = {}
    while True:
        scale = Fraction(
            sum(sizes.values()) - sum(targets.values()), sum(uncapped.values())
        )
        over_cap = [
            source
            for source, weight in uncapped.items()
            if scale * weight > 3 * sizes[source]
        ]
        if not over_cap:
            return targets | {
                source: scale * weight for source, weight in uncapped.items()
            }
        for source in over_cap:
            targets[source] = 3 * sizes[source]
            del uncapped[source]


def assert_meets_targets(plan_rows, input_rows):
    sizes = {doc_id: len(split_words(text)) for doc_id, text, *_ in input_rows}
    assert sorted((row.doc_id, row.size) for row in plan_rows) == sorted(sizes.items())
    rows_by_source = defaultdict(list)
    for row in plan_rows:
        rows_by_source[row.source].append(row)
    totals = {
        source: sum(row.size for row in group)
        for source, group in rows_by_source.items()
    }
    for source, target in compute_exact_targets(totals).items():
        group = rows_by_source[source]
        assert all(row.source_size == totals[source] for row in group)
        assert all(row.target == pytest.approx(target) for row in group)
        sampled_size = sum(row.size * row.copies for row in group)
        assert abs(sampled_size - target) <= max(row.size for row in group) / 2
        assert max(row.copies for row in group) <= min(
            3, 1 + min(row.copies for row in group)
        )


@pytest.fixture(scope="module")
def uneven_rows():
    rng = random.Random(1)
    counts = {"a": 3, "B": 600, "é": 40, "": 70, "￿": 12, "🌾": 200, None: 30}
    sources = [source for source, count in counts.items() for _ in range(count)]
    return [
        (i, "w\v" * rng.randrange(40), None, source) for i, source in enumerate(sources)
    ]


def test_query_meets_source_targets(spark, data_dir, sample_documents):
    plan_rows = queries.source_mix(spark, data_dir).collect()
    assert_meets_targets(plan_rows, sample_documents)
    assert all(row.taken == row.size * row.copies for row in plan_rows)


def test_edge_case_rows_and_iterative_source_capping(spark, uneven_rows, any_size):
    rows = [
        *uneven_rows,
        (-1, None, None, "mute"),
        (-2, "", None, "a"),
        (-3, "w " * 50_000),
    ]
    docs_df = with_clashing_columns(documents(spark, [*rows, rows[0], (None, "w w")]))
    plan_df = plan_mix(docs_df, round_robin_weights((5, 2, 1)))
    assert_meets_targets(plan_df.collect(), rows)
    mixed_df = apply_mix(docs_df, plan_df)
    assert mixed_df.dtypes == docs_df.dtypes
    copy_counts = Counter(row.doc_id for row in mixed_df.select("doc_id").collect())
    assert copy_counts == Counter({row.doc_id: row.copies for row in plan_df.collect()})


def test_empty_input(spark):
    assert plan_mix(documents(spark, []), round_robin_weights((1,))).count() == 0


def test_sampling_is_deterministic_per_seed_and_avoids_skew(
    spark, uneven_rows, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    docs_df = documents(spark, uneven_rows)
    weight_fn = round_robin_weights((5, 2, 1))
    plan_df = plan_mix(docs_df, weight_fn)
    assert get_largest_partition_share(plan_df) < 0.4
    assert "Python" not in get_executed_plan(
        plan_df
    ) and "Arrow" not in get_executed_plan(plan_df)
    baseline_rows = collect_sorted_rows(plan_df)
    configure("spark.sql.shuffle.partitions", "3")
    assert (
        collect_sorted_rows(plan_mix(docs_df.repartition(5), weight_fn))
        == baseline_rows
    )
    assert collect_sorted_rows(plan_mix(docs_df, weight_fn, seed=1)) != baseline_rows


def test_budget_exceeding_all_caps_is_partly_unused(spark):
    docs_df = documents(
        spark, [(1, "w w", None, "a"), (2, "w", None, None), (3, "w", None, "other")]
    )
    plan_df = plan_mix(
        docs_df, weights_by_name({"a": 1, None: 9}), share=10, max_epochs=2
    )
    assert_rows(
        plan_df.select("doc_id", "target", "copies"),
        [(1, 4.0, 2), (2, 2.0, 2), (3, 0.0, 0)],
    )


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="not negative"):
        weights_by_name({"a": -1})
