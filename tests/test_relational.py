import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sparkworks.operators import relational
from sparkworks.operators.ranking import sort_by_rank_desc, top_k, top_k_per_group
from sparkworks.plans.ordered_groups import OrderedGroups
from sparkworks.plans.sizing import small_table
from tests.support import assert_rows, get_largest_partition_share, get_executed_plan


@pytest.fixture(scope="module")
def skewed():
    """Return ``(key, step, value)`` rows: about a third share a hot key, a third have null keys."""
    rng = random.Random(3)
    keys = ["hot"] * 30 + [None] * 30 + [f"k{i}" for i in range(30)]
    steps = rng.sample(range(9999), 1500)
    return [(rng.choice(keys), step, rng.randrange(-1, 2)) for step in steps]


@pytest.fixture
def skewed_frame(spark, skewed):
    return small_table(spark, skewed, "key string, step bigint, value bigint")


def test_selection_is_inclusive_and_keeps_duplicates(spark):
    df = small_table(
        spark, [("a", 5), ("a", 5), ("b", 4), ("c", None)], "id string, pay int"
    )
    assert_rows(relational.filter_at_least(df, "pay", 5), [("a", 5), ("a", 5)])
    assert_rows(
        relational.select_project(df, F.col("pay") < 5, ["pay", "id"]), [(4, "b")]
    )


def test_short_records_are_dropped(spark):
    df = small_table(
        spark, [(["a", "b"],), (["a", ""],), (["a"],), (None,)], "f array<string>"
    )
    assert_rows(relational.drop_short_records(df, "f", 2), [(["a", "b"],)])


def test_explode_values_drops_empty_values_before_trimming(spark):
    df = small_table(spark, [("People & Blogs&& ",)], "list string")
    exploded_df = relational.explode_values(df, "list", "&", "value", trimmed=True)
    assert_rows(exploded_df.select("value"), [("People",), ("Blogs",), ("",)])


def test_tagged_union_matches_columns_by_name(spark):
    left_df = small_table(spark, [(1, 2)], "a int, b int")
    right_df = small_table(spark, [(3,)], "b int")
    assert_rows(
        relational.tagged_union({"L": left_df, "R": right_df}),
        [(1, 2, "L"), (None, 3, "R")],
    )


def test_keys_sort_numerically_or_lexicographically(spark):
    df = small_table(spark, [(10, 0), (2, 0), (1, 5)], "i int, j int")
    assert relational.sort_by_key(df, ["i", "j"]).collect() == [(1, 5), (2, 0), (10, 0)]
    assert relational.sort_by_key(df, ["i", "j"], True).collect() == [
        (1, 5),
        (10, 0),
        (2, 0),
    ]


def test_secondary_sort_orders_within_each_key(skewed, skewed_frame):
    sorted_df = relational.secondary_sort(skewed_frame, ["key"], [F.desc("step")])
    assert sorted_df.collect() == sorted(
        skewed, key=lambda row: (row[0] or "", -row[1])
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_ordered_groups_match_python_reference(skewed, skewed_frame, any_size, keys):
    expected = []
    totals = Counter()
    previous = {}
    change_counts = Counter()
    for key, step, value in sorted(skewed, key=lambda row: row[1]):
        group = key if keys else "all"
        if value != previous.get(group):
            change_counts[group] += 1
            expected.append(
                (
                    key,
                    step,
                    value,
                    totals[group],
                    previous.get(group),
                    change_counts[group],
                )
            )
        totals[group] += value
        previous[group] = value

    groups = (
        OrderedGroups.of(skewed_frame, keys, ["step"])
        .with_total_before("total", "value")
        .with_previous("previous", "value")
        .where(F.expr("value IS DISTINCT FROM previous"))
        .with_position("position")
    )
    assert_rows(groups.rows, expected)


def test_hot_key_is_split_across_partitions(skewed_frame, as_if_huge, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.shuffle.partitions", "32")
    numbered_df = relational.with_position(skewed_frame, ["key"], ["step"]).where(
        "position > 0"
    )
    assert get_largest_partition_share(numbered_df) < 0.15


def test_plan_stays_small_when_group_spans_many_partitions(
    skewed_frame, as_if_huge, configure
):
    def get_plan_length(num_partitions):
        configure("spark.sql.shuffle.partitions", num_partitions)
        return len(
            get_executed_plan(relational.with_position(skewed_frame, ["key"], ["step"]))
        )

    assert get_plan_length("128") < 3 * get_plan_length("2")


def test_top_k_with_and_without_duplicates(spark):
    df = small_table(
        spark, [(3, 50), (3, 50), (5, 42), (4, 42), (1, None)], "id int, pay int"
    )
    order_by = [F.desc("pay"), "id"]
    with_duplicates_df = top_k(df, order_by)
    distinct_df = top_k(df, order_by, distinct=True)
    assert [row.id for row in sort_by_rank_desc(with_duplicates_df).collect()] == [
        4,
        3,
        3,
    ]
    assert [row.id for row in sort_by_rank_desc(distinct_df).collect()] == [5, 4, 3]
    assert top_k(df, order_by, k=9, distinct=True).count() == 4


def test_distinct_top_k_handles_many_duplicates(spark):
    df = small_table(spark, [(9,)] * 500 + [(1,), (2,), (3,)], "pay int")
    assert_rows(top_k(df, [F.desc("pay")], distinct=True), [(1, 9), (2, 3), (3, 2)])


@pytest.mark.parametrize("optimizer_threshold", ["1000", "1"])
def test_top_k_per_group(skewed, skewed_frame, configure, optimizer_threshold):
    configure("spark.sql.optimizer.windowGroupLimitThreshold", optimizer_threshold)
    rank_by_key, expected = Counter(), []
    for row in sorted(skewed, key=lambda row: -row[1]):
        rank_by_key[row[0]] += 1
        if rank_by_key[row[0]] <= 2:
            expected.append((*row, rank_by_key[row[0]]))
    assert_rows(top_k_per_group(skewed_frame, ["key"], [F.desc("step")], 2), expected)


def test_k_must_be_positive(skewed_frame):
    with pytest.raises(ValueError, match="at least 1"):
        top_k(skewed_frame, ["step"], 0)
