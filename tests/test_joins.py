import pytest

from sparkworks.operators.joins import all_joins, equi_join, last_per_key, lookup_join
from sparkworks.plans.sizing import small_table
from tests.support import assert_rows, get_largest_partition_share, get_executed_plan

# Covers keys that are hot on both sides or on one side, unmatched hot keys, and null keys.
LEFT_KEY_COUNTS = {
    "both": 30,
    "left": 150,
    "right": 1,
    "only_left": 150,
    None: 90,
    "a": 2,
    "b": 1,
}
RIGHT_KEY_COUNTS = {
    "both": 30,
    "left": 2,
    "right": 150,
    "only_right": 150,
    None: 90,
    "a": 2,
    "c": 1,
}
LEFT_ROWS = [
    (key, i % 40) for key, count in LEFT_KEY_COUNTS.items() for i in range(count)
]
RIGHT_ROWS = [
    (key, i % 40) for key, count in RIGHT_KEY_COUNTS.items() for i in range(count)
]


def nested_loop_join(how):
    rows = [
        (key, a, b)
        for key, a in LEFT_ROWS
        for right_key, b in RIGHT_ROWS
        if key and key == right_key
    ]
    matched_keys = {key for key, *_ in rows}
    if how in ("left", "full"):
        rows += [(key, a, None) for key, a in LEFT_ROWS if key not in matched_keys]
    if how in ("right", "full"):
        rows += [(key, None, b) for key, b in RIGHT_ROWS if key not in matched_keys]
    return rows


@pytest.fixture
def sides(spark):
    return small_table(spark, LEFT_ROWS, "k string, a int"), small_table(
        spark, RIGHT_ROWS, "k string, b int"
    )


@pytest.fixture
def codes(spark):
    rows = [
        ("K", "kitchen", 1),
        ("T", "toys", 2),
        ("T", "games", 3),
        ("G", "garden", 4),
    ]
    return small_table(spark, rows, "code string, name string, line int")


@pytest.mark.parametrize("how", ["inner", "left", "right", "full"])
def test_equi_join_matches_nested_loop_join(sides, any_size, how):
    assert_rows(equi_join(*sides, "k", how), nested_loop_join(how))


def test_all_joins_match_nested_loop_join(sides, as_if_huge):
    for how, joined_df in all_joins(*sides, "k").items():
        assert_rows(joined_df, nested_loop_join(how))


@pytest.mark.parametrize(
    "payload", ["id", "0"], ids=["different rows", "identical rows"]
)
def test_hot_key_is_split_across_partitions(spark, as_if_huge, configure, payload):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.shuffle.partitions", "32")
    facts_df = spark.range(0, 9000, 1, 16).selectExpr(
        "if(id % 3 = 0, 0, id) AS k", f"{payload} AS a"
    )
    joined_df = equi_join(facts_df, spark.range(9000).toDF("k"), "k", "full")
    assert get_largest_partition_share(joined_df) < 0.15


def test_high_fanout_join_of_small_inputs_is_split_across_partitions(spark):
    df = spark.range(500).selectExpr("id div 1000 AS k", "id")
    assert get_largest_partition_share(equi_join(df, df.toDF("k", "other"), "k")) < 0.4


def test_last_per_key_preserves_all_columns(codes):
    expected = [("K", "kitchen", 1), ("T", "games", 3), ("G", "garden", 4)]
    assert_rows(last_per_key(codes, ["code"], ["line"]), expected)


@pytest.mark.parametrize(
    ("strategy", "limit", "operator"),
    [
        ("broadcast", "10MB", "BroadcastHashJoin"),
        ("broadcast", "20b", "ShuffledHashJoin"),
        ("shuffle", "10MB", "ShuffledHashJoin"),
        ("merge", "10MB", "SortMergeJoin"),
    ],
)
def test_lookup_join_returns_one_row_per_fact(
    spark, codes, configure, strategy, limit, operator
):
    configure("spark.sql.autoBroadcastJoinThreshold", limit)
    facts = [("K", 1), ("K", 1), ("T", 3), ("X", 4), (None, 5)]
    facts = small_table(spark, facts, "code string, id int")
    enriched_df = lookup_join(
        facts, codes, "code", ["line"], fill="?", strategy=strategy
    )
    assert operator in get_executed_plan(enriched_df)
    expected = [(1, "kitchen"), (1, "kitchen"), (3, "games"), (4, "?"), (5, "?")]
    assert_rows(enriched_df.drop("code"), expected)


def test_unsupported_join_type_or_strategy_raises(codes):
    with pytest.raises(ValueError, match="how must be"):
        equi_join(codes, codes, "code", "cross")
    with pytest.raises(ValueError, match="strategy must be"):
        lookup_join(codes, codes, "code", strategy="fastest")
