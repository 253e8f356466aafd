"""Tests for corpus reports: results on edge-case input and shuffle volume."""

import pytest

from sparkworks.analytics import corpus
from sparkworks.plans.staging import checkpoint, keep_with_totals
from tests.support import (
    assert_rows,
    make_line_rows,
    line,
    create_lines_df,
    count_shuffled_rows,
)

# Synthetic data: null file names and text, blank lines, unusual whitespace and a duplicate row.
EDGE_CASE_LINES = [
    line("to be\tor  to", "a", 1),
    line("to be\tor  to", "a", 1),
    line("be", "a", 2, end=None),
    line(None, "a", 3),
    line(" To\fcafé\vx\u00a0y\r\nto ", "b", None, end="\r\n"),
    line("be or", None, 1),
    line("be", None, 2),
    line("", "blank", 1),
    line(" \t", "blank", 2),
    line(None, "void", 1, end=None),
]


@pytest.mark.parametrize("k", [1, 4, 100])
def test_top_words_handles_edge_case_lines(spark, any_size, k):
    ranked_words = [
        ("be", 5, 2),
        ("to", 5, 2),
        ("or", 3, 2),
        ("To", 1, 1),
        ("café\vx\u00a0y", 1, 1),
    ]
    expected = [
        (rank, word, count, file_count, count / 15)
        for rank, (word, count, file_count) in enumerate(ranked_words[:k], 1)
    ]
    assert_rows(
        corpus.get_top_words(create_lines_df(spark, EDGE_CASE_LINES), k), expected
    )


def test_top_words_is_empty_for_null_and_blank_lines(spark):
    assert_rows(
        corpus.get_top_words(
            create_lines_df(spark, [line(None), line(" ", line_no=2)])
        ),
        [],
    )


def test_only_top_words_are_shuffled_per_file(spark, any_size, monkeypatch):
    materialized_dfs = []

    def keep_with_totals_spy(df, **totals):
        materialized_dfs.append(df)
        return keep_with_totals(df, **totals)

    monkeypatch.setattr(corpus, "keep_with_totals", keep_with_totals_spy)
    text = "a a a b b " + " ".join(f"rare{i}" for i in range(45))
    result_df = corpus.get_top_words(
        create_lines_df(spark, [line(text, f"{n}.txt") for n in range(20)]), 2
    )
    assert_rows(result_df, [(1, "a", 60, 20, 0.06), (2, "b", 40, 20, 0.04)])
    assert (
        sum(
            count_shuffled_rows(df, "file_name", "word")
            for df in [*materialized_dfs, result_df]
        )
        == 2 * 20
    )


@pytest.mark.parametrize(
    "limits",
    [
        {},
        {"_SMALL_FILE_LINES": 0},
        {"_SMALL_FILE_BYTES": 8},
        {"_SMALL_FILE_LINES": 2, "_NAME_BUCKETS": 2},
    ],
    ids=["all small", "all large", "some large", "shared buckets"],
)
def test_file_summary_handles_edge_case_lines(spark, any_size, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(corpus, name, value)
    expected = [
        ("a", 4, 9, 3, 29),
        ("b", 1, 3, 3, 21),
        (None, 2, 3, 2, 9),
        ("blank", 2, 0, 0, 4),
        ("void", 1, 0, 0, 0),
    ]
    assert_rows(
        corpus.summarize_files(create_lines_df(spark, EDGE_CASE_LINES)), expected
    )


def test_words_are_not_merged_across_unterminated_lines(spark):
    rows = [line("to", line_no=line_no, end=None) for line_no in (1, 2)]
    assert_rows(
        corpus.summarize_files(create_lines_df(spark, rows)), [("a.txt", 2, 2, 1, 4)]
    )


@pytest.mark.parametrize(
    ("texts", "figures"),
    [
        (["x " * 40_000], (1, 40_000, 1, 80_001)),
        (["x"] * 5_000, (5_000, 5_000, 1, 10_000)),
    ],
    ids=["many bytes", "many lines"],
)
def test_only_large_files_are_shuffled_per_word(spark, any_size, texts, figures):
    text = " ".join(f"w{i:03}" for i in range(500))
    file_names = [f"{i}.txt" for i in range(20)]
    lines_df = create_lines_df(
        spark,
        [line(text, name) for name in file_names] + make_line_rows("large", texts),
    )
    result_df = corpus.summarize_files(lines_df)
    assert_rows(
        result_df,
        [("large", *figures), *((name, 1, 500, 500, 2500) for name in file_names)],
    )
    # Per task, the large file shuffles one row for its only distinct word and one for line totals.
    assert (
        0
        < count_shuffled_rows(result_df, "word")
        <= 2 * lines_df.rdd.getNumPartitions()
    )


def test_large_file_lookup_is_bounded_by_bucket_count(spark, monkeypatch):
    checkpoint_row_counts = []

    def checkpoint_spy(df):
        checkpoint_row_counts.append(df.count())
        return checkpoint(df)

    monkeypatch.setattr(corpus, "checkpoint", checkpoint_spy)
    monkeypatch.setattr(corpus, "_SMALL_FILE_BYTES", 1)
    monkeypatch.setattr(corpus, "_NAME_BUCKETS", 4)
    file_names = [f"{i}.txt" for i in range(100)]
    result_df = corpus.summarize_files(
        create_lines_df(spark, [line("to be", name) for name in file_names])
    )
    assert_rows(result_df, [(name, 1, 2, 2, 6) for name in file_names])
    assert checkpoint_row_counts == [4]
