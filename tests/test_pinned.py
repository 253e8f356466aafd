"""Tests for PinnedTable, which keeps its block partitioning across joins to avoid being reshuffled."""

import pytest
from pyspark.sql import functions as F

from sparkworks.plans.iteration import Loop
from sparkworks.plans.pinned import PinnedTable, block_count
from sparkworks.plans.sizing import small_table
from sparkworks.plans.staging import checkpoint, stage
from tests.support import assert_rows, get_largest_partition_share, get_shuffled_columns


@pytest.fixture
def joined(spark, as_if_huge):
    """Yield pinned and regular joins of the counts on word and file. The input is skewed to one file."""
    rows = [("large", f"w{word}", 1) for word in range(1000)]
    rows += [
        (f"f{file}", f"w{word}", file) for file in range(1, 100) for word in (0, file)
    ]
    rows += [(None, "w1", 5), ("f1", None, 7)]
    with Loop(spark, len(rows), partitions=4) as loop:
        counts_df = loop.bring_in(
            stage(small_table(spark, rows, "file string, word string, n long"))
        )
        file_sizes_df = checkpoint(
            counts_df.groupBy("file").agg(F.count("*").alias("size"))
        )
        doc_freq_df = checkpoint(
            counts_df.groupBy("word").agg(F.count("*").alias("files"))
        )
        pinned = PinnedTable.of(loop, counts_df, "file", "word", file_sizes_df)
        yield (
            pinned.join(doc_freq_df, "word", reused=True).join(file_sizes_df, "file"),
            counts_df.join(doc_freq_df, "word").join(file_sizes_df, "file"),
        )


def test_pinned_joins_and_aggregates_match_dataframe_results(joined):
    pinned, expected_df = joined
    assert_rows(pinned.rows.select(expected_df.columns), expected_df.collect())
    totals_df = pinned.totals(
        "word", "size", all=(F.sum, F.col("n")), most=(F.max, F.col("n"))
    )
    assert_rows(
        totals_df,
        expected_df.groupBy("word", "size").agg(F.sum("n"), F.max("n")).collect(),
    )


def test_join_shuffles_only_unpinned_side(joined):
    pinned, _ = joined
    shuffled_columns = get_shuffled_columns(pinned.rows)
    assert shuffled_columns and all(
        "size" in columns and "word" not in columns for columns in shuffled_columns
    )


def test_skewed_group_is_distributed_across_blocks(joined):
    pinned, _ = joined
    assert get_largest_partition_share(pinned.rows) < 0.35


def test_block_count_scales_linearly_with_input_size(spark):
    assert block_count(spark, 0) == 1
    assert block_count(spark, 10**11) == 10 * block_count(spark, 10**10)
