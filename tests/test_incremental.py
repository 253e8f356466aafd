"""Tests for incremental tables: out-of-order batches, idempotent replays and partial failures."""

from dataclasses import replace
from datetime import date
from functools import partial
from unittest.mock import Mock

import pytest
from pyspark.errors import SparkRuntimeException

from sparkworks import filesystem
from sparkworks.jobs.incremental import (
    CodeTable,
    DailyTripTable,
    EmployeeTable,
    list_superseded,
    merge_daily_trips,
    merge_word_index,
)
from sparkworks.operators.aggregates import sum_by
from sparkworks.plans.sizing import small_table
from sparkworks.sources.ledger import ChangedFileError, prune_ledger
from sparkworks.sources.merge_store import MergeRule, MergeStore
from sparkworks.sources.versions import INDEX_FILE, SnapshotTable
from tests.support import (
    assert_rows,
    make_line_rows,
    line,
    create_lines_df,
    get_executed_plan,
    write_folder,
)

TOTALS_MERGE_RULE = MergeRule(
    "key string, total bigint", partial(sum_by, keys=["key"], measures=["total"])
)


def totals(spark, **values):
    return small_table(spark, values.items(), TOTALS_MERGE_RULE.schema)


def test_out_of_order_batch_does_not_overwrite_newer_record(spark, tmp_path):
    newer_df = create_lines_df(
        spark, make_line_rows("staff_1", ["007|D1|900|raised", "header"], day=9)
    )
    older_df = create_lines_df(
        spark, make_line_rows("staff_2", ["7|D0|100|hired", "8|D0|200|new"], day=1)
    )
    table = EmployeeTable(spark, str(tmp_path))
    assert table.read().count() == 0
    current_df = table.apply(newer_df, older_df, newer_df)
    assert_rows(current_df.select("emp_id", "salary"), [(7, 900), (8, 200)])
    assert_rows(table.read("quarantine"), [("staff_1", 2, "header", "too_short")])


def test_code_table_keeps_latest_valid_record(spark, tmp_path):
    newer_df = create_lines_df(spark, make_line_rows("codes_2", ["T|games", "K|"]))
    older_df = create_lines_df(
        spark, make_line_rows("codes_1", ["K|kitchen", "T|toys"])
    )
    current_df = CodeTable(spark, str(tmp_path)).apply(newer_df, older_df, older_df)
    assert_rows(
        current_df, [("T", "games", "codes_2", 1), ("K", "kitchen", "codes_1", 1)]
    )


def test_deduplicates_trip_lines_within_and_across_batches(spark, tmp_path):
    trip_rows = [
        line("R,1/5/2024,1,10", line_no=line_no) for line_no in (-1, 0, 63, 64, 2**40)
    ]
    batches = [trip_rows[:3] + trip_rows[:1], trip_rows[2:], trip_rows]
    table = DailyTripTable(spark, str(tmp_path))
    daily_df = table.apply(*(create_lines_df(spark, batch) for batch in batches))
    assert_rows(daily_df, [("R", date(2024, 1, 5), 5, 50, 5)])


def test_prune_ledger_pushes_down_file_name_filter(spark, tmp_path):
    table = DailyTripTable(spark, str(tmp_path))
    table.merge(
        create_lines_df(
            spark, [line("R,1/5/2024,1,10", name) for name in ("old", "new")]
        )
    )
    pruned_df = prune_ledger(
        table.read("ledger"), create_lines_df(spark, [line("", "new")])
    )
    assert "EqualTo(file_name,new)" in get_executed_plan(pruned_df)


def test_word_index_merges_only_appended_lines(spark, tmp_path):
    table_path = str(tmp_path / "index")
    merge_word_index(
        spark, write_folder(tmp_path / "in", {"log": "a b a\n"}), table_path
    )
    input_path = write_folder(tmp_path / "in", {"log": "a b a\nc a\n", "new": "a\n"})
    expected = [
        ("a", "log", 3, 1),
        ("b", "log", 1, 1),
        ("c", "log", 1, 2),
        ("a", "new", 1, 1),
    ]
    assert_rows(merge_word_index(spark, input_path, table_path), expected)


def test_rejects_file_when_previously_merged_lines_change(spark, tmp_path):
    def merge(text):
        return merge_word_index(
            spark, write_folder(tmp_path / "in", {"log": text}), table_path
        )

    table_path = str(tmp_path / "index")
    merge("one\n")
    merge("one\ntwo\nthr")
    for changed_text in ("one\ntwo\nthree\nfour\n", "another file\n", "one\nother\n"):
        with pytest.raises(ChangedFileError, match="log"):
            merge(changed_text)
    assert_rows(
        merge("one\n").select("word", "occurrences"),
        [("one", 1), ("two", 1), ("thr", 1)],
    )


def test_rejects_reused_file_name_with_different_content(spark, tmp_path):
    table_path = str(tmp_path / "totals")
    merge_daily_trips(
        spark, write_folder(tmp_path / "1", {"trips": "R,1/5/2024,1,10\n"}), table_path
    )
    with pytest.raises(ChangedFileError, match="trips"):
        merge_daily_trips(
            spark,
            write_folder(tmp_path / "2", {"trips": "R,1/6/2024,1,9\n"}),
            table_path,
        )


def test_failed_merge_is_atomic_and_retryable(spark, tmp_path):
    store = MergeStore(
        spark,
        str(tmp_path / "a store"),
        {"first": TOTALS_MERGE_RULE, "second": TOTALS_MERGE_RULE},
    )
    batch_df = totals(spark, a=1)
    store.merge({"first": batch_df, "second": batch_df}, "batch/1")

    failing_df = spark.range(1).selectExpr(
        "'a' AS key", "bigint(raise_error('stopped')) AS total"
    )
    with pytest.raises(SparkRuntimeException, match="stopped"):
        store.merge({"first": batch_df, "second": failing_df}, "batch/2")
    assert_rows(store.read("first"), [("a", 1)])

    assert store.merge({"first": batch_df, "second": batch_df}, "batch/2")
    assert not store.merge({"first": batch_df, "second": batch_df}, "batch/2")
    assert_rows(store.read("first"), [("a", 2)])
    assert_rows(store.read("second"), [("a", 2)])


def test_read_skips_versions_superseded_by_compaction(spark, tmp_path):
    store = MergeStore(
        spark, str(tmp_path), {"rows": TOTALS_MERGE_RULE}, max_live_versions=3
    )
    for batch_id in range(5):
        changes = {"rows": totals(spark, a=1, b=batch_id)}
        assert store.merge(changes, str(batch_id))
        assert not store.merge(changes, str(batch_id))

    result_df = store.read("rows")
    assert_rows(result_df, [("a", 5), ("b", 10)])
    superseded_versions = {path.split("/")[-1] for path in store.superseded_paths()}
    assert len(superseded_versions) == 3
    assert (
        not {path.split("/")[-3] for path in result_df.inputFiles()}
        & superseded_versions
    )


def test_long_history_does_not_add_filesystem_calls_or_rewrite_base_version(
    spark, tmp_path, monkeypatch
):
    store = MergeStore(
        spark, str(tmp_path), {"rows": TOTALS_MERGE_RULE}, max_live_versions=4
    )
    store.merge(
        {"rows": spark.range(20_000).selectExpr("string(id) AS key", "id AS total")}
    )
    exists_spy = Mock(wraps=filesystem.exists)
    monkeypatch.setattr(filesystem, "exists", exists_spy)
    monkeypatch.setattr(
        filesystem, "find", Mock(side_effect=AssertionError("listed the folder"))
    )
    call_counts = []
    for _ in range(12):
        exists_spy.reset_mock()
        store.merge({"rows": totals(spark, a=1)})
        result_df = store.read("rows")
        call_counts.append(exists_spy.call_count)
    assert max(call_counts[6:]) <= max(call_counts[:6])
    assert_rows(result_df.where("key IN ('a', '7')"), [("a", 12), ("7", 7)])
    assert any("v000001-" in path for path in result_df.inputFiles())


def test_falls_back_to_directory_listing_when_index_is_truncated(
    spark, tmp_path, capsys
):
    table = SnapshotTable(spark, str(tmp_path), TOTALS_MERGE_RULE.schema)
    table.publish(totals(spark, old=1))
    (tmp_path / INDEX_FILE).write_text("v0000")
    assert_rows(table.read(), [("old", 1)])
    table.publish(totals(spark, new=2))
    assert_rows(table.read(), [("new", 2)])
    list_superseded(spark, str(tmp_path))
    assert capsys.readouterr().out == f"{tmp_path}/v000001-edition\n"


def test_ledger_deduplicates_replayed_lines_after_compaction(spark, tmp_path):
    table = DailyTripTable(spark, str(tmp_path))
    table.store = replace(table.store, max_live_versions=2)
    batches = [
        create_lines_df(spark, [line("R,1/5/2024,1,10", line_no=n)])
        for n in (1, 2, 3, 1)
    ]
    assert_rows(table.apply(*batches), [("R", date(2024, 1, 5), 3, 30, 3)])
    assert table.store.superseded_paths()


def test_snapshot_table_reads_latest_committed_version(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), TOTALS_MERGE_RULE.schema)
    assert (table.read().count(), table.superseded_paths()) == (0, [])
    table.publish(totals(spark, old=1))
    table.publish(totals(spark, new=2))
    write_folder(
        tmp_path / "v000003-edition" / "rows", {"part-0.parquet": "half written"}
    )
    assert_rows(table.read(), [("new", 2)])
    assert [path.split("/")[-1] for path in table.superseded_paths()] == [
        "v000001-edition"
    ]
