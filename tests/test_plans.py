"""Tests for physical plan and staging properties that query results alone would not reveal."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from sparkworks import filesystem
from sparkworks.analytics.employees import high_earners
from sparkworks.plans import staging
from sparkworks.plans.concurrency import run_concurrently
from sparkworks.plans.iteration import Loop
from sparkworks.plans.sizing import broadcast_limit, measure
from sparkworks.queries import corpus, employees, points, videos
from sparkworks.queries.tables import load_records
from tests.support import get_executed_plan


def test_selection_splits_each_line_once_without_shuffle(spark, data_dir):
    plan = get_executed_plan(
        high_earners(load_records(spark, data_dir, "employee_lines")).select("salary")
    )
    assert plan.count("split(") == 1
    assert "Exchange" not in plan
    assert "ReadSchema: struct<line:string>" in plan


def test_file_name_filter_is_pushed_down_to_scan(spark, data_dir):
    cells_df = load_records(spark, data_dir, "matrix_lines").where(
        "file_name = 'matrix_a'"
    )
    assert "EqualTo(file_name,matrix_a)" in get_executed_plan(cells_df)


def test_2d_point_assignment_avoids_shuffle_and_python_udfs(spark, data_dir):
    plan = get_executed_plan(points.nearest_centre_assignment(spark, data_dir))
    assert "Exchange" not in plan
    assert "Python" not in plan


def test_top_k_prunes_rows_before_shuffle(spark, data_dir):
    plan = get_executed_plan(employees.top_paid_keeping_repeats(spark, data_dir))
    assert "TakeOrderedAndProject" in plan
    assert "Exchange" not in plan
    assert "row_number(), 3, Partial" in get_executed_plan(
        videos.top_videos_per_category(spark, data_dir)
    )


def test_phrase_search_shuffles_only_matches(spark, data_dir):
    assert (
        get_executed_plan(corpus.phrase_search(spark, data_dir)).count(
            "Exchange hashpartitioning"
        )
        == 1
    )


def test_corpus_estimate_reuses_per_file_sketches(spark, data_dir):
    estimates_df = corpus.approx_vocabulary_size(spark, data_dir)
    estimates_df.collect()
    assert "ReusedExchange" in get_executed_plan(estimates_df)


def test_loop_preserves_state_partitioning_and_caller_session(spark):
    original_conf = spark.conf.getAll
    with Loop(spark, row_count=100_000) as loop:
        cached_df = loop.cache(loop.bring_in(spark.range(100)).repartition("id"))
        state_df = staging.checkpoint(cached_df.groupBy("id").count())
        assert "Exchange" not in get_executed_plan(state_df.groupBy("id").sum("count"))
        result_df = loop.hand_back(state_df)
    assert not cached_df.storageLevel.useMemory
    assert result_df.sparkSession is spark
    assert result_df.count() == 100
    assert spark.conf.getAll == original_conf


def test_loop_retains_only_latest_checkpoint(spark):
    staging.shared_folder(spark)
    checkpoint_dir = spark.sparkContext.getCheckpointDir()
    existing_paths = set(filesystem.find(spark, checkpoint_dir, "*"))
    with Loop(spark, row_count=1) as loop:
        state_df = loop.bring_in(spark.range(1))
        for _ in range(4):
            state_df = loop.keep(state_df.selectExpr("id + 1 AS id"))
    assert state_df.collect() == [(4,)]
    assert len(set(filesystem.find(spark, checkpoint_dir, "*")) - existing_paths) == 1


def test_size_estimate_uses_actual_value_sizes(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "1m")
    assert broadcast_limit(spark) == 1024**2
    assert measure(
        spark.range(10).selectExpr("repeat('x', 1000) AS text")
    ).can_broadcast
    assert not measure(
        spark.range(10).selectExpr("repeat('x', 200000) AS text")
    ).can_broadcast
    assert not measure(
        spark.range(1).selectExpr("array_repeat(id, 200000) AS ids")
    ).can_broadcast


def test_release_scratch_deletes_only_scratch_paths_in_shared_dir(spark, monkeypatch):
    staged_df = staging.stage(spark.range(3))
    monkeypatch.setattr(staging, "_scratch_made", set())
    path = Path(staging.scratch_path(spark, "table"))
    spark.range(3).write.parquet(str(path))
    assert path.is_relative_to(staging.shared_folder(spark))
    staging.release_scratch(spark)
    assert not path.exists()
    assert staged_df.count() == 3


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=staging.CHECKPOINT_DIR_SETTING):
        staging.shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_concurrent_actions_return_results_and_propagate_errors(spark):
    assert run_concurrently(spark, [spark.range(2).count, spark.range(3).count]) == [
        2,
        3,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(2).count, lambda: 1 / 0])
