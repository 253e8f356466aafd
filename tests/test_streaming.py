"""Tests for streaming restart, batch replay and recovery. Malformed input lines are synthetic."""

from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from sparkworks.queries.tables import load_feed
from sparkworks.streaming import jobs
from sparkworks.streaming.feed import Feed
from tests.support import assert_rows, make_line_rows, write_folder, write_line_table

MONDAY_TRIPS = make_line_rows("a", ["R,1/1/2024,1,10", "header"], day=1)
LATE_TRIPS = MONDAY_TRIPS + make_line_rows("b", ["R,1/1/2024,2,20"], day=50)

# Two input batches per job, each paired with the expected cumulative result.
BATCHES_BY_JOB = {
    jobs.stream_word_counts: [
        (make_line_rows("a", ["x y x"]), [("x", 2), ("y", 1)]),
        (make_line_rows("b", ["x"]), [("x", 3), ("y", 1)]),
    ],
    jobs.stream_weekday_trips: [
        (MONDAY_TRIPS, [("R", "MON", 10, 1)]),
        (LATE_TRIPS, [("R", "MON", 30, 3)]),
    ],
    jobs.stream_weekly_trips: [
        (MONDAY_TRIPS, [("R", date(2024, 1, 1), 10, 1, 0)]),
        (LATE_TRIPS, [("R", date(2024, 1, 1), 30, 3, 1)]),
    ],
    jobs.stream_high_salaries: [
        (
            make_line_rows("a", ["007|d|3500000|x", "2|d|5|x"]),
            [("a", 1, "007", 3500000)],
        ),
        (
            make_line_rows("b", ["T|d|3600000|x"]),
            [("a", 1, "007", 3500000), ("b", 1, "T", 3600000)],
        ),
    ],
    jobs.stream_top_paid: [
        (
            make_line_rows(
                "a", ["1|d|40|x", "2|d|30|x", "3|d|20|x", "4|d|10|x"], day=5
            ),
            [(1, 1, "d", 40), (2, 2, "d", 30), (3, 3, "d", 20)],
        ),
        (
            make_line_rows("cut", ["1|d|1|x"], day=6)
            + make_line_rows("stale", ["3|d|99|x"], day=1),
            [(1, 2, "d", 30), (2, 3, "d", 20), (3, 4, "d", 10)],
        ),
    ],
    jobs.stream_named_products: [
        (make_line_rows("a", ["1|5|K"]), [("a", 1, "1", "5", "new")]),
        (
            make_line_rows("b", ["2|6|X"]),
            [("a", 1, "1", "5", "new"), ("b", 1, "2", "6", "null")],
        ),
    ],
    jobs.stream_category_ranking: [
        (make_line_rows("a", ["v|||A & B|||4"]), [("A", 1, 1, 4.0), ("B", 2, 1, 4.0)]),
        (make_line_rows("b", ["v|||A|||1"]), [("B", 1, 1, 4.0), ("A", 2, 2, 2.5)]),
    ],
    jobs.stream_matrix_increments: [
        (make_line_rows("a", ["0 0 5"]), [(0, 0, 5)]),
        (make_line_rows("b", ["0 0 -5", "1 2 3"]), [(0, 0, 0), (1, 2, 3)]),
    ],
    jobs.stream_cluster_drift: [
        (make_line_rows("a", ["0 0"]), [(7, 1, 0.0, 0.0, 0.0)]),
        (make_line_rows("b", ["6 8"]), [(7, 2, 3.0, 4.0, 5.0)]),
    ],
}


def prepare_side_inputs(job, base_dir):
    if job is jobs.stream_named_products:
        return [
            write_line_table(
                base_dir / "codes.parquet", make_line_rows("c", ["K|old", "K|new"])
            )
        ]
    if job is jobs.stream_cluster_drift:
        pq.write_table(
            pa.table({"centre_id": [7], "x": [0.0], "y": [0.0]}), base_dir / "c.parquet"
        )
        return [str(base_dir / "c.parquet")]
    return []


def simulate_crash_before_commit(output_dir):
    """Delete commit log entries to simulate a crash between writing a batch and committing it."""
    commit_files = list(output_dir.glob("_progress/*/commits/*"))
    assert commit_files
    for commit_file in commit_files:
        commit_file.unlink()


@pytest.mark.parametrize("job", BATCHES_BY_JOB)
def test_resumes_without_data_loss_or_duplicates(spark, tmp_path, job):
    feed = Feed(str(tmp_path / "feed"))
    output_dir = tmp_path / "out"
    job_args = [feed, *prepare_side_inputs(job, tmp_path), str(output_dir)]
    (first_batch, expected_after_first), (second_batch, expected_after_second) = (
        BATCHES_BY_JOB[job]
    )

    write_line_table(f"{feed.path}/1.parquet", first_batch)
    assert_rows(job(spark, *job_args).wait(), expected_after_first)
    simulate_crash_before_commit(output_dir)
    write_line_table(f"{feed.path}/2.parquet", second_batch)
    assert_rows(job(spark, *job_args).wait(), expected_after_second)


def test_top_paid_report_is_rebuilt_only_when_batch_can_change_it(spark, tmp_path):
    feed = Feed(str(tmp_path / "feed"))
    output_dir = tmp_path / "out"
    steps = [("5|d|40|x", 5, 1), ("6|d|39|x", 5, 1), ("4|d|40|x", 4, 2)]
    for day, (record, top_emp_id, num_versions) in enumerate(steps):
        write_line_table(
            f"{feed.path}/{day}.parquet", make_line_rows(str(day), [record], day)
        )
        assert (
            jobs.stream_top_paid(spark, feed, str(output_dir), k=1)
            .wait()
            .first()
            .emp_id
            == top_emp_id
        )
        assert len(list(output_dir.glob("report/v*"))) == num_versions


@pytest.mark.parametrize("job", [jobs.stream_weekday_trips, jobs.stream_high_salaries])
def test_malformed_lines_are_quarantined_without_stopping(spark, tmp_path, job):
    write_line_table(tmp_path / "feed" / "1.parquet", make_line_rows("a", ["header"]))
    assert (
        job(spark, Feed(str(tmp_path / "feed")), str(tmp_path / "out")).wait().count()
        == 0
    )
    quarantine_df = spark.read.parquet(str(tmp_path / "out" / "quarantine"))
    assert_rows(quarantine_df, [("a", 1, "header", "too_short")])


def test_named_products_output_is_readable_as_plain_parquet(spark, tmp_path, any_size):
    job = jobs.stream_named_products
    feed = Feed(str(tmp_path / "feed"), "text", files_per_batch=1)
    for product_id, subdir in enumerate(["", "sub", "day=1"]):
        write_folder(tmp_path / "feed" / subdir, {"products": f"{product_id}|5|K\n"})
    job(spark, feed, *prepare_side_inputs(job, tmp_path), str(tmp_path / "out")).wait()
    products_df = spark.read.parquet(str(tmp_path / "out" / "named"))
    assert_rows(
        products_df.select("id", "name"),
        [(str(product_id), "new") for product_id in range(3)],
    )


def test_running_job_processes_new_text_files(spark, tmp_path):
    feed = Feed(
        write_folder(tmp_path / "feed", {"1": "a b\n"}), "text", interval="0 seconds"
    )
    running_job = jobs.stream_word_counts(spark, feed, str(tmp_path / "out"))
    try:
        running_job.queries[0].processAllAvailable()
        assert_rows(running_job.result(), [("a", 1), ("b", 1)])
        write_folder(tmp_path, {"2": "a\n"})
        (tmp_path / "feed" / "2").hardlink_to(tmp_path / "2")
        running_job.queries[0].processAllAvailable()
        assert_rows(running_job.result(), [("a", 2), ("b", 1)])
    finally:
        running_job.stop()


def test_table_is_replayed_in_multiple_micro_batches(spark, data_dir, tmp_path):
    feed = load_feed(spark, data_dir, "corpus_lines")
    running_job = jobs.stream_word_counts(spark, feed, str(tmp_path))
    running_job.wait()
    assert (
        sum(batch.numInputRows > 0 for batch in running_job.queries[0].recentProgress)
        == 3
    )


def test_batch_failure_fails_job(spark, tmp_path):
    feed = Feed(
        write_folder(tmp_path / "feed", {"cells": f"0 0 {'9' * 18}\n" * 10}), "text"
    )
    with pytest.raises(StreamingQueryException, match="overflow"):
        jobs.stream_matrix_increments(spark, feed, str(tmp_path / "out")).wait()


def test_jobs_requiring_line_numbers_reject_text_source(spark, tmp_path):
    with pytest.raises(ValueError, match="line numbers"):
        jobs.stream_weekday_trips(
            spark, Feed(str(tmp_path), "text"), str(tmp_path / "out")
        )


def test_job_rejects_output_path_inside_input_dir(spark, tmp_path):
    with pytest.raises(ValueError, match="part of the input"):
        jobs.stream_word_counts(
            spark, Feed(str(tmp_path), "text"), str(tmp_path / "out")
        )
