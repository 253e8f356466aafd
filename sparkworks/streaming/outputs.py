"""Start, await and stop the queries of a streaming job.

A job writes everything under one directory: its tables, and its checkpoints in ``_progress``.
After a restart Spark replays the interrupted micro-batch, so every sink must be idempotent.
"""

import threading
from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from sparkworks import filesystem
from sparkworks.jobs.guard import check_no_path_overlap
from sparkworks.streaming.feed import Feed

_PROGRESS = "_progress"
_POLL_SECONDS = 0.5
_CALLBACK_SETUP_LOCK = threading.Lock()


@dataclass(frozen=True)
class RunningJob:
    """A handle to a job's queries. ``result()`` reads its output as of the latest batch."""

    queries: Sequence[StreamingQuery]
    result: Callable[[], DataFrame]

    def wait(self) -> DataFrame:
        """Block until all queries terminate and return the result. If one fails, stop them all."""
        try:
            running = self.queries
            while running:
                running = [
                    query
                    for query in running
                    if not query.awaitTermination(_POLL_SECONDS)
                ]
        finally:
            self.stop()
        return self.result()

    def stop(self) -> None:
        """Stop all queries. Restarting with the same output path resumes from the checkpoint."""
        for query in self.queries:
            query.stop()


def start_job(
    spark: SparkSession,
    feed: Feed,
    output_path: str,
    writers: Mapping[str, DataStreamWriter],
    read_result: Callable[[], DataFrame],
) -> RunningJob:
    """Start one query per named writer. If any fails to start, stop those already started."""
    check_no_path_overlap(spark, [feed.path], filesystem.join(output_path, _PROGRESS))
    queries = []
    with ExitStack() as cleanup_stack:
        for name, writer in writers.items():
            checkpoint_path = filesystem.join(output_path, _PROGRESS, name)
            queries.append(
                writer.trigger(**feed.trigger).start(checkpointLocation=checkpoint_path)
            )
            cleanup_stack.callback(queries[-1].stop)
        cleanup_stack.pop_all()
    return RunningJob(queries, read_result)


def create_parquet_writer(stream: DataFrame, path: str) -> DataStreamWriter:
    """Create a Parquet stream writer. Spark's file sink hides files from uncommitted batches."""
    return stream.writeStream.format("parquet").option("path", path)


def create_foreach_batch_writer(
    stream: DataFrame, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Create a writer that calls ``process_batch`` with each micro-batch and its ID."""
    # PySpark initializes its callback server on first use, which is not thread-safe.
    with _CALLBACK_SETUP_LOCK:
        return stream.writeStream.foreachBatch(process_batch)


def create_complete_mode_writer(
    agg_df: DataFrame, publish: Callable[[DataFrame], None]
) -> DataStreamWriter:
    """Create a writer that passes the full aggregation result to ``publish`` after each batch."""
    return create_foreach_batch_writer(
        agg_df, lambda batch_df, _: publish(batch_df)
    ).outputMode("complete")
