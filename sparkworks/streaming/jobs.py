"""Streaming jobs. Each takes a feed and an output directory for its tables and checkpoints.

Low-cardinality aggregates use Spark's state store. Unbounded state that cannot be evicted by a
watermark is merged into persisted tables instead, so executors do not have to hold it.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sparkworks.analytics.employees import (
    HIGH_SALARY_THRESHOLD,
    can_change_top_paid,
    current_records,
    high_earners,
    get_top_paid_current,
)
from sparkworks.analytics.points import build_drift_report, with_xy_features
from sparkworks.analytics.videos import aggregate_category_ratings, rank_categories
from sparkworks.filesystem import join
from sparkworks.jobs.incremental import (
    TripAggregateTable,
    WeekdayTripTable,
    WeeklyTripTable,
)
from sparkworks.jobs.points import read_centres
from sparkworks.operators.joins import last_per_key
from sparkworks.operators.kmeans import assign_clusters, update_centres
from sparkworks.operators.matrix import CELL, matrix_add
from sparkworks.operators.words import word_count
from sparkworks.plans.sizing import measure
from sparkworks.session import derived_session
from sparkworks.sources import layouts
from sparkworks.sources.lines import LINE_KEY, read_lines
from sparkworks.sources.merge_store import MergeRule, MergeStore, sum_merge_rule
from sparkworks.sources.sinks import NULL_TEXT
from sparkworks.sources.versions import SnapshotTable
from sparkworks.streaming.feed import Feed
from sparkworks.streaming.outputs import (
    RunningJob,
    create_parquet_writer,
    create_foreach_batch_writer,
    create_complete_mode_writer,
    start_job,
)

WORD_COUNTS = sum_merge_rule({"word": "string"}, ["count"])
MATRIX_SUM = MergeRule("i bigint, j bigint, v bigint", matrix_add)
CURRENT_PAY = MergeRule(
    "emp_id bigint, dept_id string, salary bigint, "
    "file_name string, line_no bigint, landed_at timestamp",
    current_records,
)

TOP_PAID_SCHEMA = "rank int, emp_id bigint, dept_id string, salary bigint"
RANKING_SCHEMA = "category string, rank int, listings bigint, avg_rating double"
DRIFT_SCHEMA = "cluster bigint, size bigint, mean_x double, mean_y double, drift double"


def stream_word_counts(spark: SparkSession, feed: Feed, output_path: str) -> RunningJob:
    """Maintain running ``(word, count)`` totals over a text stream."""
    lines = feed.lines(spark).select("line")
    return _merge_batches(lines, feed, output_path, WORD_COUNTS, word_count)


def stream_matrix_increments(
    spark: SparkSession, feed: Feed, output_path: str
) -> RunningJob:
    """Maintain a sparse matrix by summing incoming cell values per ``(i, j)``."""
    cells = layouts.MATRIX_CELL.records(feed.lines(spark)).select(*CELL)
    return _merge_batches(cells, feed, output_path, MATRIX_SUM)


def stream_named_products(
    spark: SparkSession, feed: Feed, code_path: str, output_path: str
) -> RunningJob:
    """Enrich incoming products with names from a static lookup table, or ``"null"`` if unmatched.

    Output is appended to the ``named`` subdirectory as plain Parquet. A lookup table too large to
    broadcast uses a sort-merge join, where adaptive query execution handles skewed codes.
    """
    codes = layouts.CODE.records(read_lines(spark, code_path, numbered=True))
    codes = codes.select("code", "name", *LINE_KEY)
    lookup = measure(last_per_key(codes, ["code"], LINE_KEY).drop(*LINE_KEY))
    enriched = (
        layouts.PRODUCT.records(feed.lines(spark))
        .join(
            lookup.rows.hint("broadcast" if lookup.can_broadcast else "merge"),
            "code",
            "left",
        )
        .select(*LINE_KEY, "id", "price", "name")
        .fillna({"name": NULL_TEXT})
    )
    sink_path = join(output_path, "named")
    reader = spark.read.schema(enriched.schema)
    writers = {"named": create_parquet_writer(enriched, sink_path)}
    return start_job(
        spark, feed, output_path, writers, lambda: reader.parquet(sink_path)
    )


def stream_weekday_trips(
    spark: SparkSession, feed: Feed, output_path: str
) -> RunningJob:
    """Maintain trip and vehicle totals per region and weekday, deduplicating redelivered lines."""
    return _merge_trip_totals(spark, feed, output_path, WeekdayTripTable)


def stream_weekly_trips(
    spark: SparkSession, feed: Feed, output_path: str
) -> RunningJob:
    """Maintain totals per region and calendar week, updating past weeks as late data arrives."""
    return _merge_trip_totals(spark, feed, output_path, WeeklyTripTable)


def stream_high_salaries(
    spark: SparkSession,
    feed: Feed,
    output_path: str,
    threshold: int = HIGH_SALARY_THRESHOLD,
) -> RunningJob:
    """Append every employee record at or above the salary threshold, exactly once."""
    lines = feed.lines(spark)
    layout = layouts.EMPLOYEE_ANY_ID
    selected = high_earners(layout.records(lines), threshold).select(
        *LINE_KEY, "emp_id", "salary"
    )
    sink_path = join(output_path, "selected")
    writers = {
        "selected": create_parquet_writer(selected, sink_path),
        "quarantine": create_parquet_writer(
            layout.rejects(lines), join(output_path, "quarantine")
        ),
    }
    reader = spark.read.schema(selected.schema)
    return start_job(
        spark, feed, output_path, writers, lambda: reader.parquet(sink_path)
    )


def stream_top_paid(
    spark: SparkSession, feed: Feed, output_path: str, k: int = 3
) -> RunningJob:
    """Maintain the top ``k`` employees by salary as updates arrive out of order.

    A pay cut can move any other employee into the top ``k``, so all current salaries are stored in
    a separate table. That table is read only after a batch that could change the ranking.
    """
    salary_store = MergeStore(spark, join(output_path, "table"), {"rows": CURRENT_PAY})
    top_paid = SnapshotTable(spark, join(output_path, "report"), TOP_PAID_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        salary_store.merge({"rows": batch_df}, f"batch-{batch_id}")
        if can_change_top_paid(batch_df, top_paid.read(), k):
            top_paid.publish(get_top_paid_current(salary_store.read("rows"), k))

    records = layouts.EMPLOYEE.records(feed.lines(spark, numbered=True)).drop(
        "emp_info"
    )
    writers = {"table": create_foreach_batch_writer(records, process_batch)}
    return start_job(spark, feed, output_path, writers, top_paid.read)


def stream_category_ranking(
    spark: SparkSession, feed: Feed, output_path: str, state_partitions: int = 4
) -> RunningJob:
    """Maintain a ranking of all video categories by average rating."""
    ranking = SnapshotTable(spark, join(output_path, "report"), RANKING_SCHEMA)
    ratings = aggregate_category_ratings(
        layouts.VIDEO.records(_read_stateful_stream(spark, feed, state_partitions))
    )
    writer = create_complete_mode_writer(
        ratings, lambda agg_df: ranking.publish(rank_categories(agg_df))
    )
    return start_job(spark, feed, output_path, {"report": writer}, ranking.read)


def stream_cluster_drift(
    spark: SparkSession,
    feed: Feed,
    centres_path: str,
    output_path: str,
    state_partitions: int = 2,
) -> RunningJob:
    """Assign incoming points to fixed centroids and track each cluster's size, mean and drift."""
    centroids = read_centres(spark, centres_path)
    drift = SnapshotTable(spark, join(output_path, "report"), DRIFT_SCHEMA)
    points = with_xy_features(
        layouts.POINT.records(_read_stateful_stream(spark, feed, state_partitions))
    )
    means = update_centres(assign_clusters(points, centroids), dimensions=2)
    writer = create_complete_mode_writer(
        means, lambda agg_df: drift.publish(build_drift_report(agg_df, centroids))
    )
    return start_job(spark, feed, output_path, {"report": writer}, drift.read)


def _read_stateful_stream(
    spark: SparkSession, feed: Feed, num_partitions: int
) -> DataFrame:
    """Read the feed for a stateful aggregation with ``num_partitions`` state store partitions.

    Each partition writes files in every batch, so low-cardinality aggregates should not use the
    cluster's full shuffle partition count. Tasks pre-aggregate before the shuffle, and read
    parallelism is unaffected.
    """
    return feed.lines(
        derived_session(spark, {"spark.sql.shuffle.partitions": str(num_partitions)})
    )


def _merge_batches(
    stream: DataFrame,
    feed: Feed,
    output_path: str,
    rule: MergeRule,
    transform: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> RunningJob:
    """Transform each micro-batch and merge it into a table, skipping replays by batch ID."""
    store = MergeStore(stream.sparkSession, join(output_path, "table"), {"rows": rule})

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        store.merge({"rows": transform(batch_df)}, f"batch-{batch_id}")

    writers = {"table": create_foreach_batch_writer(stream, merge_batch)}
    return start_job(
        store.spark, feed, output_path, writers, lambda: store.read("rows")
    )


def _merge_trip_totals(
    spark: SparkSession,
    feed: Feed,
    output_path: str,
    table_cls: type[TripAggregateTable],
) -> RunningJob:
    """Merge trip records into a table that deduplicates lines across all previous batches."""
    table = table_cls(spark, join(output_path, "table"))
    lines = feed.lines(spark, numbered=True)
    writers = {
        "table": create_foreach_batch_writer(
            lines, lambda batch_df, _: table.merge(batch_df)
        ),
        "quarantine": create_parquet_writer(
            layouts.TRIP.rejects(lines), join(output_path, "quarantine")
        ),
    }
    return start_job(spark, feed, output_path, writers, table.read)
