"""Jobs that load and aggregate trip dispatch files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkworks.analytics.trips import (
    MEASURES,
    build_weekday_report,
    deduplicate_records,
)
from sparkworks.jobs.guard import check_output, get_quarantine_path, open_validated_job
from sparkworks.operators.relational import union_all
from sparkworks.plans.concurrency import run_concurrently
from sparkworks.plans.staging import checkpoint
from sparkworks.sources.delimited import OK
from sparkworks.sources.layouts import TRIP
from sparkworks.sources.lines import LINE_KEY, read_lines
from sparkworks.sources.records import OnError
from sparkworks.sources.sinks import write_kv, write_table


def total_trips_by_weekday(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    sort: bool = False,
    on_error: OnError = "quarantine",
) -> DataFrame:
    """Sum all records by region and weekday and write ``region,day<TAB>trips,vehicles`` lines."""
    with open_validated_job(spark, [input_path], output_path, on_error) as validator:
        report = checkpoint(
            build_weekday_report(validator.records(read_lines(spark, input_path), TRIP))
        )
        write_kv(report, output_path, ["region", "day"], MEASURES, sort=sort)
    return report


def load_trips(spark: SparkSession, input_path: str, table_path: str) -> DataFrame:
    """Deduplicate dispatch lines and load them into a typed Parquet table.

    Rejected lines are written to ``<table_path>_quarantine`` with their status. A rerun overwrites
    both tables. Returns the status of every line, with parsed values for the valid ones.
    """
    quarantine_path = get_quarantine_path(table_path)
    for output_path in (table_path, quarantine_path):
        check_output(spark, [input_path], output_path, "overwrite")
    lines = read_lines(spark, input_path, numbered=True)
    valid = deduplicate_records(TRIP.records(lines).select(*LINE_KEY, *TRIP.columns))
    rejected = deduplicate_records(TRIP.rejects(lines))
    valid, rejected = run_concurrently(
        spark,
        [
            lambda: write_table(valid, table_path),
            lambda: write_table(rejected, quarantine_path),
        ],
    )
    statuses = union_all(valid.withColumn("status", F.lit(OK)), rejected)
    return statuses.select(*LINE_KEY, "status", *TRIP.columns)
