"""Jobs that cluster 2D points read from ``x y`` lines. Short lines are skipped."""

from pyspark.sql import DataFrame, SparkSession

from sparkworks.analytics.points import (
    features_to_coordinates,
    get_final_centres,
    with_xy_features,
    with_nearest_centre,
)
from sparkworks.jobs.guard import open_validated_job
from sparkworks.operators.kmeans import Centres, centre_table, collect_centres, kmeans
from sparkworks.operators.kmeans_fit import fit_kmeans
from sparkworks.operators.kmeans_start import sample_points
from sparkworks.sources.layouts import CENTRE, POINT
from sparkworks.sources.lines import LINE_KEY, is_parquet, read_lines
from sparkworks.sources.records import OnError, RecordValidator, read_delimited
from sparkworks.sources.sinks import concat_columns, write_kv, write_table

CENTRE_SCHEMA = "centre_id bigint, x double, y double"


def read_centres(spark: SparkSession, path: str) -> Centres:
    """Read the finite centres from a Parquet table ``(centre_id, x, y)`` or ``id x y`` text.

    A malformed line raises an error, since a missing centre would silently change the result.
    """
    if is_parquet(spark, path):
        centres = spark.read.schema(CENTRE_SCHEMA).parquet(path)
    else:
        centres = read_delimited(spark, path, CENTRE, on_error="fail")
    return collect_centres(
        with_xy_features(centres).withColumnRenamed("centre_id", "cluster")
    )


def cluster_points(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    start: Centres | None = None,
    k: int = 2,
    seed: int = 42,
    iterations: int = 3,
    on_error: OnError = "quarantine",
    start_path: str | None = None,
) -> DataFrame:
    """Run k-means and write a ``cluster<TAB>x y`` line for each non-empty cluster.

    Initial centres are merged from ``start`` and ``start_path`` (e.g. a previous run's output),
    with ``start_path`` taking precedence. If neither is set, ``k`` points are sampled with ``seed``.
    """
    input_paths = [input_path]
    if start_path:
        input_paths.append(start_path)
        start = {**(start or {}), **read_centres(spark, start_path)}
    with open_validated_job(spark, input_paths, output_path, on_error) as validator:
        points = _parse_points(read_lines(spark, input_path), validator)
        if start is None:
            start = collect_centres(sample_points(points, k, seed))
        centres = get_final_centres(spark, kmeans(points, start, iterations)).drop(
            "cost"
        )
        non_empty_clusters = centres.where("size > 0").coalesce(1)
        write_kv(
            non_empty_clusters,
            output_path,
            ["cluster"],
            [concat_columns(["x", "y"], " ")],
        )
    return centres


def fit_centres(
    spark: SparkSession,
    input_path: str,
    model_path: str,
    k: int = 8,
    seed: int = 42,
    on_error: OnError = "quarantine",
) -> DataFrame:
    """Fit ``k`` centres with automatic initialisation and save a ``(centre_id, x, y)`` table."""
    with open_validated_job(spark, [input_path], model_path, on_error) as validator:
        fit_result = fit_kmeans(
            _parse_points(read_lines(spark, input_path), validator), k, seed
        )
        model = features_to_coordinates(
            centre_table(spark, fit_result.centres)
        ).coalesce(1)
        return write_table(model.withColumnRenamed("cluster", "centre_id"), model_path)


def label_points(
    spark: SparkSession,
    input_path: str,
    model_path: str,
    output_path: str,
    on_error: OnError = "quarantine",
) -> DataFrame:
    """Assign each point to the nearest saved centre and write the labels as a Parquet table."""
    with open_validated_job(
        spark, [input_path, model_path], output_path, on_error
    ) as validator:
        points = _parse_points(read_lines(spark, input_path, numbered=True), validator)
        labelled = with_nearest_centre(points, read_centres(spark, model_path))
        labels = labelled.select(*LINE_KEY, "cluster", "centre_x", "centre_y")
        return write_table(labels, output_path)


def _parse_points(lines: DataFrame, validator: RecordValidator) -> DataFrame:
    return with_xy_features(validator.records(lines, POINT, skip_short=True))
