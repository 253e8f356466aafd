"""Queries on ``point_lines``, ``start_centres`` and ``embeddings``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkworks.analytics import points
from sparkworks.jobs.points import (
    cluster_points,
    fit_centres,
    label_points,
    read_centres,
)
from sparkworks.operators.kmeans import Centres, assign_clusters, kmeans
from sparkworks.operators.kmeans_start import sample_points
from sparkworks.plans.staging import scratch_path
from sparkworks.queries import sql
from sparkworks.queries.tables import load_feed, load_records, table_path
from sparkworks.streaming.jobs import stream_cluster_drift

TABLE, CENTRES = "point_lines", "start_centres"
TWO_CENTRES = {0: (0.0, 0.0), 1: (4.0, 4.0)}
EMBEDDING_DIMENSIONS = 64

_POINTS = f"""points AS MATERIALIZED (
    SELECT file_name, line_no, t[1] || ' ' || t[2] AS written,
           {sql.number("t[1]")} AS x, {sql.number("t[2]")} AS y
    FROM (SELECT *, {sql.words("line")} AS t FROM point_lines)
    WHERE x IS NOT NULL AND y IS NOT NULL
)"""
_GIVEN_CENTRES = (
    "SELECT centre_id, x, y FROM start_centres WHERE isfinite(x) AND isfinite(y)"
)
_TWO_CENTRES = "VALUES (0::BIGINT, 0::DOUBLE, 0::DOUBLE), (1, 4, 4)"


def _assign_and_update_sql(step: int) -> str:
    return f"""assigned_{step} AS MATERIALIZED (
    SELECT p.*, cluster, sqrt((p.x - c.x) * (p.x - c.x) + (p.y - c.y) * (p.y - c.y)) AS distance
    FROM points p, centres_{step} c
    QUALIFY row_number() OVER (PARTITION BY file_name, line_no ORDER BY distance, cluster) = 1
),
centres_{step + 1} AS MATERIALIZED (
    SELECT cluster, coalesce(avg(a.x), c.x) AS x, coalesce(avg(a.y), c.y) AS y, count(a.x) AS size
    FROM centres_{step} c LEFT JOIN assigned_{step} a USING (cluster) GROUP BY cluster, c.x, c.y
)"""


def _iterations_sql(initial_centres_sql: str, iterations: int) -> str:
    iteration_ctes = ", ".join(map(_assign_and_update_sql, range(iterations)))
    return f"{_POINTS}, centres_0(cluster, x, y) AS ({initial_centres_sql}), {iteration_ctes}"


def kmeans_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three k-means iterations from two predefined centres and write the final centres."""
    output_path = scratch_path(spark, "centres")
    return cluster_points(spark, table_path(data_dir, TABLE), output_path, TWO_CENTRES)


THREE_PASS_CENTRES_SQL = (
    f"WITH {_iterations_sql(_TWO_CENTRES, 3)} SELECT * FROM centres_3"
)


def kmeans_from_written_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three k-means iterations, then warm-start three more from the first run's text output."""
    input_path = table_path(data_dir, TABLE)
    centres = _load_centres(spark, data_dir)
    first_dir = scratch_path(spark, "centres")
    second_dir = scratch_path(spark, "centres")
    cluster_points(spark, input_path, first_dir, centres, on_error="drop")
    return cluster_points(
        spark, input_path, second_dir, centres, on_error="drop", start_path=first_dir
    )


_WRITTEN_CENTRES = f"""
WITH {_iterations_sql(_GIVEN_CENTRES, 3)}
SELECT cluster, if(size > 0, moved.x, given.x), if(size > 0, moved.y, given.y)
FROM centres_3 moved JOIN centres_0 given USING (cluster)
"""
CONTINUED_CENTRES_SQL = f"""
WITH written AS MATERIALIZED ({_WRITTEN_CENTRES}), {_iterations_sql("FROM written", 3)}
SELECT * FROM centres_3
"""


def nearest_centre_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each point to its nearest initial centre."""
    assigned_df = assign_clusters(
        _load_points(spark, data_dir), _load_centres(spark, data_dir)
    )
    return assigned_df.select("file_name", "line_no", "cluster", "distance")


NEAREST_CENTRE_SQL = f"""
WITH {_iterations_sql(_GIVEN_CENTRES, 1)} SELECT file_name, line_no, cluster, distance FROM assigned_0
"""


def cluster_member_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the points assigned to each initial centre."""
    return points.list_cluster_members(
        _load_points(spark, data_dir), _load_centres(spark, data_dir)
    )


MEMBER_LISTS_SQL = f"""
WITH {_iterations_sql(_GIVEN_CENTRES, 1)}
SELECT cluster, block, count(*) AS member_count,
       string_agg(written, ' ' ORDER BY file_name, line_no) AS members
FROM (SELECT *, (row_number() OVER (PARTITION BY cluster ORDER BY file_name, line_no) - 1) // 1000
                AS block
      FROM assigned_0)
GROUP BY cluster, block
"""


def cluster_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-means and return the ten points in each cluster farthest from its centre."""
    return points.find_outliers(
        _load_points(spark, data_dir), _load_centres(spark, data_dir)
    )


OUTLIERS_SQL = f"""
WITH {_iterations_sql(_GIVEN_CENTRES, 4)}
SELECT cluster,
       (row_number() OVER (PARTITION BY cluster
                           ORDER BY round(distance, 9) DESC, file_name, line_no))::INTEGER AS rank,
       file_name, line_no, distance
FROM assigned_3 QUALIFY rank <= 10
"""


def stream_cluster_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign streamed points to the initial centres and track the drift of each cluster mean."""
    feed = load_feed(spark, data_dir, TABLE)
    centres_path = table_path(data_dir, CENTRES)
    return stream_cluster_drift(
        spark, feed, centres_path, scratch_path(spark, "drift")
    ).wait()


CLUSTER_DRIFT_SQL = f"""
WITH {_iterations_sql(_GIVEN_CENTRES, 1)}
SELECT cluster, size, m.x AS mean_x, m.y AS mean_y,
       sqrt((m.x - c.x) * (m.x - c.x) + (m.y - c.y) * (m.y - c.y)) AS drift
FROM centres_1 m JOIN centres_0 c USING (cluster) WHERE size > 0
"""


def kmeans_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-means from the initial centres until convergence, for at most 20 iterations."""
    initial_centres = _load_centres(spark, data_dir)
    fit = kmeans(
        _load_points(spark, data_dir), initial_centres, iterations=20, tolerance=0.001
    )
    return points.get_final_centres(spark, fit).withColumn(
        "rounds", F.lit(fit.iterations)
    )


def seeded_start_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample two distinct points as initial centres, using a fixed seed."""
    return points.features_to_coordinates(sample_points(_load_points(spark, data_dir)))


def kmeans_from_drawn_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three k-means iterations from two randomly sampled centres and write the final centres."""
    return cluster_points(
        spark, table_path(data_dir, TABLE), scratch_path(spark, "centres")
    )


def kmeans_fit_and_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a k-means model with eight clusters, then use it to label every point."""
    input_path = table_path(data_dir, TABLE)
    model_path = scratch_path(spark, "model")
    fit_centres(spark, input_path, model_path, on_error="drop")
    return label_points(
        spark, input_path, model_path, scratch_path(spark, "labels"), "drop"
    )


def kmeans_cost_by_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the k-means cost for several values of k."""
    return points.compute_cost_by_k(_load_points(spark, data_dir))


def kmeans_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the embedding vectors into ten clusters."""
    embeddings_df = spark.read.parquet(table_path(data_dir, "embeddings"))
    vectors_df = points.filter_valid_vectors(
        embeddings_df, "embedding", EMBEDDING_DIMENSIONS
    )
    return points.assign_vector_clusters(vectors_df).select(
        "vec_id", "cluster", "distance"
    )


def _load_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return points.with_xy_features(load_records(spark, data_dir, TABLE))


def _load_centres(spark: SparkSession, data_dir: str) -> Centres:
    return read_centres(spark, table_path(data_dir, CENTRES))
