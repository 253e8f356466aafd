"""Reports on 2D points and high-dimensional vectors, both stored in a ``features`` array column."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkworks.functions.arithmetic import decimal_sort_key
from sparkworks.functions.values import is_finite
from sparkworks.operators.blocks import concat_in_blocks
from sparkworks.operators.kmeans import (
    Centres,
    Clustering,
    assign_clusters,
    centre_table,
    kmeans,
    with_assigned_centre_distance,
)
from sparkworks.operators.kmeans_fit import fit_kmeans, fit_kmeans_for
from sparkworks.operators.ranking import top_k_per_group
from sparkworks.plans.sizing import small_table
from sparkworks.sources.lines import LINE_KEY


def with_xy_features(df: DataFrame) -> DataFrame:
    """Add a ``features`` array built from the ``x`` and ``y`` columns."""
    return df.withColumn("features", F.array("x", "y"))


def features_to_coordinates(centres: DataFrame) -> DataFrame:
    """Convert ``(cluster, features)`` to ``(cluster, x, y)``."""
    return centres.selectExpr("cluster", "features[0] AS x", "features[1] AS y")


def filter_valid_vectors(df: DataFrame, column: str, dimensions: int) -> DataFrame:
    """Keep rows where ``column`` is a finite vector of size ``dimensions``, adding ``features``."""
    is_valid = (F.size(column) == dimensions) & F.forall(column, is_finite)
    features = F.col(column).cast("array<double>")
    return df.where(is_valid).withColumn("features", features)


def get_final_centres(spark: SparkSession, clustering: Clustering) -> DataFrame:
    """Return ``(cluster, x, y, size, cost)`` evaluated at the centres after the last iteration."""
    rows = [
        (cluster_id, *cluster.mean, cluster.size, cluster.cost_at_mean)
        for cluster_id, cluster in sorted(clustering.clusters.items())
    ]
    return small_table(
        spark, rows, "cluster bigint, x double, y double, size bigint, cost double"
    )


def with_nearest_centre(points: DataFrame, centres: Centres) -> DataFrame:
    """Add each point's nearest ``cluster`` and that centre's ``centre_x`` and ``centre_y``."""
    coordinates = features_to_coordinates(centre_table(points.sparkSession, centres))
    coordinates = coordinates.toDF("cluster", "centre_x", "centre_y")
    return assign_clusters(points, centres).join(
        F.broadcast(coordinates), "cluster", "left"
    )


def list_cluster_members(
    points: DataFrame, centres: Centres, block_size: int = 1000
) -> DataFrame:
    """Return ``(cluster, block, member_count, members)``, listing raw coordinate text in blocks."""
    members = assign_clusters(points, centres).selectExpr(
        "cluster", *LINE_KEY, "concat(x_text, ' ', y_text, ' ') AS text"
    )
    return concat_in_blocks(
        members, "cluster", LINE_KEY, "text", block_size
    ).selectExpr("cluster", "block", "size AS member_count", "rtrim(items) AS members")


def find_outliers(
    points: DataFrame, initial_centres: Centres, k: int = 10, iterations: int = 3
) -> DataFrame:
    """Find the ``k`` points in each cluster that are farthest from its centre.

    Returns ``(cluster, rank, file_name, line_no, distance)``.
    """
    assigned = assign_clusters(
        points, kmeans(points, initial_centres, iterations).means
    )
    order = [decimal_sort_key("distance").desc(), *LINE_KEY]
    outliers = top_k_per_group(assigned, ["cluster"], order, k)
    return outliers.select("cluster", "rank", *LINE_KEY, "distance")


def build_drift_report(cluster_stats: DataFrame, centres: Centres) -> DataFrame:
    """Return ``(cluster, size, mean_x, mean_y, drift)`` from per-cluster ``mean`` and ``size``."""
    means = cluster_stats.withColumnRenamed("mean", "features")
    return with_assigned_centre_distance(means, centres).selectExpr(
        "cluster",
        "size",
        "features[0] AS mean_x",
        "features[1] AS mean_y",
        "distance AS drift",
    )


def compute_cost_by_k(
    points: DataFrame, ks: Sequence[int] = (2, 4, 6, 8, 10), seed: int = 42
) -> DataFrame:
    """Return ``(k, cluster, x, y, size, cost)`` for each converged fit, to help choose ``k``."""
    rows = [
        (k, cluster_id, *cluster.centre, cluster.size, cluster.cost)
        for k, model in fit_kmeans_for(points, ks, seed).items()
        for cluster_id, cluster in model.clusters.items()
    ]
    schema = "k int, cluster bigint, x double, y double, size bigint, cost double"
    return small_table(points.sparkSession, rows, schema)


def assign_vector_clusters(
    vectors: DataFrame, k: int = 10, seed: int = 42
) -> DataFrame:
    """Fit k-means and add each vector's ``cluster`` and ``distance`` to the cluster mean."""
    model = fit_kmeans(vectors, k, seed, max_moved=0.03)
    return with_assigned_centre_distance(
        assign_clusters(vectors, model.centres), model.means
    )
