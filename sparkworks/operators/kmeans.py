"""Lloyd's k-means from given initial centres, on an ``array<double>`` column ``features``.

Distances are Euclidean and ties are broken by the lowest cluster id. The model is just the centres,
which are embedded in the query plan. Each iteration collects one row per cluster to the driver.
"""

import logging
import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkworks.functions.kernels import find_nearest_centres
from sparkworks.plans.iteration import Loop
from sparkworks.plans.sizing import small_table
from sparkworks.plans.staging import keep_with_totals

logger = logging.getLogger(__name__)

Vector = tuple[float, ...]
Centres = Mapping[int, Vector]

MAX_CENTRES = 100_000
# Distances use generated code up to this many coordinates, and matrix multiplication above it.
_MAX_INLINED_COORDINATES = 64


@dataclass(frozen=True)
class Cluster:
    """Statistics for one cluster in one iteration. An empty cluster's mean equals its centre."""

    centre: Vector
    mean: Vector
    size: int = 0
    cost: float = 0.0

    @property
    def drift(self) -> float:
        """The distance from the centre to the mean of its points."""
        return math.dist(self.centre, self.mean)

    @property
    def cost_at_mean(self) -> float:
        """The sum of squared distances to the mean, computed with the parallel axis theorem."""
        return max(self.cost - self.size * self.drift * self.drift, 0.0)


@dataclass(frozen=True)
class Clustering:
    """The clusters from the last iteration, and the number of iterations run."""

    clusters: Mapping[int, Cluster]
    iterations: int = 1

    @property
    def centres(self) -> Centres:
        """The centres used to assign points in the last iteration."""
        return {
            cluster_id: cluster.centre for cluster_id, cluster in self.clusters.items()
        }

    @property
    def means(self) -> Centres:
        """The updated centres after the last iteration."""
        return {
            cluster_id: cluster.mean for cluster_id, cluster in self.clusters.items()
        }

    @property
    def cost(self) -> float:
        """The sum of squared distances from the points to their centres."""
        return sum(cluster.cost for cluster in self.clusters.values())


def collect_centres(centres: DataFrame) -> Centres:
    """Collect finite centres from a ``(cluster, features)`` table of up to ``MAX_CENTRES`` rows."""
    rows = centres.select("cluster", "features").limit(MAX_CENTRES + 1).collect()
    if len(rows) > MAX_CENTRES:
        raise ValueError(f"a model may have at most {MAX_CENTRES} centres")
    if len(dict(rows)) < len(set(map(repr, rows))):
        raise ValueError("a cluster is listed with two different centres")
    return {
        cluster_id: tuple(centre)
        for cluster_id, centre in rows
        if centre
        and all(value is not None and math.isfinite(value) for value in centre)
    }


def centre_table(spark: SparkSession, centres: Centres) -> DataFrame:
    """Convert the centres to a ``(cluster, features)`` DataFrame."""
    return small_table(
        spark, sorted(centres.items()), "cluster bigint, features array<double>"
    )


def assign_clusters(
    points: DataFrame,
    centres: Centres,
    cluster_col: str = "cluster",
    distance_col: str = "distance",
) -> DataFrame:
    """Add each point's nearest cluster and the distance to its centre, without a shuffle.

    Returns an empty DataFrame if there are no centres.
    """
    if not centres:
        return points.selectExpr(
            "*", f"0L AS {cluster_col}", f"0D AS {distance_col}"
        ).where("false")
    cluster_ids = sorted(centres)
    centre_matrix = np.array(
        [centres[cluster_id] for cluster_id in cluster_ids], dtype=float
    )
    if centre_matrix.size > _MAX_INLINED_COORDINATES:
        with_distances = points.withColumn(
            "_nearest", _nearest_udf(cluster_ids, centre_matrix)("features")
        )
        cluster_expr = "_nearest.cluster"
        distance_expr = "_nearest.distance"
    else:
        distances = ", ".join(map(_distance_sql, centre_matrix.tolist()))
        with_distances = points.selectExpr("*", f"array({distances}) AS _nearest")
        distance_expr = "array_min(_nearest)"
        ids = ", ".join(f"{cluster_id}L" for cluster_id in cluster_ids)
        cluster_expr = (
            f"element_at(array({ids}), int(array_position(_nearest, {distance_expr})))"
        )
    return with_distances.selectExpr(
        "*", f"{cluster_expr} AS {cluster_col}", f"{distance_expr} AS {distance_col}"
    ).drop("_nearest")


def with_assigned_centre_distance(assigned: DataFrame, centres: Centres) -> DataFrame:
    """Compute each row's ``distance`` to its assigned centre, which may not be the nearest one."""
    centres_df = F.broadcast(
        centre_table(assigned.sparkSession, centres).toDF("cluster", "_centre")
    )
    squared_diffs = "zip_with(features, _centre, (a, b) -> (a - b) * (a - b))"
    distance = F.expr(
        f"sqrt(aggregate({squared_diffs}, 0D, (total, square) -> total + square))"
    )
    return (
        assigned.join(centres_df, "cluster", "left")
        .withColumn("distance", distance)
        .drop("_centre")
    )


def update_centres(
    assigned: DataFrame, dimensions: int, keys: Sequence[str] = ("cluster",)
) -> DataFrame:
    """Compute ``(*keys, mean, size, cost)`` for each non-empty cluster."""
    mean_exprs = ", ".join(f"avg(features[{axis}])" for axis in range(dimensions))
    return assigned.groupBy(*keys).agg(
        F.expr(f"array({mean_exprs}) AS mean"),
        F.expr("count(*) AS size"),
        F.expr("sum(distance * distance) AS cost"),
    )


def evaluate(
    points: DataFrame, models: Sequence[Centres], iteration: int = 1
) -> list[Clustering]:
    """Evaluate several non-empty models in a single pass over the points."""
    for index, centres in enumerate(models):
        points = assign_clusters(
            points, centres, f"cluster_{index}", f"distance_{index}"
        )
    assignment_structs = ", ".join(
        f"struct({index} AS model, cluster_{index} AS cluster, distance_{index} AS distance)"
        for index in range(len(models))
    )
    dimensions = len(next(iter(models[0].values())))
    assigned = points.selectExpr("features", f"inline(array({assignment_structs}))")

    model_clusters = [
        {cluster_id: Cluster(coords, coords) for cluster_id, coords in centres.items()}
        for centres in models
    ]
    for row in update_centres(assigned, dimensions, ["model", "cluster"]).collect():
        centre = models[row.model][row.cluster]
        model_clusters[row.model][row.cluster] = Cluster(
            centre, tuple(row.mean), row.size, row.cost
        )
    results = [Clustering(clusters, iteration) for clusters in model_clusters]
    logger.info("pass %d: cost %s", iteration, [result.cost for result in results])
    return results


def kmeans(
    points: DataFrame,
    initial_centres: Centres,
    iterations: int = 3,
    tolerance: float | None = None,
) -> Clustering:
    """Run Lloyd's algorithm for up to ``iterations`` assignment and update steps.

    If ``tolerance`` is set, stop early once no centre moves farther than that. Empty clusters keep
    their centres. The final centres are the result's ``means``.
    """
    if iterations < 1:
        raise ValueError(f"iterations must be at least 1, not {iterations}")
    if not initial_centres:
        return Clustering({}, 0)
    centres = initial_centres
    with resident_points(points) as (cached_points, _):
        for iteration in range(1, iterations + 1):
            (result,) = evaluate(cached_points, [centres], iteration)
            centres = result.means
            max_drift = max(cluster.drift for cluster in result.clusters.values())
            if tolerance is not None and max_drift <= tolerance:
                break
    return result


@contextmanager
def resident_points(points: DataFrame) -> Iterator[tuple[DataFrame, int]]:
    """Compute the features once, cache them for reuse, and yield them with their row count."""
    features, totals = keep_with_totals(points.select("features"), count=F.count("*"))
    with Loop(points.sparkSession, totals["count"]) as loop:
        features = loop.bring_in(features)
        if 2 * features.rdd.getNumPartitions() <= loop.partitions:
            features = features.repartition(loop.partitions)
        yield loop.cache(features), totals["count"]


def _distance_sql(centre: Sequence[float]) -> str:
    """Build the Euclidean distance as a SQL string to avoid a JVM call per Column term."""
    squared_diffs = (
        f"pow(features[{axis}] - ({value!r}D), 2)" for axis, value in enumerate(centre)
    )
    return f"sqrt({' + '.join(squared_diffs)})"


def _nearest_udf(
    cluster_ids: Sequence[int], centre_matrix: np.ndarray
) -> Callable[[str], Column]:
    ids = np.array(cluster_ids, dtype=np.int64)

    @F.arrow_udf("cluster bigint, distance double")
    def find_nearest(features: pa.Array) -> pa.Array:
        return find_nearest_centres(features, ids, centre_matrix)

    return find_nearest
