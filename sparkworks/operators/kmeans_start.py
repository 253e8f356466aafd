"""Initial centres for k-means, sampled using a seeded hash of each point.

Hash-based sampling makes the result independent of row order and partitioning.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkworks.operators.kmeans import Centres, assign_clusters, collect_centres
from sparkworks.operators.ranking import top_k

_SAMPLING_ROUNDS = 3
_SAMPLES_PER_CENTRE = 3
_TRIALS = 8


def sample_points(points: DataFrame, k: int = 2, seed: int = 42) -> DataFrame:
    """Sample ``k`` distinct points as ``(cluster, features)``, numbered from 0.

    Sampling is uniform over the distinct points. If there are fewer than ``k``, all are returned.
    """
    hashed = _with_sampling_hash(points.select("features"), seed)
    sampled = top_k(hashed, ["lot", "features"], k, distinct=True)
    return sampled.selectExpr("rank - 1L AS cluster", "features")


@dataclass(frozen=True)
class Candidates:
    """A few distinct candidates per centre, each weighted by the number of points nearest to it."""

    places: np.ndarray
    weights: np.ndarray

    def choose_start(self, k: int, seed: int) -> Centres:
        """Choose initial centres from the candidates.

        Uses the best of several greedy k-means++ trials (Arthur and Vassilvitskii, 2007).
        """
        selected = self.places
        if len(selected) > k:
            rng = np.random.default_rng([seed % 2**64, k])
            _, indices = min(self._spread_out(k, rng) for _ in range(_TRIALS))
            selected = selected[indices]
        return dict(enumerate(map(tuple, selected.tolist())))

    def _spread_out(self, k: int, rng: np.random.Generator) -> tuple[float, list[int]]:
        """Run one greedy k-means++ trial and return its cost and the ``k`` selected indices.

        Each step keeps the best of a few candidates sampled in proportion to their cost.
        """
        # Centre and scale so that squaring neither overflows nor loses differences between points.
        scaled = self.places - np.median(self.places, axis=0)
        scaled /= np.abs(scaled).max()
        selected = []
        sq_dists = np.full(len(scaled), np.inf)
        for _ in range(k):
            probs = (
                self.weights * sq_dists + np.finfo(float).tiny
                if selected
                else self.weights.copy()
            )
            probs[selected] = 0
            sampled = rng.choice(
                len(scaled), 2 + round(math.log(k)), p=probs / probs.sum()
            )
            new_sq_dists = np.minimum(
                sq_dists, np.square(scaled - scaled[sampled, None]).sum(axis=2)
            )
            best = np.argmin(new_sq_dists @ self.weights)
            selected.append(int(sampled[best]))
            sq_dists = new_sq_dists[best]
        return sq_dists @ self.weights, selected


def sample_candidates(points: DataFrame, k: int, seed: int) -> Candidates:
    """Sample candidates for up to ``k`` centres using k-means|| (Bahmani et al., 2012).

    Expects ``points`` to be cached and non-empty. Each round scans all points and samples them with
    probability proportional to their squared distance from the nearest existing candidate, so
    small, distant clusters are not missed.
    """
    candidates = dict(collect_centres(sample_points(points, 1, seed)))
    for round_index in range(_SAMPLING_ROUNDS):
        remaining = _with_sampling_hash(
            assign_clusters(points, candidates).where("distance > 0"), seed, round_index
        )
        weighted = remaining.selectExpr("features", "ln(lot) - 2 * ln(distance) AS lot")
        sampled = top_k(
            weighted, ["lot", "features"], _SAMPLES_PER_CENTRE * k, distinct=True
        ).collect()
        candidates |= enumerate(
            (tuple(row.features) for row in sampled), len(candidates)
        )
    sizes = dict(
        assign_clusters(points, candidates).groupBy("cluster").count().collect()
    )
    weights = np.array([sizes.get(label, 0) for label in candidates], dtype=float)
    return Candidates(np.array(list(candidates.values())), weights)


def _with_sampling_hash(points: DataFrame, *seeds: int) -> DataFrame:
    """Add ``lot``, a hash of the features in [0, 1]. Adding zero normalizes -0.0 to 0.0."""
    normalized = points.withColumn(
        "features", F.transform("features", lambda value: value + 0.0)
    )
    sampling_hash = F.xxhash64(*map(F.lit, seeds), "features") / float(2**64) + 0.5
    return normalized.withColumn("lot", sampling_hash)
