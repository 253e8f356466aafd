"""K-means fitting with automatic initialization, iterated until convergence."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkworks.operators.kmeans import (
    Centres,
    Clustering,
    assign_clusters,
    evaluate,
    resident_points,
)
from sparkworks.operators.kmeans_start import sample_candidates
from sparkworks.operators.ranking import top_k

MAX_LEARNED_CENTRES = 2000


class ConvergenceError(RuntimeError):
    """Raised when a fit does not converge within the maximum number of iterations."""


def fit_kmeans(
    points: DataFrame,
    k: int,
    seed: int = 42,
    tolerance: float = 0.002,
    max_moved: float | None = None,
    max_iterations: int = 100,
) -> Clustering:
    """Fit ``k`` non-empty clusters, or one per distinct point if there are fewer than ``k``.

    The resulting ``centres`` are the cluster means of an assignment of all points. The fit has
    converged when updating them to ``means`` would reduce the cost by at most the fraction
    ``tolerance`` and reassign at most the fraction ``max_moved`` of the points (if set). Raises
    :class:`ConvergenceError` if the fit does not converge within ``max_iterations`` iterations.
    """
    return fit_kmeans_for(points, [k], seed, tolerance, max_moved, max_iterations)[k]


def fit_kmeans_for(
    points: DataFrame,
    k_values: Sequence[int],
    seed: int = 42,
    tolerance: float = 0.002,
    max_moved: float | None = None,
    max_iterations: int = 100,
) -> dict[int, Clustering]:
    """Run :func:`fit_kmeans` for several ``k`` in shared passes. Cost never increases with ``k``."""
    k_values = sorted(set(k_values))
    if not k_values or k_values[0] < 1 or k_values[-1] > MAX_LEARNED_CENTRES:
        raise ValueError(
            f"k must lie between 1 and {MAX_LEARNED_CENTRES}, not {k_values}"
        )
    if max_iterations < 1:
        raise ValueError(f"max_iterations must be at least 1, not {max_iterations}")

    with resident_points(points) as (cached_df, point_count):
        if not point_count:
            return {k: Clustering({}, 0) for k in k_values}

        def fit_from_centres(initial_centres: Sequence[Centres]) -> list[Clustering]:
            return _run_until_converged(
                cached_df, initial_centres, tolerance, max_moved, max_iterations
            )

        candidates = sample_candidates(cached_df, k_values[-1], seed)
        fits = fit_from_centres([candidates.choose_start(k, seed) for k in k_values])
        for index in range(1, len(fits)):
            smaller, larger = fits[index - 1 : index + 1]
            if larger.cost > smaller.cost:
                # Poor local optimum: refit by adding centres to the smaller fit, which can only
                # lower its cost.
                (fits[index],) = fit_from_centres(
                    [
                        _fill_missing_centres(
                            cached_df, smaller.centres, len(larger.clusters)
                        )
                    ]
                )
    return dict(zip(k_values, fits))


def _run_until_converged(
    points: DataFrame,
    initial_centres: Sequence[Centres],
    tolerance: float,
    max_moved: float | None,
    max_iterations: int,
) -> list[Clustering]:
    active = dict(enumerate(initial_centres))
    fits: dict[int, Clustering] = {}
    for iteration in range(1, max_iterations + 1):
        for index, fit in zip(
            list(active), evaluate(points, list(active.values()), iteration)
        ):
            # Initial centres count as fitted only if every point lies exactly on its centre.
            is_fitted = not fit.cost or (
                index in fits and fit.centres == fits[index].means
            )
            non_empty = {
                label: cluster
                for label, cluster in fit.clusters.items()
                if cluster.size
            }
            fits[index] = replace(fit, clusters=non_empty)
            if len(non_empty) < len(fit.clusters):
                active[index] = _fill_missing_centres(
                    points, fits[index].means, len(fit.clusters)
                )
            elif is_fitted and _has_converged(points, fit, tolerance, max_moved):
                del active[index]
            else:
                active[index] = fit.means
        if not active:
            return [fits[index] for index in range(len(initial_centres))]
    raise ConvergenceError(f"the fit had not settled after {max_iterations} passes")


def _has_converged(
    points: DataFrame, fit: Clustering, tolerance: float, max_moved: float | None
) -> bool:
    cost_reduction = fit.cost - sum(
        cluster.cost_at_mean for cluster in fit.clusters.values()
    )
    if cost_reduction > tolerance * fit.cost:
        return False
    if max_moved is None:
        return True
    assignments = assign_clusters(
        assign_clusters(points, fit.centres), fit.means, "next", "next_distance"
    )
    return assignments.agg(F.expr("avg(int(cluster <> next))")).first()[0] <= max_moved


def _fill_missing_centres(points: DataFrame, centres: Centres, k: int) -> Centres:
    """Extend ``centres`` to ``k`` entries using the points farthest from their nearest centre."""
    coordinates = list(centres.values())
    if len(coordinates) < k:
        candidates = assign_clusters(points, centres).where("distance > 0")
        farthest = top_k(
            candidates,
            [F.desc("distance"), "features"],
            k - len(coordinates),
            distinct=True,
        )
        coordinates += [tuple(row.features) for row in farthest.collect()]
    return dict(enumerate(coordinates))
