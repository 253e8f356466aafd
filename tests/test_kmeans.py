"""Test k-means clustering against NumPy reference results."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from sparkworks.analytics.points import compute_cost_by_k
from sparkworks.jobs.points import cluster_points, read_centres
from sparkworks.operators.kmeans import assign_clusters, kmeans, update_centres
from sparkworks.operators.kmeans_fit import ConvergenceError, fit_kmeans, fit_kmeans_for
from sparkworks.operators.kmeans_start import Candidates, sample_points
from sparkworks.plans.sizing import small_table
from sparkworks.queries import points as queries
from sparkworks.queries.tables import load_records, table_path
from sparkworks.queries.trips import region_weekday_clusters
from tests.support import assert_rows, collect_sorted_rows, write_folder

DIAGONAL_POINTS = [[0.0, 0.0], [1.0, 1.0], [2.0, 2.0], [4.0, 4.0], [5.0, 5.0]]
INITIAL_CENTROIDS = {0: (0.0, 0.0), 1: (4.0, 4.0), 2: (50.0, 50.0)}


def create_features_df(spark, vectors):
    return small_table(
        spark, [(list(vector),) for vector in vectors], "features array<double>"
    )


def squared_distances(vectors, centroids):
    return np.square(np.asarray(vectors)[:, None] - np.asarray(centroids)).sum(axis=2)


def compute_centroids(vectors, labels):
    return np.array(
        [vectors[labels == label].mean(axis=0) for label in range(labels.max() + 1)]
    )


def assert_converged(vectors, centroids):
    distances = squared_distances(vectors, centroids)
    labels = distances.argmin(axis=1)
    assert set(labels) == set(range(len(centroids)))
    cost_after_update = np.square(
        vectors - compute_centroids(vectors, labels)[labels]
    ).sum()
    assert cost_after_update >= 0.99 * distances.min(axis=1).sum()


def assert_mostly_nearest_own_centroid(vectors, labels, k):
    assert set(labels) == set(range(min(k, len(np.unique(vectors, axis=0)))))
    nearest = squared_distances(vectors, compute_centroids(vectors, labels)).argmin(
        axis=1
    )
    assert (nearest == labels).mean() >= 0.95


def read_points(spark, tables):
    rows = load_records(spark, tables, "point_lines").collect()
    return {(row.file_name, row.line_no): (row.x, row.y) for row in rows}


def test_ties_resolve_to_lowest_id_and_empty_clusters_keep_centroids(spark):
    points_df = create_features_df(spark, DIAGONAL_POINTS)
    updated_df = update_centres(
        assign_clusters(points_df, INITIAL_CENTROIDS), dimensions=2
    )
    assert_rows(updated_df, [(0, [1.0, 1.0], 3, 10.0), (1, [4.5, 4.5], 2, 2.0)])
    assert kmeans(points_df, INITIAL_CENTROIDS).means == {
        0: (1.0, 1.0),
        1: (4.5, 4.5),
        2: (50.0, 50.0),
    }
    assert assign_clusters(points_df, {}).count() == 0


@pytest.mark.parametrize(("dimensions", "k"), [(3, 4), (40, 6), (2, 300)])
def test_assignment_matches_numpy_for_small_and_large_models(spark, dimensions, k):
    rng = np.random.default_rng(1)
    vectors, centroids = (
        rng.normal(-1e6, 1, (count, dimensions)) for count in (200, k)
    )
    model = {10 * index: tuple(centroid) for index, centroid in enumerate(centroids)}
    assignments = assign_clusters(create_features_df(spark, vectors), model).collect()
    distances = np.sqrt(squared_distances(vectors, centroids))
    assert [row.cluster for row in assignments] == list(10 * distances.argmin(axis=1))
    assert [row.distance for row in assignments] == pytest.approx(distances.min(axis=1))


def test_large_models_resolve_ties_to_lowest_id(spark):
    grid = {10 * x + y: (x + 0.1, float(y)) for x in range(10) for y in range(10)}
    equidistant_df = create_features_df(
        spark, [(x + 0.3, y + 0.5) for x in range(10) for y in range(9)]
    )
    labels = [row.cluster for row in assign_clusters(equidistant_df, grid).collect()]
    assert labels == [10 * x + y for x in range(10) for y in range(9)]


def test_converged_centroids_match_numpy(spark, tables):
    vectors = np.array(list(read_points(spark, tables).values()))
    initial_rows = sorted(
        spark.read.parquet(table_path(tables, "start_centres")).dropna().collect()
    )
    centroids = np.array([(row.x, row.y) for row in initial_rows])
    for iteration in range(1, 21):
        labels = squared_distances(vectors, centroids).argmin(axis=1)
        previous_centroids = centroids.copy()
        for label in set(labels):
            centroids[label] = vectors[labels == label].mean(axis=0)
        if np.linalg.norm(centroids - previous_centroids, axis=1).max() <= 0.001:
            break

    expected = []
    for label, (row, centroid) in enumerate(zip(initial_rows, centroids)):
        members = vectors[labels == label]
        expected.append(
            (
                row.centre_id,
                *centroid,
                len(members),
                np.square(members - centroid).sum(),
                iteration,
            )
        )
    assert_rows(queries.kmeans_converged(spark, tables), expected)


def test_sampled_centroids_are_distinct_input_points(spark, tables):
    sampled_rows = queries.seeded_start_centres(spark, tables).collect()
    assert sorted(row.cluster for row in sampled_rows) == [0, 1]
    assert (
        len(
            {(row.x, row.y) for row in sampled_rows}
            & set(read_points(spark, tables).values())
        )
        == 2
    )


def test_three_iterations_from_sampled_centroids_match_numpy(spark, tables):
    vectors = np.array(list(read_points(spark, tables).values()))
    centroids = [
        coords
        for _, *coords in sorted(queries.seeded_start_centres(spark, tables).collect())
    ]
    for _ in range(3):
        labels = squared_distances(vectors, centroids).argmin(axis=1)
        centroids = compute_centroids(vectors, labels)
    expected = [
        (label, *centroids[label], list(labels).count(label)) for label in (0, 1)
    ]
    assert_rows(queries.kmeans_from_drawn_centres(spark, tables), expected)


def test_sampling_ignores_row_order_duplicates_and_sign_of_zero(spark):
    duplicated_df = create_features_df(
        spark, [[-0.0, 0.0]] * 200 + DIAGONAL_POINTS[::-1]
    ).repartition(3)
    assert collect_sorted_rows(sample_points(duplicated_df, 9)) == collect_sorted_rows(
        sample_points(create_features_df(spark, DIAGONAL_POINTS), 9)
    )
    assert sample_points(duplicated_df, 9).count() == len(DIAGONAL_POINTS)


def test_duplicates_do_not_bias_sampling(spark):
    points_df = create_features_df(spark, [[0.0]] * 30 + [[1.0]])
    sample_counts = Counter(
        sample_points(points_df, 1, seed).first().features[0] for seed in range(24)
    )
    assert 6 <= sample_counts[1.0] <= 18


def test_points_are_labelled_by_converged_model(spark, tables):
    points = read_points(spark, tables)
    assignments = queries.kmeans_fit_and_label(spark, tables).collect()
    model = sorted({(row.cluster, row.centre_x, row.centre_y) for row in assignments})
    vectors = np.array([points[row.file_name, row.line_no] for row in assignments])
    centroids = [coords for _, *coords in model]
    assert len(assignments) == len(points)
    assert [cluster_id for cluster_id, *_ in model] == list(range(8))
    assert [row.cluster for row in assignments] == list(
        squared_distances(vectors, centroids).argmin(1)
    )
    assert_converged(vectors, centroids)


def test_costs_match_numpy_and_decrease_with_k(spark, tables):
    vectors = np.array(list(read_points(spark, tables).values()))
    report = sorted(queries.kmeans_cost_by_k(spark, tables).collect())
    total_costs = []
    for k in (2, 4, 6, 8, 10):
        rows = [row for row in report if row.k == k]
        centroids = [(row.x, row.y) for row in rows]
        distances = squared_distances(vectors, centroids)
        labels = distances.argmin(axis=1)
        assert [row.cluster for row in rows] == list(range(k))
        assert [row.size for row in rows] == list(np.bincount(labels))
        assert [row.cost for row in rows] == pytest.approx(
            np.bincount(labels, distances.min(1))
        )
        assert_converged(vectors, centroids)
        total_costs.append(sum(row.cost for row in rows))
    assert total_costs == sorted(total_costs, reverse=True)


def test_embeddings_are_mostly_assigned_to_nearest_centroid(spark, tables):
    valid_embeddings = {
        row.vec_id: row.embedding
        for row in spark.read.parquet(table_path(tables, "embeddings")).collect()
        if len(row.embedding or []) == 64
        and np.isfinite(np.array(row.embedding, float)).all()
    }
    assignments = queries.kmeans_embeddings(spark, tables).collect()
    vectors = np.array([valid_embeddings[row.vec_id] for row in assignments])
    labels = np.array([row.cluster for row in assignments])
    assert len(assignments) == len(valid_embeddings)
    assert_mostly_nearest_own_centroid(vectors, labels, 10)
    centroid_distances = np.linalg.norm(
        vectors - compute_centroids(vectors, labels)[labels], axis=1
    )
    assert [row.distance for row in assignments] == pytest.approx(centroid_distances)


def test_regions_are_clustered_by_weekday_profile(spark, tables):
    weekday_trips = defaultdict(lambda: np.zeros(7, dtype=np.int64))
    for row in set(load_records(spark, tables, "trip_lines").collect()):
        weekday_trips[row.region][row.trip_date.weekday()] += row.trips
    assignments = region_weekday_clusters(spark, tables).collect()
    profiles = np.array([weekday_trips[row.region] / row.trips for row in assignments])
    assert {row.region: row.trips for row in assignments} == {
        region: counts.sum()
        for region, counts in weekday_trips.items()
        if counts.sum() > 0
    }
    assert [row.weekend_share for row in assignments] == pytest.approx(
        profiles[:, 5:].sum(axis=1)
    )
    assert_mostly_nearest_own_centroid(
        profiles, np.array([row.cluster for row in assignments]), 3
    )


def test_model_labels_held_out_points_and_is_independent_of_partitioning(spark):
    rng = np.random.default_rng(3)
    true_labels = rng.integers(0, 4, 6000)
    vectors = np.array([[0, 0], [9, 0], [0, 9], [9, 9]])[true_labels] + rng.normal(
        size=(6000, 2)
    )
    training_df = create_features_df(spark, vectors[:5000])
    centroids = list(fit_kmeans(training_df, 4).centres.values())
    labels = squared_distances(vectors[5000:], centroids).argmin(axis=1)
    assert len(set(zip(labels, true_labels[5000:]))) == len(set(labels)) == 4
    assert np.allclose(
        list(fit_kmeans(training_df.repartition(3), 4).centres.values()), centroids
    )


def test_reported_centroids_are_means_of_all_assigned_points(spark):
    clusters = np.random.default_rng(4).normal(size=(2, 10_000, 2)) + [
        [[0, 0]],
        [[20, 0]],
    ]
    report_df = compute_cost_by_k(
        create_features_df(spark, clusters.reshape(-1, 2)), ks=[2]
    )
    assert_rows(report_df.select("x", "y"), clusters.mean(axis=1).tolist())


def test_fit_raises_if_not_converged(spark):
    with pytest.raises(ConvergenceError):
        fit_kmeans(create_features_df(spark, DIAGONAL_POINTS), 2, max_iterations=1)


def test_resuming_from_saved_centroids_matches_uninterrupted_run(spark, tmp_path):
    lines = (f"{x} {y}\n" for x, y in np.random.default_rng(5).random((300, 2)) / 1e4)
    input_path = write_folder(tmp_path / "in", {"points": "".join(lines)})
    initial_centroids = {3: (0.0, 0.0), 8: (1e-5, 0.0)}
    saved_path = str(tmp_path / "first")
    intermediate_df = cluster_points(spark, input_path, saved_path, initial_centroids)
    expected = cluster_points(
        spark, input_path, str(tmp_path / "six"), initial_centroids, iterations=6
    ).collect()
    assert_rows(
        cluster_points(spark, input_path, str(tmp_path / "out"), start_path=saved_path),
        expected,
    )
    assert intermediate_df.collect() != expected


@pytest.mark.parametrize("text", ["0 1 2\n1 x 2\n", "0 1\n", "0 1 2\n0 3 4\n"])
def test_malformed_or_conflicting_centroids_are_rejected(spark, tmp_path, text):
    with pytest.raises(ValueError, match="centres"):
        read_centres(spark, write_folder(tmp_path, {"part-0": text}))


def test_small_outlier_cluster_gets_its_own_centroid(spark):
    main_cluster_df = spark.range(100_000).selectExpr(
        "array(randn(1), randn(2)) AS features"
    )
    model = fit_kmeans(
        main_cluster_df.union(create_features_df(spark, [[900.0, 0.0], [902.0, 0.0]])),
        2,
    )
    assert (901.0, 0.0) in model.means.values()


def test_fewer_distinct_points_than_k_yield_one_cluster_per_point(spark):
    model = fit_kmeans(
        create_features_df(spark, [[0.1, 0.7]] * 5000 + [[3.0, 3.0], [4.0, 3.0]]), 8
    )
    assert sorted(model.centres.values()) == [(0.1, 0.7), (3.0, 3.0), (4.0, 3.0)]
    assert model.iterations == 1


def test_fit_recovers_from_poor_initial_centroids(spark, monkeypatch):
    initial_centroids_by_k = {
        3: {0: (0.0,), 1: (100.0,), 2: (9000.0,)},
        4: {0: (0.0,), 1: (1.0,), 2: (2.0,), 3: (150.0,)},
    }
    monkeypatch.setattr(
        Candidates, "choose_start", lambda _, k, seed: initial_centroids_by_k[k]
    )
    models = fit_kmeans_for(
        create_features_df(spark, [[0.0], [1.0], [2.0], [100.0], [200.0]]), [3, 4]
    )
    assert [len(model.clusters) for model in models.values()] == [3, 4]
    assert models[4].cost < models[3].cost == 2.0
