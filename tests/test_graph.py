"""Tests comparing graph algorithms with pure Python reference implementations."""

import random
from collections import Counter, defaultdict, deque
from itertools import pairwise

import pytest

from sparkworks.jobs.links import rank_pages, rank_pages_resumably, read_ranks
from sparkworks.operators import paths
from sparkworks.operators.components import connected_components
from sparkworks.operators.graph import LinkGraph, two_hop_audience
from sparkworks.operators.pagerank import (
    pagerank,
    pagerank_step,
    rank_contributions,
    standard_pagerank,
)
from sparkworks.operators.triangles import triangle_counts
from sparkworks.plans.iteration import Loop
from sparkworks.plans.sizing import MIN_SHARE_SETTING, small_table
from sparkworks.plans.staging import checkpoint
from sparkworks.queries import links
from sparkworks.queries.tables import load_records
from tests.support import assert_rows, write_folder

# Page 0 has no in-link and page 3 has no out-link.
FOUR_PAGES = [(0, [1, 2]), (1, [2, 3]), (2, [1]), (3, [])]


def create_graph(spark, adjacency):
    return LinkGraph.of(
        small_table(spark, adjacency, "src bigint, targets array<bigint>")
    )


def read_adjacency_lists(spark, data_dir):
    return (
        load_records(spark, data_dir, "link_lines").select("src", "targets").collect()
    )


def get_nodes_and_edges(adjacency):
    pages = {page for src, targets in adjacency for page in (src, *targets)}
    return pages, [(src, dst) for src, targets in adjacency for dst in targets]


def build_reverse_adjacency(edges):
    predecessors = defaultdict(set)
    for src, dst in edges:
        predecessors[dst].add(src)
    return predecessors


def compute_bfs_distances(predecessors, target):
    hops, queue = {target: 0}, deque([target])
    while queue:
        page = queue.popleft()
        for source in predecessors[page] - hops.keys():
            hops[source] = hops[page] + 1
            queue.append(source)
    return hops


def compute_bfs_components(adjacency):
    pages, edges = get_nodes_and_edges(adjacency)
    neighbours = build_reverse_adjacency(edges + [(dst, src) for src, dst in edges])
    while pages:
        component = compute_bfs_distances(neighbours, min(pages)).keys()
        yield from ((page, min(component), len(component)) for page in component)
        pages -= component


def test_pagerank_uses_initial_rank_for_pages_without_in_links(spark):
    graph = create_graph(spark, FOUR_PAGES)
    first_step_df = pagerank_step(graph)
    assert_rows(first_step_df, [(1, 0.35625), (2, 0.25), (3, 0.14375)])
    assert_rows(
        pagerank_step(graph, first_step_df),
        [(1, 0.35625), (2, 0.29515625), (3, 0.18890625)],
    )
    assert_rows(pagerank(graph), [(1, 0.3946328125), (2, 0.29515625), (3, 0.18890625)])
    contributions_df = rank_contributions(graph, first_step_df).where("dst = 2")
    assert_rows(contributions_df, [(0, 2, 1, 0.125), (1, 2, 1, 0.178125)])


def test_graph_from_edges_matches_graph_from_adjacency_lists(spark):
    edges_df = small_table(
        spark, get_nodes_and_edges(FOUR_PAGES)[1], "src bigint, dst bigint"
    )
    graph = LinkGraph.from_edges(edges_df, pages=spark.range(5))
    expected = pagerank(create_graph(spark, [*FOUR_PAGES, (4, [])])).collect()
    assert_rows(pagerank(graph), expected)


def test_pagerank_tolerates_cache_eviction_after_each_iteration(spark):
    evicted_rdds = []

    def checkpoint_and_evict_cache(df):
        checkpointed_df = checkpoint(df)
        for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            evicted_rdds.append(cached_rdd.unpersist(True))
        return checkpointed_df

    ranks_df = pagerank(
        create_graph(spark, FOUR_PAGES), keep=checkpoint_and_evict_cache
    )
    assert evicted_rdds
    assert_rows(ranks_df, [(1, 0.3946328125), (2, 0.29515625), (3, 0.18890625)])


def test_resuming_from_saved_ranks_matches_uninterrupted_run(spark, tmp_path):
    input_path = write_folder(tmp_path / "in", {"links": "0 1 2\n1 2 3\n2 1\n3\n"})
    rank_pages(spark, input_path, str(tmp_path / "first"))
    resumed_df = rank_pages(
        spark, input_path, str(tmp_path / "out"), start_path=str(tmp_path / "first")
    )
    assert_rows(
        resumed_df, pagerank(create_graph(spark, FOUR_PAGES), iterations=6).collect()
    )


@pytest.mark.parametrize(
    ("text", "problem"), [("1 high\n", "bad_value"), ("1 1\n1 2\n", "once")]
)
def test_rejects_malformed_or_duplicate_ranks(spark, tmp_path, text, problem):
    with pytest.raises(ValueError, match=problem):
        read_ranks(spark, write_folder(tmp_path, {"part-0": text}))


def test_rejects_saved_ranks_when_same_edges_are_grouped_differently(spark, tmp_path):
    state_path = str(tmp_path / "state")
    rank_pages_resumably(
        spark, write_folder(tmp_path / "a", {"l": "0 1 2\n1 0\n"}), state_path, 1
    )
    with pytest.raises(ValueError, match="another graph"):
        rank_pages_resumably(
            spark, write_folder(tmp_path / "b", {"l": "0 1\n0 2\n1 0\n"}), state_path
        )


def test_standard_pagerank_stops_at_max_iterations(spark):
    ranks_df, iterations = standard_pagerank(
        create_graph(spark, FOUR_PAGES), max_iterations=3
    )
    expected = [0.09133056640625, 0.37310888671875, 0.28463916015625, 0.25092138671875]
    assert iterations == 3
    assert_rows(ranks_df, enumerate(expected))


def test_converged_pagerank_matches_python_reference(spark, tables):
    pages, edges = get_nodes_and_edges(read_adjacency_lists(spark, tables))
    out_degree = Counter(src for src, _ in edges)
    ranks, iterations, delta = dict.fromkeys(pages, 1 / len(pages)), 0, 1.0
    while delta >= 1e-4:
        dangling_mass = sum(
            rank for page, rank in ranks.items() if not out_degree[page]
        )
        next_ranks = dict.fromkeys(pages, (0.15 + 0.85 * dangling_mass) / len(pages))
        for src, dst in edges:
            next_ranks[dst] += 0.85 * ranks[src] / out_degree[src]
        delta = sum(abs(next_ranks[page] - ranks[page]) for page in pages)
        ranks, iterations = next_ranks, iterations + 1

    assert sum(ranks.values()) == pytest.approx(1)
    assert_rows(
        links.pagerank_converged(spark, tables),
        [(*item, iterations) for item in ranks.items()],
    )


def test_connected_components_match_bfs(spark, tables):
    expected = compute_bfs_components(read_adjacency_lists(spark, tables))
    assert_rows(links.link_components(spark, tables), expected)


def test_connected_components_on_long_chains_star_and_isolated_pages(spark, configure):
    configure(MIN_SHARE_SETTING, "150")
    ids = random.Random(4).sample(range(-2000, 2000), 1500)
    chains = [
        (a, [b])
        for chain_ids in (ids[:900], ids[900:1200])
        for a, b in pairwise(chain_ids)
    ]
    adjacency = [*chains, (ids[1200], ids[1201:]), (5000, []), (5001, [5001])]
    assert_rows(
        connected_components(create_graph(spark, adjacency)),
        compute_bfs_components(adjacency),
    )


def test_hop_counts_match_bfs(spark, tables):
    pages, edges = get_nodes_and_edges(read_adjacency_lists(spark, tables))
    in_degree = Counter(dst for _, dst in edges)
    target = min(pages, key=lambda page: (-in_degree[page], page))
    hops = compute_bfs_distances(build_reverse_adjacency(edges), target)
    expected = [(page, target, hops.get(page)) for page in pages]
    assert_rows(links.hops_to_most_linked_page(spark, tables), expected)


def test_long_paths_need_far_fewer_spark_jobs_than_hops(spark):
    rng = random.Random(6)
    adjacency = [(page + 1, [page]) for page in range(400)]
    adjacency += [(page, [page + 1]) for page in range(150, 300)]
    adjacency += [(page + 3, [page]) for page in rng.sample(range(390), 12)]
    adjacency += [(1000, [1001]), (1001, [1000]), (7, [1000])]
    pages, edges = get_nodes_and_edges(adjacency)
    hops = compute_bfs_distances(build_reverse_adjacency(edges), 0)

    spark.sparkContext.setJobGroup("long-paths", "counts the jobs of one search")
    result_df = paths.hops_to(create_graph(spark, adjacency), 0)
    job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup("long-paths")
    assert_rows(result_df, [(page, hops.get(page)) for page in pages])
    assert 0 < len(job_ids) < max(hops.values()) / 2


def test_large_frontier_preserves_parallelism_when_few_edges_remain(
    spark, configure, monkeypatch
):
    configure(MIN_SHARE_SETTING, "50")
    partition_counts = []

    def loop_spy(*args):
        loop = Loop(*args)
        partition_counts.append(loop.partitions)
        return loop

    monkeypatch.setattr(paths, "Loop", loop_spy)
    adjacency = [(page + 1, [page]) for page in range(7)] + [
        (page, [7]) for page in range(100, 1100)
    ]
    hops = dict(
        paths.hops_to(create_graph(spark, [*adjacency, (2000, [100])]), 0).collect()
    )
    assert (hops[1099], hops[2000]) == (8, 9)
    assert len(partition_counts) == 2 and min(partition_counts) > 1


def test_triangle_counts_scale_to_wheel_graph_with_high_degree_hub(spark):
    num_spokes = 50_000
    adjacency = [
        (page, [0, page % num_spokes + 1]) for page in range(1, num_spokes + 1)
    ]
    result_df = triangle_counts(create_graph(spark, [*adjacency, (-1, [-1]), (-2, [])]))
    summary_df = result_df.groupBy("neighbours", "triangles", "closure").count()
    hub_row = (num_spokes, num_spokes, 2 / (num_spokes - 1), 1)
    assert_rows(summary_df, [hub_row, (3, 2, 2 / 3, num_spokes), (0, 0, 0.0, 2)])


def test_hop_counts_when_graph_is_too_dense_for_path_doubling(spark, monkeypatch):
    monkeypatch.setattr(paths, "_MAX_FINISHED_PARTS", 1)
    layers = [[0]] + [
        list(range(10 * depth, 10 * depth + 10)) for depth in range(1, 19)
    ]
    adjacency = [
        (page, prev_layer) for prev_layer, layer in pairwise(layers) for page in layer
    ]
    expected = [(page, depth) for depth, layer in enumerate(layers) for page in layer]
    assert_rows(paths.hops_to(create_graph(spark, adjacency), 0), expected)


def test_two_hop_audience_approximates_exact_counts(spark, tables):
    pages, edges = get_nodes_and_edges(read_adjacency_lists(spark, tables))
    one_hop = build_reverse_adjacency(edges + [(page, page) for page in pages])
    exact_counts = {
        page: len(set().union(*(one_hop[neighbour] for neighbour in one_hop[page])))
        for page in pages
    }
    estimates = links.approx_two_hop_audience(spark, tables).collect()
    assert len(estimates) == len(pages)
    assert dict(estimates) == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_two_hop_audience_scales_to_high_degree_hub(spark):
    hub_in_links = [(page, [0]) for page in range(1, 10_001)]
    graph = create_graph(spark, [*hub_in_links, (0, list(range(10_001, 20_001)))])
    audience = dict(two_hop_audience(graph).collect())
    assert audience[1] == 1
    assert audience[20_000] == pytest.approx(10_002, rel=0.05)
