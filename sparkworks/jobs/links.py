"""PageRank jobs for link graphs stored as ``page target target ...`` adjacency lists."""

import itertools

from pyspark.sql import DataFrame, SparkSession

from sparkworks.jobs.guard import open_validator, open_validated_job
from sparkworks.operators.graph import LinkGraph
from sparkworks.operators.pagerank import DAMPING, RANK_SCHEMA, pagerank
from sparkworks.sources.layouts import ADJACENCY, RANK
from sparkworks.sources.lines import read_lines
from sparkworks.sources.records import OnError, read_delimited
from sparkworks.sources.sinks import write_kv
from sparkworks.sources.versions import VersionedFolder


def read_ranks(spark: SparkSession, path: str) -> DataFrame:
    """Read ``page rank`` lines as ``(page, rank)``. Fails on malformed lines or duplicate pages."""
    ranks = read_delimited(spark, path, RANK, on_error="fail")
    if duplicate := ranks.groupBy("page").count().where("count > 1").first():
        raise ValueError(f"{path} lists page {duplicate.page} more than once")
    return ranks


def rank_pages(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    iterations: int = 3,
    damping: float = DAMPING,
    sort: bool = False,
    on_error: OnError = "quarantine",
    start_path: str | None = None,
) -> DataFrame:
    """Compute PageRank for pages with inbound links and write ``page<TAB>rank`` lines.

    If ``start_path`` is set, the initial ranks are read from a previous run's output at that path.
    """
    inputs = [input_path, start_path] if start_path else [input_path]
    with open_validated_job(spark, inputs, output_path, on_error) as validator:
        initial_ranks = read_ranks(spark, start_path) if start_path else None
        graph = LinkGraph.of(
            validator.records(read_lines(spark, input_path), ADJACENCY)
        )
        ranks = pagerank(graph, iterations, damping, initial_ranks)
        write_kv(ranks, output_path, ["page"], ["rank"], sort=sort)
    return ranks


def rank_pages_resumably(
    spark: SparkSession,
    input_path: str,
    state_path: str,
    iterations: int = 10,
    damping: float = DAMPING,
    on_error: OnError = "quarantine",
) -> DataFrame:
    """Run PageRank up to step ``iterations``, resuming from the latest checkpoint.

    Every step is checkpointed, and partially written checkpoints are ignored. Fails if the saved
    ranks belong to a different graph or damping factor.
    """
    with open_validator(spark, [input_path], state_path, on_error) as validator:
        graph = LinkGraph.of(
            validator.records(read_lines(spark, input_path), ADJACENCY)
        )

    state = VersionedFolder(spark, state_path)
    run_key = f"graph-{graph.fingerprint % 2**64:016x}-damping-{damping}"
    checkpoints = {}
    for version in state.history():
        step, _, saved_run_key = version.label.removeprefix("step-").partition("-")
        if saved_run_key != run_key:
            raise ValueError(
                f"{state_path} holds the ranks of another graph or damping factor"
            )
        checkpoints[int(step)] = version
    last_step = max((step for step in checkpoints if step <= iterations), default=0)
    initial_ranks = state.read(
        [checkpoints[last_step]] if last_step else [], "ranks", RANK_SCHEMA
    )
    if last_step and last_step == iterations:
        return initial_ranks

    step_counter = itertools.count(last_step + 1)

    def save_checkpoint(ranks: DataFrame) -> DataFrame:
        version = state.commit(f"step-{next(step_counter)}-{run_key}", {"ranks": ranks})
        return state.read([version], "ranks", RANK_SCHEMA)

    return pagerank(
        graph, iterations - last_step, damping, initial_ranks, keep=save_checkpoint
    )
