"""Fault-tolerant storage for intermediate results.

Everything is written to the shared directory configured in ``spark.checkpoint.dir``, so losing an
executor causes a re-read rather than a job failure.
"""

import tempfile
import uuid
from collections.abc import Callable
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from sparkworks import filesystem

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_scratch_made: set[str] = set()
_stage_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="sparkworks-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path ending in ``label``, in a new subdirectory of the shared directory."""
    folder = filesystem.join(shared_folder(spark), f"sparkworks-{uuid.uuid4().hex}")
    _scratch_made.add(folder)
    return filesystem.join(folder, label)


def release_scratch(spark: SparkSession) -> None:
    """Delete this process's scratch directories and checkpoints, invalidating dependent results."""
    for folder in list(_scratch_made):
        _remove_owned_folder(spark, folder)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and truncate the lineage. Cheapest for data read once or twice."""
    shared_folder(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    _scratch_made.add(_checkpoint_folder(checkpointed_df))
    return checkpointed_df


def release_checkpoint(checkpointed_df: DataFrame) -> None:
    """Delete the files of a :func:`checkpoint` result that is no longer needed."""
    _remove_owned_folder(
        checkpointed_df.sparkSession, _checkpoint_folder(checkpointed_df)
    )


def stage(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a temporary Parquet table and read it back.

    More expensive to write than a checkpoint, but later reads can prune columns and row groups,
    and the optimizer gets accurate size statistics.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, "staged")
    rows.write.parquet(path)
    staged_df = spark.read.schema(rows.schema).parquet(path)
    _stage_folders[staged_df] = path.rpartition("/")[0]
    return staged_df


def release_stage(*staged_dfs: DataFrame) -> None:
    """Delete the files of :func:`stage` results that are no longer needed."""
    for df in staged_dfs:
        _remove_owned_folder(df.sparkSession, _stage_folders.pop(df))


def keep_with_totals(
    rows: DataFrame,
    keep: Callable[[DataFrame], DataFrame] = checkpoint,
    **totals: Column,
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint or stage ``rows`` and compute the ``totals`` aggregates in the same pass.

    The metrics are observed in the job's final stage, where Spark counts a retried task only once.
    """
    observation = Observation()
    observed_df = rows.observe(
        observation, *(expr.alias(name) for name, expr in totals.items())
    )
    return keep(observed_df), observation.get


def _checkpoint_folder(checkpointed_df: DataFrame) -> str:
    return (
        checkpointed_df._jdf.queryExecution().analyzed().rdd().getCheckpointFile().get()
    )


def _remove_owned_folder(spark: SparkSession, folder: str) -> None:
    """Delete ``folder`` only if this process created it. All library deletions go through here."""
    if folder in _scratch_made:
        _scratch_made.remove(folder)
        fs, path = filesystem.resolve_path(spark, folder)
        fs.delete(path, True)
