"""Execution context for iterative algorithms that repeatedly scan the same large DataFrame."""

import uuid
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from sparkworks.plans.sizing import task_count
from sparkworks.plans.staging import checkpoint, release_checkpoint
from sparkworks.session import derived_session


class Loop:
    """Context manager for an isolated session with a fixed partition count and scoped caches.

    Adaptive query execution (AQE) loses a checkpoint's partitioning, so every iteration would
    reshuffle its state. With AQE disabled, the state and cached data stay co-partitioned and each
    iteration is a single job. The caller's session is unchanged, and cached DataFrames are
    unpersisted on exit. If ``partitions`` is omitted, it is derived from ``row_count``.
    """

    def __init__(
        self, spark: SparkSession, row_count: int, partitions: int | None = None
    ) -> None:
        self.partitions = partitions or task_count(spark, row_count)
        self.session = derived_session(
            spark,
            {
                "spark.sql.adaptive.enabled": "false",
                "spark.sql.shuffle.partitions": str(self.partitions),
            },
        )
        self._caller = spark
        self._cached: list[DataFrame] = []
        self._state: DataFrame | None = None

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        while self._cached:
            self._cached.pop().unpersist()

    def bring_in(self, df: DataFrame) -> DataFrame:
        """Return ``df`` bound to the loop's session."""
        return _transfer_to_session(df, self.session)

    def hand_back(self, df: DataFrame) -> DataFrame:
        """Return ``df`` bound to the caller's session."""
        return _transfer_to_session(df, self._caller)

    def keep(self, state: DataFrame) -> DataFrame:
        """Checkpoint the current iteration's state, then release the previous checkpoint."""
        previous, self._state = self._state, checkpoint(state)
        if previous is not None:
            release_checkpoint(previous)
        return self._state

    def cache(self, df: DataFrame) -> DataFrame:
        """Cache ``df`` until the context exits. Blocks lost with an executor are recomputed."""
        self._cached.append(df.persist())
        return df


def _transfer_to_session(df: DataFrame, session: SparkSession) -> DataFrame:
    """Transfer a plan to another session via a global temp view, which all sessions can access."""
    if df.sparkSession is session:
        return df
    view_name = f"sparkworks_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        session.catalog.dropGlobalTempView(view_name)
