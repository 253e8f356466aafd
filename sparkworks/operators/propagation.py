"""Message passing along graph edges for iterative algorithms."""

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkworks.plans.iteration import Loop
from sparkworks.plans.sizing import hot_key_threshold


class EdgeIndex:
    """Distinct edges ``(src, dst, ...)``, shuffled once and cached for the duration of a loop.

    Edges are partitioned by source, so iterations do not reshuffle them. The exception is *hubs*,
    sources with more edges than the hot-key threshold. To avoid skew, their edges are spread evenly
    and their values are broadcast, which is safe because there can be only a few hubs per task.
    Pass precomputed out-degrees as ``degrees`` to save a pass over the edges.
    """

    def __init__(
        self,
        loop: Loop,
        edges: DataFrame,
        edge_count: int,
        degrees: DataFrame | None = None,
    ) -> None:
        hub_threshold = hot_key_threshold(loop.session, edge_count)
        edges = loop.bring_in(edges)
        self._hubs: list[int] = []
        if loop.partitions > 1:
            degrees = edges.groupBy("src").count() if degrees is None else degrees
            hubs = degrees.toDF("src", "count").where(F.col("count") > hub_threshold)
            self._hubs = [row.src for row in hubs.collect()]
        if self._hubs:
            self._is_hub = F.col("src").isin(self._hubs)
            self._hub_edges = loop.cache(edges.where(self._is_hub).repartition("dst"))
            edges = edges.where(~self._is_hub)
        self._edges = loop.cache(edges.repartition("src"))

    def send(
        self, values: DataFrame, how: Literal["inner", "left"] = "inner"
    ) -> DataFrame:
        """Join the edges with ``values``, a materialized DataFrame with one row per ``src``."""
        messages = self._edges.join(values.hint("shuffle_hash"), "src", how)
        if not self._hubs:
            return messages
        hub_values = F.broadcast(values.where(self._is_hub))
        return messages.union(self._hub_edges.join(hub_values, "src", how))
