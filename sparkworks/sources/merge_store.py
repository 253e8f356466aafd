"""Merge-on-read tables that are updated incrementally, one batch at a time.

Each batch is stored as a delta, so merge cost scales with the batch rather than the table. Readers
merge the deltas. To limit read amplification, a merge periodically compacts the newest versions
into the one it writes. Compaction stops at a version larger than the newer ones combined, so a row
is rewritten only about once each time the table doubles in size.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sparkworks import filesystem
from sparkworks.operators.aggregates import sum_by
from sparkworks.sources.versions import CHANGES, SINCE, Version, VersionedFolder


@dataclass(frozen=True)
class MergeRule:
    """A table's schema and the function that merges rows with the same key.

    ``fold`` must give the same result however its input is partitioned and re-aggregated, as sum,
    min and last-write-wins do.
    """

    schema: str
    fold: Callable[[DataFrame], DataFrame]


def sum_merge_rule(keys: Mapping[str, str], measures: Sequence[str]) -> MergeRule:
    """Build a rule that sums integer ``measures``; ``keys`` maps key columns to SQL types."""
    column_types = {**keys, **dict.fromkeys(measures, "bigint")}
    schema = ", ".join(f"{name} {sql_type}" for name, sql_type in column_types.items())
    return MergeRule(schema, partial(sum_by, keys=list(keys), measures=measures))


@dataclass(frozen=True)
class MergeStore:
    """Named tables under ``path`` that each merge updates in one atomic commit.

    Readers scan at most ``max_live_versions`` directories.
    """

    spark: SparkSession
    path: str
    tables: Mapping[str, MergeRule]
    max_live_versions: int = 16

    def is_new(self) -> bool:
        """Return True if no merge has been committed yet."""
        return not self._folder.live()

    def read(self, name: str) -> DataFrame:
        """Read a table as of the last committed merge; empty if there is none."""
        rule = self.tables[name]
        return rule.fold(self._folder.read(self._folder.live(), name, rule.schema))

    def merge(
        self, changes: Mapping[str, DataFrame], batch_id: str | None = None
    ) -> bool:
        """Merge changes into every table and return True.

        If ``batch_id`` matches the last merge, as when a restarted stream replays a batch, write
        nothing and return False.
        """
        if changes.keys() != self.tables.keys():
            raise ValueError(
                f"a merge needs changes for exactly the tables {list(self.tables)}"
            )
        live_versions = self._folder.live()
        if (
            batch_id
            and live_versions
            and live_versions[0].label.partition("-")[2] == batch_id
        ):
            return False

        to_compact = self._to_absorb(live_versions)
        merged_tables = {}
        for name, rule in self.tables.items():
            df = changes[name].to(StructType.fromDDL(rule.schema))
            if to_compact:
                df = df.union(self._folder.read(to_compact, name, rule.schema))
            merged_tables[name] = rule.fold(df)
        prefix = f"{SINCE}{to_compact[-1].replaces_from}" if to_compact else CHANGES
        self._folder.commit(
            f"{prefix}-{batch_id}" if batch_id else prefix, merged_tables
        )
        return True

    def superseded_paths(self) -> list[str]:
        """Return directories that new readers no longer need, for the caller's retention job."""
        return self._folder.superseded_paths()

    @property
    def _folder(self) -> VersionedFolder:
        return VersionedFolder(self.spark, self.path)

    def _to_absorb(self, live_versions: list[Version]) -> list[Version]:
        """Select the versions to compact, or none while below ``max_live_versions``.

        They run from the newest through the oldest that is no larger than all newer ones combined.
        """
        if len(live_versions) < self.max_live_versions:
            return []
        sizes = [
            filesystem.get_total_size(self.spark, version.path)
            for version in live_versions
        ]
        eligible_indices = (i for i, size in enumerate(sizes) if size <= sum(sizes[:i]))
        return live_versions[: 1 + max(eligible_indices, default=0)]
