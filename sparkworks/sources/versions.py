"""Versioned directories with atomic commits.

Each commit writes a new numbered subdirectory, which becomes visible once its commit marker exists.
An interrupted writer leaves a subdirectory without a marker, which readers ignore. Nothing is
renamed or deleted, so this is also safe on object stores. A single writer is assumed.

A small index file lists the live versions, so read and commit costs do not grow as old versions
accumulate. If the index is missing or partially written, the directory is listed instead.
"""

import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession

from sparkworks import filesystem
from sparkworks.plans.concurrency import run_concurrently
from sparkworks.plans.sizing import small_table
from sparkworks.sources.sinks import write_table

COMMIT_MARKER = "_COMMITTED"
INDEX_FILE = "_RECENT"
# Label prefixes for a delta, and for a compaction that replaces versions from a given number on.
CHANGES, SINCE = "changes", "since"

_INDEX_END = "end"


@dataclass(frozen=True, order=True)
class Version:
    """A version's number, its writer-assigned label, and the directory containing its tables."""

    number: int
    label: str
    path: str

    @property
    def replaces_from(self) -> int:
        """The lowest version number that this version supersedes; its own number for a delta."""
        prefix = self.label.partition("-")[0]
        if prefix.startswith(SINCE):
            return int(prefix.removeprefix(SINCE))
        return self.number if prefix == CHANGES else 0


@dataclass(frozen=True)
class VersionedFolder:
    """Reads and commits versions under ``path``."""

    spark: SparkSession
    path: str

    def history(self) -> Iterator[Version]:
        """Iterate over all committed versions, newest first. Commit markers are checked lazily."""
        return filter(self._is_complete, self._listed())

    def live(self) -> list[Version]:
        """Return the committed versions that have not been superseded, newest first."""
        live_versions, upper_bound = [], math.inf
        for version in self._recent():
            if version.number < upper_bound and self._is_complete(version):
                live_versions.append(version)
                upper_bound = version.replaces_from
        return live_versions

    def superseded_paths(self) -> list[str]:
        """Return directories that new readers no longer need, for the caller's retention job."""
        live_numbers = {version.number for version in self.live()}
        older_versions = (
            version
            for version in self._listed()
            if version.number < max(live_numbers, default=0)
        )
        return [
            version.path
            for version in older_versions
            if version.number not in live_numbers
        ]

    def read(self, versions: Iterable[Version], name: str, schema: str) -> DataFrame:
        """Read the named table from the given versions."""
        paths = [filesystem.join(version.path, name) for version in versions]
        if not paths:
            return small_table(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def commit(self, label: str, tables: Mapping[str, DataFrame]) -> Version:
        """Atomically commit the tables as the next version."""
        number = 1 + max((version.number for version in self._recent()), default=0)
        version = self._version(f"v{number:06d}-{quote(label, safe='')}")
        # Write the index first so it never misses a committed version or an allocated number.
        dir_names = [v.path.rpartition("/")[2] for v in (version, *self.live())]
        filesystem.write_text(
            self.spark, self._index, "\n".join([*dir_names, _INDEX_END])
        )
        writes = [
            partial(
                write_table, df, filesystem.join(version.path, name), "errorifexists"
            )
            for name, df in tables.items()
        ]
        run_concurrently(self.spark, writes)
        filesystem.create_empty_file(
            self.spark, filesystem.join(version.path, COMMIT_MARKER)
        )
        return version

    @property
    def _index(self) -> str:
        return filesystem.join(self.path, INDEX_FILE)

    def _recent(self) -> list[Version]:
        *dir_names, footer = filesystem.read_text(self.spark, self._index).split("\n")
        return (
            list(map(self._version, dir_names))
            if footer == _INDEX_END
            else self._listed()
        )

    def _listed(self) -> list[Version]:
        paths = filesystem.find(self.spark, self.path, "v[0-9]*-*")
        return sorted(
            (self._version(path.rpartition("/")[2]) for path in paths), reverse=True
        )

    def _version(self, dir_name: str) -> Version:
        number, _, label = dir_name.removeprefix("v").partition("-")
        return Version(
            int(number), unquote(label), filesystem.join(self.path, dir_name)
        )

    def _is_complete(self, version: Version) -> bool:
        return filesystem.exists(
            self.spark, filesystem.join(version.path, COMMIT_MARKER)
        )


class SnapshotTable:
    """A table that is overwritten atomically, so readers always see a complete snapshot."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self._editions = VersionedFolder(spark, path)
        self._schema = schema

    def publish(self, df: DataFrame) -> None:
        """Commit ``df`` as the current snapshot."""
        self._editions.commit("edition", {"rows": df})

    def read(self) -> DataFrame:
        """Read the current snapshot; empty if none has been published."""
        return self._editions.read(self._editions.live(), "rows", self._schema)

    def superseded_paths(self) -> list[str]:
        """Return directories that new readers no longer need, for the caller's retention job."""
        return self._editions.superseded_paths()
