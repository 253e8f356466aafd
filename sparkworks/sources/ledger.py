"""Track which input lines have already been merged into a table.

Each ledger row holds a bitmap for 64 consecutive line numbers of a file. This keeps the ledger
much smaller than the input and avoids join skew, even for a single very large file.

In a line table, ``(file_name, line_no)`` always identifies the same line. Text files have no such
guarantee, as they can be rewritten or replaced, so the line count and a hash of every merged file
version are also recorded.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkworks.operators.joins import join_unique
from sparkworks.sources.merge_store import MergeRule

_LINE_BUCKET = "shiftright(line_no, 6) AS stretch"
_LINE_BITMASK = "shiftleft(1L, int(line_no & 63))"
_LINE_HASH = "xxhash64(line_no, line)"
# Push a file name filter down to the ledger scan when a batch has at most this many files.
_MAX_NAMED_FILES = 200


def _merge_entries(entries: DataFrame) -> DataFrame:
    """Merge bitmaps per bucket, sorting by file so that selective scans skip most row groups."""
    buckets_df = entries.groupBy("file_name", "stretch").agg(
        F.bit_or("seen").alias("seen")
    )
    return buckets_df.sortWithinPartitions("file_name", "stretch")


SIDE_TABLES = {
    "ledger": MergeRule(
        "file_name string, stretch bigint, seen bigint", _merge_entries
    ),
    "editions": MergeRule(
        "file_name string, lines bigint, digest bigint", lambda df: df.distinct()
    ),
}


class ChangedFileError(ValueError):
    """Raised when a text file no longer starts with its previously merged lines."""


def to_ledger_entries(lines_df: DataFrame) -> DataFrame:
    """Build the ledger entries that mark these lines as processed."""
    return lines_df.selectExpr("file_name", _LINE_BUCKET, f"{_LINE_BITMASK} AS seen")


def prune_ledger(ledger_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Filter the ledger to the batch's files to reduce the scan, unless there are too many files."""
    names = [
        name
        for (name,) in lines_df.select("file_name")
        .distinct()
        .take(_MAX_NAMED_FILES + 1)
    ]
    if len(names) > _MAX_NAMED_FILES:
        return ledger_df
    return ledger_df.where(F.col("file_name").isin(names))


def not_in_ledger(df: DataFrame, ledger_df: DataFrame) -> DataFrame:
    """Return the rows whose ``(file_name, line_no)`` is not in the ledger."""
    joined_df = df.selectExpr("*", _LINE_BUCKET).join(
        ledger_df.hint("merge"), ["file_name", "stretch"], "left"
    )
    return joined_df.where(f"(coalesce(seen, 0L) & {_LINE_BITMASK}) = 0").select(
        *df.columns
    )


def to_file_fingerprints(lines_df: DataFrame) -> DataFrame:
    """Compute ``(file_name, lines, digest)`` per file. The input must contain complete files."""
    return lines_df.groupBy("file_name").agg(
        F.count("*").alias("lines"), F.expr(f"bit_xor({_LINE_HASH}) AS digest")
    )


def check_append_only(df: DataFrame, versions_df: DataFrame) -> None:
    """Raise unless each previously merged file matches a recorded version or extends the longest."""
    expected_df = (
        versions_df.join(
            to_file_fingerprints(df).selectExpr("file_name", "lines AS now"),
            "file_name",
        )
        .groupBy("file_name", "now")
        .agg(F.expr("least(max(lines), now) AS lines"))
        .join(versions_df, ["file_name", "lines"], "left")
    )
    changed = (
        join_unique(df, expected_df, "file_name", "inner")
        .where("line_no <= lines")
        .groupBy("file_name", "digest")
        .agg(F.expr(f"bit_xor({_LINE_HASH}) AS found"))
        .where("found IS DISTINCT FROM digest")
        .first()
    )
    if changed:
        raise ChangedFileError(
            f"{changed.file_name!r} differs from what was merged under its name"
        )
