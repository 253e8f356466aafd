"""Readers for text directories and for *line tables*, which store them in Parquet, one row per line.

Both are read with the same schema:

``file_name``  the file's base name
``line_no``    the line number within the file, ascending
``line``       the text without its terminator; null if it is not valid UTF-8
``line_end``   the line terminator; null if there is none
``landed_at``  the arrival timestamp; for a text file, its modification time
"""

from collections.abc import Collection, Mapping, Sequence
from itertools import chain
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkworks import filesystem
from sparkworks.operators.relational import union_all
from sparkworks.sources.text_files import (
    RECURSIVE_LOOKUP_OPTIONS,
    read_numbered_text,
    text_as_lines,
)

LINE_SCHEMA = "file_name string, line_no bigint, line string, line_end string, landed_at timestamp"
# The unique key of a line, and the sort order that determines which line is the latest.
LINE_KEY = ("file_name", "line_no")
ARRIVAL_ORDER = ("landed_at", *LINE_KEY)

_PARQUET_SUFFIX = ".parquet"
_MIN_CORE_UTILIZATION = 0.25
_MIN_REPARTITION_BYTES = 1024**2


def read_lines(
    spark: SparkSession, path: str, numbered: bool = False, files: Column | None = None
) -> DataFrame:
    """Read a text file, a directory of text files, or a line table, including subdirectories.

    Numbering text lines requires materializing them, so ``line_no`` and ``line_end`` are null for
    text input unless ``numbered`` is set. That also adds ``byte_offset`` and ``byte_length``.

    ``files`` is a predicate on ``file_name``; text files that do not match are never opened. As
    usual in Spark, names starting with a dot or an underscore are treated as metadata and skipped.
    """
    files = F.lit(True) if files is None else files
    if _is_line_table(spark, path):
        lines = (
            spark.read.schema(LINE_SCHEMA)
            .parquet(path, **RECURSIVE_LOOKUP_OPTIONS)
            .where(files)
        )
        return require_line_numbers(lines) if numbered else lines
    filesystem.check_all_visible(spark, path)
    if numbered:
        return read_numbered_text(spark, path, files)
    return text_as_lines(spark.read.text(path, **RECURSIVE_LOOKUP_OPTIONS)).where(files)


def read_corpus(spark: SparkSession, path: str) -> DataFrame:
    """Like :func:`read_lines`, for per-word processing that costs far more than a shuffle.

    Input with few splits, such as a gzip file or a single row group, is repartitioned across all
    cores. Input with enough splits keeps its partitioning.
    """
    lines = read_lines(spark, path)
    num_cores = spark.sparkContext.defaultParallelism
    if lines.rdd.getNumPartitions() > num_cores * _MIN_CORE_UTILIZATION:
        return lines
    total_bytes = sum(
        filesystem.get_total_size(spark, unquote(uri)) for uri in lines.inputFiles()
    )
    return (
        lines.repartition(num_cores) if total_bytes >= _MIN_REPARTITION_BYTES else lines
    )


def read_relations(
    spark: SparkSession,
    paths: Sequence[str],
    file_filters: Mapping[str, Column],
    numbered: Collection[str] = (),
) -> dict[str, DataFrame]:
    """Split the files under one or more paths into named relations by predicates on ``file_name``.

    ``numbered`` lists the relations that need line numbers.
    """
    return {
        name: union_all(
            *(read_lines(spark, path, name in numbered, file_filter) for path in paths)
        )
        for name, file_filter in file_filters.items()
    }


def require_line_numbers(lines: DataFrame) -> DataFrame:
    """Fail on a null ``line_no``, which would otherwise cause incorrect ordering or merging."""
    null_error = F.raise_error(F.lit("this job needs a line_no on every line")).cast(
        "bigint"
    )
    return lines.withColumn("line_no", F.coalesce("line_no", null_error))


def is_parquet(spark: SparkSession, path: str) -> bool:
    """Return whether a path contains Parquet data, partitioned or not."""
    return _parquet_sample(spark, path) is not None


def _is_line_table(spark: SparkSession, path: str) -> bool:
    """Like :func:`is_parquet`, but raise if required line table columns are missing."""
    sample = _parquet_sample(spark, path)
    if sample and (
        missing := {"file_name", "line"}
        - {*filesystem.read_parquet_column_names(spark, sample)}
    ):
        raise ValueError(f"{path} is not a line table: it lacks {sorted(missing)}")
    return sample is not None


def _parquet_sample(spark: SparkSession, path: str) -> str | None:
    """Return one Parquet file path, an empty string for a table without files, or None for text.

    Parquet is detected by extension or content. A directory that mixes Parquet and text is treated
    as a table, so the read fails instead of producing incorrect counts.
    """
    candidates = chain(filesystem.find(spark, path, f"*{_PARQUET_SUFFIX}"), [path])
    sample = next(
        chain.from_iterable(filesystem.iter_data_files(spark, p) for p in candidates),
        "",
    )
    if (sample or path.rstrip("/")).endswith(_PARQUET_SUFFIX):
        return sample
    return sample if sample and filesystem.is_parquet_file(spark, sample) else None
