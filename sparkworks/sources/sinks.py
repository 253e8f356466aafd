"""Writers for Parquet tables and the jobs' text output formats. Each task writes its own file."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkworks import filesystem
from sparkworks.functions import ColumnOrName, as_column
from sparkworks.operators.relational import sort_by_key

SaveMode = Literal["overwrite", "errorifexists", "append"]
# A column, or an arbitrarily nested tuple of columns.
Nested = ColumnOrName | tuple

NULL_TEXT = "null"
# Glob matching the files that Spark and its output committers write to an output directory.
_OUTPUT_FILES = "{part-*,_SUCCESS,_temporary,.*.crc,.spark-staging-*}"


def check_writable(spark: SparkSession, path: str, mode: SaveMode) -> None:
    """Raise ``FileExistsError`` unless ``path`` is safe to write in this save mode.

    Spark's overwrite mode deletes any existing data. To guard against a mistyped path, only a
    directory of part files from a previous run may be overwritten.
    """
    if mode == "append" or not filesystem.exists(spark, path):
        return
    if mode == "errorifexists":
        raise FileExistsError(f"the output {path} exists already")
    num_entries, num_output_files = (
        filesystem.count(spark, path, pattern) for pattern in ("*", _OUTPUT_FILES)
    )
    if num_entries > num_output_files or not filesystem.is_folder(spark, path):
        raise FileExistsError(
            f"{path} holds something other than the output of an earlier run"
        )


def write_table(rows: DataFrame, path: str, mode: SaveMode = "overwrite") -> DataFrame:
    """Write rows as Parquet and return the written table."""
    check_writable(rows.sparkSession, path, mode)
    rows.write.mode(mode).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_records(
    rows: DataFrame,
    path: str,
    columns: Sequence[ColumnOrName],
    separator: str,
    mode: SaveMode = "overwrite",
) -> None:
    """Write one line per row, with columns delimited by ``separator``."""
    _write_lines(rows, path, concat_columns(columns, separator), mode)


def write_kv(
    rows: DataFrame,
    path: str,
    keys: Sequence[ColumnOrName],
    values: Sequence[ColumnOrName],
    mode: SaveMode = "overwrite",
    sort: bool = False,
) -> None:
    """Write ``key<TAB>value`` lines; multiple keys or values are comma-separated.

    With ``sort``, output is globally sorted by key across part files in name order; composite keys
    are compared as strings.
    """
    if sort:
        rows = sort_by_key(rows, keys, as_text=len(keys) > 1)
    _write_lines(
        rows,
        path,
        F.concat_ws("\t", concat_columns(keys, ","), concat_columns(values, ",")),
        mode,
    )


def write_tuples(
    rows: DataFrame, path: str, shape: tuple, mode: SaveMode = "overwrite"
) -> None:
    """Write rows as nested tuples: the shape ``("k", ("a", "b"))`` produces lines ``(k,(a,b))``."""
    _write_lines(rows, path, _format_nested(shape), mode)


def concat_columns(columns: Sequence[ColumnOrName], separator: str) -> Column:
    """Concatenate columns into a string, writing nulls as ``null`` to preserve field positions."""
    return F.concat_ws(separator, *map(_as_text, columns))


def _as_text(value: ColumnOrName) -> Column:
    return F.coalesce(as_column(value).cast("string"), F.lit(NULL_TEXT))


def _format_nested(shape: Nested) -> Column:
    if not isinstance(shape, tuple):
        return _as_text(shape)
    return F.concat(
        F.lit("("), F.concat_ws(",", *map(_format_nested, shape)), F.lit(")")
    )


def _write_lines(rows: DataFrame, path: str, line: Column, mode: SaveMode) -> None:
    check_writable(rows.sparkSession, path, mode)
    rows.select(line.alias("line")).write.mode(mode).text(path)
