"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import os
import re
from collections.abc import Iterator
from contextlib import closing

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Magic bytes at the start and end of a Parquet file.
_PARQUET_MAGIC = b"PAR1"


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def join(folder: str, *names: str) -> str:
    """Append names to a path or URI."""
    return "/".join([folder.rstrip("/"), *names])


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing directory."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def get_total_size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def iter_data_files(spark: SparkSession, path: str) -> Iterator[str]:
    """Lazily and recursively yield the non-empty files that are visible to Spark's readers."""
    fs, hadoop_path = resolve_path(spark, path)
    for status in fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else ():
        child_path = status.getPath().toString()
        if child_path.rpartition("/")[2].startswith(("_", ".")):
            continue
        if status.isDirectory():
            yield from iter_data_files(spark, child_path)
        elif status.getLen():
            yield child_path


def find(spark: SparkSession, folder: str, pattern: str) -> Iterator[str]:
    """Yield the paths under ``folder`` that match a glob pattern."""
    return (
        status.getPath().toString() for status in _glob_status(spark, folder, pattern)
    )


def count(spark: SparkSession, folder: str, pattern: str) -> int:
    """Count the paths under ``folder`` that match a glob pattern."""
    return len(_glob_status(spark, folder, pattern))


def _glob_status(spark: SparkSession, folder: str, pattern: str):
    escaped_folder = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", folder)
    fs, hadoop_path = resolve_path(spark, join(escaped_folder, pattern))
    return fs.globStatus(hadoop_path) or []


def is_parquet_file(spark: SparkSession, path: str) -> bool:
    """Return whether a file starts and ends with the Parquet magic bytes, regardless of name."""
    fs, hadoop_path = resolve_path(spark, path)
    tail_offset = fs.getFileStatus(hadoop_path).getLen() - len(_PARQUET_MAGIC)
    with closing(fs.open(hadoop_path)) as stream:
        if tail_offset <= 0 or stream.readNBytes(len(_PARQUET_MAGIC)) != _PARQUET_MAGIC:
            return False
        stream.seek(tail_offset)
        return stream.readAllBytes() == _PARQUET_MAGIC


def read_parquet_column_names(spark: SparkSession, path: str) -> list[str]:
    """Read the column names directly from a Parquet footer to avoid launching a Spark job."""
    fs, hadoop_path = resolve_path(spark, path)
    reader = spark.sparkContext._jvm.org.apache.parquet.hadoop.ParquetFileReader
    schema = reader.readFooter(fs.getConf(), hadoop_path).getFileMetaData().getSchema()
    return [schema.getFieldName(index) for index in range(schema.getFieldCount())]


def check_all_visible(spark: SparkSession, folder: str) -> None:
    """Raise if Spark would silently skip files in a directory because of file name encoding.

    Outside a UTF-8 locale the JVM cannot open local files whose names are not ASCII.
    """
    scheme, _, local_path = qualify_path(spark, folder).partition(":")
    if (
        scheme != "file"
        or _name_encoding(spark) == "UTF-8"
        or not os.path.isdir(local_path)
    ):
        return
    names = (
        name for _, folders, files in os.walk(local_path) for name in (*folders, *files)
    )
    if non_ascii := [name for name in names if not name.isascii()]:
        raise ValueError(
            f"Spark cannot see {non_ascii[0]!r} in {folder}; start it with LANG=C.UTF-8"
        )


def _name_encoding(spark: SparkSession) -> str:
    return spark.sparkContext._jvm.java.lang.System.getProperty("sun.jnu.encoding")


def create_empty_file(spark: SparkSession, path: str) -> None:
    """Create an empty file, failing if it exists."""
    fs, hadoop_path = resolve_path(spark, path)
    fs.create(hadoop_path, False).close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` to a small file, overwriting any existing content."""
    fs, hadoop_path = resolve_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file, returning an empty string if it is missing or currently unreadable."""
    fs, hadoop_path = resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    try:
        with closing(fs.open(hadoop_path)) as stream:
            return stream.readAllBytes().decode()
    except Py4JJavaError:
        return ""
