"""Read text files as one row per line, optionally with line numbers and byte offsets.

Spark reads a large file in parallel splits and exposes neither line numbers nor offsets. Lines are
ordered within a split, so each task numbers its own splits, and a table with one row per split
supplies the cumulative offsets. The text itself is not shuffled.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkworks import filesystem
from sparkworks.functions.kernels import count_within_splits, uncompressed_sizes
from sparkworks.operators.joins import join_unique
from sparkworks.plans.staging import keep_with_totals, stage

# By default, Spark reads either a directory's own files or its ``name=value`` partitions.
RECURSIVE_LOOKUP_OPTIONS = {"recursiveFileLookup": True}

_BYTE_ORDER_MARK_BYTES = 3
_LINE_WITH_END = r"[^\r\n]*(?:\r\n|\r|\n)"
# Extensions that Spark treats as compressed, and those whose uncompressed size a task can compute.
_COMPRESSED = r"(?i)\.(gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)\z"
_MEASURABLE = "*.{gz,bz2}"
_MAX_MEASURED_BYTES = 256 * 1024**2


def text_as_lines(text_df: DataFrame) -> DataFrame:
    """Convert a batch or streaming text source to the line table schema, without line numbers."""
    return text_df.select(
        _base_name().alias("file_name"),
        F.lit(None).cast("bigint").alias("line_no"),
        F.try_validate_utf8("value").alias("line"),
        F.lit(None).cast("string").alias("line_end"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
    )


def read_numbered_text(
    spark: SparkSession, path: str, file_filter: Column | None = None
) -> DataFrame:
    """Read matching files with the line table schema plus ``byte_offset`` and ``byte_length``.

    Lines are keyed by file base name and line number, so duplicate file names raise an error.
    """
    file_filter = F.lit(True) if file_filter is None else file_filter
    scanned = _scan_lines(spark, path, file_filter)
    schema = f"{scanned.schema.toDDL()}, line_no bigint, byte_offset bigint"
    numbered = stage(scanned.mapInArrow(count_within_splits, schema))
    lines = join_unique(
        numbered, _split_corrections(_split_stats(numbered, path, file_filter)), "split"
    ).fillna(0)

    added_lf_bytes = F.when(
        F.col("line_no") == F.col("line_with_added_lf"), 1
    ).otherwise(0)
    return lines.select(
        "file_name",
        (F.col("line_no") + F.col("lines_before")).alias("line_no"),
        "line",
        F.nullif(
            F.left("line_end", F.length("line_end") - added_lf_bytes), F.lit("")
        ).alias("line_end"),
        "landed_at",
        (F.col("byte_offset") + F.col("bytes_before")).alias("byte_offset"),
        (F.col("byte_length") - added_lf_bytes).alias("byte_length"),
    )


def uncompressed_file_name() -> Column:
    """Return ``file_name`` without its ``.gz`` extension."""
    return F.regexp_replace("file_name", r"\.gz\z", "")


def check_no_hidden_files(spark: SparkSession, path: str) -> None:
    """Raise if a directory contains data that Spark would treat as metadata and skip."""
    filesystem.check_all_visible(spark, path)
    (visible_bytes,) = _read_whole_files(spark, path).agg(F.sum("length")).first()
    if hidden_bytes := filesystem.get_total_size(spark, path) - (visible_bytes or 0):
        raise ValueError(
            f"{hidden_bytes} bytes in {path} lie under names that begin with '.' or '_'"
        )


def _read_whole_files(spark: SparkSession, path: str, **options: str) -> DataFrame:
    return spark.read.load(path, "binaryFile", **RECURSIVE_LOOKUP_OPTIONS, **options)


def _base_name() -> Column:
    """Return the decoded file name. Spark URL-encodes names but leaves plus signs literal."""
    name = F.col("_metadata.file_name")
    decoded = F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
    return F.when(name.contains("%"), decoded).otherwise(name)


def _scan_lines(spark: SparkSession, path: str, file_filter: Column) -> DataFrame:
    """Read lines in file order, each tagged with a ``split`` ID of the form ``start size path``."""
    text_df = spark.read.text(path, lineSep="\n", **RECURSIVE_LOOKUP_OPTIONS)
    text_df = text_df.withColumn("file_name", _base_name()).where(file_filter)
    line_with_lf = F.concat("value", F.lit("\n"))
    # A lone CR also terminates a line. Latin-1 maps bytes to characters one to one, so invalid
    # UTF-8 keeps its byte length through the regex match.
    has_lone_cr = F.replace(line_with_lf, F.lit("\r\n")).contains("\r")
    latin1_text = F.decode(line_with_lf.cast("binary"), "ISO-8859-1")
    parts = F.regexp_extract_all(latin1_text, F.lit(_LINE_WITH_END), 0)
    raw_lines = F.when(
        has_lone_cr, F.transform(parts, lambda part: F.encode(part, "ISO-8859-1"))
    )
    return (
        text_df.select(
            F.concat_ws(
                " ",
                "_metadata.file_block_start",
                "_metadata.file_size",
                "_metadata.file_path",
            ).alias("split"),
            "file_name",
            F.col("_metadata.file_modification_time").alias("landed_at"),
            F.explode(raw_lines.otherwise(F.array(line_with_lf.cast("binary")))).alias(
                "raw"
            ),
        )
        .selectExpr(
            "*", "length(raw) - if(endswith(raw, X'0D0A'), 2, 1) AS text_length"
        )
        .selectExpr(
            "split",
            "file_name",
            "landed_at",
            "try_validate_utf8(string(substring(raw, 1, text_length))) AS line",
            "string(substring(raw, text_length + 1)) AS line_end",
            "bigint(length(raw)) AS byte_length",
        )
    )


def _split_stats(
    numbered: DataFrame, input_path: str, file_filter: Column
) -> DataFrame:
    """Return ``(split, start, path, size, lines, bytes)``; ``size`` is the uncompressed file size.

    Measuring a compressed file requires loading all of it into memory. For very large files or
    unsupported codecs, ``size`` is null and the text is assumed to have no BOM and to end with LF.
    """
    start, size, path = (F.split("split", " ", 3)[index] for index in range(3))
    file_name_window = Window.partitionBy(uncompressed_file_name())
    splits, metrics = keep_with_totals(
        numbered.groupBy("split", "file_name").agg(
            start.cast("bigint").alias("start"),
            path.alias("path"),
            F.when(~path.rlike(_COMPRESSED), size.cast("bigint")).alias("size"),
            F.count("*").alias("lines"),
            F.sum("byte_length").alias("bytes"),
            F.min(path).over(file_name_window).alias("first_path"),
        ),
        compressed=F.count_if(F.isnull("size")),
        repeated=F.min(
            F.when(F.col("path") != F.col("first_path"), F.col("file_name"))
        ),
    )
    if metrics["repeated"] is not None:
        raise ValueError(
            f"{input_path} has several files called {metrics['repeated']!r}"
        )
    if not metrics["compressed"]:
        return splits

    compressed_files = _read_whole_files(
        numbered.sparkSession, input_path, pathGlobFilter=_MEASURABLE
    )
    sizes = (
        compressed_files.withColumn("file_name", _base_name())
        .where(file_filter & F.col("length").between(1, _MAX_MEASURED_BYTES))
        .selectExpr("_metadata.file_path AS path", "content")
        .mapInArrow(uncompressed_sizes, "path string, size bigint")
    )
    splits_with_sizes = splits.join(sizes.toDF("path", "measured"), "path", "left")
    return splits_with_sizes.withColumn("size", F.coalesce("size", "measured"))


def _split_corrections(splits: DataFrame) -> DataFrame:
    """Return line number and byte offset corrections for the splits that need them.

    The scan also strips any byte order mark (BOM) and ends every file with LF. Both are detected
    from the difference between the bytes scanned and the uncompressed file size.
    """
    file_window = Window.partitionBy("path")
    running_window = file_window.orderBy("start")

    size_diff = F.col("size") - F.sum("bytes").over(file_window)
    has_bom = size_diff.isin(_BYTE_ORDER_MARK_BYTES, _BYTE_ORDER_MARK_BYTES - 1)
    lf_was_added = size_diff.isin(-1, _BYTE_ORDER_MARK_BYTES - 1)
    bom_bytes = F.when(has_bom, _BYTE_ORDER_MARK_BYTES).otherwise(0)
    is_last_split = F.isnull(F.lead("split").over(running_window))
    return splits.select(
        "split",
        (F.sum("lines").over(running_window) - F.col("lines")).alias("lines_before"),
        (F.sum("bytes").over(running_window) - F.col("bytes") + bom_bytes).alias(
            "bytes_before"
        ),
        F.when(lf_was_added & is_last_split, F.col("lines")).alias(
            "line_with_added_lf"
        ),
    ).where("bytes_before > 0 OR line_with_added_lf IS NOT NULL")
