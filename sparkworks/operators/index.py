"""Line and word offsets within files, and the inverted index built from them.

There are two word offset modes, which are equivalent for single-spaced ASCII:

``bytes``    the word's actual byte offset in its file.
``nominal``  the line's byte offset, plus ``length + 1`` for each preceding word, measured in UTF-16
             code units. This mode also strips leading and trailing control characters from words.
"""

from functools import partial
from typing import Literal, get_args

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkworks.functions.kernels import place_words, posting_items
from sparkworks.functions.text import normalize_whitespace, utf8_length
from sparkworks.operators.blocks import blocks_from_sorted
from sparkworks.operators.relational import secondary_sort, union_all
from sparkworks.plans.ordered_groups import OrderedGroups
from sparkworks.plans.staging import checkpoint

Offsets = Literal["nominal", "bytes"]

_LINE_BUCKET_BITS = 10


def line_offsets(lines: DataFrame) -> DataFrame:
    """Add each line's ``byte_length`` (including the terminator) and ``byte_offset`` in its file.

    The text reader already provides both columns, with exact values even for undecodable lines.
    """
    if "byte_offset" in lines.columns:
        return lines
    with_lengths = lines.withColumn("byte_length", _byte_length())
    file_groups = OrderedGroups.of(with_lengths, ["file_name"], ["line_no"], keep=None)
    return file_groups.with_total_before("byte_offset", "byte_length").rows


def word_postings(lines: DataFrame, offsets: Offsets = "nominal") -> DataFrame:
    """Return ``(word, file_name, line_no, offset)`` for every occurrence of a word."""
    locate_words = partial(place_words, in_bytes=_uses_byte_offsets(offsets))
    schema = "word string, file_name string, line_no bigint, offset bigint"
    return _select_kernel_input(line_offsets(lines)).mapInArrow(locate_words, schema)


def inverted_index(
    lines: DataFrame, offsets: Offsets = "nominal", block_size: int = 1000
) -> DataFrame:
    """Build each word's posting list in blocks, as ``(word, block, posting_count, postings)``.

    Postings are sorted by file name and offset, and formatted as ``file: offset`` plus a space.
    """
    to_items = partial(posting_items, in_bytes=_uses_byte_offsets(offsets))
    blocks = blocks_from_sorted(
        _select_kernel_input(sort_with_byte_offsets(lines)),
        to_items,
        "string",
        block_size,
    )
    return blocks.toDF("word", "block", "posting_count", "postings")


def sort_with_byte_offsets(lines: DataFrame) -> DataFrame:
    """Sort lines by file and line number and add ``byte_offset``, shuffling the text only once.

    Each bucket of consecutive lines stays in one partition, so its running total is computed
    locally. The bucket's starting offset is shuffled with it as an extra row before its first line.
    """
    if "byte_offset" in lines.columns:
        return secondary_sort(lines, ["file_name"], ["line_no"])
    keys = ["file_name", "stretch"]
    bucketed = lines.select(
        "file_name",
        F.shiftright("line_no", _LINE_BUCKET_BITS).alias("stretch"),
        "line_no",
        "line",
        _byte_length().alias("bytes"),
    )
    bucket_sizes = bucketed.groupBy(*keys).agg(F.sum("bytes").alias("total"))
    bucket_offsets = OrderedGroups.of(
        bucket_sizes, ["file_name"], ["stretch"], keep=checkpoint
    )
    bucket_offsets = (
        bucket_offsets.with_total_before("bytes", "total")
        .rows.where("bytes > 0")
        .drop("total")
    )
    running_window = (
        Window.partitionBy(*keys)
        .orderBy("line_no")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        union_all(bucketed, bucket_offsets)
        .repartitionByRange(*keys)
        .withColumn("byte_offset", F.sum("bytes").over(running_window) - F.col("bytes"))
        .where(F.isnotnull("line_no"))
    )


def _byte_length() -> Column:
    return utf8_length("line") + utf8_length("line_end")


def _select_kernel_input(lines: DataFrame) -> DataFrame:
    return lines.select(
        "file_name",
        "line_no",
        "byte_offset",
        normalize_whitespace("line").alias("line"),
    )


def _uses_byte_offsets(offsets: Offsets) -> bool:
    if offsets not in get_args(Offsets):
        raise ValueError(f"offsets must be one of {get_args(Offsets)}, not {offsets!r}")
    return offsets == "bytes"
