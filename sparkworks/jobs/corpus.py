"""Word count and indexing jobs for a plain-text corpus."""

from pyspark.sql import DataFrame, SparkSession

from sparkworks.analytics.corpus import build_word_dictionary
from sparkworks.jobs.guard import check_output
from sparkworks.operators.index import Offsets, inverted_index, word_postings
from sparkworks.operators.relational import sort_by_key
from sparkworks.operators.words import word_count
from sparkworks.plans.staging import checkpoint
from sparkworks.sources.lines import read_corpus, read_lines
from sparkworks.sources.sinks import write_kv, write_table, write_tuples


def count_words(
    spark: SparkSession, input_path: str, output_path: str, sort: bool = False
) -> DataFrame:
    """Count every word and write ``word<TAB>count`` lines. Fails if the output exists."""
    check_output(spark, [input_path], output_path, "errorifexists")
    counts = checkpoint(word_count(read_corpus(spark, input_path)))
    write_kv(counts, output_path, ["word"], ["count"], "errorifexists", sort)
    return counts


def count_space_pieces(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Count tokens delimited by single spaces and write ``(word,count)`` lines.

    Fails if the output exists.
    """
    check_output(spark, [input_path], output_path, "errorifexists")
    counts = checkpoint(word_count(read_corpus(spark, input_path), tokenizer="space"))
    write_tuples(counts, output_path, ("word", "count"), "errorifexists")
    return counts


def build_inverted_index(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    offsets: Offsets = "nominal",
    block_size: int = 1000,
    sort: bool = False,
) -> DataFrame:
    """Index each word's files and offsets, and write a ``word<TAB>postings`` line per block."""
    check_output(spark, [input_path], output_path, "overwrite")
    lines = read_lines(spark, input_path, numbered=True)
    index = inverted_index(lines, offsets, block_size)
    blocks = sort_by_key(index, ["word", "block"]) if sort else index
    write_kv(blocks, output_path, ["word"], ["postings"])
    return index


def build_postings_table(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Write a Parquet table of every word occurrence with its exact byte offset."""
    check_output(spark, [input_path], output_path, "overwrite")
    postings = word_postings(
        read_lines(spark, input_path, numbered=True), offsets="bytes"
    )
    postings = postings.selectExpr(
        "file_name", "offset AS byte_offset", "line_no", "word"
    )
    return write_table(postings, output_path)


def publish_dictionary(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Write ``word<TAB>count`` lines, globally sorted by word across files in name order."""
    check_output(spark, [input_path], output_path, "overwrite")
    counts = checkpoint(word_count(read_corpus(spark, input_path)))
    write_kv(counts, output_path, ["word"], ["count"], sort=True)
    return build_word_dictionary(counts)
