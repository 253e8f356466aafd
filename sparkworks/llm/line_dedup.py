"""Line-level deduplication across documents, for boilerplate such as menus and licence notices."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkworks.llm.arrays import WHITE_SPACE
from sparkworks.llm.tables import (
    SkewAwareAggregate,
    select_id_and_text,
    deduplicate_by_id,
    store,
)
from sparkworks.plans.evaluation import evaluate_once
from sparkworks.plans.staging import release_stage

# A 128-bit hash makes collisions unlikely even with 10**15 distinct lines.
_HASH_HEX_DIGITS = 32


def drop_common_lines(
    docs: DataFrame, min_documents: int = 2, min_length: int = 10
) -> DataFrame:
    """Remove common lines from each document and return ``(doc_id, text, n_lines, n_dropped)``.

    Lines are split on LF. The deduplication key is the line with surrounding whitespace trimmed and
    A-Z lowercased. If a key has at least ``min_length`` code points and occurs in at least
    ``min_documents`` documents, its lines are dropped from all but the document with the smallest
    id. Repeats within a document count once. All other lines keep their content and order.

    A null or empty text counts as one empty line. Rows with a null id are dropped, and rows that
    share an id count as one document.
    """
    docs = select_id_and_text(deduplicate_by_id(docs))
    lines = docs.select(
        "doc_id", F.posexplode(F.split("text", "\n")).alias("position", "line")
    )
    line_hashes = store(
        evaluate_once(lines, {"line": _normalize_line(F.col("line"))})
        .where(F.length("line") >= min_length)
        .select("doc_id", "position", _hash_line_key(F.col("line")).alias("hash"))
    )
    common_hashes = (
        line_hashes.groupBy("hash")
        .agg(
            F.count_distinct("doc_id").alias("documents"),
            F.min("doc_id").alias("owner"),
            F.count("*").alias("members"),
        )
        .where(F.col("documents") >= max(min_documents, 2))
    )
    dropped_positions = store(
        SkewAwareAggregate.of(common_hashes)
        .join(line_hashes, spread_by="doc_id")
        .where("doc_id <> owner")
        .groupBy("doc_id")
        .agg(F.collect_list("position").alias("dropped"))
    )
    release_stage(line_hashes)
    # Force a sort-merge join: the position lists compress so well that Spark would otherwise
    # broadcast them even when their in-memory size far exceeds the broadcast threshold.
    return _reassemble_documents(
        docs.join(dropped_positions.hint("merge"), "doc_id", "left")
    )


def _normalize_line(line: Column) -> Column:
    trimmed = F.btrim(line, F.lit(WHITE_SPACE))
    # ``lower`` is much faster than ``translate``, but equivalent only for ASCII input.
    is_ascii = F.octet_length(line) == F.length(line)
    ascii_lowercased = F.translate(
        trimmed, string.ascii_uppercase, string.ascii_lowercase
    )
    return F.when(is_ascii, F.lower(trimmed)).otherwise(ascii_lowercased)


def _hash_line_key(key: Column) -> Column:
    return F.unhex(F.substring(F.sha2(key, 256), 1, _HASH_HEX_DIGITS))


def _reassemble_documents(docs: DataFrame) -> DataFrame:
    doc_lines = docs.select(
        "doc_id",
        F.split("text", "\n").alias("lines"),
        F.coalesce("dropped", F.array()).alias("dropped"),
    )
    retained_positions = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "dropped"
    )
    retained_lines = F.transform(
        retained_positions, lambda position: F.get("lines", position)
    )
    return evaluate_once(doc_lines, {"lines": F.col("lines")}).select(
        "doc_id",
        F.concat_ws("\n", retained_lines).alias("text"),
        F.size("lines").cast("bigint").alias("n_lines"),
        F.size("dropped").cast("bigint").alias("n_dropped"),
    )
