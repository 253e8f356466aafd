"""Deduplication of long passages across documents.

MinHash LSH finds candidate paragraph pairs, which are verified by exact Jaccard similarity and
grouped into connected components. One document per component keeps its paragraphs. Paragraph
matching misses passages embedded in a longer paragraph, so those are detected by
:mod:`sparkworks.llm.windows` and removed along with the duplicate paragraphs.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkworks.llm.arrays import (
    WHITE_SPACE,
    Batches,
    RaggedArray,
    slice_batches,
    lengths_to_offsets,
    build_shingle_sets,
    split_words,
)
from sparkworks.llm.linking import link_similar_texts
from sparkworks.llm.sketches import MinHash, SimilarityConfig
from sparkworks.llm.tables import select_id_and_text, deduplicate_by_id, store
from sparkworks.llm.windows import find_repeated_windows, find_cross_document_duplicates
from sparkworks.plans.staging import release_stage

_PARAGRAPH_SCHEMA = "doc_id bigint, first_word bigint, end_word bigint, text string"
_PROBE_SCHEMA = "shingle bigint, id bigint, size bigint"
_CLEANED_SCHEMA = (
    "doc_id bigint, text string, removed_words bigint,"
    " removed array<struct<first_word bigint, end_word bigint, source_id bigint>>"
)
_IS_WORD_BYTE = ~np.isin(np.arange(256), list(WHITE_SPACE.encode()))
# Probes beyond the minimum needed to prune a paragraph. Affects performance only, not results.
_EXTRA_PROBES = 2


def drop_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    similarity: SimilarityConfig = SimilarityConfig(),
    sketch: MinHash = MinHash(),
) -> DataFrame:
    """Remove duplicate passages and return ``(doc_id, text, removed_words, removed)`` per document.

    Paragraphs are LF-delimited. A paragraph is a duplicate if a chain of near duplicates links it
    to a document with a smaller id. One shorter than ``min_words`` is combined with an adjacent
    duplicate if both have the same source document or are also adjacent in an earlier document.
    Any ``min_words`` consecutive words found in an earlier document are duplicates too. Adjacent
    or overlapping duplicates are merged into one passage, which is removed if it has at least
    ``min_words`` words. Isolated short lines and repeats within a single document are kept.

    ``removed`` lists zero-based, end-exclusive word spans, each with the smallest id of a document
    containing one of its duplicates. One of the two whitespace gaps around a span is kept, and the
    rest of the text is unchanged. Null text is treated as empty. Rows with a null id are dropped,
    and the rest are deduplicated by id.
    """
    if min_words < 1:
        raise ValueError(f"min_words must be positive, not {min_words}")
    docs = select_id_and_text(deduplicate_by_id(docs))
    paragraph_spans = find_repeated_paragraphs(docs, min_words, similarity, sketch)
    spans = paragraph_spans.unionByName(find_repeated_windows(docs, min_words))
    sorted_spans = F.sort_array(
        F.collect_list(F.struct("first_word", "end_word", "source_id"))
    )
    spans_by_doc = store(spans.groupBy("doc_id").agg(sorted_spans.alias("spans")))
    docs_with_spans = docs.join(spans_by_doc.hint("merge"), "doc_id", "left")
    return docs_with_spans.mapInArrow(
        partial(_remove_passages, min_words), _CLEANED_SCHEMA
    )


def find_repeated_paragraphs(
    docs: DataFrame, min_words: int, similarity: SimilarityConfig, sketch: MinHash
) -> DataFrame:
    """Return duplicate paragraph spans as ``(doc_id, first_word, end_word, source_id)``.

    ``docs`` must contain unique, non-null ``(doc_id, text)`` rows.
    """
    paragraphs = docs.mapInArrow(_split_paragraphs, _PARAGRAPH_SCHEMA)
    # Materialise the generated ids before use so that task retries cannot reassign them.
    with_ids = store(paragraphs.withColumn("id", F.monotonically_increasing_id()))
    unique_ids = store(_find_unique_paragraphs(with_ids, similarity))
    paragraphs = store(with_ids.join(unique_ids.hint("merge"), "id", "left_anti"))
    release_stage(with_ids, unique_ids)
    labels = link_similar_texts(paragraphs, sketch, similarity)
    labelled = store(paragraphs.join(labels, "id").drop("id", "text", "size"))
    release_stage(paragraphs, labels)
    duplicates = store(
        find_cross_document_duplicates(
            labelled.withColumn("key", F.col("label")), "key"
        )
    )
    long_spans = duplicates.where(F.expr("end_word - first_word") >= min_words).drop(
        "label"
    )
    return long_spans.unionByName(_find_shared_paragraph_pairs(duplicates)).where(
        "doc_id <> source_id"
    )


def _find_shared_paragraph_pairs(duplicates: DataFrame) -> DataFrame:
    """Return spans of adjacent paragraph pairs that share a source or are adjacent elsewhere."""
    next_paragraphs = duplicates.selectExpr(
        "doc_id", "first_word AS end_word", "struct(end_word, label, source_id) AS next"
    )
    pairs = store(
        duplicates.join(
            next_paragraphs.hint("merge"), ["doc_id", "end_word"]
        ).selectExpr(
            "doc_id",
            "first_word",
            "next.end_word AS end_word",
            "xxhash64(label, next.label) AS pair",
            "if(source_id = next.source_id, source_id, NULL) AS source_id",
        )
    )
    # A common line inside a copied passage has an earlier source document than its neighbours.
    duplicate_pairs = find_cross_document_duplicates(pairs.drop("source_id"), "pair")
    return (
        pairs.where(F.isnotnull("source_id")).drop("pair").unionByName(duplicate_pairs)
    )


def _find_unique_paragraphs(
    paragraphs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the ids of paragraphs that cannot have a near duplicate and so need no signature.

    Uses prefix filtering, which never misses a match. Each paragraph's probes are its smallest
    shingle hashes, a few more than a near duplicate could be missing. For a similar pair, the
    smallest shared shingles are probes of both: at least ``_EXTRA_PROBES + 1`` of them, unless the
    pair shares fewer in total.
    """
    probes = paragraphs.select("id", "text").mapInArrow(
        partial(_generate_probes, similarity), _PROBE_SCHEMA
    )
    shingle_stats = probes.groupBy("shingle").agg(
        F.count("*").alias("members"),
        F.min("id").alias("id"),
        F.min("size").alias("size"),
    )
    unmatched_counts = shingle_stats.where("members = 1").groupBy("id", "size").count()
    return unmatched_counts.where(
        ~similarity.is_reached(F.expr("size - count"), F.col("size"))
    ).select("id")


def _generate_probes(similarity: SimilarityConfig, batches: Batches) -> Batches:
    for batch in slice_batches(batches):
        sets = build_shingle_sets(batch["text"], similarity.shingle_words)
        sizes = sets.lengths[sets.owners]
        probes = sets.where(
            similarity.is_reached(sizes - sets.places + _EXTRA_PROBES, sizes)
        )
        yield pa.record_batch(
            {
                "shingle": probes.values.view(np.int64),
                "id": batch["id"].take(probes.owners),
                "size": sets.lengths[probes.owners],
            }
        )


def _split_paragraphs(batches: Batches) -> Batches:
    for batch in slice_batches(batches):
        doc_lines = pc.split_pattern(batch["text"], "\n")
        lines = doc_lines.flatten()
        _, words = split_words(lines)
        word_counts = RaggedArray(
            words.lengths, lengths_to_offsets(doc_lines.value_lengths().to_numpy())
        )
        non_empty = np.flatnonzero(word_counts.values)
        doc_indices = word_counts.owners[non_empty]
        first_words = (
            words.offsets[non_empty] - words.offsets[word_counts.offsets[doc_indices]]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "first_word": first_words,
                "end_word": first_words + word_counts.values[non_empty],
                "text": lines.take(non_empty),
            }
        )


def _remove_passages(min_words: int, batches: Batches) -> Batches:
    for batch in slice_batches(batches):
        passages = _merge_spans(batch["spans"])
        removed = passages.where(
            passages.values[:, 1] - passages.values[:, 0] >= min_words
        )
        pairs = zip(batch["text"].to_pylist(), removed.lists())
        texts = pa.array(
            [_remove_spans(text, spans.tolist()) for text, spans in pairs],
            batch["text"].type,
        )
        starts, ends, _ = fields = removed.values.T
        spans = pa.StructArray.from_arrays(
            list(fields), ["first_word", "end_word", "source_id"]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": texts,
                "removed_words": np.diff(
                    lengths_to_offsets(ends - starts)[removed.offsets]
                ),
                "removed": pa.ListArray.from_arrays(removed.offsets, spans),
            }
        )


def _merge_spans(spans: pa.ListArray) -> RaggedArray:
    """Merge adjacent or overlapping sorted spans per document into ``(start, end, source_id)``."""
    starts, ends, source_ids = (field.to_numpy() for field in spans.flatten().flatten())
    starts_by_doc = RaggedArray(
        starts, lengths_to_offsets(spans.value_lengths().fill_null(0).to_numpy())
    )
    # Offset each document past the previous one so a single cumulative maximum covers the batch.
    doc_offsets = starts_by_doc.owners * (ends.max(initial=0) + 1)
    is_first = np.ones(len(starts), dtype=bool)
    is_first[1:] = (starts + doc_offsets)[1:] > np.maximum.accumulate(
        ends + doc_offsets
    )[:-1]
    group_starts = np.flatnonzero(is_first)
    merged = (
        starts[group_starts],
        np.maximum.reduceat(ends, group_starts),
        np.minimum.reduceat(source_ids, group_starts),
    )
    return RaggedArray(np.stack(merged, axis=1), starts_by_doc.where(is_first).offsets)


def _remove_spans(text: str, spans: list[list[int]]) -> str:
    """Remove word spans, keeping the whitespace gap with more newlines between remaining words."""
    if not spans:
        return text
    encoded = text.encode()
    in_word = _IS_WORD_BYTE[np.frombuffer(encoded, np.uint8)]
    word_boundaries = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
    # Row i holds the start and end of the gap before word i; the last gap follows the last word.
    gaps = np.concatenate([[0], word_boundaries, [len(encoded)]]).reshape(-1, 2)
    chunks, cursor = [], 0
    for start, end, _ in spans:
        before = slice(*gaps[start])
        after = slice(*gaps[end])
        chunks.append(encoded[cursor : before.start])
        if start > 0 and end < len(gaps) - 1:
            chunks.append(
                max(encoded[before], encoded[after], key=lambda gap: gap.count(b"\n"))
            )
        cursor = after.stop
    return b"".join([*chunks, encoded[cursor:]]).decode()
