"""Find exact duplicate passages across documents, regardless of paragraph boundaries.

Each sliding window of words gets a single MinHash: the minimum hash of its shingles. Adjacent
windows usually share a MinHash, so each *run* of them is shuffled as one row. Identical windows
always collide. If all colliding runs are identical, they are confirmed as duplicates; only the
remaining runs are compared window by window.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkworks.llm.arrays import (
    Batches,
    slice_batches,
    concat_ranges,
    find_run_boundaries,
    hash_windows,
    hash_words,
)
from sparkworks.llm.tables import SkewAwareAggregate, store
from sparkworks.plans.staging import release_stage

_RUN_SCHEMA = (
    "anchor bigint, digest bigint, doc_id bigint, first_word bigint, windows bigint"
)
_WINDOW_SCHEMA = "hash bigint, doc_id bigint, first_word bigint"
# Shorter shingles give longer runs, but more collisions between different windows.
_SEQUENCE_SHARE = 0.3


def find_repeated_windows(docs: DataFrame, width: int) -> DataFrame:
    """Return duplicate spans as ``(doc_id, first_word, end_word, source_id)``.

    Expects unique, non-null ``(doc_id, text)`` rows. The spans may overlap, and cover exactly the
    windows of ``width`` words that also occur in a document with a smaller id. Matching is
    case-sensitive and ignores whitespace differences.
    """
    runs = store(docs.mapInArrow(partial(_extract_runs, width), _RUN_SCHEMA))
    digests_differ = (F.min("digest") != F.max("digest")).alias("varied")
    candidates = store(find_cross_document_duplicates(runs, "anchor", digests_differ))
    release_stage(runs)

    unverified = candidates.where("varied").groupBy("doc_id")
    unverified = unverified.agg(
        F.collect_list(F.struct("first_word", "windows")).alias("runs")
    )
    windows = store(
        docs.join(unverified, "doc_id").mapInArrow(
            partial(_extract_windows, width), _WINDOW_SCHEMA
        )
    )
    verified = find_cross_document_duplicates(windows, "hash").withColumn(
        "windows", F.lit(1)
    )

    end_word = f"first_word + windows + {width - 1} AS end_word"
    columns = ["doc_id", "first_word", end_word, "source_id"]
    spans = (
        candidates.where("NOT varied")
        .selectExpr(columns)
        .union(verified.selectExpr(columns))
    )
    return spans.where("doc_id <> source_id")


def find_cross_document_duplicates(
    df: DataFrame, key: str, *aggregates: Column
) -> DataFrame:
    """Return rows whose key occurs in multiple documents, with the lowest id as ``source_id``.

    ``df`` should already be materialized.
    """
    key_stats = df.groupBy(key).agg(
        F.min("doc_id").alias("source_id"),
        F.max("doc_id").alias("last_id"),
        F.count("*").alias("members"),
        *aggregates,
    )
    duplicate_keys = SkewAwareAggregate.of(
        key_stats.where("source_id < last_id").drop("last_id")
    )
    return duplicate_keys.join(df, spread_by="doc_id").drop(key, "members")


def _extract_runs(width: int, batches: Batches) -> Batches:
    shingle_size = max(1, round(_SEQUENCE_SHARE * width))
    for batch in slice_batches(batches):
        words = hash_words(batch["text"])
        windows = hash_windows(words, width)
        shingles = hash_windows(words, shingle_size)
        min_hashes = _sliding_minima(shingles.values, width - shingle_size + 1)
        anchors = min_hashes[concat_ranges(shingles.offsets[:-1], windows.lengths)]
        run_bounds = np.union1d(find_run_boundaries(anchors), windows.offsets)
        run_starts = run_bounds[:-1]
        yield pa.record_batch(
            {
                "anchor": anchors[run_starts].view(np.int64),
                "digest": np.add.reduceat(windows.values, run_starts).view(np.int64),
                "doc_id": batch["doc_id"].take(windows.owners[run_starts]),
                "first_word": windows.places[run_starts],
                "windows": np.diff(run_bounds),
            }
        )


def _extract_windows(width: int, batches: Batches) -> Batches:
    for batch in slice_batches(batches):
        windows = hash_windows(hash_words(batch["text"]), width)
        first_words, counts = (
            field.to_numpy() for field in batch["runs"].flatten().flatten()
        )
        run_doc_indices = np.repeat(
            np.arange(len(batch)), batch["runs"].value_lengths().to_numpy()
        )
        doc_indices = np.repeat(run_doc_indices, counts)
        positions = concat_ranges(first_words, counts)
        yield pa.record_batch(
            {
                "hash": windows.values[windows.offsets[doc_indices] + positions].view(
                    np.int64
                ),
                "doc_id": batch["doc_id"].take(doc_indices),
                "first_word": positions,
            }
        )


def _sliding_minima(values: np.ndarray, window_size: int) -> np.ndarray:
    """Compute the sliding-window minimum by repeatedly doubling the covered range."""
    covered = 1
    while covered < window_size:
        shift = min(covered, window_size - covered)
        values = np.minimum(values[:-shift], values[shift:])
        covered = covered + shift
    return values
