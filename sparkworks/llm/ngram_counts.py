"""Exact n-gram counts, aggregated in shards whose number scales with the input size.

Tasks pre-aggregate each slice, so even the most frequent n-gram is shuffled only once per slice.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sparkworks.llm.arrays import (
    Batches,
    slice_batches,
    find_run_boundaries,
    hash_words,
)
from sparkworks.llm.ngram_keys import (
    KEY_BITS,
    MESSAGE_TEXT_BYTES,
    SPARE_BITS,
    cross,
    compute_ngram_keys,
    pack,
    pack_rising,
    shard_ranges,
    unpack,
    unpack_rising,
)

_COUNT_SCHEMA = pa.schema(
    dict.fromkeys(
        ["language", "gram", "context", "suffix", "occurrences", "kinds"], pa.int64()
    )
)
# Row indices of the count matrix used within a task.
_GRAM, _SUFFIX, _LANGUAGE, _OCCURRENCES = range(4)
_NO_LANGUAGE = np.uint64(1 << KEY_BITS)
_TEXT_BYTES_PER_SHARD = 6 << 20


def count_ngrams(
    texts: DataFrame, text_bytes: int, n: int, lump_singletons: bool
) -> DataFrame:
    """Count the n-grams in non-null ``(language, text)`` rows.

    Returns ``(language, gram, context, suffix, occurrences, kinds)``. Each n-gram has one row with
    its keys and ``kinds`` set to 1. With ``lump_singletons``, n-grams that occur once are collapsed
    into one row per language and shard, with null keys and their count in ``kinds``. Rows with a
    null language count the contexts that are not lower-order n-grams: the start of a text, or the
    empty context for unigrams.
    """
    shard_bits = (text_bytes // _TEXT_BYTES_PER_SHARD).bit_length()

    def aggregate_shard(messages: pa.Table) -> pa.Table:
        counts = _merge_counts(
            [_unpack_counts(parts.as_py()) for parts in messages["parts"]]
        )
        return _counts_to_table(counts, n, lump_singletons)

    return (
        texts.mapInArrow(
            partial(_build_count_messages, n, shard_bits),
            "shard bigint, parts array<binary>",
        )
        .groupBy("shard")
        .applyInArrow(
            aggregate_shard, ", ".join(f"{name} bigint" for name in _COUNT_SCHEMA.names)
        )
    )


def _build_count_messages(n: int, shard_bits: int, batches: Batches) -> Batches:
    for rows in slice_batches(batches, max_bytes=MESSAGE_TEXT_BYTES):
        counts = _merge_counts(
            [_extract_occurrences(chunk, n) for chunk in slice_batches([rows])]
        )
        if shards := dict(shard_ranges(counts[_GRAM], shard_bits)):
            parts = [
                _pack_counts(counts[:, shard_slice]) for shard_slice in shards.values()
            ]
            yield pa.record_batch({"shard": list(shards), "parts": parts})


def _extract_occurrences(rows: pa.RecordBatch, n: int) -> np.ndarray:
    keys, targets = compute_ngram_keys(hash_words(rows["text"]), rows["language"], n)
    positions = targets.values
    has_words = targets.lengths > 0
    ngram_counts = (
        keys[n][positions],
        keys[n - 1][positions],
        keys[0][positions],
        np.uint64(1),
    )

    first_positions = positions[targets.offsets[:-1][has_words]]
    if n == 1:
        start_keys = keys[0][first_positions]
        occurrences = targets.lengths[has_words].astype(np.uint64)
    else:
        start_keys = keys[n - 1][first_positions - 1]
        occurrences = np.uint64(1)
    start_counts = start_keys, np.uint64(0), _NO_LANGUAGE, occurrences
    return np.hstack(
        [np.broadcast_arrays(*ngram_counts), np.broadcast_arrays(*start_counts)]
    )


def _merge_counts(partial_counts: list[np.ndarray]) -> np.ndarray:
    """Sum counts into one column per n-gram, sorted by key. Suffix bits disambiguate collisions."""
    counts = np.hstack(partial_counts)
    partial_counts.clear()
    group_keys = counts[_GRAM] << SPARE_BITS | counts[_SUFFIX] % (1 << SPARE_BITS)
    sort_order = np.argsort(group_keys)
    starts = find_run_boundaries(group_keys[sort_order])[:-1]
    merged = counts.take(sort_order[starts], axis=1)
    merged[_OCCURRENCES] = np.add.reduceat(counts[_OCCURRENCES][sort_order], starts)
    return merged


def _pack_counts(counts: np.ndarray) -> list[bytes]:
    ngrams, suffixes, languages, occurrences = counts
    encoded_languages = pa.array(languages).dictionary_encode()
    arrays = (
        suffixes,
        occurrences,
        encoded_languages.dictionary.to_numpy(),
        encoded_languages.indices.to_numpy(),
    )
    return [pack_rising(ngrams), *map(pack, arrays)]


def _unpack_counts(parts: list[bytes]) -> np.ndarray:
    ngrams, *packed_arrays, language_indices = parts
    suffixes, occurrences, languages = (
        unpack(part, np.uint64) for part in packed_arrays
    )
    languages = languages[unpack(language_indices, np.int32)]
    return np.stack(
        [unpack_rising(ngrams, np.uint64), suffixes, languages, occurrences]
    )


def _counts_to_table(counts: np.ndarray, n: int, lump_singletons: bool) -> pa.Table:
    is_start_context = counts[_LANGUAGE] == _NO_LANGUAGE
    is_collapsed = (counts[_OCCURRENCES] == 1) & ~is_start_context & lump_singletons
    ngrams, suffixes, languages, occurrences = counts[
        :, ~is_start_context & ~is_collapsed
    ]
    contexts = cross(ngrams, suffixes) if n > 1 else languages
    start_counts = counts[:, is_start_context]
    singleton_languages, singleton_counts = np.unique(
        counts[_LANGUAGE][is_collapsed], return_counts=True
    )
    groups = [
        [languages, ngrams, contexts, suffixes, occurrences, np.ones_like(ngrams)],
        [None, start_counts[_GRAM], None, None, start_counts[_OCCURRENCES], None],
        [
            singleton_languages,
            None,
            None,
            None,
            np.ones_like(singleton_languages),
            singleton_counts,
        ],
    ]
    tables = (
        pa.table(
            {
                name: column
                for name, column in zip(_COUNT_SCHEMA.names, columns)
                if column is not None
            }
        )
        for columns in groups
    )
    return pa.concat_tables(tables, promote_options="permissive").cast(_COUNT_SCHEMA)
