"""Executor-side text scoring: look up n-gram weights in a sharded model.

A *request* holds the distinct keys in one shard's range and the documents each key occurs in.
A bitmap of the model's keys filters out most n-grams that are not in the model. The shard joins
the keys to its weights and responds with one message containing a weight sum per document.
Messages carry document ids, so they stay correct if a retried task slices its input differently.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast

from sparkworks.llm.arrays import (
    Batches,
    RaggedArray,
    find,
    slice_batches,
    find_run_boundaries,
    hash_words,
)
from sparkworks.llm.ngram_keys import (
    KEY_BITS,
    MESSAGE_TEXT_BYTES,
    SPARE_BITS,
    UNSEEN,
    compute_ngram_keys,
    pack,
    pack_rising,
    shard_ranges,
    unpack,
    unpack_rising,
)

# ``origin`` identifies the slice a request came from. It is null for a shard's weights.
MESSAGE_SCHEMA = "shard bigint, origin bigint, parts array<binary>"


class ShardLayout(NamedTuple):
    """A model's order and the number of leading key bits that select the shard and filter bit."""

    order: int
    shard_bits: int
    filter_bits: int


def pack_shard(layout: ShardLayout, weights: pa.Table) -> pa.Table:
    """Pack a shard's ``(key, weight)`` rows into one row, with its part of the filter bitmap."""
    keys, key_indices = np.unique(weights["key"].to_numpy(), return_inverse=True)
    weight_sums = np.bincount(key_indices, weights["weight"].to_numpy()).astype(
        np.int64
    )
    bitmap = np.zeros(1 << (layout.filter_bits - layout.shard_bits), dtype=bool)
    bitmap[(keys >> (KEY_BITS - layout.filter_bits)) % len(bitmap)] = True
    return pa.table(
        {
            "shard": weights["shard"][:1],
            "origin": pa.nulls(1, pa.int64()),
            "parts": [[pack_rising(keys), pack_rising(weight_sums)]],
            "filter": [np.packbits(bitmap, bitorder="little").tobytes()],
        }
    )


def requests(layout: ShardLayout, key_filter: Broadcast, batches: Batches) -> Batches:
    """Yield requests for ``(doc_id, language, text)`` rows. Shard 0 receives every document id."""
    for rows in slice_batches(batches, max_bytes=MESSAGE_TEXT_BYTES):
        entries, token_counts = _build_sorted_entries(rows, layout, key_filter.value)
        shards = shard_ranges(entries >> SPARE_BITS, layout.shard_bits)
        by_shard = {0: entries[:0]} | {
            shard: entries[shard_slice] for shard, shard_slice in shards
        }
        doc_ids = rows["doc_id"].to_numpy()
        parts = [
            _pack_request(shard_entries, doc_ids, token_counts, shard == 0)
            for shard, shard_entries in by_shard.items()
        ]
        origins = np.full(len(by_shard), doc_ids[0])
        yield pa.record_batch(
            {"shard": list(by_shard), "origin": origins, "parts": parts}
        )


def answers(batches: Batches) -> Batches:
    """Yield ``(origin, parts)`` for each request. A shard's weights must precede its requests."""
    keys = weights = np.empty(0, dtype=np.int64)
    for messages in batches:
        for origin, parts in zip(messages["origin"].to_pylist(), messages["parts"]):
            if origin is None:
                keys, weights = map(unpack_rising, parts.as_py())
                continue
            doc_ids, token_counts, lookup_keys, offsets, doc_indices = parts.as_py()
            is_found, positions = find(keys, unpack_rising(lookup_keys))
            key_weights = np.zeros(len(is_found))
            key_weights[is_found] = weights[positions]
            entry_weights = np.repeat(key_weights, np.diff(unpack_rising(offsets)))
            weight_sums = np.bincount(
                unpack_rising(doc_indices, np.uint16),
                entry_weights,
                len(unpack(token_counts)),
            )
            response = [doc_ids, token_counts, pack(weight_sums.astype(np.int64))]
            yield pa.record_batch({"origin": [origin], "parts": [response]})


def add_answers(messages: pa.Table) -> pa.Table:
    """Aggregate all shard responses for one slice into ``(doc_id, n_tokens, weight)``."""
    tables = (
        pa.table(
            {
                "doc_id": unpack_rising(doc_ids),
                "n_tokens": unpack(token_counts),
                "weight": unpack(weight_sums),
            }
        )
        for doc_ids, token_counts, weight_sums in messages["parts"].to_pylist()
    )
    per_document = pa.concat_tables(tables).group_by(
        ["doc_id", "n_tokens"], use_threads=False
    )
    return per_document.aggregate([("weight", "sum")]).rename_columns(
        {"weight_sum": "weight"}
    )


def _build_sorted_entries(
    rows: pa.RecordBatch, layout: ShardLayout, key_filter: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run :func:`_build_entries` in chunks, as hashing is memory-intensive, and sort the result."""
    entries, token_counts, row_offset = [], [], 0
    for chunk in slice_batches([rows]):
        chunk_entries, chunk_token_counts = _build_entries(chunk, layout, key_filter)
        entries.append(chunk_entries + row_offset)
        token_counts.append(chunk_token_counts)
        row_offset += len(chunk)
    entries = np.concatenate(entries)
    entries.sort()
    return entries, np.concatenate(token_counts)


def _build_entries(
    rows: pa.RecordBatch, layout: ShardLayout, key_filter: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return packed ``(key, row)`` occurrences that pass the filter, and token counts per row."""
    words = _mask_repeated_words(hash_words(rows["text"]))
    keys, targets = compute_ngram_keys(words, rows["language"], layout.order)
    target_rows = targets.owners.view(np.uint64)
    # The start of a text is not predicted, but it is the context of the first word.
    first_indices = targets.offsets[:-1][targets.lengths > 0]
    lookups = [(key, targets.values, target_rows) for key in keys]
    lookups += [
        (key, targets.values[first_indices] - 1, target_rows[first_indices])
        for key in keys[1:-1]
    ]

    entries = []
    for key, positions, row_indices in lookups:
        bit_indices = (key[positions] >> (KEY_BITS - layout.filter_bits)).view(np.int64)
        matches = np.flatnonzero(
            key_filter[bit_indices >> 3] >> (bit_indices & 7).astype(np.uint8) & 1
        )
        entries.append(key[positions[matches]] << SPARE_BITS | row_indices[matches])
    return np.concatenate(entries), targets.lengths


def _mask_repeated_words(words: RaggedArray) -> RaggedArray:
    hashes = words.values
    is_repeated = (
        (hashes == np.roll(hashes, 1))
        & (hashes == np.roll(hashes, 2))
        & (words.places > 1)
    )
    return RaggedArray(np.where(is_repeated, UNSEEN, hashes), words.offsets)


def _pack_request(
    entries: np.ndarray,
    doc_ids: np.ndarray,
    token_counts: np.ndarray,
    include_all_docs: bool,
) -> list[bytes]:
    """Serialise a request for one shard.

    Unless ``include_all_docs`` is set, only documents with entries are listed, so the request size
    scales with the number of entries.
    """
    keys = entries >> SPARE_BITS
    row_indices = entries.astype(np.uint16)
    offsets = find_run_boundaries(keys)
    is_included = np.full(len(doc_ids), include_all_docs)
    is_included[row_indices] = True
    doc_indices = (np.cumsum(is_included) - 1).astype(np.uint16)[row_indices]
    header = pack_rising(doc_ids[is_included]), pack(token_counts[is_included])
    return [*header, *map(pack_rising, (keys[offsets[:-1]], offsets, doc_indices))]
