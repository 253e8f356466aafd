"""Vectorized kernels for Arrow batches, used where column expressions would be slow.

This module is pickled by value, so executors need NumPy and PyArrow but not this package.
Do not add imports from outside the standard library.
"""

import bz2
import gzip
import io
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]

_CONTROL_CHARACTERS = "".join(map(chr, range(0x20)))
# Batch size limits that bound memory usage per task.
_POSTINGS_PER_BATCH = 200_000
_ITEMS_AT_ONCE = 2_000_000
_DISTANCES_PER_BATCH = 4_000_000
_EDGES_PER_BATCH = 1_000_000
# Well above the relative rounding error of a dot product.
_DOT_PRODUCT_TOLERANCE = 1e-12


def count_within_splits(batches: Batches) -> Batches:
    """Add ``line_no`` and ``byte_offset`` columns that reset whenever ``split`` changes."""
    last_split, lines_seen, bytes_seen = None, 0, 0
    for batch in filter(len, batches):
        run_lengths = np.diff(pc.run_end_encode(batch["split"]).run_ends, prepend=0)
        byte_lengths = batch["byte_length"].to_numpy()
        line_numbers = (
            _segmented_prefix_sums(np.ones_like(byte_lengths), run_lengths) + 1
        )
        offsets = _segmented_prefix_sums(byte_lengths, run_lengths)
        if batch["split"][0].as_py() == last_split:
            line_numbers[: run_lengths[0]] += lines_seen
            offsets[: run_lengths[0]] += bytes_seen
        last_split = batch["split"][-1].as_py()
        lines_seen = line_numbers[-1]
        bytes_seen = offsets[-1] + byte_lengths[-1]
        column_names = [*batch.column_names, "line_no", "byte_offset"]
        yield pa.record_batch([*batch.columns, line_numbers, offsets], column_names)


def uncompressed_sizes(batches: Batches) -> Batches:
    """Stream-decompress gzip and bzip2 ``(path, content)`` rows and yield ``(path, size)``."""
    for batch in batches:
        sizes = []
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            codec = gzip if path.endswith(".gz") else bz2
            with codec.open(pa.BufferReader(content.as_buffer())) as stream:
                sizes.append(stream.seek(0, io.SEEK_END))
        yield pa.record_batch(
            [batch["path"], pa.array(sizes, pa.int64())], ["path", "size"]
        )


def place_words(batches: Batches, in_bytes: bool) -> Batches:
    """Tokenize lines into ``(word, file_name, line_no, offset)`` postings.

    Whitespace must already be normalized to spaces. Offsets start at the line's ``byte_offset``.
    With ``in_bytes`` they are exact byte positions; otherwise each trimmed word advances the
    offset by its UTF-16 length plus one, regardless of spacing.
    """
    for batch in batches:
        tokens = pc.split_pattern(batch["line"], " ")
        words = tokens.flatten()
        counts = tokens.value_lengths().fill_null(0).to_numpy()
        byte_lengths = pc.binary_length(words).to_numpy()
        if in_bytes:
            strides = byte_lengths + 1
        else:
            words = pc.ascii_trim(words, _CONTROL_CHARACTERS)
            strides = np.where(byte_lengths > 0, _utf16_lengths(words) + 1, 0)
        line_idx = np.repeat(np.arange(len(counts)), counts)
        offsets = batch["byte_offset"].to_numpy()[line_idx] + _segmented_prefix_sums(
            strides, counts
        )

        non_empty_idx = np.flatnonzero(byte_lengths)
        for start in range(0, len(non_empty_idx), _POSTINGS_PER_BATCH):
            chunk_idx = non_empty_idx[start : start + _POSTINGS_PER_BATCH]
            line_keys = batch.select(["file_name", "line_no"]).take(line_idx[chunk_idx])
            columns = [words.take(chunk_idx), *line_keys.columns, offsets[chunk_idx]]
            yield pa.record_batch(columns, ["word", "file_name", "line_no", "offset"])


def posting_items(batches: Batches, in_bytes: bool) -> Batches:
    """Tokenize lines into ``(word, item)`` rows; each item is ``file: offset`` plus a space."""
    for postings in place_words(batches, in_bytes):
        file_name, offset = (
            postings[name].cast(pa.string()) for name in ("file_name", "offset")
        )
        item = pc.binary_join_element_wise(file_name, ": ", offset, " ", "")
        yield pa.record_batch([postings["word"], item], ["word", "item"])


def gather_items(
    batches: Batches, to_items: Callable[[Batches], Batches], limit: int
) -> Batches:
    """Concatenate ``(key, item)`` rows by key, in input order, in chunks of up to ``limit`` items.

    Yields ``(key, text, starts)``, where ``starts`` holds each item's character offset in the text.
    """
    for items in _coalesce_batches(to_items(batches), _ITEMS_AT_ONCE):
        yield _build_postings_batch(items, limit)


def find_nearest_centres(
    features: pa.Array, ids: np.ndarray, centres: np.ndarray
) -> pa.Array:
    """Return ``(cluster, distance)`` for each vector's nearest centre, taking the first on ties."""
    vectors = features.flatten().to_numpy().reshape(len(features), centres.shape[1])
    chunk_size = max(1, _DISTANCES_PER_BATCH // len(ids))
    chunks = np.split(vectors, range(chunk_size, len(vectors), chunk_size))
    nearest_idx = np.concatenate([_nearest(chunk, centres) for chunk in chunks])
    distances = np.linalg.norm(vectors - centres[nearest_idx], axis=1)
    return pa.StructArray.from_arrays(
        [ids[nearest_idx], distances], ["cluster", "distance"]
    )


def local_roots(batches: Batches) -> Batches:
    """Find the connected components within each bounded batch of edges.

    Edges are ``(src, dst, src_rank, dst_rank)``, and node ranks must be unique. Yields
    ``(node, root, rank)``, giving the lowest-ranked node in each node's component and its rank.
    """
    for edges in _coalesce_batches(batches, _EDGES_PER_BATCH):
        endpoints = np.concatenate([edges["src"], edges["dst"]])
        endpoint_ranks = np.concatenate([edges["src_rank"], edges["dst_rank"]])
        ranks, first_idx, inverse = np.unique(
            endpoint_ranks, return_index=True, return_inverse=True
        )
        nodes = endpoints[first_idx]
        roots = _find_component_roots(*inverse.reshape(2, -1), len(ranks))
        yield pa.record_batch(
            [nodes, nodes[roots], ranks[roots]], ["node", "root", "rank"]
        )


def _coalesce_batches(batches: Batches, rows: int) -> Batches:
    """Concatenate batches until each has at least ``rows`` rows. The last may be smaller."""
    buffer: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        buffer.append(batch)
        if sum(map(len, buffer)) >= rows:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def _find_component_roots(
    src: np.ndarray, dst: np.ndarray, node_count: int
) -> np.ndarray:
    """Map each node to its component's lowest index, using union-find with pointer jumping."""
    roots = np.arange(node_count)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots


def _nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of each vector's nearest centre.

    A matrix product selects the candidates, which are then compared by Euclidean distance.
    """
    shifted_vectors = vectors - centres[0]
    shifted_centres = centres - centres[0]
    sq_norms = np.square(shifted_centres).sum(axis=1)
    scores = sq_norms / 2 - shifted_vectors @ shifted_centres.T
    tol = _DOT_PRODUCT_TOLERANCE * (
        sq_norms.max() + np.square(shifted_vectors).sum(axis=1, keepdims=True)
    )
    rows, columns = np.nonzero(~(scores > scores.min(axis=1, keepdims=True) + tol))
    scores.fill(np.inf)
    scores[rows, columns] = np.linalg.norm(vectors[rows] - centres[columns], axis=1)
    return scores.argmin(axis=1)


def _build_postings_batch(rows: pa.RecordBatch, limit: int) -> pa.RecordBatch:
    keys, items = rows.columns
    key_codes = keys.dictionary_encode(null_encoding="encode").indices
    sort_idx = pc.sort_indices(key_codes).to_numpy()
    positions = _segmented_prefix_sums(
        np.ones(len(rows), dtype=np.int64), np.bincount(key_codes.to_numpy())
    )
    bounds = np.append(np.flatnonzero(positions % limit == 0), len(rows))

    items = items.take(sort_idx)
    starts = _segmented_prefix_sums(
        pc.utf8_length(items).to_numpy(), np.diff(bounds)
    ).astype(np.int32)
    text = pc.binary_join(
        pa.ListArray.from_arrays(bounds, items), pa.scalar("", items.type)
    )
    columns = [
        keys.take(sort_idx[bounds[:-1]]),
        text,
        pa.ListArray.from_arrays(bounds, starts),
    ]
    return pa.record_batch(columns, ["key", "text", "starts"])


def _segmented_prefix_sums(values: np.ndarray, run_lengths: np.ndarray) -> np.ndarray:
    """Return exclusive prefix sums that reset at the start of each run."""
    totals = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return totals[:-1] - np.repeat(
        totals[np.cumsum(run_lengths) - run_lengths], run_lengths
    )


def _utf16_lengths(strings: pa.Array) -> np.ndarray:
    lengths = pc.utf8_length(strings).to_numpy().copy()
    # Only 4-byte UTF-8 characters need a surrogate pair; scan the few strings that could have one.
    candidates = np.flatnonzero(pc.binary_length(strings).to_numpy() - lengths >= 3)
    lengths[candidates] += pc.count_substring_regex(
        strings.take(candidates), r"[^\x00-\x{FFFF}]"
    ).to_numpy()
    return lengths
