"""Executor-side near-duplicate detection: compute sketches and compare texts within each cell."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from sparkworks.llm.arrays import (
    Batches,
    RaggedArray,
    slice_batches,
    find_run_boundaries,
    build_shingle_sets,
)
from sparkworks.llm.sketches import SimilarityConfig, Sketch

SKETCH_SCHEMA = "id bigint, size bigint, digest binary, signature binary"
SHINGLE_SCHEMA = "shingle bigint, id bigint, label bigint"
LINK_SCHEMA = "src bigint, dst bigint"


def sketch_texts(
    sketch: Sketch, similarity: SimilarityConfig, batches: Batches
) -> Batches:
    """Compute the shingle set size, 128-bit digest and signature for each ``(id, text)`` row."""
    for batch in slice_batches(batches):
        shingle_sets = build_shingle_sets(batch["text"], similarity.shingle_words)
        digests = [
            xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets.lists()
        ]
        signatures = [
            signature.tobytes()
            for signature in sketch.signatures(shingle_sets).astype("<u2")
        ]
        yield pa.record_batch(
            {
                "id": batch["id"],
                "size": shingle_sets.lengths,
                "digest": digests,
                "signature": signatures,
            }
        )


def list_shingles(similarity: SimilarityConfig, batches: Batches) -> Batches:
    """Explode each ``(id, label, text)`` row into one row per distinct shingle."""
    for batch in slice_batches(batches):
        shingle_sets = build_shingle_sets(batch["text"], similarity.shingle_words)
        exploded = batch.select(["id", "label"]).take(shingle_sets.owners)
        yield exploded.add_column(
            0, "shingle", pa.array(shingle_sets.values.view(np.int64))
        )


def link_cells(
    sketch: Sketch, similarity: SimilarityConfig, batches: Batches
) -> Batches:
    """Yield verified edges between the labels of ``(cell, side, label, signature, text)`` rows.

    Input must be sorted by cell. Two rows in a cell are compared if they share an LSH band, are not
    yet connected, and are on different sides or on side 0. Only edges that merge two components are
    emitted, so each cell produces fewer edges than it has rows.
    """
    for batch in _align_batches_to_cells(slice_batches(batches)):
        comparator = _CellComparator(batch, sketch, similarity)
        cell_ranges = pairwise(find_run_boundaries(batch["cell"].to_numpy()).tolist())
        edges = [
            edge for start, end in cell_ranges for edge in comparator.links(start, end)
        ]
        src, dst = np.array(edges, dtype=np.int64).reshape(-1, 2).T
        yield pa.record_batch({"src": src, "dst": dst})


def _align_batches_to_cells(batches: Batches) -> Batches:
    """Rebatch rows so that no cell spans multiple batches."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        if last_cell_start := find_run_boundaries(batch["cell"].to_numpy())[-2]:
            yield pa.concat_batches([*buffer, batch[:last_cell_start]])
            buffer = []
        buffer.append(batch[last_cell_start:])
    if buffer:
        yield pa.concat_batches(buffer)


class _CellComparator:
    """Vectorised one-to-many text comparison over a batch of complete cells."""

    def __init__(
        self, rows: pa.RecordBatch, sketch: Sketch, similarity: SimilarityConfig
    ) -> None:
        self._sketch = sketch
        self._similarity = similarity
        self._labels = rows["label"].to_numpy()
        self._sides = rows["side"].to_numpy()
        flat_signatures = np.frombuffer(b"".join(rows["signature"].to_pylist()), "<u2")
        self._signatures = flat_signatures.reshape(len(rows), sketch.size)
        self._band_shape = similarity.bands(sketch.size)

        shingle_sets = build_shingle_sets(rows["text"], similarity.shingle_words)
        dict_encoded = pa.array(shingle_sets.values).dictionary_encode()
        self._sets = RaggedArray(dict_encoded.indices.to_numpy(), shingle_sets.offsets)
        self._sizes = shingle_sets.lengths
        self._marks = np.zeros(len(dict_encoded.dictionary), dtype=np.int64)

    def links(self, start: int, end: int) -> Iterator[tuple[int, int]]:
        """Yield label pairs that form a spanning forest of one cell's connected components."""
        labels = self._labels[start:end].copy()
        sides = self._sides[start:end]
        for index in range(end - start - 1):
            remaining = slice(index + 1, None)
            is_comparable = (sides[remaining] != sides[index]) | (sides[index] == 0)
            candidates = (
                index
                + 1
                + np.flatnonzero(is_comparable & (labels[remaining] != labels[index]))
            )
            if len(candidates):
                matches = self._alike(start + index, start + candidates) - start
                for label in set(labels[matches].tolist()):
                    yield labels[index], label
                    labels[labels == label] = labels[index]

    def _alike(self, index: int, candidates: np.ndarray) -> np.ndarray:
        """Filter candidates by LSH band, then by estimated similarity, then by exact similarity."""
        signature = self._signatures[index]
        size = self._sizes[index]
        num_bands, band_size = self._band_shape
        is_equal = (
            self._signatures[candidates, : num_bands * band_size]
            == signature[: num_bands * band_size]
        )
        candidates = candidates[
            is_equal.reshape(-1, num_bands, band_size).all(axis=2).any(axis=1)
        ]
        if len(candidates):
            sketch_args = (
                signature,
                size,
                self._signatures[candidates],
                self._sizes[candidates],
            )
            candidates = candidates[
                self._sketch.may_reach(self._similarity.threshold, *sketch_args)
            ]
        if not len(candidates):
            return candidates

        query_set = self._sets.values[
            self._sets.offsets[index] : self._sets.offsets[index + 1]
        ]
        candidate_sets = self._sets.take(candidates)
        self._marks[query_set] = 1
        overlap = np.add.reduceat(
            self._marks[candidate_sets.values], candidate_sets.offsets[:-1]
        )
        self._marks[query_set] = 0
        return candidates[
            self._similarity.is_reached(
                overlap, size + self._sizes[candidates] - overlap
            )
        ]
