"""Vectorised word splitting, hashing and ragged array utilities for executor-side code."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

Batches = Iterator[pa.RecordBatch]

WHITE_SPACE = " \t\n\v\f\r"

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

# Intermediate arrays are roughly 20 times the size of the input text.
_MAX_SLICE_BYTES = 1 << 20
_ROW_OVERHEAD_BYTES = 256


class RaggedArray(NamedTuple):
    """Variable-length lists in a flat array: list ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        """The length of each list."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of each value's parent list."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    @property
    def places(self) -> np.ndarray:
        """The index of each value within its list."""
        return np.arange(len(self.values)) - np.repeat(self.offsets[:-1], self.lengths)

    def lists(self) -> Iterator[np.ndarray]:
        """Iterate over the lists as array views."""
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    def where(self, mask: np.ndarray) -> Self:
        """Filter the values with a boolean mask, preserving the number of lists."""
        return type(self)(self.values[mask], lengths_to_offsets(mask)[self.offsets])

    def take(self, indices: np.ndarray) -> Self:
        """Return the lists at ``indices``, in the given order."""
        starts = self.offsets[indices]
        lengths = self.offsets[indices + 1] - starts
        return type(self)(
            self.values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array."""
        return pa.ListArray.from_arrays(self.offsets, self.values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``lengths`` with a leading zero."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the end of the last run."""
    is_boundary = np.ones(len(values) + 1, dtype=bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def find(
    sorted_keys: np.ndarray, query_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the query keys that were found, and their indices in ``sorted_keys``."""
    indices = np.searchsorted(sorted_keys, query_keys)
    if not len(sorted_keys):
        return np.zeros(len(query_keys), dtype=bool), indices[:0]
    is_found = sorted_keys.take(indices, mode="clip") == query_keys
    return is_found, indices[is_found]


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _FIRST_MULTIPLIER
    values = (values ^ (values >> 27)) * _SECOND_MULTIPLIER
    return values ^ (values >> 31)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string or byte string. Values must be non-null."""
    byte_strings = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )


def slice_batches(
    batches: Batches, column: str = "text", max_bytes: int = _MAX_SLICE_BYTES
) -> Batches:
    """Split batches at row boundaries into slices of about ``max_bytes`` of a non-null text column."""
    for batch in batches:
        row_sizes = pc.binary_length(batch[column]).to_numpy() + _ROW_OVERHEAD_BYTES
        for start, end in pairwise(
            find_run_boundaries(lengths_to_offsets(row_sizes)[:-1] // max_bytes)
        ):
            yield batch.slice(start, end - start)


def split_words(texts: pa.Array) -> tuple[pa.Array, RaggedArray]:
    """Split non-null texts into words and return a word dictionary and each text's indices into it."""
    split_texts = pc.ascii_split_whitespace(texts)
    dict_encoded = split_texts.flatten().dictionary_encode()
    word_ids = RaggedArray(
        dict_encoded.indices.to_numpy(),
        lengths_to_offsets(split_texts.value_lengths().to_numpy()),
    )
    is_word = pc.binary_length(dict_encoded.dictionary).to_numpy() > 0
    return dict_encoded.dictionary, word_ids.where(is_word[word_ids.values])


def hash_words(texts: pa.Array) -> RaggedArray:
    """Hash every word in each text. Texts must be non-null."""
    dictionary, word_ids = split_words(texts)
    return RaggedArray(hash_strings(dictionary)[word_ids.values], word_ids.offsets)


def hash_windows(
    words: RaggedArray, width: int, keep_short: bool = False
) -> RaggedArray:
    """Hash every sliding window of ``width`` words in each list.

    With ``keep_short``, a non-empty list shorter than ``width`` counts as one window.
    """
    lengths = words.lengths
    window_counts = np.maximum(lengths - width + 1, (lengths > 0) & keep_short)
    starts = concat_ranges(words.offsets[:-1], window_counts)
    ends = starts + np.repeat(np.minimum(lengths, width), window_counts)
    # Differences of prefix sums give a polynomial rolling hash for windows of any width.
    mod_inverse = np.uint64(pow(int(GOLDEN_GAMMA), -1, 2**64))
    prefix_sums = np.zeros(len(words.values) + 1, dtype=np.uint64)
    np.cumsum(
        words.values * _powers(GOLDEN_GAMMA, len(words.values)), out=prefix_sums[1:]
    )
    hashes = (prefix_sums[ends] - prefix_sums[starts]) * _powers(
        mod_inverse, len(words.values)
    )[starts]
    return RaggedArray(mix(hashes), lengths_to_offsets(window_counts))


def build_shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    """Return the sorted, distinct hashes of each ASCII-lowercased text's ``width``-word shingles.

    A text with fewer than ``width`` words has one shingle, and a text with no words has none.
    """
    shingles = hash_windows(hash_words(pc.ascii_lower(texts)), width, keep_short=True)
    for doc_shingles in shingles.lists():
        doc_shingles.sort()
    is_first_occurrence = np.zeros(len(shingles.values) + 1, dtype=bool)
    is_first_occurrence[find_run_boundaries(shingles.values)] = is_first_occurrence[
        shingles.offsets
    ] = True
    return shingles.where(is_first_occurrence[:-1])


def _powers(base: np.uint64, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base))
