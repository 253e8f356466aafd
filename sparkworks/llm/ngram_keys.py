"""N-gram hash keys and their compressed encoding for the shuffle.

A corpus has several n-grams per word, far too many to shuffle as rows. Instead, a task sorts the
keys for a few megabytes of text and sends each shard one *message* with the keys in its range.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

from sparkworks.llm.arrays import (
    RaggedArray,
    mix,
    lengths_to_offsets,
    concat_ranges,
    find_run_boundaries,
)

# A key is the high bits of a 64-bit hash, leaving room to pack and sort a small integer with it.
KEY_BITS = 48
SPARE_BITS = 64 - KEY_BITS
# Including per-row overhead, a slice of this size has fewer than 2**16 documents.
MESSAGE_TEXT_BYTES = 8 << 20

# Sentinel word hashes: start of text, end of text, and an out-of-vocabulary word.
_START, _END, UNSEEN = map(np.uint64, (1, 2, 3))


def compute_ngram_keys(
    words: RaggedArray, languages: pa.Array, order: int
) -> tuple[list[np.ndarray], RaggedArray]:
    """Return the n-gram keys of the padded texts and the target positions to predict.

    ``keys[n][i]`` is the key of the n-gram ending at position ``i``. Order-0 keys encode only the
    language. A text with no words has no positions.
    """
    has_words = words.lengths > 0
    padded_lengths = (words.lengths + order) * has_words
    first_positions = lengths_to_offsets(padded_lengths)[:-1] + order - 1
    tokens = np.full(padded_lengths.sum(), _START)
    tokens[concat_ranges(first_positions, words.lengths)] = words.values
    tokens[(first_positions + words.lengths)[has_words]] = _END

    language_hashes = np.repeat(languages.to_numpy().view(np.uint64), padded_lengths)
    keys = [language_hashes >> SPARE_BITS, mix(language_hashes + tokens) >> SPARE_BITS]
    while len(keys) <= order:
        keys.append(cross(np.roll(keys[-1], 1), keys[-1]))
    target_counts = words.lengths + has_words
    return keys, RaggedArray(
        concat_ranges(first_positions, target_counts), lengths_to_offsets(target_counts)
    )


def cross(keys: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """XOR keys with their hashed suffixes, converting context keys to n-gram keys or vice versa.

    An n-gram's context omits its last word, and its suffix omits the first.
    """
    return keys ^ (mix(suffixes) >> SPARE_BITS)


def shard_ranges(
    sorted_keys: np.ndarray, shard_bits: int
) -> Iterator[tuple[int, slice]]:
    """Yield ``(shard, slice)`` for each non-empty shard, partitioning keys by leading bits."""
    shards = sorted_keys >> (KEY_BITS - shard_bits)
    return (
        (int(shards[start]), slice(start, end))
        for start, end in pairwise(find_run_boundaries(shards))
    )


def pack(values: np.ndarray) -> bytes:
    """Compress integers with zstd, byte-shuffling first so that small values compress well."""
    byte_planes = (
        np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    )
    return zstandard.compress(byte_planes.tobytes(), 1)


def unpack(packed: bytes, dtype: type = np.int64) -> np.ndarray:
    """Decode integers encoded by :func:`pack`."""
    byte_planes = np.frombuffer(zstandard.decompress(packed), np.uint8)
    return byte_planes.reshape(np.dtype(dtype).itemsize, -1).T.ravel().view(dtype)


def pack_rising(values: np.ndarray) -> bytes:
    """Delta-encode and compress mostly increasing integers."""
    return pack(np.diff(values, prepend=values.dtype.type(0)))


def unpack_rising(packed: bytes, dtype: type = np.int64) -> np.ndarray:
    """Decode integers delta-encoded by :func:`pack_rising`."""
    return np.cumsum(unpack(packed, dtype), dtype=dtype)
