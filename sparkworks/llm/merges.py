"""Byte pair encoding (BPE) merges on pre-tokens, applied lowest rank first.

A pre-token is a linked list of tokens, and a heap holds the merge rank of each adjacent pair, so
n bytes take O(n log n) steps. Short pre-tokens are common, so their heaps are packed into shared
arrays and each merge step is vectorised across them.
"""

import heapq
from collections.abc import Mapping, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sparkworks.llm.arrays import RaggedArray, lengths_to_offsets, concat_ranges

# Heap sizes for vectorised merging. Each heap reserves a sentinel leaf to end its linked list.
_HEAP_LEAF_COUNTS = (8, 16, 32, 64)
_LEAVES_PER_BATCH = 1 << 16
# A heap entry packs the rank above the pair's position, so the leftmost pair wins ties.
_POSITION_BITS = 32
_NO_TOKEN = (1 << 30) - 1
_NO_BYTE = 256


class BpeMerger:
    """Applies BPE merges using a lookup table from token pairs to their merged token."""

    def __init__(self, vocabulary: Sequence[bytes]) -> None:
        self._ranks = ranks = {token: rank for rank, token in enumerate(vocabulary)}
        merge_rules = sorted(
            (ranks[token[:split]] << _POSITION_BITS | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        self._pairs, self._joined = np.array(
            [*merge_rules, (2**63 - 1, _NO_TOKEN)]
        ).T.copy()
        self._of_byte = np.array(
            [*(ranks[bytes([byte])] for byte in range(256)), _NO_TOKEN]
        )
        self._of_two_bytes = self._join(self._of_byte[:, None], self._of_byte)

    def merge(self, pieces: pa.Array) -> RaggedArray:
        """Return the token ids of each byte string."""
        length_buckets = np.searchsorted(
            _HEAP_LEAF_COUNTS, pc.binary_length(pieces).to_numpy(), side="right"
        )
        merged = []
        for bucket, num_leaves in enumerate(_HEAP_LEAF_COUNTS):
            bucket_pieces, batch_size = (
                pieces.filter(length_buckets == bucket),
                _LEAVES_PER_BATCH // num_leaves,
            )
            starts = range(0, len(bucket_pieces), batch_size)
            merged += [
                self._side_by_side(bucket_pieces.slice(start, batch_size), num_leaves)
                for start in starts
            ]
        merged.append(
            self._one_by_one(pieces.filter(length_buckets == len(_HEAP_LEAF_COUNTS)))
        )

        ids = np.concatenate([batch.values for batch in merged], dtype=np.int32)
        ids_by_bucket = RaggedArray(
            ids, lengths_to_offsets(np.concatenate([batch.lengths for batch in merged]))
        )
        return ids_by_bucket.take(np.argsort(np.argsort(length_buckets, kind="stable")))

    def _join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << _POSITION_BITS | right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(self._pairs[indices] == pairs, self._joined[indices], _NO_TOKEN)

    def _one_by_one(self, pieces: pa.Array) -> RaggedArray:
        merged = [merge_bytes(self._ranks, piece) for piece in pieces.to_pylist()]
        ids = np.fromiter(chain.from_iterable(merged), np.int32)
        return RaggedArray(
            ids, lengths_to_offsets(np.fromiter(map(len, merged), np.int64))
        )

    def _side_by_side(self, pieces: pa.Array, num_leaves: int) -> RaggedArray:
        offsets = np.arange(len(pieces) + 1) * num_leaves
        raw_bytes = pc.binary_join(
            pa.ListArray.from_arrays([0, len(pieces)], pieces), b""
        )[0].as_py()
        padded_bytes = np.full(offsets[-1], _NO_BYTE)
        padded_bytes[
            concat_ranges(offsets[:-1], pc.binary_length(pieces).to_numpy())
        ] = np.frombuffer(raw_bytes, "u1")

        ids = self._of_byte[padded_bytes]
        positions = np.arange(len(padded_bytes))
        next_pos = np.roll(positions, -1)
        prev_pos = np.roll(positions, 1)
        heaps = _MinHeaps(
            self._of_two_bytes[padded_bytes, padded_bytes[next_pos]], num_leaves
        )
        while len(min_entries := heaps.least()):
            start = min_entries & ((1 << _POSITION_BITS) - 1)
            middle = next_pos[start]
            end = next_pos[middle]
            ids[start], ids[middle] = min_entries >> _POSITION_BITS, _NO_TOKEN
            next_pos[start], prev_pos[end] = end, start
            affected = np.concatenate([prev_pos[start], start])
            ranks = self._join(ids[affected], ids[next_pos[affected]])
            heaps.update(
                np.concatenate([affected, middle]), np.concatenate([ranks, ids[middle]])
            )
        return RaggedArray(ids, offsets).where(ids != _NO_TOKEN)


class _MinHeaps:
    """Tournament trees with one leaf per position; each node holds the minimum of its children."""

    def __init__(self, ranks: np.ndarray, num_leaves: int) -> None:
        self._levels = [ranks << _POSITION_BITS | np.arange(len(ranks))]
        for _ in range(num_leaves.bit_length() - 1):
            self._levels.append(
                np.minimum(self._levels[-1][::2], self._levels[-1][1::2])
            )

    def least(self) -> np.ndarray:
        """Return the minimum entry of each heap that still has a pair to merge."""
        roots = self._levels[-1]
        return roots[roots < _NO_TOKEN << _POSITION_BITS]

    def update(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        """Set the ranks at the given positions and propagate the changes to the roots."""
        self._levels[0][positions] = ranks << _POSITION_BITS | positions
        for children, parents in pairwise(self._levels):
            min_child = np.minimum(children[positions], children[positions ^ 1])
            positions = positions >> 1
            parents[positions] = min_child


def merge_bytes(ranks: Mapping[bytes, int], piece: bytes) -> tuple[int, ...]:
    """Merge the lowest-ranked adjacent pair, leftmost first, until no pair forms a token."""
    size, get_rank = len(piece), ranks.get
    # Tokens are indexed by start offset. A token merged into its left neighbour has next_pos None.
    next_pos = list(range(1, size + 1))
    prev_pos = list(range(-1, size))
    heap = [
        (rank, start, start + 2)
        for start in range(size - 1)
        if (rank := get_rank(piece[start : start + 2])) is not None
    ]
    heapq.heapify(heap)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = next_pos[start]
        if middle is None or middle >= end or next_pos[middle] != end:
            continue
        next_pos[start], next_pos[middle], prev_pos[end] = end, None, start
        if start and (rank := get_rank(piece[prev_pos[start] : end])) is not None:
            heapq.heappush(heap, (rank, prev_pos[start], end))
        if end < size and (rank := get_rank(piece[start : next_pos[end]])) is not None:
            heapq.heappush(heap, (rank, start, next_pos[end]))
    return tuple([ranks[piece[start:end]] for start, end in enumerate(next_pos) if end])
