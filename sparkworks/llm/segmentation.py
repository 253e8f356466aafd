"""Marginalisation over all segmentations of words into vocabulary pieces.

Under a unigram model the probability of a word is the sum, over its segmentations, of the product
of their pieces' probabilities. The forward algorithm computes that sum byte by byte. This
implementation is vectorised across words and models.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sparkworks.llm.arrays import find, lengths_to_offsets, find_run_boundaries


class Trie(NamedTuple):
    """Prefix tree of the vocabulary. Node 0 is the root; ``edges[n]`` leads to node ``n + 1``."""

    # Edges encoded as 256 * parent node + byte, sorted ascending.
    edges: np.ndarray
    # Piece id for each node, or -1 if the prefix is not a complete piece.
    pieces: np.ndarray
    depth: int

    @classmethod
    def of(cls, vocabulary: Sequence[bytes]) -> Self:
        """Build a trie from a vocabulary, which must include every single-byte piece."""
        prefixes = {
            piece[:end] for piece in vocabulary for end in range(len(piece) + 1)
        }
        sorted_prefixes = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        node_ids = {prefix: node_id for node_id, prefix in enumerate(sorted_prefixes)}
        edges = [
            256 * node_ids[prefix[:-1]] + prefix[-1] for prefix in sorted_prefixes[1:]
        ]
        piece_ids = np.full(len(node_ids), -1)
        piece_ids[[node_ids[piece] for piece in vocabulary]] = np.arange(
            len(vocabulary)
        )
        return cls(np.array(edges), piece_ids, len(sorted_prefixes[-1]))


class _LatticeStep(NamedTuple):
    """Lattice arcs for the pieces ending at one byte position, sorted by word."""

    sources: np.ndarray
    targets: np.ndarray
    pieces: np.ndarray
    # Offset of each word's first arc, followed by the total arc count.
    bounds: np.ndarray


class Lattice:
    """Segmentation lattice of all piece matches in a batch of non-empty words.

    Each byte boundary has a cell holding its forward log probability. No piece is longer than the
    trie depth, so longer words reuse their cells as a ring buffer.
    """

    def __init__(self, words: pa.Array, trie: Trie) -> None:
        self._trie = trie
        self._ring = trie.depth + 1
        words = words.cast(pa.binary())
        self._bytes = np.frombuffer(
            b"".join(words.to_numpy(zero_copy_only=False)), np.uint8
        )
        self._lengths = pc.binary_length(words).to_numpy()
        self._first_byte = lengths_to_offsets(self._lengths)
        self._first_cell = lengths_to_offsets(np.minimum(self._lengths + 1, self._ring))
        self._last_cell = self._first_cell[:-1] + self._lengths % self._ring

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Compute ``(words, models)`` log-likelihoods from a ``(pieces, models)`` array."""
        log_alpha = np.zeros((self._first_cell[-1], log_probs.shape[1]))
        for step in self._steps():
            _forward_step(log_alpha, step, log_probs)
        return log_alpha[self._last_cell]

    def expected_counts(self, log_probs: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Compute expected piece counts under one model, given word frequencies in ``weights``."""
        log_alpha = np.zeros(self._first_cell[-1])
        forward_steps = []
        for step in self._steps():
            arc_scores = _forward_step(log_alpha, step, log_probs)
            forward_steps.append((step, np.exp(arc_scores - log_alpha[step.targets])))

        # Backward pass: split each word's weight across arcs in proportion to forward probability.
        cell_weights = np.zeros_like(log_alpha)
        counts = np.zeros(len(log_probs))
        cell_weights[self._last_cell] = weights
        for step, arc_probs in reversed(forward_steps):
            arc_counts = cell_weights[step.targets] * arc_probs
            cell_weights[step.targets] = 0
            np.add.at(cell_weights, step.sources, arc_counts)
            np.add.at(counts, step.pieces, arc_counts)
        return counts

    def _steps(self) -> Iterator[_LatticeStep]:
        """Traverse the trie from every byte of every word, yielding arcs by end position."""
        active_words = np.arange(len(self._lengths))
        word_ids = nodes = starts = active_words[:0]
        for position in range(self._lengths.max(initial=0)):
            active_words = active_words[self._lengths[active_words] > position]
            is_active = self._lengths[word_ids] > position
            word_ids = np.concatenate([word_ids[is_active], active_words])
            nodes = np.concatenate([nodes[is_active], np.zeros_like(active_words)])
            starts = np.concatenate(
                [starts[is_active], np.full_like(active_words, position)]
            )

            next_bytes = self._bytes[self._first_byte[word_ids] + position]
            has_edge, edges = find(self._trie.edges, 256 * nodes + next_bytes)
            word_ids = word_ids[has_edge]
            nodes = edges + 1
            starts = starts[has_edge]

            piece_ids = self._trie.pieces[nodes]
            arcs = np.flatnonzero(piece_ids >= 0)
            arcs = arcs[np.argsort(word_ids[arcs], kind="stable")]
            cell_offsets = self._first_cell[word_ids[arcs]]
            sources = cell_offsets + starts[arcs] % self._ring
            targets = cell_offsets + (position + 1) % self._ring
            yield _LatticeStep(
                sources, targets, piece_ids[arcs], find_run_boundaries(targets)
            )


def _forward_step(
    log_alpha: np.ndarray, step: _LatticeStep, log_probs: np.ndarray
) -> np.ndarray:
    """Update the step's target cells in place and return each arc's log contribution."""
    arc_scores = log_alpha[step.sources] + log_probs[step.pieces]
    first_arcs = step.bounds[:-1]
    log_alpha[step.targets[first_arcs]] = np.logaddexp.reduceat(arc_scores, first_arcs)
    return arc_scores
