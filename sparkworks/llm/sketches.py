"""Shingle set sketches and banding parameters for locality-sensitive hashing (LSH)."""

from dataclasses import dataclass
from fractions import Fraction
from typing import Protocol

import numpy as np
from pyspark.sql import Column

from sparkworks.llm.arrays import GOLDEN_GAMMA, RaggedArray, mix

Sizes = np.ndarray | Column

# A candidate pair is pruned only if its estimate is this many standard errors below the threshold.
_STANDARD_ERRORS = 5
_POINTS_PER_BATCH = 100_000
_EPSILON = 1e-300


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection by Jaccard similarity of word shingle sets.

    ``miss_rate`` bounds the probability that a pair exactly at the threshold shares no LSH band.
    This false negative rate drops steeply for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-5

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "need shingles of one word or more, and a threshold in (0, 1]"
            )

    def is_reached(self, intersection_size: Sizes, union_size: Sizes) -> Sizes:
        """Check whether Jaccard similarity meets the threshold, using exact integer arithmetic."""
        threshold = Fraction(self.threshold).limit_denominator()
        return (
            intersection_size * threshold.denominator
            >= union_size * threshold.numerator
        )

    def bands(self, sketch_size: int) -> tuple[int, int]:
        """Return ``(bands, rows)`` for the longest (most selective) bands within the miss rate."""
        for band_size in range(sketch_size, 0, -1):
            if (1 - self.threshold**band_size) ** (
                sketch_size // band_size
            ) <= self.miss_rate:
                return sketch_size // band_size, band_size
        raise ValueError(f"a sketch of {sketch_size} values cannot reach {self}")


class Sketch(Protocol):
    """A sketch of ``size`` 16-bit values, each with collision probability >= Jaccard similarity."""

    size: int

    def signatures(self, sets: RaggedArray) -> np.ndarray:
        """Compute one signature row per set of hashes."""

    def may_reach(
        self,
        threshold: float,
        query: np.ndarray,
        query_size: int,
        candidates: np.ndarray,
        candidate_sizes: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of candidates to verify exactly, based on signatures and set sizes."""


@dataclass(frozen=True)
class MinHash:
    """Sketch of a set's minimum hash under each of ``size`` permutations (Broder, 1997)."""

    size: int = 150

    def signatures(self, sets: RaggedArray) -> np.ndarray:
        """Compute one signature row per set of hashes, keeping the low 16 bits of each minimum."""
        signatures = np.zeros((len(sets.lengths), self.size), dtype=np.uint16)
        non_empty = np.flatnonzero(sets.lengths)
        elements = sets.values.astype(np.uint32)
        starts = sets.offsets[non_empty]
        seeds = mix(np.arange(1, self.size + 1, dtype=np.uint64) * GOLDEN_GAMMA)
        for column, (factor, mask) in enumerate(
            seeds.astype("<u8").view("<u4").reshape(-1, 2)
        ):
            permuted = (elements ^ mask) * (factor | 1)
            signatures[non_empty, column] = np.minimum.reduceat(permuted, starts)
        return signatures

    def may_reach(
        self,
        threshold: float,
        query: np.ndarray,
        query_size: int,
        candidates: np.ndarray,
        candidate_sizes: np.ndarray,
    ) -> np.ndarray:
        """Return a candidate mask based on the fraction of matching signature values."""
        std_error = np.sqrt(threshold * (1 - threshold) / self.size)
        return (candidates == query).mean(
            axis=1
        ) >= threshold - _STANDARD_ERRORS * std_error


@dataclass(frozen=True)
class SetSketch:
    """Sketch whose registers hold truncated logarithms of exponential minima (Ertl, VLDB 2021).

    Each element draws an exponential value x with the given ``rate`` for each register, and the
    register keeps the maximum floor(1 - log x) in the given ``base``. The defaults use 16 bits
    and support sets of up to 10**18 elements.
    """

    size: int = 256
    base: float = 1.001
    rate: float = 20.0

    def signatures(self, sets: RaggedArray) -> np.ndarray:
        """Compute the registers for each set of hashes; an empty set gives all zeros.

        Each element draws exponentially spaced points in ascending order, each for a random
        register, and stops once they exceed every register minimum of its set. A large set
        therefore costs about one point per element, regardless of the number of registers.
        """
        minima = np.full((len(sets.lengths), self.size), np.inf)
        set_ids = sets.owners
        states = sets.values
        last_points = np.zeros(len(sets.values))
        while len(set_ids):
            n_steps = np.clip(_POINTS_PER_BATCH // len(set_ids), 1, self.size)
            states = (
                states
                + np.arange(1, n_steps + 1, dtype=np.uint64)[:, None] * GOLDEN_GAMMA
            )
            random_bits = mix(states)
            points = np.log(((random_bits >> 16) + 0.5) / 2**48) / (
                -self.rate * self.size
            )
            points[0] += last_points
            for step in range(1, n_steps):
                points[step] += points[step - 1]
            registers = ((random_bits & 0xFFFF) * self.size >> 16).view(np.int64)
            np.minimum.at(
                minima.ravel(),
                (set_ids * self.size + registers).ravel(),
                points.ravel(),
            )
            is_active = points[-1] < minima.max(axis=1)[set_ids]
            set_ids = set_ids[is_active]
            states = states[-1, is_active]
            last_points = points[-1, is_active]
        levels = np.floor(1 - np.log(minima) / np.log(self.base))
        return levels.clip(0, np.iinfo(np.uint16).max).astype(np.uint16)

    @staticmethod
    def merge(first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Return the registers for the union of two sets."""
        return np.maximum(first, second)

    def estimate(
        self,
        query: np.ndarray,
        query_size: int,
        candidates: np.ndarray,
        candidate_sizes: np.ndarray,
    ) -> np.ndarray:
        """Return the maximum likelihood Jaccard estimate for each candidate, given the set sizes.

        This is more accurate than the fraction of matching registers because it also uses which
        side is greater where they differ. For a base near 1 the estimate has a closed form.
        """
        n_greater, n_less, n_equal = self._compare(query, candidates)
        u = query_size / (query_size + candidate_sizes)
        v = 1 - u
        u_term = u**2 * (n_equal + n_less)
        v_term = v**2 * (n_equal + n_greater)
        root = np.sqrt((u_term - v_term) ** 2 + 4 * n_greater * n_less * (u * v) ** 2)
        return (u_term + v_term - root) / (2 * self.size * u * v)

    def log_likelihood(
        self,
        jaccard: np.ndarray,
        query: np.ndarray,
        query_size: int,
        candidates: np.ndarray,
        candidate_sizes: np.ndarray,
    ) -> np.ndarray:
        """Return the log-likelihood of ``jaccard`` given the greater/less/equal register counts."""
        u = query_size / (query_size + candidate_sizes)
        diff_fractions = np.stack([u - (1 - u) * jaccard, 1 - u - u * jaccard]).clip(
            min=0
        )
        mismatch_probs = -np.log1p(-diff_fractions * (1 - 1 / self.base)) / np.log(
            self.base
        )
        probs = np.vstack([mismatch_probs, 1 - mismatch_probs.sum(axis=0)])
        return (
            self._compare(query, candidates) * np.log(probs.clip(min=_EPSILON))
        ).sum(axis=0)

    def may_reach(
        self,
        threshold: float,
        query: np.ndarray,
        query_size: int,
        candidates: np.ndarray,
        candidate_sizes: np.ndarray,
    ) -> np.ndarray:
        """Flag candidates whose estimate meets the threshold or passes a likelihood ratio test."""
        pair_args = query, query_size, candidates, candidate_sizes
        estimates = self.estimate(*pair_args)
        meets_threshold = estimates >= threshold
        if meets_threshold.all():
            return meets_threshold
        log_ratio = self.log_likelihood(estimates, *pair_args) - self.log_likelihood(
            threshold, *pair_args
        )
        return meets_threshold | (2 * log_ratio <= _STANDARD_ERRORS**2)

    def _compare(self, query: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        n_greater = (query > candidates).sum(axis=1)
        n_less = (query < candidates).sum(axis=1)
        return np.stack([n_greater, n_less, self.size - n_greater - n_less])
