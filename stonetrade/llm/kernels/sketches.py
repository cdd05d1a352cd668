"""Locality-sensitive hashing (LSH) of shingle sets into sketches of 16-bit registers."""

import math
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from stonetrade.llm.kernels import words
from stonetrade.llm.kernels.arrays import (
    GOLDEN_RATIO_64,
    Ragged,
    mix64,
    random_odd_numbers,
)

REGISTER = np.dtype("<u2")


@dataclass(frozen=True)
class Banding:
    """LSH banding parameters. Two sketches collide if all `rows` registers match in any of their `bands`."""

    bands: int
    rows: int

    @classmethod
    def tuned(cls, threshold: float, recall: float, max_registers: int) -> "Banding":
        """Minimize false positives by choosing the most rows per band that still achieve `recall` at `threshold`."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError(
                "the threshold must lie in (0, 1] and the recall in (0, 1)"
            )
        for rows in range(max_registers, 0, -1):
            for bands in range(1, max_registers // rows + 1):
                if cls(bands, rows).recall(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_registers} registers cannot reach a recall of {recall} at {threshold}"
        )

    @property
    def registers(self) -> int:
        return self.bands * self.rows

    def recall(self, similarity: float) -> float:
        """Return the collision probability for two sets with the given Jaccard similarity."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def keys(self, sketches: np.ndarray) -> np.ndarray:
        """Hash each band of each sketch to an LSH bucket key."""
        return sketches.reshape(-1, self.bands, self.rows) @ random_odd_numbers(
            0, self.rows
        )


@dataclass(frozen=True)
class Sketcher(ABC):
    """Base class for finding texts whose sets of `shingle_words`-word shingles meet a Jaccard `threshold`."""

    shingle_words: int
    threshold: float
    banding: Banding

    @property
    def exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator()

    def shingle_sets(self, texts: Sequence[bytes]) -> Ragged:
        return words.shingle_sets(
            words.tokenize_whitespace(texts).hashes, self.shingle_words
        )

    @abstractmethod
    def sketch(self, sets: Ragged) -> np.ndarray:
        """Compute one row of registers per set."""

    def plausible(
        self, sketch: np.ndarray, size: int, others: np.ndarray, other_sizes: np.ndarray
    ) -> np.ndarray:
        """Return a mask of candidates for exact comparison, pruning sets whose sizes differ too much."""
        return np.minimum(size, other_sizes) >= np.floor(
            self.threshold * np.maximum(size, other_sizes)
        )


class MinHash(Sketcher):
    """MinHash with one hash function per register, storing a 16-bit digest of each minimum."""

    def sketch(self, sets: Ragged) -> np.ndarray:
        minima = np.zeros((len(sets), self.banding.registers), np.uint64)
        non_empty = sets.sizes > 0
        values = sets.values.astype(np.uint32)
        starts = sets.bounds[:-1][non_empty]
        for register, multiplier in enumerate(
            random_odd_numbers(1, self.banding.registers).astype(np.uint32)
        ):
            minima[non_empty, register] = np.minimum.reduceat(
                values * multiplier, starts
            )
        return mix64(minima).astype(REGISTER)


class SetSketch(Sketcher):
    """Sketcher based on Ertl, "SetSketch: Filling the Gap between MinHash and HyperLogLog" (2021).

    Each element draws an exponentially distributed sample per register. The register stores the
    minimum `x`, quantized to `floor(1 - log x)` with logarithm base `BASE`. The sketch of a union is
    therefore the element-wise maximum of the sketches, and the sketch of an empty set is all zeros.
    """

    BASE = 1.001
    RATE = 20.0
    # For a pair at the threshold, the log-likelihood ratio of estimate to threshold reaches this with p < 1e-7.
    REJECTING_LOG_RATIO = 15.0

    def sketch(self, sets: Ragged) -> np.ndarray:
        """Compute sketches, drawing each element's samples in ascending order until no register can be updated."""
        n_registers = self.banding.registers
        minima = np.full((len(sets), n_registers), np.inf)
        seeds = sets.values
        set_ids = sets.owners
        last_samples = np.zeros(len(sets.values))
        n_drawn = 0
        while len(seeds):
            steps = np.arange(n_drawn + 1, n_drawn + 2 + n_drawn // 2, dtype=np.uint64)
            bits = mix64(seeds + GOLDEN_RATIO_64 * steps[:, None])
            gaps = np.log(((bits >> np.uint64(32)).view(np.int64) + 0.5) / 2**32) / (
                -self.RATE * n_registers
            )
            gaps[0] += last_samples
            samples = np.cumsum(gaps, axis=0) if len(steps) > 1 else gaps
            registers = (bits.view(np.int64) & 0xFFFFFFFF) * n_registers >> 32
            np.minimum.at(
                minima.ravel(),
                (set_ids * n_registers + registers).ravel(),
                samples.ravel(),
            )
            active = np.flatnonzero(samples[-1] < minima.max(axis=1)[set_ids])
            seeds = seeds[active]
            set_ids = set_ids[active]
            last_samples = samples[-1][active]
            n_drawn = n_drawn + len(steps)
        levels = np.floor(1 - np.log(minima) / math.log(self.BASE))
        return np.clip(levels, 0, np.iinfo(REGISTER).max).astype(REGISTER)

    def plausible(
        self, sketch: np.ndarray, size: int, others: np.ndarray, other_sizes: np.ndarray
    ) -> np.ndarray:
        """Apply the size filter, then prune candidates that a likelihood-ratio test places below `threshold`."""
        is_candidate = super().plausible(sketch, size, others, other_sizes)
        likelihood = JointLikelihood(
            sketch, size, others[is_candidate], other_sizes[is_candidate]
        )
        estimate = likelihood.estimate()
        log_ratio = likelihood.log_likelihood(estimate) - likelihood.log_likelihood(
            self.threshold
        )
        is_candidate[is_candidate] = (estimate >= self.threshold) | (
            log_ratio < self.REJECTING_LOG_RATIO
        )
        return is_candidate


class JointLikelihood:
    """Likelihood model for the Jaccard similarity between one set and several others, given their SetSketches.

    Counting greater, smaller and equal registers is more accurate than using only the fraction that are equal.
    """

    def __init__(
        self, sketch: np.ndarray, size: int, others: np.ndarray, other_sizes: np.ndarray
    ):
        self.registers = len(sketch)
        self.above = (sketch > others).sum(axis=1)
        self.below = (sketch < others).sum(axis=1)
        self.share = size / (size + other_sizes)
        self.other_share = other_sizes / (size + other_sizes)

    def log_likelihood(self, similarity: np.ndarray | float) -> np.ndarray:
        p_above = self._chance_to_lead(self.share - self.other_share * similarity)
        p_below = self._chance_to_lead(self.other_share - self.share * similarity)
        log_p = np.log(
            np.maximum([p_above, p_below, 1 - p_above - p_below], np.finfo(float).tiny)
        )
        return (
            self.above * log_p[0]
            + self.below * log_p[1]
            + (self.registers - self.above - self.below) * log_p[2]
        )

    def estimate(self) -> np.ndarray:
        """Return the maximum-likelihood similarity estimate, using a closed form valid for a base near 1."""
        self_term = self.share**2 * (self.registers - self.above)
        other_term = self.other_share**2 * (self.registers - self.below)
        cross_term = self.share * self.other_share
        root = np.sqrt(
            (self_term - other_term) ** 2 + 4 * self.above * self.below * cross_term**2
        )
        return (self_term + other_term - root) / (2 * self.registers * cross_term)

    @staticmethod
    def _chance_to_lead(exclusive_fraction: np.ndarray) -> np.ndarray:
        return -np.log1p(-exclusive_fraction * (1 - 1 / SetSketch.BASE)) / math.log(
            SetSketch.BASE
        )
