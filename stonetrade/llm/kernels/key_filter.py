"""A Bloom filter of 64-bit keys that costs one memory access per lookup."""

from dataclasses import dataclass

import numpy as np

from stonetrade.llm.kernels.arrays import GOLDEN_RATIO_64, mix64, random_odd_numbers

# Precomputed masks of five random bits. Each key sets the bits of one mask in a single word.
_PATTERNS = np.bitwise_or.reduce(
    np.uint64(1) << (random_odd_numbers(5, 5, 1 << 16) >> np.uint64(58))
)


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter with one 64-bit word per block.

    There are no false negatives. The false positive rate is 1 in 10,000 at one key per word, and 3% at eight.
    """

    words: np.ndarray

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        word_indices, masks = bloom_masks(keys, len(self.words))
        return self.words[word_indices] & masks == masks


def bloom_masks(keys: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and bitmask of each key. `n_words` must be a power of two."""
    hashes = mix64(keys.view(np.uint64) + GOLDEN_RATIO_64)
    return (
        hashes.view(np.int64) & (n_words - 1),
        _PATTERNS[(hashes >> np.uint64(48)).view(np.int64)],
    )
