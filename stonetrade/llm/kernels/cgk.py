"""Approximate passage matching by word-level edit distance, using the CGK embedding into Hamming space.

Based on Chakraborty, Goldenberg and Koucky, "Streaming algorithms for embedding and computing edit
distance in the low distance regime" (2016). A random walk scans a window of words: at each step it
emits the current word, and a hash of the step and that word decides whether it advances. Walks
over two similar windows resynchronize after an edit, so they agree at most steps, and a few
sampled steps form a locality-sensitive hashing (LSH) key.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import count

import numpy as np

from stonetrade.llm.kernels.arrays import (
    GOLDEN_RATIO_64,
    Ragged,
    random_odd_numbers,
    ragged_ranges,
    prefix_sums,
)
from stonetrade.llm.kernels.key_filter import BloomFilter

# Each passage is tiled with windows of the largest size that does not exceed its length.
WINDOW_SIZES = (1, 2, 3, 4, 5, 6, 8, 12, 16, 24, 32, 48, 64)
# Probe positions are rounded down to a multiple of this many words, so that neighbouring windows share probes.
POSITION_STEP = 32

_KEYS_PER_WALK = 8
_STEPS_PER_KEY = 4
_WALKS_PER_BATCH = 1 << 14


@dataclass(frozen=True)
class WindowScheme:
    """An LSH scheme for matching windows of `size` words with up to `edits` edits."""

    size: int
    edits: int
    walks: int

    @classmethod
    def tuned(cls, size: int, edits: int, recall: float) -> "WindowScheme":
        return cls(size, edits, walks_needed(size, edits, recall) if edits else 0)

    def entries(
        self, passages: Ragged
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of (passage, window offset, key) index entries for the passages that use this window size."""
        selected = np.flatnonzero(window_sizes(passages.sizes) == self.size)
        windows = ragged_ranges(
            np.zeros_like(selected), -(-passages.sizes[selected] // self.size)
        )
        passage_ids = selected[windows.owners]
        offsets = np.minimum(
            windows.values * self.size, passages.sizes[passage_ids] - self.size
        )
        for starts, keys in self._keyed(
            passages, passages.bounds[passage_ids] + offsets
        ):
            starts = np.repeat(starts, keys.shape[1])
            yield passages.owners[starts], starts - passages.bounds[
                passages.owners[starts]
            ], keys.ravel()

    def probes(
        self, texts: Ragged, trigram_mask: np.ndarray, index_filter: BloomFilter
    ) -> Iterator[np.ndarray]:
        """Yield batches of (text, position, key) rows for the window keys that pass `index_filter`."""
        for starts, keys in self._keyed(
            texts, self._possible_starts(trigram_mask, texts)
        ):
            windows, samples = np.nonzero(index_filter.may_hold(keys))
            text_ids = texts.owners[starts[windows]]
            keys = keys[windows, samples].view(np.int64)
            positions = (
                (starts[windows] - texts.bounds[text_ids])
                // POSITION_STEP
                * POSITION_STEP
            )
            _, unique_indices = np.unique(
                keys + texts.bounds[text_ids] + positions, return_index=True
            )
            yield np.column_stack([text_ids, positions, keys])[unique_indices]

    def _possible_starts(self, trigram_mask: np.ndarray, texts: Ragged) -> np.ndarray:
        """Return the start positions of the windows with enough known trigrams to match.

        An edit changes at most three word trigrams, so this prefilter has no false negatives.
        """
        n_trigrams = self.size - 2
        min_hits = self.size - 2 - 3 * self.edits
        if min_hits <= 0:
            return np.arange(len(trigram_mask))
        cumulative_hits = prefix_sums(
            np.append(trigram_mask, np.zeros(n_trigrams, trigram_mask.dtype))
        )
        starts = np.flatnonzero(
            cumulative_hits[n_trigrams:-1] - cumulative_hits[: len(trigram_mask)]
            >= min_hits
        )
        ends = np.clip(
            texts.bounds[texts.owners[starts] + 1] - 2, starts, starts + n_trigrams
        )
        return starts[cumulative_hits[ends] - cumulative_hits[starts] >= min_hits]

    def _keyed(
        self, texts: Ragged, starts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of window start positions with their keys, of shape (window, sample)."""
        batch_size = max(1, _WALKS_PER_BATCH // max(self.walks, 1))
        for batch in (
            starts[offset : offset + batch_size]
            for offset in range(0, len(starts), batch_size)
        ):
            positions = batch[:, None] + np.arange(self.size)
            in_bounds = positions < texts.bounds[texts.owners[batch] + 1][:, None]
            windows = texts.values[positions * in_bounds] * in_bounds
            # Exact matching needs no embedding: a single hash of the whole window is enough.
            keys = (
                sampled_keys(windows, self.walks)
                if self.edits
                else windows @ random_odd_numbers(6, self.size)
            )
            yield batch, keys.reshape(len(batch), -1) + random_odd_numbers(
                7, self.size
            )[-1]


def window_sizes(lengths: np.ndarray) -> np.ndarray:
    """Return the window size for each passage length in words, or 0 for an empty passage."""
    return np.array((0, *WINDOW_SIZES))[
        np.searchsorted(WINDOW_SIZES, lengths, side="right")
    ]


def trigram_keys(passages: Ragged) -> np.ndarray:
    """Return the keys of the trigram Bloom filter used by `probes`.

    Each word trigram gives two keys: its hash, and its hash salted with the passage's window size.
    """
    positions = ragged_ranges(passages.bounds[:-1], np.maximum(passages.sizes - 2, 0))
    hashes = _hash_trigrams(passages.values)[positions.values]
    return np.append(
        hashes, hashes + window_sizes(passages.sizes)[positions.owners].view(np.uint64)
    )


def probes(
    texts: Ragged,
    schemes: Sequence[WindowScheme],
    trigram_filter: BloomFilter,
    index_filter: BloomFilter,
) -> np.ndarray:
    """Return the (text, position, key) probes to look up in the index, as three arrays sorted by text."""
    hashes = _hash_trigrams(texts.values)
    hits = np.flatnonzero(trigram_filter.may_hold(hashes))
    batches = [np.empty((0, 3), np.int64)]
    for scheme in schemes:
        trigram_mask = np.zeros(len(hashes), bool)
        trigram_mask[hits] = trigram_filter.may_hold(
            hashes[hits] + np.uint64(scheme.size)
        )
        batches += scheme.probes(texts, trigram_mask, index_filter)
    rows = np.vstack(batches)
    return rows[np.argsort(rows[:, 0], kind="stable")].T


def closest_run(
    passage: np.ndarray, words: np.ndarray, max_edits: int
) -> tuple[int, int, int] | None:
    """Find the earliest span of `words` with the minimum edit distance to `passage`.

    Return (distance, first word index, last word index), or None if the distance exceeds `max_edits`.
    """
    edits, end = _find_best_match_end(passage.tolist(), words.tolist())
    if edits > max_edits:
        return None
    _, length = _find_best_match_end(
        passage[::-1].tolist(),
        words[max(end - len(passage) - edits, 0) : end][::-1].tolist(),
    )
    return edits, end - length, end - 1


def embed(windows: np.ndarray, walks: int) -> np.ndarray:
    """Compute CGK embeddings of shape (step, walk, window). A walk past its window's end stops and emits 0."""
    size = windows.shape[1]
    words = np.pad(windows, ((0, 0), (0, 1))).ravel()
    positions = np.tile(np.arange(len(windows)) * (size + 1), (walks, 1))
    # A walk advances with probability 1/2, so traversing a window takes 2 * size steps on average.
    embeddings = np.empty((2 * size, *positions.shape), np.uint64)
    for step, multipliers in enumerate(random_odd_numbers(2, walks, 2 * size).T):
        embeddings[step] = words[positions]
        positions += ((embeddings[step] * multipliers[:, None]) >> np.uint64(63)).view(
            np.int64
        )
    return embeddings


def sampled_keys(windows: np.ndarray, walks: int) -> np.ndarray:
    """Compute LSH keys of shape (window, walk, sample). Each key hashes one step from every quarter of a walk."""
    embeddings = embed(windows, walks)
    multipliers = random_odd_numbers(3, walks, _KEYS_PER_WALK, _STEPS_PER_KEY)
    offsets = (multipliers >> np.uint64(32)).view(np.int64) % len(embeddings)
    steps = (np.arange(_STEPS_PER_KEY) * len(embeddings) + offsets) // _STEPS_PER_KEY
    sampled = embeddings[steps, np.arange(walks)[:, None, None]]
    return (sampled * multipliers[..., None]).sum(axis=2).transpose(2, 0, 1)


@cache
def walks_needed(size: int, edits: int, recall: float) -> int:
    """Estimate the number of independent walks needed to reach `recall` on windows with `edits` random edits.

    The theoretical bounds on the embedding's distortion are far too conservative, so the success
    probability of a single walk is estimated by simulation.
    """
    n_trials = 200
    walks_per_trial = 64
    rng = np.random.default_rng(0)
    words = random_odd_numbers(4, n_trials, size + 2 * edits)
    edited = []
    for row in words.tolist():
        window = row[: size + edits]
        new_words = row[size + edits :]
        for word, pos in zip(
            new_words, sorted(rng.permutation(size)[:edits], reverse=True)
        ):
            window[pos : pos + 1] = ([word], [word, window[pos]], [])[rng.integers(3)]
        edited.append(window[:size])
    hits = sampled_keys(words[:, :size], walks_per_trial) == sampled_keys(
        np.array(edited, np.uint64), walks_per_trial
    )
    hit_probs = (hits.any(axis=2).sum(axis=1) + 0.5) / (walks_per_trial + 0.5)
    return next(
        walks for walks in count(1) if np.mean((1 - hit_probs) ** walks) <= 1 - recall
    )


def _hash_trigrams(words: np.ndarray) -> np.ndarray:
    padded = np.append(words, np.zeros(2, np.uint64))
    return (
        (words * GOLDEN_RATIO_64 + padded[1:-1]) * GOLDEN_RATIO_64 + padded[2:]
    ) * GOLDEN_RATIO_64


def _find_best_match_end(
    pattern: Sequence[int], words: Sequence[int]
) -> tuple[int, int]:
    """Return the minimum edit distance from `pattern` to any span of `words`, and the end of the first such span.

    Uses Myers' bit-parallel algorithm (1999), with one bit per word of the pattern.
    """
    masks = defaultdict(int)
    for index, word in enumerate(pattern):
        masks[word] |= 1 << index
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << (len(pattern) - 1)
    vertical_pos = full_mask
    vertical_neg = 0
    distance = len(pattern)
    best = (distance, 0)
    for end, word in enumerate(words, 1):
        match_mask = masks.get(word, 0)
        diagonal_zero = (
            (((match_mask & vertical_pos) + vertical_pos) ^ vertical_pos)
            | match_mask
            | vertical_neg
        )
        horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
        horizontal_neg = vertical_pos & diagonal_zero
        distance += bool(horizontal_pos & high_bit) - bool(horizontal_neg & high_bit)
        vertical_pos = (
            (horizontal_neg << 1) | ~(diagonal_zero | (horizontal_pos << 1))
        ) & full_mask
        vertical_neg = (horizontal_pos << 1) & diagonal_zero & full_mask
        best = min(best, (distance, end))
    return best
