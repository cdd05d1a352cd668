"""Vectorized tokenization and shingling of UTF-8 texts into 64-bit hashes."""

import re
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from stonetrade.llm.kernels.arrays import (
    GOLDEN_RATIO_64,
    Ragged,
    mix64,
    ragged_ranges,
    prefix_sums,
)

_SPACE = ord(" ")
_LOWER_CASE = bytes(range(256)).lower()
# Translation tables that lowercase A-Z and replace word delimiters with spaces.
_SPLIT_AT_WHITESPACE = bytes(
    _SPACE if 9 <= byte <= 13 else byte for byte in _LOWER_CASE
)
SPLIT_AT_PUNCTUATION = bytes(
    byte if byte > 127 or chr(byte).isalnum() else _SPACE for byte in _LOWER_CASE
)
# The Latin-1, general and CJK punctuation blocks.
_UNICODE_PUNCTUATION = re.compile("[\u0080-\u00bf\u2000-\u206f\u3000-\u303f]")
# Scripts that are written without spaces: Thai, Lao, Tibetan and Myanmar; Khmer; kana; and the Han ideographs.
_UNSPACED_SCRIPT_CHAR = re.compile(
    "([\u0e00-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff])"
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts.

    Word `w` is `data[starts[w]:ends[w]]`. Text `t` starts at byte offset `origins[t]` and word index `bounds[t]`.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    origins: np.ndarray

    @cached_property
    def bounds(self) -> np.ndarray:
        return np.searchsorted(self.starts, self.origins)

    @cached_property
    def hashes(self) -> Ragged:
        """Word hashes for each text. Words of any length are hashed in full, eight bytes at a time."""
        windows = np.ndarray((len(self.data) - 7,), "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        hashes = (
            mix64(windows[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
            + lengths.view(np.uint64) * GOLDEN_RATIO_64
        )
        long_words = np.flatnonzero(lengths > 8)
        tail_ranges = ragged_ranges(
            np.ones_like(long_words), (lengths[long_words] - 1) // 8
        )
        word_ids = long_words[tail_ranges.owners]
        offsets = 8 * tail_ranges.values
        chunks = (
            windows[self.starts[word_ids] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_ids] - offsets, 8)]
        )
        hashes[long_words] += tail_ranges.sums(
            mix64(chunks + offsets.view(np.uint64) * GOLDEN_RATIO_64)
        )
        return Ragged(hashes, self.bounds)

    def byte_spans(
        self, first_words: np.ndarray, word_counts: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return the `begin` and `end` byte offsets of each word span, relative to its source text."""
        text_offsets = self.origins[
            np.searchsorted(self.bounds, first_words, side="right") - 1
        ]
        starts = self.starts[first_words] - text_offsets
        ends = self.ends[first_words + word_counts - 1] - text_offsets
        return {"begin": starts.astype(np.int32), "end": ends.astype(np.int32)}


def concat_texts(texts: Sequence[bytes]) -> bytes:
    """Concatenate texts in the `Words` layout: a space before each, plus trailing padding for eight-byte reads."""
    return b" ".join([b"", *texts, b" " * 8])


def tokenize_whitespace(texts: Sequence[bytes]) -> Words:
    """Split texts on ASCII whitespace and lowercase A-Z."""
    return _split_words(texts, _SPLIT_AT_WHITESPACE)


def tokenize_alphanumeric(texts: Sequence[bytes]) -> Words:
    """Split texts into runs of ASCII alphanumeric or non-ASCII characters and lowercase A-Z."""
    return _split_words(texts, SPLIT_AT_PUNCTUATION)


def tokenize_normalized(texts: Sequence[bytes]) -> Words:
    """Split texts into alphanumeric tokens after NFKC normalization and case folding.

    In scripts written without spaces, each character is a separate token.
    """
    return tokenize_alphanumeric(
        [text if text.isascii() else _normalize_text(text) for text in texts]
    )


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return an order-sensitive hash of each full sliding window of `window_size` values."""
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        hashes = mix64(
            hashes[:-step] * GOLDEN_RATIO_64 + hashes[step:] + np.uint64(step)
        )
        width += step
    return hashes


def rolling_minima(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each full sliding window of `window_size` values."""
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        values = np.minimum(values[:-step], values[step:])
        width += step
    return values


def shingle_sets(words: Ragged, size: int) -> Ragged:
    """Return each text's distinct `size`-word shingle hashes. Shorter texts yield one shingle, or none if empty."""
    positions = ragged_ranges(
        words.bounds[:-1], np.maximum(words.sizes - size + 1, words.sizes > 0)
    )
    shingles = rolling_hashes(np.append(words.values, np.zeros(size, np.uint64)), size)[
        positions.values
    ]
    for text_id in np.flatnonzero((words.sizes > 0) & (words.sizes < size)):
        shingles[positions.bounds[text_id]] = rolling_hashes(
            words[text_id], words.sizes[text_id]
        )[0]
    return Ragged(shingles, positions.bounds).distinct()


def content_defined_chunks(
    shingles: np.ndarray, bounds: np.ndarray, size: int, min_words: int
) -> tuple[np.ndarray, ...]:
    """Return the first and last shingle indices of content-defined chunks, which depend only on nearby words.

    `shingles` holds the `rolling_hashes` of `size` words, and `bounds` holds the text offsets. A shingle
    is a boundary if its hash is the minimum within a quarter of `min_words` on either side. A chunk
    starts at each boundary and ends at the first boundary that makes it at least `min_words` long.
    Chunks therefore overlap, and an edit at one chunk's boundary leaves the next chunk intact.
    """
    radius = min_words // 4 + 1
    minima = rolling_minima(shingles, radius)
    centers = shingles[radius : max(len(shingles) - radius, radius)]
    boundaries = (
        np.flatnonzero(
            (centers < minima[: len(centers)]) & (centers <= minima[radius + 1 :])
        )
        + radius
    )
    text_ids = np.searchsorted(bounds, boundaries, side="right") - 1
    in_bounds = (boundaries - radius >= bounds[text_ids]) & (
        boundaries + radius + size <= bounds[text_ids + 1]
    )
    first_indices = boundaries[in_bounds]
    text_ends = bounds[text_ids[in_bounds] + 1]
    last_indices = np.append(first_indices, bounds[-1])[
        np.searchsorted(first_indices, first_indices + min_words - size)
    ]
    return (
        first_indices[last_indices < text_ends],
        last_indices[last_indices < text_ends],
    )


def frames(
    shingles: np.ndarray, first_indices: np.ndarray, last_indices: np.ndarray
) -> np.ndarray:
    """Hash the pair of boundary shingles of each chunk."""
    return mix64(shingles[first_indices] * GOLDEN_RATIO_64 + shingles[last_indices])


def fingerprints(sets: Ragged) -> np.ndarray:
    """Return an order-independent fingerprint of each set as two 64-bit integers."""
    return np.column_stack(
        [sets.sums(sets.values), sets.sums(mix64(sets.values + GOLDEN_RATIO_64))]
    )


def _split_words(texts: Sequence[bytes], translation_table: bytes) -> Words:
    data = np.frombuffer(concat_texts(texts).translate(translation_table), np.uint8)
    in_word = data != _SPACE
    transitions = np.flatnonzero(in_word[1:] != in_word[:-1])
    text_offsets = (
        prefix_sums(np.fromiter(map(len, texts), np.int64, len(texts)) + 1) + 1
    )
    return Words(data, transitions[::2] + 1, transitions[1::2] + 1, text_offsets)


def _normalize_text(text: bytes) -> bytes:
    normalized = unicodedata.normalize("NFKC", text.decode(errors="replace")).casefold()
    cleaned = _UNICODE_PUNCTUATION.sub(" ", normalized).encode()
    # Fast path: unspaced scripts need at least three UTF-8 bytes per character (lead byte >= 0xE0).
    if np.frombuffer(cleaned, np.uint8).max(initial=0) < 0xE0:
        return cleaned
    return " ".join(_UNSPACED_SCRIPT_CHAR.split(cleaned.decode())).encode()
