"""Document-level writing style features."""

import string
from collections.abc import Sequence

import numpy as np

from stonetrade.llm.kernels import words
from stonetrade.llm.kernels.arrays import Ragged

_BYTE_GROUPS = (
    *map(str.encode, (string.ascii_lowercase, string.ascii_uppercase, string.digits)),
    *(
        b" ",
        b"\n",
        b"\t\r\v\f",
        b".",
        b",",
        b"!",
        b"?",
        b":;",
        b"'\"`",
        b"()[]{}",
        b"-_",
        b"|",
        b"#*$%&",
    ),
    *(b"<>=+^~", b"/\\@", bytes(range(0x80, 0x100))),
)
_IN_GROUP = np.array(
    [[byte in group for group in _BYTE_GROUPS] for byte in range(256)], np.float32
)

WORD_BUCKETS = 256
STYLE_FEATURES = len(_BYTE_GROUPS) + 8
FEATURES = STYLE_FEATURES + WORD_BUCKETS


def features(texts: Sequence[bytes]) -> np.ndarray:
    """Return a feature row per text: character class ratios, word length and repetition stats, hashed word counts."""
    tokens = words.tokenize_whitespace(texts)
    hashes = tokens.hashes
    lengths = tokens.ends - tokens.starts
    n_words = np.maximum(hashes.sizes, 1)
    histograms = [
        np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in texts
    ]
    byte_counts = np.array(histograms, np.float32).reshape(-1, 256)
    n_distinct = hashes.distinct().sizes
    columns = [
        np.sqrt(
            byte_counts
            @ _IN_GROUP
            / np.maximum(byte_counts.sum(axis=1, keepdims=True), 1)
        ),
        np.log1p(hashes.sizes),
        np.log1p(hashes.sums(lengths) / n_words),
        hashes.sums(lengths <= 3) / n_words,
        hashes.sums(lengths > 15) / n_words,
        1 - n_distinct / n_words,
        np.log(2 + n_distinct) / np.log(2 + hashes.sizes),
        hashes.sums(~hashes.changes()) / n_words,
        np.maximum(hashes.sizes - 2 - words.shingle_sets(hashes, 3).sizes, 0) / n_words,
        np.sqrt(_bucket_counts(hashes) / n_words[:, None]),
    ]
    return np.column_stack(columns).astype(np.float32)


def _bucket_counts(hashes: Ragged) -> np.ndarray:
    flat_indices = hashes.owners * WORD_BUCKETS + (
        hashes.values.view(np.int64) & (WORD_BUCKETS - 1)
    )
    return np.bincount(flat_indices, minlength=len(hashes) * WORD_BUCKETS).reshape(
        -1, WORD_BUCKETS
    )
