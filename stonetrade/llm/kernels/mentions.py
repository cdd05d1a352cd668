"""Build a skip-chain CRF graph over the tokens that could be part of a name, a secret or a number.

A token is a *candidate* if it has an uppercase letter or a digit, follows `:`, `=` or `@`, or lies
in a pattern match. All other tokens are treated as ordinary words and only provide context.
Chain edges connect adjacent candidates. Skip edges connect candidates that are equal ignoring
case or share a stem, at any distance. Each links to the first mention, where an entity is usually
introduced, so the edge count is linear rather than quadratic in the number of mentions. A repeated
token sequence creates a cycle. Repetition is not independent evidence, so each cue feature counts
once per group of linked mentions, and surface features are averaged over the group.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np

from stonetrade.llm.kernels import words
from stonetrade.llm.kernels.arrays import GOLDEN_RATIO_64, mix64, ragged_ranges
from stonetrade.llm.kernels.crf import Graph

# The (start byte, label, end byte) spans of each text.
Spans = Sequence[Sequence[tuple[int, int, int]]]

_LOWER, _UPPER, _DIGIT, _CAPITALISED, _ASSIGNING = (1 << bit for bit in range(5))
_CLASS_MEMBERS = {
    _LOWER: ascii_lowercase,
    _UPPER: ascii_uppercase,
    _DIGIT: digits,
    _ASSIGNING: ":=@",
}
_BYTE_CLASSES = bytes(
    sum(bit for bit, chars in _CLASS_MEMBERS.items() if chr(byte) in chars)
    for byte in range(256)
)
# Indexed by the first two bytes of a token, which covers Latin, Greek and Cyrillic uppercase letters.
_STARTS_WITH_CAPITAL = np.array(
    [pair.to_bytes(2).decode(errors="replace")[0].isupper() for pair in range(1 << 16)]
)
_LENGTH_CLASSES = np.array([1, 2, 3, 4, 5, 8, 11, 13, 19, 31])
_STEM_BYTES, _LEAST_LINKED_BYTES = 6, 3


class Mentions:
    """The candidate tokens of a batch of texts, as the nodes of `graph`. Labels in `matches` start at 1."""

    def __init__(self, texts: Sequence[bytes], matches: Spans):
        joined = words.concat_texts(texts)
        self._raw = np.frombuffer(joined, np.uint8)
        self._words = words.tokenize_alphanumeric(texts)
        self._owners, starts = self._words.hashes.owners, self._words.starts
        classes = np.bitwise_or.reduceat(
            np.frombuffer(joined.translate(_BYTE_CLASSES), np.uint8), starts
        )
        capitalised = _STARTS_WITH_CAPITAL[
            self._raw[starts].astype(np.uint16) << 8 | self._raw[starts + 1]
        ]
        self._classes = classes & (_LOWER | _UPPER | _DIGIT) | capitalised * np.uint8(
            _CAPITALISED
        )
        self._matched = self._labels_of_tokens(matches)
        is_candidate = (self._classes > _LOWER) | (self._matched > 0)
        is_candidate[1:] |= (classes[:-1] >= _ASSIGNING) & (
            self._owners[:-1] == self._owners[1:]
        )
        self._tokens = np.flatnonzero(is_candidate)
        (sep_before, sep_after), stems = self._gaps(), self._stems()
        cues, surface = self._features(is_candidate, sep_before, sep_after)
        values = np.stack(
            [_inverse_counts(cue + stems) for cue in cues]
            + [_inverse_counts(stems)] * len(surface)
        )
        edges = [*self._chain_edges(sep_after, stems), *self._skip_edges(stems)]
        self.graph = Graph(np.stack(cues + surface), values, edges)

    def labels(self, spans: Spans) -> np.ndarray:
        """Return each node's label, or 0 for nodes outside all spans."""
        return self._labels_of_tokens(spans)[self._tokens]

    def entities(self, labels: np.ndarray, probs: np.ndarray) -> tuple[np.ndarray, ...]:
        """Merge chained nodes with the same label into entities, excluding pattern matches.

        Return arrays of each entity's text index, start byte, label, end byte and minimum probability.
        """
        labels = np.where(self._matched[self._tokens] > 0, 0, labels)
        src, dst = np.hstack(self.graph.edges[:2])
        is_continuation = np.zeros(len(labels) + 1, bool)
        is_continuation[dst] = labels[src] == labels[dst]
        nodes = np.flatnonzero(labels)
        offsets = np.flatnonzero(~is_continuation[nodes])
        first = self._tokens[nodes[offsets]]
        last = self._tokens[nodes[~is_continuation[nodes + 1]]]
        text_offsets = self._words.origins[self._owners[first]]
        starts = self._words.starts[first] - text_offsets
        ends = self._words.ends[last] - text_offsets
        return (
            self._owners[first],
            starts,
            labels[nodes[offsets]],
            ends,
            np.minimum.reduceat(probs[nodes], offsets),
        )

    def _labels_of_tokens(self, spans: Spans) -> np.ndarray:
        starts, labels, ends = (
            np.array([span for row in spans for span in row], np.int64).reshape(-1, 3).T
        )
        text_offsets = np.repeat(
            self._words.origins[:-1], np.array([len(row) for row in spans], np.int64)
        )
        first_tokens = np.searchsorted(
            self._words.ends, text_offsets + starts, side="right"
        )
        covered = ragged_ranges(
            first_tokens,
            np.searchsorted(self._words.starts, text_offsets + ends) - first_tokens,
        )
        token_labels = np.zeros(len(self._owners), np.uint8)
        token_labels[covered.values] = labels[covered.owners]
        return token_labels

    def _features(
        self, is_candidate: np.ndarray, sep_before: np.ndarray, sep_after: np.ndarray
    ) -> list[list[np.ndarray]]:
        """Return the hashed features of each template, as two lists.

        Cue features describe what introduces a token; surface features describe its form and that of its neighbours.
        """
        hashes = self._words.hashes.values
        lengths = self._words.ends - self._words.starts
        word = {offset: self._beside(hashes, offset) for offset in (-2, -1, 0, 1)}
        prev_shape, shape, next_shape = (
            self._beside(self._classes, offset)
            + 16 * np.searchsorted(_LENGTH_CLASSES, self._beside(lengths, offset))
            for offset in (-1, 0, 1)
        )
        case = self._classes[self._tokens]
        word_keys = hashes + self._owners.view(np.uint64) * GOLDEN_RATIO_64
        context_keys = np.sort(np.append(word_keys[~is_candidate], ~np.uint64(0)))
        in_context = (
            context_keys[np.searchsorted(context_keys, word_keys[is_candidate])]
            == word_keys[is_candidate]
        )
        cues = [
            (self._matched[self._tokens],),
            (word[-1],),
            (word[-1], sep_before),
            (word[-2], word[-1]),
        ]
        surface = [
            (case,),
            (shape,),
            (word[0],),
            (case, in_context),
            (case, sep_before),
            (prev_shape, sep_before, shape),
            (shape, sep_after, next_shape),
        ]
        keys = [
            _hash_feature(template_id, parts)
            for template_id, parts in enumerate(cues + surface, 1)
        ]
        return [keys[: len(cues)], keys[len(cues) :]]

    def _beside(self, values: np.ndarray, offset: int) -> np.ndarray:
        """Return the value of the token at `offset` from each node, or 0 if that is outside the node's text."""
        indices = self._tokens + offset
        text_ids = self._owners[self._tokens]
        bounds = self._words.bounds
        return values.take(indices, mode="clip") * (
            (indices >= bounds[text_ids]) & (indices < bounds[text_ids + 1])
        )

    def _gaps(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the separators (punctuation and whitespace) before and after each node, up to four bytes each."""
        tokens = self._words
        text_ids = self._owners[self._tokens]
        starts = tokens.starts[self._tokens]
        ends = tokens.ends[self._tokens]
        next_starts = self._beside(tokens.starts, 1)
        lower = np.maximum(self._beside(tokens.ends, -1), tokens.origins[text_ids])
        upper = np.where(next_starts, next_starts, tokens.origins[text_ids + 1] - 1)
        return self._packed(np.maximum(lower, starts - 4), starts), self._packed(
            ends, np.minimum(upper, ends + 4)
        )

    def _packed(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        uint32_view = np.ndarray((len(self._raw) - 3,), "<u4", self._raw, strides=(1,))
        return uint32_view[starts] & ((1 << 8 * (ends - starts)) - 1)

    def _chain_edges(
        self, sep_after: np.ndarray, stems: np.ndarray
    ) -> list[np.ndarray]:
        """Build the two types of chain edge: across punctuation within a word, and across a space."""
        text_ids = self._owners[self._tokens]
        separators = sep_after[:-1]
        adjacent = (
            (np.diff(self._tokens) == 1)
            & (text_ids[:-1] == text_ids[1:])
            & (stems[:-1] != stems[1:])
        )
        sep_groups = [b"-", b".", b"_", b":", b"/", b"+", b"@", b"'", b"::"], [
            b" ",
            b") ",
            b" (",
        ]
        masks = (
            np.isin(separators, [int.from_bytes(sep, "little") for sep in group])
            for group in sep_groups
        )
        return [
            np.flatnonzero(adjacent & mask) + np.array([[0], [1]]) for mask in masks
        ]

    def _stems(self) -> np.ndarray:
        """Return the stem key that groups nodes for skip edges. Very short tokens get a unique key."""
        tokens, indices = self._words, self._tokens
        starts = tokens.starts[indices]
        ends = tokens.ends[indices]
        stem_ends = np.where(
            self._classes[indices] & _DIGIT,
            ends,
            np.minimum(ends, starts + _STEM_BYTES),
        )
        stems = words.Words(
            tokens.data, starts, stem_ends, tokens.origins
        ).hashes.values
        return _hash_feature(
            0,
            (
                stems,
                self._owners[indices],
                (indices + 1) * (ends - starts < _LEAST_LINKED_BYTES),
            ),
        )

    def _skip_edges(self, stems: np.ndarray) -> list[np.ndarray]:
        """Build the two types of skip edge: between repeated tokens, and between tokens that only share a stem."""
        _, first_nodes, groups = np.unique(
            stems, return_index=True, return_inverse=True
        )
        later_nodes = np.flatnonzero(first_nodes[groups] < np.arange(len(stems)))
        edges = np.stack([first_nodes[groups[later_nodes]], later_nodes])
        is_repeat = np.equal(*self._words.hashes.values[self._tokens[edges]])
        return [edges[:, is_repeat], edges[:, ~is_repeat]]


def _inverse_counts(keys: np.ndarray) -> np.ndarray:
    """Return the reciprocal of each key's occurrence count."""
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return (1 / counts).astype(np.float32)[inverse].reshape(keys.shape)


def _hash_feature(template_id: int, parts: Sequence[np.ndarray]) -> np.ndarray:
    key = np.full(len(parts[0]), template_id, np.uint64)
    for part in parts:
        key = mix64(key * GOLDEN_RATIO_64 + part.astype(np.uint64))
    return key
