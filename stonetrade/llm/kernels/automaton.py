"""Byte-pair encoding (BPE) as a deterministic finite automaton (DFA) with token-labelled transitions.

Based on Berglund, Martens and van der Merwe, "Constructing a BPE tokenization DFA" (2024). The
DFA accepts exactly the token sequences that applying the merges in order can produce, so every
word has exactly one accepting path. Encoding searches for that path instead of applying merges.
"""

from collections.abc import Mapping, Sequence

import numpy as np

from stonetrade.llm.kernels.arrays import Ragged, prefix_sums

NO_TOKEN = -1

Merge = tuple[int, int, int]


class MergeAutomaton:
    """A BPE DFA compiled from the `labels` of all token ids and the `merges` (left, right, merged) in rank order.

    All transitions with the same label lead to the same state, `_target[label]`. The transition table
    therefore needs only one bit per state and label class, which is set if the transition is blocked.
    """

    def __init__(self, labels: Sequence[bytes], merges: Sequence[Merge]):
        alphabet = [token for token, label in enumerate(labels) if len(label) == 1]
        self._column, blocked_ranges = _label_classes(len(labels), alphabet, merges)
        # Start with one state that has a self-loop for every byte. A state is a bitmask of blocked label classes.
        state_by_token = dict.fromkeys(alphabet, 0)
        for (left, right, merged), (low, high) in zip(merges, blocked_ranges):
            if (
                left in state_by_token
                and right in state_by_token
                and not state_by_token[left] >> low & 1
            ):
                # Add a `merged` transition that replaces `left` followed by `right`, and redirect
                # `left` to a copy of its target state that blocks tokens starting with `right`.
                state_by_token[merged] = state_by_token[right]
                state_by_token[left] |= (1 << high) - (1 << low)
        state_ids = {
            mask: state_id
            for state_id, mask in enumerate(
                dict.fromkeys([0, *state_by_token.values()])
            )
        }
        row_bytes = int(self._column.max()) // 8 + 1
        self._closed = np.empty((len(state_ids), row_bytes), np.uint8)
        for mask, state_id in state_ids.items():
            self._closed[state_id] = np.frombuffer(
                mask.to_bytes(row_bytes, "little"), np.uint8
            )
        # The extra last entry maps NO_TOKEN to the start state.
        self._target = np.array(
            [
                state_ids[state_by_token.get(token, 0)]
                for token in range(len(labels) + 1)
            ]
        )
        self._length = np.array([*map(len, labels), 0])
        self._trie = _LabelTrie(
            {labels[token]: token for token in state_by_token}, len(labels)
        )

    def has_arc(self, prev_token: np.ndarray, token: np.ndarray) -> np.ndarray:
        """Return whether the state reached by `prev_token` has a transition for `token`."""
        column = self._column[token]
        return (
            self._closed[self._target[prev_token], column >> 3] >> (column & 7)
        ) & 1 == 0

    def encode(self, words: Ragged, whole_word_tokens: np.ndarray) -> Ragged:
        """Encode each word as token ids. A word with a token in `whole_word_tokens` is encoded as that token alone.

        The search is vectorized across words. Each word takes the longest valid transition that matches
        its bytes, and backtracks if there is none. A prefix has only one path, so the search never
        advances to the same position twice.
        """
        starts, ends = words.bounds[:-1], words.bounds[1:]
        longest_match = self._trie.longest_labels(words)
        longest_match[starts[whole_word_tokens != NO_TOKEN]] = whole_word_tokens[
            whole_word_tokens != NO_TOKEN
        ]
        token_by_end = np.full(len(longest_match), NO_TOKEN, np.int32)
        pos, token = starts, longest_match[starts]
        while len(pos):
            prev_token = np.where(pos > starts, token_by_end[pos], NO_TOKEN)
            backtrack = token == NO_TOKEN
            advance = self.has_arc(prev_token, token) & ~backtrack
            token_by_end[pos[backtrack]] = NO_TOKEN
            pos = (
                pos
                + self._length[token] * advance
                - self._length[prev_token] * backtrack
            )
            token_by_end[pos[advance]] = token[advance]
            token = np.where(
                advance,
                longest_match[pos],
                self._trie.shorter[np.where(backtrack, prev_token, token)],
            )
            active = np.flatnonzero(pos < ends)
            pos = pos[active]
            token = token[active]
            starts = starts[active]
            ends = ends[active]
        return Ragged(token_by_end[1:], words.bounds).where(
            token_by_end[1:] != NO_TOKEN
        )


class _LabelTrie:
    """A trie for longest-prefix matching of token labels. It branches on nibbles to keep its table small."""

    _DEAD, _ROOT = 0, 1

    def __init__(self, vocab: Mapping[bytes, int], vocab_size: int):
        transitions, token_by_node = {}, {}
        self.shorter = np.full(vocab_size, NO_TOKEN, np.int32)
        for label, token in vocab.items():
            node = self._ROOT
            for nibble in label.hex():
                node = transitions.setdefault(
                    16 * node + int(nibble, 16), len(transitions) + 2
                )
            token_by_node[node] = token
            prefixes = (label[:length] for length in range(len(label) - 1, 0, -1))
            self.shorter[token] = next(
                (vocab[prefix] for prefix in prefixes if prefix in vocab), NO_TOKEN
            )
        self._next = np.full(16 * (len(transitions) + 2), self._DEAD, np.int32)
        self._next[list(transitions)] = list(transitions.values())
        self._token = np.full(len(transitions) + 2, NO_TOKEN, np.int32)
        self._token[list(token_by_node)] = list(token_by_node.values())

    def longest_labels(self, words: Ragged) -> np.ndarray:
        """Return the longest token starting at each byte and ending within its word, plus a trailing NO_TOKEN."""
        longest_match = np.full(len(words.values) + 1, NO_TOKEN, np.int32)
        continues_word = np.ones(len(longest_match), bool)
        continues_word[words.bounds] = False
        pos = np.arange(len(words.values))
        nodes = np.full(len(words.values), self._ROOT, np.int32)
        depth = 0
        while len(pos):
            byte = words.values[pos]
            nodes = self._next.take(
                16 * self._next.take(16 * nodes + (byte >> 4)) + (byte & 15)
            )
            tokens = self._token.take(nodes)
            matched = np.flatnonzero(tokens != NO_TOKEN)
            longest_match[pos[matched] - depth] = tokens[matched]
            active = np.flatnonzero((nodes != self._DEAD) & continues_word[1:][pos])
            pos = pos[active] + 1
            nodes = nodes[active]
            depth = depth + 1
        return longest_match


def _label_classes(
    vocab_size: int, alphabet: list[int], merges: Sequence[Merge]
) -> tuple[np.ndarray, list[list[int]]]:
    """Return each label's column in the transition table and the column range that each merge blocks.

    A merged token is valid wherever its left token was valid at the time of the merge. Labels are
    ordered so that every token is followed by its descendants (the tokens that later merges build by
    extending it), latest first. A token and all its future descendants then form one contiguous range.
    """
    subtree_sizes = [1] * vocab_size
    for left, _, merged in reversed(merges):
        subtree_sizes[left] += subtree_sizes[merged]
    starts, ends = [0] * vocab_size, [0] * vocab_size
    for token, start in zip(
        alphabet, prefix_sums(np.array(subtree_sizes)[alphabet]).tolist()
    ):
        starts[token], ends[token] = start, start + subtree_sizes[token]
    blocked_ranges = []
    for left, right, merged in merges:
        blocked_ranges.append((starts[right], ends[right]))
        starts[merged], ends[merged] = ends[left] - subtree_sizes[merged], ends[left]
        ends[left] = starts[merged]
    bounds = np.unique(blocked_ranges)
    return (
        np.searchsorted(bounds, starts, side="right"),
        np.searchsorted(bounds, blocked_ranges, side="right").tolist(),
    )
