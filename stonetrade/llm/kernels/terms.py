"""Count vocabulary terms in raw text using a single Aho-Corasick automaton."""

from collections.abc import Sequence
from dataclasses import dataclass
from operator import itemgetter

import ahocorasick
import numpy as np

from stonetrade.llm.kernels.arrays import Ragged, prefix_sums
from stonetrade.llm.kernels.words import SPLIT_AT_PUNCTUATION

_SPACE = ord(" ")


@dataclass(frozen=True)
class TermCounts:
    """Matched `terms` and their `frequencies` per text. `lengths` counts all terms, even out-of-vocabulary ones."""

    terms: Ragged
    frequencies: np.ndarray
    lengths: np.ndarray


class TermAutomaton:
    """Whole-term matcher that ignores ASCII case. Terms are runs of ASCII alphanumeric or non-ASCII characters.

    All other characters are treated as spaces. Patterns are padded with a space on each side to
    prevent matches inside longer terms. Each match yields a term ID, the term's index in `terms`.
    """

    def __init__(self, terms: Sequence[bytes]):
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for term_id, term in enumerate(terms):
            self._automaton.add_word(
                _normalize_and_pad(term).decode("latin-1"), term_id
            )
        self._automaton.make_automaton()

    def count(self, texts: Sequence[bytes]) -> TermCounts:
        term_ids, frequencies, lengths = zip(*map(self._count_in, texts))
        bounds = prefix_sums(np.array([len(ids) for ids in term_ids]))
        return TermCounts(
            Ragged(np.concatenate(term_ids), bounds),
            np.concatenate(frequencies),
            np.array(lengths),
        )

    def _count_in(self, text: bytes) -> tuple[np.ndarray, np.ndarray, int]:
        padded = _normalize_and_pad(text)
        in_term = np.frombuffer(padded, np.uint8) != _SPACE
        term_ids = np.fromiter(
            map(itemgetter(1), self._automaton.iter(padded.decode("latin-1"))), np.int32
        )
        return *np.unique(term_ids, return_counts=True), np.count_nonzero(
            in_term[1:] > in_term[:-1]
        )


def _normalize_and_pad(text: bytes) -> bytes:
    return b" " + text.translate(SPLIT_AT_PUNCTUATION) + b" "
