r"""Vectorized pre-tokenization for byte-level tokenizers.

Uses character classes to split a batch of texts into the same pre-tokens as the standard regex:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import re
import sys
import unicodedata
from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from stonetrade.llm.kernels.arrays import Ragged

_OTHER, _LETTER, _NUMBER, _BLANK = range(4)
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
# Letters and numbers added in Unicode 16, which are missing from `unicodedata` before Python 3.14.
_NEW_LETTERS = """
    1C89-1C8A A7CB-A7CD A7DA-A7DC 105C0-105F3 10D4A-10D65 10D6F-10D85 10EC2-10EC4 11380-11389 1138B-1138B
    1138E-1138E 11390-113B5 113B7-113B7 113D1-113D1 113D3-113D3 11BC0-11BE0 13460-143FA 16100-1611D 16D40-16D6C
    18CFF-18CFF 1E5D0-1E5ED 1E5F0-1E5F0
"""
_NEW_NUMBERS = """
    10D40-10D49 116D0-116E3 11BF0-11BF9 16130-16139 16D70-16D79 1CCF0-1CCF9 1E5F1-1E5FA
"""


class WordSplitter:
    """Pre-tokenizer for valid UTF-8. Each occurrence of a `special_tokens` entry becomes a single pre-token."""

    def __init__(self, special_tokens: Sequence[bytes]):
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._reserved = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
        class_by_category = {"L": _LETTER, "N": _NUMBER, "Z": _BLANK}
        categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
        self._kinds = np.array(
            [class_by_category.get(category[0], _OTHER) for category in categories],
            np.uint8,
        )
        self._kinds[[*range(0x09, 0x0E), 0x85]] = _BLANK
        for char_class, spans in ((_LETTER, _NEW_LETTERS), (_NUMBER, _NEW_NUMBERS)):
            for first, last in (span.split("-") for span in spans.split()):
                self._kinds[int(first, 16) : int(last, 16) + 1] = char_class

    def split(self, texts: Ragged) -> Ragged:
        """Split texts into pre-tokens, returning the same byte buffer with pre-token offsets."""
        content = texts.values.tobytes()
        code_points = np.frombuffer(content.decode().encode("utf-32-le"), "<u4")
        offsets = np.flatnonzero(np.append(texts.values & 0xC0 != 0x80, True))
        spans = pairwise(texts.bounds.tolist())
        matches = [
            match.span()
            for start, end in spans
            for match in self._reserved.finditer(content, start, end)
        ]
        special_spans = np.searchsorted(offsets, np.array(matches, np.int64))
        # Splitting rules never cross a text or special-token boundary.
        is_boundary = np.zeros(len(offsets), bool)
        is_boundary[np.searchsorted(offsets, texts.bounds)] = is_boundary[
            special_spans.ravel()
        ] = True
        is_start = self._word_starts(code_points, is_boundary)
        for start, end in special_spans:
            is_start[start + 1 : end] = False
        return Ragged(texts.values, offsets[np.flatnonzero(is_start)])

    def _word_starts(
        self, code_points: np.ndarray, is_boundary: np.ndarray
    ) -> np.ndarray:
        classes = self._kinds.take(code_points)
        is_start = is_boundary.copy()
        is_start[1:-1] |= classes[1:] != classes[:-1]
        # Split off the last whitespace character before a word, and attach it to the word if it is an ASCII space.
        last_whitespace = np.flatnonzero(
            (classes[:-1] == _BLANK) & (classes[1:] != _BLANK) & ~is_boundary[1:-1]
        )
        is_start[last_whitespace] = True
        is_start[last_whitespace + 1] = code_points[last_whitespace] != ord(" ")
        apostrophes = np.flatnonzero((code_points == ord("'")) & is_start[:-1])
        for contraction in _CONTRACTIONS:
            positions = apostrophes
            for offset, letter in enumerate(contraction[1:], 1):
                positions = positions[~is_boundary[positions + offset]]
                positions = positions[code_points[positions + offset] == ord(letter)]
            is_start[positions + 1], is_start[positions + len(contraction)] = (
                False,
                True,
            )
        return is_start
