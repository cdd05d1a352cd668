"""Streaming top-k selection per group in constant memory."""

import numpy as np

_NO_SCORE = np.iinfo(np.int64).min


class TopKAccumulator:
    """Tracks the top `places` scores in each of `contests` groups. Ties are broken by the smaller id."""

    def __init__(self, contests: int, places: int):
        self._scores = np.full((contests, places), _NO_SCORE)
        self._ids = np.zeros((contests, places), np.int64)

    @property
    def bars(self) -> np.ndarray:
        """The k-th highest score in each group. Candidates below this threshold can be skipped."""
        return self._scores[:, -1]

    def offer(self, contests: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        thresholds = self.bars[contests]
        eligible = (scores > thresholds) | (
            (scores == thresholds) & (ids < self._ids[contests, -1])
        )
        groups = np.unique(contests[eligible])
        k = self._scores.shape[1]
        contests = np.append(np.repeat(groups, k), contests[eligible])
        scores = np.append(self._scores[groups], scores[eligible])
        ids = np.append(self._ids[groups], ids[eligible])
        order = np.lexsort((ids, ~scores, contests))
        top_k = order[np.searchsorted(contests[order], groups)[:, None] + np.arange(k)]
        self._scores[groups], self._ids[groups] = scores[top_k], ids[top_k]

    def entries(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the group index, score and id of every occupied top-k slot."""
        occupied = self._scores != _NO_SCORE
        return np.nonzero(occupied)[0], self._scores[occupied], self._ids[occupied]
