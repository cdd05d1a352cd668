"""A conditional random field (CRF) over an arbitrary graph, using loopy belief propagation for inference and training.

Based on Sutton and McCallum, "Collective segmentation and labeling of distant entities in
information extraction" (2004). Edges of the same type share a table of pairwise potentials.
Its rows are normalised, so a node without evidence sends a uniform message to its predecessor,
and edges alone cannot bias a group of nodes towards one label.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

# The iteration count is fixed so that a text's labels do not depend on the other texts in the graph.
SWEEPS = 8
_DAMPING = 0.25
# Features whose values sum to at most this threshold are dropped to avoid overfitting.
_RARE_FEATURE = 4.5
# Nodes and edges are processed in blocks, so that a large graph needs little memory beyond its messages.
_BLOCK = 1 << 13


@dataclass(frozen=True)
class Graph:
    """The input graph of a CRF.

    `features` (64-bit hashes) and their `values` have shape (template, node). `edges` holds one
    array of node indices per edge type, of shape (endpoint, edge).
    """

    features: np.ndarray
    values: np.ndarray
    edges: Sequence[np.ndarray]


@dataclass(frozen=True)
class Crf:
    """A CRF with `weights` of shape (label, feature) and `potentials` of shape (edge type, label, label).

    Features are indexed by their position in the sorted `keys`. The last column of `weights` is
    zero and is used for all out-of-vocabulary features.
    """

    keys: np.ndarray
    weights: np.ndarray
    potentials: np.ndarray

    @classmethod
    def fit(
        cls,
        graph: Graph,
        labels: np.ndarray,
        n_labels: int,
        steps: int = 100,
        penalty: float = 1.0,
    ) -> "Crf":
        """Fit a model by maximising the likelihood of `labels`. The L1 `penalty` zeroes out spurious features."""
        keys, inverse = np.unique(graph.features.ravel(), return_inverse=True)
        keys = keys[np.bincount(inverse, graph.values.ravel()) > _RARE_FEATURE]
        shapes = (n_labels, len(keys) + 1), (len(graph.edges), n_labels, n_labels)
        model = cls(keys, *(np.zeros(shape, np.float32) for shape in shapes))
        feature_indices = model._places(graph)
        targets = np.eye(n_labels, dtype=np.float32)[:, labels]
        optimisers = _Adam(model.weights, penalty), _Adam(model.potentials, 0)
        for step in range(steps):
            for optimiser, gradient in zip(
                optimisers, model._gradients(graph, feature_indices, targets)
            ):
                optimiser.step(gradient, rate=0.4 * (1 - step / steps))
        return model

    @property
    def factors(self) -> np.ndarray:
        return _softmax(self.potentials.T).T

    def marginals(self, graph: Graph) -> np.ndarray:
        """Return marginal label probabilities of shape (label, node)."""
        unary = np.empty(
            (len(self.weights), graph.features.shape[1]), self.weights.dtype
        )
        for nodes in _block_slices(0, unary.shape[1]):
            subgraph = Graph(graph.features[:, nodes], graph.values[:, nodes], edges=())
            unary[:, nodes] = self._unary(subgraph, self._places(subgraph))
        return propagate(unary, graph.edges, self.factors)[0]

    def _places(self, graph: Graph) -> np.ndarray:
        indices = np.searchsorted(self.keys, graph.features)
        return np.where(
            np.append(self.keys, np.uint64(0))[indices] == graph.features,
            indices,
            len(self.keys),
        )

    def _unary(self, graph: Graph, places: np.ndarray) -> np.ndarray:
        return np.stack(
            [
                (weights.take(places) * graph.values).sum(axis=0)
                for weights in self.weights
            ]
        )

    def _gradients(
        self, graph: Graph, places: np.ndarray, targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the gradients as expected minus observed counts of each feature and label pair."""
        beliefs, pair_counts = propagate(
            self._unary(graph, places), graph.edges, self.factors
        )
        errors = (np.tile(error, len(places)) for error in beliefs - targets)
        feature_grad = np.stack(
            [np.bincount(places.ravel(), error, len(self.keys) + 1) for error in errors]
        )
        feature_grad[:, -1] = 0
        pair_grad = pair_counts - np.stack(
            [targets[:, src] @ targets[:, dst].T for src, dst in graph.edges]
        )
        return feature_grad, pair_grad - self.factors * pair_grad.sum(
            axis=2, keepdims=True
        )


def propagate(
    unary: np.ndarray,
    edges: Sequence[np.ndarray],
    factors: np.ndarray,
    sweeps: int = SWEEPS,
) -> tuple[np.ndarray, np.ndarray]:
    """Run loopy belief propagation.

    Return beliefs of shape (label, node) and expected edge counts of shape (edge type, label, label).
    The probability of a labelling is proportional to the product of its edge `factors` and `exp(unary)`.
    In each sweep, every node sends each neighbour its belief excluding that neighbour's last message.
    """
    endpoints = np.hstack(edges)
    bounds = np.cumsum([0, *(edge_group.shape[1] for edge_group in edges)])
    blocks = [
        (edge_type, block)
        for edge_type, span in enumerate(pairwise(bounds))
        for block in _block_slices(*span)
    ]
    # Messages have shape (label, receiving endpoint, edge).
    messages = np.zeros((len(unary), *endpoints.shape), unary.dtype)
    log_beliefs = unary.copy()

    def compute_cavity_beliefs(block: slice) -> np.ndarray:
        return _softmax(
            log_beliefs.take(endpoints[:, block], axis=1) - messages[:, :, block]
        ).swapaxes(0, 1)

    for _ in range(sweeps):
        for edge_type, block in blocks:
            src_beliefs, dst_beliefs = compute_cavity_beliefs(block)
            new_messages = np.stack(
                [factors[edge_type] @ dst_beliefs, factors[edge_type].T @ src_beliefs],
                axis=1,
            )
            messages[:, :, block] += (1 - _DAMPING) * (
                np.log(new_messages) - messages[:, :, block]
            )
        for label, message in enumerate(messages):
            incoming = np.bincount(endpoints.ravel(), message.ravel(), unary.shape[1])
            log_beliefs[label] = unary[label] + incoming.astype(unary.dtype)
    pair_counts = np.zeros_like(factors)
    for edge_type, block in blocks:
        pair_counts[edge_type] += _expected_pair_counts(
            factors[edge_type], *compute_cavity_beliefs(block)
        )
    return _softmax(log_beliefs), pair_counts


class _Adam:
    """Adam optimiser (Kingma and Ba, 2015). Updates `values` in place, then soft-thresholds by the L1 `penalty`."""

    _MEAN_DECAY, _SQUARE_DECAY = 0.8, 0.9

    def __init__(self, values: np.ndarray, penalty: float):
        self._values, self._penalty = values, penalty
        self._mean = np.zeros(values.shape)
        self._square = np.zeros(values.shape)
        self._steps = 0

    def step(self, gradient: np.ndarray, rate: float) -> None:
        self._steps += 1
        self._mean += (1 - self._MEAN_DECAY) * (gradient - self._mean)
        self._square += (1 - self._SQUARE_DECAY) * (gradient**2 - self._square)
        step_sizes = rate / (
            np.sqrt(self._square / (1 - self._SQUARE_DECAY**self._steps)) + 1
        )
        self._values -= step_sizes * self._mean / (1 - self._MEAN_DECAY**self._steps)
        self._values -= np.clip(
            self._values, -step_sizes * self._penalty, step_sizes * self._penalty
        )


def _block_slices(start: int, stop: int) -> list[slice]:
    return [
        slice(offset, min(offset + _BLOCK, stop))
        for offset in range(start, stop, _BLOCK)
    ]


def _expected_pair_counts(
    factor: np.ndarray, one: np.ndarray, other: np.ndarray
) -> np.ndarray:
    return factor * (one / (one * (factor @ other)).sum(axis=0) @ other.T)


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=0))
    return exp_scores / exp_scores.sum(axis=0)
