"""Exact integer inner products using lookup tables (Method of Four Russians; Arlazarov et al., 1970).

Each candidate is split into bit planes: plane `p` holds bit `p` of every component, in two's
complement. Its inner product with an anchor is a sum over planes, weighted by `2**p`, of the anchor
components whose bit is set in the plane. Eight dimensions of a plane pack into one byte, so all 256
subset sums are precomputed once per anchor, and one lookup replaces eight multiplications.
"""

import numpy as np

from stonetrade.llm.kernels.arrays import Ragged

GROUP = 8


def pad_vectors(vectors: Ragged, n_groups: int) -> np.ndarray:
    """Return the vectors as matrix rows, truncated or zero-padded to `n_groups * GROUP` components."""
    padded = np.zeros((len(vectors), n_groups * GROUP), np.int64)
    columns = np.arange(len(vectors.values)) - vectors.bounds[vectors.owners]
    in_bounds = columns < padded.shape[1]
    padded[vectors.owners[in_bounds], columns[in_bounds]] = vectors.values[in_bounds]
    return padded


def pack_bit_planes(candidates: np.ndarray) -> np.ndarray:
    """Pack candidates into as few bit planes as needed: bytes of shape (plane, group, candidate), sign plane first."""
    magnitude_bits = int(
        np.maximum(candidates, ~candidates).max(initial=0)
    ).bit_length()
    planes = (
        (candidates >> bit & 1).astype(np.uint8)
        for bit in range(magnitude_bits, -1, -1)
    )
    return np.stack(
        [np.packbits(plane, axis=1, bitorder="little").T for plane in planes]
    )


def subset_sums(anchors: np.ndarray, n_planes: int) -> np.ndarray:
    """Build subset-sum lookup tables of shape (group, byte, anchor).

    The dtype is int32 if no score over `n_planes` bit planes can overflow it, and int64 otherwise.
    """
    max_score = int(np.abs(anchors).sum(axis=1).max(initial=0)) << n_planes
    components = anchors.T.reshape(-1, GROUP, len(anchors)).astype(
        np.int32 if max_score < 2**31 else np.int64
    )
    tables = np.zeros((len(components), 1 << GROUP, len(anchors)), components.dtype)
    for bit in range(GROUP):
        np.add(
            tables[:, : 1 << bit],
            components[:, None, bit],
            out=tables[:, 1 << bit : 2 << bit],
        )
    return tables


def inner_products(tables: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Compute inner products of shape (candidate, anchor) from the outputs of `subset_sums` and `pack_bit_planes`."""
    scores = np.zeros((planes.shape[2], tables.shape[2]), tables.dtype)
    for table, subsets in zip(tables, planes[0]):
        scores -= table.take(subsets, axis=0)
    for plane in planes[1:]:
        scores <<= 1
        for table, subsets in zip(tables, plane):
            scores += table.take(subsets, axis=0)
    return scores
