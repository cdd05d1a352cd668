"""Mine hard negatives for contrastive training: rows with a different label that score nearly as high as a positive.

Vectors are quantized to integers, and every anchor is scored exactly against every row using
subset-sum tables (`kernels/bit_planes.py`). Anchors are broadcast in blocks. One scan finds a
block's positives, and a second finds the negatives within each positive's score band. Each task keeps
only its top-k rows, so the score matrix is never materialized or shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stonetrade.functions.shaping import array_sum, union_all
from stonetrade.llm.kernels import bit_planes
from stonetrade.llm.kernels.arrays import list_parts
from stonetrade.llm.kernels.leaderboard import TopKAccumulator
from stonetrade.llm.support.searching import (
    top_k_per_group,
    lent,
    empty_dataframe,
    iter_query_blocks,
)
from stonetrade.llm.support.workspace import Workspace

_TRIPLET_SCHEMA = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
_SCORE_LIMIT = 1 << 62
# Tile sizes chosen so that each tile's subset-sum tables and scores fit in the CPU cache.
_ANCHORS_AT_ONCE, _ROWS_AT_ONCE = 64, 1024
_COMPONENTS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class _AnchorBlock:
    """A block of anchors for top-k search, with inclusive score bounds `lows` and `highs` indexed by (anchor, band)."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    same_label: bool

    def enter(self, batch: pa.RecordBatch, top_k: TopKAccumulator) -> None:
        """Score the batch against all anchors and update `top_k`. A band's group id is its index in the flattened `lows`."""
        ids = batch["vec_id"].to_numpy()
        labels = batch["label"].to_numpy()
        num_bands = self.lows.shape[1]
        for row_slice, anchor_slice, scores in self._scores(batch["vector"]):
            label_mask = (
                labels[row_slice, None] == self.labels[anchor_slice]
            ) == self.same_label
            lows = np.maximum(
                self.lows[anchor_slice], top_k.bars.reshape(-1, num_bands)[anchor_slice]
            )
            candidate_mask = (
                label_mask
                & (scores >= lows.min(axis=1))
                & (scores <= self.highs[anchor_slice].max(axis=1))
            )
            row_idx, anchor_idx = np.nonzero(candidate_mask)
            candidate_scores = scores[row_idx, anchor_idx]
            match_idx, band_idx = np.nonzero(
                (candidate_scores[:, None] >= lows[anchor_idx])
                & (candidate_scores[:, None] <= self.highs[anchor_slice][anchor_idx])
            )
            top_k.offer(
                (anchor_slice.start + anchor_idx[match_idx]) * num_bands + band_idx,
                candidate_scores[match_idx],
                ids[row_slice][row_idx[match_idx]],
            )

    def _scores(self, vectors: pa.Array) -> Iterator[tuple[slice, slice, np.ndarray]]:
        num_groups = self.vectors.shape[1] // bit_planes.GROUP
        planes = bit_planes.pack_bit_planes(
            bit_planes.pad_vectors(list_parts(vectors), num_groups)
        )
        for anchor_slice in _steps(len(self.ids), _ANCHORS_AT_ONCE):
            tables = bit_planes.subset_sums(self.vectors[anchor_slice], len(planes))
            for row_slice in _steps(len(vectors), _ROWS_AT_ONCE):
                yield row_slice, anchor_slice, bit_planes.inner_products(
                    tables, planes[:, :, row_slice]
                )


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    band_percent: tuple[int, int] = (30, 90),
    scale: float = 256,
    block_components: int = 1 << 21,
) -> DataFrame:
    """Mine training triplets for the `is_anchor` rows of `embeddings` (`vec_id`, `embedding`, integer `label`).

    Each component `x` is quantized to `floor(scale * x)`. A row's score is its inner product with the
    anchor; rows are ranked by descending score, with ties broken by the smaller id. An anchor's positives
    are the top `positives` other rows with the same label. For each positive, the result has the
    top `negatives` rows with a different label whose score is within `band_percent` (inclusive) of the
    positive's score. The output columns are `anchor_id`, `positive_id`, `rank` (1-based), `negative_id`,
    `positive_score` and `negative_score`. A positive with a score below 0 has an empty band.

    The search is exact, so it costs O(anchors * rows). Anchors are processed in blocks of about
    `block_components` vector components, and each block requires two scans of the quantized rows.

    Rows with a null id, label or vector, or a null or non-finite component, are dropped. Rows are
    deduplicated by id, keeping the smallest (label, vector). Shorter vectors, including empty ones,
    are zero-padded. Other columns are used only by `is_anchor`. The result is empty if there are no
    rows or no anchors. Raises `ValueError` if the vectors are large enough for a score to reach 2**62.
    """
    if (
        min(positives, negatives) < 1
        or not 0 <= band_percent[0] <= band_percent[1] <= 100
    ):
        raise ValueError(
            "positives and negatives must be at least 1, and band_percent ascend within 0 to 100"
        )
    with Workspace() as workspace:
        quantized = workspace.store(_quantize_embeddings(embeddings, is_anchor, scale))
        dimension = _validate_and_get_dimension(quantized)
        anchors = workspace.store(quantized.where("is_anchor"))
        triplets = [empty_dataframe(embeddings.sparkSession, _TRIPLET_SCHEMA)]
        # Each top-k entry uses as much memory as two vector components.
        anchor_weight = F.lit(dimension + 2 * positives * negatives)
        for block in iter_query_blocks(
            anchors, "vec_id", anchor_weight, block_components
        ):
            triplets.append(
                _mine_block(
                    quantized,
                    block.sort_by("vec_id"),
                    positives,
                    negatives,
                    band_percent,
                    workspace,
                )
            )
        return workspace.result(union_all(triplets))


def _quantize_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: float
) -> DataFrame:
    components = F.col("embedding").cast("array<double>")
    quantized = embeddings.where(
        F.forall(components, lambda x: F.abs(x) < math.inf)
    ).select(
        F.col("vec_id").cast("long"),
        F.col("label").cast("long"),
        F.transform(components, lambda x: F.floor(x * float(scale))).alias("vector"),
        is_anchor.eqNullSafe(True).alias("is_anchor"),
    )
    min_record = F.min(F.struct("label", "vector", "is_anchor")).alias("least")
    return (
        quantized.dropna().groupBy("vec_id").agg(min_record).select("vec_id", "least.*")
    )


def _validate_and_get_dimension(quantized: DataFrame) -> int:
    """Check for score overflow and return the maximum anchor dimension. A score is bounded by the product of the L2 norms."""
    norm = F.sqrt(array_sum(F.transform("vector", lambda x: x.cast("double") ** 2)))
    anchor_aggs = (
        F.max(F.when(F.col("is_anchor"), metric))
        for metric in (F.size("vector"), F.col("length"))
    )
    stats = (
        quantized.withColumn("length", norm).agg(*anchor_aggs, F.max("length")).first()
    )
    dimension, max_anchor_norm, max_row_norm = (value or 0 for value in stats)
    if max_anchor_norm * max_row_norm >= _SCORE_LIMIT:
        raise ValueError(
            f"quantised vectors of length {max_row_norm:g} are too large for exact scores; lower the scale"
        )
    return dimension


def _mine_block(
    quantized: DataFrame,
    block: pa.Table,
    positives: int,
    negatives: int,
    band_percent: tuple[int, int],
    workspace: Workspace,
) -> DataFrame:
    vectors = list_parts(block["vector"])
    num_groups = max(1, math.ceil(vectors.sizes.max() / bit_planes.GROUP))
    anchor_arrays = (
        block["vec_id"].to_numpy(),
        block["label"].to_numpy(),
        bit_planes.pad_vectors(vectors, num_groups),
    )
    score_limits = np.full((len(block), 1), _SCORE_LIMIT)
    top_positives = _top_k_per_band(
        quantized,
        _AnchorBlock(*anchor_arrays, -score_limits, score_limits, same_label=True),
        positives,
        workspace,
    )

    positives_table = top_positives.select("anchor_id", "rank", "score").toArrow()
    slots = (
        np.searchsorted(anchor_arrays[0], positives_table["anchor_id"].to_numpy()),
        positives_table["rank"].to_numpy() - 1,
    )
    # Initialize all bands as empty (low > high) so that slots without a positive match nothing.
    lows = np.tile(score_limits, positives)
    highs = np.tile(-score_limits, positives)
    # Use Python integers because multiplying a score by up to 100 can overflow int64.
    scores = positives_table["score"].to_numpy().astype(object)
    lows[slots], highs[slots] = (
        -(-band_percent[0] * scores // 100),
        band_percent[1] * scores // 100,
    )
    top_negatives = _top_k_per_band(
        quantized,
        _AnchorBlock(*anchor_arrays, lows, highs, same_label=False),
        negatives,
        workspace,
    )

    positive_pairs = top_positives.selectExpr(
        "anchor_id",
        "rank - 1 AS band",
        "vec_id AS positive_id",
        "score AS positive_score",
    )
    negative_pairs = top_negatives.withColumnsRenamed(
        {"vec_id": "negative_id", "score": "negative_score"}
    )
    return negative_pairs.join(positive_pairs, ["anchor_id", "band"]).drop("band")


def _top_k_per_band(
    quantized: DataFrame, anchor_block: _AnchorBlock, k: int, workspace: Workspace
) -> DataFrame:
    """Find the top `k` rows (`vec_id`, `score`, `rank`) per `anchor_id` and `band` in one scan, excluding self-matches."""
    with lent(quantized.sparkSession, anchor_block) as block_bc:

        def compute_partition_top_k(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            block = block_bc.value
            # Reserve an extra entry for the anchor's high-scoring self-match, which is filtered out below.
            top_k = TopKAccumulator(block.lows.size, k + block.same_label)
            for batch in batches:
                for row_slice in _steps(
                    len(batch), max(1, _COMPONENTS_PER_BATCH // block.vectors.shape[1])
                ):
                    block.enter(batch[row_slice], top_k)
            group_ids, scores, ids = top_k.entries()
            anchor_idx, band_idx = np.divmod(group_ids, block.lows.shape[1])
            yield pa.record_batch(
                {
                    "anchor_id": block.ids[anchor_idx],
                    "band": band_idx,
                    "vec_id": ids,
                    "score": scores,
                }
            )

        partition_top_k = quantized.drop("is_anchor").mapInArrow(
            compute_partition_top_k,
            "anchor_id long, band long, vec_id long, score long",
        )
        candidates = partition_top_k.where(F.col("vec_id") != F.col("anchor_id"))
        return workspace.store(
            top_k_per_group(candidates, ["anchor_id", "band"], "score", "vec_id", k)
        )


def _steps(length: int, chunk_size: int) -> Iterator[slice]:
    return (slice(start, start + chunk_size) for start in range(0, length, chunk_size))
