"""Document quality scoring learned from pairwise preferences.

In the Bradley-Terry model, one document is preferred over another with probability
`sigmoid(strength difference)`. Strength is linear in the text features, so fitting reduces to
logistic regression on feature differences, and the fitted model can score any document.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stonetrade.llm.kernels import style
from stonetrade.llm.kernels.arrays import binary_rows
from stonetrade.llm.support.batches import apply_kernel
from stonetrade.llm.support.documents import binary_labels, text_bytes, join_texts
from stonetrade.llm.support.workspace import Workspace
from stonetrade.storage.scratch import materialize

_LABELS_PER_DRAW = 10_000
# Strengths (log-odds) are clipped to [-100, 100] and binned at a width of 0.01 to bound the histogram size.
_STEPS_PER_UNIT, _MAX_STRENGTH = 100, 100.0


def preferences_from_labels(
    labels: DataFrame, column: str = "quality", draws: int = 4
) -> DataFrame:
    """Return distinct (`winner`, `loser`) pairs in which the winner is labeled 1 and the loser 0.

    Each of the `draws` orders the documents by a hash and pairs each one with the nearest preceding
    document of the opposite label, so the pair count grows linearly rather than quadratically.
    Labels that are null, not 0 or 1, or in conflict with another row are ignored.
    """
    labeled_df = binary_labels(labels, column)
    n_buckets = labels.count() // _LABELS_PER_DRAW + 1
    draws_df = labeled_df.withColumn(
        "draw", F.explode(F.sequence(F.lit(1), F.lit(draws)))
    )
    draw_hash = F.xxhash64("draw", "doc_id")
    bucket_window = Window.partitionBy(
        "draw", F.pmod(draw_hash, F.lit(n_buckets))
    ).orderBy(draw_hash, "doc_id")
    running_window = bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    last_doc_ids = (
        F.last(F.when(F.col("label") == label, F.col("doc_id")), True).over(
            running_window
        )
        for label in (1, 0)
    )
    return draws_df.select(*last_doc_ids).toDF("winner", "loser").dropna().distinct()


def fit_preference_weights(
    docs: DataFrame,
    preferences: DataFrame,
    max_pairs: int = 10_000,
    penalty: float = 1e-3,
) -> np.ndarray:
    """Fit feature weights to `preferences` (`winner`, `loser`) with an L2 `penalty`.

    To bound memory, training uses a hash-based sample of up to `max_pairs` distinct pairs. Pairs
    with a null or unknown document ID are ignored, and features are averaged across rows with the
    same ID. If there are no valid pairs, all weights are 0.
    """
    with Workspace() as workspace:
        pairs_df = workspace.store(
            preferences.select("winner", "loser").dropna().distinct()
        )
        bucket = F.pmod(F.xxhash64("winner", "loser"), F.lit(max(pairs_df.count(), 1)))
        sampled_df = workspace.store(
            pairs_df.where(bucket < max_pairs)
            .orderBy(bucket, "winner", "loser")
            .limit(max_pairs)
        )
        ids_df = sampled_df.select(
            F.explode(F.array("winner", "loser")).alias("doc_id")
        ).distinct()
        packed_features = apply_kernel(
            docs.sparkSession, _extract_packed_features, text_bytes(), "binary"
        )
        feature_table = (
            join_texts(ids_df, docs)
            .select("doc_id", packed_features.alias("features"))
            .toArrow()
        )
        sampled_pairs = np.array(sorted(sampled_df.collect()), np.int64).reshape(-1, 2)
    doc_ids, doc_indices, counts = np.unique(
        feature_table["doc_id"].to_numpy(), return_inverse=True, return_counts=True
    )
    row_features = np.frombuffer(
        b"".join(feature_table["features"].to_pylist()), np.float32
    ).reshape(-1, style.FEATURES)
    features = np.zeros((len(doc_ids), style.FEATURES), np.float32)
    np.add.at(
        features,
        doc_indices,
        row_features / counts[doc_indices, None].astype(np.float32),
    )
    winners, losers = np.searchsorted(
        doc_ids, sampled_pairs[np.isin(sampled_pairs, doc_ids).all(axis=1)]
    ).T
    if not len(winners):
        return np.zeros(style.FEATURES)
    # Leave the word bucket features at their small scale so that they need many pairs to gain weight.
    scales = np.append(
        features[:, : style.STYLE_FEATURES].std(axis=0) + 0.01,
        np.ones(style.WORD_BUCKETS),
    )
    return (
        _fit_logistic_weights((features[winners] - features[losers]) / scales, penalty)
        / scales
    )


def rank_documents(
    docs: DataFrame,
    weights: np.ndarray,
    drop_share: float | None = None,
    labels: DataFrame | None = None,
    column: str = "quality",
) -> DataFrame:
    """Score documents and return `doc_id`, `strength`, `score` and `kept` per input row.

    `kept` is false for the bottom `drop_share` of documents by strength. The quantile cutoff is
    accurate to 0.01 in strength, and ties at the cutoff are kept. `score` is the probability of
    being preferred over a document at the decision threshold. With `labels`, the threshold is
    calibrated so that the score is the probability of label 1, and `drop_share` defaults to the
    fraction of documents below it. Otherwise, the threshold is the quantile cutoff and
    `drop_share` defaults to 0.

    Null text is scored as empty, and text is never truncated. IDs may be null or duplicated, and
    other columns are ignored. Empty input returns an empty DataFrame.
    """
    if drop_share is not None and not 0 <= drop_share < 1:
        raise ValueError("drop_share must be at least 0 and below 1")

    def compute_strengths(texts: pa.Array) -> pa.Array:
        return pa.array((style.features(texts.to_pylist()) * weights).sum(axis=1))

    strength = apply_kernel(
        docs.sparkSession, compute_strengths, text_bytes(), "double"
    )
    scored_df = materialize(docs.select("doc_id", strength.alias("strength")))
    bins, counts = _strength_histogram(scored_df)
    threshold = (
        None
        if labels is None
        else _fit_decision_threshold(
            scored_df.join(binary_labels(labels, column), "doc_id")
        )
    )
    if drop_share is None:
        n_to_drop = (
            0
            if threshold is None
            else counts[bins < math.floor(threshold * _STEPS_PER_UNIT)].sum()
        )
    else:
        n_to_drop = drop_share * counts.sum()
    cutoff_bin = int(
        min(
            bins[np.cumsum(counts) > n_to_drop],
            default=_MAX_STRENGTH * _STEPS_PER_UNIT + 1,
        )
    )
    margin = F.col("strength") - (
        cutoff_bin / _STEPS_PER_UNIT if threshold is None else threshold
    )
    return scored_df.withColumns(
        {"score": 1 / (1 + F.exp(-margin)), "kept": _strength_bin() >= cutoff_bin}
    )


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    column: str = "quality",
    max_pairs: int = 10_000,
    drop_share: float | None = None,
) -> DataFrame:
    """Fit preference weights from 0/1 labels and run `rank_documents`. All scores are equal if either class is missing."""
    weights = fit_preference_weights(
        docs, preferences_from_labels(labels, column), max_pairs
    )
    return rank_documents(docs, weights, drop_share, labels, column)


def _extract_packed_features(texts: pa.Array) -> pa.Array:
    return binary_rows(style.features(texts.to_pylist()))


def _fit_logistic_weights(differences: np.ndarray, penalty: float) -> np.ndarray:
    """Minimize the mean of `log(1 + exp(-differences @ weights))` plus the L2 penalty using Newton's method."""
    weights = np.zeros(differences.shape[1])
    for _ in range(50):
        residuals = _sigmoid(-differences @ weights)
        gradient = penalty * weights - residuals @ differences / len(differences)
        hessian_factor = (
            differences
            * np.sqrt(residuals * (1 - residuals) / len(differences))[:, None]
        )
        step = np.linalg.solve(
            hessian_factor.T @ hessian_factor + penalty * np.eye(len(weights)), gradient
        )
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def _fit_decision_threshold(labeled_df: DataFrame) -> float:
    """Bisect for the strength threshold at which the expected positive count matches the smoothed observed count."""
    bins, counts, positives = _strength_histogram(labeled_df, F.sum("label"))
    if not len(bins):
        return 0.0
    target_positives = (positives.sum() + 0.5) / (counts.sum() + 1) * counts.sum()
    low, high = -2 * _MAX_STRENGTH, 2 * _MAX_STRENGTH
    while high - low > 1e-9:
        middle = (low + high) / 2
        is_too_low = (
            counts @ _sigmoid((bins + 0.5) / _STEPS_PER_UNIT - middle)
            > target_positives
        )
        low, high = (middle, high) if is_too_low else (low, middle)
    return low


def _strength_histogram(scored_df: DataFrame, *aggregates: Column) -> np.ndarray:
    """Return the strength bins in ascending order, their row counts and any additional `aggregates`."""
    rows = sorted(
        scored_df.groupBy(_strength_bin()).agg(F.count("*"), *aggregates).collect()
    )
    return np.array(rows, np.int64).reshape(-1, 2 + len(aggregates)).T


def _strength_bin() -> Column:
    return F.floor(
        F.greatest(F.least("strength", F.lit(_MAX_STRENGTH)), F.lit(-_MAX_STRENGTH))
        * _STEPS_PER_UNIT
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
