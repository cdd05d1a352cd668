import numpy as np
import pytest

from stonetrade.llm.kernels import style
from stonetrade.llm.quality_ranking import (
    classify_quality,
    fit_preference_weights,
    preferences_from_labels,
    rank_documents,
)
from tests.llm.corpora import TextGenerator, documents


def test_recovers_ranking_from_preferences_with_exact_quantile_cutoff(spark):
    generator = TextGenerator(12)
    # Each text is deliberately corrupted, with noise increasing with doc_id.
    texts = [generator.prose(200).replace(" ", "## ", doc_id) for doc_id in range(200)]
    pairs = [
        sorted(generator.random.sample(range(0, 200, 2), 2)) for _ in range(900)
    ] + [[0, 999], [None, 2]]
    docs = documents(spark, enumerate(texts))
    weights = fit_preference_weights(
        docs, spark.createDataFrame(pairs, "winner long, loser long"), max_pairs=400
    )
    rows = sorted(rank_documents(docs, weights, drop_share=0.25).collect())
    held_out_strengths = np.array([row.strength for row in rows[1::2]])
    assert (
        np.corrcoef(held_out_strengths.argsort().argsort(), -np.arange(100))[0, 1]
        > 0.98
    )
    buckets = [np.floor(row.strength * 100) for row in rows]
    assert [row.kept for row in rows] == [
        bucket >= sorted(buckets)[50] for bucket in buckets
    ]
    assert all(row.kept == (row.score >= 0.5) for row in rows)


def test_strengths_match_reference_gradient_descent(spark):
    generator = TextGenerator(24)
    # The texts are deliberately corrupted, and a fifth of the preference pairs are reversed.
    texts = [generator.prose(60).replace(" ", "!! ", doc_id) for doc_id in range(40)]
    pairs = {
        tuple(sorted(generator.random.sample(range(40), 2), reverse=i % 5 == 0))
        for i in range(150)
    }
    features = style.features([text.encode() for text in texts]).astype(float)
    features[:, : style.STYLE_FEATURES] /= (
        features[:, : style.STYLE_FEATURES].std(axis=0) + 0.01
    )
    differences = np.array([features[a] - features[b] for a, b in pairs])
    weights = np.zeros(style.FEATURES)
    for _ in range(20_000):
        weights -= 0.05 * (
            0.05 * weights
            - 1 / (1 + np.exp(differences @ weights)) @ differences / len(pairs)
        )
    docs = documents(spark, enumerate(texts))
    fitted = fit_preference_weights(
        docs,
        spark.createDataFrame(list(pairs), "winner long, loser long"),
        penalty=0.05,
    )
    strengths = [row.strength for row in sorted(rank_documents(docs, fitted).collect())]
    assert strengths == pytest.approx(features @ weights, abs=1e-3)


def test_preference_pairs_scale_linearly_and_skip_invalid_labels(spark):
    rows = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(600)] + [
        (0, 1),
        (1, 1),
        (700, None),
        (701, 5),
        (None, 0),
    ]
    pairs = preferences_from_labels(
        spark.createDataFrame(rows, "doc_id long, quality int")
    ).collect()
    assert all(
        0 < winner < 600 and winner % 3 and 0 < loser < 600 and not loser % 3
        for winner, loser in pairs
    )
    assert (
        len({doc_id for pair in pairs for doc_id in pair}) == 599
        and 2000 < len(pairs) <= 2400
    )


@pytest.mark.parametrize("labelled", [[], [(1, 1)], [(1, 1), (2, 0), (3, 0), (99, 1)]])
def test_scores_edge_case_rows_regardless_of_labels(spark, labelled):
    rows = [
        (1, "Fine words."),
        (1, "Fine words."),
        (2, "$$$ " * 200_000),
        (3, None),
        (None, ""),
    ]
    labels = spark.createDataFrame(labelled, "doc_id long, quality int")
    scored = classify_quality(documents(spark, rows), labels).collect()
    scores = {row.doc_id: row.score for row in scored}
    assert (
        len(scored) == 5
        and all(0 <= score <= 1 for score in scores.values())
        and scores[3] == scores[None]
    )
    assert (
        scores[1] > 0.5 > scores[2]
        if len(labelled) > 1
        else len(set(scores.values())) == 1
    )


def test_empty_corpus_returns_no_scores(spark):
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, quality int")
    assert classify_quality(documents(spark, []), labels).collect() == []
