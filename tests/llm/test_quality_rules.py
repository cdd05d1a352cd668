import random
import re
from collections import Counter

import numpy as np
import pytest

from stonetrade.llm.quality_rules import LabelModel, assess_quality, drop_low_quality
from tests.llm.corpora import (
    TextGenerator,
    assert_extra_columns_preserved,
    documents,
    split_words,
)

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, base_failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        words
    ) < 50 or 2 * n_repeated > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        base_failed,
    )


def test_metrics_match_reference(spark):
    generator = TextGenerator(10)
    fragments = [
        "a ",
        "b ",
        "A ",
        "a\n",
        "\n",
        " \r\n",
        "#",
        "😀\t",
        "\xa0",
        "<é>\v",
        "\x1c",
        "\u2028",
    ]
    texts = [
        "".join(generator.random.choices(fragments, k=length)) for length in range(200)
    ]
    repeated_text = generator.text(25)
    texts += [
        None,
        "a a a",
        "a a a a",
        generator.text(49),
        generator.text(50),
        "to be or not " * 50_000,
    ]
    texts += [
        f"{repeated_text} {generator.text(gap_length)} {repeated_text}"
        for gap_length in (49, 50)
    ]
    assessed, _ = assess_quality(documents(spark, enumerate(texts)))
    actual = {
        row.doc_id: tuple(row[1:])
        for row in assessed.select("doc_id", *METRIC_COLUMNS).collect()
    }
    assert actual == {
        doc_id: reference_metrics(text) for doc_id, text in enumerate(texts)
    }


def test_label_model_recovers_rule_accuracies_without_labels():
    rng = random.Random(1)
    accuracies = (0.95, 0.85, 0.75, 0.6, 0.9)

    def sample_votes(label):
        return tuple(
            (rng.random() < 0.7) * (label if rng.random() < accuracy else -label)
            for accuracy in accuracies
        )

    model = LabelModel.fit(
        Counter(sample_votes(1 if rng.random() < 0.8 else -1) for _ in range(50_000)), 5
    )
    assert model.accuracies == pytest.approx(
        accuracies, abs=0.015
    ) and model.prior == pytest.approx(0.8, abs=0.015)


def test_predictions_match_per_document_em_posterior(spark, sample_dir):
    assessed, _ = assess_quality(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    rows = assessed.collect()
    votes, prior, accuracies = np.array([row.votes for row in rows]), 0.7, 0.7
    for _ in range(1000):
        likelihoods = (
            np.select(
                [votes == label, votes == -label], [accuracies, 1 - accuracies], 1
            )
            for label in (1, -1)
        )
        likelihood_good, likelihood_bad = (
            by_rule.prod(axis=1) for by_rule in likelihoods
        )
        posterior = (
            prior
            * likelihood_good
            / (prior * likelihood_good + (1 - prior) * likelihood_bad)
        )
        expected_correct = posterior @ (votes == 1) + (1 - posterior) @ (votes == -1)
        prior = (posterior.sum() + 7) / (len(rows) + 10)
        accuracies = np.clip(
            (expected_correct + 7) / (np.count_nonzero(votes, axis=0) + 10), 0.5, 0.99
        )
    assert [row.quality_probability for row in rows] == pytest.approx(
        posterior, abs=1e-6
    )
    assert [row.kept for row in rows] == [
        prob >= 0.5 and not row.base_failed for row, prob in zip(rows, posterior)
    ]


def test_drops_low_quality_documents_but_tolerates_one_negative_vote(spark):
    generator = TextGenerator(11)
    clean = [generator.prose(120) for _ in range(40)]
    one_negative_vote = [
        generator.prose(120).rstrip("."),
        generator.prose(200) + "\nRead more." * 3,
    ]
    # The low-quality texts are deliberately corrupted.
    low_quality = [
        generator.prose(90).replace(" ", "### "),
        generator.text(90).replace(" ", " | "),
    ]
    low_quality += [
        generator.prose(90).upper().replace(" ", "!! "),
        "the same old words " * 40,
        generator.prose(49),
        "",
        None,
    ]
    expected = [(None, clean[0]), (1, clean[1]), *enumerate(clean + one_negative_vote)]
    docs = documents(
        spark, [*expected, *enumerate(low_quality), (None, low_quality[0])]
    ).selectExpr("*", "false AS kept")
    filtered = drop_low_quality(docs)
    assert filtered.dtypes == docs.dtypes
    assert_extra_columns_preserved(rows := filtered.collect())
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(expected)
