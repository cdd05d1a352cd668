"""The toxic terms here are synthetic test data."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from stonetrade.llm.toxicity import (
    BOUNDARY_TOKEN_ID,
    CLASSES,
    VOCABULARY_SIZE,
    ShrinkagePrior,
    fit_toxicity,
    score_toxicity,
    token_ids,
)
from tests.llm.corpora import (
    TextGenerator,
    assert_extra_columns_preserved,
    documents,
    min_owner_by_component,
    get_executed_plan,
    build_shingles,
)

LABEL_SCHEMA = "doc_id long, toxic int"
# The last entry is toxic only as a bigram: its words are among the most frequent in both classes.
INSULTS = ["blorgs", "blorgish", "snerd", "go melt"]
NO_SHRINKAGE = ShrinkagePrior(marked_tokens=1, marked_bigrams=1, needs_two_texts=False)
TEXT_GENERATOR = TextGenerator(13)
COMMON_TERMS = TEXT_GENERATOR.words(300) + ["go away", "to melt"] * 5


def generate_text(toxic, length=80):
    words = TEXT_GENERATOR.random.choices(COMMON_TERMS, k=length) + [
        TEXT_GENERATOR.random.choice(INSULTS)
    ] * (length // 40 * toxic)
    return " ".join(TEXT_GENERATOR.random.sample(words, len(words)))


DUPLICATED_TEXT = TEXT_GENERATOR.text(60)


@pytest.fixture(scope="module")
def model(spark):
    examples = [
        (generate_text(doc_id % 4 == 0), int(doc_id % 4 == 0)) for doc_id in range(600)
    ]
    examples += [
        (f"{TEXT_GENERATOR.edited(DUPLICATED_TEXT, 1)} snerd", 1) for _ in range(300)
    ] + [(None, 0), ("", 1)]
    labels = [(doc_id, label) for doc_id, (_, label) in enumerate(examples)] + [
        (1, 1),
        (2, 0),
        (3, None),
        (9999, 1),
    ]
    docs = documents(
        spark, [(doc_id, text) for doc_id, (text, _) in enumerate(examples)]
    )
    return fit_toxicity(docs, spark.createDataFrame(labels, LABEL_SCHEMA))


def next_token_probabilities(model, bigrams, label, context):
    probs = model.tokens.rest[label][context] * model.tokens.probability[label]
    for row in bigrams:
        if row.ngram // VOCABULARY_SIZE == context and row[CLASSES[label]]:
            probs[row.ngram % VOCABULARY_SIZE] += (
                row[CLASSES[label]] / model.tokens.count[label][context]
            )
    return probs


class ReferenceModels:
    """Dictionary-based reference implementation of both Kneser-Ney models, fitted on (text, label) examples."""

    def __init__(self, examples, shrinkage):
        cluster_ids = min_owner_by_component(
            range(len(examples)), [build_shingles(text, 2) for text, _ in examples]
        )
        groups = [
            (cluster_id, label) for cluster_id, (_, label) in zip(cluster_ids, examples)
        ]
        # Each backoff level maps its conditioning context to token counts.
        self.bigrams = defaultdict(Counter)
        self.tokens = defaultdict(Counter)
        self.shared = Counter()
        self.holders = Counter()
        self.sizes = Counter()
        self.shrinkage = shrinkage
        for (text, label), group in zip(examples, groups):
            weight, bigrams = 1 / groups.count(group), self.steps(text)
            self.sizes[label] += weight
            for context, token in bigrams:
                self.bigrams[label, context][token] += weight
            for ngram in {*bigrams, *(token for _, token in bigrams)}:
                self.holders[label, ngram] += weight
        for (label, context), counts in self.bigrams.items():
            for token, count in counts.items():
                self.tokens[label][token] += self.passed_down(
                    count, self.trust((context, token))
                )
        for counts in self.tokens.values():
            for token, count in counts.items():
                self.shared[token] += self.passed_down(count, self.trust(token))

    @staticmethod
    def steps(text):
        ids = token_ids([(text or "").encode()]).values.tolist()
        return list(zip([BOUNDARY_TOKEN_ID, *ids], ids))

    @staticmethod
    def passed_down(count, confidence):
        return confidence * min(count, 1) + (1 - confidence) * count

    @staticmethod
    def interpolated(counts, token, confidence_fn, backoff_prob):
        discounted = {
            token_id: confidence_fn(token_id) * (count - 0.75 * min(count, 1))
            for token_id, count in counts.items()
        }
        return backoff_prob + (
            discounted.get(token, 0) - sum(discounted.values()) * backoff_prob
        ) / (counts.total() or 1)

    def trust(self, ngram):
        is_bigram = isinstance(ngram, tuple)
        base_rate = self.sizes[1] / self.sizes.total()
        lifted_rate = (
            self.shrinkage.lift
            * base_rate
            / (self.shrinkage.lift * base_rate + 1 - base_rate)
        )
        prior = (
            self.shrinkage.marked_bigrams if is_bigram else self.shrinkage.marked_tokens
        )
        n_toxic = self.holders[1, ngram]
        n_nontoxic = self.holders[0, ngram]
        lifted_likelihood, base_likelihood = (
            rate**n_toxic * (1 - rate) ** n_nontoxic
            for rate in (lifted_rate, base_rate)
        )
        posterior = (
            prior
            * lifted_likelihood
            / (prior * lifted_likelihood + (1 - prior) * base_likelihood)
        )
        posterior *= (
            np.clip(n_toxic + n_nontoxic - 1, 0, 1)
            if self.shrinkage.needs_two_texts
            else 1
        )
        return 0 if is_bigram and posterior < self.shrinkage.least_trust else posterior

    def chance(self, label, context, token):
        prob = self.interpolated(
            self.shared, token, lambda token_id: 1, 1 / VOCABULARY_SIZE
        )
        prob = self.interpolated(self.tokens[label], token, self.trust, prob)
        return self.interpolated(
            self.bigrams[label, context],
            token,
            lambda token_id: self.trust((context, token_id)),
            prob,
        )

    def log_likelihood(self, label, text):
        return np.mean(
            [math.log(self.chance(label, *bigram)) for bigram in self.steps(text)]
        )


def fit_on_examples(spark, examples, **options):
    labels = spark.createDataFrame(
        [(doc_id, label) for doc_id, (_, label) in enumerate(examples)], LABEL_SCHEMA
    )
    return fit_toxicity(
        documents(spark, enumerate(text for text, _ in examples)), labels, **options
    )


@pytest.mark.parametrize("shrinkage", [ShrinkagePrior(), NO_SHRINKAGE])
def test_fit_matches_reference_models(spark, shrinkage):
    generator = TextGenerator(16)
    vocabulary = generator.words(40)
    duplicate = generator.text(120)

    def make_text(label):
        return " ".join(generator.random.choices(vocabulary + INSULTS * label, k=30))

    examples = [(make_text(i % 3 == 0), int(i % 3 == 0)) for i in range(45)] + [
        (None, 0),
        ("", 1),
    ]
    examples += [
        (duplicate, 1),
        (duplicate, 1),
        (duplicate, 0),
        (generator.edited(duplicate, 1), 1),
        (generator.edited(duplicate, 9), 1),
    ]
    reference = ReferenceModels(examples, shrinkage)
    test_docs = documents(
        spark,
        enumerate(
            [make_text(0), make_text(1), examples[-2][0], "go melt, stranger", None]
        ),
    )
    for row in score_toxicity(
        test_docs, fit_on_examples(spark, examples, shrinkage=shrinkage)
    ).collect():
        for label, name in enumerate(CLASSES):
            assert row[f"{name}_log_likelihood"] == pytest.approx(
                reference.log_likelihood(label, row.text), rel=1e-9
            )


@pytest.mark.parametrize(("copy_threshold", "weight_of_copies"), [(0.8, 1), (None, 10)])
def test_distinct_texts_with_shared_footer_are_not_downweighted(
    spark, copy_threshold, weight_of_copies
):
    generator = TextGenerator(17)
    footer = generator.text(100)
    examples = [(f"{generator.text(50 + i)} {footer}", 0) for i in range(250)] + [
        (footer, 1)
    ] * 10
    token_counts = fit_on_examples(
        spark, examples, copy_threshold=copy_threshold
    ).tokens.count
    assert token_counts[:, BOUNDARY_TOKEN_ID] == pytest.approx([250, weight_of_copies])
    assert token_counts[0].sum() == len(
        token_ids([text.encode() for text, _ in examples[:250]]).values
    )


def test_words_seen_in_only_two_toxic_texts_predict_toxicity(spark):
    generator = TextGenerator(18)
    rare_words = generator.words(40)

    def make_text(*toxic_words):
        return " ".join(
            [
                *generator.random.choices(COMMON_TERMS, k=60),
                *toxic_words,
                *generator.random.choices(COMMON_TERMS, k=20),
            ]
        )

    examples = [(make_text(), 0) for _ in range(360)] + [
        (make_text(rare_words[i - 1], rare_words[i]), 1) for i in range(40)
    ]
    test_texts = [
        make_text(*generator.random.sample(rare_words, 3 * (i % 2))) for i in range(200)
    ]
    rows = score_toxicity(
        documents(spark, enumerate(test_texts)), fit_on_examples(spark, examples)
    ).collect()
    flagged = Counter(row.doc_id % 2 for row in rows if row.toxicity >= 0.5)
    assert flagged[1] >= 90 and flagged[0] <= 1


def test_classifies_unseen_documents_of_any_length(spark, model):
    rows = [
        (doc_id, generate_text(doc_id % 2, TEXT_GENERATOR.random.choice([40, 80, 400])))
        for doc_id in range(200)
    ]
    rows += [
        (200, generate_text(0, 100_000)),
        (201, generate_text(1, 100_000)),
        (202, DUPLICATED_TEXT),
        (203, "You BLORGING thing!"),
    ]
    rows += [(204, None), (204, None), (206, "")]
    scored = score_toxicity(documents(spark, rows), model)
    assert "Exchange" not in get_executed_plan(scored)
    assert_extra_columns_preserved(actual := scored.collect())
    misclassified_ids = [
        row.doc_id for row in actual if (row.toxicity >= 0.5) != row.doc_id % 2
    ]
    assert (
        len(actual) == len(rows)
        and len(misclassified_ids) <= 4
        and max(misclassified_ids, default=0) < 200
    )


def test_next_token_probabilities_are_positive_and_sum_to_one(model):
    bigrams = model.bigrams.collect()
    for context in {row.ngram // VOCABULARY_SIZE for row in bigrams} | {
        BOUNDARY_TOKEN_ID,
        12345,
    }:
        for label in (0, 1):
            probs = next_token_probabilities(model, bigrams, label, context)
            assert probs.sum() == pytest.approx(1) and probs.min() > 0


@pytest.mark.parametrize("broadcast_rows", [0, 2_000_000])
def test_log_likelihoods_match_formula_with_broadcast_or_joined_bigrams(
    spark, model, broadcast_rows
):
    bigrams = model.bigrams.collect()
    docs = documents(
        spark,
        [
            (1, "go melt, you blorgish snerd"),
            (1, generate_text(1)),
            (None, "blorgs"),
            (None, "blorgs"),
        ],
    )
    for row in score_toxicity(docs, model, broadcast_rows).collect():
        ids = token_ids([row.text.encode()]).values.tolist()
        for label, name in enumerate(CLASSES):
            token_pairs = zip([BOUNDARY_TOKEN_ID, *ids], ids)
            probs = [
                next_token_probabilities(model, bigrams, label, context)[token]
                for context, token in token_pairs
            ]
            assert row[f"{name}_log_likelihood"] == pytest.approx(np.log(probs).mean())


def test_untrained_model_flags_nothing_as_toxic(spark):
    untrained = fit_toxicity(
        documents(spark, []), spark.createDataFrame([], LABEL_SCHEMA)
    )
    assert score_toxicity(
        documents(spark, [(1, "snerd")]), untrained
    ).first().toxicity == pytest.approx(1 / 3)
    assert score_toxicity(documents(spark, []), untrained).collect() == []
