"""All names, numbers, addresses and credentials here are synthetic test data."""

import itertools
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stonetrade.llm.kernels import crf, identifiers
from stonetrade.llm.kernels.crf import Crf, propagate
from stonetrade.llm.personal_data import (
    find_personal_data,
    fit_tagger,
    mask_personal_data,
    tag_texts,
)
from stonetrade.llm.personal_data_seeds import (
    synthesize_example,
    generate_seed_examples,
)
from tests.llm.corpora import (
    TextGenerator,
    assert_extra_columns_preserved,
    documents,
    get_executed_plan,
)

EXAMPLE_SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"
FILLER = "and so it went on for a while. " * 200


def reference_matches(text):
    def extract_digits(value):
        return [int(char) for char in value if char.isdigit()]

    def passes_luhn(digits):
        return (
            sum(
                sum(divmod(digit * (1 + i % 2), 10))
                for i, digit in enumerate(digits[::-1])
            )
            % 10
            == 0
        )

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 14 <= len(extract_digits(value)) <= 19
            and passes_luhn(extract_digits(value)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 10 <= len(extract_digits(value)) <= 15,
        ),
    }
    matches = [
        (kind, *candidate.span())
        for kind, (pattern, is_valid) in detectors.items()
        for candidate in re.finditer(pattern, text or "")
        if is_valid(candidate[0])
    ]
    return sorted(matches, key=lambda match: match[1])


def generate_sentences(generator, count):
    return " ".join(
        generator.prose(generator.random.randint(3, 15)).capitalize()
        for _ in range(count)
    )


def extract_tagged_spans(tagger, text):
    (spans,) = tag_texts(pa.array([text.encode()]), tagger, 0.9).to_pylist()
    return [(span["kind"], text[span["start"] : span["end"]]) for span in spans]


@pytest.fixture(scope="module")
def tagger(spark):
    generator = TextGenerator(21)
    return fit_tagger(
        generate_seed_examples(
            documents(
                spark,
                [(doc_id, generate_sentences(generator, 4)) for doc_id in range(4000)],
            )
        )
    )


PII_FRAGMENTS = [
    *"a@.-+ (1",
    "b.c",
    "x@y.z",
    "255",
    "256",
    "007",
    "1.2.3.4",
    "4111 1111 1111 1111",
    "+49 30 9018",
    "42424242",
]


@settings(deadline=None, max_examples=1500)
@given(st.lists(st.sampled_from(PII_FRAGMENTS), max_size=12).map("".join))
def test_identifiers_match_reference_regexes(text):
    actual = [
        (identifiers.KINDS[kind], start, end)
        for start, kind, end in identifiers.find(text.encode())
    ]
    assert actual == reference_matches(text)


def test_identifier_scan_takes_linear_time_on_pathological_input():
    for fragment in (b"a", b"1", b"1 ", b"a@", b"+1 ", b"0."):
        assert len(identifiers.find(fragment * 200_000 + b" @")) == (
            50_000 if fragment == b"0." else 0
        )


@pytest.mark.parametrize(
    ("ends", "tolerance"),
    [([[0, 0, 2], [1, 2, 3]], 1e-3), ([[0, 0, 1, 2], [1, 2, 3, 3]], 0.02)],
)
def test_belief_propagation_is_exact_on_tree_and_approximate_on_cycle(ends, tolerance):
    rng = np.random.default_rng(0)
    ends = np.array(ends)
    unary = rng.normal(size=(3, 4))
    factors = np.exp(rng.normal(size=(2, 3, 3)))
    edge_types = [0, *[1] * (ends.shape[1] - 1)]
    exact = np.zeros((3, 4))
    pair_counts = np.zeros((2, 3, 3))
    for labels in map(np.array, itertools.product(range(3), repeat=4)):
        weight = (
            np.exp(unary[labels, range(4)].sum())
            * factors[edge_types, *labels[ends]].prod()
        )
        exact[labels, range(4)] += weight
        np.add.at(pair_counts, (edge_types, *labels[ends]), weight)
    beliefs, expected_pairs = propagate(unary, [ends[:, :1], ends[:, 1:]], factors)
    assert beliefs == pytest.approx(exact / exact.sum(axis=0), abs=tolerance)
    assert expected_pairs == pytest.approx(
        pair_counts / exact[:, 0].sum(), abs=3 * tolerance
    )


def test_labels_propagate_to_distant_mentions_only_through_skip_edges(tagger):
    person_text = f"We met Dr. Okafor in Lisbon. {FILLER}then Okafor left Lisbon, as OKAFOR wrote to Okafors friend."
    assert extract_tagged_spans(tagger, person_text) == [
        ("person", name) for name in ("Okafor", "Okafor", "OKAFOR", "Okafors")
    ]
    assert extract_tagged_spans(tagger, person_text.replace("Dr. ", "")) == []
    linear_chain_tagger = Crf(
        tagger.keys,
        tagger.weights,
        tagger.potentials * np.float32([1, 1, 0, 0])[:, None, None],
    )
    assert len(extract_tagged_spans(linear_chain_tagger, person_text)) <= 1
    assert (
        len(
            extract_tagged_spans(
                tagger, "Mrs. Brandt came. " + "then Brandt spoke and " * 500
            )
        )
        == 501
    )
    secret_text = f"its password: hunter22 and commit: gather33 {FILLER}so we typed hunter22 and gather33 again"
    assert extract_tagged_spans(tagger, secret_text) == [("secret", "hunter22")] * 2


def test_tagger_precision_and_recall_on_held_out_examples(tagger):
    generator = TextGenerator(22)
    predicted = set()
    expected = set()
    for example_id in range(600):
        example = synthesize_example(
            generate_sentences(generator, 4), random.Random(f"held out {example_id}")
        )
        expected |= {
            (example_id, example["text"][span["start"] : span["end"]])
            for span in example["spans"]
        }
        predicted |= {
            (example_id, value)
            for _, value in extract_tagged_spans(tagger, example["text"])
        }
    assert len(predicted & expected) > 0.93 * len(predicted) and len(
        predicted & expected
    ) > 0.8 * len(expected)


def test_batched_tagging_matches_individual_tagging(tagger):
    texts = [
        b"ask Dr.",
        b"Okafor about the token =",
        b"abc123",
        b"",
        b"?",
        b"Dr. Okafor",
    ]
    individual = [
        tag_texts(pa.array([text]), tagger, 0.5).to_pylist()[0] for text in texts
    ]
    batched = tag_texts(pa.array(texts), tagger, 0.5).to_pylist()
    assert (
        batched == [[pytest.approx(span) for span in spans] for spans in individual]
        and batched[-1]
    )


def test_spans_are_independent_of_block_size(tagger, monkeypatch):
    text = pa.array(
        [
            b"Mrs. Ada Brandt came. "
            + b"then Ada Brandt read page 123 of Volume 45 and " * 40
        ]
    )
    (expected,) = tag_texts(text, tagger, 0.5).to_pylist()
    monkeypatch.setattr(crf, "_BLOCK", 7)
    assert expected and tag_texts(text, tagger, 0.5).to_pylist() == [
        [pytest.approx(span, abs=1e-4) for span in expected]
    ]


def test_peak_memory_is_bounded_on_long_numeric_text(tagger):
    text = " ".join(
        map(str, random.Random(3).choices(range(100, 10_000), k=200_000))
    ).encode()
    tracemalloc.start()
    try:
        tag_texts(pa.array([text]), tagger, 0.9)
        assert tracemalloc.get_traced_memory()[1] < 110 * len(text)
    finally:
        tracemalloc.stop()


def test_edge_case_rows_get_code_point_offsets_and_are_masked(spark, tagger):
    unicode_text = "Grüße 😀 an Frau Örtel: +4111111111111111, +1 555 010 9999 oder 1.2.3.4@example.org"
    rows = [
        (1, unicode_text),
        (1, unicode_text),
        (2, None),
        (3, ""),
        (None, " "),
        (4, FILLER * 200 + "10.0.0.1"),
    ]
    docs = documents(spark, rows).selectExpr("*", "'mine' AS spans")
    result = find_personal_data(docs, tagger)
    assert "Exchange" not in get_executed_plan(result)
    assert_extra_columns_preserved(actual := result.collect())
    assert [
        [span[:3] for span in row.spans if span.kind in identifiers.KINDS]
        for row in actual
    ] == [reference_matches(text) for _, text in rows]
    masked = "Grüße 😀 an Frau <person>: +<card>, <phone> oder <email>"
    expected = [
        (text, "mine")
        for text in (masked, masked, None, "", " ", FILLER * 200 + "<ip>")
    ]
    assert [
        (row.text, row.spans) for row in mask_personal_data(docs, tagger).collect()
    ] == expected
    assert find_personal_data(documents(spark, []), tagger).collect() == []


@pytest.mark.parametrize(
    "examples",
    [[], [(None, None), ("Ab", [None, ("colour", 0, 2), ("person", None, 1)])]],
)
def test_only_patterns_match_without_valid_training_examples(spark, examples):
    untrained = fit_tagger(spark.createDataFrame(examples, EXAMPLE_SCHEMA))
    assert extract_tagged_spans(untrained, "Dr. Okafor, a@example.org") == [
        ("email", "a@example.org")
    ]


def test_generates_seed_examples_from_empty_corpus(spark):
    assert generate_seed_examples(documents(spark, []), count=10).count() == 10
