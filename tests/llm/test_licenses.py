import random
import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from stonetrade.llm.license_signatures import SIGNATURES, Signature
from stonetrade.llm.licenses import scan_licenses
from tests.llm.corpora import (
    ASCII_LOWER,
    assert_extra_columns_preserved,
    documents,
    get_executed_plan,
)

# Synthetic notices based on each license's recommended wording.
NOTICES = {
    "Released under the MIT License.": ["mit"],
    "// SPDX-License-Identifier: LGPL-2.1-or-later": ["lgpl-2.1"],
    "Text: CC BY-NC-SA 4.0; photos: CC BY-NC.": ["cc-by-nc", "cc-by-nc-sa"],
    "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0": ["cc-by-nc-nd"],
    "<a href='https://creativecommons.org/licenses/by-sa/3.0/'>": ["cc-by-sa"],
    "the GNU Lesser General Public License, version 3": ["lgpl-3"],
    "GNU Affero General Public License as published by\n# the Free Software Foundation, either version 3": [
        "agpl-3"
    ],
    "Apache License, Version 2.0, or the 3-Clause BSD License": ["apache-2", "bsd-3"],
    "Die Apache License mit ihren Folgen": ["apache"],
    "© Exemple. TOUS DROITS RÉSERVÉS.": ["proprietary"],
    "Er kam mit dem Apache, to submit license fees by cc": [],
    "under the mité license": [],
    "": [],
    None: [],
}


def tokenize_license_text(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER)
    )


def reference_detections(text):
    """Match every signature without the keyword prefilter and resolve overlaps by pairwise comparison."""
    normalized = " " + " ".join(tokenize_license_text(text.lower())) + " "
    hits = sorted(
        (
            normalized.count(" ", 0, match.start()),
            normalized.count(" ", 0, match.end()) - 1,
            priority,
        )
        for priority, signature in enumerate(SIGNATURES)
        for match in re.finditer(
            f" (?:{signature.regex.replace('[^<]', '[^ ]')})(?= )", normalized
        )
    )
    outermost = [
        hit
        for hit in hits
        if not any(
            a <= hit[0] and hit[1] <= b and (a, b) != hit[:2] for a, b, _ in hits
        )
    ]
    unsuppressed = [
        hit
        for hit in outermost
        if not any(
            a <= hit[1] and hit[0] <= b and rank < hit[2] for a, b, rank in outermost
        )
    ]
    return [(*hit, hit not in unsuppressed) for hit in hits]


def test_detects_most_specific_license(spark):
    scanned = scan_licenses(
        documents(spark, [(None, text) for text in NOTICES]).selectExpr(
            "*", "1 AS licenses"
        )
    )
    assert not re.search("Exchange|Python|Arrow", get_executed_plan(scanned))
    assert_extra_columns_preserved(rows := scanned.collect())
    assert {row.text: row.licenses for row in rows} == NOTICES
    assert all(
        (0.5 < row.license_score < 1) if row.licenses else row.license_score == 0
        for row in rows
    )


def test_keyword_prefilter_and_suppression_match_brute_force(spark):
    rng = random.Random(2)
    fragments = [
        *filter(None, NOTICES),
        "license",
        "mit",
        "under the",
        "gnu",
        "gpl v3",
        "sa",
        "apache",
        "cc by",
        "2",
    ]
    texts = [" ".join(rng.choices(fragments, k=length % 30)) for length in range(120)]
    for row in scan_licenses(documents(spark, enumerate(texts + texts[:5]))).collect():
        assert row.n_words == len(tokenize_license_text(row.text))
        assert [
            (*hit[:3], hit.suppressed) for hit in row.detections
        ] == reference_detections(row.text)


def test_scans_long_text_without_truncation(spark):
    docs = documents(spark, [(1, "word " * 200_000 + "CC BY-NC-ND. " * 3000)])
    row = (
        scan_licenses(docs)
        .selectExpr("licenses", "size(detections)", "array_max(detections.last_word)")
        .first()
    )
    assert tuple(row) == (["cc-by-nc-nd"], 6000, 211_999)
    assert scan_licenses(documents(spark, [])).isEmpty()


def test_every_signature_match_contains_a_keyword():
    assert len(SIGNATURES) > 200
    for signature in SIGNATURES:

        @settings(
            max_examples=12,
            deadline=None,
            database=None,
            suppress_health_check=list(HealthCheck),
        )
        @given(
            st.from_regex(signature.regex.replace("[^<]+", "x"), fullmatch=True),
            st.just(signature),
        )
        def assert_contains_keyword(text, rule):
            assert set(rule.keywords) & set(text.split())

        assert_contains_keyword()


def test_rejects_signature_without_keyword(spark):
    with pytest.raises(ValueError, match="keyword"):
        scan_licenses(documents(spark, []), [Signature("own", "our own terms", 1.0)])
