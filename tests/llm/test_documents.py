from collections import Counter

import pytest

from stonetrade.llm.support import documents as support
from stonetrade.llm.support.workspace import Workspace
from tests.llm.corpora import assert_extra_columns_preserved, documents

ROWS = [(doc_id, f"text {doc_id}") for doc_id in range(-100, 3000)] + [
    (5, None),
    (5, None),
    (10, ""),
    (None, "no id"),
]
SELECTED_IDS = range(-100, 3100, 5)


@pytest.fixture
def ids(spark):
    return spark.createDataFrame(
        [(doc_id, doc_id % 2) for doc_id in SELECTED_IDS] + [(None, 1)],
        "doc_id int, label int",
    )


@pytest.mark.parametrize("broadcast_limit", [0, support.MAX_BROADCAST_IDS])
def test_join_texts_returns_all_matches_with_and_without_broadcast(
    spark, ids, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(support, "MAX_BROADCAST_IDS", broadcast_limit)
    expected = Counter(
        (doc_id, text, doc_id % 2) for doc_id, text in ROWS if doc_id in SELECTED_IDS
    )
    assert (
        Counter(map(tuple, support.join_texts(ids, documents(spark, ROWS)).collect()))
        == expected
    )
    assert support.join_texts(ids, documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("words", "most_let_through"),
    [(1, 1.0), (len(SELECTED_IDS) // 6, 0.04), (support.BLOOM_WORDS, 0)],
)
def test_bloom_filter_has_no_false_negatives_at_any_size(
    spark, ids, words, most_let_through
):
    assert_extra_columns_preserved(
        rows := support.bloom_filter_by_ids(
            documents(spark, ROWS), ids, words
        ).collect()
    )
    output_counts = Counter(
        row.doc_id in SELECTED_IDS for row in rows if row.doc_id is not None
    )
    input_counts = Counter(
        doc_id in SELECTED_IDS for doc_id, _ in ROWS if doc_id is not None
    )
    assert (
        output_counts[True] == input_counts[True]
        and output_counts[False] <= most_let_through * input_counts[False]
    )


def test_empty_bloom_filter_drops_all_rows(spark, ids):
    assert (
        support.bloom_filter_by_ids(documents(spark, ROWS), ids.limit(0)).collect()
        == []
    )


def test_extracts_one_excerpt_per_span_from_matching_text(spark):
    docs = documents(spark, [*ROWS, (20, "other words"), (25, "text 25")])
    keys = docs.where("doc_id IN (5, 20, 25)").select(*support.key_columns()).distinct()
    actual = support.with_excerpts(
        keys.selectExpr("*", "5 AS begin", "8 AS end"), docs
    ).collect()
    excerpts = sorted((row.doc_id, row.excerpt.decode()) for row in actual)
    assert excerpts == [(5, ""), (5, "5"), (20, " wo"), (20, "20"), (25, "25")]


@pytest.mark.parametrize(
    ("broadcast_limit", "words"),
    [(support.MAX_BROADCAST_FINDINGS, 1), (0, 1), (0, 1000)],
)
def test_join_findings_matches_documents_with_and_without_broadcast(
    spark, monkeypatch, broadcast_limit, words
):
    monkeypatch.setattr(support, "MAX_BROADCAST_FINDINGS", broadcast_limit)
    monkeypatch.setattr(support, "BLOOM_WORDS", words)
    docs = documents(spark, ROWS)
    findings = docs.where("text LIKE '%0' OR doc_id IS NULL").select(
        *support.key_columns(), "text"
    )
    actual = support.join_findings(
        docs, findings, lambda finding: {"note": finding["text"]}
    ).collect()
    assert_extra_columns_preserved(actual)
    expected = [
        (doc_id, text, text if doc_id is None or (text or "").endswith("0") else None)
        for doc_id, text in ROWS
    ]
    assert Counter((row.doc_id, row.text, row.note) for row in actual) == Counter(
        expected
    )


def test_workspace_does_not_modify_caller_session_config(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "set", None)
    with Workspace() as workspace:
        stored_df = workspace.store(spark.range(3))
        assert stored_df.sparkSession is spark and stored_df.count() == 3
    assert not spark.catalog.listTables("global_temp", "handed_over*")
