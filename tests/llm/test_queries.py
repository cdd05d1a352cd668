"""Validate the named corpus queries on sample data against SQL, brute-force references and held-out labels."""

import hashlib
import re
import shutil
import zlib

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from stonetrade.llm import queries
from tests.llm.test_licenses import tokenize_license_text
from tests.llm.test_personal_data import reference_matches
from tests.llm.test_quality_rules import reference_metrics
from tests.llm.test_substrings import reference_removal_spans, remove_spans


def column_by_id(data_dir, table_name, column):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column].to_pylist()))


@pytest.fixture(scope="module")
def texts(larger_dir):
    return column_by_id(larger_dir, "documents", "text")


@pytest.mark.parametrize("name", ["near_duplicate_classes", "benchmark_search_results"])
def test_query_matches_reference_sql(spark, larger_dir, name):
    connection = duckdb.connect()
    for table in ("documents", "benchmark"):
        connection.register(table, pq.read_table(f"{larger_dir}/{table}.parquet"))
    expected = connection.sql(getattr(queries, f"{name.upper()}_SQL"))
    actual = getattr(queries, name)(spark, larger_dir)
    assert actual.columns == expected.columns and sorted(actual.collect()) == sorted(
        expected.fetchall()
    )


def test_substring_deduplication_matches_brute_force(spark, sample_dir):
    rows = sorted(column_by_id(sample_dir, "documents", "text").items())
    expected = [
        (bool(spans), remove_spans(text, spans))
        for (_, text), spans in zip(rows, reference_removal_spans(rows, 50))
    ]
    actual = sorted(queries.deduplicated_texts(spark, sample_dir).collect())
    assert [(row.has_repeats, row.text) for row in actual] == expected


def test_quality_report_agrees_with_unseen_labels(spark, larger_dir, texts):
    rows = queries.quality_report(spark, larger_dir).collect()
    labels = column_by_id(larger_dir, "labels", "quality")
    assert {row.doc_id: row[1:7] for row in rows} == {
        doc_id: reference_metrics(text) for doc_id, text in texts.items()
    }
    assert not any(row.kept and row.base_failed for row in rows)
    is_correct = [
        row.kept == labels[row.doc_id]
        for row in rows
        if row.doc_id in labels and not row.base_failed
    ]
    assert np.mean(is_correct) > 0.98


def test_contamination_reports_exactly_the_quoted_benchmark_items(
    spark, larger_dir, texts
):
    def normalize(text):
        return " " + " ".join(re.findall(r"[^\W_]+", text.casefold())) + " "

    items = {
        item_id: normalize(text)
        for item_id, text in column_by_id(larger_dir, "benchmark", "text").items()
    }
    docs = {doc_id: normalize(text) for doc_id, text in texts.items()}
    expected = {
        (doc_id, item_id)
        for doc_id, doc in docs.items()
        for item_id, item in items.items()
        if item in doc
    }
    rows = queries.benchmark_contamination(spark, larger_dir).collect()
    assert (
        expected
        and {(row.doc_id, leak.item_id) for row in rows for leak in row.leaks}
        == expected
    )


def test_token_checksums_match_tokenizers_library(spark, larger_dir, texts):
    tokenizer = Tokenizer.from_file(queries.default_tokenizer_file())

    def compute_checksums(text):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        contents = (
            np.array(ids, "<u4").tobytes(),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        return len(ids), *(hashlib.sha256(content).hexdigest() for content in contents)

    actual = {
        row.doc_id: row[1:]
        for row in queries.token_checksums(spark, larger_dir).collect()
    }
    assert actual == {doc_id: compute_checksums(text) for doc_id, text in texts.items()}


def test_license_report_counts_every_base_phrase(spark, texts, tmp_path):
    # Append synthetic texts containing phrases that longer license statements suppress.
    texts = {
        **texts,
        -1: "CC BY-NC-SA, cc by nc; UNDER THE MIT LICENSE",
        -2: "Apache License Version 2.0",
        -3: None,
    }
    pq.write_table(
        pa.table({"doc_id": list(texts), "text": list(texts.values())}),
        tmp_path / "documents.parquet",
    )
    phrases = dict(
        zip(
            ["mit", "apache-2", "cc-by-nc"],
            map(str.split, queries.BASE_LICENSE_PHRASES),
        )
    )
    rows = queries.license_report(spark, str(tmp_path)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words = tokenize_license_text(texts[row.doc_id])
        matches = {
            start: label
            for label, phrase in phrases.items()
            for start in range(len(words))
            if words[start : start + len(phrase)] == phrase
        }
        labels = ",".join(sorted(set(matches.values())))
        assert row[1:6] == (
            len(words),
            len(matches),
            min(matches, default=None),
            max(matches, default=None),
            labels,
        )
        assert set(matches.values()) <= set(row.labels.split(",")) and (
            row.score > 0
        ) == bool(row.labels)


@pytest.mark.parametrize(
    ("query", "column"),
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_classifiers_predict_held_out_labels_without_leakage(
    spark, larger_dir, tmp_path, query, column
):
    labels = column_by_id(larger_dir, "labels", column)
    held_out = {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    rows = sorted(query(spark, larger_dir).collect())
    assert {
        row.doc_id for row in rows if row.held_out and row.doc_id in labels
    } == held_out
    assert (
        np.mean(
            [
                row.predicted == labels[row.doc_id]
                for row in rows
                if row.doc_id in held_out
            ]
        )
        > 0.95
    )
    assert np.mean([row.predicted for row in rows if labels.get(row.doc_id)]) > 0.8

    shutil.copy(f"{larger_dir}/documents.parquet", tmp_path)
    flipped = [
        1 - label if doc_id in held_out else label for doc_id, label in labels.items()
    ]
    pq.write_table(
        pa.table({"doc_id": list(labels), column: flipped}), tmp_path / "labels.parquet"
    )
    rerun_rows = sorted(query(spark, str(tmp_path)).collect())
    assert [row.score for row in rerun_rows] == pytest.approx(
        [row.score for row in rows]
    )


def test_bottom_quality_decile_is_rejected(spark, larger_dir):
    keep_flags = [
        row.kept
        for row in queries.quality_scores(spark, larger_dir).orderBy("score").collect()
    ]
    assert keep_flags == sorted(keep_flags) and np.mean(keep_flags) == pytest.approx(
        0.9, abs=0.005
    )


def test_personal_data_report_has_all_pattern_matches_and_few_false_positive_names(
    spark, larger_dir, texts
):
    rows = queries.personal_data_report(spark, larger_dir).collect()
    assert (
        len(rows) == len(texts)
        and np.mean(["person" in row.spans for row in rows]) < 0.01
    )
    for row in rows:
        matches = reference_matches(texts[row.doc_id])
        serialized = [f"{kind}:{start}:{end}" for kind, start, end in matches]
        counts = [
            sum(kind == target_kind for kind, _, _ in matches)
            for target_kind in ("email", "ip", "card", "phone")
        ]
        assert row[1:6] == (
            *counts,
            hashlib.sha256(",".join(serialized).encode()).hexdigest(),
        )
        assert [
            span for span in row.spans.split(",") if span in serialized
        ] == serialized
