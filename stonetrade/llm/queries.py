"""Corpus operators applied to a directory of tables, each exposed as a function of `(spark, data_dir)`.

The directory contains `documents` (doc_id, text), `labels` (doc_id, quality, toxic) and `benchmark`
(item_id, text), each a Parquet file or directory named `<table>.parquet`.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stonetrade.llm import (
    bpe,
    decontamination,
    licenses,
    near_duplicates,
    quality_ranking,
    quality_rules,
    substrings,
)
from stonetrade.llm.kernels import identifiers
from stonetrade.llm.lexical_search import search_documents
from stonetrade.llm.license_signatures import SIGNATURES
from stonetrade.llm.personal_data import find_personal_data, fit_tagger
from stonetrade.llm.personal_data_seeds import generate_seed_examples
from stonetrade.llm.toxicity import fit_toxicity, score_toxicity

# Phrases whose occurrences `license_report` counts, even when they are part of a longer statement.
BASE_LICENSE_PHRASES = ("under the mit license", "apache license version 2", "cc by nc")

# DuckDB reference query for `near_duplicate_classes`, using an all-pairs document comparison.
NEAR_DUPLICATE_CLASSES_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(CASE WHEN len(words) < 2 THEN words
        ELSE [words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))] END) AS shingle
    FROM worded
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM worded LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared.n >= 80 * (a.n + b.n - shared.n)
), reachable(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT doc_id, other FROM reachable JOIN links ON one = reached
)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reachable USING (doc_id) GROUP BY doc_id, n
"""

# DuckDB reference query for `benchmark_search_results`, enumerating every term of every document.
BENCHMARK_SEARCH_RESULTS_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark UNION ALL SELECT false, doc_id, text FROM documents
), terms AS (
    SELECT is_item, id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
), counts AS (
    SELECT id AS doc_id, term, count(*) AS tf, count(*) OVER (PARTITION BY term) AS df,
        sum(count(*)) OVER (PARTITION BY id) AS n
    FROM terms WHERE NOT is_item GROUP BY id, term
), corpus AS (
    SELECT count(DISTINCT doc_id) AS documents, sum(tf) AS all_terms FROM counts
), scores AS (
    SELECT id AS item_id, doc_id, sum(
        floor(1000 * ln((2 * documents + 2) / (2 * df + 1)))::BIGINT
        * ((1000000000 * tf) // (1000 * tf + 8 * (10 + (90 * n * documents) // all_terms))))::BIGINT AS score
    FROM (SELECT DISTINCT id, term FROM terms WHERE is_item AND id IS NOT NULL) JOIN counts USING (term), corpus
    GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INTEGER AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def default_tokenizer_file() -> str:
    """Return the path of the 50k byte-level BPE vocabulary in the directory set by `$TOKENIZER_DIR`."""
    return f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"


def deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove paragraphs and passages of 50 or more words that appear in an earlier document."""
    deduplicated = substrings.remove_duplicate_spans(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    removed_bytes = F.aggregate(
        "cuts",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["begin"],
    )
    has_repeats = (F.size("cuts") > 0).alias("has_repeats")
    return deduplicated.select(
        "doc_id", has_repeats, removed_bytes.alias("removed_bytes"), "cuts", "text"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents connected, directly or transitively, by a word-bigram Jaccard similarity of at least 0.8."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicates.find_near_duplicates(docs, shingle_words=2).drop("text_hash")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main metrics and whether it passes the weighted vote of the quality rules."""
    assessments, _ = quality_rules.assess_quality(
        read_table(spark, data_dir, "documents")
    )
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return assessments.select(
        "doc_id", *metric_columns, "base_failed", "kept", "quality_probability"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, and list the matched items and their positions."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    contaminated = F.array_contains("leaks.conclusive", True).alias("contaminated")
    leaks = decontamination.find_leaks(docs, benchmark)
    return leaks.select(
        "doc_id", contaminated, F.size("leaks").cast("long").alias("n_leaks"), "leaks"
    )


def token_checksums(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document's token count, with checksums of the token ids and the decoded text."""
    docs = read_table(spark, data_dir, "documents")
    encoded = bpe.encode_texts(
        docs, tokenizer_file or default_tokenizer_file(), packed=True, with_decoded=True
    )
    checksums = F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(
        "decoded", 256
    ).alias("decoded_sha256")
    return encoded.select("doc_id", "n_tokens", *checksums)


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses, with the count and first and last positions of `BASE_LICENSE_PHRASES` matches."""
    priorities = [
        index
        for index, signature in enumerate(SIGNATURES)
        if signature.regex in BASE_LICENSE_PHRASES
    ]
    scanned = licenses.scan_licenses(read_table(spark, data_dir, "documents"))
    base_detections = F.filter(
        "detections", lambda detection: detection["priority"].isin(priorities)
    )
    return scanned.select(
        "doc_id",
        "n_words",
        F.size(base_detections).cast("long").alias("n_base"),
        F.array_min(base_detections["first_word"]).alias("first_word"),
        F.array_max(base_detections["first_word"]).alias("last_word"),
        _format_labels(base_detections["label"]).alias("base_labels"),
        _format_labels(F.concat(base_detections["label"], "licenses")).alias("labels"),
        F.col("license_score").alias("score"),
    )


def quality_scores(
    spark: SparkSession, data_dir: str, drop_share: float = 0.1
) -> DataFrame:
    """Predict each document's probability of being high quality, from preferences in the training split.

    All but the lowest-scoring `drop_share` of the corpus are marked as `kept`.
    """
    docs = read_table(spark, data_dir, "documents")
    ranked = quality_ranking.classify_quality(
        docs, _training_labels(spark, data_dir), drop_share=drop_share
    )
    return ranked.select(*_prediction_columns(F.col("score"), 0.3), "kept")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, using models fitted on the training split."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_toxicity(docs, fit_toxicity(docs, _training_labels(spark, data_dir)))
    log_ratio = F.col("toxic_log_likelihood") - F.col("ordinary_log_likelihood")
    return scored.select(
        *_prediction_columns(F.col("toxicity"), 0.5),
        log_ratio.alias("log_ratio_per_token"),
    )


def benchmark_search_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents for each benchmark item, ranked by BM25."""
    return search_documents(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a checksum of those detected by pattern matching."""
    docs = read_table(spark, data_dir, "documents")
    findings = find_personal_data(docs, fit_tagger(generate_seed_examples(docs)))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    counts = (
        F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
        for kind in identifiers.KINDS
    )
    checksum = F.sha2(format_spans(filter_spans(*identifiers.KINDS)), 256).alias(
        "base_sha256"
    )
    return findings.select(
        "doc_id", *counts, checksum, format_spans("spans").alias("spans")
    )


def _is_held_out() -> Column:
    """Test membership in the deterministic 20% holdout split, whose labels are reserved for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def _training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").where(~_is_held_out())


def _prediction_columns(score: Column, threshold: float) -> list[Column]:
    predicted = (score >= threshold).cast("int").alias("predicted")
    return [
        F.col("doc_id"),
        _is_held_out().alias("held_out"),
        score.alias("score"),
        predicted,
    ]


def _format_labels(labels: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels)), ",")
