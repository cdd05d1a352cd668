"""Helpers for processing per-document findings separately from the text and joining them back.

Findings use `KEY` as their join key: the document id and a hash of its text. This distinguishes
rows that share an id, so a finding is only joined to the text it was computed from.
"""

from collections.abc import Callable, Mapping
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stonetrade.functions.shaping import let, union_all

KEY = ["doc_id", "text_hash"]

# These limits keep a broadcast of labeled ids or findings to tens of megabytes.
MAX_BROADCAST_IDS = 2_000_000
MAX_BROADCAST_FINDINGS = 500_000
# Bloom filter size in 64-bit words. Its broadcast is smaller than those above, regardless of the number of ids.
BLOOM_WORDS = 1 << 20
_BITS_PER_ID = 3

ColumnsBuilder = Callable[[Column], Mapping[str, Column]]

_temp_column_counter = count()


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def text_bytes() -> Column:
    return text_or_empty().cast("binary")


def text_hash() -> Column:
    return F.xxhash64(text_or_empty())


def key_columns() -> list[Column]:
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        text_hash().alias("text_hash"),
    ]


def temp_column_name(rows: DataFrame) -> str:
    """Generate a column name that is not in `rows` and has not been returned before."""
    existing_names = {name.lower() for name in rows.columns}
    return next(
        name
        for suffix in _temp_column_counter
        if (name := f"_spare{suffix}") not in existing_names
    )


def with_derived_columns(
    rows: DataFrame, value: Column, columns: ColumnsBuilder
) -> DataFrame:
    """Add `columns(value)`, evaluating `value` only once."""
    temp_name = temp_column_name(rows)
    return (
        rows.withColumn(temp_name, value)
        .withColumns(dict(columns(F.col(temp_name))))
        .drop(temp_name)
    )


def join_findings(
    docs: DataFrame,
    findings: DataFrame,
    columns: ColumnsBuilder,
    parts: Column | None = None,
) -> DataFrame:
    """Left join `findings` to `docs` and add `columns(finding)`, where `finding` is null for unmatched documents.

    `findings` must be materialized and have at most one row per `KEY`. They are broadcast if their
    count, weighted by `parts`, is small enough. Otherwise only the documents that pass a Bloom filter
    of their ids are shuffled, and a second scan passes the rest through.
    """
    temp_name = temp_column_name(docs)
    finding = F.col(temp_name)
    finding_structs = findings.select(F.struct("*").alias(temp_name))
    join_condition = F.col("doc_id").cast("long").eqNullSafe(finding["doc_id"]) & (
        text_hash() == finding["text_hash"]
    )
    if (
        findings.agg(F.sum(F.lit(1) if parts is None else parts)).first()[0] or 0
    ) <= MAX_BROADCAST_FINDINGS:
        joined = docs.join(F.broadcast(finding_structs), join_condition, "left")
    else:
        bloom_join = _build_bloom_join(docs, findings, BLOOM_WORDS)
        joined = union_all(
            [
                docs.join(*bloom_join, "semi").join(
                    finding_structs, join_condition, "left"
                ),
                docs.join(*bloom_join, "anti"),
            ]
        )
    return joined.withColumns(dict(columns(finding))).drop(temp_name)


def with_excerpts(spans: DataFrame, docs: DataFrame) -> DataFrame:
    """Add an `excerpt` column with the document bytes covered by each materialized span (`KEY`, `begin`, `end`).

    Texts are prefiltered with `bloom_filter_by_ids`, so only those that may have a span are shuffled.
    """
    span_columns = [name for name in spans.columns if name not in KEY]
    spans_by_doc = spans.groupBy(*KEY).agg(
        F.collect_list(F.struct(*span_columns)).alias("spans")
    )
    candidate_docs = bloom_filter_by_ids(docs.select("doc_id", "text"), spans)
    texts = (
        candidate_docs.select(*key_columns(), text_bytes().alias("content"))
        .join(spans_by_doc, KEY)
        .dropDuplicates(KEY)
    )

    def add_excerpt(content: Column, span: Column) -> Column:
        excerpt = content.substr(span["begin"] + 1, span["end"] - span["begin"])
        return F.struct(
            *(span[name].alias(name) for name in span_columns), excerpt.alias("excerpt")
        )

    excerpts = let(
        F.col("content"),
        lambda content: F.transform("spans", lambda span: add_excerpt(content, span)),
    )
    return texts.select(*KEY, F.inline_outer(excerpts))


def join_texts(ids: DataFrame, docs: DataFrame) -> DataFrame:
    """Join `text` onto a narrow DataFrame with one row per `doc_id`.

    Texts are shuffled only if `ids` is too large to broadcast, and are then prefiltered with `bloom_filter_by_ids`.
    """
    texts = docs.select("doc_id", "text")
    if ids.count() <= MAX_BROADCAST_IDS:
        return texts.join(F.broadcast(ids), "doc_id")
    return bloom_filter_by_ids(texts, ids).join(ids, "doc_id")


def bloom_filter_by_ids(
    docs: DataFrame, ids: DataFrame, words: int = BLOOM_WORDS
) -> DataFrame:
    """Return the rows of `docs` whose `doc_id` is in `ids`, plus some false positives, without shuffling `docs`.

    The ids are aggregated into a Bloom filter, a table of at most `words` rows. At six ids per word the
    false positive rate is about 2%. An overloaded filter has more false positives, but no false negatives.
    """
    return docs.join(*_build_bloom_join(docs, ids, words), "semi")


def binary_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return one (`doc_id`, `label`) row per document labeled 0 or 1 in `column`, dropping those labeled as both."""
    int_labels = labels.select("doc_id", F.col(column).try_cast("int").alias("label"))
    valid_labels = int_labels.where(
        F.col("doc_id").isNotNull() & F.col("label").isin(0, 1)
    )
    label_ranges = valid_labels.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    return label_ranges.where(F.col("label") == F.col("highest")).drop("highest")


def _build_bloom_join(
    docs: DataFrame, ids: DataFrame, words: int
) -> tuple[DataFrame, Column]:
    """Return the Bloom filter of `ids` as a broadcast table, and the join condition that tests `docs` against it."""
    doc_id = F.col("doc_id").try_cast("long")
    temp_name = temp_column_name(docs)
    word_index = F.pmod(F.xxhash64(doc_id), F.lit(words))
    bit_positions = (
        F.pmod(F.xxhash64(doc_id, F.lit(seed)), F.lit(64)).cast("int")
        for seed in range(_BITS_PER_ID)
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), map(_bit_mask, bit_positions))
    bloom_filter = (
        ids.groupBy(word_index.alias("word"))
        .agg(F.bit_or(mask).alias("bits"))
        .select(F.struct("*").alias(temp_name))
    )
    entry = F.col(temp_name)
    return F.broadcast(bloom_filter), (word_index == entry["word"]) & (
        entry["bits"].bitwiseAND(mask) == mask
    )


def _bit_mask(place: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), place)
