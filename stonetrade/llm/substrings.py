"""Substring deduplication: remove paragraphs and passages that appear in an earlier document."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stonetrade.functions.shaping import let, union_all
from stonetrade.llm.kernels import words
from stonetrade.llm.kernels.arrays import (
    Ragged,
    list_array,
    mix64,
    ragged_ranges,
    prefix_sums,
    struct_array,
)
from stonetrade.llm.kernels.sketches import Banding, MinHash
from stonetrade.llm.support.batches import apply_kernel
from stonetrade.llm.support.documents import (
    KEY,
    key_columns,
    temp_column_name,
    text_bytes,
    with_excerpts,
    join_findings,
)
from stonetrade.llm.support.groups import with_group_totals
from stonetrade.llm.support.linking import (
    SET_FIELDS,
    UNIT_FIELDS,
    describe_sets,
    with_first_doc_in_cluster,
)
from stonetrade.llm.support.workspace import Workspace

_SPAN_COLUMNS = [*KEY, "begin", "end"]
_CHUNK_FIELDS = "begin: int, end: int, frame: long, digest: long"


def find_duplicate_spans(
    docs: DataFrame,
    min_words: int = 50,
    shingle_words: int = 5,
    threshold: float = 0.8,
    recall: float = 0.999,
    max_registers: int = 64,
    exact_runs: bool = True,
) -> DataFrame:
    """Return `doc_id`, `text_hash` and `cuts` for each document that duplicates text from one with a lower id.

    `cuts` are sorted, disjoint spans (`begin`, `end`) of UTF-8 bytes. They cover every paragraph
    whose cluster includes a paragraph from an earlier document. Paragraphs that collide in a MinHash
    LSH band are linked if the exact Jaccard similarity of their shingles is at least `threshold`, and
    clusters are the resulting connected components. The bands are tuned so that a pair exactly at the
    threshold collides with probability `recall`. A paragraph has at least `min_words` words, and is

    - a line, or
    - a content-defined chunk (`words.content_defined_chunks`), which is compared with chunks in
      other documents that have the same two boundaries. This detects edited passages that start
      mid-line or span many short lines.

    Chunks do not extend to the ends of a passage. With `exact_runs`, the spans therefore also cover
    every run of `min_words` words that appears verbatim in an earlier document.

    Words are split on ASCII whitespace, with A-Z lowercased. Shorter duplicates are ignored, as are
    duplicates within one document or among rows that share an id. Texts are never truncated.
    Rows with a missing id or text are skipped. Empty input produces an empty result.
    """
    if not 1 <= shingle_words <= min_words:
        raise ValueError("a shingle needs between 1 and min_words words")
    minhash = MinHash(
        shingle_words, threshold, Banding.tuned(threshold, recall, max_registers)
    )
    with Workspace() as workspace:
        with Workspace() as temp_workspace:
            paragraphs = workspace.store(
                _find_duplicate_paragraphs(docs, min_words, minhash, temp_workspace)
            )
        spans = union_all(
            [
                paragraphs,
                *(
                    _find_duplicate_runs(docs, min_words, workspace)
                    if exact_runs
                    else []
                ),
            ]
        )
        bounds = spans.groupBy(*KEY).agg(
            *(
                F.sort_array(F.collect_list(bound)).alias(bound)
                for bound in ("begin", "end")
            )
        )
        return workspace.result(
            bounds.select(
                *KEY, _merge_spans(F.col("begin"), F.col("end")).alias("cuts")
            )
        )


def remove_duplicate_spans(
    docs: DataFrame, column: str = "cuts", **options: float
) -> DataFrame:
    """Remove the spans found by `find_duplicate_spans` from `text` and list them in `column`, keeping all rows.

    Whitespace around a removed span is preserved. Texts without duplicate spans, including nulls,
    are unchanged. An input column named `column` is replaced.
    """

    def build_columns(finding: Column) -> dict[str, Column]:
        spans = finding["cuts"]
        cleaned_text = let(
            text_bytes(), lambda content: _text_outside_spans(content, spans)
        )
        return {
            "text": F.when(spans.isNull(), F.col("text")).otherwise(cleaned_text),
            column: F.coalesce(spans, F.array()),
        }

    return join_findings(
        docs, find_duplicate_spans(docs, **options), build_columns, F.size("cuts")
    )


def deduplicate_substrings(docs: DataFrame, **options: float) -> DataFrame:
    """Apply `remove_duplicate_spans`, keeping only the input columns and dropping rows that lose all their words.

    If there is an `n_chars` column, it is recomputed for modified texts.
    """
    spans_column = temp_column_name(docs)
    is_modified = F.size(spans_column) > 0
    deduplicated = remove_duplicate_spans(docs, spans_column, **options).where(
        ~is_modified | F.col("text").rlike(r"\S")
    )
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        deduplicated = deduplicated.withColumn(
            "n_chars", F.when(is_modified, length).otherwise(F.col("n_chars"))
        )
    return deduplicated.drop(spans_column)


def _find_duplicate_paragraphs(
    docs: DataFrame, min_words: int, minhash: MinHash, workspace: Workspace
) -> DataFrame:
    spark = docs.sparkSession
    shingle_words = minhash.shingle_words

    def split_paragraphs(batch: pa.Array) -> pa.Array:
        texts = batch.to_pylist()
        tokens = words.tokenize_whitespace(texts)
        return struct_array(
            lines=_describe_lines(texts, tokens, min_words, minhash),
            chunks=_describe_chunks(tokens, min_words, shingle_words),
        )

    def sketch_excerpts(excerpts: pa.Array) -> pa.Array:
        hashes = words.tokenize_whitespace(excerpts.to_pylist()).hashes
        frames = words.frames(
            words.rolling_hashes(hashes.values, shingle_words),
            hashes.bounds[:-1],
            hashes.bounds[1:] - shingle_words,
        )
        shingle_sets = words.shingle_sets(hashes, shingle_words)
        # Mix the frame (boundary hash) into the shingles so that a chunk does not collide with overlapping neighbors.
        return struct_array(
            **describe_sets(
                Ragged(
                    mix64(shingle_sets.values + frames[shingle_sets.owners]),
                    shingle_sets.bounds,
                ),
                minhash,
            )
        )

    fields = (
        f"lines: array<struct<{UNIT_FIELDS}>>, chunks: array<struct<{_CHUNK_FIELDS}>>"
    )
    with Workspace() as temp_workspace:
        parts = apply_kernel(
            spark, split_paragraphs, text_bytes(), f"struct<{fields}>"
        ).alias("parts")
        paragraphs = temp_workspace.store(
            docs.select(*key_columns(), parts).select(*KEY, "parts.*")
        )
        chunks = paragraphs.select(*KEY, F.inline("chunks")).dropna()
        aggregates = {
            "first_doc": F.min("doc_id"),
            "varied": F.min("digest") < F.max("digest"),
        }
        candidates = with_group_totals(
            chunks, "frame", "doc_id", aggregates, _in_several_documents()
        )
        candidates = workspace.store(candidates.select(*_SPAN_COLUMNS, *aggregates))
        # If all chunks with the same frame are identical, they form one cluster and need no MinHash sketch.
        sketch = apply_kernel(
            spark, sketch_excerpts, F.col("excerpt"), f"struct<{SET_FIELDS}>"
        ).alias("set")
        sketched = with_excerpts(
            candidates.where("varied").select(*_SPAN_COLUMNS), docs
        ).select(*_SPAN_COLUMNS, sketch)
        units = workspace.store(
            union_all(
                [
                    paragraphs.select(*KEY, F.inline("lines")),
                    sketched.select(*_SPAN_COLUMNS, "set.*"),
                ]
            )
        )
    return _filter_later_occurrences(
        with_first_doc_in_cluster(units, docs, minhash, workspace)
    ).union(_filter_later_occurrences(candidates.where("NOT varied")))


def _describe_lines(
    texts: list[bytes], tokens: words.Words, min_words: int, minhash: MinHash
) -> pa.Array:
    line_breaks = np.flatnonzero(
        np.frombuffer(words.concat_texts(texts), np.uint8) == ord("\n")
    )
    line_bounds = np.union1d(tokens.bounds, np.searchsorted(tokens.starts, line_breaks))
    has_min_words = np.diff(line_bounds) >= min_words
    starts = line_bounds[:-1][has_min_words]
    lengths = np.diff(line_bounds)[has_min_words]
    word_indices = ragged_ranges(starts, lengths)
    shingle_sets = words.shingle_sets(
        Ragged(tokens.hashes.values[word_indices.values], word_indices.bounds),
        minhash.shingle_words,
    )
    line_structs = struct_array(
        **tokens.byte_spans(starts, lengths), **describe_sets(shingle_sets, minhash)
    )
    return list_array(np.searchsorted(starts, tokens.bounds), line_structs)


def _describe_chunks(
    tokens: words.Words, min_words: int, shingle_words: int
) -> pa.Array:
    shingles = words.rolling_hashes(tokens.hashes.values, shingle_words)
    first_indices, last_indices = words.content_defined_chunks(
        shingles, tokens.bounds, shingle_words, min_words
    )
    cumulative_sums = prefix_sums(shingles)
    chunk_structs = struct_array(
        **tokens.byte_spans(
            first_indices, last_indices + shingle_words - first_indices
        ),
        frame=words.frames(shingles, first_indices, last_indices).view(np.int64),
        digest=(cumulative_sums[last_indices] - cumulative_sums[first_indices]).view(
            np.int64
        ),
    )
    return list_array(np.searchsorted(first_indices, tokens.bounds), chunk_structs)


def _find_duplicate_runs(
    docs: DataFrame, run_words: int, workspace: Workspace
) -> list[DataFrame]:
    """Return spans that together cover every run of `run_words` words that appears in an earlier document.

    Each run gets one MinHash value, its `anchor`. Adjacent runs usually share an anchor and are merged
    into one span, giving about sixteen times fewer rows than words. Identical spans are matched by
    digest. Only spans that share an anchor but differ in content are compared run by run.
    """
    spark = docs.sparkSession
    first_doc_agg = {"first_doc": F.min("doc_id")}
    in_multiple_docs = _in_several_documents()

    def extract_spans(source: Column, anchor_words: int) -> Column:
        return_type = "array<struct<begin: int, end: int, anchor: long, digest: long>>"
        return apply_kernel(
            spark,
            lambda texts: _extract_anchor_spans(texts, run_words, anchor_words),
            source,
            return_type,
        )

    with Workspace() as temp_workspace:
        spans_by_doc = docs.select(
            *key_columns(),
            extract_spans(text_bytes(), max(1, run_words * 2 // 5)).alias("stretches"),
        )
        anchor_spans = temp_workspace.store(
            spans_by_doc.select(*KEY, F.inline("stretches"))
        )
        varied_agg = {"varied": F.min("digest") < F.max("digest")}
        candidates = temp_workspace.store(
            with_group_totals(
                anchor_spans, "anchor", "doc_id", varied_agg, in_multiple_docs
            ).drop("anchor")
        )
        spans_with_first_doc = workspace.store(
            with_group_totals(candidates, "digest", "doc_id", first_doc_agg).drop(
                "digest"
            )
        )
    unresolved = spans_with_first_doc.where(
        F.col("varied") & (F.col("doc_id") == F.col("first_doc"))
    ).select(*_SPAN_COLUMNS)
    # Using the whole run as the anchor makes each span a single run.
    single_runs = extract_spans(F.col("excerpt"), run_words).alias("runs")
    runs = (
        with_excerpts(unresolved, docs)
        .select(*KEY, "begin", single_runs)
        .withColumn("run", F.explode("runs"))
    )
    bounds = [
        (F.col("begin") + F.col("run")[bound]).alias(bound)
        for bound in ("begin", "end")
    ]
    runs = workspace.store(runs.select(*KEY, *bounds, "run.anchor"))
    return [
        _filter_later_occurrences(spans_with_first_doc),
        _filter_later_occurrences(
            with_group_totals(runs, "anchor", "doc_id", first_doc_agg, in_multiple_docs)
        ),
    ]


def _extract_anchor_spans(
    texts: pa.Array, run_words: int, anchor_words: int
) -> pa.Array:
    """Return each text's spans of consecutive `run_words`-word runs with the same minimum `anchor_words`-word shingle hash."""
    tokens = words.tokenize_whitespace(texts.to_pylist())
    hashes = tokens.hashes
    runs = ragged_ranges(
        hashes.bounds[:-1], np.maximum(hashes.sizes - run_words + 1, 0)
    )
    anchors = words.rolling_minima(
        words.rolling_hashes(hashes.values, anchor_words), run_words - anchor_words + 1
    )[runs.values]
    span_starts = np.flatnonzero(Ragged(anchors, runs.bounds).changes())
    run_hashes = Ragged(
        words.rolling_hashes(hashes.values, run_words)[runs.values],
        np.append(span_starts, len(anchors)),
    )
    span_structs = struct_array(
        **tokens.byte_spans(runs.values[span_starts], run_hashes.sizes + run_words - 1),
        anchor=anchors[span_starts].view(np.int64),
        digest=run_hashes.sums(run_hashes.values).view(np.int64),
    )
    return list_array(np.searchsorted(span_starts, runs.bounds), span_structs)


def _in_several_documents() -> Column:
    return F.min("doc_id") < F.max("doc_id")


def _filter_later_occurrences(spans: DataFrame) -> DataFrame:
    return spans.where(F.col("doc_id") > F.col("first_doc")).select(*_SPAN_COLUMNS)


def _merge_spans(begins: Column, ends: Column) -> Column:
    """Merge overlapping or adjacent spans, given their sorted bounds. A gap occurs where the i-th end precedes the next begin."""
    merged_begins = F.filter(
        begins, lambda begin, i: F.coalesce(F.get(ends, i - 1) < begin, F.lit(True))
    )
    merged_ends = F.filter(
        ends, lambda end, i: F.coalesce(end < F.get(begins, i + 1), F.lit(True))
    )
    return F.zip_with(
        merged_begins,
        merged_ends,
        lambda begin, end: F.struct(begin.alias("begin"), end.alias("end")),
    )


def _text_outside_spans(content: Column, spans: Column) -> Column:
    begins = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["begin"], F.length(content))
    segments = F.zip_with(
        begins,
        ends,
        lambda begin, end: content.substr(begin + 1, end - begin).cast("string"),
    )
    return F.array_join(segments, "")
