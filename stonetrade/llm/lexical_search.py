"""Batch BM25 search without a document index.

The queries are indexed instead: an automaton of all query terms is broadcast with an inverted index
from terms to queries. One corpus scan computes document frequencies, and a second scores the
documents. Each task keeps only its top-k hits per query, so document text is never shuffled.

Scores are integers, so they do not depend on summation order. With `N` documents that contain any
term, `L` total terms in the corpus, document length `n`, and `div` as floor division:

    weight = floor(1000 * ln((2 * N + 2) / (2 * df + 1)))
    norm   = 100 - b_percent + (b_percent * n * N) div L
    score  = sum over the query's distinct terms of weight * ((10**9 * tf) div (1000 * tf + k1_tenths * norm))
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stonetrade.functions.shaping import union_all
from stonetrade.llm.kernels.arrays import (
    Ragged,
    slice_by_weight,
    ragged_ranges,
    prefix_sums,
)
from stonetrade.llm.kernels.leaderboard import TopKAccumulator
from stonetrade.llm.kernels.terms import TermAutomaton, TermCounts
from stonetrade.llm.support.batches import iter_batch_slices
from stonetrade.llm.support.documents import text_bytes, text_or_empty
from stonetrade.llm.support.searching import (
    top_k_per_group,
    lent,
    empty_dataframe,
    iter_query_blocks,
)
from stonetrade.llm.support.workspace import Workspace

_TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Reserved indices for corpus totals, which are aggregated alongside the document frequencies.
_ALL_DOCUMENTS, _ALL_TERMS = -2, -1
_SCORES_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class _Queries:
    """An indexed query block: a term automaton and an inverted index from term IDs to queries."""

    item_ids: np.ndarray
    automaton: TermAutomaton
    askers: Ragged

    @classmethod
    def of(cls, block: pa.Table) -> "_Queries":
        terms = pc.list_flatten(block["terms"]).combine_chunks().dictionary_encode()
        term_ids = terms.indices.to_numpy()
        query_indices = np.repeat(
            np.arange(len(block), dtype=np.int32),
            pc.list_value_length(block["terms"]).to_numpy(),
        )
        postings = Ragged(
            query_indices[np.argsort(term_ids, kind="stable")],
            prefix_sums(np.bincount(term_ids)),
        )
        return cls(
            block["item_id"].to_numpy(),
            TermAutomaton(terms.dictionary.to_pylist()),
            postings,
        )

    def scores(
        self, terms: Ragged, term_scores: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Sum `term_scores` per (document, query), yielding a document slice and score matrix for each batch."""
        fan_out = self.askers.sizes[terms.values]
        for doc_slice in slice_by_weight(
            terms.sums(fan_out) + len(self.item_ids), _SCORES_PER_BATCH
        ):
            term_slice = slice(
                terms.bounds[doc_slice.start], terms.bounds[doc_slice.stop]
            )
            query_indices = self.askers.values[
                ragged_ranges(
                    self.askers.bounds[terms.values[term_slice]], fan_out[term_slice]
                ).values
            ]
            row_offsets = np.repeat(
                (terms.owners[term_slice] - doc_slice.start) * len(self.item_ids),
                fan_out[term_slice],
            )
            scores = np.zeros(
                (doc_slice.stop - doc_slice.start, len(self.item_ids)), np.int64
            )
            np.add.at(
                scores.ravel(),
                row_offsets + query_indices,
                np.repeat(term_scores[term_slice], fan_out[term_slice]),
            )
            yield doc_slice, scores


@dataclass(frozen=True)
class _Bm25Weighting:
    """Computes each term's contribution to a document's BM25 score from corpus statistics."""

    weights: np.ndarray
    n_documents: int
    n_terms: int
    k1_tenths: int
    b_percent: int

    def gains(self, counts: TermCounts) -> np.ndarray:
        # Use Python ints because the intermediate product can overflow int64 even when the quotient fits.
        scale = self.b_percent * self.n_documents
        total = max(self.n_terms, 1)
        norms = (
            100
            - self.b_percent
            + np.array([scale * length // total for length in counts.lengths.tolist()])
        )
        saturation = self.k1_tenths * norms[counts.terms.owners]
        return self.weights[counts.terms.values] * (
            10**9 * counts.frequencies // (1000 * counts.frequencies + saturation)
        )


def search_documents(
    docs: DataFrame,
    queries: DataFrame,
    top: int = 10,
    k1_tenths: int = 8,
    b_percent: int = 90,
    block_bytes: int = 16_000_000,
) -> DataFrame:
    """Return the `top` positive-scoring documents (`rank`, `doc_id`, `score`) for each query (`item_id`, `text`).

    Terms are runs of ASCII alphanumeric or non-ASCII characters, with A-Z lowercased.
    Ranks start at 1, and ties are broken by ascending `doc_id`.

    Queries are processed in blocks of about `block_bytes` of terms (roughly 50,000 paragraphs by default).
    Each block requires two corpus scans, and its automaton is released before the next is built.

    Null or empty texts have no terms, so they are excluded from the document count and match nothing.
    Texts are never truncated. Queries with the same ID are merged, and those with a null ID are dropped.
    Rows in `docs` are counted and ranked separately even if their IDs are duplicated. Rows with a null
    ID contribute to corpus statistics but are never returned. Other columns are ignored. The result is
    empty if either input is empty.
    """
    if top < 1 or k1_tenths < 0 or not 0 <= b_percent <= 100:
        raise ValueError(
            "top must be positive, k1_tenths at least 0, and b_percent between 0 and 100"
        )
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text"))
    with Workspace() as workspace:
        hits = [
            empty_dataframe(spark, "item_id long, rank int, doc_id long, score long")
        ]
        for block in iter_query_blocks(
            workspace.store(_extract_query_terms(queries)),
            "item_id",
            F.col("bytes"),
            block_bytes,
        ):
            with lent(spark, indexed_queries := _Queries.of(block)) as queries_bc:
                weighting = _Bm25Weighting(
                    *_compute_corpus_stats(
                        texts, queries_bc, len(indexed_queries.askers)
                    ),
                    k1_tenths,
                    b_percent,
                )
                with lent(spark, weighting) as weighting_bc:
                    hits.append(
                        workspace.store(
                            _find_top_hits(texts, queries_bc, weighting_bc, top)
                        )
                    )
        return workspace.result(union_all(hits))


def _extract_query_terms(queries: DataFrame) -> DataFrame:
    terms = F.regexp_extract_all(
        F.translate(text_or_empty(), ascii_uppercase, ascii_lowercase), F.lit(_TERM), 0
    )
    query_terms = (
        queries.select(F.col("item_id").cast("long"), F.explode(terms).alias("term"))
        .dropna()
        .distinct()
    )
    term = F.col("term").cast("binary")
    return query_terms.groupBy("item_id").agg(
        F.collect_list(term).alias("terms"), F.sum(F.length(term) + 4).alias("bytes")
    )


def _compute_corpus_stats(
    texts: DataFrame, queries_bc: Broadcast, vocab_size: int
) -> tuple[np.ndarray, int, int]:
    """Return the IDF weight of each query term, the number of documents with any term, and the total term count."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(vocab_size + 2, np.int64)
        for batch in iter_batch_slices(batches, "text"):
            counts = queries_bc.value.automaton.count(batch["text"].to_pylist())
            np.add.at(totals, counts.terms.values, 1)
            totals[[_ALL_DOCUMENTS, _ALL_TERMS]] += (
                np.count_nonzero(counts.lengths),
                counts.lengths.sum(),
            )
        yield pa.record_batch(
            {"term": np.flatnonzero(totals), "total": totals[totals > 0]}
        )

    aggregated = (
        texts.select("text")
        .mapInArrow(count_partition, "term long, total long")
        .groupBy("term")
        .sum("total")
        .toArrow()
    )
    totals = np.zeros(vocab_size + 2, np.int64)
    totals[aggregated[0].to_numpy()] = aggregated[1].to_numpy()
    *doc_freqs, n_documents, n_terms = totals.tolist()
    idf_weights = [
        math.floor(1000 * math.log((2 * n_documents + 2) / (2 * doc_freq + 1)))
        for doc_freq in doc_freqs
    ]
    return np.array(idf_weights), n_documents, n_terms


def _find_top_hits(
    texts: DataFrame, queries_bc: Broadcast, weighting_bc: Broadcast, top: int
) -> DataFrame:
    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = queries_bc.value
        accumulator = TopKAccumulator(len(block.item_ids), top)
        for batch in iter_batch_slices(batches, "text"):
            counts = block.automaton.count(batch["text"].to_pylist())
            for doc_slice, scores in block.scores(
                counts.terms, weighting_bc.value.gains(counts)
            ):
                rows, query_indices = np.nonzero(
                    scores >= np.maximum(accumulator.bars, 1)
                )
                accumulator.offer(
                    query_indices,
                    scores[rows, query_indices],
                    batch["doc_id"].to_numpy()[doc_slice][rows],
                )
        query_indices, scores, doc_ids = accumulator.entries()
        yield pa.record_batch(
            {
                "item_id": block.item_ids[query_indices],
                "doc_id": doc_ids,
                "score": scores,
            }
        )

    candidates = texts.where(F.col("doc_id").isNotNull()).mapInArrow(
        score_partition, "item_id long, doc_id long, score long"
    )
    return top_k_per_group(candidates, ["item_id"], "score", "doc_id", top)
