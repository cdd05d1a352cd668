"""Detect documents that contain exact or near-exact copies of benchmark items.

1. Embed item windows with CGK random walks (`kernels/cgk.py`) and write the sampled keys to an index table.
2. Scan the corpus once to embed all windows and store the candidates: texts with a key that passes the index's Bloom filter.
3. Join those keys with the index to find which items may occur in each candidate, and where.
4. Verify each candidate position using the exact edit distance.

The benchmark is never collected or broadcast in full, so a larger benchmark needs no extra corpus scans.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stonetrade.distributed.joins import join_lookup
from stonetrade.llm.kernels import cgk, words
from stonetrade.llm.kernels.arrays import (
    Ragged,
    binary_array,
    binary_parts,
    list_array,
    struct_array,
)
from stonetrade.llm.kernels.key_filter import BloomFilter
from stonetrade.llm.support.batches import apply_kernel, iter_batch_slices
from stonetrade.llm.support.documents import (
    KEY,
    key_columns,
    temp_column_name,
    text_bytes,
    join_findings,
)
from stonetrade.llm.support.key_filters import MAX_FILTER_BYTES, build_key_filter
from stonetrade.llm.support.searching import lent
from stonetrade.llm.support.workspace import Workspace

# Texts are represented as sequences of 64-bit word hashes.
_WORD_BYTES = 8
# Candidate start positions of an item are verified together if they fall in the same segment of this many words.
_WORDS_PER_SEGMENT = 512


def locate_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    edit_rate: float = 0.15,
    recall: float = 0.99,
    min_words: int = 4,
    filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Return `doc_id`, `text_hash` and `leaks` for each document that contains `benchmark` items (`item_id`, `text`).

    A document contains an item if the word-level edit distance (insertions, deletions and substitutions)
    between the item and some span is at most `edit_rate` times the item's length. Case and punctuation are
    ignored, and in scripts without spaces each character is a word. Each leak has the `item_id`, the minimum
    number of `edits`, and the 0-based `first_word` and `last_word` of the earliest span with that minimum.

    Items of any length are searched. Very short items can match clean text by chance, so a leak is only
    `conclusive` if its item has at least `min_words` words or covers the whole text. Leaks are sorted by item.

    Enough random walks are used to find a passage at the edit limit with probability `recall`; exact
    matches are always found. Tasks receive two Bloom filters of at most `filter_bytes` each. If the
    benchmark saturates them, more keys reach the join, but the result is the same.

    Items with a null id or no words are ignored, and duplicate items count once. Null or empty text has
    no leaks, and texts of any length are searched in full. If either input is empty, the result is empty.
    """
    if not (0 <= edit_rate < 1 and 0 < recall < 1):
        raise ValueError("edit_rate and recall must be fractions below 1")
    with Workspace() as workspace:
        items = workspace.store(_prepare_benchmark_items(benchmark, edit_rate))
        passages = workspace.store(items.drop("item_id").distinct())
        schemes = _build_window_schemes(passages, recall)
        index = workspace.store(_build_passage_index(passages, schemes))
        bloom_filters = [
            build_key_filter(keys, "key", filter_bytes)
            for keys in (workspace.store(_extract_trigram_keys(passages)), index)
        ]
        candidates = _find_candidate_docs(docs, schemes, bloom_filters, workspace)
        matches = _verify_candidates(
            workspace.store(_find_candidate_segments(candidates, index)),
            candidates,
            passages,
        )
        is_conclusive = (
            F.col("n_words") >= F.least(F.lit(min_words), "text_words")
        ).alias("conclusive")
        leak = F.struct("item_id", "edits", "first_word", "last_word", is_conclusive)
        item_matches = join_lookup(
            matches, items.select("passage", "item_id", "n_words"), ["passage"], "inner"
        )
        return workspace.result(
            item_matches.groupBy(*KEY).agg(
                F.sort_array(F.collect_list(leak)).alias("leaks")
            )
        )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, column: str = "leaks", **options: float
) -> DataFrame:
    """Add or overwrite `column` in `docs` with each row's leaks from `locate_leaks`, or an empty array if none."""
    leaks = locate_leaks(docs, benchmark, **options)
    return join_findings(
        docs,
        leaks,
        lambda row: {column: F.coalesce(row["leaks"], F.array())},
        F.size("leaks"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Drop the rows of `docs` in which `locate_leaks` finds a conclusive leak. Other rows are unchanged."""
    leaks_col = temp_column_name(docs)
    return (
        find_leaks(docs, benchmark, leaks_col, **options)
        .where(~F.array_contains(f"{leaks_col}.conclusive", True))
        .drop(leaks_col)
    )


def _prepare_benchmark_items(benchmark: DataFrame, edit_rate: float) -> DataFrame:
    """Tokenize and deduplicate the items. Items with the same word sequence share a `passage` id."""

    def tokenize_items(texts: pa.Array) -> pa.Array:
        hashes = words.tokenize_normalized(texts.to_pylist()).hashes
        return struct_array(
            words=binary_array(hashes),
            n_words=hashes.sizes,
            size=cgk.window_sizes(hashes.sizes),
        )

    return_schema = "struct<words: binary, n_words: long, size: long>"
    item = apply_kernel(
        benchmark.sparkSession, tokenize_items, text_bytes(), return_schema
    ).alias("item")
    items = (
        benchmark.select(F.col("item_id").cast("long"), item)
        .select("item_id", "item.*")
        .dropna()
    )
    max_edits = F.floor(F.col("n_words") * edit_rate + 1e-9)
    return (
        items.where("n_words > 0")
        .distinct()
        .withColumns({"passage": F.xxhash64("words"), "max_edits": max_edits})
    )


def _build_window_schemes(passages: DataFrame, recall: float) -> list[cgk.WindowScheme]:
    """Build one scheme per window size in use. At least one of a passage's n disjoint windows has at most 1/n of its edits."""
    edits_per_window = passages.groupBy("size").agg(
        F.max(F.expr("max_edits div (n_words div size)"))
    )
    return [
        cgk.WindowScheme.tuned(size, edits, recall)
        for size, edits in sorted(edits_per_window.collect())
    ]


def _build_passage_index(
    passages: DataFrame, schemes: Sequence[cgk.WindowScheme]
) -> DataFrame:
    def generate_index_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_batch_slices(batches, "words"):
            hashes, passage_ids = (
                _unpack_word_hashes(batch["words"]),
                batch["passage"].to_numpy(),
            )
            for row_indices, offsets, keys in (
                entries for scheme in schemes for entries in scheme.entries(hashes)
            ):
                yield pa.record_batch(
                    {
                        "key": keys.view(np.int64),
                        "passage": passage_ids[row_indices],
                        "offset": offsets,
                    }
                )

    return passages.select("passage", "words").mapInArrow(
        generate_index_entries, "key long, passage long, offset long"
    )


def _extract_trigram_keys(passages: DataFrame) -> DataFrame:
    def generate_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_batch_slices(batches, "words"):
            yield pa.record_batch(
                {
                    "key": cgk.trigram_keys(_unpack_word_hashes(batch["words"])).view(
                        np.int64
                    )
                }
            )

    return passages.select("words").mapInArrow(generate_keys, "key long")


def _find_candidate_docs(
    docs: DataFrame,
    schemes: Sequence[cgk.WindowScheme],
    bloom_filters: Sequence[BloomFilter],
    workspace: Workspace,
) -> DataFrame:
    """Scan the corpus once and return the `words` and `probes` of documents with at least one probe."""
    with lent(docs.sparkSession, bloom_filters) as filters_bc:

        def prefilter_batch(texts: pa.Array) -> pa.Array:
            hashes = words.tokenize_normalized(texts.to_pylist()).hashes
            row_indices, positions, keys = cgk.probes(
                hashes, schemes, *filters_bc.value
            )
            bounds = np.searchsorted(row_indices, np.arange(len(texts) + 1))
            candidate_words = hashes.where(np.repeat(np.diff(bounds) > 0, hashes.sizes))
            probes = list_array(bounds, struct_array(place=positions, key=keys))
            return struct_array(words=binary_array(candidate_words), probes=probes)

        return_schema = (
            "struct<words: binary, probes: array<struct<place: long, key: long>>>"
        )
        prefiltered = apply_kernel(
            docs.sparkSession, prefilter_batch, text_bytes(), return_schema
        ).alias("screened")
        return workspace.store(
            docs.select(*key_columns(), prefiltered)
            .select(*KEY, "screened.*")
            .where("size(probes) > 0")
        )


def _find_candidate_segments(candidates: DataFrame, index: DataFrame) -> DataFrame:
    """Return the `earliest` and `latest` start implied by matching window keys, per document, passage and segment."""
    hits = join_lookup(
        candidates.select(*KEY, F.inline("probes")), index, ["key"], "inner"
    )
    start = F.col("place") - F.col("offset")
    segments = hits.groupBy(
        *KEY,
        "passage",
        F.floor(F.greatest(start, F.lit(0)) / _WORDS_PER_SEGMENT).alias("stretch"),
    )
    return segments.agg(
        F.min(start).alias("earliest"),
        (F.max(start) + cgk.POSITION_STEP).alias("latest"),
    )


def _verify_candidates(
    segments: DataFrame, candidates: DataFrame, passages: DataFrame
) -> DataFrame:
    """Return `edits`, `first_word`, `last_word` and the document length `text_words` per verified document-passage match."""
    passthrough_cols = [*KEY, "passage", "text_words", "begin"]

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            match_args = (
                _unpack_word_hashes(batch["words"]),
                _unpack_word_hashes(batch["excerpt"]),
                batch["max_edits"].to_pylist(),
            )
            matches = pa.array(map(cgk.closest_run, *match_args), pa.list_(pa.int64()))
            yield batch.select(passthrough_cols).append_column("run", matches)

    padding = F.col("max_edits") + F.col("size")
    begin = F.greatest(F.col("earliest") - padding, F.lit(0))
    end = F.col("latest") + F.col("n_words") + padding
    excerpt = F.col("text").substr(
        (begin * _WORD_BYTES + 1).cast("int"), ((end - begin) * _WORD_BYTES).cast("int")
    )
    texts = candidates.select(
        F.struct(*KEY).alias("document"), F.col("words").alias("text")
    ).distinct()
    joined = join_lookup(segments, passages, ["passage"], "inner").join(
        texts, F.struct(*KEY) == F.col("document")
    )
    word_count = F.floor(F.length("text") / _WORD_BYTES)
    excerpts = joined.withColumns(
        {"text_words": word_count, "begin": begin, "excerpt": excerpt}
    )
    passthrough_schema = ", ".join(f"{name} long" for name in passthrough_cols)
    matches = excerpts.select(
        *passthrough_cols, "words", "excerpt", "max_edits"
    ).mapInArrow(verify_batches, f"{passthrough_schema}, run array<long>")
    best_match = F.expr(
        "min(struct(run[0] AS edits, begin + run[2] AS last_word, begin + run[1] AS first_word)) AS run"
    )
    return (
        matches.dropna(subset="run")
        .groupBy(*KEY, "passage", "text_words")
        .agg(best_match)
        .select("*", "run.*")
    )


def _unpack_word_hashes(packed: pa.Array) -> Ragged:
    hash_bytes = binary_parts(packed)
    return Ragged(hash_bytes.values.view(np.uint64), hash_bytes.bounds // _WORD_BYTES)
