"""Score toxicity with two Kneser-Ney bigram models, one fitted on toxic and one on ordinary documents.

    P(token | context, class) = own(context, token, class) + rest(context, class) * P(token | class)
    P(token | class)          = own(token, class)          + rest(class)          * shared(token)

An `own` term is a discounted count over its total, and `rest` is the backoff weight that normalizes
the distribution. An n-gram contributes only one occurrence to the next lower order, its continuation count.

Most of a toxic document is ordinary language. If each class kept separate counts for all of it,
sampling noise would outweigh the few informative words. So an n-gram retains only a fraction of its
counts, its *trust*: the posterior probability that it is a toxicity marker, given its document frequency
in each class. As in Siivola et al., "On growing and pruning Kneser-Ney smoothed n-gram models" (2007),
the remainder moves in full to the lower order, and ultimately to a distribution shared by both classes.
With a trust of 1 everywhere, these are standard interpolated Kneser-Ney models.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stonetrade.distributed.joins import join_lookup
from stonetrade.llm.kernels import words
from stonetrade.llm.kernels.arrays import Ragged, list_array, struct_array
from stonetrade.llm.near_duplicates import find_near_duplicates
from stonetrade.llm.support.batches import (
    apply_kernel,
    iter_batch_slices,
    ship_package_to_executors,
)
from stonetrade.llm.support.documents import (
    KEY,
    binary_labels,
    key_columns,
    temp_column_name,
    text_bytes,
    join_texts,
    with_derived_columns,
    join_findings,
)
from stonetrade.llm.support.groups import with_group_totals
from stonetrade.llm.support.key_filters import build_key_filter
from stonetrade.llm.support.searching import lent
from stonetrade.llm.support.workspace import Workspace

# Tokens are hashed into this many ids, which bounds the size of every table except the bigram table.
VOCABULARY_SIZE = 1 << 18
# The token that ends every text and is the context of its first word.
BOUNDARY_TOKEN_ID = 0
# Class names, indexed by label.
CLASSES = ("ordinary", "toxic")

# Longer words are split into a stem token and a suffix token, so that inflected forms share counts.
_STEM_BYTES = 5
# An n-gram is encoded as `context * VOCABULARY_SIZE + token`. Unigrams use this sentinel context.
_ANY_CONTEXT = VOCABULARY_SIZE
_COUNT_SLICE_BYTES = 1 << 21
# Near duplicates are detected on word bigrams, since those are the counts they would inflate.
_DEDUP_SHINGLE_WORDS = 2


@dataclass(frozen=True)
class ShrinkagePrior:
    """Prior on the fractions of tokens and bigrams that are toxicity markers.

    A marker is `lift` times more frequent in toxic documents. Bigrams with trust below `least_trust`
    are pruned and back off entirely, which limits the bigram table to a small fraction of those in the
    corpus. With `needs_two_texts`, n-grams seen in only one text also back off, to avoid memorizing it.
    """

    marked_tokens: float = 0.003
    marked_bigrams: float = 0.0001
    lift: float = 100.0
    least_trust: float = 0.01
    needs_two_texts: bool = True

    def trust(self, is_unigram: Column, toxic_fraction: float) -> Column:
        """Return the posterior probability that an n-gram is a marker, given `ordinary_documents` and `toxic_documents`."""
        if not 0 < toxic_fraction < 1:
            return F.lit(0.0)
        toxic_docs = F.col("toxic_documents")
        total_docs = F.col("toxic_documents") + F.col("ordinary_documents")
        log_bayes_factor = toxic_docs * math.log(self.lift) - total_docs * math.log1p(
            (self.lift - 1) * toxic_fraction
        )
        prior = F.when(is_unigram, self.marked_tokens).otherwise(self.marked_bigrams)
        posterior = prior / (
            prior + (1 - prior) * F.exp(F.least(-log_bayes_factor, F.lit(700.0)))
        )
        support_weight = F.least(F.greatest(total_docs - 1, F.lit(0.0)), F.lit(1.0))
        return posterior * support_weight if self.needs_two_texts else posterior


@dataclass(frozen=True)
class TokenTables:
    """Arrays indexed by class and token id: P(token | class), and the token's backoff weight (`rest`) and count as a context."""

    probability: np.ndarray
    rest: np.ndarray
    count: np.ndarray

    def gains(self, bigrams: pa.Table | pa.RecordBatch) -> np.ndarray:
        """Return the log-likelihood gain over the backoff estimate, per class and bigram."""
        contexts, tokens = np.divmod(bigrams["ngram"].to_numpy(), VOCABULARY_SIZE)
        counts = np.stack([bigrams[name].to_numpy() for name in CLASSES])
        return np.log1p(
            _safe_divide(
                counts,
                self.count[:, contexts]
                * self.rest[:, contexts]
                * self.probability[:, tokens],
            )
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model. `bigrams` has one row per retained `ngram`, with its discounted count in each class."""

    tokens: TokenTables
    bigrams: DataFrame
    prior_log_odds: float
    mean_tokens: float


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    discount: float = 0.75,
    shrinkage: ShrinkagePrior = ShrinkagePrior(),
    copy_threshold: float | None = 0.8,
) -> ToxicityModel:
    """Fit both models on the full text of all documents that `labels` marks as 0 or 1 in `label_col`.

    Every labelled text is used, but texts with the same label in a near-duplicate cluster share a
    total weight of 1. Otherwise every phrase of a heavily duplicated text would look like a marker of
    its label. Duplicates are verified on their full sets of word bigrams, at a Jaccard similarity of
    at least `copy_threshold`. If it is None, every text has weight 1.

    Labels that are null, conflict with another row or have no matching document are ignored. With
    fewer than two classes, including on empty input, the two models are identical.
    """
    if not 0 < discount < 1:
        raise ValueError("the discount must lie between 0 and 1")
    with Workspace() as workspace:
        labelled = workspace.store(binary_labels(labels, label_col))
        examples = _downweight_duplicates(
            workspace.store(join_texts(labelled, docs)),
            labelled,
            copy_threshold,
            workspace,
        )
        class_sizes = dict(examples.groupBy("label").sum("weight").collect())
        n_ordinary = class_sizes.get(0, 0)
        n_toxic = class_sizes.get(1, 0)
        is_unigram = F.col("ngram") >= _ANY_CONTEXT * VOCABULARY_SIZE
        trust = shrinkage.trust(
            is_unigram, n_toxic / (n_ordinary + n_toxic or 1)
        ).alias("trust")
        ngram_counts = _count_ngrams(examples).select("ngram", *CLASSES, trust)
        retained = workspace.store(
            ngram_counts.where(is_unigram | (F.col("trust") >= shrinkage.least_trust))
        )
        tokens = _build_token_tables(
            retained.where(is_unigram), retained.where(~is_unigram), discount
        )
        bigrams = workspace.result(
            retained.where(~is_unigram).select(
                "ngram", *(_discounted_count(name, discount) for name in CLASSES)
            )
        )
    mean_tokens = float(tokens.count.sum()) / (n_ordinary + n_toxic or 1)
    return ToxicityModel(
        tokens, bigrams, math.log((n_toxic + 0.5) / (n_ordinary + 1)), mean_tokens
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, broadcast_rows: int = 2_000_000
) -> DataFrame:
    """Add `ordinary_log_likelihood`, `toxic_log_likelihood` and `toxicity` to every row of `docs`.

    The log-likelihoods are averaged over all tokens of the `text`. `toxicity` is the probability that
    an average-length document with that per-token difference is toxic, so it is independent of length.

    A table of up to `broadcast_rows` bigrams is broadcast, which avoids a shuffle. A larger table stays
    distributed: an extra scan extracts the bigrams of each text that may be in it, and these are joined.

    A null or empty text consists of only the boundary token, and long texts are never truncated. Scores
    do not depend on ids. Existing columns with the output names are overwritten. Empty input gives empty output.
    """
    use_broadcast = model.bigrams.count() <= broadcast_rows
    local_bigrams = (
        (model.bigrams if use_broadcast else model.bigrams.limit(0))
        .toArrow()
        .sort_by("ngram")
    )
    backoff_log_probs = np.log(model.tokens.rest * model.tokens.probability)
    tables = (
        backoff_log_probs,
        local_bigrams["ngram"].to_numpy(),
        model.tokens.gains(local_bigrams),
    )
    broadcast = docs.sparkSession.sparkContext.broadcast(tables)
    schema = "struct<n_tokens: long, ordinary: double, toxic: double>"
    sums = apply_kernel(
        docs.sparkSession,
        lambda texts: _log_likelihoods(texts, *broadcast.value),
        text_bytes(),
        schema,
    )
    gains_col = temp_column_name(docs)

    def build_score_columns(stats: Column) -> dict[str, Column]:
        totals = (
            (
                stats[name]
                if use_broadcast
                else stats[name] + F.zeroifnull(F.col(gains_col)[name])
            )
            for name in CLASSES
        )
        ordinary, toxic = (total / stats["n_tokens"] for total in totals)
        toxicity = 1 / (
            1 + F.exp((ordinary - toxic) * model.mean_tokens - model.prior_log_odds)
        )
        return {
            "ordinary_log_likelihood": ordinary,
            "toxic_log_likelihood": toxic,
            "toxicity": toxicity,
        }

    if not use_broadcast:
        docs = join_findings(
            docs, _join_bigram_gains(docs, model), lambda gains: {gains_col: gains}
        )
    return with_derived_columns(docs, sums, build_score_columns).drop(gains_col)


def token_ids(texts: list[bytes]) -> Ragged:
    """Return the stem and suffix token ids of each text's words, followed by `BOUNDARY_TOKEN_ID`."""
    tokenized = words.tokenize_normalized(texts)
    stem_ends = np.minimum(tokenized.starts + _STEM_BYTES, tokenized.ends)
    starts = np.column_stack([tokenized.starts, stem_ends]).ravel()
    ends = np.column_stack([stem_ends, tokenized.ends]).ravel()
    non_empty = np.flatnonzero(starts < ends)
    hashes = words.Words(
        tokenized.data, starts[non_empty], ends[non_empty], tokenized.origins
    ).hashes
    # Suffixes are at odd indices, and get a different id from a word with the same letters.
    ids = ((hashes.values >> np.uint64(32)).view(np.int64) + (non_empty & 1)) % (
        VOCABULARY_SIZE - 1
    ) + 1
    return Ragged(
        np.insert(ids, hashes.bounds[1:], BOUNDARY_TOKEN_ID),
        hashes.bounds + np.arange(len(hashes) + 1),
    )


def _downweight_duplicates(
    examples: DataFrame,
    labelled: DataFrame,
    threshold: float | None,
    workspace: Workspace,
) -> DataFrame:
    if threshold is None:
        return examples.withColumn("weight", F.lit(1.0))
    clusters = find_near_duplicates(examples, _DEDUP_SHINGLE_WORDS, threshold).join(
        labelled, "doc_id"
    )
    members = clusters.select(*KEY, F.struct("component_id", "label").alias("group"))
    with_counts = with_group_totals(
        members, "group", "doc_id", {"copies": F.count("*")}, F.count("*") > 1
    )
    duplicates = workspace.store(with_counts.select(*KEY, "copies").distinct())
    return join_findings(
        examples,
        duplicates,
        lambda duplicate: {"weight": 1 / F.coalesce(duplicate["copies"], F.lit(1))},
    )


def _count_ngrams(examples: DataFrame) -> DataFrame:
    """Compute each `ngram`'s weighted occurrence count (`<class>`) and document frequency (`<class>_documents`)."""
    ship_package_to_executors(examples.sparkSession)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_batch_slices(batches, "text", _COUNT_SLICE_BYTES):
            ids = token_ids(batch["text"].to_pylist())
            for contexts in (_ANY_CONTEXT, np.roll(ids.values, 1)):
                labelled = (contexts * VOCABULARY_SIZE + ids.values) * len(
                    CLASSES
                ) + batch["label"].to_numpy()[ids.owners]
                yield _count_batch_ngrams(
                    Ragged(labelled, ids.bounds), batch["weight"].to_numpy()
                )

    texts = examples.select("label", "weight", text_bytes().alias("text"))
    partial_counts = texts.mapInArrow(
        count_partition, "ngram long, label long, occurrences double, documents double"
    )
    totals = [
        F.sum(F.when(F.col("label") == label, F.col(source)).otherwise(0)).alias(
            name + suffix
        )
        for label, name in enumerate(CLASSES)
        for source, suffix in (("occurrences", ""), ("documents", "_documents"))
    ]
    return partial_counts.groupBy("ngram").agg(*totals)


def _count_batch_ngrams(labelled_ngrams: Ragged, weights: np.ndarray) -> pa.RecordBatch:
    distinct, inverse = np.unique(labelled_ngrams.values, return_inverse=True)
    distinct_per_doc = Ragged(inverse, labelled_ngrams.bounds).distinct()
    ngrams, labels = np.divmod(distinct, len(CLASSES))
    occurrences = np.bincount(inverse, weights[labelled_ngrams.owners])
    doc_counts = np.bincount(distinct_per_doc.values, weights[distinct_per_doc.owners])
    return pa.record_batch(
        {
            "ngram": ngrams,
            "label": labels,
            "occurrences": occurrences,
            "documents": doc_counts,
        }
    )


def _build_token_tables(
    unigrams: DataFrame, bigrams: DataFrame, discount: float
) -> TokenTables:
    def to_discounted_probs(counts: np.ndarray) -> np.ndarray:
        return _safe_divide(
            counts - discount * np.minimum(counts, 1),
            counts.sum(axis=-1, keepdims=True),
        )

    token = F.col("ngram") % VOCABULARY_SIZE
    context = F.expr(f"ngram div {VOCABULARY_SIZE}")
    count, (trust,) = np.split(
        _sum_by_token_id(unigrams, token, [*map(F.col, CLASSES), F.col("trust")]),
        [len(CLASSES)],
    )
    bigram_mass = _sum_by_token_id(
        bigrams, context, [_discounted_count(name, discount) for name in CLASSES]
    )
    continuations = count - _sum_by_token_id(
        bigrams, token, [_discounted_count(name, 1) for name in CLASSES]
    )
    p_class = trust * to_discounted_probs(continuations)
    p_shared = to_discounted_probs(
        (continuations - trust * np.maximum(continuations - 1, 0)).sum(axis=0)
    )
    p_shared += (1 - p_shared.sum()) / VOCABULARY_SIZE
    return TokenTables(
        p_class + (1 - p_class.sum(axis=1, keepdims=True)) * p_shared,
        1 - _safe_divide(bigram_mass, count),
        count,
    )


def _sum_by_token_id(df: DataFrame, token: Column, values: list[Column]) -> np.ndarray:
    """Sum `values` by token id into a dense array with one row per value."""
    sums = (F.sum(value).alias(f"sum{i}") for i, value in enumerate(values))
    ids, *columns = (
        df.groupBy(token.cast("int").alias("id")).agg(*sums).toArrow().columns
    )
    table = np.zeros((len(values), VOCABULARY_SIZE))
    table[:, ids.to_numpy()] = [column.to_numpy() for column in columns]
    return table


def _discounted_count(count_col: str, discount: float) -> Column:
    """Discount a count and scale it by `trust`. Counts below 1, from downweighted duplicates, are discounted proportionally."""
    return (
        F.col("trust") * (F.col(count_col) - discount * F.least(count_col, F.lit(1.0)))
    ).alias(count_col)


def _safe_divide(numerators: np.ndarray, denominators: np.ndarray) -> np.ndarray:
    return numerators / np.where(denominators > 0, denominators, 1)


def _bigrams(ids: Ragged) -> Ragged:
    return Ragged(np.roll(ids.values, 1) * VOCABULARY_SIZE + ids.values, ids.bounds)


def _log_likelihoods(
    texts: pa.Array,
    backoff_log_probs: np.ndarray,
    ngrams: np.ndarray,
    gains: np.ndarray,
) -> pa.Array:
    """Return each text's token count and total log-likelihood per class.

    Every token also occurs once as a context, so `backoff_log_probs` combines both terms in one table.
    """
    ids = token_ids(texts.to_pylist())
    text_bigrams = _bigrams(ids).values
    indices = np.searchsorted(ngrams, text_bigrams)
    matches = (
        np.flatnonzero(ngrams.take(indices, mode="clip") == text_bigrams)
        if len(ngrams)
        else indices[:0]
    )
    log_probs = backoff_log_probs.take(ids.values, axis=1)
    log_probs[:, matches] += gains[:, indices[matches]]
    return struct_array(
        n_tokens=ids.sizes,
        **dict(zip(CLASSES, np.add.reduceat(log_probs, ids.bounds[:-1], axis=1))),
    )


def _join_bigram_gains(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Join each text's bigrams to the model and sum their log-likelihood gains per `KEY` and class."""
    spark = docs.sparkSession
    with Workspace() as workspace, lent(
        spark, (model.tokens, build_key_filter(model.bigrams, "ngram"))
    ) as broadcast:

        def compute_gains(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            tokens, _ = broadcast.value
            return (
                pa.record_batch(
                    [batch["ngram"], *tokens.gains(batch)], ["ngram", *CLASSES]
                )
                for batch in batches
            )

        def prefilter_bigrams(texts: pa.Array) -> pa.Array:
            (_, key_filter), bigrams = broadcast.value, _bigrams(
                token_ids(texts.to_pylist())
            )
            candidates = bigrams.where(key_filter.may_hold(bigrams.values))
            return list_array(candidates.bounds, candidates.values)

        gains = workspace.store(
            model.bigrams.mapInArrow(compute_gains, model.bigrams.schema)
        )
        doc_bigrams = docs.select(
            *key_columns(),
            apply_kernel(spark, prefilter_bigrams, text_bytes(), "array<long>").alias(
                "ngrams"
            ),
        )
        occurrences = workspace.store(
            doc_bigrams.where(F.size("ngrams") > 0).distinct()
        ).withColumn("ngram", F.explode("ngrams"))
        matched = join_lookup(occurrences.drop("ngrams"), gains, ["ngram"], "inner")
        return workspace.result(
            matched.groupBy(*KEY).agg(*(F.sum(name).alias(name) for name in CLASSES))
        )
