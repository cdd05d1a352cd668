"""Quality filtering by weak supervision, using only built-in DataFrame functions.

Each rule is a labeling function that votes for or against a document, or abstains. Rule accuracies
are estimated without labels from rule agreement across the corpus, as in Ratner et al., "Data
programming" (2016). Documents are then classified by a weighted vote, so a single weak rule cannot
reject a document that the other rules accept.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stonetrade.functions.shaping import let
from stonetrade.llm.support.documents import key_columns, text_or_empty
from stonetrade.storage.scratch import materialize

# The most common function words in English, German, French, Spanish and Portuguese, one language per line.
STOP_WORDS = """
    the of and to a in is that it for with as was on by are be this have from
    der die das und zu den von mit ist des sich auf für nicht ein eine im dem
    le la les de et un une du en que qui est dans pour par au sur pas avec
    el los las y del se por con no una es al para su lo
    o os do da em um uma com não
""".split()

# The prior for each rule is equivalent to seven correct votes out of ten.
_PRIOR_ACCURACY, _PRIOR_VOTES = 0.7, 10
# Clip accuracies so that a rule's vote is never inverted or treated as certain.
_LEAST_ACCURACY, _MOST_ACCURACY = 0.5, 0.99
_MAX_ITERATIONS, _TOLERANCE = 1000, 1e-9


@dataclass(frozen=True)
class QualityRule:
    """A labeling function on text metrics: votes -1 if the SQL condition `bad` holds, else 1 if `good` holds, else 0."""

    name: str
    bad: str
    good: str = "false"

    def vote(self) -> Column:
        return F.expr(
            f"CASE WHEN {self.bad} THEN -1 WHEN {self.good} THEN 1 ELSE 0 END"
        )


QUALITY_RULES = (
    QualityRule(
        "function_words",
        bad="n_words >= 30 AND n_stop_words < 0.04 * n_words",
        good="n_stop_words > 0.12 * n_words",
    ),
    QualityRule(
        "plain_words",
        bad="n_odd_words > 0.25 * n_words",
        good="n_odd_words < 0.1 * n_words",
    ),
    QualityRule(
        "finished_lines",
        bad="n_finished_lines < 0.2 * n_lines",
        good="n_finished_lines > 0.8 * n_lines",
    ),
    QualityRule("symbols", bad="n_symbols > 0.15 * n_words"),
    QualityRule("capitals", bad="n_capitals > 0.3 * word_chars"),
    QualityRule("exclamations", bad="n_exclamations > 0.25 * n_words"),
    QualityRule(
        "word_length", bad="word_chars < 2.5 * n_words OR word_chars > 12 * n_words"
    ),
    QualityRule("repeated_lines", bad="n_dup_lines > 0.3 * n_lines"),
    QualityRule("repeated_phrases", bad="n_repeat_words > 0.35 * n_words"),
    QualityRule(
        "narrow_vocabulary",
        bad="n_words >= 30 AND n_distinct_words < 2 * sqrt(n_words)",
    ),
    QualityRule("teaser_lines", bad="n_teaser_lines > 0.5 * n_lines"),
)


@dataclass(frozen=True)
class LabelModel:
    """A generative label model with a prior probability that a document is good and an accuracy for each rule."""

    prior: float
    accuracies: tuple[float, ...]

    @classmethod
    def fit(
        cls, vote_counts: Mapping[tuple[int, ...], int], n_rules: int
    ) -> "LabelModel":
        """Fit the model by expectation-maximization, given the document count for each combination of votes."""
        model = cls(_PRIOR_ACCURACY, (_PRIOR_ACCURACY,) * n_rules)
        for _ in range(_MAX_ITERATIONS):
            model, previous = model._improved(vote_counts), model
            if (
                math.dist(
                    (model.prior, *model.accuracies),
                    (previous.prior, *previous.accuracies),
                )
                < _TOLERANCE
            ):
                break
        return model

    def log_odds(self, votes: Sequence[int] | Column) -> float | Column:
        """Return the log-odds that a document is good, assuming its `votes` are independent given its quality."""
        return sum(
            (votes[i] * _logit(accuracy) for i, accuracy in enumerate(self.accuracies)),
            _logit(self.prior),
        )

    def _improved(self, vote_counts: Mapping[tuple[int, ...], int]) -> "LabelModel":
        posteriors = [
            (votes, count, 1 / (1 + math.exp(-self.log_odds(votes))))
            for votes, count in vote_counts.items()
        ]
        accuracies = [
            _smoothed_mean(
                [
                    (count, p_good if votes[i] > 0 else 1 - p_good)
                    for votes, count, p_good in posteriors
                    if votes[i]
                ]
            )
            for i in range(len(self.accuracies))
        ]
        prior = _smoothed_mean([(count, p_good) for _, count, p_good in posteriors])
        return LabelModel(
            prior,
            tuple(
                min(max(accuracy, _LEAST_ACCURACY), _MOST_ACCURACY)
                for accuracy in accuracies
            ),
        )


def assess_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    min_probability: float = 0.5,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    carry: Sequence[Column] = (),
) -> tuple[DataFrame, LabelModel]:
    """Fit a label model on all of `docs` and return one assessment per input row, along with the model.

    Each row has `doc_id`, `text_hash`, the passthrough columns in `carry`, the `text_metrics`, the
    rules' `votes`, the posterior `quality_probability` and two flags. `base_failed` marks text that
    fails a hard filter regardless of votes: fewer than `min_words` words, or more than
    `max_repeat_percent` of its words in repeated phrases. `kept` marks the remaining rows with a
    probability of at least `min_probability`.

    Null or blank text has no words and fails. IDs are not used, so they may be null or duplicated,
    and duplicate rows each count toward the fit. Text is never truncated, so a document's words must
    fit in one task's memory. Empty input returns an empty DataFrame and the initial model.
    """
    metrics_df = docs.select(
        *key_columns(), *carry, text_metrics(text_or_empty()).alias("measures")
    )
    votes = F.array(*(rule.vote() for rule in rules)).cast("array<int>")
    votes_df = materialize(
        metrics_df.select("*", "measures.*").drop("measures")
    ).withColumn("votes", votes)
    # This collects at most 3 ** len(rules) rows, regardless of the number of documents.
    vote_counts = sorted(
        (tuple(row.votes), row["count"])
        for row in votes_df.groupBy("votes").count().collect()
    )
    model = LabelModel.fit(dict(vote_counts), len(rules))
    probability = 1 / (1 + F.exp(-F.lit(model.log_odds(F.col("votes")))))
    base_failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")
    )
    is_kept = ~base_failed & (probability >= min_probability)
    return (
        votes_df.withColumns(
            {
                "quality_probability": probability,
                "base_failed": base_failed,
                "kept": is_kept,
            }
        ),
        model,
    )


def drop_low_quality(docs: DataFrame, **options: object) -> DataFrame:
    """Return the rows that `assess_quality` keeps, unchanged. Rows are stored with their metrics to avoid a shuffle."""
    assessed_df, _ = assess_quality(docs, carry=[F.struct("*").alias("row")], **options)
    return assessed_df.where("kept").select("row.*")


def text_metrics(text: Column) -> Column:
    """Return a struct of counts for the full text, splitting words on ASCII whitespace and ignoring blank lines.

    `n_dup_lines` counts lines that duplicate an earlier line. `n_repeat_words` counts words covered
    by a trigram that occurs more than once. `n_odd_words` counts words containing a digit, an ASCII
    symbol or "!!". `n_teaser_lines` counts lines that start with a bullet or end with an ellipsis.
    """

    def build_metrics(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": _count_matches(text, r"[#*$%&|<>]"),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_distinct_words": F.size(F.array_distinct(words)),
            "n_stop_words": F.size(F.filter(words, lambda word: word.isin(STOP_WORDS))),
            "n_odd_words": _count_matches(
                text, r"([\d#$%&*+/<=>@\[\]\\^_`{|}~]|!!)\S*"
            ),
            "n_capitals": _count_matches(text, r"\p{Lu}"),
            "n_exclamations": F.octet_length(text)
            - F.octet_length(F.replace(text, F.lit("!"))),
            "n_lines": F.size(lines),
            "n_finished_lines": F.size(F.filter(lines, _has_terminal_punctuation)),
            "n_teaser_lines": F.size(F.filter(lines, _has_bullet_or_ellipsis)),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    all_words = F.array_remove(F.split(text, r"\s"), "")
    all_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    return let(
        all_words,
        lambda words: let(all_lines, lambda lines: build_metrics(words, lines)),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count words covered by repeated trigrams. Sorting makes duplicates adjacent, so this runs in O(n log n)."""
    n_trigrams = F.size(words) - 2
    shifted = [
        F.slice(words, start, n_trigrams).alias(name)
        for start, name in enumerate("abc", 1)
    ]
    trigrams = F.sort_array(
        F.arrays_zip(*shifted, F.sequence(F.lit(1), n_trigrams).alias("start"))
    )

    def find_duplicate_starts(sorted_trigrams: Column) -> Column:
        def equals_previous(trigram: Column, i: Column) -> Column:
            previous = F.get(sorted_trigrams, i - 1)
            return (
                (trigram["c"] == previous["c"])
                & (trigram["b"] == previous["b"])
                & (trigram["a"] == previous["a"])
            )

        def get_pair_starts(trigram: Column, i: Column) -> Column:
            return F.when(
                equals_previous(trigram, i),
                F.array(trigram["start"], F.get(sorted_trigrams, i - 1)["start"]),
            )

        return F.sort_array(
            F.flatten(F.array_compact(F.transform(sorted_trigrams, get_pair_starts)))
        )

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = F.transform(
            starts, lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(3))
        )
        return F.aggregate(new_word_counts, F.lit(0), lambda acc, x: acc + x)

    return F.when(
        n_trigrams > 1, let(let(trigrams, find_duplicate_starts), count_covered_words)
    ).otherwise(0)


def _count_matches(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern))


def _line_suffix(line: Column) -> Column:
    return F.substring(F.rtrim(line), -6, 6)


def _has_terminal_punctuation(line: Column) -> Column:
    return _line_suffix(line).rlike(r"[.!?。][\"'”’»)]*\s*$")


def _has_bullet_or_ellipsis(line: Column) -> Column:
    return F.substring(F.ltrim(line), 1, 2).rlike(r"^[-*•·]\s") | _line_suffix(
        line
    ).rlike(r"(\.\.\.|…)\s*$")


def _smoothed_mean(observations: Sequence[tuple[int, float]]) -> float:
    """Return the weighted mean of (count, probability) pairs, shrunk toward the prior when counts are small."""
    expected = (
        sum(count * probability for count, probability in observations)
        + _PRIOR_ACCURACY * _PRIOR_VOTES
    )
    return expected / (sum(count for count, _ in observations) + _PRIOR_VOTES)


def _logit(probability: float) -> float:
    return math.log(probability / (1 - probability))
