"""License detection with priority-ordered signatures, using only built-in DataFrame functions and no shuffle."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stonetrade.functions.shaping import let
from stonetrade.llm.license_signatures import SIGNATURES, Signature
from stonetrade.llm.support.documents import text_or_empty, with_derived_columns

# In lowercased text, any non-alphanumeric ASCII character is a word delimiter.
_WORD_BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"
# The only non-ASCII character that lowercases to an ASCII letter.
_KELVIN_SIGN = "\N{KELVIN SIGN}"
_RULES_SCHEMA = "array<struct<priority: int, label: string, confidence: double, keywords: array<string>, regex: string>>"
_DETECTIONS_SCHEMA = (
    "array<struct<first_word: long, last_word: long, priority: int, label: string, confidence: double,"
    " suppressed: boolean>>"
)


def scan_licenses(
    docs: DataFrame, signatures: Sequence[Signature] = SIGNATURES
) -> DataFrame:
    """Scan `text` for licenses and add `n_words`, `detections`, `licenses` and `license_score` to `docs`.

    Words are lowercased runs of ASCII letters, digits and non-ASCII characters. A single array
    intersection finds the keywords in a text, and only signatures with a matching keyword are evaluated.

    `detections` lists all matches in text order: `first_word` and `last_word` (zero-based), the
    signature's `priority` (its index in `signatures`), `label` and `confidence`, and a `suppressed`
    flag. Matches contained in a longer match are suppressed first, so "CC BY-NC-SA" is not also
    reported as "CC BY-NC". Matches that overlap a remaining match of an earlier signature are
    suppressed next. `licenses` holds the sorted, distinct labels of the unsuppressed matches, and
    `license_score` is their maximum confidence, or 0 if there are none.

    Null or empty text yields no words and no licenses. Text is never truncated, so a document's
    words must fit in one task's memory. Rows are processed independently and need no ID. Existing
    columns with any of the four output names are overwritten. Empty input returns an empty DataFrame.
    """
    if not all(signature.keywords for signature in signatures):
        raise ValueError("every signature needs a keyword in capitals")
    keywords = _typed_literal(
        sorted({word for signature in signatures for word in signature.keywords}),
        "array<string>",
    )
    rules = _typed_literal(
        [
            _compile_rule(priority, signature)
            for priority, signature in enumerate(signatures)
        ],
        _RULES_SCHEMA,
    )

    def scan_words(words: Column, keyword_hits: Column) -> Column:
        candidate_rules = F.filter(
            rules,
            lambda rule: F.exists(
                rule["keywords"], lambda word: F.array_contains(keyword_hits, word)
            ),
        )
        detections = F.when(
            F.size(keyword_hits) > 0,
            let(_find_matches(words, candidate_rules), _resolve_overlaps),
        ).otherwise(F.array())
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            detections.cast(_DETECTIONS_SCHEMA).alias("detections"),
        )

    def build_output_columns(scan_result: Column) -> dict[str, Column]:
        unsuppressed = F.filter(
            scan_result["detections"], lambda detection: ~detection["suppressed"]
        )
        return {
            "n_words": scan_result["n_words"],
            "detections": scan_result["detections"],
            "licenses": F.sort_array(F.array_distinct(unsuppressed["label"])),
            "license_score": F.coalesce(
                F.array_max(unsuppressed["confidence"]), F.lit(0.0)
            ),
        }

    lowercase_text = F.lower(
        F.replace(
            text_or_empty(), F.lit(_KELVIN_SIGN), F.lit("\N{REPLACEMENT CHARACTER}")
        )
    )
    all_words = F.array_remove(F.split(lowercase_text, _WORD_BREAK), "")
    result = let(
        all_words,
        lambda words: let(
            F.array_intersect(words, keywords), lambda hits: scan_words(words, hits)
        ),
    )
    return with_derived_columns(docs, result, build_output_columns)


def _compile_rule(priority: int, signature: Signature) -> dict[str, object]:
    """Compile a signature into a rule that matches index-prefixed words, such as `<0>under<1>the<`."""
    regex = r"<\d+>(?:" + signature.regex.replace(" ", r"(?:<\d+>)") + ")(?=<)"
    metadata = {
        "label": signature.label,
        "confidence": signature.confidence,
        "keywords": signature.keywords,
    }
    return {"priority": priority, "regex": regex, **metadata}


def _find_matches(words: Column, rules: Column) -> Column:
    """Return all rule matches, sorted. Words are prefixed with their index so each match includes its position."""

    def build_detection(rule: Column, match: Column) -> Column:
        first, last = (
            F.regexp_extract(match, pattern, 1).cast("long")
            for pattern in (r"^<(\d+)", r"(\d+)>[^>]*\z")
        )
        metadata = (
            rule[name].alias(name) for name in ("priority", "label", "confidence")
        )
        return F.struct(
            first.alias("first_word"),
            last.alias("last_word"),
            *metadata,
            F.lit(False).alias("suppressed")
        )

    def match_rule(indexed: Column, rule: Column) -> Column:
        return F.transform(
            F.regexp_extract_all(indexed, rule["regex"], 0),
            lambda match: build_detection(rule, match),
        )

    indexed_words = F.transform(
        words, lambda word, i: F.concat(i.cast("string"), F.lit(">"), word)
    )
    text = F.concat(F.lit("<"), F.array_join(indexed_words, "<"), F.lit("<"))
    return let(
        text,
        lambda indexed: F.sort_array(
            F.flatten(F.transform(rules, lambda rule: match_rule(indexed, rule)))
        ),
    )


def _resolve_overlaps(matches: Column) -> Column:
    # Bound the search: overlapping matches start within `max_length` words, and a rule starts at most one match per word.
    max_length = F.array_max(
        F.transform(matches, lambda match: match["last_word"] - match["first_word"] + 1)
    )
    search_radius = (max_length * F.size(F.array_distinct(matches["priority"]))).cast(
        "int"
    )

    def apply_suppression(radius: Column) -> Column:
        return let(
            _mark_suppressed(matches, radius, _contains),
            lambda marked: _mark_suppressed(marked, radius, _outranks),
        )

    return let(search_radius, apply_suppression)


def _mark_suppressed(
    matches: Column, radius: Column, suppresses: Callable[[Column, Column], Column]
) -> Column:
    """Flag each match that an unsuppressed neighbor within `radius` array positions `suppresses`."""

    def mark_match(match: Column, i: Column) -> Column:
        neighbors = F.slice(
            matches, F.greatest(i - radius, F.lit(0)) + 1, 2 * radius + 1
        )
        is_suppressed = F.exists(
            neighbors, lambda other: ~other["suppressed"] & suppresses(other, match)
        )
        return match.withField("suppressed", match["suppressed"] | is_suppressed)

    return F.transform(matches, mark_match)


def _contains(outer: Column, inner: Column) -> Column:
    before = inner["first_word"] - outer["first_word"]
    after = outer["last_word"] - inner["last_word"]
    return (before >= 0) & (after >= 0) & (before + after > 0)


def _outranks(one: Column, other: Column) -> Column:
    overlapping = (one["first_word"] <= other["last_word"]) & (
        other["first_word"] <= one["last_word"]
    )
    return overlapping & (one["priority"] < other["priority"])


def _typed_literal(value: object, data_type: str) -> Column:
    """Build a typed literal from JSON that is parsed once, during query planning."""
    return F.from_json(F.lit(json.dumps(value)), data_type)
