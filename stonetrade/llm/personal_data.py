"""Personal data (PII) detection and masking.

Patterns and checksums detect email addresses, IPv4 addresses, card numbers and international phone
numbers. A skip-chain conditional random field (CRF) detects entities with no fixed format: names,
passwords and keys, account numbers, local phone numbers and other network addresses. Repeated and
similar tokens share potentials across the whole document, so "Dr. Okafor" on one page, or okafor@
in an address, also helps identify a standalone "Okafor" on another.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from stonetrade.llm.kernels import identifiers
from stonetrade.llm.kernels.arrays import binary_parts, list_array, struct_array
from stonetrade.llm.kernels.crf import Crf
from stonetrade.llm.kernels.mentions import Mentions, Spans
from stonetrade.llm.support.batches import apply_kernel
from stonetrade.llm.support.documents import (
    text_bytes,
    text_or_empty,
    with_derived_columns,
)

# CRF labels. A span's kind is either one of these or one of `identifiers.KINDS`.
LABELS = (None, "person", "secret", "account", "telephone", "address")
KINDS = (*identifiers.KINDS, *LABELS[1:])

# CRF label for the tokens of each kind of pattern match, which propagates to their other occurrences.
_MATCH_LABELS = tuple(map(LABELS.index, ("address", "address", "account", "telephone")))
_SPANS_SCHEMA = (
    "array<struct<kind: string, start: long, end: long, probability: double>>"
)

# Maps a batch of texts and their spans to an output array.
Postprocessor = Callable[[pa.Array, pa.Array], pa.Array]


def fit_tagger(
    examples: DataFrame, max_examples: int = 4000, max_chars: int = 5000
) -> Crf:
    """Train the CRF tagger on rows of `text` and `spans` (`kind`, `start`, `end`).

    Examples can be hand-labeled or come from `generate_seed_examples`. To bound memory, training
    uses a hash-based sample of up to `max_examples` texts no longer than `max_chars`. Pattern
    matches need no annotation. Null text or span lists are treated as empty, and spans that are
    empty, incomplete or of an unknown kind are ignored. With no examples, the tagger adds nothing
    to the pattern matches.
    """
    eligible_df = examples.select(text_or_empty().alias("text"), "spans").where(
        F.length("text") <= max_chars
    )
    rows = (
        eligible_df.orderBy(F.xxhash64("text"), "spans").limit(max_examples).collect()
    )
    texts = [row.text.encode() for row in rows]
    matches = list(map(identifiers.find, texts))
    mentions = _build_mentions(texts, matches)
    spans = [
        _to_byte_spans(row.text, row.spans or [])
        + [(begin, _MATCH_LABELS[kind], end) for begin, kind, end in text_matches]
        for row, text_matches in zip(rows, matches)
    ]
    return Crf.fit(mentions.graph, mentions.labels(spans), len(LABELS))


def find_personal_data(
    docs: DataFrame, tagger: Crf, min_probability: float = 0.9, column: str = "spans"
) -> DataFrame:
    """Add the personal data spans detected in `text` to `docs` as `column`, without a shuffle.

    Each span has a `kind` from `KINDS`, a `start` and an exclusive `end` in code points, and a
    `probability`. Spans are sorted by start, then by kind in `KINDS` order. Pattern matches have
    probability 1, are always included, and may overlap matches of another kind. The tagger adds
    runs of other tokens that share a label, each with a probability of at least `min_probability`.

    Null or empty text has no spans. Each text is processed as a single graph regardless of length,
    using about 20 times its size in memory for prose and 100 times for numeric tables. IDs are not
    used, and duplicate rows get identical spans. An existing `column` is overwritten. Empty input
    returns an empty DataFrame.
    """
    detected_spans = _build_tagging_column(
        docs, tagger, min_probability, _SPANS_SCHEMA, lambda texts, spans: spans
    )
    return docs.withColumn(column, detected_spans)


def mask_personal_data(
    docs: DataFrame, tagger: Crf, min_probability: float = 0.9
) -> DataFrame:
    """Replace each span that `find_personal_data` detects in `text` with its kind, such as `<email>`.

    Overlapping spans are merged and masked with the first span's kind. Null text stays null.
    """

    def mask_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(_mask_spans, texts.to_pylist(), spans.to_pylist()), pa.string()
        )

    masked_text = _build_tagging_column(
        docs, tagger, min_probability, "string", mask_batch
    )
    return with_derived_columns(
        docs,
        masked_text,
        lambda text: {"text": F.when(F.col("text").isNotNull(), text)},
    )


def tag_texts(texts: pa.Array, tagger: Crf, min_probability: float) -> pa.Array:
    """Return the spans for a batch of UTF-8 texts, in the format described in `find_personal_data`."""
    contents = texts.to_pylist()
    matches = list(map(identifiers.find, contents))
    mentions = _build_mentions(contents, matches)
    marginals = tagger.marginals(mentions.graph)
    confidences = marginals.max(axis=0)
    *crf_spans, confidences = mentions.entities(
        marginals.argmax(axis=0) * (confidences >= min_probability), confidences
    )
    crf_spans[2] += len(identifiers.KINDS) - 1
    pattern_spans = np.array(
        [(i, *span) for i, text_matches in enumerate(matches) for span in text_matches],
        np.int64,
    ).reshape(-1, 4)
    spans = np.hstack([pattern_spans.T, crf_spans])
    order = np.lexsort(spans[::-1])
    text_indices, begins, kinds, ends = spans[:, order]
    start, end = _to_code_point_offsets(texts, text_indices, np.stack([begins, ends]))
    probability = np.append(np.ones(len(pattern_spans)), confidences)[order]
    span_structs = struct_array(
        kind=pa.array(KINDS).take(kinds), start=start, end=end, probability=probability
    )
    return list_array(
        np.searchsorted(text_indices, np.arange(len(texts) + 1)), span_structs
    )


def _build_tagging_column(
    docs: DataFrame,
    tagger: Crf,
    min_probability: float,
    return_type: str,
    postprocess: Postprocessor,
) -> Column:
    if not 0.5 <= min_probability <= 1:
        raise ValueError("min_probability must lie between 0.5 and 1")
    broadcast_tagger = docs.sparkSession.sparkContext.broadcast(tagger)

    def tag_batch(texts: pa.Array) -> pa.Array:
        return postprocess(
            texts, tag_texts(texts, broadcast_tagger.value, min_probability)
        )

    return apply_kernel(docs.sparkSession, tag_batch, text_bytes(), return_type)


def _build_mentions(texts: Sequence[bytes], matches: Spans) -> Mentions:
    return Mentions(
        texts,
        [
            [(begin, kind + 1, end) for begin, kind, end in text_matches]
            for text_matches in matches
        ],
    )


def _to_byte_spans(text: str, spans: Sequence[Row]) -> list[tuple[int, int, int]]:
    valid_spans = (
        span
        for span in spans
        if span and span.kind in LABELS[1:] and None not in (span.start, span.end)
    )
    return [
        (
            len(text[: span.start].encode()),
            LABELS.index(span.kind),
            len(text[: span.end].encode()),
        )
        for span in valid_spans
        if 0 <= span.start < span.end
    ]


def _to_code_point_offsets(
    texts: pa.Array, text_indices: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Convert byte `offsets` in the texts at `text_indices` to code points by subtracting preceding continuation bytes."""
    content = binary_parts(texts)
    continuations = np.flatnonzero(content.values & 0xC0 == 0x80)
    text_starts = content.bounds[text_indices]
    return offsets - (
        np.searchsorted(continuations, text_starts + offsets)
        - np.searchsorted(continuations, text_starts)
    )


def _mask_spans(content: bytes, spans: Sequence[dict]) -> str:
    text = content.decode(errors="replace")
    parts = []
    cursor = 0
    for span in spans:
        if span["start"] >= cursor:
            parts += text[cursor : span["start"]], f"<{span['kind']}>"
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])
