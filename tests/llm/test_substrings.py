import re
from bisect import bisect_left
from collections import Counter

from stonetrade.llm.kernels.words import tokenize_whitespace, rolling_hashes
from stonetrade.llm.substrings import (
    deduplicate_substrings,
    find_duplicate_spans,
    remove_duplicate_spans,
)
from stonetrade.llm.support import documents as support
from tests.llm.corpora import (
    TextGenerator,
    assert_extra_columns_preserved,
    documents,
    min_owner_by_component,
    build_shingles,
)


def reference_chunks(content, min_words):
    """Return the first and last word index of each content-defined chunk."""
    hashes = rolling_hashes(tokenize_whitespace([content]).hashes.values, 5).tolist()
    radius = min_words // 4 + 1
    boundaries = [
        i
        for i in range(radius, len(hashes) - radius)
        if min(hashes[i - radius : i]) > hashes[i] == min(hashes[i : i + radius + 1])
    ]
    candidates = (
        (first, bisect_left(boundaries, first + min_words - 5)) for first in boundaries
    )
    return [
        (first, boundaries[end_idx] + 4)
        for first, end_idx in candidates
        if end_idx < len(boundaries)
    ]


def reference_removal_spans(rows, min_words):
    """Return the merged byte spans to remove from each row."""
    contents = [
        b"" if doc_id is None else (text or "").encode().lower()
        for doc_id, text in rows
    ]
    spans_by_ngram = {}
    paragraphs = []
    chunks_by_boundary = {}
    for row_idx, content in enumerate(contents):
        matches = list(re.finditer(rb"\S+", content))
        words = [match[0] for match in matches]
        for first in range(len(matches) - min_words + 1):
            span = row_idx, matches[first].start(), matches[first + min_words - 1].end()
            spans_by_ngram.setdefault(
                tuple(words[first : first + min_words]), []
            ).append(span)
        lines = re.finditer(rb"\S([^\n]*\S)?", content)
        paragraphs += [
            (row_idx, *line.span())
            for line in lines
            if len(line[0].split()) >= min_words
        ]
        for first, last in reference_chunks(content, min_words):
            boundary_key = *words[first : first + 5], *words[last - 4 : last + 1]
            chunks_by_boundary.setdefault(boundary_key, []).append(
                (row_idx, matches[first].start(), matches[last].end())
            )
    spans = []
    for candidates in (paragraphs, *chunks_by_boundary.values()):
        shingle_sets = [
            build_shingles(contents[row_idx][start:end].decode(), 5)
            for row_idx, start, end in candidates
        ]
        spans += zip(
            candidates,
            min_owner_by_component(
                [rows[row_idx][0] for row_idx, _, _ in candidates], shingle_sets
            ),
        )
    for occurrences in spans_by_ngram.values():
        first = min(rows[row_idx][0] for row_idx, _, _ in occurrences)
        spans += [(span, first) for span in occurrences]
    masks = [bytearray(len(content)) for content in contents]
    for (row_idx, start, end), first in spans:
        if rows[row_idx][0] > first:
            masks[row_idx][start:end] = b"x" * (end - start)
    return [[match.span() for match in re.finditer(b"x+", mask)] for mask in masks]


def remove_spans(text, spans):
    for start, end in reversed(spans):
        text = (text.encode()[:start] + text.encode()[end:]).decode()
    return text


def test_removed_spans_match_brute_force(spark):
    generator = TextGenerator(5)
    paragraph = generator.text(150)
    boilerplate = generator.text(60)
    source = generator.words(400)
    self_repeated = generator.text(70)
    texts = [
        f"{generator.text(9)}\n {generator.edited(paragraph, edits)} \n{generator.text(60)}"
        for edits in (0, 1, 2, 3, 20)
    ]
    texts += [
        f"{generator.text(30 + offset)} {boilerplate} {generator.text(40)}"
        for offset in range(40)
    ]
    for _ in range(40):
        start, length = generator.random.randrange(350), generator.random.choice(
            [25, 49, 50, 51, 90]
        )
        excerpt = "".join(
            word + generator.random.choice(["\n", "  ", *" " * 30])
            for word in source[start:][:length]
        )
        texts.append(
            f"{generator.text(45)} {excerpt.replace('a', 'A')}{generator.text(generator.random.choice([0, 45]))}"
        )
    texts += [
        f"{self_repeated}\n{self_repeated}",
        "la " * 300,
        "la " * 51,
        "a short line",
        "a short line",
        None,
        "",
        " \n ",
    ]
    rows = list(zip(generator.random.sample(range(500), len(texts)), texts))
    rows += [
        (600, f"{generator.text(60_000)} {boilerplate}"),
        (None, boilerplate),
        (601, boilerplate),
        (601, boilerplate),
        (601, paragraph),
    ]

    expected = reference_removal_spans(rows, 50)
    assert_extra_columns_preserved(
        actual := remove_duplicate_spans(documents(spark, rows)).collect()
    )
    assert Counter(
        (row.doc_id, row.text, tuple(map(tuple, row.cuts))) for row in actual
    ) == Counter(
        (doc_id, remove_spans(text, spans), tuple(spans))
        for (doc_id, text), spans in zip(rows, expected)
    )
    assert (
        sum(boilerplate in (row.text or "") for row in actual if row.doc_id is not None)
        == 1
    )


def test_drops_emptied_documents_and_updates_n_chars(spark, monkeypatch, set_conf):
    monkeypatch.setattr(support, "MAX_BROADCAST_FINDINGS", 0)
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    generator = TextGenerator(6)
    paragraph = generator.words(80)
    # Changing the middle word leaves no exact 50-word match, so only paragraph similarity can detect this.
    near_duplicate = " ".join([*paragraph[:40], "other", *paragraph[41:]])
    rows = [
        (1, " ".join(paragraph)),
        (2, f"héad\n{near_duplicate}\ntail"),
        (3, near_duplicate),
        (4, None),
        (5, ""),
    ]
    docs = documents(spark, rows).selectExpr("*", "-1L AS n_chars", "'mine' AS cuts")
    deduplicated = deduplicate_substrings(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert sorted(
        (row.doc_id, row.text, row.n_chars, row.cuts) for row in deduplicated.collect()
    ) == [
        (1, rows[0][1], -1, "mine"),
        (2, "héad\n\ntail", 10, "mine"),
        (4, None, -1, "mine"),
        (5, "", -1, "mine"),
    ]


def test_chunking_detects_near_duplicate_passages_across_short_lines(spark):
    generator = TextGenerator(23)
    passages = [generator.words(900) for _ in range(20)]

    def make_near_duplicate(passage):
        """Drop every 50th word to prevent exact 50-word matches, add a prefix and wrap at seven words per line."""
        remaining_words = [word for i, word in enumerate(passage) if i % 50]
        return "".join(
            word + " \n"[i % 7 == 6]
            for i, word in enumerate([*generator.words(33), *remaining_words])
        )

    rows = [
        *enumerate(map(" ".join, passages)),
        *enumerate(map(make_near_duplicate, passages), 100),
    ]
    actual = {
        row.doc_id: list(map(tuple, row.cuts))
        for row in find_duplicate_spans(documents(spark, rows)).collect()
    }
    assert actual == {
        doc_id: spans
        for (doc_id, _), spans in zip(rows, reference_removal_spans(rows, 50))
        if doc_id >= 100
    }
    duplicate_bytes = sum(
        end - start for spans in actual.values() for start, end in spans
    )
    assert duplicate_bytes > 0.7 * sum(len(text.encode()) for _, text in rows[20:])


def test_empty_corpus_returns_no_rows(spark):
    assert (
        remove_duplicate_spans(documents(spark, []), exact_runs=False).collect() == []
    )
