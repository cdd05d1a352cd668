import math
import re
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stonetrade.llm.kernels.terms import TermAutomaton
from stonetrade.llm.lexical_search import search_documents
from tests.llm.corpora import ASCII_LOWER, TextGenerator, documents

QUERY_SCHEMA = "item_id int, text string, score string"


def extract_terms(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER)
    )


def reference_ranking(rows, items, top_k):
    doc_terms = [
        (doc_id, Counter(extract_terms(text)))
        for doc_id, text in rows
        if extract_terms(text)
    ]
    doc_freqs = Counter(term for _, counts in doc_terms for term in counts)
    total_terms = sum(c.total() for _, c in doc_terms)
    query_terms = defaultdict(set)
    for item_id, text in items:
        query_terms[item_id] |= set(extract_terms(text))

    def idf(term):
        return math.floor(
            1000 * math.log((2 * len(doc_terms) + 2) / (2 * doc_freqs[term] + 1))
        )

    def bm25_score(counts, terms):
        length_norm = 10 + 90 * counts.total() * len(doc_terms) // total_terms
        return sum(
            idf(term)
            * (10**9 * counts[term] // (1000 * counts[term] + 8 * length_norm))
            for term in terms
        )

    for item_id, terms in query_terms.items():
        hits = sorted(
            (-bm25_score(counts, terms), doc_id)
            for doc_id, counts in doc_terms
            if None not in (doc_id, item_id)
        )
        yield from (
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(hits[:top_k], 1)
            if neg_score
        )


@settings(deadline=None)
@given(st.lists(st.text("abAéÉ1_ -\0\n\xa0", max_size=30), min_size=1, max_size=4))
def test_term_automaton_counts_whole_terms_only(texts):
    vocab = ["a", "ab", "ba", "aa", "é", "aÉ", "1", "\xa0"]
    counts = TermAutomaton([term.encode() for term in vocab]).count(
        [text.encode() for text in texts]
    )
    actual = zip(
        counts.terms.owners.tolist(),
        counts.terms.values.tolist(),
        counts.frequencies.tolist(),
    )
    expected = Counter(
        (doc_id, term)
        for doc_id, text in enumerate(texts)
        for term in extract_terms(text)
        if term in vocab
    )
    assert {
        (doc_id, vocab[term_id]): frequency for doc_id, term_id, frequency in actual
    } == expected
    assert counts.lengths.tolist() == [len(extract_terms(text)) for text in texts]


@pytest.mark.parametrize("block_bytes", [16_000_000, 500])
def test_rankings_match_brute_force(spark, block_bytes):
    generator = TextGenerator(20)
    vocab = generator.words(150)

    def generate_text(length):
        return " ".join(
            generator.random.choices(
                vocab, [1 / rank for rank in range(1, 151)], k=length
            )
        )

    duplicate_text = generate_text(12)
    rows = [
        (doc_id, generate_text(generator.random.randint(1, 80)))
        for doc_id in range(200)
    ]
    rows += [(doc_id, duplicate_text) for doc_id in range(-100, 0)] + [
        (300, generate_text(200_000) + " needle"),
        (301, "Needle's-EYE"),
    ]
    rows += [
        (301, "Needle's-EYE"),
        (301, "needles"),
        (None, "needle needle"),
        (302, None),
        (303, ""),
        (304, "?!"),
    ]
    # The queries are synthetic.
    items = [(item_id, generate_text(8)) for item_id in range(12)] + [
        (20, duplicate_text),
        (21, "NEEDLE needle"),
        (21, "eye"),
    ]
    items += [(22, "unheard"), (23, None), (24, "..."), (None, "needle")]
    queries = spark.createDataFrame([(*item, "mine") for item in items], QUERY_SCHEMA)
    result = search_documents(
        documents(spark, rows), queries, top=5, block_bytes=block_bytes
    )
    assert sorted(map(tuple, result.collect())) == sorted(
        reference_ranking(rows, items, 5)
    )


@pytest.mark.parametrize(
    ("rows", "items"),
    [([], [(1, "a", "")]), ([(1, "a")], []), ([(1, None)], [(1, "a", "")])],
)
def test_returns_no_results_without_documents_or_queries(spark, rows, items):
    result = search_documents(
        documents(spark, rows), spark.createDataFrame(items, QUERY_SCHEMA)
    )
    assert result.collect() == []
    assert result.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
