from collections import Counter
from itertools import combinations

import pytest

from stonetrade.llm.kernels.sketches import Banding, MinHash
from stonetrade.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from stonetrade.llm.support import linking
from stonetrade.llm.support.graph import find_connected_components
from stonetrade.llm.support.rare_shingles import rare_shingle_buckets
from stonetrade.llm.support.workspace import Workspace
from tests.llm.corpora import (
    TextGenerator,
    assert_extra_columns_preserved,
    documents,
    min_owner_by_component,
    build_shingles,
)


def assert_matches_brute_force(spark, rows, shingle_size):
    ids = [doc_id for doc_id, _ in rows]
    shingle_sets = [build_shingles(text, shingle_size) for _, text in rows]
    assignments = zip(
        ids, map(len, shingle_sets), min_owner_by_component(ids, shingle_sets)
    )
    expected = [
        (doc_id, count, cluster_id, doc_id == cluster_id)
        for doc_id, count, cluster_id in assignments
    ]
    result = find_near_duplicates(
        documents(spark, rows), shingle_words=shingle_size
    ).drop("text_hash")
    assert sorted(map(tuple, result.collect())) == sorted(expected)
    return expected


def test_clusters_match_brute_force(spark):
    generator = TextGenerator(1)
    base_text = generator.text(120)
    long_text = generator.text(150_000)
    boundary_words = generator.words(102)
    chain = [generator.text(100)]
    while len(chain) < 12:
        chain.append(generator.edited(chain[-1], 4))
    at_threshold = [" ".join(boundary_words[:81]), " ".join(boundary_words[:101])]
    below_threshold = " ".join(boundary_words[21:])
    texts = [
        base_text,
        base_text.replace("a", "A").replace(" ", "\t\r\n"),
        base_text.replace("é", "É"),
        *chain,
        long_text,
    ]
    texts += [
        generator.edited(long_text, 500),
        *at_threshold,
        below_threshold,
        None,
        None,
        "",
        " \n",
        "one",
        "ONE ",
        "one one",
    ]
    rows = list(zip(generator.random.sample(range(-50, 50), len(texts)), texts))
    expected = assert_matches_brute_force(
        spark, [*rows, rows[0], (rows[1][0], "another text under a used id")], 2
    )
    assert sum(not is_representative for *_, is_representative in expected) >= 15


@pytest.mark.parametrize("crowd_weight", [0, 5000, 1 << 40])
def test_skewed_bucket_with_outliers_preserves_edges_across_blocks(
    spark, monkeypatch, set_conf, crowd_weight
):
    monkeypatch.setattr(linking, "BLOCK_WEIGHT", 2000)
    monkeypatch.setattr(linking, "CROWD_WEIGHT", crowd_weight)
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    generator = TextGenerator(2)
    original = generator.text(200)
    outliers = [
        generator.edited(original, generator.random.randint(4, 7)) for _ in range(120)
    ]
    texts = (
        [original] * 100 + [generator.edited(original, 2) for _ in range(60)] + outliers
    )
    texts += [generator.edited(text, 4) for text in outliers] + [
        generator.text(50) for _ in range(100)
    ]
    generator.random.shuffle(texts)
    cluster_sizes = Counter(
        cluster_id
        for _, _, cluster_id, _ in assert_matches_brute_force(
            spark, list(enumerate(texts)), 5
        )
    )
    assert (
        max(cluster_sizes.values()) > 160 and list(cluster_sizes.values()).count(2) > 30
    )


def test_rare_shingle_buckets_include_all_similar_pairs_and_exclude_template_only_matches(
    spark,
):
    generator = TextGenerator(19)
    template = generator.text(170)
    boundary_words = generator.words(104)
    short_doc_words = generator.words(12)
    pages = [
        f"{template} {generator.text(body_length)}"
        for body_length in [24, 30, 50, 80] * 50
    ]
    variants = [
        generator.edited(pages[0], 3),
        " ".join(boundary_words[:84]),
        " ".join(boundary_words),
        " ".join(boundary_words[21:]),
    ]
    variants += [
        " ".join(short_doc_words[start:end])
        for start in range(3)
        for end in range(9, 13)
    ]
    texts = [*pages, *variants]
    sketcher = MinHash(5, 0.8, Banding(1, 1))
    items = spark.createDataFrame(
        enumerate(text.encode() for text in texts), "item long, excerpt binary"
    )
    with Workspace() as workspace:
        buckets = (
            rare_shingle_buckets(items, sketcher, workspace)
            .groupBy("bucket")
            .agg({"item": "collect_list"})
            .collect()
        )
    candidate_pairs = {
        pair for _, members in buckets for pair in combinations(sorted(members), 2)
    }
    shingles = [build_shingles(text, 5) for text in texts]
    all_pairs = combinations(range(len(shingles)), 2)
    similar_pairs = {
        (a, b)
        for a, b in all_pairs
        if 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b])
    }
    assert (
        len(similar_pairs) > 10
        and similar_pairs <= candidate_pairs
        and all(b >= len(pages) for _, b in candidate_pairs)
    )


def test_empty_corpus_has_no_clusters(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    generator = TextGenerator(3)
    text = generator.text(300)
    rows = [
        (7, text),
        (3, generator.edited(text, 1)),
        (9, "alone"),
        (9, "alone"),
        (4, None),
        (5, None),
        (None, text),
    ]
    docs = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert_extra_columns_preserved(actual := deduplicated_df.collect())
    assert Counter(row.doc_id for row in actual) == Counter([3, 9, 4, 5, None])


def test_rejects_invalid_options(spark):
    for options in ({"shingle_words": 0}, {"threshold": 0}, {"recall": 1}):
        with pytest.raises(ValueError):
            find_near_duplicates(documents(spark, []), **options)


def test_merges_connected_components_across_chunks(spark):
    edges = (
        [(node, node + 1) for node in range(12)]
        + [(100, node) for node in range(50, 80)]
        + [(200, 201)]
    )
    TextGenerator(4).random.shuffle(edges)
    with Workspace() as workspace:
        edges_df = workspace.store(
            spark.createDataFrame(edges, "left long, right long")
        )
        actual = sorted(
            map(
                tuple,
                find_connected_components(
                    edges_df, workspace, chunk_links=15
                ).collect(),
            )
        )
    nodes = sorted({node for edge in edges for node in edge})
    assert actual == [
        (node, 0 if node < 50 else 50 if node < 200 else 200) for node in nodes
    ]
