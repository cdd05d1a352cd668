import numpy as np
import pytest

from stonetrade.llm.decontamination import drop_contaminated, find_leaks
from stonetrade.llm.kernels.arrays import random_odd_numbers
from stonetrade.llm.kernels.cgk import embed
from tests.llm.corpora import (
    TextGenerator,
    assert_extra_columns_preserved,
    with_read_counter,
    documents,
    get_executed_plan,
)

ITEM_SCHEMA = "item_id int, text string"


def edit_distances(item, text, anywhere):
    """Return the word-level edit distance from `item` to each prefix of `text`, allowing any start if `anywhere`."""
    row = [0 if anywhere else j for j in range(len(text) + 1)]
    for i, item_word in enumerate(item, 1):
        previous_row, row = row, [i]
        for j, word in enumerate(text):
            row.append(
                min(
                    previous_row[j] + (word != item_word),
                    previous_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row


def apply_random_edits(generator, item, num_edits):
    item = list(item)
    for word in generator.words(num_edits):
        index = generator.random.randrange(len(item))
        item[index : index + 1] = generator.random.choice(
            [[], [word], [word, item[index]]]
        )
    return item


def make_numbered_rows(word_lists):
    return [(row_id, " ".join(words)) for row_id, words in enumerate(word_lists)]


def test_cgk_embedding_is_robust_to_early_deletion():
    window = random_odd_numbers(8, 65)
    embedded = embed(
        np.stack([window[:64], np.delete(window, 3), random_odd_numbers(9, 64)]),
        walks=200,
    )
    assert (embedded[..., 0] == embedded[..., 1]).mean() > 0.7 and (
        embedded[..., 0] == embedded[..., 2]
    ).mean() < 0.05


def test_recall_meets_target_at_edit_limit_and_edit_distances_are_exact(spark):
    generator = TextGenerator(7)
    items = [
        generator.words(length)
        for length in [*range(6, 70), 100, 150]
        for _ in range(8)
    ]
    edit_limits = [int(0.15 * len(item) + 1e-9) for item in items]
    at_limit = [
        apply_random_edits(generator, item, limit)
        for item, limit in zip(items, edit_limits)
    ]
    over_limit = [
        apply_random_edits(generator, item, limit + 2)
        for item, limit in zip(items, edit_limits)
    ]
    texts = [
        generator.words(n % 3 * 9) + edited + generator.words(n % 2 * 9)
        for n, edited in enumerate(at_limit + over_limit)
    ]
    docs, read_counter = with_read_counter(documents(spark, make_numbered_rows(texts)))
    rows = find_leaks(
        docs,
        spark.createDataFrame(make_numbered_rows(items), ITEM_SCHEMA),
        edit_rate=0.15,
        recall=0.99,
    ).collect()
    assert read_counter.value == 2 * len(texts)
    leaks = [(row.doc_id, *leak[:4]) for row in rows for leak in row.leaks]
    assert sum(doc_id < len(items) for doc_id, *_ in leaks) >= 0.99 * len(items)
    for doc_id, item_id, edits, first, last in leaks:
        assert item_id == doc_id % len(items)
        assert (
            edits
            == min(edit_distances(items[item_id], texts[doc_id], anywhere=True))
            <= edit_limits[item_id]
        )
        assert (
            edits
            == edit_distances(
                items[item_id], texts[doc_id][first : last + 1], anywhere=False
            )[-1]
        )


@pytest.mark.parametrize("is_huge", [False, True])
def test_finds_leaks_in_edge_case_rows_even_with_saturated_filters(
    spark, set_conf, is_huge
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1" if is_huge else "10m")
    generator = TextGenerator(8)
    # Both benchmark items are synthetic.
    question = "Wie groß ist die Fläche, wenn Émile's Zaun 12 Meter misst?"
    long_item = generator.words(40)
    items = [
        (1, question),
        (1, question),
        (2, " ".join(long_item)),
        (3, "the end"),
        (4, None),
        (None, "a b c d e f g"),
    ]
    rows = [
        (1, f"Quiz: “{question.upper()}” — the end"),
        (2, " ".join([*generator.words(100_000), *long_item[:10], *long_item[11:]])),
        (3, " ".join(long_item[:20])),
        (4, " ".join(long_item[20:])),
        (None, "\n".join([*long_item, question])),
        (6, "a b c d e f g"),
        (7, None),
        (7, ""),
        (8, question),
        (8, question),
    ]
    benchmark = spark.createDataFrame(items, ITEM_SCHEMA).coalesce(1)
    result = find_leaks(
        documents(spark, rows), benchmark, filter_bytes=64 if is_huge else 1 << 20
    )
    assert "Exchange hashpartitioning" not in get_executed_plan(result)
    assert_extra_columns_preserved(actual := result.collect())
    assert len(actual) == len(rows)
    assert {row.doc_id: list(map(tuple, row.leaks)) for row in actual if row.leaks} == {
        1: [(1, 0, 1, 12, True), (3, 0, 13, 14, False)],
        2: [(2, 1, 100_000, 100_038, True)],
        None: [(1, 0, 40, 51, True), (2, 0, 0, 39, True)],
        8: [(1, 0, 0, 11, True)],
    }


def test_finds_leaks_for_short_items_and_scripts_without_spaces(spark):
    # The benchmark items are synthetic.
    short = "Who painted Guernica in 1937?"
    chinese = "小明有12个苹果，给了小红5个，他还剩下几个苹果？"
    benchmark = spark.createDataFrame(
        enumerate([short, chinese, "Yes.", "แมวกินปลาอยู่ที่ไหน", "?!"]), ITEM_SCHEMA
    )
    texts = [
        f"Quiz: {short} Picasso",
        short.replace("1937", "Paris"),
        f"练习题{chinese}答案是七",
        "yes",
        "Oh yes, it is",
    ]
    texts += [
        f"练习题{chinese.replace('红', '刚').replace('还', '')}",
        "小明喜欢吃苹果",
        "ถามว่าแมวกินปลาอยู่ที่ไหนครับ",
        "?!",
    ]
    docs = documents(spark, enumerate(texts))
    rows = sorted(find_leaks(docs, benchmark).collect())
    assert [
        [(leak.item_id, leak.edits, leak.conclusive) for leak in row.leaks]
        for row in rows
    ] == [
        *([(0, 0, True)], [], [(1, 0, True)], [(2, 0, True)], [(2, 0, False)]),
        *([(1, 2, True)], [], [(3, 0, True)], []),
    ]
    assert sorted(
        row.doc_id for row in drop_contaminated(docs, benchmark).collect()
    ) == [1, 4, 6, 8]


def test_empty_corpus_has_no_leaks(spark):
    assert (
        find_leaks(
            documents(spark, []),
            spark.createDataFrame([(1, "some words")], ITEM_SCHEMA),
        ).collect()
        == []
    )


def test_empty_benchmark_drops_no_rows(spark):
    docs = documents(spark, [(1, "some words"), (2, None)]).selectExpr(
        "*", "'mine' AS leaks"
    )
    assert (
        drop_contaminated(
            docs, spark.createDataFrame([], "item_id long, text string")
        ).collect()
        == docs.collect()
    )
