"""Tests for chat formatting. All conversations are synthetic."""

import random

from pyspark.sql import functions as F

from stonetrade.llm.chat import (
    format_reply_trees,
    extract_loss_texts,
    parse_turns,
    turns_to_reply_trees,
)

MESSAGE_SCHEMA = "conv_id long, message_id long, parent_id long, role string, text string, score double"
DELIMITER_FRAGMENTS = [
    "<turn>",
    "</turn>\n",
    "<text>",
    "\\",
    "<\\turn>",
    "<",
    "turn>",
    "/",
    "t",
    "\n",
    "😀",
    "$1",
    " ",
]


def formatted(messages, **options):
    result = format_reply_trees(
        messages.withColumns({"distance": F.lit("x"), "above": F.lit("y")}), **options
    )
    text = F.col("formatted")
    parsed_columns = {
        "turns": parse_turns(text),
        "loss": extract_loss_texts(text, F.col("loss_spans")),
    }
    return sorted(result.withColumns(parsed_columns).collect())


def reference_best_paths(rows, branches):
    by_id = {row[:2]: row for row in rows}
    parent_keys = {(row[0], row[2]) for row in rows}
    paths_by_conv = {}
    for leaf in (row for row in rows if row[:2] not in parent_keys):
        path = [leaf]
        while (parent := by_id.get((leaf[0], path[0][2]))) is not None:
            path.insert(0, parent)
        scores = [row[5] for row in path if row[5] is not None]
        sort_key = (not scores, -sum(scores) / max(len(scores), 1), leaf[1])
        paths_by_conv.setdefault(leaf[0], []).append(
            (sort_key, [row[3:5] for row in path])
        )
    return [
        (conv_id, rank, sort_key[2], turns)
        for conv_id, paths in sorted(paths_by_conv.items())
        for rank, (sort_key, turns) in enumerate(sorted(paths)[:branches], 1)
    ]


def test_top_branches_match_reference_traversal_and_round_trip(spark):
    rng, rows = random.Random(3), []
    for conv_id, (size, lookback) in enumerate(
        [(1, 1), (2, 1), (16, 1), (17, 1), (40, 3), (60, 10), (300, 300)]
    ):
        for message_id in range(size):
            parent_id = (
                rng.randrange(max(message_id - lookback, 0), message_id)
                if message_id
                else None
            )
            role = rng.choice(["user", "assistant", "assistant", "<text>assistant"])
            text = "".join(rng.choices(DELIMITER_FRAGMENTS, k=rng.randrange(8)))
            rows.append(
                (
                    conv_id,
                    message_id,
                    parent_id,
                    role,
                    text,
                    rng.choice([None, None, 0.0, 1.0, -2.0]),
                )
            )
    actual = formatted(spark.createDataFrame(rows, MESSAGE_SCHEMA), branches=3)
    assert [
        (*row[:3], list(map(tuple, row.turns))) for row in actual
    ] == reference_best_paths(rows, 3)
    for row in actual:
        assert row.loss == [turn.text for turn in row.turns if turn.role == "assistant"]
        assert {
            row.formatted.count(delimiter)
            for delimiter in ("<turn>", "<text>", "</turn>")
        } == {row.n_turns}


def test_handles_orphans_cycles_duplicates_and_nulls(spark):
    rows = [
        (1, 1, 99, "user", "Hi", None),
        (1, 2, 1, "assistant", "worse", 1.0),
        (1, 2, 1, "assistant", "a</turn>", 3.0),
        (1, 2, 1, "assistant", "a</turn>", 3.0),
        (1, None, 2, "user", "no id", 9.0),
        (2, 1, 2, "user", "in a cycle", None),
        (2, 2, 1, "assistant", "in a cycle", None),
        (2, 3, 2, "user", "below a cycle", None),
        (3, 1, 1, "user", "its own parent", None),
        (4, 1, None, None, None, float("nan")),
        (None, 1, None, "user", "no conversation", None),
    ]
    assert [
        tuple(row[:7]) for row in formatted(spark.createDataFrame(rows, MESSAGE_SCHEMA))
    ] == [
        (
            1,
            1,
            2,
            3.0,
            2,
            "<turn>user<text>Hi</turn>\n<turn>assistant<text>a<\\/turn></turn>\n",
            [(47, 9)],
        ),
        (4, 1, 1, None, 1, "<turn><text></turn>\n", []),
    ]
    assert formatted(spark.createDataFrame([], MESSAGE_SCHEMA)) == []


def test_flat_conversations_keep_every_row_in_turn_order(spark):
    long_text = "é" * 1_000_000
    turns = [
        (None, "user", "last"),
        (5, "assistant", long_text),
        (0, "user", "b"),
        (0, "user", "a"),
        (0, "user", "a"),
    ]
    turns_df = spark.createDataFrame(
        [(1, *turn) for turn in turns],
        "conv_id long, turn long, role string, text string",
    )
    (row,) = formatted(turns_to_reply_trees(turns_df))
    assert [turn.text for turn in row.turns] == [
        "a",
        "a",
        "b",
        long_text,
        "last",
    ] and row.loss == [long_text]


def test_sparse_turn_numbers_get_consecutive_message_ids(spark):
    turn_numbers = [
        -(2**63),
        -1025,
        -1,
        0,
        1023,
        1024,
        1024,
        5000,
        2**63 - 2,
        2**63 - 1,
        None,
        None,
    ]
    turns = [
        (conv_id, turn, "user", f"{index:02}")
        for conv_id in (1, 2)
        for index, turn in enumerate(turn_numbers, 1)
    ]
    turns_df = spark.createDataFrame(
        turns[::-1], "conv_id long, turn long, role string, text string"
    )
    messages = turns_to_reply_trees(
        turns_df.withColumns({"stretch": F.lit("x"), "offset": F.lit(7)})
    ).collect()
    assert len(messages) == len(turns)
    assert all(
        (row.message_id, row.parent_id) == (int(row.text), int(row.text) - 1 or None)
        for row in messages
    )


def test_null_text_sorts_as_empty_string_when_turns_tie(spark):
    turns = [(1, 0, "user", text) for text in ("a", None, "")]
    (row,) = formatted(
        turns_to_reply_trees(
            spark.createDataFrame(
                turns, "conv_id long, turn long, role string, text string"
            )
        )
    )
    assert [turn.text for turn in row.turns] == ["", "", "a"]


def test_extracts_loss_spans_at_any_offset(spark):
    text = "".join(random.Random(4).choices("ab é😀\n\r\u2028", k=1024))
    spans = [
        (start, length)
        for start in range(1025)
        for length in (0, 1, 255, 256, 700)
        if start + length <= 1024
    ]
    spans_df = spark.createDataFrame(
        [(text, spans), ("", [])],
        "text string, spans array<struct<start int, length int>>",
    )
    actual = spans_df.select(
        extract_loss_texts(F.col("text"), F.col("spans"))
    ).collect()
    assert [texts for (texts,) in actual] == [
        [text[start : start + length] for start, length in spans],
        [],
    ]


def test_largest_conversation_round_trips_under_data_skew(spark):
    turns_df = spark.range(0, 12_000, 1, 4).select(
        F.greatest(F.col("id") - 7_999, F.lit(0)).alias("conv_id"),
        F.col("id").alias("turn"),
        F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"),
        F.concat(F.col("id").cast("string"), F.lit("é" * 600)).alias("text"),
    )
    longest, *others = formatted(turns_to_reply_trees(turns_df))
    assert (
        longest.loss == [f"{turn}{'é' * 600}" for turn in range(1, 8_000, 2)]
        and len(others) == 4_000
    )
