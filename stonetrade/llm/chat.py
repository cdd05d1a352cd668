"""Build training conversations from reply trees by applying a chat template to the top root-to-leaf paths.

Each turn is formatted as `<turn>role<text>content</turn>` followed by a newline. Within a role or content,
backslashes are doubled and control markers are escaped with a backslash after the `<`. This prevents
text from being parsed as a turn, and removing the escape backslashes restores the original exactly.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stonetrade.distributed.joins import join_lookup
from stonetrade.distributed.ranking import top_n_per_group
from stonetrade.functions.shaping import let
from stonetrade.llm.support.documents import text_or_empty
from stonetrade.llm.support.workspace import Workspace

TURN_START = "<turn>"
TEXT_START = "<text>"
TURN_END = "</turn>\n"

_MESSAGE_KEYS = ["conv_id", "message_id"]
_BRANCH_KEYS = ["conv_id", "branch_rank", "leaf_id", "branch_score"]
_PAGE_CHARS = 256
_TURNS_PER_CHUNK = 1024


def format_reply_trees(
    messages: DataFrame,
    branches: int = 1,
    trained_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """Select and format the top `branches` root-to-leaf paths of each conversation.

    `messages` has `conv_id`, `message_id`, `parent_id`, `role`, `text` and `score`. A path's score is
    the mean of its non-null message scores. Unscored paths rank last, and ties are broken by the lower
    leaf id. Each result row has `conv_id`, `branch_rank`, `leaf_id`, `branch_score`, `n_turns`,
    the `formatted` text, and `loss_spans`: the positions (0-based `start` and `length`, in code points)
    of the `trained_roles` content within that text.

    Ancestors are resolved by pointer doubling, so a tree of depth d takes log d self-joins. The joins
    carry no text and never collect a whole tree, and only the selected paths are expanded. They also
    accumulate turn lengths, so a path's texts are aggregated only once, to build its output row.

    A message whose parent is null or missing is a root. Null roles and texts are treated as empty, and
    non-numeric or non-finite scores as null. Messages are deduplicated by id, keeping the highest score.
    Messages with null ids, or in or below a cycle, are dropped. Other columns are ignored. Text is never truncated,
    but each formatted path must fit Spark's 2 GB limit per value. Empty input produces an empty result.
    """
    with Workspace() as workspace:
        nodes = workspace.result(_deduplicate_messages(messages))
        ancestor_tables, path_totals = _build_ancestor_tables(nodes, workspace)
        parents = nodes.select(
            "conv_id", F.col("parent_id").alias("message_id")
        ).distinct()
        branch_score = F.try_divide("score_sum", "n_scores").alias("branch_score")
        leaves = path_totals.join(parents, _MESSAGE_KEYS, "left_anti").select(
            *_MESSAGE_KEYS, branch_score
        )
        top_leaves = top_n_per_group(
            leaves,
            ["conv_id"],
            F.desc_nulls_last("branch_score"),
            ["message_id"],
            branches,
        )
        paths = _expand_leaf_paths(
            top_leaves.withColumnRenamed("rank", "branch_rank"), ancestor_tables
        )
        paths_with_offsets = workspace.result(
            paths.join(path_totals.select(*_MESSAGE_KEYS, "turn_end"), _MESSAGE_KEYS)
        )
    return _format_branches(
        paths_with_offsets.join(nodes, _MESSAGE_KEYS), trained_roles
    )


def turns_to_reply_trees(turns: DataFrame) -> DataFrame:
    """Convert flat conversations (`conv_id`, `turn`, `role`, `text`) to trees where each row replies to the previous one.

    Every row becomes a message. Rows are ordered by turn (nulls last), then role (nulls last), then
    text (null treated as empty). Rows with a null `conv_id` do not belong to any conversation.

    Long conversations are split into chunks of turns that are numbered in parallel. Each chunk is then
    offset by the row count of the preceding chunks, so the first chunk needs no entry in the offset lookup.
    """
    chunk_id = F.coalesce(
        F.floor(F.col("turn") / _TURNS_PER_CHUNK), F.lit(2**63 - 1)
    ).alias("stretch")
    chunked = turns.select("conv_id", "turn", "role", "text", chunk_id)
    chunk_keys = ["conv_id", "stretch"]
    preceding_window = (
        Window.partitionBy("conv_id")
        .orderBy("stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        chunked.groupBy(*chunk_keys)
        .count()
        .select(*chunk_keys, F.sum("count").over(preceding_window).alias("offset"))
        .dropna()
    )
    sort_order = F.asc_nulls_last("turn"), F.asc_nulls_last("role"), text_or_empty()
    message_id = F.zeroifnull("offset") + F.row_number().over(
        Window.partitionBy(*chunk_keys).orderBy(*sort_order)
    )
    numbered = join_lookup(chunked, offsets, chunk_keys).select(
        "conv_id", message_id.alias("message_id"), "role", "text"
    )
    parent_id = F.nullif(F.col("message_id") - 1, F.lit(0))
    return numbered.withColumns(
        {"parent_id": parent_id, "score": F.lit(None).cast("double")}
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation back into an array of (`role`, `text`) structs."""

    def parse_turn(turn: Column) -> Column:
        role = F.substring_index(F.substring_index(turn, TEXT_START, 1), TURN_START, -1)
        text = F.substring_index(turn, TEXT_START, -1)
        return F.struct(
            _unescape_markers(role).alias("role"), _unescape_markers(text).alias("text")
        )

    return F.transform(F.array_remove(F.split(formatted, TURN_END), ""), parse_turn)


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return an array with the unescaped text of each loss span.

    Indexing by code point requires scanning a string from its start. The conversation is therefore
    split into fixed-size pages once, and each span scans only the pages it overlaps.
    """

    def extract_span(pages: Column, span: Column) -> Column:
        start, length = span["start"], span["length"]
        first_page, last_page = (
            (offset / _PAGE_CHARS).cast("int") for offset in (start, start + length)
        )
        page_text = F.array_join(
            F.transform(
                F.sequence(first_page, last_page), lambda index: F.get(pages, index)
            ),
            "",
        )
        return _unescape_markers(page_text.substr(start % _PAGE_CHARS + 1, length))

    pages_expr = F.regexp_extract_all(formatted, F.lit(f"(?s).{{1,{_PAGE_CHARS}}}"), 0)
    return let(
        pages_expr,
        lambda pages: F.transform(loss_spans, lambda span: extract_span(pages, span)),
    )


def _deduplicate_messages(messages: DataFrame) -> DataFrame:
    score = F.col("score").try_cast("double")
    text_cols = [
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
        for name in ("role", "text")
    ]
    details = F.struct(
        F.when(F.abs(score) < math.inf, score).alias("score"), "parent_id", *text_cols
    )
    valid_messages = messages.select(*_MESSAGE_KEYS, details.alias("details")).dropna(
        subset=_MESSAGE_KEYS
    )
    return (
        valid_messages.groupBy(*_MESSAGE_KEYS)
        .agg(F.max("details").alias("details"))
        .select(*_MESSAGE_KEYS, "details.*")
    )


def _build_ancestor_tables(
    nodes: DataFrame, workspace: Workspace
) -> tuple[list[DataFrame], DataFrame]:
    """Return tables of each message's ancestor (`above`) at distance 1, 2, 4, ..., and its totals from the root.

    The path from the root to a message is unique, so its `turn_end` is the same in every branch that contains it.
    """
    has_ancestor = F.col("above").isNotNull()
    metrics = {
        "score_sum": F.coalesce("score", F.lit(0.0)),
        "n_scores": F.col("score").isNotNull().cast("long"),
        "turn_end": F.length(_format_turn(_escape_markers(F.col("text")))).cast("long"),
    }
    state = nodes.withColumns(metrics).select(
        *_MESSAGE_KEYS, F.col("parent_id").alias("above"), *metrics
    )
    ancestor_tables, prev_remaining = [], math.inf
    # Each iteration resolves at least one message to its root, unless only messages in or below cycles remain.
    while 0 < (remaining := state.where(has_ancestor).count()) < prev_remaining:
        ancestor_tables.append(
            state.where(has_ancestor).select(*_MESSAGE_KEYS, "above")
        )
        ancestor_state = state.toDF(
            "conv_id", "above", "further", *(f"further_{name}" for name in metrics)
        )
        joined = state.where(has_ancestor).join(
            ancestor_state, ["conv_id", "above"], "left"
        )
        totals = (F.col(name) + F.zeroifnull(f"further_{name}") for name in metrics)
        state = workspace.store(
            state.where(~has_ancestor).union(
                joined.select(*_MESSAGE_KEYS, "further", *totals)
            )
        )
        prev_remaining = remaining
    return ancestor_tables, state.where(~has_ancestor)


def _expand_leaf_paths(
    leaves: DataFrame, ancestor_tables: Sequence[DataFrame]
) -> DataFrame:
    """Return each leaf and its ancestors with their `distance`. Each distance is a unique sum of distinct powers of 2."""
    paths = leaves.withColumns(
        {"leaf_id": F.col("message_id"), "distance": F.lit(0).cast("long")}
    )
    for level, ancestor_table in reversed(list(enumerate(ancestor_tables))):
        ancestor = F.struct(
            F.col("above").alias("message_id"),
            (F.col("distance") + 2**level).alias("distance"),
        )
        node_and_ancestor = F.inline(
            F.array(F.struct("message_id", "distance"), ancestor)
        )
        paths = (
            paths.join(ancestor_table, _MESSAGE_KEYS, "left")
            .select(*_BRANCH_KEYS, node_and_ancestor)
            .dropna(subset="message_id")
        )
    return paths


def _format_branches(
    path_messages: DataFrame, trained_roles: Sequence[str]
) -> DataFrame:
    start = (F.col("turn_end") - len(TURN_END) - F.length("body")).cast("int")
    span = F.struct(start.alias("start"), F.length("body").alias("length"))
    formatted_turns = path_messages.withColumn(
        "body", _escape_markers(F.col("text"))
    ).withColumns(
        {
            "turn": _format_turn(F.col("body")),
            "span": F.when(F.col("role").isin(list(trained_roles)), span),
        }
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct("distance", "turn")), asc=False)
    return formatted_turns.groupBy(*_BRANCH_KEYS).agg(
        F.count("*").alias("n_turns"),
        F.array_join(sorted_turns["turn"], "").alias("formatted"),
        F.sort_array(F.collect_list("span")).alias("loss_spans"),
    )


def _format_turn(body: Column) -> Column:
    return F.concat(
        F.lit(TURN_START),
        _escape_markers(F.col("role")),
        F.lit(TEXT_START),
        body,
        F.lit(TURN_END),
    )


def _escape_markers(text: Column) -> Column:
    return F.regexp_replace(text, r"\\|<(?=/?turn>|text>)", r"$0\\")


def _unescape_markers(text: Column) -> Column:
    return F.regexp_replace(text, r"\\([\\/t])", "$1")
