import random
import statistics

import pytest
from pyspark.sql import functions as F

from stonetrade.distributed.components import connected_components
from stonetrade.distributed.concurrency import run_concurrently
from stonetrade.distributed.histogram import exact_median
from stonetrade.distributed.joins import join_lookup
from stonetrade.distributed.ranking import (
    label_of_largest,
    top_n_per_group,
    with_position,
)
from tests.comparing import assert_same_rows, get_physical_plan, collect_sorted_rows
from tests.samples import make_df


def test_small_lookup_is_broadcast_even_when_derived_from_large_input(spark):
    df = spark.range(10).withColumnRenamed("id", "key")
    lookup_df = spark.range(5_000_000).groupBy((F.col("id") % 3).alias("key")).count()
    joined_df = join_lookup(df, lookup_df, ["key"], "inner")
    assert "BroadcastHashJoin" in get_physical_plan(
        joined_df
    ) and "hashpartitioning" not in get_physical_plan(joined_df)
    assert joined_df.count() == 3


def test_skewed_join_key_is_spread_across_partitions_above_broadcast_threshold(
    spark, set_conf
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.adaptive.enabled", "false")
    skewed_df = spark.range(0, 3200, 1, 32).select(
        F.when(F.col("id") > 0, "hot").alias("key")
    )
    joined_df = join_lookup(
        skewed_df,
        make_df("key string, value int", [("hot", 1), ("unused", 2)]),
        ["key"],
    )
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert_same_rows(
        joined_df.groupBy("key", "value").count(), [("hot", 1, 3199), (None, None, 1)]
    )
    assert (
        max(
            row_count
            for _, row_count in collect_sorted_rows(
                joined_df.groupBy(F.spark_partition_id()).count()
            )
        )
        <= 3200 / 3
    )


def test_ranking_breaks_ties_by_code_point_with_nulls_last():
    df = make_df(
        "g int, name string, size double",
        [(1, name, 1.0) for name in (None, "é", "a", "Z")] + [(1, "z", 2.0)],
    )
    top_df = top_n_per_group(df, ["g"], F.desc("size"), ["name"], 4)
    assert_same_rows(
        top_df.select("rank", "name"), [(1, "z"), (2, "Z"), (3, "a"), (4, "é")]
    )
    assert "WindowGroupLimit" in get_physical_plan(top_df)
    assert (
        df.where("size = 1")
        .agg(label_of_largest(F.col("name"), F.col("size")))
        .first()[0]
        == "Z"
    )


def test_positions_are_contiguous_across_range_partitions(spark, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(1000).select(
        (F.col("id") < 900).alias("is_big"), (-F.col("id")).alias("value")
    )
    expected = [(n < 900, -n, (900 if n < 900 else 1000) - n) for n in range(1000)]
    assert_same_rows(with_position(df, ["is_big"], ["value"]), expected)


@pytest.mark.parametrize("parts", [4, 4096])
def test_medians_are_exact(parts):
    rng = random.Random(3)
    groups = {
        "one": [2.5],
        "far apart": [1e-200, 1e200],
        "zeros": [0.0, 0.0, 0.0, 4.0],
        "half zeros": [0.0, 0.0, 3.0, 4.0],
        "all equal": [0.1] * 50,
        "narrow, even": [1 + rng.random() * 1e-9 for _ in range(200)],
        "wide, odd": [rng.lognormvariate(0, 3) for _ in range(301)],
        "ties": [float(rng.randint(1000, 1004)) for _ in range(100)],
    }
    values_df = make_df(
        "key string, value double",
        [(key, value) for key, group in groups.items() for value in group],
    )
    expected = {key: statistics.median(group) for key, group in groups.items()}
    assert dict(collect_sorted_rows(exact_median(values_df, "key", parts))) == expected


def test_connected_components_on_chain_star_and_cycle_graphs():
    chain_edges = [(f"c{n:03}", f"c{n + 1:03}") for n in range(300)]
    star_edges = [("hub", f"h{n:03}") for n in range(200)]
    cycle_edges = [
        ("r1", "r2"),
        ("r2", "r3"),
        ("r3", "r1"),
        ("r2", "r1"),
        ("self", "self"),
    ]
    min_node_by_prefix = {"c": "c000", "h": "h000", "r": "r1", "s": "self"}
    expected = {
        (node, min_node_by_prefix[node[0]])
        for edge in chain_edges + star_edges + cycle_edges
        for node in edge
    }
    assert_same_rows(
        connected_components(
            make_df("left string, right string", chain_edges + star_edges + cycle_edges)
        ),
        expected,
    )


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    completed_results = []
    assert run_concurrently(spark, [lambda: 1, lambda: 2]) == [1, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark,
            [lambda: 1 / 0, lambda: completed_results.append(spark.range(3).count())],
        )
    assert completed_results == [3]
