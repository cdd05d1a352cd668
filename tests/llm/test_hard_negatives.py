import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from stonetrade.llm.hard_negatives import mine_hard_negatives
from stonetrade.llm.kernels import bit_planes
from stonetrade.llm.kernels.leaderboard import TopKAccumulator


def is_anchor():
    return F.col("vec_id") % 4 == 0


def make_embeddings(spark, rows):
    df = spark.createDataFrame(
        rows, "vec_id long, embedding array<double>, label int"
    ).coalesce(3)
    return df.selectExpr("*", "'mine' AS vector", "false AS is_anchor", "0 AS score")


def reference_triples(rows):
    by_id = {}
    for vec_id, vector, label in rows:
        if None not in (vec_id, vector, label) and all(
            x is not None and math.isfinite(x) for x in vector
        ):
            entry = label, [math.floor(256 * x) for x in vector]
            by_id[vec_id] = min(entry, by_id.get(vec_id, entry))
    for anchor, (label, vector) in by_id.items():
        scores = {
            other: math.sumprod(vector[: len(other_vec)], other_vec[: len(vector)])
            for other, (_, other_vec) in by_id.items()
        }
        ranked = (
            sorted(scores.keys() - {anchor}, key=lambda other: (-scores[other], other))
            if anchor % 4 == 0
            else []
        )
        for positive in [other for other in ranked if by_id[other][0] == label][:5]:
            low, high = 30 * scores[positive], 90 * scores[positive]
            in_band = [other for other in ranked if low <= 100 * scores[other] <= high]
            for rank, negative in enumerate(
                [other for other in in_band if by_id[other][0] != label][:10], 1
            ):
                yield anchor, positive, rank, negative, scores[positive], scores[
                    negative
                ]


@pytest.mark.parametrize("largest", [0, 1, 128, 2**12, 2**25])
def test_table_lookups_give_exact_inner_products(largest):
    rng = np.random.default_rng(largest)
    anchors, candidates = (
        rng.integers(-largest, largest + 1, (count, 24)) for count in (7, 50)
    )
    anchors[0], anchors[1], candidates[0], candidates[1] = (
        largest,
        -largest,
        largest,
        -largest,
    )
    planes = bit_planes.pack_bit_planes(candidates)
    scores = bit_planes.inner_products(
        bit_planes.subset_sums(anchors, len(planes)), planes
    )
    assert np.array_equal(scores, candidates @ anchors.T)


def test_top_k_accumulator_matches_full_sort():
    rng = np.random.default_rng(0)
    candidates = np.stack(
        [rng.integers(0, 30, 300), rng.integers(-3, 3, 300), rng.permutation(300) - 150]
    )
    top_k = TopKAccumulator(contests=31, places=8)
    for batch in np.split(candidates, [0, 1, 40, 200], axis=1):
        top_k.offer(*batch)
    ranked = sorted(
        map(tuple, candidates.T.tolist()), key=lambda entry: (-entry[1], entry[2])
    )
    expected = [
        entry
        for group_id in range(31)
        for entry in [row for row in ranked if row[0] == group_id][:8]
    ]
    assert list(zip(*top_k.entries())) == expected


@pytest.mark.parametrize("block_components", [1 << 21, 7000])
def test_triples_match_brute_force(spark, block_components):
    rng = np.random.default_rng(1)
    rows = [
        (vec_id, rng.normal(0, 0.3, 13).tolist(), vec_id % 3)
        for vec_id in range(-50, 200)
    ]
    rows += [(vec_id, rows[0][1], vec_id % 5) for vec_id in range(200, 330)]
    rows += [
        (400, None, 1),
        (404, [1.0], None),
        (None, [1.0], 1),
        (408, [1.0, None], 1),
        (412, [math.nan], 1),
    ]
    rows += [
        (416, [-math.inf], 1),
        (420, [], 1),
        (424, [0.5, -40.0], 2),
        (428, [0.1] * 20, 9),
        rows[2],
        (8, [0.2], -1),
    ]
    rows += [
        (432, [1.0], 7),
        (436, [-1.0], 7),
        (440, [3e6, 1e6], 0),
        (441, [4e6], 0),
        (442, [2e6, -7.0], 1),
    ]
    result = mine_hard_negatives(
        make_embeddings(spark, rows), is_anchor(), block_components=block_components
    )
    assert sorted(map(tuple, result.collect())) == sorted(reference_triples(rows))


@pytest.mark.parametrize("rows", [[], [(1, [1.0], 0), (2, [1.0], 1)], [(0, [], 0)]])
def test_returns_no_triples_without_rows_anchors_or_positives(spark, rows):
    result = mine_hard_negatives(make_embeddings(spark, rows), is_anchor())
    assert result.collect() == [] and [dtype for _, dtype in result.dtypes] == [
        *["bigint"] * 2,
        "int",
        *["bigint"] * 3,
    ]


def test_rejects_vectors_too_large_for_exact_scores(spark):
    with pytest.raises(ValueError, match="too large"):
        mine_hard_negatives(make_embeddings(spark, [(0, [1e30], 0)]), is_anchor())
