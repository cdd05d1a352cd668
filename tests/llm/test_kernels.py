from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stonetrade.llm.kernels import words
from stonetrade.llm.kernels.arrays import Ragged, random_odd_numbers, prefix_sums
from stonetrade.llm.kernels.sketches import Banding, JointLikelihood, MinHash, SetSketch
from stonetrade.llm.support.batches import iter_array_slices
from tests.llm.corpora import build_shingles


def make_ragged(arrays):
    return Ragged(
        np.concatenate(arrays),
        prefix_sums(np.array([len(values) for values in arrays])),
    )


def make_set_pairs(num_pairs, num_shared, unique_counts):
    elements = random_odd_numbers(9, num_pairs, num_shared + sum(unique_counts))
    return make_ragged(list(elements[:, : num_shared + unique_counts[0]])), make_ragged(
        list(elements[:, unique_counts[0] :])
    )


@settings(deadline=None)
@given(
    st.lists(st.text("aAbÉé\0 \t\n\xa0", max_size=40), max_size=6), st.integers(1, 5)
)
def test_shingle_hashing_preserves_set_and_intersection_sizes(texts, shingle_size):
    hashed = words.shingle_sets(
        words.tokenize_whitespace([text.encode() for text in texts]).hashes,
        shingle_size,
    )
    expected = [build_shingles(text, shingle_size) for text in texts]
    assert hashed.sizes.tolist() == [len(shingles) for shingles in expected]
    for i, j in combinations(range(len(texts)), 2):
        assert len(np.intersect1d(hashed[i], hashed[j])) == len(
            expected[i] & expected[j]
        )


def test_long_word_hash_depends_on_every_byte():
    variants = [b"x" * index + b"y" + b"x" * (99 - index) for index in range(100)] + [
        b"x" * 100,
        b"x" * 100 + b"\0",
    ]
    assert len(set(words.tokenize_whitespace(variants).hashes.values)) == len(variants)


def test_array_slices_preserve_values_and_order():
    values = [b"", b"a" * 5000, *[b"bc"] * 100, b""]
    batches = [batch.to_pylist() for batch in iter_array_slices(pa.array(values), 1000)]
    assert sum(batches, []) == values and 5 < len(batches) < 12
    assert not list(iter_array_slices(pa.array([], pa.binary())))


def test_banding_maximizes_rows_per_band_for_target_recall():
    assert Banding.tuned(0.8, 0.99999, 256) == Banding(bands=38, rows=6)
    assert Banding.tuned(0.8, 0.999, 64) == Banding(bands=14, rows=4)
    with pytest.raises(ValueError):
        Banding.tuned(0.1, 0.999, 8)


def test_setsketch_union_is_elementwise_max_of_registers():
    sketcher = SetSketch(5, 0.8, Banding(16, 4))
    elements = random_odd_numbers(9, 3000)
    left, right, union, empty = sketcher.sketch(
        make_ragged([elements[:2], elements[1:], elements, elements[:0]])
    )
    assert np.array_equal(np.maximum(left, right), union) and not empty.any()
    assert np.array_equal(sketcher.sketch(make_ragged([elements[:2]]))[0], left)


@pytest.mark.parametrize("kind", [MinHash, SetSketch])
def test_band_collision_rate_matches_theoretical_probability(kind):
    sketcher = kind(5, 0.8, Banding(bands=14, rows=4))
    left, right = (
        sketcher.banding.keys(sketcher.sketch(sets))
        for sets in make_set_pairs(3000, 40, (5, 5))
    )
    assert (left == right).mean() == pytest.approx(0.8**4, abs=0.01)
    assert (left == right).any(axis=1).mean() > 0.997


def test_joint_estimator_outperforms_register_match_rate_and_prunes_only_dissimilar_pairs():
    sketcher = SetSketch(5, 0.8, Banding(bands=38, rows=6))
    left, right = map(sketcher.sketch, make_set_pairs(300, 80, (1, 19)))
    likelihoods = [
        JointLikelihood(first, 81, second[None], np.array([99]))
        for first, second in zip(left, right)
    ]
    estimates = np.concatenate([likelihood.estimate() for likelihood in likelihoods])
    assert (
        np.abs(estimates - 0.8).mean()
        < 0.7 * np.abs((left == right).mean(axis=1) - 0.8).mean()
    )
    grid = np.linspace(0.01, 81 / 99, 2000)
    assert grid[likelihoods[0].log_likelihood(grid).argmax()] == pytest.approx(
        estimates[0], abs=0.002
    )
    assert all(
        sketcher.plausible(first, 81, second[None], np.array([99]))
        for first, second in zip(left, right)
    )
    left, right = map(sketcher.sketch, make_set_pairs(50, 40, (30, 30)))
    assert not any(
        sketcher.plausible(first, 70, second[None], np.array([70]))
        for first, second in zip(left, right)
    )
