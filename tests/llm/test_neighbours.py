"""Test one-bit quantization against its theoretical error bounds and nearest-neighbour search against brute force."""

import math

import numpy as np
import pytest

from tests.llm.corpora import add_placeholder_columns
from tests.support import collect_sorted_rows
from venturelake.llm.neighbours import build_index, nearest_neighbours
from venturelake.llm.one_bit_codes import Quantizer
from venturelake.runtime import create_small_dataframe


def make_vectors_df(spark, rows=()):
    return create_small_dataframe(spark, "vec_id long, embedding array<float>", rows)


def compute_recall(results, embeddings, k):
    """Return mean recall@k for (query_id, rank, vec_id, score) rows, asserting rank order and exact scores."""
    embeddings = np.asarray(embeddings, np.float64)
    recalls = []
    for query_id in {row[0] for row in results}:
        exact_scores = embeddings @ embeddings[query_id]
        exact_scores[query_id] = -math.inf
        _, ranks, neighbour_ids, actual_scores = zip(
            *(row for row in results if row[0] == query_id)
        )
        assert list(ranks) == list(range(1, k + 1)) and list(actual_scores) == sorted(
            actual_scores, reverse=True
        )
        assert actual_scores == pytest.approx(
            exact_scores[list(neighbour_ids)], rel=1e-12
        )
        recalls.append(
            len(set(neighbour_ids) & set(np.argsort(-exact_scores, kind="stable")[:k]))
            / k
        )
    return np.mean(recalls)


@pytest.mark.parametrize("bits", [64, 256])
def test_estimates_are_unbiased_and_within_error_bounds(bits):
    rng = np.random.default_rng(0)
    embeddings = rng.normal(1, 1, (2_000, 64)) * rng.uniform(0.1, 9, (2_000, 1))
    queries = rng.normal(1, 1, (50, 64))
    quantizer = Quantizer.around(embeddings.mean(axis=0), bits, seed=1)
    codes = quantizer.encode(embeddings)
    estimates, one_sigma_bounds = (
        quantizer.upper_bounds(codes, confidence)(queries) for confidence in (0, 1)
    )
    z_scores = (estimates - queries @ embeddings.T) / (one_sigma_bounds - estimates)
    assert codes.signs.shape == (2_000, bits // 8)
    assert (
        abs(z_scores.mean()) < 0.05
        and 0.7 < z_scores.std() < 1.05
        and (z_scores < -3).mean() < 0.003
    )


def test_recall_across_multiple_blocks_with_varying_vector_norms(spark):
    rng = np.random.default_rng(1)
    embeddings = (
        rng.normal(0.3, 1, (3_000, 48)) * rng.uniform(0.5, 2, (3_000, 1))
    ).astype(np.float32)
    vectors_df = make_vectors_df(spark, enumerate(embeddings.tolist()))
    neighbours_df = nearest_neighbours(
        build_index(vectors_df),
        vectors_df.filter("vec_id % 20 = 0"),
        block_vectors=900,
        block_queries=60,
    )
    actual = collect_sorted_rows(neighbours_df)
    assert len(actual) == 150 * 20 and compute_recall(actual, embeddings, 20) >= 0.995


def test_breaks_ties_by_id_with_many_identical_vectors(spark):
    random_vectors = np.random.default_rng(2).uniform(-1, 1, (900, 8)).tolist()
    vectors_df = make_vectors_df(
        spark,
        [
            (vec_id, [3.0] * 8 if vec_id % 3 == 0 else vector)
            for vec_id, vector in enumerate(random_vectors)
        ],
    )
    neighbours_df = nearest_neighbours(
        build_index(vectors_df), vectors_df.filter("vec_id = 3"), k=4, block_vectors=200
    )
    assert collect_sorted_rows(neighbours_df) == [
        (3, 1, 0, 72.0),
        (3, 2, 6, 72.0),
        (3, 3, 9, 72.0),
        (3, 4, 12, 72.0),
    ]


def test_edge_case_rows_and_column_name_collisions(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [-3.0]),
        (3, [2.0**100, 0.0, 5.0]),
        (None, [1.0, 1.0]),
    ]
    input_df = add_placeholder_columns(
        make_vectors_df(spark, [*rows, *enumerate(invalid_vectors, start=10)]),
        "code",
        "score",
        "query_block",
    )
    assert collect_sorted_rows(nearest_neighbours(build_index(input_df), input_df)) == [
        (1, 1, 3, 2.0**100),
        (1, 2, 2, -3.0),
        (2, 1, 1, -3.0),
        (2, 2, 3, -3 * 2.0**100),
        (3, 1, 1, 2.0**100),
        (3, 2, 2, -3 * 2.0**100),
    ]


def test_empty_and_single_row_tables_return_no_neighbours(spark):
    empty_df = make_vectors_df(spark)
    single_row_df = make_vectors_df(spark, [(1, [1.0])])
    for vectors_df, queries_df in [
        (empty_df, empty_df),
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ]:
        assert nearest_neighbours(build_index(vectors_df), queries_df).collect() == []
