"""Test MaxScore top-k search against brute-force scoring."""

from random import Random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_rows_equal, make_df
from vaultweave.llm.search import quantize, top_k


def make_vectors_df(rows):
    return make_df("vec_id long, vector array<long>", rows)


def brute_force_top_k(queries, rows, k):
    results = []
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, vector, strict=False)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(scores)[:k], start=1)
        ]
    return results


@pytest.mark.parametrize(
    "values",
    [
        range(-100, 100),
        [0] * 12 + [1, 2, 90],
        [-1, 0, 1],
        range(-9, 0),
        range(-(10**6), 10**6),
        [-(2**28), 2**28, 1],
    ],
    ids=["dense", "sparse", "tied", "negative", "large", "huge"],
)
def test_pruned_search_matches_brute_force(values):
    rng = Random(1)
    rows = [(vec_id, rng.choices(values, k=24)) for vec_id in range(600)]
    queries = [*rows[::20], (1000, [0] * 24), (1001, [1] * 24)]
    result_df = top_k(
        make_vectors_df(queries),
        make_vectors_df(rows),
        5,
        shard_rows=250,
        block_rows=12,
    )
    assert_rows_equal(result_df, brute_force_top_k(queries, rows, 5))


def test_handles_shards_smaller_than_k_ragged_vectors_and_duplicates():
    rows = [(1, [1, 2]), (2, [3]), (3, []), (4, [0, 1, 5]), (4, [7]), (5, [-1] * 5000)]
    invalid_rows = [(None, [9, 9]), (6, None), (7, [9, None])]
    vectors_df = with_conflicting_columns(make_vectors_df(rows + rows + invalid_rows))
    assert_rows_equal(
        top_k(vectors_df, vectors_df, 9, shard_rows=2, block_rows=2),
        brute_force_top_k(rows, rows, 9),
    )


def test_overflowing_scores_are_clamped_to_long_range():
    vectors_df = make_vectors_df([(1, [1 << 40]), (2, [1 << 41]), (3, [-(1 << 41)])])
    assert_rows_equal(
        top_k(vectors_df.where("vec_id = 1"), vectors_df, 2),
        [(1, 1, 2, (1 << 63) - 1), (1, 2, 3, -(1 << 63))],
    )


def test_empty_input_or_single_vector_returns_no_neighbors():
    single_df = make_vectors_df([(1, [1])])
    empty_df = make_vectors_df([])
    assert [
        top_k(*pair, 5).count()
        for pair in [
            (single_df, empty_df),
            (empty_df, single_df),
            (empty_df, empty_df),
            (single_df, single_df),
        ]
    ] == [0] * 4


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors():
    vectors = [
        [0.5, -0.001, 0.0039],
        [],
        None,
        [1.0, None],
        [float("nan")],
        [float("-inf")],
    ]
    result_df = make_df("x array<float>", [(vector,) for vector in vectors]).select(
        quantize(F.col("x"))
    )
    assert [row[0] for row in result_df.collect()] == [
        [128, -1, 0],
        [],
        None,
        None,
        None,
        None,
    ]
