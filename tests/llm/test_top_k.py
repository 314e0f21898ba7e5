import numpy as np
import pytest
from pyspark.sql.functions import col

from lastknown.llm import top_k
from lastknown.llm.top_k import search_top_k, choose_tile_grid
from lastknown.llm.vectors import quantize_vector
from lastknown.session import create_small_dataframe
from tests.llm.made_up import with_conflicting_columns


def vectors(spark, rows, element_type="long"):
    return create_small_dataframe(
        spark, rows, f"vec_id long, embedding array<{element_type}>"
    )


def brute_force(queries, candidates, k):
    for query_id, query in queries:
        scored = [
            (-sum(a * b for a, b in zip(query, candidate)), candidate_id)
            for candidate_id, candidate in candidates
            if candidate_id != query_id
        ]
        yield from (
            (query_id, rank, candidate_id, -neg_score)
            for rank, (neg_score, candidate_id) in enumerate(
                sorted(scored)[:k], start=1
            )
        )


@pytest.mark.parametrize("largest, dimensions", [(1, 5), (60, 70), (4 * 10**8, 30)])
def test_pruned_search_matches_brute_force_with_ties_and_large_scores(
    spark, monkeypatch, largest, dimensions
):
    monkeypatch.setattr(top_k, "TILE_CANDIDATES", 700)
    monkeypatch.setattr(top_k, "TILE_QUERIES", 20)
    monkeypatch.setattr(top_k, "QUERIES_AT_ONCE", 8)
    rows = list(
        enumerate(
            np.random.default_rng(0)
            .integers(-largest, largest + 1, (1_500, dimensions))
            .tolist()
        )
    )
    result_df = search_top_k(vectors(spark, rows[::50]), vectors(spark, rows), 5)
    assert sorted(result_df.collect()) == list(brute_force(rows[::50], rows, 5))


def test_high_dimensional_outliers_shrink_tiles_and_keep_results_exact(
    spark, monkeypatch
):
    monkeypatch.setattr(top_k, "TILE_COMPONENTS", 4_000)
    rng = np.random.default_rng(1)
    rows = [
        (vec_id, rng.integers(-9, 10, 4 if vec_id % 40 else 500).tolist())
        for vec_id in range(100)
    ]
    assert choose_tile_grid(10, 100, 500, tasks=8) == (2, 13)
    result_df = search_top_k(vectors(spark, rows[::10]), vectors(spark, rows), 5)
    assert sorted(result_df.collect()) == list(brute_force(rows[::10], rows, 5))


@pytest.mark.parametrize("dimensions", [64, 4_096])
@pytest.mark.parametrize("candidates", [10**7, 10**9])
def test_tile_grid_respects_size_limit_and_uses_all_tasks(candidates, dimensions):
    queries = candidates // 50
    query_blocks, candidate_blocks = choose_tile_grid(
        queries, candidates, dimensions, tasks=1_000
    )
    assert (
        max(queries / query_blocks, candidates / candidate_blocks) * dimensions
        <= top_k.TILE_COMPONENTS
    )
    assert query_blocks * candidate_blocks >= 1_000


def test_handles_invalid_rows_duplicates_and_fewer_than_k_candidates(spark):
    valid_rows = [(1, [1.0, -0.001]), (2, [0.5]), (3, []), (4, [-1.0, 0.0, 2.0])]
    invalid_rows = [
        (None, [1.0]),
        (5, None),
        (6, [None]),
        (7, [float("nan")]),
        (8, [float("inf")]),
        (9, [1e30]),
    ]
    source_df = vectors(
        spark, [*valid_rows, *invalid_rows, (2, [0.5]), (2, [9.0])], "double"
    )
    source_df = with_conflicting_columns(
        source_df.withColumn("embedding", quantize_vector(col("embedding"), 256)),
        "row",
        "score",
        "rank",
    )
    quantized_rows = [(1, [256, -1]), (2, [128]), (3, []), (4, [-256, 0, 512])]
    assert sorted(search_top_k(source_df, source_df, 5).collect()) == list(
        brute_force(quantized_rows, quantized_rows, 5)
    )


def test_empty_input_or_self_match_returns_no_rows(spark):
    single_row_df = vectors(spark, [(1, [1])])
    empty_df = vectors(spark, [])
    for inputs in [
        (single_row_df, empty_df),
        (empty_df, single_row_df),
        (empty_df, empty_df),
        (single_row_df, single_row_df),
    ]:
        assert search_top_k(*inputs, 3).collect() == []
