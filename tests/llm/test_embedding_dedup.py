from collections import Counter

import numpy as np
import pytest

from lastknown.llm import embedding_dedup
from lastknown.llm.cross_polytope import (
    CrossPolytopeHash,
    apply_random_rotation,
    normalize_rows,
)
from lastknown.llm.embedding_dedup import group_near_duplicate_vectors
from lastknown.session import create_small_dataframe
from tests.llm.made_up import find_connected_components, with_conflicting_columns


def vectors(spark, rows):
    return create_small_dataframe(
        spark, rows, "vec_id long, embedding array<double>, label int"
    )


def test_random_rotation_preserves_norms_and_angles():
    rotated = apply_random_rotation(np.eye(128), (0, 0))
    assert (
        rotated.T @ rotated == pytest.approx(np.eye(128))
        and np.abs(rotated).max() < 0.5
    )


@pytest.mark.parametrize("buckets", [1, 10**4, 10**7])
def test_recall_at_threshold_holds_across_bucket_counts(buckets):
    lsh = CrossPolytopeHash.tuned(64, buckets, cosine=0.93, miss_rate=0.01, probes=4)
    orthonormal_pairs = np.linalg.qr(
        np.random.default_rng(5).standard_normal((3_000, 64, 2))
    )[0]
    left_buckets = lsh.buckets(orthonormal_pairs[:, :, 0])
    right_buckets = lsh.buckets(orthonormal_pairs @ [0.93, np.sqrt(1 - 0.93**2)])
    assert (
        np.mean([bool(set(a) & set(b)) for a, b in zip(left_buckets, right_buckets)])
        > 0.985
    )


@pytest.mark.parametrize("slice_vectors, bucket_vectors", [(1_024, 256), (50, 1)])
def test_neighbor_counts_and_groups_match_brute_force(
    spark, monkeypatch, slice_vectors, bucket_vectors
):
    monkeypatch.setattr(embedding_dedup, "SLICE_VECTORS", slice_vectors)
    monkeypatch.setattr(embedding_dedup, "BUCKET_VECTORS", bucket_vectors)
    rng = np.random.default_rng(0)
    centroids = rng.standard_normal((40, 48))[np.maximum(rng.integers(-20, 40, 600), 0)]
    points = centroids + rng.choice(
        [0, 0.1, 0.25, 0.35], (600, 1)
    ) * rng.standard_normal((600, 48))
    labels = rng.integers(0, 2, 600)
    adjacency = (
        (normalize_rows(points) @ normalize_rows(points).T >= 0.93)
        & (labels == labels[:, None])
        & ~np.eye(600, dtype=bool)
    )
    group_ids = find_connected_components(range(600), np.argwhere(adjacency).tolist())
    input_df = vectors(spark, zip(range(600), points.tolist(), labels.tolist()))
    result_df = group_near_duplicate_vectors(input_df, within="label", miss_rate=1e-6)
    assert sorted(result_df.collect()) == [
        (n, adjacency[n].sum(), group_ids[n], group_ids[n] == n) for n in range(600)
    ]


def test_handles_edge_cases_duplicates_and_conflicting_columns(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    singletons = [(100 + n, vector, 0) for n, vector in enumerate(invalid_vectors * 2)]
    singletons += [
        (5, [1.0, 2.0], None),
        (6, [1.0, 2.0], None),
        (7, [1.0, 2.0], 1),
        (8, [1.0, 2.0, 0.0], 0),
    ]
    singletons += [(9, [-1.0, -2.0], 0), (None, [1.0, 2.0], 0), (10, [1.0] * 300, 0)]
    duplicates = [
        (1, [1.0, 2.0], 0),
        *[(2, [1.0, 2.0], 0)] * 2,
        (3, [1e300, 2e300], 0),
        (4, [1e-300, 2e-300], 0),
    ]
    result_df = group_near_duplicate_vectors(
        with_conflicting_columns(
            vectors(spark, singletons + duplicates), "kept", "space", "first"
        ),
        within="label",
    )
    expected = [(row[0], 0, row[0], True) for row in singletons] + [
        (row[0], 3, 1, row[0] == 1) for row in duplicates
    ]
    assert Counter(result_df.collect()) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicate_vectors(vectors(spark, [])).collect() == []
