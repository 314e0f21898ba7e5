import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from lastknown.llm import minhash_dedup
from lastknown.llm.minhash_dedup import (
    MinHashConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from lastknown.llm.shingles import half_keys, shingle_sets
from tests.llm.made_up import (
    documents,
    generate_text,
    find_connected_components,
    with_conflicting_columns,
    words,
)


def shingles(text):
    tokens = text.encode().lower().split()
    return {
        tuple(tokens[start : start + 5])
        for start in range(max(len(tokens) - 4, bool(tokens)))
    }


def apply_random_edits(original, rng, num_edits):
    edited = list(original)
    for _ in range(num_edits):
        edited[rng.randrange(len(edited))] = str(rng.random())
    return edited


@pytest.mark.parametrize("percent, tile_load", [(80, 500_000), (85, 6_000)])
def test_groups_match_brute_force(spark, monkeypatch, percent, tile_load):
    monkeypatch.setattr(minhash_dedup, "TILE_LOAD", tile_load)
    rng = random.Random(percent)
    large_cluster = [
        apply_random_edits(words(0, 150), rng, rng.randint(0, 5)) for _ in range(200)
    ]
    chain = [words(1, 500)[start : start + 104] for start in range(0, 390, 7)]
    shared_prefix_docs = [
        words(2, 80) + words(100 + seed, rng.randint(1, 40)) for seed in range(80)
    ]
    small_clusters = [
        apply_random_edits(words(seed, 90), rng, rng.randint(0, 2))
        for seed in range(10, 50)
        for _ in range(3)
    ]
    texts = [
        " ".join(tokens)
        for tokens in large_cluster + chain + shared_prefix_docs + small_clusters
    ]
    rng.shuffle(texts)
    doc_shingles = [*map(shingles, texts)]
    pairs = combinations(range(len(doc_shingles)), 2)
    group_ids = find_connected_components(
        range(len(doc_shingles)),
        [
            (a, b)
            for a, b in pairs
            if 100 * len(doc_shingles[a] & doc_shingles[b])
            >= percent * len(doc_shingles[a] | doc_shingles[b])
        ],
    )
    result_df = group_near_duplicates(
        documents(spark, enumerate(texts)), MinHashConfig(percent / 100)
    )
    assert sorted(result_df.collect()) == [
        (n, len(doc_shingles[n]), group_ids[n], group_ids[n] == n)
        for n in range(len(doc_shingles))
    ]


def test_handles_edge_cases_duplicates_and_pair_exactly_at_threshold(spark):
    long_text = " ".join(map(str, range(200_000)))
    cases = [
        (1, None, 0, 1),
        (2, "", 0, 2),
        (3, " \n", 0, 3),
        (4, "Few\tWORDS É", 1, 4),
        (5, "few words É ", 1, 4),
        (5, "few words É ", 1, 4),
        (6, "few words é", 1, 6),
        (None, "few words é", 1, None),
        (7, "a b c d e f g h i", 5, 7),
        (8, "a b c d e f g h", 4, 7),
        (9, "a b c d e f g", 3, 9),
        (10, long_text, 199_996, 10),
        (11, f"{long_text} more", 199_997, 10),
        (11, "a second text", 1, 10),
    ]
    input_df = with_conflicting_columns(
        documents(spark, [case[:2] for case in cases]),
        "kept",
        "id",
        "n_shingles",
        "sketch",
    )
    expected_groups = [
        (doc_id, n_shingles, group_id, doc_id == group_id)
        for doc_id, _, n_shingles, group_id in cases
    ]
    assert Counter(group_near_duplicates(input_df).collect()) == Counter(
        expected_groups
    )
    expected_deduped = [
        (doc_id, text, *["clutter"] * 4)
        for doc_id, text, _, group_id in cases
        if doc_id == group_id
    ]
    assert Counter(drop_near_duplicates(input_df).collect()) == Counter(
        expected_deduped
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, generate_text(1, 50)), (2, generate_text(2, 50))]]
)
def test_input_without_candidate_pairs_is_unchanged(spark, rows):
    assert sorted(drop_near_duplicates(documents(spark, rows)).collect()) == rows


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.85, 0.95, 1.0])
def test_false_negative_rate_at_threshold_is_within_configured_limit(threshold):
    config = MinHashConfig(threshold, miss_rate=0.01)
    collision_counts = np.random.default_rng(0).binomial(
        config.collection_size, threshold**3, (2, 500_000)
    )
    assert (
        np.mean(
            (collision_counts.min(axis=0) == 0)
            | (collision_counts.sum(axis=0) < config.least_shared)
        )
        <= 0.0105
    )


def test_half_key_collision_mean_and_variance_match_ideal_minhash():
    paired_docs = [
        [str(1_000 * pair + n) for n in range(start, start + 94)]
        for pair in range(3_000)
        for start in (0, 10)
    ]
    keys = half_keys(
        shingle_sets([" ".join(tokens).encode() for tokens in paired_docs], 5), 28, 3
    )
    collision_counts = (keys[::2] == keys[1::2]).sum(axis=1)
    assert collision_counts.mean() == pytest.approx(28 * 0.8**3, rel=0.02)
    assert np.var(collision_counts) == pytest.approx(
        28 * 0.8**3 * (1 - 0.8**3), rel=0.1
    )
