"""Word shingle sets, MinHash sketches and exact Jaccard similarity for the texts within a single task."""

from collections.abc import Sequence
from fractions import Fraction

import numpy as np

from lastknown.llm.batches import lengths_to_offsets, concat_ranges
from lastknown.llm.words import GOLDEN_GAMMA, Words, mix64


def shingle_sets(texts: Sequence[bytes], width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles, after ASCII lowercasing.

    A text with fewer than ``width`` words produces one shingle, and a text with no words produces none.
    """
    words = Words([text.lower() for text in texts])
    counts = np.diff(words.bounds)
    # Zero-pad each text to complete its last shingles and keep them from overlapping the next text.
    starts = lengths_to_offsets(counts + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], counts)] = words.hashes()
    hashes = np.zeros(starts[-1], np.uint64)
    for shift in range(width):
        hashes = hashes * GOLDEN_GAMMA + padded[shift : shift + len(hashes)]
    hashes = mix64(hashes)
    ends = starts[:-1] + np.maximum(counts - width + 1, counts > 0)
    return [
        _distinct(hashes[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]


def half_keys(
    sets: Sequence[np.ndarray], num_keys: int, minhashes_per_key: int
) -> np.ndarray:
    """Return ``num_keys`` LSH keys per non-empty set, each combining a separate group of MinHash values."""
    keys = np.tile(np.arange(num_keys, dtype=np.uint64), (len(sets), 1))
    if sets:
        values = np.concatenate(sets).astype(np.uint32)
        starts = lengths_to_offsets([*map(len, sets)])[:-1]
        # Multiplying by an odd number permutes the 32-bit values, which are already well mixed.
        multipliers = (
            mix64(
                np.arange(1, num_keys * minhashes_per_key + 1, dtype=np.uint64)
            ).astype(np.uint32)
            | 1
        )
        for row in multipliers.reshape(minhashes_per_key, num_keys):
            minhashes = np.stack(
                [
                    np.minimum.reduceat(values * multiplier, starts)
                    for multiplier in row
                ],
                axis=1,
            )
            keys = mix64(keys * GOLDEN_GAMMA + minhashes)
    return keys.view(np.int64)


def find_similar_pairs(
    sets: Sequence[np.ndarray],
    queries: np.ndarray,
    candidates: np.ndarray,
    threshold: Fraction,
) -> tuple[np.ndarray, np.ndarray]:
    """Return (query, candidate) pairs whose exact Jaccard similarity meets the threshold, using an inverted index."""
    sizes = np.array([len(sets[candidate]) for candidate in candidates])
    shingles = np.concatenate([sets[candidate] for candidate in candidates])
    order = np.argsort(shingles)
    shingles = shingles[order]
    postings = np.repeat(np.arange(len(candidates)), sizes)[order]
    matches = []
    for query in queries.tolist():
        starts = np.searchsorted(shingles, sets[query])
        ends = np.searchsorted(shingles, sets[query], "right")
        overlap = np.bincount(
            postings[concat_ranges(starts, ends - starts)], minlength=len(candidates)
        )
        union = sizes + len(sets[query]) - overlap
        matches.append(
            candidates[
                (overlap > 0)
                & (overlap * threshold.denominator >= union * threshold.numerator)
            ]
        )
    return np.repeat(queries, [*map(len, matches)]), np.concatenate(matches)


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_new = np.ones(len(values), bool)
    is_new[1:] = values[1:] != values[:-1]
    return values[is_new]
