"""Multi-probe cross-polytope LSH for cosine similarity, using fast Hadamard rotations (Andoni et al., 2015)."""

import math
from dataclasses import dataclass, replace

import numpy as np

# Shorter vectors are zero-padded to this length, below which three Hadamard rounds do not mix well.
MIN_WIDTH = 64
ROTATION_ROUNDS = 3

# Number of random pairs sampled to estimate the per-table collision probability at the threshold.
TRIAL_PAIRS = 4_000


@dataclass(frozen=True)
class CrossPolytopeHash:
    """LSH family whose per-table hash packs the nearest signed axis under each rotation into ``bits`` bits."""

    width: int
    bits: int
    tables: int
    probes: int

    @classmethod
    def tuned(
        cls,
        dimensions: int,
        min_buckets: float,
        cosine: float,
        miss_rate: float,
        probes: int,
    ):
        """Build a hash with at least ``min_buckets`` buckets and enough tables to meet ``miss_rate`` at ``cosine``."""
        width = max(MIN_WIDTH, 1 << (dimensions - 1).bit_length())
        base_lsh = cls(
            width,
            max(width.bit_length(), math.ceil(math.log2(max(min_buckets, 1)))),
            1,
            probes,
        )
        left, noise = np.random.default_rng(0).standard_normal((2, TRIAL_PAIRS, width))
        left = normalize_rows(left)
        orthogonal = normalize_rows(
            noise - left * np.sum(noise * left, axis=1, keepdims=True)
        )
        right = cosine * left + math.sqrt(1 - cosine**2) * orthogonal
        collisions = (
            (base_lsh.buckets(left)[:, :, None] == base_lsh.buckets(right)[:, None, :])
            .any(axis=(1, 2))
            .sum()
        )
        # Subtract two standard errors and one pair so that sampling noise does not reduce recall.
        lower_bound = max(
            collisions - 2 * math.sqrt(collisions * (1 - collisions / TRIAL_PAIRS)) - 1,
            1,
        )
        return replace(
            base_lsh,
            tables=math.ceil(math.log(miss_rate, 1 - lower_bound / TRIAL_PAIRS)),
        )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each unit vector's ``probes`` nearest buckets per table. Later tables have higher bucket IDs."""
        columns = np.ascontiguousarray(vectors.T, np.float32)
        return np.concatenate(
            [self._probed(columns, table_index) for table_index in range(self.tables)],
            axis=1,
        )

    def _probed(self, columns: np.ndarray, table_index: int) -> np.ndarray:
        num_vectors = columns.shape[1]
        buckets = np.full((num_vectors, 1), table_index)
        scores = np.zeros((num_vectors, 1), np.float32)
        for bit_offset in range(0, self.bits, self.width.bit_length()):
            bits = min(self.width.bit_length(), self.bits - bit_offset)
            rotated = apply_random_rotation(columns, (table_index, bit_offset))[
                : 2 ** (bits - 1)
            ].T
            vertices, vertex_scores = _select_top_k(
                np.arange(2**bits)[None],
                np.concatenate([rotated, -rotated], axis=1),
                self.probes,
            )
            buckets, scores = _select_top_k(
                (buckets[:, :, None] << bits | vertices[:, None, :]).reshape(
                    num_vectors, -1
                ),
                (scores[:, :, None] + vertex_scores[:, None, :]).reshape(
                    num_vectors, -1
                ),
                self.probes,
            )
        return buckets


def apply_random_rotation(columns: np.ndarray, seed: tuple[int, ...]) -> np.ndarray:
    """Pseudo-randomly rotate column vectors in O(d log d) using rounds of sign flips and Hadamard transforms."""
    width = len(columns)
    for signs in np.random.default_rng(seed).choice(
        [-1, 1], (ROTATION_ROUNDS, width, 1)
    ):
        columns = np.ascontiguousarray(
            columns * (signs / math.sqrt(width)).astype(columns.dtype)
        )
        for level in range(width.bit_length() - 1):
            halves = columns.reshape(2**level, 2, -1)
            halves[:, 0], halves[:, 1] = (
                halves[:, 0] + halves[:, 1],
                halves[:, 0] - halves[:, 1],
            )
    return columns


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero rows, avoiding overflow and underflow on very large or very small components."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _select_top_k(
    items: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    top_indices = np.argsort(-scores, axis=1)[:, :k]
    return np.take_along_axis(items, top_indices, axis=1), np.take_along_axis(
        scores, top_indices, axis=1
    )
