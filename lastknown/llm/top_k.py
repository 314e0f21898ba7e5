"""Exact maximum inner product search on integer vectors, using branch and bound over blocks of dimensions."""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
    zeroifnull,
)

from lastknown.llm.batches import to_padded_matrix
from lastknown.session import get_shuffle_partitions

# Approximate limits per tile: the candidate and query counts bound its runtime,
# and the number of vector components on each side bounds its memory.
TILE_CANDIDATES = 65_536
TILE_QUERIES = 16_384
TILE_COMPONENTS = 2**22

# Tiles shrink, down to a minimum number of candidates, so that each task gets several.
TILES_PER_TASK = 4
MIN_TILE_CANDIDATES = 8_192

# Batch sizes within a task: queries per batch, candidates per batch, and dimensions accumulated per step.
QUERIES_AT_ONCE = 128
STRIP_CANDIDATES = 1_024
BLOCK_DIMENSIONS = 8

# Once pruning leaves at most this fraction of pairs, scoring them by index is cheaper than a dense matrix product.
COMPACTION_THRESHOLD = 0.05


class _Columns(NamedTuple):
    """Vectors in columnar layout: ``blocks[b, d, n]``, with the residual norm ``rest[b, n]`` after block b."""

    ids: np.ndarray
    blocks: np.ndarray
    rest: np.ndarray

    def between(self, start: int, stop: int) -> "_Columns":
        return _Columns(*(array[..., start:stop] for array in self))


def search_top_k(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` candidates (all, if fewer) as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both DataFrames have a ``vec_id`` and an integer ``embedding``. The score is the exact inner product, ties go to
    the smaller ID, and self-matches by ID are excluded. Query blocks and candidate blocks are paired into tiles, each
    of which emits ``k`` rows per query. Within a tile, scores accumulate one block of dimensions at a time, and a pair
    is pruned as soon as the product of its residual norms shows that it cannot enter the query's current top ``k``.

    Rows with a null ID, vector or component are skipped, as are vectors whose squared norm overflows 64 bits.
    Shorter vectors are zero-padded. Rows are deduplicated by ID, keeping the lexicographically smallest vector.
    Other columns are ignored, and the result is empty if either input is.
    """
    if k < 1:
        raise ValueError("k must be positive")
    size_aggs = count("*"), zeroifnull(F.max(size("embedding")))
    counts, dimensions = zip(
        *(df.agg(*size_aggs).first() for df in (queries, candidates))
    )
    query_blocks, candidate_blocks = choose_tile_grid(
        *counts, max(dimensions), get_shuffle_partitions(candidates.sparkSession)
    )
    tiled_queries = _replicate_to_tiles(
        queries, "row", query_blocks, "column", candidate_blocks
    ).withColumn("is_query", lit(True))
    tiled_candidates = _replicate_to_tiles(
        candidates, "column", candidate_blocks, "row", query_blocks
    ).withColumn("is_query", lit(False))

    def search(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, k)

    tiles = tiled_queries.unionByName(tiled_candidates).groupBy("row", "column")
    tile_results = tiles.applyInArrow(search, "query_id long, vec_id long, score long")
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return tile_results.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)


def choose_tile_grid(
    num_queries: int, num_candidates: int, dimensions: int, tasks: int
) -> tuple[int, int]:
    """Return the number of query blocks and candidate blocks. The grid does not affect search results.

    Each side is shuffled once per block of the other, so tiles are as large as possible while keeping all tasks busy.
    """
    max_vectors = math.ceil(TILE_COMPONENTS / max(dimensions, 1))
    query_blocks = max(math.ceil(num_queries / min(TILE_QUERIES, max_vectors)), 1)
    blocks_for_size = num_candidates / min(TILE_CANDIDATES, max_vectors)
    blocks_for_parallelism = min(
        num_candidates / MIN_TILE_CANDIDATES, TILES_PER_TASK * tasks / query_blocks
    )
    return query_blocks, math.ceil(max(blocks_for_size, blocks_for_parallelism, 1))


def _replicate_to_tiles(
    vectors: DataFrame,
    block_col: str,
    num_blocks: int,
    other_block_col: str,
    num_other_blocks: int,
) -> DataFrame:
    """Hash-partition the valid vectors into blocks and replicate each once per block of the other side."""
    typed_df = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast("array<long>")
    )
    valid_df = typed_df.filter(
        col("vec_id").isNotNull() & forall("embedding", lambda x: x.isNotNull())
    )
    bucketed_df = valid_df.withColumn(
        block_col, pmod(xxhash64("vec_id"), num_blocks).cast("int")
    )
    return bucketed_df.withColumn(
        other_block_col, explode(sequence(lit(0), lit(num_other_blocks - 1)))
    )


def _search_tile(tile: pa.Table, k: int) -> pa.Table:
    ids = tile["vec_id"].to_numpy()
    is_query = tile["is_query"].to_numpy()
    vectors = to_padded_matrix(tile["embedding"], np.int64, width=1)
    squares = np.square(vectors, dtype=np.float64)
    fits_int64 = squares.sum(axis=1) < 2.0**63
    max_squared_norm = squares[fits_int64].sum(axis=1).max(initial=0)
    # High-magnitude dimensions go first to tighten the bounds early. Doubles are exact for all but huge components.
    dimension_order = np.argsort(-squares[fits_int64].sum(axis=0))
    dtype = np.float64 if max_squared_norm < 2.0**52 else np.int64
    queries, candidates = (
        _to_column_blocks(ids[rows], vectors[rows][:, dimension_order].astype(dtype))
        for rows in (
            _deduplicate_by_id(ids, vectors, fits_int64 & side_mask)
            for side_mask in (is_query, ~is_query)
        )
    )
    results = [np.empty((3, 0), np.int64)]
    for start in range(0, len(queries.ids), QUERIES_AT_ONCE):
        results.append(
            _find_top_k_pairs(
                queries.between(start, start + QUERIES_AT_ONCE),
                candidates,
                k,
                slack=1e-9 * max_squared_norm,
            )
        )
    return pa.table([*np.concatenate(results, axis=1)], ["query_id", "vec_id", "score"])


def _deduplicate_by_id(
    ids: np.ndarray, vectors: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    """Return the row indices selected by ``mask`` in ascending ID order, keeping the smallest vector for each ID."""
    rows = np.flatnonzero(mask)
    if len(np.unique(ids[rows])) < len(rows):
        rows = rows[np.lexsort(vectors[rows].T[::-1])]
    return rows[np.unique(ids[rows], return_index=True)[1]]


def _to_column_blocks(ids: np.ndarray, vectors: np.ndarray) -> _Columns:
    columns = np.pad(
        np.ascontiguousarray(vectors.T),
        [(0, -vectors.shape[1] % BLOCK_DIMENSIONS), (0, 0)],
    )
    blocks = columns.reshape(
        len(columns) // BLOCK_DIMENSIONS, BLOCK_DIMENSIONS, len(ids)
    )
    suffix_squared_norms = (
        np.square(blocks, dtype=np.float64).sum(axis=1)[::-1].cumsum(axis=0)[::-1]
    )
    return _Columns(
        ids, blocks, np.sqrt(np.pad(suffix_squared_norms[1:], [(0, 1), (0, 0)]))
    )


def _find_top_k_pairs(
    queries: _Columns, candidates: _Columns, k: int, slack: float
) -> np.ndarray:
    """Return the top pairs as an array with three rows: query ID, candidate ID and score.

    The first candidate batches are small, to establish pruning thresholds early.
    """
    top_pairs = np.empty((3, 0), np.int64)
    thresholds = np.full(len(queries.ids), -np.inf)
    start = 0
    while start < len(candidates.ids):
        batch = candidates.between(start, start + min(start + 4 * k, STRIP_CANDIDATES))
        start += len(batch.ids)
        query_idx, candidate_idx, scores = _score_and_prune(queries, batch, thresholds)
        is_not_self = queries.ids[query_idx] != batch.ids[candidate_idx]
        top_pairs = np.concatenate(
            [
                top_pairs,
                np.stack([query_idx, batch.ids[candidate_idx], scores])[:, is_not_self],
            ],
            axis=1,
        )
        top_pairs = top_pairs[
            :, np.lexsort((top_pairs[1], -top_pairs[2], top_pairs[0]))
        ]
        rank = (
            np.arange(top_pairs.shape[1])
            - np.searchsorted(top_pairs[0], top_pairs[0])
            + 1
        )
        # Later candidates have larger IDs and lose ties, so they must exceed the k-th best score by at least one.
        thresholds[top_pairs[0, rank == k]] = top_pairs[2, rank == k] + 1 - slack
        top_pairs = top_pairs[:, rank <= k]
    return np.stack([queries.ids[top_pairs[0]], *top_pairs[1:]])


def _score_and_prune(
    queries: _Columns, candidates: _Columns, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query index, candidate index and score of each pair that meets its query's threshold."""
    block_iter = zip(queries.blocks, candidates.blocks, queries.rest, candidates.rest)
    partial_scores = np.zeros(
        (len(queries.ids), len(candidates.ids)), queries.blocks.dtype
    )
    for query_block, candidate_block, query_residual, candidate_residual in block_iter:
        partial_scores += query_block.T @ candidate_block
        is_active = (
            partial_scores + np.outer(query_residual, candidate_residual)
            >= thresholds[:, None]
        )
        if np.count_nonzero(is_active) <= COMPACTION_THRESHOLD * is_active.size:
            break
    query_idx, candidate_idx = np.nonzero(is_active)
    scores = partial_scores[query_idx, candidate_idx]
    for query_block, candidate_block, query_residual, candidate_residual in block_iter:
        scores += np.einsum(
            "dn,dn->n", query_block[:, query_idx], candidate_block[:, candidate_idx]
        )
        is_active = (
            scores + query_residual[query_idx] * candidate_residual[candidate_idx]
            >= thresholds[query_idx]
        )
        query_idx = query_idx[is_active]
        candidate_idx = candidate_idx[is_active]
        scores = scores[is_active]
    return query_idx, candidate_idx, scores.astype(np.int64)
