"""Group near-duplicate embeddings using cross-polytope LSH and exact cosine similarity verification."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)

from lastknown.llm.batches import to_padded_matrix
from lastknown.llm.components import find_local_roots, with_components
from lastknown.llm.cross_polytope import CrossPolytopeHash, normalize_rows
from lastknown.llm.frames import materialize, with_group_totals
from lastknown.llm.vectors import is_valid_vector

# Target bucket size used to choose the hash length. At this size, comparing costs about as much as shuffling.
BUCKET_VECTORS = 256

# Larger buckets are split into slices of about this size, and each pair of slices is compared in its own tile.
SLICE_VECTORS = 1_024


def group_near_duplicate_vectors(
    vectors: DataFrame,
    cosine: float = 0.93,
    within: str | None = None,
    miss_rate: float = 1e-4,
    probes: int = 4,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` (the component's smallest ID) and ``kept`` for each row.

    Two rows are linked if they have the same ``within`` value and ``embedding`` length, and their double-precision
    cosine similarity is at least ``cosine``. Candidate pairs share one of their ``probes`` nearest buckets in some
    hash table. The number of tables scales with the data, so the false negative rate at the threshold stays at
    ``miss_rate``. Identical vectors are deduplicated before comparison. Pairs are never materialized as rows: each
    tile emits a neighbor count per vector and only the edges needed to connect them.

    Vectors that are null, empty or zero, have a null or non-finite component, or have a null ID or ``within`` value
    are never linked and always kept. Rows that share an ID are represented by their smallest vector and get the same
    result. Other columns are ignored, and empty input returns no rows.
    """
    if not (0 < cosine <= 1 and 0 < miss_rate < 1 and probes >= 1):
        raise ValueError(
            "the cosine and the miss rate lie between 0 and 1, and a table needs a probe"
        )
    label = col(within) if within else lit(0)
    labeled = vectors.select(
        col("vec_id").cast("long"), label.alias("label"), "embedding"
    )
    valid_vectors = materialize(_with_duplicate_counts(labeled), "vectors")
    deduplicated = valid_vectors.filter(col("vec_id") == col("first"))

    space_counts = deduplicated.groupBy("space").count()
    max_count, max_dims = space_counts.agg(
        F.max("count"), F.max("space.dimensions")
    ).first()
    lsh = CrossPolytopeHash.tuned(
        max_dims or 1,
        (max_count or 0) * probes / BUCKET_VECTORS,
        cosine,
        miss_rate,
        probes,
    )
    hashed = materialize(
        deduplicated.select("vec_id", "space", _lsh_buckets(lsh).alias("buckets")),
        "vector-buckets",
    )
    tiles = _assign_tiles(hashed, deduplicated).groupBy(
        "space", "bucket", "row", "column"
    )

    def verify_tile(tile: pa.Table) -> pa.Table:
        return _verify_tile_pairs(tile, lsh, cosine)

    matches = materialize(
        tiles.applyInArrow(verify_tile, "vec_id long, partners long, other long"),
        "vector-links",
    )
    degrees = matches.groupBy("vec_id").agg(F.sum("partners").alias("partners"))
    link_counts = valid_vectors.select("vec_id", "first", "copies").join(
        degrees, "vec_id", "left"
    )
    link_counts = with_group_totals(
        link_counts, ["first"], "vec_id", shared=coalesce(F.max("partners"), lit(0))
    )
    link_counts = link_counts.select(
        "vec_id", (col("shared") + col("copies") - 1).alias("n_links")
    )
    edges = (
        matches.select("vec_id", "other")
        .union(valid_vectors.select("vec_id", "first"))
        .toDF("node", "other")
    )
    return with_components(
        labeled.select("vec_id")
        .join(link_counts, "vec_id", "left")
        .fillna(0, "n_links"),
        "vec_id",
        edges,
    )


def _with_duplicate_counts(df: DataFrame) -> DataFrame:
    """Return valid vectors with the size (``copies``) and smallest ID (``first``) of their exact-duplicate group."""
    embedding = col("embedding")
    valid_rows = df.dropna().filter(
        is_valid_vector(embedding) & exists(embedding, lambda x: x != 0)
    )
    point = col("point")
    vectors = valid_rows.groupBy("vec_id").agg(
        F.min(struct("label", embedding)).alias("point")
    )
    vectors = vectors.select(
        "vec_id",
        "point.embedding",
        struct("point.label", size("point.embedding").alias("dimensions")).alias(
            "space"
        ),
        struct(*(xxhash64(lit(seed), point) for seed in range(2))).alias("digest"),
    )
    return with_group_totals(
        vectors, ["digest"], "vec_id", first=F.min("vec_id"), copies=count("*")
    ).drop("digest")


def _lsh_buckets(lsh: CrossPolytopeHash) -> Column:
    def compute_buckets(vectors: pa.Array) -> pa.Array:
        chunks = (
            vectors[start : start + SLICE_VECTORS]
            for start in range(0, len(vectors), SLICE_VECTORS)
        )
        buckets = np.concatenate(
            [
                lsh.buckets(
                    normalize_rows(to_padded_matrix(chunk, np.float64, lsh.width))
                )
                for chunk in chunks
            ]
        )
        return pa.FixedSizeListArray.from_arrays(
            buckets.ravel(), buckets.shape[1]
        ).cast(pa.list_(pa.int64()))

    return arrow_udf(compute_buckets, "array<long>")("embedding")


def _assign_tiles(hashed: DataFrame, vectors: DataFrame) -> DataFrame:
    """Assign each vector to its slice's tiles in every shared bucket.

    IDs are assigned before the embeddings are joined, so the embeddings are shuffled only once.
    """
    entries = hashed.select("vec_id", "space", explode("buckets").alias("bucket"))
    collisions = with_group_totals(
        entries, ["space", "bucket"], "vec_id", col("size") > 1, size=count("*")
    )
    assignment = struct("bucket", ceil(col("size") / SLICE_VECTORS).alias("slices"))
    assignments = collisions.groupBy("vec_id").agg(
        collect_list(assignment).alias("seats")
    )
    joined = assignments.join(hashed, "vec_id").join(
        vectors.select("vec_id", "embedding", "copies"), "vec_id"
    )
    return (
        joined.select(
            "vec_id", "space", "embedding", "copies", "buckets", inline("seats")
        )
        .withColumn("own", pmod(xxhash64("vec_id", "bucket"), "slices"))
        .withColumn("partner", explode(sequence(lit(0), col("slices") - 1)))
        .withColumns(
            {"row": least("own", "partner"), "column": greatest("own", "partner")}
        )
        .drop("slices", "partner")
    )


def _verify_tile_pairs(
    tile: pa.Table, lsh: CrossPolytopeHash, cosine: float
) -> pa.Table:
    """Return the neighbor count (``partners``) and local component root (``other``) of a tile's linked vectors."""
    ids, copies, slice_ids = (
        tile[name].to_numpy() for name in ("vec_id", "copies", "own")
    )
    bucket, row, column = (
        tile[name][0].as_py() for name in ("bucket", "row", "column")
    )
    unit_vectors = normalize_rows(to_padded_matrix(tile["embedding"], np.float64))
    row_indices = np.flatnonzero(slice_ids == row)
    column_indices = np.flatnonzero(slice_ids == column)
    is_similar = unit_vectors[row_indices] @ unit_vectors[column_indices].T >= cosine
    left, right = np.nonzero(np.triu(is_similar, 1) if row == column else is_similar)
    left = row_indices[left]
    right = column_indices[right]

    # Count each pair only in its lowest shared bucket to avoid double counting.
    probed_buckets = to_padded_matrix(tile["buckets"], np.int64).T.reshape(
        lsh.tables, lsh.probes, -1
    )
    for table in probed_buckets[: (bucket >> lsh.bits) + 1] if len(left) else ():
        for probe in table:
            left_buckets = probe[left]
            is_new = (left_buckets >= bucket) | (left_buckets != table[:, right]).all(
                axis=0
            )
            left, right = left[is_new], right[is_new]

    bincount = partial(np.bincount, minlength=len(ids))
    degrees = (bincount(left, copies[right]) + bincount(right, copies[left])).astype(
        np.int64
    )
    linked = np.flatnonzero(degrees)
    root_ids = ids[find_local_roots(len(ids), left, right)]
    return pa.table(
        {"vec_id": ids[linked], "partners": degrees[linked], "other": root_ids[linked]}
    )
