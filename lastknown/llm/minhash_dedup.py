"""Group near-duplicate documents using MinHash LSH with tensored bands and exact Jaccard verification."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    explode_outer,
    flatten,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from lastknown.llm.batches import (
    group_batches_by_key,
    map_texts,
    iter_text_batches,
    encode_utf8,
)
from lastknown.llm.components import find_local_roots, with_components
from lastknown.llm.frames import materialize, with_group_totals
from lastknown.llm.shingles import half_keys, shingle_sets, find_similar_pairs
from lastknown.llm.sieve import DocIdBloomFilter
from lastknown.operators.skew import salted_join

# Target load per side of a tile. A document's load is its shingle count plus a fixed cost that bounds the pair count.
TILE_LOAD = 500_000
DOCUMENT_LOAD = 400


@dataclass(frozen=True)
class MinHashConfig:
    """Settings for linking documents whose ``shingle_words``-word shingle sets meet a Jaccard ``threshold``.

    The false negative rate is at most ``miss_rate`` at the threshold, and much lower for more similar pairs.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_rate: float = 1e-4
    minhashes_per_half: int = 3

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 0 < self.miss_rate < 1
            and self.shingle_words >= 1
        ):
            raise ValueError(
                "the threshold and the miss rate lie between 0 and 1, and a shingle needs a word"
            )

    @property
    def collection_size(self) -> int:
        """Number of half keys in each of the two collections. A pair is missed if either collection has no match."""
        p_mismatch = 1 - self.threshold**self.minhashes_per_half
        return math.ceil(math.log(self.miss_rate / 2, p_mismatch)) if p_mismatch else 1

    @property
    def least_shared(self) -> int:
        """Minimum number of half keys a pair must share, set as high as ``miss_rate`` allows."""
        p_match = self.threshold**self.minhashes_per_half
        num_keys = 2 * self.collection_size
        miss_budget = self.miss_rate - 2 * (1 - p_match) ** self.collection_size
        pmf = (
            math.comb(num_keys, k) * p_match**k * (1 - p_match) ** (num_keys - k)
            for k in range(num_keys)
        )
        return sum(cdf <= miss_budget for cdf in accumulate(pmf))


def group_near_duplicates(
    documents: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the component's smallest ID) and ``kept`` for each row.

    Each document gets two collections of m half keys. Every combination of one from each forms a band key, so the
    MinHash values for 2m half keys yield m * m hash tables. Documents that collide in a bucket are compared on their
    full shingle sets. No candidate is dropped, and pairs are never materialized as rows:

    1. Documents with identical shingle sets are linked directly and reduced to one representative.
    2. Each candidate is compared with its leader, the most representative document in its buckets. This resolves a
       group of near-duplicates of any size in linear time.
    3. Buckets that still contain several groups are merged into one candidate cluster per leader group. Documents
       outside that group are compared with every member of the cluster, in tiles of bounded size. Each tile emits
       only the edges needed to connect its matches.

    Rows with a null text, no words or a null ID are never linked and always kept. Rows that share an ID are treated
    as one document, which is linked if any of its texts is. Texts are not truncated. Other columns are ignored, and
    empty input returns no rows.
    """
    documents = documents.select(col("doc_id").cast("long"), "text")
    sketched = documents.select(
        "doc_id", _minhash_sketch(config).alias("sketch")
    ).select("doc_id", "sketch.*")
    sketches = materialize(sketched, "sketches")
    valid_sketches = sketches.filter(
        col("doc_id").isNotNull() & (col("n_shingles") > 0)
    )
    duplicates = with_group_totals(
        valid_sketches,
        ["set_hash"],
        "doc_id",
        col("n") > 1,
        other=F.min("doc_id"),
        n=count("*"),
    )
    duplicates = materialize(
        duplicates.filter(col("doc_id") != col("other")).select("doc_id", "other"),
        "copies",
    )

    deduplicated = valid_sketches.join(duplicates, "doc_id", "left_anti")
    candidates = materialize(
        _filter_shared_half_keys(deduplicated, config.least_shared), "candidates"
    )
    texts = (
        DocIdBloomFilter(candidates)
        .only(documents)
        .select("doc_id", encode_utf8("text").alias("text"))
    )
    has_duplicate_ids = not candidates.filter(col("rows") > 1).isEmpty()
    texts = materialize(
        texts.distinct() if has_duplicate_ids else texts, "candidate-texts"
    )

    leader_edges = materialize(
        _verify_candidate_pairs(_build_leader_comparisons(candidates), texts, config),
        "leader-links",
    )
    members = _group_unresolved_by_leader(candidates, leader_edges)
    remaining_edges = _verify_candidate_pairs(
        _build_remaining_comparisons(members, candidates), texts, config
    )
    return with_components(
        sketches.select("doc_id", "n_shingles"),
        "doc_id",
        leader_edges.union(remaining_edges).union(duplicates),
    )


def drop_near_duplicates(
    documents: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep only the rows with the smallest ``doc_id`` in each near-duplicate group, preserving all columns."""
    duplicate_ids = (
        group_near_duplicates(documents, config).filter(~col("kept")).select("doc_id")
    )
    return DocIdBloomFilter(materialize(duplicate_ids, "near-duplicates")).without(
        documents
    )


def _minhash_sketch(config: MinHashConfig) -> Column:
    def compute_sketches(texts: list[bytes]) -> list[tuple]:
        doc_shingles = shingle_sets(texts, config.shingle_words)
        num_keys = 2 * config.collection_size
        keys = half_keys(
            [shingles for shingles in doc_shingles if len(shingles)],
            num_keys,
            config.minhashes_per_half,
        )
        # The lowest bit of a half key identifies its collection.
        key_rows = iter((keys & ~1 | np.arange(num_keys) % 2).tolist())
        return [
            (
                len(shingles),
                xxhash.xxh3_128_digest(shingles),
                next(key_rows) if len(shingles) else [],
            )
            for shingles in doc_shingles
        ]

    return map_texts(
        "text",
        compute_sketches,
        "struct<n_shingles long, set_hash binary, halves array<long>>",
    )


def _filter_shared_half_keys(sketches: DataFrame, min_shared: int) -> DataFrame:
    """Return candidate documents with only their shared half keys, since unique keys produce singleton buckets.

    Requiring ``min_shared`` keys excludes most documents that only quote a common passage from that passage's buckets.
    ``popularity`` is the sum of the key frequencies and is highest for the most representative document in a group.
    """
    exploded_keys = sketches.select("doc_id", explode("halves").alias("half"))
    shared_keys = with_group_totals(
        exploded_keys, ["half"], "doc_id", col("holders") > 1, holders=count("*")
    )
    left, right = (
        collect_set(when(pmod("half", 2) == side, col("half"))) for side in (0, 1)
    )
    candidates = shared_keys.groupBy("doc_id").agg(
        left.alias("left"), right.alias("right"), F.sum("holders").alias("popularity")
    )
    load = F.max("n_shingles") + DOCUMENT_LOAD
    loads = sketches.groupBy("doc_id").agg(load.alias("load"), count("*").alias("rows"))
    key_counts = size("left"), size("right")
    return candidates.filter(
        (least(*key_counts) > 0) & (sum(key_counts) >= min_shared)
    ).join(loads, "doc_id")


def _find_unresolved_buckets(candidates: DataFrame) -> DataFrame:
    """Return one row per candidate in each bucket that has multiple ``group`` values, with the bucket's ``leader``."""
    band_keys = flatten(
        transform(
            "left", lambda left: transform("right", lambda right: xxhash64(left, right))
        )
    )
    return with_group_totals(
        candidates.select(
            "doc_id", "group", "popularity", explode_outer(band_keys).alias("bucket")
        ),
        ["bucket"],
        "doc_id",
        col("is_mixed"),
        is_mixed=F.min("group") != F.max("group"),
        leader=F.max(struct("popularity", "group")),
    )


def _build_leader_comparisons(candidates: DataFrame) -> DataFrame:
    """Assign each candidate to the comparison block of the highest-``popularity`` document in its buckets."""
    members = _find_unresolved_buckets(candidates.withColumn("group", col("doc_id")))
    doc_leaders = (
        members.groupBy("doc_id")
        .agg(F.max("leader")["group"].alias("venue"))
        .filter("doc_id != venue")
    )
    block_members = doc_leaders.select(
        "venue", explode(array("doc_id", "venue")).alias("doc_id")
    ).distinct()
    is_leader = col("doc_id") == col("venue")
    blocks = block_members.select(
        "venue", "doc_id", is_leader.alias("is_host"), (~is_leader).alias("is_guest")
    )
    return blocks.join(candidates.select("doc_id", "load"), "doc_id")


def _group_unresolved_by_leader(candidates: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the buckets that ``edges`` leaves unresolved into one cluster (``circle``) per leader group.

    Returns one row per cluster member. Similar documents share dozens of buckets but only a few clusters.
    ``is_stray`` flags the unmatched members, meaning those outside the leader group.
    """
    known_groups = edges.groupBy(col("node").alias("doc_id")).agg(
        F.min("other").alias("group")
    )
    grouped = candidates.join(known_groups, "doc_id", "left").withColumn(
        "group", coalesce("group", "doc_id")
    )
    cluster_id = col("leader.group")
    members = _find_unresolved_buckets(grouped).select(
        "doc_id", cluster_id, cluster_id != col("group")
    )
    members = materialize(
        members.toDF("doc_id", "circle", "is_stray").distinct(), "circles"
    )
    return materialize(
        with_group_totals(members, ["circle"], "doc_id", members=count("*")),
        "sized-circles",
    )


def _build_remaining_comparisons(
    members: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Build comparison blocks covering every unresolved pair in a cluster that includes an unmatched document.

    Unmatched documents are grouped by their largest cluster (``family``) and form the build side of as few blocks
    (``venue``) as their load allows. All members of a cluster probe the blocks of its unmatched documents. A document
    appears at most once per block, however many clusters assign it there.
    """
    unmatched = members.filter("is_stray")
    loads = candidates.select("doc_id", "load")
    largest_cluster = F.max(struct("members", "circle"))["circle"].alias("family")
    assignments = unmatched.groupBy("doc_id").agg(largest_cluster).join(loads, "doc_id")
    assignments = with_group_totals(
        assignments, ["family"], "doc_id", venues=ceil(F.sum("load") / TILE_LOAD)
    )
    block_id = xxhash64("family", pmod(xxhash64("doc_id", "family"), "venues"))
    build_side = materialize(
        assignments.select("doc_id", block_id.alias("venue")), "hosts"
    )

    cluster_blocks = (
        unmatched.join(build_side, "doc_id").select("circle", "venue").distinct()
    )
    probe_side = (
        salted_join(members, cluster_blocks, ["circle"], ["doc_id"])
        .select("doc_id", "venue")
        .distinct()
    )
    blocks = probe_side.join(build_side.toDF("doc_id", "home"), "doc_id", "left").join(
        loads, "doc_id"
    )
    is_build_side = col("venue").eqNullSafe(col("home"))
    return blocks.select(
        "venue",
        "doc_id",
        "load",
        is_build_side.alias("is_host"),
        lit(True).alias("is_guest"),
    )


def _verify_candidate_pairs(
    blocks: DataFrame, texts: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Compare each block's build side (``is_host``) with its probe side (``is_guest``) and return the edges.

    The probe side is hash-partitioned into tiles, and the build side is replicated to every tile of the block.
    """
    blocks = materialize(blocks, "meetings")
    sized_blocks = with_group_totals(
        blocks, ["venue"], "doc_id", tiles=ceil(F.sum("load") / TILE_LOAD)
    )
    probe_tile = pmod(xxhash64("venue", "doc_id"), "tiles")
    tile_numbers = when(col("is_host"), sequence(lit(0), col("tiles") - 1)).otherwise(
        array(probe_tile)
    )
    assignments = sized_blocks.withColumn("number", explode(tile_numbers)).select(
        xxhash64("venue", "number").alias("tile"),
        "doc_id",
        "is_host",
        (col("is_guest") & (col("number") == probe_tile)).alias("is_guest"),
    )
    threshold = Fraction(config.threshold).limit_denominator(10**6)

    def verify_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, tile_batches in group_batches_by_key(batches, "tile"):
            tile = pa.Table.from_batches(list(tile_batches))
            build_indices, probe_indices = (
                np.flatnonzero(tile[flag].to_numpy())
                for flag in ("is_host", "is_guest")
            )
            if len(probe_indices):
                doc_shingles = [
                    shingles
                    for batch in iter_text_batches(tile["text"])
                    for shingles in shingle_sets(batch, config.shingle_words)
                ]
                ids = tile["doc_id"].to_numpy()
                root_ids = ids[
                    find_local_roots(
                        len(ids),
                        *find_similar_pairs(
                            doc_shingles, build_indices, probe_indices, threshold
                        ),
                    )
                ]
                if (is_linked := ids != root_ids).any():
                    yield pa.record_batch(
                        {"node": ids[is_linked], "other": root_ids[is_linked]}
                    )

    # Sort build-side rows first so that each tile's edges point to them.
    tiles = (
        assignments.join(texts, "doc_id")
        .repartition("tile")
        .sortWithinPartitions("tile", desc("is_host"), "doc_id")
    )
    return tiles.mapInArrow(verify_tiles, "node long, other long")
