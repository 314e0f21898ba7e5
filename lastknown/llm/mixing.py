"""Mix sources to target weights, into shuffled shards. Only built-in functions run."""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    log2,
    posexplode_outer,
    regexp_count,
    row_number,
    sequence,
    shiftrightunsigned,
    size,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from lastknown.llm.frames import materialize, with_shuffled_offsets
from lastknown.llm.splitting_tree import split_quotas

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Up to this many sources, their few numbers each are broadcast. More are joined by a shuffle.
MAX_BROADCAST_SOURCES = 100_000

# Shards grow beyond their wanted size rather than beyond this number of tasks and files.
MAX_SHARDS = 2**18

# A document that holds more than this share of its source is too coarse a step towards the source's target.
COARSE_SHARE = 1 / 256


@dataclass(frozen=True)
class Mixture:
    """A drawn mix. ``sources`` has each ``source`` with its ``source_size``, ``weight`` and ``target`` in words."""

    sources: DataFrame
    _documents: DataFrame
    _placements: DataFrame
    _shard_count: int

    def report(self) -> DataFrame:
        """A row for each input row, without reading the texts again.

        It has ``doc_id``, ``size``, the ``source_size`` and ``target`` of its source, and its ``copies`` in the mix.
        """
        return self._placements.select(
            "document.doc_id",
            "size",
            "source_size",
            "target",
            size("places").alias("copies"),
            explode(sequence(lit(1), "rows")).alias("row"),
        ).drop("row")

    def shards(self) -> DataFrame:
        """The drawn rows, each as often as it was drawn, with their ``shard`` and their ``shuffle_key`` within it.

        Each shard is one partition, sorted by that key.
        """
        rows = self._documents.drop("shard", "shuffle_key").select(
            _identity(), struct("*").alias("row")
        )
        placed = rows.join(self._placements, "document").select("row", inline("places"))
        placed = placed.repartitionById(
            self._shard_count, "shard"
        ).sortWithinPartitions("shard", "shuffle_key")
        return placed.select("row.*", "shard", "shuffle_key")


def mix_sources(
    documents: DataFrame,
    weight: Callable[[Column], Column],
    share: float = 1.0,
    max_repeats: int = 3,
    block_words: int = 2**12,
    shard_words: int = 2**20,
    seed: int = 0,
) -> Mixture:
    """Draw a mix of ``share`` times the words of the documents, in which each ``source`` has its ``weight(source)``.

    No target exceeds ``max_repeats`` times its source; the excess is shared among the other sources by weight. Each
    source is laid out in a seeded random order, again and again, up to its target. Documents stay whole, so a source
    is within half a document, as a rule a short one, of its target, and its documents' copies differ by one at most.
    That stream is cut into blocks of ``block_words``. A splitting tree divides the sources' block quotas among shards
    of about ``shard_words``; each shard draws its own blocks from a permutation of them, and shuffles its documents.

    The result depends on the rows and the seed only. A null source is a source, and a null or negative weight is 0.
    Null and empty texts have no words and are never drawn. Null IDs are allowed. Rows that are equal in ``doc_id``,
    ``source`` and ``text`` each count, and are drawn together. Other columns pass through, but for ``shard`` and
    ``shuffle_key``. An empty table gives an empty mix.
    """
    if min(block_words, shard_words, max_repeats) < 1 or share < 0:
        raise ValueError(
            "sizes and repeats must be positive, and the share must not be negative"
        )
    words = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")
    measured = documents.select(_identity(), "source", words.alias("size"))
    sized = materialize(
        measured.groupBy("document", "source", "size").agg(F.count("*").alias("rows")),
        "sizes",
    )
    sized = sized.withColumn("words", col("size") * col("rows"))

    sources = materialize(
        _compute_source_targets(sized, weight, share, max_repeats), "targets"
    )
    count, total = sources.agg(
        F.count("*"), F.sum(F.round("target").cast("long"))
    ).first()
    pools = sources.select(
        _source_key().alias("source_key"), "pool", "source_size", "target"
    )
    pools = broadcast(pools) if count <= MAX_BROADCAST_SOURCES else pools
    pooled = sized.join(pools, col("document.source_key") == col("source_key"))
    laid = with_shuffled_offsets(
        pooled, "pool", "document", "words", seed, _ordering_tier(seed)
    )

    quotas = sources.select("pool", ceil(col("target") / block_words).alias("quota"))
    shards = min(max(math.ceil((total or 0) / shard_words), 1), MAX_SHARDS)
    blocks = _assign_blocks_to_shards(quotas, shards, seed)
    copies = laid.select("*", posexplode_outer(_positions()).alias("copy", "position"))
    # Documents that are not drawn get blocks that do not exist, so that they stay spread over the tasks.
    block = floor(coalesce("position", -1 - col("offset")) / block_words)
    place = struct(
        "shard", xxhash64(lit(seed), "copy", "document").alias("shuffle_key")
    )
    placements = (
        copies.withColumn("block", block)
        .join(blocks, ["pool", "block"], "left")
        .groupBy("document", "size", "rows", "source_size", "target")
        .agg(collect_list(when(col("shard").isNotNull(), place)).alias("places"))
    )
    return Mixture(sources.drop("pool"), documents, placements, shards)


def _source_key() -> Column:
    return xxhash64("source")


def _identity() -> Column:
    return struct(
        "doc_id", _source_key().alias("source_key"), xxhash64("text").alias("text_key")
    ).alias("document")


def _compute_source_targets(
    sized: DataFrame, weight: Callable[[Column], Column], share: float, max_repeats: int
) -> DataFrame:
    """One numbered row per source. Targets rise with the weights until the budget is spent, each up to its limit."""
    sources = sized.groupBy("source").agg(F.sum("words").alias("source_size"))
    sources = sources.withColumn(
        "weight", greatest(weight(col("source")).cast("double"), lit(0.0))
    )
    limit = max_repeats * col("source_size")
    by_filling = Window.orderBy(try_divide(limit, "weight").asc_nulls_last(), "source")
    everything = by_filling.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    filled = by_filling.rowsBetween(Window.unboundedPreceding, -1)
    spare_words = share * F.sum("source_size").over(everything) - coalesce(
        F.sum(limit).over(filled), lit(0)
    )
    spare_weight = F.sum("weight").over(everything) - coalesce(
        F.sum("weight").over(filled), lit(0)
    )
    # Each row supposes that just the sources before it are full. The true case has the most words per weight.
    levelled = sources.withColumn("level", try_divide(spare_words, spare_weight))
    target = least(
        coalesce(F.max("level").over(everything), lit(0)) * col("weight"), limit
    )
    pool = row_number().over(by_filling) - 1
    return levelled.select(
        "source", "source_size", "weight", target.alias("target"), pool.alias("pool")
    )


def _ordering_tier(seed: int) -> Column:
    """Move coarse documents towards the ends of their source's order, so that its target falls among fine ones.

    A document goes to the front with the chance that the last, partial pass takes it, unless its size leaves no choice.
    """
    share = try_divide("words", "source_size")
    last_pass = try_divide("target", "source_size") % 1
    chance = when(
        share > least(last_pass, 1 - last_pass), F.round(last_pass)
    ).otherwise(last_pass)
    coin = shiftrightunsigned(xxhash64("document", lit(seed)), 11) / 2.0**53
    distance = greatest(ceil(log2(share / COARSE_SHARE)), lit(0))
    return when(coin < chance, -distance).otherwise(distance)


def _positions() -> Column:
    """Where the middle of a document lies in its source's stream, for each time that it lies before the target."""
    middle = col("offset") + col("words") / 2
    passes = when(
        col("words") > 0, ceil((col("target") - middle) / col("source_size"))
    ).cast("int")
    return transform(
        array_repeat(middle, passes), lambda at, done: at + done * col("source_size")
    )


def _assign_blocks_to_shards(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """The ``shard`` of each ``block`` of each ``pool``: the shards' claims, numbered in a random order."""
    counts = materialize(split_quotas(quotas, shards, seed), "shard-quotas")
    claims = counts.select(
        "shard", "pool", explode(sequence(lit(1), "count")).alias("number")
    )
    claims = claims.select(
        "pool", struct("shard", "number").alias("claim"), lit(1).alias("one")
    )
    numbered = with_shuffled_offsets(claims, "pool", "claim", "one", seed)
    return numbered.select("pool", col("offset").alias("block"), "claim.shard")
