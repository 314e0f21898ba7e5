"""Allocate exact block quotas to shards with the distribution of a uniform shuffle, without shuffling the blocks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    explode_outer,
    floor,
    greatest,
    inline_outer,
    least,
    lit,
    log,
    posexplode,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    xxhash64,
    zip_with,
)

from lastknown.llm.frames import let

# Number of tree levels between repartitions of the nodes.
LEVELS_PER_STAGE = 5


def split_quotas(quotas: DataFrame, num_shards: int, seed: int) -> DataFrame:
    """Split rows of (``pool``, ``quota``), with pools numbered from 0, into rows of (``shard``, ``pool``, ``count``).

    Each pool's counts sum to its quota, and shard totals differ by at most one. Each tree node holds a range of
    shards and one count per pool. It assigns a multivariate hypergeometric sample of its blocks to the lower half
    of the range and the remainder to the upper half. Nodes are independent, so each level is a single projection.
    """
    pool_quotas = sort_array(collect_list(struct("pool", "quota")))["quota"]
    nodes = quotas.agg(pool_quotas.alias("counts")).select(
        lit(0).alias("shard"), lit(num_shards).alias("width"), "counts"
    )
    shard = col("shard")
    width = col("width")
    counts = col("counts")
    lower = col("lower")
    half = shiftright(width, 1)
    draws = call_function("div", _total(counts) * half, width)
    sample = multivariate_hypergeometric(
        counts, draws, xxhash64(lit(seed), shard, width)
    )
    children = array(
        struct(shard.alias("shard"), half.alias("width"), lower.alias("counts")),
        struct(
            (shard + half).alias("shard"),
            (width - half).alias("width"),
            zip_with(
                counts, lower, lambda count, lower_count: count - lower_count
            ).alias("counts"),
        ),
    )
    for level in range(1, (num_shards - 1).bit_length() + 1):
        nodes = nodes.select("*", explode_outer(array(sample)).alias("lower"))
        nodes = nodes.select(inline_outer(children)).filter(width > 0)
        if level % LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(2**level, "shard")
    return nodes.select("shard", posexplode("counts").alias("pool", "count")).filter(
        col("count") > 0
    )


def multivariate_hypergeometric(counts: Column, draws: Column, seed: Column) -> Column:
    """Sample per-category counts for ``draws`` items taken from ``counts`` without replacement, category by category."""

    def make_state(
        population: Column, remaining_draws: Column, samples: Column
    ) -> Column:
        return struct(
            population.alias("balls"),
            remaining_draws.alias("to_draw"),
            samples.alias("taken"),
        )

    def sample_category(state: Column, count: Column) -> Column:
        population = state["balls"]
        remaining_draws = state["to_draw"]
        samples = state["taken"]
        sample = hypergeometric(
            population, count, remaining_draws, xxhash64(seed, size(samples))
        )
        return let(
            sample,
            lambda k: make_state(
                population - count, remaining_draws - k, array_append(samples, k)
            ),
        )

    initial_state = make_state(
        _total(counts), draws.cast("long"), array().cast("array<long>")
    )
    return aggregate(
        counts, initial_state, sample_category, lambda state: state["taken"]
    )


def hypergeometric(
    population: Column, successes: Column, draws: Column, seed: Column
) -> Column:
    """Sample the number of successes among ``draws`` items taken without replacement. Deterministic for a given seed.

    Uses the Gumbel-max trick for exact sampling, computing each outcome's log probability from the previous one.
    By Hoeffding's bound, outcomes outside the evaluated range have a probability below 1 in 10**21.
    """
    mean = coalesce(try_divide(successes, population), lit(0)) * draws
    radius = 5 * sqrt(least(successes, draws))
    lowest = greatest(floor(mean - radius), successes + draws - population, lit(0))
    highest = least(ceil(mean + radius), successes, draws)

    def make_state(log_odds: Column, best: Column) -> Column:
        return struct(log_odds.alias("log_odds"), best.alias("leader"))

    def make_candidate(score: Column, outcome: Column) -> Column:
        return struct(score.alias("score"), outcome.alias("outcome"))

    def update_state(state: Column, k: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(seed, k), 12) + 0.5) / 2.0**52
        best = greatest(
            state["leader"], make_candidate(state["log_odds"] - log(-log(uniform)), k)
        )
        ratio = (
            (successes - k)
            / (k + 1)
            * (draws - k)
            / (population - successes - draws + k + 1)
        )
        return make_state(state["log_odds"] + log(ratio), best)

    initial_state = make_state(
        lit(0.0), make_candidate(lit(float("-inf")), lit(0).cast("long"))
    )
    return aggregate(
        sequence(lowest, highest),
        initial_state,
        update_state,
        lambda state: state["leader"]["outcome"],
    )


def _total(counts: Column) -> Column:
    return aggregate(counts, lit(0).cast("long"), lambda total, count: total + count)
