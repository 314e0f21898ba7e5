import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, when

from lastknown.llm.jobs import cycling_weight
from lastknown.llm.mixing import mix_sources
from lastknown.llm.splitting_tree import multivariate_hypergeometric, split_quotas
from lastknown.session import create_small_dataframe
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    uses_python_udf,
    with_conflicting_columns,
)


def create_corpus(spark, rows):
    return documents(spark, rows, "source string")


def test_samples_follow_multivariate_hypergeometric_distribution(spark):
    counts, trials = [5, 0, 3, 8], 20_000
    sample = multivariate_hypergeometric(
        lit(counts).cast("array<long>"), lit(6), col("id")
    )
    for outcome, observed in spark.range(trials).groupBy(sample).count().collect():
        expected = (
            trials * math.prod(map(math.comb, counts, outcome)) / math.comb(16, 6)
        )
        assert (
            sum(outcome) == 6
            and expected > 0
            and abs(observed - expected) < 5 * math.sqrt(expected)
        )


def test_quotas_split_exactly_into_balanced_shards_with_random_shuffle_variance(spark):
    quotas = [600_000, 0, 1, 400_002]
    allocations = np.zeros((333, 4), int)
    pools_df = create_small_dataframe(spark, enumerate(quotas), "pool int, quota long")
    for shard, pool, count in split_quotas(pools_df, 333, 0).collect():
        allocations[shard, pool] = count
    assert (
        allocations.sum(axis=0).tolist() == quotas
        and np.ptp(allocations.sum(axis=1)) == 1
    )
    assert allocations[:, 0].std() == pytest.approx(
        math.sqrt(3_003 * 0.6 * 0.4), rel=0.15
    )


def test_sources_reach_their_capped_targets_in_well_mixed_shards(spark):
    sources = ["B"] * 600 + ["a"] * 10 + ["é"] * 200 + [None] * 190
    input_df = create_corpus(
        spark, [(doc_id, "word " * 10, source) for doc_id, source in enumerate(sources)]
    )
    mixture, repartitioned_mixture = (
        mix_sources(
            input_df.repartition(num_partitions),
            cycling_weight,
            block_words=20,
            shard_words=2_000,
        )
        for num_partitions in (1, 7)
    )
    targets = {"B": 1_940, "a": 300, "é": 5_820, None: 1_940}
    assert dict(mixture.sources.select("source", "target").collect()) == pytest.approx(
        targets
    )
    mixed_rows = mixture.shards().collect()
    assert Counter(row.source for row in mixed_rows) == {
        source: target // 10 for source, target in targets.items()
    }
    copies = Counter(row.doc_id for row in mixed_rows)
    assert {
        row.doc_id: row.copies
        for row in mixture.report().filter("copies > 0").collect()
    } == copies
    assert {
        copies[doc_id] for doc_id, source in enumerate(sources) if source == "é"
    } == {2, 3}
    for shard in range(5):
        shard_rows = [row for row in mixed_rows if row.shard == shard]
        assert (
            len(shard_rows) == 200
            and 80 < sum(row.source == "é" for row in shard_rows) < 150
        )
        assert shard_rows == sorted(shard_rows, key=lambda row: row.shuffle_key)
    assert Counter(repartitioned_mixture.shards().collect()) == Counter(
        mixed_rows
    ) and not uses_python_udf(mixture.shards())


def test_source_stays_near_target_despite_long_document(spark):
    lengths = [400, *[10] * 60]
    rows = [
        (100 * source + n, "word " * size, str(source))
        for source in range(12)
        for n, size in enumerate(lengths)
    ]
    report_df = mix_sources(
        create_corpus(spark, rows), cycling_weight, share=0.9
    ).report()
    totals_df = report_df.groupBy(floor(col("doc_id") / 100), "target").agg(
        F.sum(col("size") * col("copies"))
    )
    assert [
        abs(sampled_words - target) <= 5
        for _, target, sampled_words in totals_df.collect()
    ] == [True] * 12


def test_handles_edge_cases_duplicates_and_conflicting_columns(spark):
    rows = [(doc_id, text, "odd") for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (None, "a b", "odd"),
        (9, "c", "odd"),
        (9, "c", "odd"),
        (9, "d " * 300_000, "odd"),
        (10, "", "wordless"),
    ]
    rows += [(11, "e " * 300_000, "unwanted")]
    input_df = with_conflicting_columns(
        create_corpus(spark, rows), "size", "document", "row", "shard", "target"
    )
    mixture = mix_sources(
        input_df, lambda source: when(source != "unwanted", 1), share=2.0, max_repeats=2
    )
    expected = Counter(
        row for row in rows * 2 if row[2] == "odd" and (row[1] or "").encode().split()
    )
    assert Counter(row[:3] for row in mixture.shards().collect()) == expected
    sizes = Counter(
        (doc_id, len((text or "").encode().split())) for doc_id, text, _ in rows
    )
    assert Counter(row[:2] for row in mixture.report().collect()) == sizes


def test_empty_input_returns_empty_mixture(spark):
    mixture = mix_sources(create_corpus(spark, []), cycling_weight)
    assert mixture.shards().collect() == mixture.report().collect() == []
