import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from lastknown.llm import sieve
from lastknown.llm.components import connected_components, find_local_roots
from lastknown.llm.frames import (
    scratch_space,
    materialize,
    with_group_totals,
    with_shuffled_offsets,
)
from lastknown.llm.sieve import DocIdBloomFilter
from lastknown.llm.words import Words
from lastknown.session import create_small_dataframe
from lastknown.sources.folders import Folder
from tests.llm.made_up import find_connected_components


def test_scratch_space_cleans_up_only_its_own_tables_on_failure(spark):
    def materialize_file():
        return Folder(spark, materialize(spark.range(1), "numbers").inputFiles()[0])

    outer_file = materialize_file()
    with pytest.raises(InterruptedError), scratch_space():
        inner_file = materialize_file()
        raise InterruptedError
    assert [file.exists() for file in (outer_file, inner_file, materialize_file())] == [
        True,
        False,
        True,
    ]


def test_group_totals_are_added_to_every_row_of_a_hot_key(spark):
    df = spark.range(300).withColumn(
        "key", when(col("id") < 100, -1).otherwise(col("id"))
    )
    totals_df = with_group_totals(
        df, ["key"], "id", col("n") > 1, n=count("*"), last=F.max("id")
    )
    assert sorted(totals_df.select("id", "n", "last").collect()) == [
        (row_id, 100, 99) for row_id in range(100)
    ]


def test_shuffled_offsets_are_contiguous_within_each_group(spark):
    df = spark.range(400).select(
        "id", (col("id") % 2).alias("group"), (col("id") % 7 + 1).alias("amount")
    )
    rows = (
        with_shuffled_offsets(df, "group", "id", "amount", seed=1)
        .orderBy("offset")
        .collect()
    )
    for group in (0, 1):
        group_rows = [row for row in rows if row.group == group]
        assert [row.offset for row in group_rows] == [
            0,
            *np.cumsum([row.amount for row in group_rows])[:-1],
        ]
        assert [row.id for row in group_rows] != sorted(row.id for row in group_rows)


@pytest.mark.parametrize("max_words", [1, 13, 1_000])
def test_doc_id_filtering_is_exact_even_when_bloom_filter_is_saturated(
    spark, monkeypatch, max_words
):
    monkeypatch.setattr(sieve, "MAX_WORDS", max_words)
    df = spark.range(900).selectExpr(
        "nullif(id, 1) AS doc_id", "id", "id AS word", "id AS bits"
    )
    bloom_filter = DocIdBloomFilter(spark.range(0, 900, 3).toDF("doc_id"))
    assert sorted(row.id for row in bloom_filter.only(df).collect()) == list(
        range(0, 900, 3)
    )
    assert sorted(row.id for row in bloom_filter.without(df).collect()) == [
        n for n in range(900) if n % 3
    ]


def test_connected_components_handles_shuffled_chain_hub_and_self_loops(spark):
    chain = random.Random(0).sample(range(-50, 50), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(400, 600)),
        (7, 7),
        (900, 900),
        (401, 500),
    ]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(
        create_small_dataframe(spark, edges, "node long, other long")
    ).collect()
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_local_roots_match_brute_force():
    left, right = np.random.default_rng(0).integers(0, 300, (2, 200))
    assert dict(
        enumerate(find_local_roots(300, left, right))
    ) == find_connected_components(range(300), zip(left, right))


def test_word_hashes_are_consistent_and_distinct():
    vocabulary = [
        b"a" * length + suffix for length in range(45) for suffix in (b"a", b"b", b"\0")
    ]
    words = Words([b" ".join(vocabulary), b"", b"\t\n ", b"\x0b".join(vocabulary)])
    hashes = words.hashes().reshape(2, -1)
    assert words.bounds.tolist() == [0, 135, 135, 135, 270]
    assert (hashes[0] == hashes[1]).all() and len(set(hashes[0])) == len(vocabulary)
