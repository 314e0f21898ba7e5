"""Tests for data skew: a hot key with a third of all rows must not affect results or task balance."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    length,
    lit,
    log2,
    nullif,
    spark_partition_id,
    when,
)

from lastknown.operators import timeline
from lastknown.operators.offsets import assign_positions
from lastknown.operators.skew import salted_join
from lastknown.operators.timeline import Timeline, running_max, last_known, total
from lastknown.session import create_small_dataframe
from tests.compare import collect_sorted_rows
from tests.logs import get_executed_plan

ROW_COUNT = 600_000


@pytest.fixture
def wide_shuffles(spark):
    """Return a session with 16 shuffle partitions, no AQE coalescing and no automatic broadcast joins."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 16)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


def create_skewed_dataframe(spark, hot_key="hot"):
    sensor_id = when(col("id") % 3 == 0, lit(hot_key)).otherwise(
        (col("id") % 9973).cast("string")
    )
    return spark.range(ROW_COUNT).select(sensor_id.alias("sensorID"), "id")


def max_partition_fraction(df, count_column):
    sizes = [
        size
        for _, size in df.groupBy(spark_partition_id())
        .agg(count(count_column))
        .collect()
    ]
    return max(sizes) / ROW_COUNT


@pytest.mark.parametrize("copies_of_one_row", [0, 200])
def test_running_aggregates_match_sequential_scan_per_key(
    spark, everything_is_hot, copies_of_one_row
):
    rng = random.Random(3)
    keys = ["hot"] * 6 + [None] * 3 + list("abcdefghi")
    rows = [
        (rng.choice(keys), n // 3, n % 3, rng.choice([None] * 20 + list(range(-5, 5))))
        for n in range(400)
    ]
    expected, values_by_key = [], {}
    for key, major, minor, value in rows:
        previous_values = values_by_key.get(key, [])
        current_values = values_by_key[key] = previous_values + [value] * (
            value is not None
        )
        last, previous = (
            [None, *values][-1] for values in (current_values, previous_values)
        )
        expected.append(
            (
                key,
                major,
                minor,
                value,
                last,
                previous,
                max(current_values, default=None),
                sum(previous_values),
            )
        )

    input_rows = rows + rng.choices(rows, k=40) + [rows[77]] * copies_of_one_row
    df = create_small_dataframe(
        spark,
        rng.sample(input_rows, len(input_rows)),
        "key string, major bigint, minor int, value int",
    )
    value = col("value")
    keyed_timeline = Timeline.of(df, ["key"], ["major", "minor"])
    assert keyed_timeline.has_cuts
    assert keyed_timeline.has_copies == (not copies_of_one_row)
    keyed_timeline = keyed_timeline.running(
        {"last": last_known(value), "previous": last_known(value).before()}
    )
    keyed_timeline = keyed_timeline.running(
        {"peak": running_max(value), "sum_before": total(value).before()}
    )
    assert collect_sorted_rows(keyed_timeline.rows) == collect_sorted_rows(expected)


def test_paged_boundary_search_assigns_same_ranges(
    spark, everything_is_hot, monkeypatch
):
    df = spark.range(1500).select(floor(log2(col("id") + 1)).alias("key"), "id")
    single_page_rows = collect_sorted_rows(Timeline.of(df, ["key"], ["id"]).cut_rows)
    monkeypatch.setattr(timeline, "PAGE_BITS", 2)
    assert (
        collect_sorted_rows(Timeline.of(df, ["key"], ["id"]).cut_rows)
        == single_page_rows
    )
    assert max(range_id for _, _, range_id, _ in single_page_rows) > 4**2


@pytest.mark.parametrize("hot", ["hot", None])
def test_running_aggregate_distributes_hot_key_across_tasks(
    wide_shuffles, everything_is_hot, hot
):
    counts_df = (
        Timeline.of(create_skewed_dataframe(wide_shuffles, hot), ["sensorID"], ["id"])
        .running({"n": total(lit(1))})
        .rows
    )
    assert max_partition_fraction(counts_df, "n") < 0.12
    assert counts_df.agg(F.max("n")).first()[0] == ROW_COUNT // 3


def test_chained_aggregates_shuffle_all_rows_once_and_reshuffle_only_split_keys(
    wide_shuffles,
):
    keyed_timeline = Timeline.of(
        create_skewed_dataframe(wide_shuffles), ["sensorID"], ["id"], has_copies=False
    )
    plan = get_executed_plan(
        keyed_timeline.running({"n": total(lit(1))})
        .running({"m": total(col("n"))})
        .rows
    )
    _, all_rows_plan, split_keys_plan = plan.split("REPARTITION_BY_COL")
    assert "LeftOuter" in all_rows_plan
    assert "Inner" in split_keys_plan


def test_offset_assignment_distributes_one_topic_partition_across_tasks(
    wide_shuffles, everything_is_hot
):
    offsets_df = assign_positions(
        create_skewed_dataframe(wide_shuffles), ["id"], next_offsets=[10]
    )
    assert max_partition_fraction(offsets_df, nullif("log_offset", lit(0))) < 0.15
    assert offsets_df.filter("log_offset <> id + 10").isEmpty()


@pytest.mark.parametrize("hot", ["hot", None])
def test_salted_join_distributes_hot_key_across_tasks(wide_shuffles, hot):
    requests_df = create_skewed_dataframe(wide_shuffles, hot)
    lookup_df = requests_df.select(
        "sensorID", length("sensorID").alias("size")
    ).distinct()
    joined_df = salted_join(requests_df, lookup_df, ["sensorID"], ["id"], "left")
    assert (
        max_partition_fraction(joined_df, coalesce("size", nullif("id", lit(-1))))
        < 0.12
    )
    assert joined_df.filter("size <=> length(sensorID)").count() == ROW_COUNT


def test_query_plan_stays_small_at_maximum_range_count(spark, monkeypatch):
    monkeypatch.setattr(timeline, "MIN_STRETCH_ROWS", 1)
    monkeypatch.setattr(timeline, "MAX_STRETCH_ROWS", 1)
    counts_df = (
        Timeline.of(create_skewed_dataframe(spark), ["sensorID"], ["id"])
        .running({"n": total(lit(1))})
        .rows
    )
    assert len(get_executed_plan(counts_df)) < 50_000
    assert counts_df.filter("sensorID = 'hot' AND n <> id / 3 + 1").isEmpty()
