"""Tests for latest-value aggregation and projection of arbitrary schemas."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.types import StructType

from lastknown.errors import UnfitSchema
from lastknown.operators.compaction import compact_log
from lastknown.operators.history import change_history
from lastknown.operators.latest import (
    last_records,
    latest_by_offset,
    latest_state,
    merge_states,
)
from lastknown.operators.projection import (
    conform_to_schema,
    drop_exact_duplicates,
    select_id_and_values,
)
from lastknown.session import create_small_dataframe, union_by_name
from tests.compare import collect_sorted_rows
from tests.logs import LOG_COLUMNS, create_drone_log

RECORDS = [
    (0, 0, "a", 1.0, 10.0, 100.0),
    (0, 1, "a", 2.0, None, 50.0),
    (0, 2, "a", None, None, None),
    (0, 3, None, 9.0, 9.0, 9.0),
    (1, 0, "A", 3.0, 30.0, None),
    (1, 1, "o'hare", 4.0, 40.0, 400.0),
    (1, 2, "silent", None, None, None),
    (1, 3, "o'hare", math.nan, 41.0, 401.0),
    (2, 0, "split", 5.0, 50.0, 500.0),
    (3, 0, "split", 6.0, 60.0, None),
]
EXPECTED_LATEST_ROWS = [
    ("a", 2.0, 10.0, 50.0),
    ("A", 3.0, 30.0, None),
    ("o'hare", math.nan, 41.0, 401.0),
    ("silent", None, None, None),
    ("split", 6.0, 60.0, 500.0),
]


def test_keeps_latest_non_null_value_per_column(spark):
    assert collect_sorted_rows(
        latest_by_offset(create_drone_log(spark, RECORDS))
    ) == collect_sorted_rows(EXPECTED_LATEST_ROWS)


def test_last_records_preserves_nulls(spark):
    last_by_sensor = {
        row[0]: row[1:]
        for row in collect_sorted_rows(last_records(create_drone_log(spark, RECORDS)))
    }
    assert last_by_sensor["a"] == (0, 2, None, None, None)
    assert last_by_sensor["split"] == (3, 0, 6.0, 60.0, None)


def test_final_changelog_records_match_latest_values(spark):
    final_df = last_records(change_history(create_drone_log(spark, RECORDS))).drop(
        "log_partition", "log_offset"
    )
    assert collect_sorted_rows(final_df) == collect_sorted_rows(EXPECTED_LATEST_ROWS)


def test_compaction_preserves_latest_values_and_is_idempotent(spark):
    compacted_df = compact_log(create_drone_log(spark, RECORDS * 2))
    assert compacted_df.count() == len(RECORDS) - 2
    assert collect_sorted_rows(latest_by_offset(compacted_df)) == collect_sorted_rows(
        EXPECTED_LATEST_ROWS
    )
    assert collect_sorted_rows(compact_log(compacted_df)) == collect_sorted_rows(
        compacted_df
    )


@settings(deadline=None, max_examples=6)
@given(
    st.lists(
        st.sets(st.integers(0, 2), min_size=1),
        min_size=len(RECORDS),
        max_size=len(RECORDS),
    )
)
def test_merged_state_is_independent_of_batching_and_duplicates(
    spark, batch_assignments
):
    batches = [
        [
            row
            for row, batch_ids in zip(RECORDS, batch_assignments)
            if batch_id in batch_ids
        ]
        for batch_id in range(3)
    ]
    states_df = union_by_name(
        latest_state(
            create_drone_log(spark, rows), ["latitude", "longitude", "altitude"]
        )
        for rows in batches
    )
    assert collect_sorted_rows(
        merge_states(states_df).drop("_positions").dropna(subset="sensorID")
    ) == collect_sorted_rows(EXPECTED_LATEST_ROWS)


@pytest.mark.parametrize(
    ("kind", "old", "new"), [("int", 1, 2), ("string", "old", "new")]
)
def test_supports_keywords_dots_and_backticks_in_column_names(spark, kind, old, new):
    schema = f"log_partition int, log_offset bigint, `order` {kind}, `a.b` {kind}, `c``d` {kind}, SENSORID string"
    log_df = create_small_dataframe(
        spark, [(0, 0, old, old, None, "s"), (0, 1, None, new, None, "s")], schema
    )
    assert (
        select_id_and_values(log_df).columns
        == latest_by_offset(log_df).columns
        == ["sensorID", "order", "a.b", "c`d"]
    )
    assert collect_sorted_rows(latest_by_offset(log_df)) == [("s", old, new, None)]
    assert collect_sorted_rows(change_history(log_df))[1] == (0, 1, old, new, None, "s")


@pytest.mark.parametrize(
    "columns",
    ["id string, x int", "sensorID int, x int", "sensorID string, SensorId string"],
)
def test_rejects_missing_numeric_or_ambiguous_id_column(spark, columns):
    with pytest.raises(UnfitSchema):
        select_id_and_values(create_small_dataframe(spark, [], columns))


def test_conform_to_schema_matches_column_names_case_insensitively(spark):
    schema = StructType.fromDDL("sensorID string, level double, note string")
    df = create_small_dataframe(
        spark, [(7, "s", True)], "LEVEL int, sensorid string, extra boolean"
    )
    assert conform_to_schema(df, schema).schema == schema
    assert collect_sorted_rows(conform_to_schema(df, schema)) == [("s", 7.0, None)]
    with pytest.raises(UnfitSchema, match="extra"):
        conform_to_schema(df, schema, strict=True)


def test_deduplication_preserves_negative_zero(spark):
    df = create_small_dataframe(
        spark, [(0, 0, "s", -0.0)] * 3, f"{LOG_COLUMNS}, level double"
    )
    for key_columns in (["log_offset"], df.columns):
        assert [
            math.copysign(1, row.level)
            for row in drop_exact_duplicates(df, key_columns).collect()
        ] == [-1]
