"""Tests for query plans, empty logs, the CLI, and lookups during table catch-up."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from lastknown.plans.latest.jobs import latest_by_offset
from lastknown.plans.lookups.jobs import lookup_during_catch_up
from tests.compare import assert_matches_sql, connect_duckdb
from tests.logs import get_executed_plan


def test_column_pruning_and_hash_aggregation_precede_shuffle(spark, sample_data):
    pre_shuffle_plan = get_executed_plan(
        latest_by_offset(spark, sample_data)
    ).rpartition("Exchange")[2]
    assert "HashAggregate" in pre_shuffle_plan
    assert "Sort" not in pre_shuffle_plan
    assert "appended_at" not in pre_shuffle_plan


def test_lookups_during_catch_up_read_consistent_snapshots(spark, data_dir):
    result_df = lookup_during_catch_up(spark, data_dir)
    connection = connect_duckdb(data_dir)
    connection.register(
        "versions",
        result_df.select("table_version", "complete_before").distinct().toArrow(),
    )
    expected_sql = """
        WITH served AS (
            SELECT request_id, sensorid, min(table_version) AS table_version, min(complete_before) AS complete_before
            FROM lookup_requests JOIN versions ON coalesce(requested_at < complete_before, true)
            WHERE sensor_type = 'drone_locations' GROUP BY ALL)
        SELECT request_id, s.sensorid AS sensorID, table_version, complete_before, count(d.sensorid) > 0 AS found,
               arg_max(latitude, (log_offset, log_partition)) AS latitude,
               arg_max(longitude, (log_offset, log_partition)) AS longitude,
               arg_max(altitude, (log_offset, log_partition)) AS altitude
        FROM served s LEFT JOIN drone_locations d
          ON d.sensorid = s.sensorid AND d.appended_at < coalesce(complete_before, 'infinity')
        GROUP BY ALL"""
    ordered_versions = connection.sql(
        "SELECT table_version FROM versions ORDER BY complete_before"
    )
    assert ordered_versions.fetchall() == [(1,), (2,), (3,)]
    assert_matches_sql(result_df, connection.sql(expected_sql))


@pytest.fixture(scope="module")
def empty_data(awkward_data, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for path in Path(awkward_data).iterdir():
        table = pq.read_table(path)
        pq.write_table(
            table if path.stem == "schema_versions" else table.slice(0, 0),
            folder / path.name,
        )
    return str(folder)
