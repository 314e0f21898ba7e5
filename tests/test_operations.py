"""Tests for live operations: SQL views, subscribers, lag, concurrent lookups, erasure, retraction and topic switching."""

import threading
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.types import StructType

from lastknown import AsyncSensorTypes, SchemaRegistry, SensorTypes, Topics
from lastknown.errors import (
    TablePathMismatchError,
    RequestRejectedError,
    UnfitSchema,
    UnknownSensorTypeError,
)
from lastknown.functions.avro_schema import to_avro_schema
from lastknown.session import create_small_dataframe
from lastknown.sources import folders
from lastknown.sources.folders import Journal
from lastknown.streaming.runner import drain_and_stop
from lastknown.streaming.subscribers import Subscriber
from tests.compare import collect_sorted_rows
from tests.logs import LOG_COLUMNS, AppendableLog, at

SCHEMA = StructType().add("sensorID", "string").add("level", "integer")


class Tanks:
    """Test harness for a manager with one sensor type, backed by an appendable log."""

    def __init__(self, folder):
        self.topic = AppendableLog(
            folder, f"{LOG_COLUMNS}, appended_at timestamp_ntz, level int"
        )
        registry = SchemaRegistry(folder / "schemas")
        registry.register("levels", to_avro_schema(SCHEMA, "Level"))
        self.types = SensorTypes(
            folder / "types",
            Topics(folder / "topics", registry, {"levels": self.topic.log}),
        )
        self.types.add("tanks", "levels")
        self.types.catch_up("tanks")

    def send(self, *readings):
        """Append and process (offset, sensor_id, level) readings, each dated ``offset`` days after the base time."""
        self.topic.add(
            [
                (0, offset, sensor_id, at(days=offset), level)
                for offset, sensor_id, level in readings
            ]
        )
        self.types.catch_up("tanks")

    def restart(self):
        self.types.close()
        self.types = SensorTypes(self.types.folder, self.types.topics)

    def rows(self):
        table = self.types.table("tanks")
        assert collect_sorted_rows(table.last_changes()) == collect_sorted_rows(
            table.read()
        )
        return collect_sorted_rows(table.read())


@pytest.fixture
def tanks(folder):
    tanks = Tanks(folder)
    yield tanks
    tanks.types.close()


def test_sql_views_are_queryable_until_sensor_type_is_removed(spark, tanks):
    for level in (1, 2):
        tanks.send((level, "a", level))
        assert spark.sql(
            "SELECT * FROM tanks_materialized WHERE sensorID = 'a'"
        ).collect() == [("a", level)]
    assert spark.table("tanks").isStreaming

    tanks.types.add("Tanks", "levels")
    tanks.types.catch_up("Tanks")
    tanks.types.remove("tanks")
    assert collect_sorted_rows(
        spark.table(tanks.types.describe("Tanks").table_view)
    ) == [("a", 2)]
    for view_name in ("tanks", "tanks_materialized"):
        with pytest.raises(AnalysisException, match="TABLE_OR_VIEW_NOT_FOUND"):
            spark.sql(f"SELECT * FROM {view_name}")


def test_remove_rejects_mismatched_paths_and_returns_unowned_folder_undeleted(
    tanks, monkeypatch
):
    path = tanks.types.describe("tanks").table_path
    tanks.restart()
    registrations = Journal(tanks.types.folder / "registrations", {})
    version, entries = registrations.latest()
    tampered_entries = {
        "outside": entries["tanks"] | {"folder": "../../log"},
        "thief": entries["tanks"],
    }
    registrations.publish(version + 1, entries | tampered_entries)
    for name in tampered_entries:
        with pytest.raises(TablePathMismatchError):
            tanks.types.remove(name)
    monkeypatch.setattr(folders, "_own_folders", {})
    assert (
        tanks.types.remove("tanks") == [path]
        and Path(path).exists()
        and tanks.topic.log.folder.exists()
    )


def test_lookups_run_concurrently_without_blocking_on_catch_up(tanks, monkeypatch):
    tanks.send((0, "a", 1))
    caught_up = threading.Event()
    lookup_barrier = threading.Barrier(2, timeout=60)
    monkeypatch.setattr(tanks.types, "catch_up", lambda _: caught_up.wait(120))

    def lookup(table):
        lookup_barrier.wait()
        return table.lookup("a").collect()

    with AsyncSensorTypes(tanks.types) as async_types:
        catch_up_future = async_types.catch_up("tanks")
        failing_future = async_types.latest_readings(None, "a")
        lookup_futures = [async_types.read("tanks", lookup) for _ in range(2)]
        assert [future.result() for future in lookup_futures] == [
            [("a", 1)]
        ] * 2 and not catch_up_future.done()
        caught_up.set()
    assert isinstance(failing_future.exception(), UnknownSensorTypeError)


def test_lag_includes_unprocessed_records_below_highest_processed_offset(tanks):
    tanks.send((5, "a", 1))
    tanks.types.stop("tanks")
    tanks.topic.add(
        [
            (0, 2, None, at(days=4), None),
            *[(0, 9, "a", at(days=6), 2)] * 2,
            (1, 0, "b", at(days=7), 3),
        ]
    )
    assert collect_sorted_rows(tanks.types.lag("tanks")) == [
        (0, 5, 9, 2, at(days=4), 3 * 86_400),
        (1, None, 0, 1, at(days=7), 0),
    ]
    assert tanks.rows() == [("a", 1)]
    tanks.types.catch_up("tanks")
    assert collect_sorted_rows(tanks.types.lag("tanks")) == [
        (0, 9, 9, 0, None, 0),
        (1, 0, 0, 0, None, 0),
    ]


def test_erase_permanently_purges_sensor_without_breaking_subscribers(
    spark, folder, tanks
):
    def consume_changes():
        subscriber = Subscriber(tanks.types.table("tanks"), folder / "subscriber")
        drain_and_stop(subscriber.start())
        return collect_sorted_rows(
            subscriber.received.read().select("sensorID", "level")
        )

    tanks.send((0, "kept", 1))
    assert consume_changes() == [("kept", 1)]
    tanks.send((1, "secret", 1), (2, "kept", 2))
    requests_df = create_small_dataframe(
        spark, [("secret",), ("unseen",), ("KEPT",), (None,)], "sensorID string"
    )
    table = tanks.types.table("tanks")
    assert tanks.types.erase("tanks", requests_df) == []
    files = sorted(Path(table.folder.path).rglob("*.parquet"))
    assert not any("secret" in str(pq.read_table(file).to_pydict()) for file in files)
    assert (
        tanks.types.erase("tanks", requests_df) == []
        and sorted(Path(table.folder.path).rglob("*.parquet")) == files
    )

    tanks.restart()
    tanks.send((3, "secret", 2), (4, "unseen", 1), (5, "kept", 3))
    assert tanks.rows() == [("kept", 3)] and consume_changes() == [
        ("kept", 1),
        ("kept", 2),
        ("kept", 3),
    ]
    tanks.types.remove("tanks")
    tanks.types.add("tanks", "levels")
    tanks.types.catch_up("tanks")
    assert tanks.rows() == [("kept", 3)]


def test_subscriber_catches_up_after_changelog_compaction(folder, tanks):
    table = tanks.types.table("tanks")
    subscriber = Subscriber(table, folder / "subscriber")
    tanks.send((0, "a", 0), (1, "b", 1))
    drain_and_stop(subscriber.start())
    tanks.send((2, "a", 2))
    tanks.send((3, "a", 3))
    assert table.compact_changelog() == [] and table.changelog.read().count() == 2
    drain_and_stop(subscriber.start())
    assert collect_sorted_rows(
        subscriber.received.read().select("sensorID", "level")
    ) == [("a", 0), ("a", 3), ("b", 1)]


def test_retract_publishes_corrections_once_and_ignores_redelivered_records(tanks):
    bad_readings = [(2, "back", 9), (3, "gone", 9), (4, "same", 9)]
    tanks.send((1, "back", 1), *bad_readings, (5, "same", 5))
    changelog = tanks.types.table("tanks").changelog
    entry_before_retract = changelog.newest()
    for _ in range(2):
        tanks.types.retract("tanks", at(days=2), at(days=5))
        assert collect_sorted_rows(
            changelog.read(entry_before_retract).drop("_entry")
        ) == [("back", 1, False), ("gone", None, True)]
    tanks.restart()
    tanks.send(*bad_readings)
    assert tanks.rows() == [("back", 1), ("same", 5)]


def test_switch_prefers_new_topic_despite_lower_offsets_and_survives_restart(
    spark, tanks
):
    def insert(sensor_id, level):
        new_topic.append(
            create_small_dataframe(
                spark, [(0, sensor_id, level)], "n int, sensorID string, level int"
            ),
            ["n"],
        )
        tanks.types.catch_up("tanks")

    new_topic = tanks.types.topics.create("new", SCHEMA)
    tanks.types.topics.create("unfit", StructType.fromDDL("sensorID string, depth int"))
    with pytest.raises(UnfitSchema):
        tanks.types.switch("tanks", "unfit")
    tanks.types.stop("tanks")
    tanks.topic.add([(0, 100, "moves", at(), 1), (0, 101, "stays", at(), 1)])
    tanks.types.switch("tanks", "new")
    insert("moves", 2)
    tanks.restart()
    tanks.send((102, "moves", 0))
    insert("stays", None)
    assert tanks.rows() == [("moves", 2), ("stays", 1)]
    with pytest.raises(RequestRejectedError):
        tanks.types.retract("tanks", at(), at(days=1))
    assert tanks.types.remove("tanks") == []
