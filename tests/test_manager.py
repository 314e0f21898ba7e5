"""Tests for the sensor type lifecycle: add, look up, stop, resume, remove and re-add."""

import json
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from lastknown import AsyncSensorTypes, SchemaRegistry, SensorTypes, Topics
from lastknown.errors import (
    AlreadyExists,
    InvalidNameError,
    SchemaNotFoundError,
    UnexpectedJobCountError,
    UnfitSchema,
    UnknownSensorTypeError,
)
from lastknown.functions.avro_schema import to_avro_schema
from lastknown.session import create_small_dataframe
from lastknown.sources.folders import Journal
from lastknown.streaming.runner import FolderSink, drain_and_stop, running, start_job
from tests import plain_avro
from tests.compare import collect_sorted_rows
from tests.logs import DRONE_VALUE_COLUMNS, LOG_COLUMNS, AppendableLog, at
from tests.test_avro import record

TOPIC = "fleet.positions-v1"
COLUMNS = f"sensorID string, {DRONE_VALUE_COLUMNS}"
RAW_COLUMNS = "topic string, log_partition int, log_offset bigint, appended_at timestamp_ntz, payload binary"
KITE = ("kite-1", 51.5, -0.12, 80.0)
OHARE = ("o'hare", 41.97, -87.9, 12.5)


def send(topics, *readings):
    rows = [(index, *reading) for index, reading in enumerate(readings)]
    topics.open(TOPIC).append(
        create_small_dataframe(topics.folder.spark, rows, f"n int, {COLUMNS}"), ["n"]
    )


@pytest.fixture
def topics(folder):
    topics = Topics(folder / "topics", SchemaRegistry(folder / "schemas"))
    topics.create(TOPIC, StructType.fromDDL(COLUMNS))
    return topics


@pytest.fixture
def types(folder, topics):
    with SensorTypes(folder / "types", topics) as types:
        yield types


def test_table_tracks_topic_and_is_rebuilt_after_removal(spark, topics, types):
    send(topics, KITE, OHARE)
    types.add("drones", TOPIC)
    types.catch_up("drones")
    assert types.latest_readings("drones", "o'hare") == [OHARE]
    for unknown_id in ("KITE-1", "kite-%", "x' OR '1'='1", None):
        assert types.latest_readings("drones", unknown_id) == []

    send(topics, ("kite-1", None, None, 0.0))
    types.catch_up("drones")
    expected = [("kite-1", 51.5, -0.12, 0.0)]
    assert types.latest_readings("drones", "kite-1") == expected

    description = types.describe("drones")
    types.remove("drones")
    assert not Path(description.table_path).exists()
    assert not spark.catalog.tableExists(description.stream_view)
    assert not spark.streams.active

    with AsyncSensorTypes(types) as async_types:
        async_types.add("drones", TOPIC)
        async_types.catch_up("drones").result()
        lookup_before_removal = async_types.latest_readings("drones", "kite-1")
        async_types.remove("drones")
        lookup_after_removal = async_types.latest_readings("drones", "kite-1")
    assert lookup_before_removal.result() == expected
    assert isinstance(lookup_after_removal.exception(), UnknownSensorTypeError)


def test_lookups_return_same_readings_after_rebuild(topics, types):
    drones = [("drone321", 37.83, 122.29, 98.2), ("drone814", 47.61, 122.33, 18.1)]
    send(topics, *drones)
    for _ in range(2):
        types.add("drones", TOPIC)
        types.catch_up("drones")
        assert [types.latest_readings("drones", drone[0]) for drone in drones] == [
            [drone] for drone in drones
        ]
        types.remove("drones")


def test_concurrent_adds_register_each_name_once(spark, types):
    with ThreadPoolExecutor(6) as executor:
        futures = [executor.submit(types.add, name, TOPIC) for name in "aabbcc"]
    assert (
        sorted(type(future.exception()).__name__ for future in futures)
        == ["AlreadyExists"] * 3 + ["NoneType"] * 3
    )
    assert types.names() == ["a", "b", "c"]
    assert len(spark.streams.active) == 3


def test_change_stream_emits_full_rows(topics, types):
    send(topics, KITE, OHARE)
    types.add("drones", TOPIC)
    batches = []
    writer = types.changes("drones").writeStream.foreachBatch(
        lambda df, _: batches.append(collect_sorted_rows(df))
    )
    with running(
        writer.start(checkpointLocation=(types.folder / "push").path)
    ) as query:
        types.catch_up("drones")
        query.processAllAvailable()
        send(topics, ("kite-1", None, None, 0.0))
        types.catch_up("drones")
        assert "changelog" in query.lastProgress.sources[0].description
    assert batches == [
        collect_sorted_rows([(0, *KITE, False), (0, *OHARE, False)]),
        [(1, "kite-1", 51.5, -0.12, 0.0, False)],
    ]


def test_add_creates_empty_table_for_empty_topic_and_rejects_duplicate_name(types):
    types.add("drones", TOPIC)
    with pytest.raises(AlreadyExists):
        types.add("drones", TOPIC)
    types.catch_up("drones")
    assert types.lookup("drones", "kite-1").schema == StructType.fromDDL(COLUMNS)
    assert types.table("drones").read().isEmpty()
    assert types.describe("drones").is_running


@pytest.mark.parametrize(
    "call",
    ["remove", "table", "catch_up", "describe", "stop", "resume", "lag", "changes"],
)
def test_unknown_sensor_type_raises(types, call):
    with pytest.raises(UnknownSensorTypeError):
        getattr(types, call)("drones")


def test_failed_add_is_rolled_back(spark, topics, types, monkeypatch):
    original_views = spark.catalog.listTables()
    topics.registry.register(
        "pings", to_avro_schema(StructType.fromDDL("sensorID string"), "pings")
    )
    error_cases = [
        ("../x", TOPIC, InvalidNameError),
        ("x", "absent", SchemaNotFoundError),
        ("x", "pings", UnfitSchema),
    ]
    for name, topic, error in error_cases:
        with pytest.raises(error):
            types.add(name, topic)

    def raise_disk_full(*_):
        raise OSError("no space left")

    monkeypatch.setattr(Journal, "publish", raise_disk_full)
    with pytest.raises(OSError):
        types.add("drones", TOPIC)
    assert (types.names(), (types.folder / "tables").names(), spark.streams.active) == (
        [],
        [],
        [],
    )
    assert spark.catalog.listTables() == original_views


def test_restart_resumes_without_reprocessing_records(topics, types):
    send(topics, KITE)
    types.add("drones", TOPIC)
    types.catch_up("drones")
    types.close()
    send(topics, OHARE)

    with SensorTypes(types.folder, topics) as restarted:
        store = restarted.table("drones").store
        assert collect_sorted_rows(restarted.table("drones").read()) == [KITE]
        for _ in range(2):
            restarted.resume("drones")
            restarted.catch_up("drones")
            restarted.stop("drones")
            assert store.version == 2
        assert store.scan(store.segments()).count() == 2
        assert collect_sorted_rows(
            restarted.table("drones").read()
        ) == collect_sorted_rows([KITE, OHARE])

        assert restarted.remove("drones") == []
        assert restarted.names() == types.names() == []
        assert not store.folder.exists()
        assert topics.open(TOPIC).read().count() == 2


def test_second_manager_sees_removal_and_rebuild(topics, types):
    send(topics, KITE)
    with SensorTypes(types.folder, topics) as reader:
        for _ in range(2):
            types.add("drones", TOPIC)
            types.catch_up("drones")
            assert reader.latest_readings("drones", "kite-1") == [KITE]
            types.remove("drones")
        with pytest.raises(UnknownSensorTypeError):
            reader.table("drones")


def test_remove_rejects_table_with_multiple_jobs(topics, types):
    types.add("drones", TOPIC)
    table = types.table("drones")
    drain_and_stop(
        start_job(topics.open(TOPIC).stream(), table.folder, table.upsert, job="mirror")
    )
    with pytest.raises(UnexpectedJobCountError):
        types.remove("drones")
    assert types.describe("drones").is_running


def test_failures_are_isolated_per_sensor_type(folder, topics):
    send(topics, KITE)
    corrupt_topic = AppendableLog(folder, f"{LOG_COLUMNS}, {DRONE_VALUE_COLUMNS}")
    corrupt_topic.log.read()
    # This file is intentionally corrupt.
    (Path(corrupt_topic.log.folder.path) / "damaged.parquet").write_text("not Parquet")
    topics.registry.register("damaged", topics.registry.get(TOPIC).avro_schema)

    with SensorTypes(
        folder / "types",
        Topics(topics.folder, topics.registry, {"damaged": corrupt_topic.log}),
    ) as types:
        with AsyncSensorTypes(types) as async_types:
            futures = async_types.add_all(
                {"failing": "damaged", "misspelt": "positons", "drones": TOPIC}
            )
        assert isinstance(futures["failing"].exception(), StreamingQueryException)
        assert isinstance(futures["misspelt"].exception(), SchemaNotFoundError)
        assert collect_sorted_rows(futures["drones"].result()) == [KITE]
        assert types.describe("drones").is_running
        types.remove("failing")


def test_running_job_decodes_new_schema_version_without_changing_columns(folder):
    schema_v1 = record(sensorID="string", energy="int")
    schema_v2 = record(tariff="string", ENERGY="long", sensorID="string")
    registry = SchemaRegistry(folder / "schemas")
    raw_topic = AppendableLog(folder, RAW_COLUMNS)

    def publish(offset, schema, value):
        payload = plain_avro.encode_message(
            registry.register("meters", json.dumps(schema)).schema_id, value, schema
        )
        raw_topic.add(
            [("meters", 0, offset, at(), payload), ("meters", 1, 0, at(), b"?")]
        )

    with SensorTypes(
        folder / "types", Topics(folder, registry, {"meters": raw_topic.log})
    ) as types:
        publish(0, schema_v1, {"sensorID": "m", "energy": 1})
        types.add("meters", "meters")
        types.catch_up("meters")
        readings_sink = FolderSink(types.readings("meters"), folder / "readings")
        changes_sink = FolderSink(types.changes("meters"), folder / "changes")
        with running(readings_sink.start()), running(changes_sink.start()):
            publish(1, schema_v2, {"sensorID": "m", "ENERGY": 2**40, "tariff": "night"})
            types.catch_up("meters")
        assert collect_sorted_rows(changes_sink.read()) == [
            (0, "m", 1, False),
            (1, "m", 2**40, False),
        ]
        assert types.latest_readings("meters", "m") == [("m", 2**40)]
        assert collect_sorted_rows(types.rejected_messages("meters")) == [
            ("meters", 1, 0, at(), "bad_header", b"?")
        ]
        assert collect_sorted_rows(readings_sink.read()) == [
            (0, 0, at(), "m", 1),
            (0, 1, at(), "m", 2**40),
        ]

        types.remove("meters")
        types.add("meters", "meters")
        types.catch_up("meters")
        assert types.latest_readings("meters", "m") == [("m", "night", 2**40)]


def test_payload_fields_can_share_names_with_metadata_columns(folder):
    schema = record(
        sensorID="string",
        topic="int",
        payload="int",
        reason="int",
        sent_at="int",
        appended_at="int",
    )
    value = {
        "sensorID": "m",
        "topic": 1,
        "payload": 2,
        "reason": 3,
        "sent_at": 4,
        "appended_at": 5,
    }
    registry = SchemaRegistry(folder / "schemas")
    raw_topic = AppendableLog(folder, RAW_COLUMNS)
    schema_id = registry.register("raw", json.dumps(schema)).schema_id
    raw_topic.add(
        [("raw", 0, 0, at(), plain_avro.encode_message(schema_id, value, schema))]
    )
    registry.register("own", json.dumps(schema))
    topics = Topics(folder, registry, {"raw": raw_topic.log})
    columns = ", ".join(
        f"{name} {'string' if name == 'sensorID' else 'int'}" for name in value
    )
    topics.open("own").append(
        create_small_dataframe(folder.spark, [value.values()], columns), ["sent_at"]
    )

    with SensorTypes(folder / "types", topics) as types:
        for topic in ("raw", "own"):
            types.add(topic, topic)
            types.catch_up(topic)
            assert [row.asDict() for row in types.latest_readings(topic, "m")] == [
                value
            ]
