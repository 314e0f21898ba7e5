"""Tests for Avro topics, the schema registry and named streams."""

import hashlib
import os
from contextlib import nullcontext
from datetime import UTC, datetime
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.types import StructType

from lastknown import NamedStream, SchemaRegistry, Topics
from lastknown.errors import AlreadyExists, InvalidNameError, UnfitSchema
from lastknown.functions.avro_schema import to_avro_schema
from lastknown.session import create_small_dataframe
from lastknown.sources.folders import Folder
from lastknown.sources.topics import AvroTopic
from lastknown.streaming.runner import FolderSink, drain_and_stop, running
from tests.compare import collect_sorted_rows
from tests.logs import LOG_COLUMNS, AppendableLog

COLUMNS = "sensorID string, level double"
OUTPUT_COLUMNS = ["log_partition", "log_offset", "sensorID", "level"]


@pytest.fixture
def topics(folder):
    return Topics(folder / "topics", SchemaRegistry(folder / "schemas"))


def readings(spark, record_ids):
    rows = [(n, float(n), f"s{n % 5}" if n % 7 else None) for n in record_ids]
    return create_small_dataframe(
        spark, rows, "n bigint, LEVEL double, sensorid string"
    )


def build_expected_records(record_ids, next_offsets):
    next_offsets, records = list(next_offsets), []
    for n in record_ids:
        sensor_id = f"s{n % 5}" if n % 7 else None
        partition = int(
            hashlib.md5((sensor_id or "").encode()).hexdigest()[:8], 16
        ) % len(next_offsets)
        records.append((partition, next_offsets[partition], sensor_id, float(n)))
        next_offsets[partition] += 1
    return records


def test_appends_have_contiguous_offsets_and_are_delivered_exactly_once_across_restarts(
    spark, folder, topics
):
    with NamedStream.create(topics, "levels", "tanks", COLUMNS, partitions=3) as stream:
        sink = FolderSink(
            spark.sql(f"SELECT * FROM {stream.view}"), folder / "delivered"
        )
        with running(sink.start()):
            stream.insert(readings(spark, reversed(range(10))), ["n"])
        stream.insert(readings(spark, []), ["n"])
        stream.insert(readings(spark, range(10, 30)), ["n"])
        drain_and_stop(sink.start())

    expected = collect_sorted_rows(build_expected_records(range(30), [0, 0, 0]))
    assert not spark.catalog.tableExists(stream.view)
    assert (
        collect_sorted_rows(topics.open("tanks").read().select(OUTPUT_COLUMNS))
        == expected
    )
    assert collect_sorted_rows(sink.read().select(OUTPUT_COLUMNS)) == expected
    assert topics.registry.get("tanks").subject == "tanks-value"


def test_append_sets_appended_at_to_current_utc_time(spark, topics):
    topic = topics.create("tanks", StructType.fromDDL(COLUMNS))
    start_time = datetime.now(UTC)
    topic.append(readings(spark, [1]), ["n"])
    assert (
        start_time
        <= topic.read().first().appended_at.replace(tzinfo=UTC)
        <= datetime.now(UTC)
    )


def test_topic_continues_existing_log_without_modifying_it(spark, folder, topics):
    history = AppendableLog(folder, f"{LOG_COLUMNS}, level double")
    history.add(historical_rows := [(0, 41, "s1", 0.5), (4, 2**40, "s2", 1.5)])
    topic = AvroTopic(
        folder / "topic",
        topics.registry.register("t", to_avro_schema(StructType.fromDDL(COLUMNS), "t")),
    )
    topic.create(history=history.log)
    topic.append(readings(spark, range(20)), ["n"])

    expected = collect_sorted_rows(
        historical_rows + build_expected_records(range(20), [42, 0, 0, 0, 2**40 + 1])
    )
    sink = FolderSink(topic.stream(), folder / "delivered")
    drain_and_stop(sink.start())
    assert (
        collect_sorted_rows(topic.read().select(OUTPUT_COLUMNS))
        == collect_sorted_rows(sink.read().select(OUTPUT_COLUMNS))
        == expected
    )
    assert collect_sorted_rows(history.log.read()) == historical_rows


@pytest.mark.parametrize(
    "columns",
    [
        "n int, sensorID string, depth double",
        "n int, sensorID string, level string",
        "n int, level double",
    ],
)
def test_append_rejects_incompatible_schema(spark, topics, columns):
    topic = topics.create("tanks", StructType.fromDDL(COLUMNS))
    with pytest.raises(UnfitSchema):
        topic.append(create_small_dataframe(spark, [], columns), ["n"])
    assert topic.read().isEmpty()


@pytest.mark.parametrize(
    ("field", "given", "fits"),
    [
        ("int", "double", False),
        ("int", "bigint", False),
        ("string", "boolean", False),
        ("double", "bigint", False),
        ("decimal(9,2)", "decimal(9,3)", False),
        ("array<struct<x float>>", "array<struct<x double>>", False),
        ("bigint", "int", True),
        ("decimal(9,2)", "decimal(5,1)", True),
        ("array<struct<x double>>", "array<struct<X float>>", True),
    ],
)
def test_append_allows_only_lossless_type_widening(spark, topics, field, given, fits):
    topic = topics.create(
        "tanks", StructType.fromDDL(f"sensorID string, level {field}")
    )
    with nullcontext() if fits else pytest.raises(UnfitSchema):
        topic.append(
            create_small_dataframe(
                spark, [(1, "s", None)], f"n int, sensorID string, level {given}"
            ),
            ["n"],
        )


def test_append_does_not_read_existing_records(spark, topics, monkeypatch):
    topic = topics.create("tanks", StructType.fromDDL(COLUMNS))
    with monkeypatch.context() as patch:
        patch.delattr(AvroTopic, "_load")
        for record_ids in (range(3), range(3, 20)):
            topic.append(readings(spark, record_ids), ["n"])
    assert collect_sorted_rows(
        topic.read().select(OUTPUT_COLUMNS)
    ) == collect_sorted_rows(build_expected_records(range(20), [0] * 4))


def test_schema_lookup_in_large_registry(spark, topics):
    other_subject_exprs = [
        "id AS schema_id",
        "concat(id, '-value') AS subject",
        "1 AS schema_version",
        "'{}' AS avro_schema",
    ]
    topics.registry.adopt(spark.range(250_000).selectExpr(other_subject_exprs))
    topics.create("tanks", StructType.fromDDL(COLUMNS))
    assert SchemaRegistry(topics.registry.folder).get("tanks").schema_id == 250_000


def test_create_topic_requires_valid_unique_name_and_compatible_schema(spark, topics):
    with pytest.raises(InvalidNameError):
        topics.create("../tanks", StructType.fromDDL(COLUMNS))
    with pytest.raises(UnfitSchema):
        topics.create("tanks", StructType.fromDDL("level double"))
    assert topics.registry.versions() == []
    topics.create("tanks", StructType.fromDDL(COLUMNS))
    with pytest.raises(AlreadyExists):
        topics.create("tanks", StructType.fromDDL(COLUMNS))


def test_existing_records_are_readable_after_schema_evolution(spark, topics):
    topics.create("tanks", StructType.fromDDL(COLUMNS)).append(
        readings(spark, [1]), ["n"]
    )
    evolved_schema = to_avro_schema(
        StructType.fromDDL(f"{COLUMNS}, note string"), "tanks"
    )
    assert topics.registry.register(
        "tanks", evolved_schema
    ) == topics.registry.register("tanks", evolved_schema)
    assert [
        version.schema_version for version in topics.registry.versions("tanks")
    ] == [1, 2]
    assert collect_sorted_rows(
        topics.open("tanks").read().select("sensorID", "level", "note")
    ) == [("s1", 1.0, None)]


# Deliberately corrupt the stored file by truncating it or overwriting bytes.
@pytest.mark.parametrize(
    "damage",
    [lambda data: data[:-30], lambda data: data[:-40] + b"\xff" * 10 + data[-30:]],
)
def test_read_fails_on_corrupt_file(spark, topics, damage):
    topic = topics.create("tanks", StructType.fromDDL(COLUMNS), partitions=1)
    topic.append(readings(spark, range(50)), ["n"])
    (avro_file,) = Path(topic.folder.path).rglob("*.avro")
    avro_file.write_bytes(damage(avro_file.read_bytes()))
    with pytest.raises(
        (OSError, Py4JJavaError), match="not as they were written|FAILED_READ_FILE"
    ):
        topic.read().collect()


def test_read_opens_few_manifests_and_detects_corruption_in_older_files(
    spark, topics, monkeypatch
):
    topic = topics.create("tanks", StructType.fromDDL(COLUMNS), partitions=1)
    for record_id in range(5):
        topic.append(readings(spark, [record_id]), ["n"])
    opened_files = []
    original_read_json = Folder.read_json
    monkeypatch.setattr(
        Folder,
        "read_json",
        lambda folder, name: opened_files.append(name)
        or original_read_json(folder, name),
    )
    assert topic.read().count() == 5
    assert len(opened_files) == 2

    # Deliberately truncate the oldest file. A later append must not record the truncated size as the expected size.
    oldest_file = min(Path(topic.folder.path).rglob("*.avro"))
    oldest_file.write_bytes(oldest_file.read_bytes()[:-30])
    topic.append(readings(spark, [5]), ["n"])
    with pytest.raises(OSError, match="append_no=1 are not as they were written"):
        topic.read()


def test_stream_processes_appends_exactly_once_regardless_of_file_age(
    spark, topics, folder
):
    topic = topics.create("tanks", StructType.fromDDL(COLUMNS), partitions=1)
    topic.append(readings(spark, [0]), ["n"])
    (avro_file,) = Path(topic.folder.path).rglob("*.avro")
    os.utime(avro_file, (datetime(2020, 1, 1, tzinfo=UTC).timestamp(),) * 2)
    for record_id in (1, 2):
        topic.append(readings(spark, [record_id]), ["n"])
        sink = FolderSink(topic.stream(), folder / "copy")
        drain_and_stop(sink.start())
    assert collect_sorted_rows(sink.read().select("log_offset")) == [(0,), (1,), (2,)]
