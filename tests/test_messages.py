"""Tests for raw message processing, with a row-by-row reference decoder."""

import json
from collections import defaultdict
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from lastknown.errors import SchemaNotFoundError
from lastknown.functions.columns import LOG_ORDER, sorted_entries
from lastknown.operators.messages import decode_messages, encode_messages
from lastknown.operators.schemas import SchemaVersion, reading_schema
from lastknown.session import create_small_dataframe
from lastknown.sources.dataset import CARGO, Dataset
from lastknown.sources.logs import KafkaLog, to_raw_messages
from lastknown.sources.registry import SchemaRegistry
from tests import plain_avro
from tests.compare import collect_sorted_rows
from tests.logs import at
from tests.test_avro import record


def table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def decode_and_validate(message, registry):
    """Return the message with its decoded fields under lowercase names, or with a rejection ``reason``."""
    payload = message["payload"]
    if payload is None:
        return message | {"reason": "null_payload"}
    if len(payload) < 5 or payload[0]:
        return message | {"reason": "bad_header"}
    if not (entry := registry.get(int.from_bytes(payload[1:5], "big"))):
        return message | {"reason": "unknown_schema"}
    if entry["subject"] != message["topic"] + "-value":
        return message | {"reason": "wrong_subject"}
    try:
        fields = plain_avro.read(payload[5:], json.loads(entry["avro_schema"]))
    except ValueError:
        return message | {"reason": "bad_body"}
    return message | entry | {name.lower(): value for name, value in fields.items()}


@pytest.fixture
def records(data_dir):
    """Return the messages deduplicated, decoded and validated, in log order."""
    registry = {
        entry["schema_id"]: entry for entry in table(data_dir, "schema_versions")
    }
    by_position = {
        (m["log_offset"], m["log_partition"], m["topic"]): m
        for m in table(data_dir, "topic_messages")
    }
    return [
        decode_and_validate(by_position[position], registry)
        for position in sorted(by_position)
    ]


def project_rows(rows, columns):
    return collect_sorted_rows(
        [row.get(name.lower()) for name in columns] for row in rows
    )


def latest(records, topic=None):
    latest_by_key = defaultdict(dict)
    for row in records:
        if row.get("sensorid") is not None and topic in (None, row["topic"]):
            latest_by_key[row["topic"], row["sensorid"]] |= {
                name: value for name, value in row.items() if value is not None
            }
    return list(latest_by_key.values())


def test_encode_raises_on_schema_mismatch(spark):
    version = SchemaVersion(
        1, "t-value", 1, json.dumps(record(sensorID="string", level="int"))
    )
    with pytest.raises(SparkRuntimeException, match="does not fit t-value"):
        encode_messages(
            create_small_dataframe(spark, [("s", None)], "sensorID string, level int"),
            version,
        ).collect()


def test_unregistered_subject_raises_schema_not_found(folder):
    with pytest.raises(SchemaNotFoundError):
        SchemaRegistry(folder / "schemas").get("drone_locations")


def test_nested_values_round_trip(spark, awkward_data):
    dataset = Dataset(spark, awkward_data)
    log_df = dataset.read(CARGO)
    version = dataset.registry.get(CARGO)
    encoded_df = encode_messages(log_df, version, keep=LOG_ORDER).withColumn(
        "topic", lit(CARGO)
    )
    decoded_df = decode_messages(
        encoded_df, [version], reading_schema(version.avro_schema)
    ).select(*LOG_ORDER, "reading.*")

    def collect_normalized(df):
        return collect_sorted_rows(
            df.withColumn("settings", sorted_entries("settings")).select(
                decoded_df.columns
            )
        )

    assert collect_normalized(decoded_df) == collect_normalized(log_df)


def test_decode_casts_fields_by_name_and_flags_type_conflicts(spark):
    schemas = {
        1: record(
            sensorID="string", level="long", gps=record("Gps", LON="float", old="int")
        ),
        2: record(sensorID="string", level="string"),
    }
    values = [
        (1, {"sensorID": "fits", "level": 5, "gps": {"LON": 0.5, "old": 1}}),
        (1, {"sensorID": "too large", "level": 2**40, "gps": {"LON": 0.5, "old": 1}}),
        (2, {"sensorID": "text", "level": "high"}),
    ]
    versions = [
        SchemaVersion(schema_id, "t-value", schema_id, json.dumps(schema))
        for schema_id, schema in schemas.items()
    ]
    payloads = [
        ("t", plain_avro.encode_message(schema_id, value, schemas[schema_id]))
        for schema_id, value in values
    ]
    target_schema = StructType.fromDDL(
        "sensorID string, level int, gps struct<lat: double, lon: double>"
    )
    decoded_df = decode_messages(
        create_small_dataframe(spark, payloads, "topic string, payload binary"),
        versions,
        target_schema,
    )
    assert collect_sorted_rows(decoded_df.select("reading.*", "reason")) == [
        ("fits", 5, (None, 0.5), None),
        ("text", None, None, "type_conflict"),
        ("too large", None, (None, 0.5), "type_conflict"),
    ]


def test_kafka_source_maps_to_raw_messages_and_forces_earliest_offsets(spark):
    kafka_df = spark.sql(
        "SELECT X'01' AS key, X'02' AS value, 't' AS topic, 3 AS partition, 4L AS offset,"
        " TIMESTAMP '2025-03-09 02:30:00.000001Z' AS timestamp"
    )
    assert collect_sorted_rows(to_raw_messages(kafka_df)) == [
        (4, 3, at(days=8, hours=2.5, microseconds=1), "t", b"\x01", b"\x02")
    ]
    log = KafkaLog(spark, "broker:9092", "t", {"startingOffsets": "latest"})
    assert log.source_options["startingOffsets"] == "earliest"
