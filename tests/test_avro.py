"""Tests for Avro schemas and binary encoding."""

import json
import struct
from datetime import date

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import settings
from hypothesis import strategies as st
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DecimalType,
    MapType,
    StringType,
    StructType,
    TimestampNTZType,
)
from pyspark.sql.pandas.types import to_arrow_type

from lastknown.errors import UnfitSchema
from lastknown.functions import avro_encoding
from lastknown.functions.avro_schema import (
    validate_sensor_schema,
    parse_avro_schema,
    to_avro_schema,
)
from lastknown.operators.messages import decode_messages, encode_messages
from lastknown.operators.schemas import SchemaVersion, describe_schemas
from lastknown.session import create_small_dataframe
from tests import plain_avro


def record(name="Reading", **fields):
    return {
        "type": "record",
        "name": name,
        "fields": [
            {"name": field_name, "type": field_type}
            for field_name, field_type in fields.items()
        ],
    }


def encode_values(spark, values, schema):
    parsed_schema = parse_avro_schema(json.dumps(schema))
    table = pa.table(
        {"value": pa.array(values, to_arrow_type(parsed_schema.spark_type()))}
    )
    df = spark.createDataFrame(
        table, StructType().add("value", parsed_schema.spark_type())
    )
    return [
        body
        for (body,) in df.select(
            avro_encoding.encode_avro(df.value, parsed_schema).alias("body")
        ).collect()
    ]


def optional(strategy):
    return st.none() | strategy


NESTED = record(
    id=["null", "string"],
    count="int",
    energy=["long", "null"],
    level="double",
    speed=["null", "float"],
    open="boolean",
    dump=["null", "bytes"],
    grid={"type": "array", "items": {"type": "array", "items": ["null", "long"]}},
    tags=["null", {"type": "map", "values": ["null", record("Tag", text="string")]}],
)
LONGS = st.integers(-(2**63), 2**63 - 1)
TAGS = st.fixed_dictionaries({"text": st.text()})
NESTED_VALUES = st.fixed_dictionaries(
    {
        "id": optional(st.text()),
        "count": st.integers(-(2**31), 2**31 - 1),
        "energy": optional(LONGS),
        "level": st.floats(allow_nan=False),
        "speed": optional(st.floats(width=32, allow_nan=False)),
        "open": st.booleans(),
        "dump": optional(st.binary(max_size=200)),
        "grid": st.lists(st.lists(optional(LONGS), max_size=3), max_size=3),
        "tags": optional(st.lists(st.tuples(st.text(), optional(TAGS)), max_size=3)),
    }
)


def test_reference_encoding_is_compatible_with_java_avro(spark):
    avro = spark._jvm.org.apache.avro
    value = {
        "id": "é",
        "count": -65,
        "energy": 2**40,
        "level": 0.1,
        "speed": 0.5,
        "open": True,
        "dump": None,
    }
    value |= {"grid": [[], [None, -1]], "tags": [("k", {"text": ""})]}
    reader = avro.generic.GenericDatumReader(
        avro.Schema.Parser().parse(json.dumps(NESTED))
    )
    decoder = avro.io.DecoderFactory.get().binaryDecoder(
        plain_avro.write(value, NESTED), None
    )
    assert json.loads(reader.read(None, decoder).toString()) == value | {
        "tags": dict(value["tags"])
    }
    assert decoder.isEnd()


@pytest.mark.parametrize(
    ("kind", "layout"), [("float", np.dtype("<f4")), ("double", np.dtype("<f8"))]
)
def test_float_encoding_is_bit_exact_around_powers_of_two(spark, kind, layout):
    limits = np.finfo(layout)
    powers = np.ldexp(
        layout.type(1), np.arange(limits.minexp - limits.nmant, limits.maxexp)
    )
    random_values = np.frombuffer(np.random.default_rng(0).bytes(40_000), layout)
    value_groups = [
        powers,
        np.nextafter(powers, 0),
        np.nextafter(powers, np.inf),
        [limits.max, np.inf],
        random_values,
    ]
    numbers = [
        sign * float(value)
        for group in value_groups
        for value in group
        for sign in (1, -1)
        if not np.isnan(value)
    ]
    expected = [plain_avro.write(number, kind) for number in numbers]
    assert encode_values(spark, numbers, kind) == expected


def test_nan_is_encoded_in_canonical_form(spark):
    (noncanonical_nan,) = struct.unpack(">d", bytes.fromhex("fff8000000000123"))
    assert encode_values(
        spark, [{"value": noncanonical_nan}], record(value="double")
    ) == [bytes.fromhex("000000000000f87f")]


@pytest.mark.parametrize(
    ("kind", "value"),
    [
        *(
            (kind, None)
            for kind in (
                "boolean",
                "int",
                ["int"],
                "double",
                "string",
                record("Gps", x=["null", "int"]),
            )
        ),
        (["null", {"type": "array", "items": "int"}], [1, None]),
        (["null", {"type": "enum", "name": "Mode", "symbols": ["eco"]}], "turbo"),
        ({"type": "fixed", "name": "Pair", "size": 2}, b"abc"),
    ],
)
def test_encoding_returns_null_for_value_that_violates_schema(spark, kind, value):
    assert encode_values(spark, [{"value": value}], record(value=kind)) == [None]


def test_spark_schema_round_trips_through_avro():
    gps = (
        StructType()
        .add("at", TimestampNTZType())
        .add("fixes", ArrayType(StructType().add("n", "integer")))
    )
    schema = (
        StructType()
        .add("sensorID", "string")
        .add("gps", gps)
        .add("load", DecimalType(9, 2))
    )
    schema.add("settings", MapType(StringType(), BinaryType())).add("on", "date").add(
        "seen", "timestamp"
    )
    assert parse_avro_schema(to_avro_schema(schema, "cargo")).spark_type() == schema


@pytest.mark.parametrize(
    "digits", [{}, {"precision": 39}, {"precision": 2, "scale": 3}]
)
def test_unsupported_decimal_falls_back_to_binary(digits):
    assert (
        parse_avro_schema(
            json.dumps({"type": "bytes", "logicalType": "decimal", **digits})
        ).spark_type()
        == BinaryType()
    )


def test_named_types_allow_reuse_but_not_recursion():
    schema = record(
        "geo.Trip", start=record("Place", x="double"), end="Place", via="geo.Place"
    )
    assert (
        len(
            {
                field.dataType
                for field in parse_avro_schema(json.dumps(schema)).spark_type()
            }
        )
        == 1
    )
    with pytest.raises(UnfitSchema):
        parse_avro_schema(
            json.dumps(record("Chain", next=["null", "Chain"]))
        ).spark_type()


SCHEMA_VALIDATION_CASES = [
    (record(level="int", SENSORID="string"), ("SENSORID", ["level"], "ok")),
    (
        record(sensorid=[{"type": "string"}, "null"], level="int"),
        ("sensorid", ["level"], "ok"),
    ),
    (record(sensorID=["null", "string"]), ("sensorID", [], "id_only")),
    (
        record(sensorID=["null", "string", "long"], level="int"),
        ("sensorID", ["level"], "id_not_string"),
    ),
    (record(sensorID="long"), ("sensorID", [], "id_not_string")),
    (
        record(sensorID="string", SensorId="string", level="int"),
        (None, ["level"], "ambiguous_id"),
    ),
    (record(device=record("Device", sensorID="string")), (None, ["device"], "no_id")),
    (record(sensorID="string", level="no_such_type"), (None, [], "not_record")),
    (
        record(sensorID="string", mode={"type": "enum", "name": "NoSymbols"}),
        (None, [], "not_record"),
    ),
    ({"type": "record", "name": "NoFields"}, (None, [], "not_record")),
    ("string", (None, [], "not_record")),
    (7, (None, [], "not_record")),
    (
        {"type": record(sensorID={"type": {"type": ["string"]}}, level="int")},
        ("sensorID", ["level"], "ok"),
    ),
    (
        record(sensorID={"type": "array", "items": "string"}, n="int"),
        ("sensorID", ["n"], "id_not_string"),
    ),
    ([record(sensorID="string", level="int")], (None, [], "not_record")),
]


@pytest.mark.parametrize(("schema", "expected"), SCHEMA_VALIDATION_CASES)
def test_validate_sensor_schema(schema, expected):
    assert validate_sensor_schema(json.dumps(schema)) == expected


def test_invalid_json_is_reported_as_not_record():
    assert validate_sensor_schema("{record").verdict == "not_record"


def test_describe_schemas_matches_validation_results(spark):
    cases = [
        *(
            (json.dumps(schema), expected)
            for schema, expected in SCHEMA_VALIDATION_CASES
        ),
        ("{record", (None, [], "not_record")),
    ]
    rows = [
        (f"{index:02}-value", 1, schema_json)
        for index, (schema_json, _) in enumerate(cases)
    ]
    result_df = describe_schemas(
        create_small_dataframe(
            spark, rows, "subject string, schema_version int, avro_schema string"
        )
    )
    assert [row[2:] for row in result_df.orderBy("topic").collect()] == [
        expected for _, expected in cases
    ]


def test_numeric_union_is_promoted_to_wider_type(spark):
    schema = json.dumps(
        record(count=["null", "int", "long"], level=["float", "double"])
    )
    version = SchemaVersion(1, "t-value", 1, schema)
    spark_schema = StructType.fromDDL("count bigint, level double")
    expected_by_body = {
        b"\x02\x06\x00" + struct.pack("<f", 1.5): (3, 1.5),
        b"\x04\x80\x80\x80\x80\x20\x02" + struct.pack("<d", 0.1): (2**32, 0.1),
        b"\x00\x02" + struct.pack("<d", 2): (None, 2.0),
    }
    raw_df = create_small_dataframe(
        spark, [(b"\0\0\0\0\1" + body,) for body in expected_by_body], "payload binary"
    )
    encoded_df = encode_messages(
        spark.createDataFrame(expected_by_body.values(), spark_schema), version
    )
    decoded_df = decode_messages(
        raw_df.union(encoded_df).selectExpr("'t' AS topic", "payload"),
        [version],
        spark_schema,
    )
    assert (
        decoded_df.select("reason", "reading").collect()
        == [(None, value) for value in expected_by_body.values()] * 2
    )
