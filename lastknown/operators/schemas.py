"""Inspect registered schemas and validate them for use as sensor types."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    arrow_udf,
    coalesce,
    col,
    left,
    length,
    lit,
    lower,
    max_by,
    schema_of_variant,
    size,
    split,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import StringType, StructType

from lastknown.errors import UnfitSchema
from lastknown.functions.avro_schema import validate_sensor_schema, parse_avro_schema
from lastknown.functions.columns import LOG_ORDER, SENSOR_ID, TOPIC, is_sensor_id

SCHEMA_VERSION = "schema_version"
VALUE_SUFFIX = "-value"
ID_ONLY_SCHEMA = StructType().add(SENSOR_ID, StringType())


@dataclass(frozen=True)
class SchemaVersion:
    """A schema registry entry."""

    schema_id: int
    subject: str
    schema_version: int
    avro_schema: str


def reading_schema(avro_schema: str) -> StructType:
    """Convert a sensor type's Avro schema to a Spark schema: ``sensorID``, then the value fields in schema order."""
    if (verdict := validate_sensor_schema(avro_schema).verdict) != "ok":
        raise UnfitSchema(f"the schema fits no sensor type ({verdict}): {avro_schema}")
    fields = parse_avro_schema(avro_schema).spark_type()
    names = [name.lower() for name in (*fields.names, *LOG_ORDER)]
    if len(set(names)) < len(names):
        raise UnfitSchema(
            f"the fields {fields.names} must differ by more than case from each other and {LOG_ORDER}"
        )
    return StructType(
        [*ID_ONLY_SCHEMA, *(field for field in fields if not is_sensor_id(field.name))]
    )


def is_valid_sensor_schema(avro_schema: str) -> bool:
    try:
        reading_schema(avro_schema)
    except UnfitSchema:
        return False
    return True


def describe_schemas(versions: DataFrame) -> DataFrame:
    """Return the ID field, value fields and sensor type validation result for each topic's latest value schema."""
    topic = left("subject", length("subject") - len(VALUE_SUFFIX))
    latest_versions = (
        versions.filter(col("subject").endswith(VALUE_SUFFIX))
        .groupBy(topic.alias(TOPIC))
        .agg(
            F.max(SCHEMA_VERSION).alias(SCHEMA_VERSION),
            max_by("avro_schema", SCHEMA_VERSION).alias("text"),
        )
    )
    # Use a UDF because resolving named types requires recursion, which column expressions do not support.
    is_parseable = arrow_udf(_are_parseable, "boolean")("text")
    schema = _unwrap_type(try_parse_json("text"))
    fields = when(
        is_parseable & (_type_name(schema) == "record"),
        try_variant_get(schema, "$.fields", "array<variant>"),
    )

    def get_field_name(field: Column) -> Column:
        return try_variant_get(field, "$.name", "string")

    def is_id_field(field: Column) -> Column:
        return lower(get_field_name(field)) == SENSOR_ID.lower()

    id_fields = F.filter("fields", is_id_field)
    value_fields = transform(
        F.filter("fields", lambda field: ~is_id_field(field)), get_field_name
    )
    verdict = (
        when(col("fields").isNull(), "not_record")
        .when(size(id_fields) == 0, "no_id")
        .when(size(id_fields) > 1, "ambiguous_id")
        .when(
            ~_is_string(try_variant_get(id_fields[0], "$.type", "variant")),
            "id_not_string",
        )
        .when(size(value_fields) == 0, "id_only")
        .otherwise("ok")
    )
    return latest_versions.withColumn("fields", fields).select(
        TOPIC,
        SCHEMA_VERSION,
        when(size(id_fields) == 1, get_field_name(id_fields[0])).alias("id_field"),
        coalesce(value_fields, array()).alias("value_fields"),
        verdict.alias("verdict"),
    )


def _unwrap_type(node: Column) -> Column:
    """Strip any nested ``{"type": ...}`` wrappers around an object or union type."""

    def unwrap_once(outer: Column, _: Column) -> Column:
        inner = try_variant_get(outer, "$.type", "variant")
        return when(schema_of_variant(inner) != "STRING", inner).otherwise(outer)

    unwrap_steps = split(to_json(node), r"\{")
    return aggregate(unwrap_steps, node, unwrap_once)


def _type_name(node: Column) -> Column:
    """Return the name of a type, whether it is written as ``"string"`` or ``{"type": "string"}``."""
    return coalesce(
        try_variant_get(node, "$.type", "string"), try_variant_get(node, "$", "string")
    )


def _is_string(node: Column) -> Column:
    """Check whether a type is string, or a union of only string and null."""
    branches = coalesce(
        try_variant_get(_unwrap_type(node), "$", "array<variant>"), array(node)
    )
    type_names = transform(branches, lambda branch: _type_name(_unwrap_type(branch)))
    return array_remove(type_names, "null") == array(lit("string"))


def _are_parseable(texts: pa.Array) -> pa.Array:
    def is_parseable(text: str) -> bool:
        try:
            parse_avro_schema(text)
        except UnfitSchema:
            return False
        return True

    return pa.array(map(is_parseable, texts.to_pylist()), pa.bool_())
