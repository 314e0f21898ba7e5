"""Parse Avro schemas from the registry, convert them to and from Spark types, and validate sensor schemas."""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from typing import Any, NamedTuple

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    NullType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from lastknown.errors import UnfitSchema
from lastknown.functions.columns import is_sensor_id

# Mappings from Avro primitive and logical types to Spark types.
PRIMITIVE_TYPES = {
    "null": NullType(),
    "boolean": BooleanType(),
    "int": IntegerType(),
    "long": LongType(),
    "float": FloatType(),
    "double": DoubleType(),
    "bytes": BinaryType(),
    "string": StringType(),
}
LOGICAL_TYPES = {
    ("int", "date"): DateType(),
    ("long", "timestamp-micros"): TimestampType(),
    ("long", "timestamp-millis"): TimestampType(),
    ("long", "local-timestamp-micros"): TimestampNTZType(),
    ("long", "local-timestamp-millis"): TimestampNTZType(),
}

# The required attribute of each Avro named type, with its expected Python type.
NAMED_TYPES = {
    "record": ("fields", list),
    "enum": ("symbols", list),
    "fixed": ("size", int),
}


@dataclass(eq=False, repr=False)
class AvroType:
    """An Avro schema node. ``parts`` holds a record's field types, a union's branches or a collection's item type."""

    kind: str
    spec: dict[str, Any] = field(default_factory=dict)
    parts: list[AvroType] = field(default_factory=list)
    names: list[str] = field(default_factory=list)

    @property
    def logical(self) -> str:
        return str(self.spec.get("logicalType", ""))

    @property
    def is_decimal(self) -> bool:
        """Whether this is a decimal with a precision and scale valid in Spark. Other decimals are treated as bytes."""
        precision = self.spec.get("precision")
        scale = self.spec.get("scale", 0)
        is_supported = precision in range(1, 39) and scale in range(int(precision) + 1)
        return (
            self.kind in ("bytes", "fixed")
            and self.logical == "decimal"
            and is_supported
        )

    @property
    def choices(self) -> list[AvroType]:
        """The non-null branches of a union, or just this type if it is not a union."""
        return (
            [branch for branch in self.parts if branch.kind != "null"]
            if self.kind == "union"
            else [self]
        )

    @property
    def widest(self) -> AvroType | None:
        """The wider branch of an int/long or float/double union, or None for any other type."""
        branches_by_kind = {
            branch.kind: branch for branch in self.choices if not branch.logical
        }
        is_promotable = len(self.choices) == 2 and set(branches_by_kind) in (
            {"int", "long"},
            {"float", "double"},
        )
        return (
            branches_by_kind.get("long", branches_by_kind.get("double"))
            if is_promotable
            else None
        )

    @property
    def item(self) -> AvroType:
        """The element type of an array, or a key/value record type for a map."""
        if self.kind == "array":
            return self.parts[0]
        return AvroType(
            "record", parts=[AvroType("string"), self.parts[0]], names=["key", "value"]
        )

    def spark_type(self, ancestors: tuple[AvroType, ...] = ()) -> DataType:
        """Return the type that Spark's Avro data source maps this type to, with all nested types nullable."""
        if self in ancestors:
            raise UnfitSchema("a record that contains itself has no column type")
        children = self.choices if self.kind == "union" else self.parts
        child_types = [child.spark_type((*ancestors, self)) for child in children]
        match self.kind:
            case "record":
                return StructType(
                    [
                        StructField(name, dtype)
                        for name, dtype in zip(self.names, child_types)
                    ]
                )
            case "union" if self.widest:
                return self.widest.spark_type()
            case "union" if len(child_types) > 1:
                return StructType(
                    [
                        StructField(f"member{i}", dtype)
                        for i, dtype in enumerate(child_types)
                    ]
                )
            case "union":
                return child_types[0] if child_types else NullType()
            case "array":
                return ArrayType(child_types[0])
            case "map":
                return MapType(StringType(), child_types[0])
            case _ if self.is_decimal:
                return DecimalType(self.spec["precision"], self.spec.get("scale", 0))
            case "enum":
                return StringType()
            case "fixed":
                return BinaryType()
        return LOGICAL_TYPES.get((self.kind, self.logical), PRIMITIVE_TYPES[self.kind])


def parse_avro_schema(schema_json: str) -> AvroType:
    """Parse an Avro schema from JSON, resolving references to the named types it defines."""
    try:
        return _resolve_type(json.loads(schema_json), "", {})
    except (ValueError, KeyError, TypeError, AttributeError) as error:
        raise UnfitSchema(f"not a readable Avro schema: {error!r}") from error


def _resolve_type(
    node: Any, namespace: str, named_types: dict[str, AvroType]
) -> AvroType:
    if isinstance(node, list):
        return AvroType(
            "union",
            parts=[_resolve_type(branch, namespace, named_types) for branch in node],
        )
    spec = {"type": node} if isinstance(node, str) else node
    kind = spec["type"]
    if not isinstance(kind, str):
        return _resolve_type(kind, namespace, named_types)
    if kind in PRIMITIVE_TYPES:
        return AvroType(kind, spec)
    if kind in ("array", "map"):
        return AvroType(
            kind,
            spec,
            [
                _resolve_type(
                    spec["items" if kind == "array" else "values"],
                    namespace,
                    named_types,
                )
            ],
        )
    if kind not in NAMED_TYPES:
        return named_types.get(f"{namespace}.{kind}") or named_types[kind]
    attribute, expected_type = NAMED_TYPES[kind]
    if not isinstance(spec[attribute], expected_type):
        raise TypeError(
            f"the {attribute} of a {kind} must be a {expected_type.__name__}"
        )

    prefix, _, name = spec["name"].rpartition(".")
    namespace = prefix or spec.get("namespace", namespace) or ""
    avro_type = named_types[f"{namespace}.{name}".lstrip(".")] = AvroType(kind, spec)
    for field_spec in spec["fields"] if kind == "record" else ():
        avro_type.names.append(str(field_spec["name"]))
        avro_type.parts.append(
            _resolve_type(field_spec["type"], namespace, named_types)
        )
    return avro_type


def to_avro_schema(schema: StructType, name: str) -> str:
    """Convert a Spark schema to Avro schema JSON in which every field is nullable."""
    return json.dumps(_to_avro_type(schema, name))


def _to_avro_type(dtype: DataType, name: str) -> Any:
    def to_nullable(child_type: DataType, suffix: str) -> list[Any]:
        return ["null", _to_avro_type(child_type, f"{name}.{suffix}")]

    match dtype:
        case StructType():
            fields = [
                {
                    "name": f.name,
                    "type": to_nullable(f.dataType, f.name),
                    "default": None,
                }
                for f in dtype
            ]
            return {"type": "record", "name": name, "fields": fields}
        case ArrayType():
            return {"type": "array", "items": to_nullable(dtype.elementType, "item")}
        case MapType(keyType=StringType()):
            return {"type": "map", "values": to_nullable(dtype.valueType, "value")}
        case DecimalType():
            return {
                "type": "bytes",
                "logicalType": "decimal",
                "precision": dtype.precision,
                "scale": dtype.scale,
            }
    for kind, spark_type in PRIMITIVE_TYPES.items():
        if spark_type == dtype:
            return kind
    for (kind, logical_type), spark_type in LOGICAL_TYPES.items():
        if spark_type == dtype:
            return {"type": kind, "logicalType": logical_type}
    raise UnfitSchema(f"Avro has no type for {dtype.simpleString()}")


class Assessment(NamedTuple):
    """The result of validating a sensor schema. ``verdict`` is ``ok`` or the failure reason."""

    id_field: str | None
    value_fields: list[str]
    verdict: str


def validate_sensor_schema(schema_json: str) -> Assessment:
    """Check that the schema is a record with exactly one string ID field and at least one other field."""
    try:
        schema = parse_avro_schema(schema_json)
    except UnfitSchema:
        return Assessment(None, [], "not_record")
    id_fields = [
        (name, field_type)
        for name, field_type in zip(schema.names, schema.parts)
        if is_sensor_id(name)
    ]
    value_fields = [name for name in schema.names if not is_sensor_id(name)]
    if schema.kind != "record":
        return Assessment(None, [], "not_record")
    if len(id_fields) != 1:
        return Assessment(None, value_fields, "ambiguous_id" if id_fields else "no_id")
    id_field, id_type = id_fields[0]
    if [branch.kind for branch in id_type.choices] != ["string"]:
        return Assessment(id_field, value_fields, "id_not_string")
    return Assessment(id_field, value_fields, "ok" if value_fields else "id_only")
