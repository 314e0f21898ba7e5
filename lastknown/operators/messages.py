"""Encode and decode raw topic messages. Wire format: a zero magic byte, a 4-byte big-endian schema ID, an Avro body."""

from collections.abc import Iterable, Sequence
from contextlib import suppress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    conv,
    count,
    count_if,
    length,
    lit,
    raise_error,
    struct,
    substr,
    substring,
    when,
)
from pyspark.sql.types import BooleanType, DataType, StructField, StructType
from pyspark.sql.pandas.types import to_arrow_type

from lastknown.errors import UnfitSchema
from lastknown.functions.avro_decoding import decode, scatter
from lastknown.functions.avro_encoding import encode_avro
from lastknown.functions.avro_schema import AvroType, parse_avro_schema
from lastknown.functions.columns import (
    APPENDED_AT,
    LOG_ORDER,
    PAYLOAD,
    REASON,
    SENSOR_ID,
    TOPIC,
    any_of,
    columns,
    position,
)
from lastknown.functions.evolution import promote
from lastknown.operators.projection import conform_to_schema
from lastknown.operators.schemas import SCHEMA_VERSION, VALUE_SUFFIX, SchemaVersion
from lastknown.session import create_small_dataframe

READING = "reading"
MESSAGE_KEY_COLUMNS = (TOPIC, *LOG_ORDER)

MAGIC_BYTE = b"\x00"
HEADER_BYTES = 5


def encode_messages(
    readings: DataFrame, version: SchemaVersion, keep: Sequence[str] = ()
) -> DataFrame:
    """Encode each reading as a ``payload``, retaining the ``keep`` columns. Field names match case-insensitively."""
    schema = parse_avro_schema(version.avro_schema)
    header = MAGIC_BYTE + (version.schema_id & 0xFFFFFFFF).to_bytes(
        HEADER_BYTES - len(MAGIC_BYTE), "big"
    )
    body = encode_avro(struct(*columns(schema.names)), schema)
    payload = concat(
        lit(header),
        coalesce(body, raise_error(f"a reading does not fit {version.subject}")),
    )
    return conform_to_schema(readings, schema.spark_type(), keep).select(
        *keep, payload.alias(PAYLOAD)
    )


def decode_messages(
    messages: DataFrame,
    versions: Sequence[SchemaVersion],
    reader_schema: StructType,
    registry: DataFrame | None = None,
) -> DataFrame:
    """Decode messages, adding ``schema_version``, a ``reading`` struct, and a rejection ``reason`` if invalid.

    Each message is decoded with its writer schema. Fields are matched to ``reader_schema`` by name, ignoring case
    and order, and missing fields are null. The rejection reasons are ``null_payload``, ``bad_header``,
    ``unknown_schema``, ``wrong_subject`` (the schema belongs to another topic), ``bad_body`` and ``type_conflict``
    (the reader type cannot represent a value). ``versions`` only needs to cover the messages' own topics, provided
    the full ``registry`` is passed to distinguish other topics' schemas from unknown ones.
    """
    if registry is None:
        entries = [
            (version.schema_id, version.subject, version.schema_version)
            for version in versions
        ]
        registry = create_small_dataframe(
            messages.sparkSession,
            entries,
            f"schema_id long, subject string, {SCHEMA_VERSION} int",
        )
    decoder = MessageDecoder(versions, reader_schema.names)
    return decoder.typed(decoder.decode(messages, registry), reader_schema)


def get_valid_readings(decoded: DataFrame) -> DataFrame:
    """Return the messages with no rejection ``reason``, flattened into decoded log records."""
    field_names = [name.lower() for name in decoded.schema[READING].dataType.names]
    metadata_columns = [
        name for name in (*LOG_ORDER, APPENDED_AT) if name not in field_names
    ]
    return decoded.where(col(REASON).isNull()).select(*metadata_columns, f"{READING}.*")


def reject_null_ids(decoded: DataFrame) -> DataFrame:
    """Flag otherwise valid messages with a null sensor ID as ``null_id``, since they cannot be applied to a table."""
    return decoded.withColumn(
        REASON, coalesce(REASON, when(col(READING)[SENSOR_ID].isNull(), "null_id"))
    )


def version_rollout(decoded: DataFrame) -> DataFrame:
    """Count the records, all-time sensors and current sensors for each topic and schema version."""
    is_current = col("last_position") == F.max("last_position").over(
        Window.partitionBy(TOPIC, SENSOR_ID)
    )
    return (
        reject_null_ids(decoded)
        .where(col(REASON).isNull())
        .select(
            TOPIC, SCHEMA_VERSION, *LOG_ORDER, APPENDED_AT, f"{READING}.{SENSOR_ID}"
        )
        .distinct()
        .groupBy(TOPIC, SENSOR_ID, SCHEMA_VERSION)
        .agg(
            count("*").alias("records"),
            F.min(APPENDED_AT).alias("first_seen"),
            F.max(APPENDED_AT).alias("last_seen"),
            F.max(position()).alias("last_position"),
        )
        .withColumn("is_current", is_current)
        .groupBy(TOPIC, SCHEMA_VERSION)
        .agg(
            F.sum("records").alias("records"),
            count("*").alias("sensors_ever"),
            count_if("is_current").alias("sensors_now"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


class MessageDecoder:
    """Decodes the messages of all topics and schema versions in one pass.

    Each requested field gets one intermediate *slot* column per distinct writer type. ``decode`` populates the slots
    using the writer types, and ``typed`` resolves them to a reader schema, so several readers can share one pass.
    """

    def __init__(self, versions: Sequence[SchemaVersion], names: Iterable[str]):
        self._wanted = {name.lower() for name in names}
        self._slots: dict[tuple[str, DataType], str] = {}
        self._writers: dict[int, tuple[AvroType, dict[str, int]]] = {}
        for version in versions:
            # Skip unparseable schemas. No body can be valid under one, so its messages are rejected as bad_body.
            with suppress(UnfitSchema):
                self._add_writer(
                    version.schema_id, parse_avro_schema(version.avro_schema)
                )

    def decode(self, messages: DataFrame, registry: DataFrame) -> DataFrame:
        """Decode messages, adding ``schema_version``, the rejection ``reason`` and the slot columns."""
        payload = col(PAYLOAD)
        has_valid_header = (length(payload) >= HEADER_BYTES) & (
            substring(payload, 1, 1) == MAGIC_BYTE
        )
        schema_id = when(
            has_valid_header,
            conv(F.hex(substring(payload, 2, 4)), 16, 10).cast("bigint"),
        )
        schema_lookup = registry.select("schema_id", "subject", SCHEMA_VERSION).toDF(
            "_schema_id", "_subject", SCHEMA_VERSION
        )
        reason = (
            when(payload.isNull(), "null_payload")
            .when(col("_schema_id").isNull(), "bad_header")
            .when(col("_subject").isNull(), "unknown_schema")
            .when(col("_subject") != concat(TOPIC, lit(VALUE_SUFFIX)), "wrong_subject")
            .when(~col("_body.sound"), "bad_body")
        )
        slots = [col("_body")[slot].alias(slot) for slot in self._slots.values()]
        return (
            messages.withColumn("_schema_id", schema_id)
            .withColumn(
                "_body",
                self._body(col("_schema_id"), substr(payload, lit(HEADER_BYTES + 1))),
            )
            .join(schema_lookup, "_schema_id", "left")
            .select(*messages.columns, SCHEMA_VERSION, reason.alias(REASON), *slots)
        )

    def typed(self, decoded: DataFrame, reader_schema: StructType) -> DataFrame:
        """Replace the slot columns with a ``reading`` struct matching ``reader_schema``, flagging type conflicts."""
        values, conflicts = [], []
        for field in reader_schema:
            slots = {
                slot: writer_type
                for (name, writer_type), slot in self._slots.items()
                if name == field.name.lower()
            }
            promoted = {
                slot: promote(col(slot), writer_type, field.dataType)
                for slot, writer_type in slots.items()
            }
            values.append(
                coalesce(*promoted.values(), lit(None).cast(field.dataType)).alias(
                    field.name
                )
            )
            conflicts += [
                col(slot).isNotNull() & value.isNull()
                for slot, value in promoted.items()
            ]
        reason = coalesce(REASON, when(any_of(conflicts), "type_conflict"))
        return decoded.withColumns({REASON: reason, READING: struct(*values)}).drop(
            *self._slots.values()
        )

    def _add_writer(self, schema_id: int, schema: AvroType) -> None:
        spark_schema = schema.spark_type()
        field_indexes = {}
        for index, name in enumerate(name.lower() for name in schema.names):
            if name in self._wanted:
                slot = self._slots.setdefault(
                    (name, spark_schema[index].dataType), f"_slot_{len(self._slots)}"
                )
                field_indexes.setdefault(slot, index)
        self._writers[schema_id] = (schema, field_indexes)

    def _body(self, schema_id: Column, body: Column) -> Column:
        """Decode a body into a struct of the slots and a ``sound`` flag, true if it is exactly one valid Avro value."""
        slot_schema = StructType(
            [
                StructField(slot, writer_type)
                for (_, writer_type), slot in self._slots.items()
            ]
        )
        writers = self._writers

        @arrow_udf(StructType([StructField("sound", BooleanType()), *slot_schema]))
        def decode_bodies(schema_ids: pa.Array, bodies: pa.Array) -> pa.Array:
            ids = np.array(schema_ids.fill_null(-1))
            is_valid = np.zeros(len(ids), bool)
            slots = {
                field.name: pa.nulls(len(ids), to_arrow_type(field.dataType))
                for field in slot_schema
            }
            for writer_id in writers.keys() & set(np.unique(ids[ids >= 0]).tolist()):
                schema, field_indexes = writers[writer_id]
                values = scatter(
                    decode(bodies.filter(ids == writer_id), schema), ids == writer_id
                )
                is_valid |= np.array(values.is_valid())
                for slot, index in field_indexes.items():
                    slots[slot] = pc.coalesce(
                        slots[slot],
                        pc.struct_field(values, index).cast(slots[slot].type),
                    )
            return pa.StructArray.from_arrays(
                [pa.array(is_valid), *slots.values()], ["sound", *slots]
            )

        # The UDF is deterministic. Marking it nondeterministic stops Spark re-evaluating it for a pushed-down filter.
        return decode_bodies.asNondeterministic()(schema_id, body)
