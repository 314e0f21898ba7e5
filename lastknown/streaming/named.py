"""Named streams that can be queried with SQL."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from lastknown.errors import RequestRejectedError
from lastknown.functions.columns import APPENDED_AT, LOG_COLUMNS
from lastknown.functions.evolution import widen_type
from lastknown.operators.messages import decode_messages, get_valid_readings
from lastknown.operators.projection import conform_to_schema, normalize_sensor_id_column
from lastknown.operators.schemas import reading_schema
from lastknown.session import TempView
from lastknown.sources.topics import (
    DEFAULT_PARTITIONS,
    AvroTopic,
    Topics,
    validate_name,
)


class NamedStream:
    """A named stream that reads a topic from its earliest record using a fixed schema version.

    ``view`` is the name of its SQL temp view. For a topic of raw messages, the stream emits them undecoded.
    Dropping the stream does not affect the topic.
    """

    def __init__(
        self, topics: Topics, name: str, topic: str, schema_version: int | None = None
    ):
        validate_name(name)
        self.topic = topic
        self.registry = topics.registry
        self.version = self.registry.get(topic, schema_version)
        self.schema = reading_schema(self.version.avro_schema)
        self.log = topics.open(topic, self.version.schema_version)
        records = self.log.stream()
        if self.log.is_encoded:
            self.schema = widen_type(self.schema)
        else:
            records = conform_to_schema(
                normalize_sensor_id_column(records), self.schema, LOG_COLUMNS
            )
        self._records = records
        self._view = TempView(name, records)
        self.view = self._view.name

    @property
    def has_log_time(self) -> bool:
        """Whether the readings have the log's ``appended_at`` timestamp rather than a value column of that name."""
        return APPENDED_AT in self._records.columns and APPENDED_AT not in map(
            str.lower, self.schema.names
        )

    @classmethod
    def create(
        cls,
        topics: Topics,
        name: str,
        topic: str,
        schema_ddl: str,
        partitions: int = DEFAULT_PARTITIONS,
    ) -> NamedStream:
        """Create a topic with the declared ``columns``, such as ``"sensorID string, level double"``, and bind to it."""
        validate_name(name)
        topics.create(topic, StructType.fromDDL(schema_ddl), partitions)
        return cls(topics, name, topic)

    def records(self) -> DataFrame:
        """Return the streaming DataFrame that backs the view."""
        return self._records

    def readings_so_far(self) -> DataFrame:
        """Return a snapshot of the topic's readings. Raw messages are decoded and invalid ones are dropped."""
        records = self.log.read()
        if not self.log.is_encoded:
            return conform_to_schema(
                normalize_sensor_id_column(records), self.schema, LOG_COLUMNS
            )
        return get_valid_readings(
            decode_messages(records, self.registry.versions(self.topic), self.schema)
        )

    def insert(self, readings: DataFrame, order_by: Sequence[str]) -> None:
        """Append readings to the topic, matching columns by name."""
        if not isinstance(self.log, AvroTopic):
            raise RequestRejectedError(f"the topic {self.topic} is written by others")
        self.log.append(readings, order_by)

    def drop(self) -> None:
        self._view.drop()

    def __enter__(self) -> NamedStream:
        return self

    def __exit__(self, *_: object) -> None:
        self.drop()
