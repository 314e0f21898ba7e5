"""Update latest-value tables directly from raw messages."""

from collections.abc import Callable, Mapping
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from lastknown.functions.columns import (
    APPENDED_AT,
    OFFSET,
    PARTITION,
    PAYLOAD,
    REASON,
    TOPIC,
)
from lastknown.functions.evolution import widen_type
from lastknown.operators.messages import (
    MESSAGE_KEY_COLUMNS,
    MessageDecoder,
    reject_null_ids,
    get_valid_readings,
)
from lastknown.operators.schemas import (
    VALUE_SUFFIX,
    is_valid_sensor_schema,
    reading_schema,
)
from lastknown.session import cached, union_by_name
from lastknown.sources.folders import Folder, Journal
from lastknown.sources.latest_table import LatestTable, table_name
from lastknown.sources.registry import SchemaRegistry
from lastknown.sources.seen import DistinctTable
from lastknown.sources.tables import Batch
from lastknown.streaming.runner import StreamingJob

QUARANTINE_COLUMNS = f"{TOPIC} string, {PARTITION} int, {OFFSET} bigint, {APPENDED_AT} timestamp_ntz, {REASON} string, {PAYLOAD} binary"


def message_quarantine(folder: Folder) -> DistinctTable:
    """Return the quarantine table, which stores each rejected message with its rejection reason and raw payload."""
    return DistinctTable(
        folder / "quarantine",
        StructType.fromDDL(QUARANTINE_COLUMNS),
        MESSAGE_KEY_COLUMNS,
        APPENDED_AT,
    )


class Route(NamedTuple):
    """The target schema and sink callback for a topic's readings."""

    fields: StructType
    deliver: Callable[[DataFrame, Batch], None]


def route_messages(
    routes: Mapping[str, Route],
    quarantine: DistinctTable,
    registry: SchemaRegistry,
    messages: DataFrame,
    batch: Batch,
) -> None:
    """Decode a batch once and route each message to its topic's sink or to the quarantine.

    The registry is queried on every batch, so schema versions registered while the job runs take effect immediately.
    """
    field_names = [name for route in routes.values() for name in route.fields.names]
    decoder = MessageDecoder(registry.versions_for(messages), field_names)
    message_columns = [*MESSAGE_KEY_COLUMNS, APPENDED_AT, PAYLOAD]
    with cached(
        decoder.decode(messages.select(*message_columns), registry.index())
    ) as decoded:
        unrouted = decoded.filter(~col(TOPIC).isin(*routes))
        rejected = [unrouted.withColumn(REASON, coalesce(REASON, lit("no_table")))]
        for topic, route in routes.items():
            readings = reject_null_ids(
                decoder.typed(decoded.filter(col(TOPIC) == topic), route.fields)
            )
            route.deliver(get_valid_readings(readings), batch)
            rejected.append(readings.filter(col(REASON).isNotNull()))
        quarantine.append(
            union_by_name(df.select(*message_columns, REASON) for df in rejected), batch
        )


class TopicFanout(StreamingJob):
    """Fans out a multi-topic stream of raw messages to one latest-value table per topic.

    A topic's table is created when the topic first appears, using its latest schema at that time.
    """

    def __init__(self, messages: DataFrame, folder: Folder, registry: SchemaRegistry):
        super().__init__(messages, folder)
        self.quarantine = message_quarantine(folder)
        self._registry = registry
        self._versions = Journal(folder / "schema_versions", {})
        self._tables: dict[str, LatestTable] = {}

    def tables(self) -> dict[str, LatestTable]:
        """Return the tables of all topics seen so far, keyed by topic."""
        for topic, version in self._versions.latest()[1].items():
            if topic not in self._tables:
                schema = widen_type(
                    reading_schema(self._registry.get(topic, version).avro_schema)
                )
                self._tables[topic] = LatestTable(
                    self.folder / table_name(quote(topic, safe="")), schema
                )
        return dict(self._tables)

    def _on_batch(self, messages: DataFrame, batch: Batch) -> None:
        schemas = {
            entry.subject.removesuffix(VALUE_SUFFIX): entry
            for entry in self._registry.versions_for(messages)
        }
        journal_version, known_versions = self._versions.latest()
        new_versions = {
            topic: version.schema_version
            for topic, version in schemas.items()
            if topic not in known_versions
            and is_valid_sensor_schema(version.avro_schema)
        }
        if new_versions:
            self._versions.publish(journal_version + 1, known_versions | new_versions)
        routes = {
            topic: Route(table.schema, table.upsert)
            for topic, table in self.tables().items()
            if topic in schemas
        }
        route_messages(routes, self.quarantine, self._registry, messages, batch)
