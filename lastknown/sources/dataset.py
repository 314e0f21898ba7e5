"""A folder of exported sensor data, in the layout that the built-in jobs expect."""

from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lastknown.functions.columns import SENSOR_ID, TOPIC
from lastknown.operators.lookups import SENSOR_TYPE
from lastknown.sources.folders import Folder
from lastknown.sources.logs import ParquetLog
from lastknown.sources.registry import SchemaRegistry
from lastknown.sources.topics import Topics

DRONES = "drone_locations"
WEATHER = "weather_readings"
CARGO = "cargo_telemetry"
DECODED_TOPICS = (DRONES, WEATHER, CARGO)

MESSAGES = "topic_messages"
METERS = "power_meters"
DOORS = "door_contacts"

INSERTS = "drone_inserts"
REQUESTS = "lookup_requests"
ERASURES = "erasure_requests"
COMMANDS = "type_commands"
SCHEMAS = "schema_versions"


class Dataset:
    """A read-only dataset with one ``<table>.parquet`` file or folder per table."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self._logs: dict[str, ParquetLog] = {}

    def log(self, table: str) -> ParquetLog:
        return self._logs.setdefault(
            table,
            ParquetLog(self._folder / f"{table}.parquet", is_encoded=table == MESSAGES),
        )

    def read(self, table: str) -> DataFrame:
        """Read a table, normalizing its ID column name to ``sensorID``."""
        return self.log(table).read().withColumnRenamed(SENSOR_ID.lower(), SENSOR_ID)

    def stream(self, table: str) -> DataFrame:
        return self.log(table).stream().withColumnRenamed(SENSOR_ID.lower(), SENSOR_ID)

    def decoded_logs(self) -> dict[str, DataFrame]:
        return {name: self.read(name) for name in DECODED_TOPICS}

    def requests_for(self, sensor_type: str) -> DataFrame:
        return (
            self.read(REQUESTS)
            .filter(col(SENSOR_TYPE) == sensor_type)
            .drop(SENSOR_TYPE)
        )

    @cached_property
    def registry(self) -> SchemaRegistry:
        return SchemaRegistry(self.log(SCHEMAS).folder)

    def topics(self, folder: Folder) -> Topics:
        """Return a catalog of the decoded topics. Any other topic is stored in ``folder``."""
        return Topics(
            folder, self.registry, {name: self.log(name) for name in DECODED_TOPICS}
        )

    def raw_topics(self, folder: Folder) -> Topics:
        """Return a catalog of the raw message topics. Any other topic is stored in ``folder``."""
        logs = {
            name: replace(self.log(MESSAGES), only=col(TOPIC) == name)
            for name in (METERS, DOORS)
        }
        return Topics(folder, self.registry, logs)
