"""Schema registry backed by a Parquet table with one row per subject version."""

import json
import threading
from dataclasses import astuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, concat, lit
from pyspark.sql.types import StructType

from lastknown.errors import SchemaNotFoundError
from lastknown.functions.avro_schema import parse_avro_schema
from lastknown.functions.columns import TOPIC
from lastknown.operators.schemas import VALUE_SUFFIX, SchemaVersion
from lastknown.session import create_empty_dataframe, create_small_dataframe
from lastknown.sources.folders import Folder

REGISTRY_COLUMNS = (
    "schema_id bigint, subject string, schema_version int, avro_schema string"
)

# Broadcast the schema index up to this many versions. Larger registries use a shuffle join.
MAX_BROADCAST_VERSIONS = 200_000


class SchemaRegistry:
    """Append-only registry that stores a topic's value schemas as versions of the subject ``<topic>-value``."""

    def __init__(self, folder: Folder):
        self.folder = folder
        self._lock = threading.RLock()
        self._loaded_size = 0
        self._loaded: dict[str | None, list[SchemaVersion]] = {}
        self._count: int | None = None

    def read(self) -> DataFrame:
        if not self.folder.exists():
            return create_empty_dataframe(
                self.folder.spark, StructType.fromDDL(REGISTRY_COLUMNS)
            )
        return self.folder.spark.read.schema(REGISTRY_COLUMNS).parquet(self.folder.path)

    def index(self) -> DataFrame:
        """Return the ID, subject and version number of every schema, for joining to messages."""
        with self._lock:
            self._notice_growth()
            index_df = self.read().drop("avro_schema")
            if self._count is None:
                self._count = index_df.count()
            return (
                broadcast(index_df)
                if self._count <= MAX_BROADCAST_VERSIONS
                else index_df
            )

    def versions(self, topic: str | None = None) -> list[SchemaVersion]:
        """Return a topic's value schema versions, or all versions, oldest first. Only matching rows are collected."""
        with self._lock:
            self._notice_growth()
            if topic not in self._loaded:
                predicate = (
                    lit(True)
                    if topic is None
                    else col("subject") == topic + VALUE_SUFFIX
                )
                self._loaded[topic] = (
                    _collect_schema_versions(self.read().filter(predicate))
                    if self._loaded_size
                    else []
                )
            return list(self._loaded[topic])

    def versions_for(self, messages_df: DataFrame) -> list[SchemaVersion]:
        """Return the schema versions for the topics in ``messages_df``, oldest first."""
        subjects_df = messages_df.select(
            concat(TOPIC, lit(VALUE_SUFFIX)).alias("subject")
        ).distinct()
        return _collect_schema_versions(
            self.read().join(subjects_df, "subject", "left_semi")
        )

    def get(self, topic: str, version: int | None = None) -> SchemaVersion:
        """Return the given version of a topic's value schema, defaulting to the latest."""
        matches = [
            entry
            for entry in self.versions(topic)
            if version in (None, entry.schema_version)
        ]
        if not matches:
            version_prefix = "" if version is None else f"version {version} of "
            raise SchemaNotFoundError(
                f"{version_prefix}{topic}{VALUE_SUFFIX} is not registered"
            )
        return matches[-1]

    def register(self, topic: str, avro_schema: str) -> SchemaVersion:
        """Register a new schema version for the topic, or return the latest version if it is identical."""
        parse_avro_schema(avro_schema)
        with self._lock:
            existing_versions = self.versions(topic)
            if existing_versions and json.loads(
                existing_versions[-1].avro_schema
            ) == json.loads(avro_schema):
                return existing_versions[-1]
            max_schema_id = (
                self.read().agg(F.max("schema_id")).first()[0]
                if self._loaded_size
                else None
            )
            version_number = (
                existing_versions[-1].schema_version + 1 if existing_versions else 1
            )
            new_version = SchemaVersion(
                (max_schema_id or 0) + 1,
                topic + VALUE_SUFFIX,
                version_number,
                avro_schema,
            )
            self.adopt(
                create_small_dataframe(
                    self.folder.spark, [astuple(new_version)], REGISTRY_COLUMNS
                )
            )
            self._notice_growth()
            self._loaded[topic] = [*existing_versions, new_version]
            return new_version

    def adopt(self, versions_df: DataFrame) -> None:
        """Import rows from another registry, preserving the schema IDs that external messages reference."""
        with self._lock:
            versions_df.to(StructType.fromDDL(REGISTRY_COLUMNS)).write.parquet(
                self.folder.path, mode="append"
            )

    def _notice_growth(self) -> None:
        if (size := self.folder.size()) != self._loaded_size:
            self._loaded_size, self._loaded, self._count = size, {}, None


def _collect_schema_versions(df: DataFrame) -> list[SchemaVersion]:
    return sorted(
        (SchemaVersion(**row.asDict()) for row in df.collect()),
        key=lambda entry: entry.schema_version,
    )
