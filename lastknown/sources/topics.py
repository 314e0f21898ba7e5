"""Topics managed by this library: partitioned logs of Avro files with a registered schema."""

from __future__ import annotations

import json
import re
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import IntegerType, StructType

from lastknown.errors import AlreadyExists, InvalidNameError
from lastknown.functions.avro_schema import parse_avro_schema, to_avro_schema
from lastknown.functions.clock import moment
from lastknown.functions.columns import (
    APPENDED_AT,
    LOG_COLUMNS,
    OFFSET,
    PARTITION,
    SENT_AT,
)
from lastknown.operators.offsets import assign_positions
from lastknown.operators.projection import conform_to_schema, find_sensor_id
from lastknown.operators.schemas import SchemaVersion, reading_schema
from lastknown.session import union_by_name
from lastknown.sources.folders import Folder
from lastknown.sources.logs import (
    IN_ORDER_FILE_AGE,
    STRICT_READ_OPTIONS,
    Log,
    ParquetLog,
    create_file_stream_reader,
)
from lastknown.sources.registry import SchemaRegistry

# PySpark ships the Avro file source, but registers its short name only with the spark-avro package.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"
DEFAULT_PARTITIONS = 4

# Partition and offset of a copied record in its source topic.
SOURCE_PARTITION = "source_partition"
SOURCE_OFFSET = "source_offset"

# Metadata fields stored with each record in addition to those of the registered schema.
ENVELOPE_FIELDS = {
    OFFSET: "long",
    APPENDED_AT: {"type": "long", "logicalType": "local-timestamp-micros"},
    SENT_AT: {"type": "long", "logicalType": "local-timestamp-micros"},
    SOURCE_PARTITION: "int",
    SOURCE_OFFSET: "long",
}

_APPEND_NO = "append_no"
_MANIFEST = "_manifest.json"

# Observe end offsets during the write for up to this many partitions. Beyond that, reading them back is cheaper.
MAX_OBSERVED_PARTITIONS = 16


def validate_name(name: str | None) -> str:
    """Validate that a type or stream name is a plain identifier, since it is used in directory and view names."""
    if name is None or not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", name):
        raise InvalidNameError(
            f"{name!r} is not a letter or underscore followed by letters, digits and underscores"
        )
    return name


def validate_topic_name(name: str | None) -> str:
    """Validate a topic name against Kafka's naming rules."""
    if name is None or not re.fullmatch(r"[A-Za-z0-9._-]{1,249}", name):
        raise InvalidNameError(
            f"{name!r} is not up to 249 letters, digits, dots, underscores and hyphens"
        )
    return name


class AvroTopic:
    """Single-writer log with one directory per append, each committed by an atomic rename.

    Each append's manifest stores its end offsets, so the next append does not need to scan existing records. After
    ``append_placed``, or with many partitions, the offsets are instead computed by scanning only the previous append.
    """

    is_encoded = False

    def __init__(self, folder: Folder, version: SchemaVersion):
        self.folder = folder
        self.schema = reading_schema(version.avro_schema)
        self._records = folder / "records"
        schema_spec = parse_avro_schema(version.avro_schema).spec
        existing_names = {name.lower() for name in self.schema.names}
        envelope = [
            {"name": name, "type": ["null", avro_type], "default": None}
            for name, avro_type in ENVELOPE_FIELDS.items()
            if name not in existing_names
        ]
        self._avro_schema = json.dumps(
            {**schema_spec, "fields": [*schema_spec["fields"], *envelope]}
        )
        self._file_schema = parse_avro_schema(self._avro_schema).spark_type()

    def create(
        self, partitions: int = DEFAULT_PARTITIONS, history: ParquetLog | None = None
    ) -> None:
        """Create the topic, optionally continuing from ``history``, whose records are referenced in place.

        The partition count is increased if needed to cover every partition in ``history``.
        """
        if self._appends():
            raise AlreadyExists(f"there is a topic in {self.folder.path} already")
        start_offsets = (
            _compute_next_offsets(history.read(), [0] * partitions)
            if history
            else [0] * partitions
        )
        self._publish(
            self.folder.fresh("draft"),
            _AppendPosition(0, start_offsets, history and history.folder.path),
            start_offsets,
        )

    def append(
        self, df: DataFrame, order_by: Sequence[str], has_copies: bool = False
    ) -> int:
        """Append readings partitioned by sensor ID, matching columns by name, and return the append ID.

        Offsets are assigned in ``order_by`` order. If ``has_copies`` is set, rows are deduplicated on those columns.
        Readings from another log keep their ``appended_at``; otherwise it is set to the current UTC time.
        """
        find_sensor_id(df.schema)
        df = conform_to_schema(
            df,
            self.schema,
            list(dict.fromkeys([*order_by, *ENVELOPE_FIELDS])),
            strict=True,
        )
        if APPENDED_AT not in map(str.lower, df.columns):
            df = df.withColumn(
                APPENDED_AT, moment(datetime.now(UTC).replace(tzinfo=None))
            )
        position = self._end()
        with_offsets_df = assign_positions(
            df, order_by, position.next_offsets, has_copies
        )
        return self._write(with_offsets_df, position, len(position.next_offsets))

    def append_placed(self, df: DataFrame) -> int:
        """Append records with preassigned offsets, which must follow the existing ones, and return the append ID."""
        # Range partitioning prevents each task from writing a small file to every log partition.
        sorted_df = df.repartitionByRange(PARTITION, OFFSET).sortWithinPartitions(
            PARTITION, OFFSET
        )
        return self._write(sorted_df, self._end(), partitions=None)

    def read(self) -> DataFrame:
        """Read all available records. Appends are validated individually only if the total size is unexpected."""
        append_ids = range(self._appends())
        if self._records.size() != self._bytes_before(len(append_ids)):
            self._check_sizes(append_ids)
        df = self._load(append_ids).drop(SOURCE_PARTITION, SOURCE_OFFSET)
        return union_by_name(
            [
                df,
                *(
                    conform_to_schema(log.read(), self.schema, LOG_COLUMNS)
                    for log in self._history()
                ),
            ]
        )

    def read_append(self, append_id: int) -> DataFrame:
        """Read a single append, including source partitions and offsets, without opening any other files."""
        self._check_sizes([append_id])
        return self._load([append_id])

    def stream(self) -> DataFrame:
        self._records.create()
        raw_df = create_file_stream_reader(self.folder.spark, IN_ORDER_FILE_AGE).load(
            self._records.path, **self._source()
        )
        df = self._typed(raw_df).drop(SOURCE_PARTITION, SOURCE_OFFSET)
        return union_by_name(
            [
                df,
                *(
                    conform_to_schema(log.stream(), self.schema, LOG_COLUMNS)
                    for log in self._history()
                ),
            ]
        )

    def _source(self) -> dict:
        schema = (
            StructType([*self._file_schema])
            .add(_APPEND_NO, IntegerType())
            .add(PARTITION, IntegerType())
        )
        return {
            "format": AVRO_FORMAT,
            "schema": schema,
            "avroSchema": self._avro_schema,
            **STRICT_READ_OPTIONS,
        }

    def _check_sizes(self, append_ids: Sequence[int]) -> None:
        """Validate append sizes against their manifests, since Avro readers do not detect truncated files."""
        for folder in map(self._append_folder, append_ids):
            if (
                folder.size() - (folder / _MANIFEST).size()
                != folder.read_json(_MANIFEST)["bytes"]
            ):
                raise OSError(
                    f"the files in {folder.path} are not as they were written"
                )

    def _bytes_before(self, append_id: int) -> int:
        """Return the expected total size of all appends before ``append_id``, including their manifests."""
        if not append_id:
            return 0
        previous_dir = self._append_folder(append_id - 1)
        manifest = previous_dir.read_json(_MANIFEST)
        return (
            manifest.get("bytes_before", 0)
            + manifest["bytes"]
            + (previous_dir / _MANIFEST).size()
        )

    def _load(self, append_ids: Sequence[int]) -> DataFrame:
        paths = [self._append_folder(append_id).path for append_id in append_ids]
        return self._typed(
            self.folder.spark.read.load(
                paths, basePath=self._records.path, **self._source()
            )
        )

    def _typed(self, df: DataFrame) -> DataFrame:
        return conform_to_schema(df, self.schema, [PARTITION, *ENVELOPE_FIELDS])

    def _history(self) -> list[ParquetLog]:
        first_append_dir = self._append_folder(0)
        path = (
            first_append_dir.exists()
            and first_append_dir.read_json(_MANIFEST)["history"]
        )
        return [ParquetLog(Folder(self.folder.spark, path))] if path else []

    def _appends(self) -> int:
        return self._records.first_missing(
            lambda append_id: self._append_folder(append_id).name, 0
        )

    def _append_folder(self, append_id: int) -> Folder:
        return self._records / f"{_APPEND_NO}={append_id}"

    def _end(self) -> _AppendPosition:
        num_appends = self._appends()
        if not num_appends:
            return _AppendPosition(0, [0] * DEFAULT_PARTITIONS, None)
        manifest = self._append_folder(num_appends - 1).read_json(_MANIFEST)
        end_offsets = manifest.get("ends") or _compute_next_offsets(
            self.read_append(num_appends - 1), manifest["starts"]
        )
        return _AppendPosition(num_appends, end_offsets, manifest["history"])

    def _write(
        self, df: DataFrame, position: _AppendPosition, partitions: int | None
    ) -> int:
        staging_dir = self.folder.fresh("draft")
        observation = Observation()
        output_df = conform_to_schema(df, self._file_schema, [PARTITION])
        if (
            is_observed := partitions is not None
            and partitions <= MAX_OBSERVED_PARTITIONS
        ):
            max_offsets = [
                F.max(when(col(PARTITION) == i, col(OFFSET))) for i in range(partitions)
            ]
            end_offsets = [
                coalesce(offset + 1, lit(start))
                for offset, start in zip(max_offsets, position.next_offsets)
            ]
            output_df = output_df.observe(
                observation,
                *(offset.alias(str(i)) for i, offset in enumerate(end_offsets)),
            )
        output_df.write.save(
            staging_dir.path,
            AVRO_FORMAT,
            partitionBy=PARTITION,
            avroSchema=self._avro_schema,
        )
        self._publish(
            staging_dir,
            position,
            (
                [observation.get[str(i)] for i in range(partitions)]
                if is_observed
                else None
            ),
        )
        return position.next_append

    def _publish(
        self,
        staging_dir: Folder,
        position: _AppendPosition,
        end_offsets: list[int] | None,
    ) -> None:
        sizes = {
            "bytes": staging_dir.size(),
            "bytes_before": self._bytes_before(position.next_append),
        }
        staging_dir.publish_json(
            _MANIFEST,
            {
                "starts": position.next_offsets,
                "ends": end_offsets,
                "history": position.history,
                **sizes,
            },
        )
        self._records.create()
        staging_dir.publish_as(self._append_folder(position.next_append))


class _AppendPosition(NamedTuple):
    """A topic's next append ID, next offset per partition, and history path."""

    next_append: int
    next_offsets: list[int]
    history: str | None


def _compute_next_offsets(df: DataFrame, start_offsets: Sequence[int]) -> list[int]:
    """Return each partition's next offset after ``df`` is appended. Collects one row per partition."""
    end_offsets = dict(enumerate(start_offsets)) | dict(
        df.groupBy(PARTITION).agg(F.max(OFFSET) + 1).collect()
    )
    return [end_offsets.get(partition, 0) for partition in range(max(end_offsets) + 1)]


class Topics:
    """Catalog that resolves names to ``external`` logs, falling back to (possibly empty) Avro topics in ``folder``."""

    def __init__(
        self,
        folder: Folder,
        registry: SchemaRegistry,
        external: Mapping[str, Log] | None = None,
    ):
        self.folder = folder
        self.registry = registry
        self._external = dict(external or {})

    def create(
        self, name: str, schema: StructType, partitions: int = DEFAULT_PARTITIONS
    ) -> AvroTopic:
        """Register the schema under ``<name>-value`` and create an empty topic that uses it."""
        if name in self._external or self._folder_of(name).names():
            raise AlreadyExists(f"the topic {name} exists already")
        avro_schema = to_avro_schema(schema, "Reading")
        # Validate the schema first, because an invalid one cannot be removed from the append-only registry.
        reading_schema(avro_schema)
        topic = AvroTopic(
            self._folder_of(name), self.registry.register(name, avro_schema)
        )
        topic.create(partitions)
        return topic

    def open(self, name: str, schema_version: int | None = None) -> Log:
        """Open a topic by name. Managed topics are read and written with ``schema_version``, or the latest version."""
        return self._external.get(name) or AvroTopic(
            self._folder_of(name), self.registry.get(name, schema_version)
        )

    def _folder_of(self, name: str) -> Folder:
        return self.folder / f"topic-{validate_topic_name(name)}"
