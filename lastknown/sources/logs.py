"""External log sources: Parquet directories and Kafka topics."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, unix_micros
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from lastknown.functions.clock import EPOCH, moment
from lastknown.functions.columns import APPENDED_AT, OFFSET, PARTITION, PAYLOAD, TOPIC
from lastknown.sources.folders import Folder

# Fail on corrupt or missing files regardless of the session config. Skipping them would cause silent data loss.
STRICT_READ_OPTIONS = {"ignoreCorruptFiles": "false", "ignoreMissingFiles": "false"}

# Cap the micro-batch size so that a failure while processing a backlog costs minutes instead of the whole run.
BATCH_BYTES_PER_CORE = 2**30

# The file stream source tracks files within maxFileAge of the newest file it has read and ignores older ones.
# External files can arrive arbitrarily late. A single writer's arrive in order, so the limit need only cover clock skew.
UNLIMITED_FILE_AGE = "36500d"
IN_ORDER_FILE_AGE = "30d"


class Log(Protocol):
    """Source of a topic's records, each with a ``log_partition`` and ``log_offset``."""

    is_encoded: bool
    """Whether the values are still serialized in a ``payload`` column, alongside a ``topic`` column."""

    def read(self) -> DataFrame:
        """Read all currently available records."""

    def stream(self) -> DataFrame:
        """Stream existing and future records, starting from the earliest."""


def create_file_stream_reader(
    spark: SparkSession, max_file_age: str = UNLIMITED_FILE_AGE
) -> DataStreamReader:
    """Create a stream reader that processes files oldest first. By default, no file is skipped because of its age."""
    batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return spark.readStream.options(
        **STRICT_READ_OPTIONS, maxFileAge=max_file_age, maxBytesPerTrigger=batch_bytes
    )


@dataclass(frozen=True, eq=False)
class ParquetLog:
    """Log backed by a Parquet file or append-only directory. ``only`` filters a shared table to a single topic.

    The schema is inferred from one of the files. Pass ``schema`` if there are no files yet or their schemas differ.
    """

    folder: Folder
    is_encoded: bool = False
    only: Column | None = None
    schema: StructType | None = None

    @cached_property
    def _schema(self) -> StructType:
        return self.schema or self.folder.spark.read.parquet(self.folder.path).schema

    def read(self) -> DataFrame:
        return self._own(
            self.folder.spark.read.options(**STRICT_READ_OPTIONS)
            .schema(self._schema)
            .parquet(self.folder.path)
        )

    def stream(self) -> DataFrame:
        path = self.folder.path
        if self.folder.is_file():
            # The file stream source requires a directory or glob, so build a glob that matches only this file.
            path = f"{path[:-1]}[{path[-1]}]"
        return self._own(
            create_file_stream_reader(self.folder.spark)
            .schema(self._schema)
            .parquet(path)
        )

    def _own(self, records: DataFrame) -> DataFrame:
        return records if self.only is None else records.filter(self.only)


@dataclass(frozen=True)
class KafkaLog:
    """Log backed by a Kafka topic of Avro messages. Requires the ``spark-sql-kafka`` package on the cluster."""

    spark: SparkSession
    servers: str
    topic: str
    options: Mapping[str, str] = field(default_factory=dict)
    is_encoded: bool = field(default=True, init=False)

    @property
    def source_options(self) -> dict[str, str]:
        required = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            "startingOffsets": "earliest",
        }
        return {**self.options, **required}

    def read(self) -> DataFrame:
        return to_raw_messages(
            self.spark.read.load(format="kafka", **self.source_options)
        )

    def stream(self) -> DataFrame:
        return to_raw_messages(
            self.spark.readStream.load(format="kafka", **self.source_options)
        )


def to_raw_messages(records: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to the raw message schema."""
    utc_timestamp = moment(EPOCH) + unix_micros("timestamp") * expr(
        "INTERVAL 1 MICROSECOND"
    )
    return records.select(
        col("offset").alias(OFFSET),
        col("partition").alias(PARTITION),
        utc_timestamp.alias(APPENDED_AT),
        TOPIC,
        col("key").alias("record_key"),
        col("value").alias(PAYLOAD),
    )
