"""Write, read and rewrite topics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from lastknown.functions.clock import moment
from lastknown.functions.columns import (
    APPENDED_AT,
    OFFSET,
    PARTITION,
    SENSOR_ID,
    sorted_entries,
)
from lastknown.operators.compaction import compact_log
from lastknown.operators.latest import latest_by_offset
from lastknown.operators.projection import drop_exact_duplicates
from lastknown.session import checkpoint_dataframe
from lastknown.sources.dataset import CARGO, DRONES, INSERTS, WEATHER, Dataset
from lastknown.sources.folders import create_work_folder
from lastknown.sources.latest_table import table_name
from lastknown.sources.registry import SchemaRegistry
from lastknown.sources.topics import SOURCE_OFFSET, SOURCE_PARTITION, AvroTopic, Topics
from lastknown.streaming.named import NamedStream
from lastknown.streaming.replay import Replay
from lastknown.streaming.runner import FolderSink, drain_and_stop

DRONE_COLUMNS = "sensorID string, latitude double, longitude double, altitude double"
INSERT_ORDER = ["insert_id"]


def topic_create(
    spark: SparkSession, data_dir: str, num_partitions: int = 4
) -> DataFrame:
    """Create an Avro topic with a declared schema, load the drone inserts into it, and return its records."""
    folder = create_work_folder(spark, "topic_create")
    topics = Topics(folder, SchemaRegistry(folder / "schemas"))
    with NamedStream.create(
        topics, "loader", DRONES, DRONE_COLUMNS, num_partitions
    ) as loader:
        loader.insert(Dataset(spark, data_dir).read(INSERTS), INSERT_ORDER)
    return topics.open(DRONES).read().select(PARTITION, OFFSET, *loader.schema.names)


def stream_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the drone inserts after the existing drone log, and return the new records as stored."""
    dataset = Dataset(spark, data_dir)
    topic = AvroTopic(
        create_work_folder(spark, "stream_insert"), dataset.registry.get(DRONES)
    )
    topic.create(history=dataset.log(DRONES))
    append_id = topic.append(dataset.read(INSERTS), INSERT_ORDER)
    return topic.read_append(append_id).select(PARTITION, OFFSET, *topic.schema.names)


def stream_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the weather topic to a folder sink using its registered schema, and return the written rows."""
    folder = create_work_folder(spark, "stream_scan")
    with NamedStream(
        Dataset(spark, data_dir).topics(folder), WEATHER, WEATHER
    ) as stream:
        sink = FolderSink(stream.records(), folder)
        drain_and_stop(sink.start())
    return sink.read()


def replay_earliest(
    spark: SparkSession, data_dir: str, consumer_start_date: date = date(2025, 3, 21)
) -> DataFrame:
    """Consume the drone topic from the earliest offset, and count backlog and live records per partition."""
    offsets_df = (
        Dataset(spark, data_dir).read(DRONES).select(PARTITION, OFFSET, APPENDED_AT)
    )
    with Replay(offsets_df, [consumer_start_date]) as topic:
        topic.release()
        sink = FolderSink(topic.stream(), create_work_folder(spark, "replay_earliest"))
        topic.play(sink.start())
    phase = when(col(APPENDED_AT) < moment(consumer_start_date), "backlog").otherwise(
        "live"
    )
    return (
        sink.read()
        .groupBy(PARTITION, phase.alias("era"))
        .agg(
            count("*").alias("received"),
            F.min(OFFSET).alias("first_offset"),
            F.max(OFFSET).alias("last_offset"),
        )
    )


def avro_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cargo log, with its nested and binary values, as Avro files and read it back without loss."""
    dataset = Dataset(spark, data_dir)
    topic = AvroTopic(
        create_work_folder(spark, "avro_roundtrip"), dataset.registry.get(CARGO)
    )
    topic.append_placed(drop_exact_duplicates(dataset.read(CARGO)))
    records_df = topic.read().select(PARTITION, OFFSET, *topic.schema.names)
    return records_df.withColumn("settings", sorted_entries(col("settings")))


def log_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the weather log into a new topic, keeping only the records needed to rebuild its latest-value table."""
    dataset = Dataset(spark, data_dir)
    topic = AvroTopic(
        create_work_folder(spark, "log_compaction"), dataset.registry.get(WEATHER)
    )
    topic.append_placed(compact_log(dataset.read(WEATHER)))
    return topic.read().select(PARTITION, OFFSET, *topic.schema.names)


def table_to_topic(
    spark: SparkSession, data_dir: str, num_partitions: int = 4
) -> DataFrame:
    """Publish the drones' latest values to a dedicated Avro topic that downstream systems can bootstrap from."""
    latest_df = checkpoint_dataframe(
        latest_by_offset(Dataset(spark, data_dir).read(DRONES))
    )
    folder = create_work_folder(spark, "table_to_topic")
    topic = Topics(folder, SchemaRegistry(folder / "schemas")).create(
        table_name(DRONES), latest_df.schema, num_partitions
    )
    topic.append(latest_df, [SENSOR_ID])
    return topic.read().select(PARTITION, OFFSET, *topic.schema.names)


def topic_rekey(spark: SparkSession, data_dir: str, scale_factor: int = 4) -> DataFrame:
    """Repartition the drone log by sensor, in arrival order, into a topic with ``scale_factor`` times the partitions."""
    dataset = Dataset(spark, data_dir)
    log_df = dataset.read(DRONES)
    topic = AvroTopic(
        create_work_folder(spark, "topic_rekey"), dataset.registry.get(DRONES)
    )
    topic.create(scale_factor * max(1, log_df.select(PARTITION).distinct().count()))
    source_df = log_df.withColumnsRenamed(
        {PARTITION: SOURCE_PARTITION, OFFSET: SOURCE_OFFSET}
    )
    append_id = topic.append(
        source_df, [APPENDED_AT, SOURCE_OFFSET, SOURCE_PARTITION], has_copies=True
    )
    return topic.read_append(append_id).select(
        col(SOURCE_PARTITION).alias(PARTITION),
        col(SOURCE_OFFSET).alias(OFFSET),
        col(PARTITION).alias("new_partition"),
        col(OFFSET).alias("new_offset"),
        *topic.schema.names,
    )
