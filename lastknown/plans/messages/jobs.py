"""Encode and decode raw Avro messages, and build tables directly from them."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, lit, when
from pyspark.sql.types import StructType

from lastknown.functions.columns import (
    APPENDED_AT,
    OFFSET,
    PARTITION,
    PAYLOAD,
    REASON,
    TOPIC,
)
from lastknown.manager import SensorTypes
from lastknown.operators.messages import (
    MESSAGE_KEY_COLUMNS,
    READING,
    decode_messages,
    encode_messages,
    reject_null_ids,
    version_rollout,
)
from lastknown.operators.projection import conform_to_schema, drop_exact_duplicates
from lastknown.operators.schemas import ID_ONLY_SCHEMA, SCHEMA_VERSION, describe_schemas
from lastknown.session import create_empty_dataframe, union_by_name
from lastknown.sources.dataset import DRONES, INSERTS, MESSAGES, METERS, Dataset
from lastknown.sources.folders import create_work_folder
from lastknown.sources.tables import materialize_to_parquet
from lastknown.streaming.messages import TopicFanout
from lastknown.streaming.runner import drain_and_stop

logger = logging.getLogger(__name__)

METER_COLUMNS = "sensorID string, energy_wh bigint, voltage double, circuit int, tariff string, relay_closed boolean"
ALL_COLUMNS = f"{METER_COLUMNS}, is_open boolean, battery_mv int"


def describe_topic_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe each topic's latest schema and report whether it is valid for a sensor type."""
    return describe_schemas(Dataset(spark, data_dir).registry.read())


def avro_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the drone inserts as ready-to-publish Avro messages using the topic's registered schema."""
    dataset = Dataset(spark, data_dir)
    return encode_messages(
        dataset.read(INSERTS), dataset.registry.get(DRONES), keep=["insert_id"]
    )


def avro_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each valid meter and door message with its writer schema, and log the number of invalid messages."""
    dataset = Dataset(spark, data_dir)
    messages = drop_exact_duplicates(
        dataset.read(MESSAGES).select(TOPIC, PARTITION, OFFSET, PAYLOAD),
        MESSAGE_KEY_COLUMNS,
    )
    decoded_df = _decoded(dataset, messages, StructType.fromDDL(ALL_COLUMNS))
    metrics = Observation()
    observed_df = decoded_df.observe(
        metrics, count("*").alias("records"), count(REASON).alias("unusable")
    )
    folder = create_work_folder(spark, "avro_decode")
    valid_df = observed_df.filter(col(REASON).isNull()).select(
        TOPIC, PARTITION, OFFSET, SCHEMA_VERSION, f"{READING}.*"
    )
    readings = materialize_to_parquet(valid_df, folder / "readings")
    folder.publish_json("metrics.json", metrics.get)
    logger.info("Decoded messages into %s: %s", folder.path, metrics.get)
    return readings


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each raw message to an accepted or quarantine partition, and return the rejected messages with reasons."""
    dataset = Dataset(spark, data_dir)
    messages = drop_exact_duplicates(dataset.read(MESSAGES), MESSAGE_KEY_COLUMNS)
    classified_df = reject_null_ids(_decoded(dataset, messages, ID_ONLY_SCHEMA))
    classified_df = classified_df.withColumn(
        "verdict", when(col(REASON).isNull(), "accepted").otherwise("quarantine")
    )
    materialized_df = materialize_to_parquet(
        classified_df,
        create_work_folder(spark, "message_quarantine"),
        split_by=["verdict"],
    )
    return materialized_df.filter(col("verdict") == "quarantine").select(
        TOPIC, PARTITION, OFFSET, REASON, PAYLOAD
    )


def schema_version_rollout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sensors still writing each schema version, to help decide when to rebuild a sensor type."""
    dataset = Dataset(spark, data_dir)
    messages = dataset.read(MESSAGES).select(*MESSAGE_KEY_COLUMNS, APPENDED_AT, PAYLOAD)
    return version_rollout(_decoded(dataset, messages, ID_ONLY_SCHEMA))


def add_sensor_type_from_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the meter table from raw messages with mixed schema versions, and return it once caught up."""
    folder = create_work_folder(spark, "add_sensor_type_from_messages")
    with SensorTypes(folder, Dataset(spark, data_dir).raw_topics(folder)) as manager:
        manager.add(METERS, METERS)
        manager.catch_up(METERS)
        return manager.table(METERS).read()


def schema_change_rebuild(
    spark: SparkSession, data_dir: str, old_version: int = 1
) -> DataFrame:
    """Build the meter table with an old schema, drop and recreate it with the latest schema, and return both builds."""
    folder = create_work_folder(spark, "schema_change_rebuild")
    builds = []
    with SensorTypes(folder, Dataset(spark, data_dir).raw_topics(folder)) as manager:
        for build_no, schema_version in enumerate([old_version, None], start=1):
            manager.add(METERS, METERS, schema_version)
            manager.catch_up(METERS)
            rejection_counts = dict(
                manager.rejected_messages(METERS).groupBy(REASON).count().collect()
            )
            logger.info(
                "Build %d of %s could not use these records: %s",
                build_no,
                METERS,
                rejection_counts,
            )
            build_df = (
                manager.table(METERS).read().withColumn("build_no", lit(build_no))
            )
            if schema_version is not None:
                build_df = materialize_to_parquet(build_df, folder / "before_rebuild")
                manager.remove(METERS)
            builds.append(build_df)
    return conform_to_schema(
        union_by_name(builds), StructType.fromDDL(METER_COLUMNS), keep=["build_no"]
    )


def topic_fanout_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out a multi-topic stream of raw messages to one latest-value table per topic, and return their union."""
    dataset = Dataset(spark, data_dir)
    fanout = TopicFanout(
        dataset.stream(MESSAGES),
        create_work_folder(spark, "topic_fanout_stream"),
        dataset.registry,
    )
    drain_and_stop(fanout.start())
    empty_df = create_empty_dataframe(
        spark, StructType.fromDDL(f"{TOPIC} string, {ALL_COLUMNS}")
    ).drop("circuit")
    topic_dfs = [
        table.read().withColumn(TOPIC, lit(topic))
        for topic, table in fanout.tables().items()
    ]
    return union_by_name(
        [empty_df, *(conform_to_schema(df, empty_df.schema) for df in topic_dfs)]
    )


def _decoded(dataset: Dataset, messages: DataFrame, schema: StructType) -> DataFrame:
    return decode_messages(
        messages,
        dataset.registry.versions_for(dataset.read(MESSAGES)),
        schema,
        dataset.registry.index(),
    )
