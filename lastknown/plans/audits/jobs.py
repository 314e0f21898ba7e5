"""Data quality checks to run on logs before a replay, and size estimates for the tables built from them."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lastknown.functions.clock import newest
from lastknown.functions.columns import APPENDED_AT, LOG_ORDER, PARTITION, TOPIC
from lastknown.operators import audits, offsets, sketches, snapshots
from lastknown.operators.lookups import union_by_type
from lastknown.session import union_by_name
from lastknown.sources.dataset import DECODED_TOPICS, DRONES, MESSAGES, WEATHER, Dataset


def offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every partition of every topic for offset gaps and duplicate deliveries."""
    dataset = Dataset(spark, data_dir)
    topic_cols = {name: lit(name) for name in DECODED_TOPICS} | {MESSAGES: col(TOPIC)}
    offsets_df = union_by_name(
        dataset.read(name).select(
            lit(name).alias("source_table"), topic.alias(TOPIC), *LOG_ORDER
        )
        for name, topic in topic_cols.items()
    )
    return offsets.offset_gaps(offsets_df, ["source_table", TOPIC, PARTITION])


def late_reading_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find drones whose late readings arrived out of order and could overwrite newer values."""
    return audits.find_late_readings(Dataset(spark, data_dir).read(DRONES))


def split_sensor_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find drones that span multiple partitions, where the highest offset may not be the last reading to arrive."""
    return audits.find_multi_partition_sensors(Dataset(spark, data_dir).read(DRONES))


def column_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per sensor type, how often each column is populated and how many sensors have a forward-filled value."""
    return union_by_type(
        {
            name: audits.column_coverage(log)
            for name, log in Dataset(spark, data_dir).decoded_logs().items()
        }
    )


def sensor_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every sensor ID with the sensor types it appears in, to identify shared or easily confused IDs."""
    return audits.sensor_directory(Dataset(spark, data_dir).decoded_logs())


def retention_rebuild_loss(
    spark: SparkSession, data_dir: str, retention: timedelta = timedelta(days=7)
) -> DataFrame:
    """Find the stations and values that a rebuild would lose if the weather topic had the given ``retention``."""
    log = Dataset(spark, data_dir).read(WEATHER)
    return snapshots.rebuild_loss(log, newest(log, APPENDED_AT) - lit(retention))


def approx_active_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the active sensor count and cumulative table size per sensor type and day."""
    return sketches.active_sensors(Dataset(spark, data_dir).decoded_logs())


def approx_hot_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find drones that produce at least 1% of a day's rows, with approximate counts."""
    return sketches.hot_sensors(Dataset(spark, data_dir).read(DRONES))


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ingestion delay quantiles per sensor type and day. This delay limits table freshness."""
    return sketches.delay_quantiles(Dataset(spark, data_dir).decoded_logs())
