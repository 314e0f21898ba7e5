"""Streaming jobs that maintain deduplicated readings, hourly values, summaries, alerts and flight sessions."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, try_divide

from lastknown.functions.clock import HOUR
from lastknown.functions.columns import APPENDED_AT, LOG_ORDER, SENSOR_ID
from lastknown.sources.dataset import DRONES, WEATHER, Dataset
from lastknown.sources.folders import create_work_folder
from lastknown.streaming.activity import ExpiringLatestTable, Flights, SilenceAlerts
from lastknown.streaming.replay import Replay
from lastknown.streaming.resends import ReadingDeduplicator
from lastknown.streaming.runner import drain_and_stop
from lastknown.streaming.summaries import SENSORS, ClosingValues, GroupTotals

REPLAY_BATCH_COUNT = 3


def resend_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate drone readings, dropping redeliveries and resends regardless of how far apart they arrive."""
    job = ReadingDeduplicator(
        Dataset(spark, data_dir).stream(DRONES),
        create_work_folder(spark, "resend_dedup_stream"),
    )
    drain_and_stop(job.start())
    return job.table.read()


def hourly_latest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each drone's latest values per hourly tumbling window. Late readings update their original window."""
    records = Dataset(spark, data_dir).stream(DRONES)
    job = ClosingValues(
        records, create_work_folder(spark, "hourly_latest_stream"), HOUR, "hour_start"
    )
    drain_and_stop(job.start())
    return job.table.read()


def health_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the station count, the number reporting rain and the mean humidity per current health state."""
    records = (
        Dataset(spark, data_dir)
        .stream(WEATHER)
        .select(*LOG_ORDER, SENSOR_ID, "health", "raining", "humidity")
    )
    humidity = col("humidity")
    sums = {
        "raining_stations": col("raining"),
        "humidity_sum": humidity,
        "humidity_count": humidity.isNotNull(),
    }
    job = GroupTotals(
        records, create_work_folder(spark, "health_counts_stream"), "health", sums
    )
    drain_and_stop(job.start())
    mean_humidity = try_divide("humidity_sum", "humidity_count").alias("mean_humidity")
    return job.totals.read().select(
        "health", col(SENSORS).alias("stations"), "raining_stations", mean_humidity
    )


def latest_with_expiry_stream(
    spark: SparkSession,
    data_dir: str,
    ttl: timedelta = 72 * HOUR,
    num_batches: int = REPLAY_BATCH_COUNT,
) -> DataFrame:
    """Maintain each station's latest values, evicting stations that have been inactive for longer than ``ttl``."""
    input_cols = [
        *LOG_ORDER,
        APPENDED_AT,
        SENSOR_ID,
        "temperature",
        "health",
        "latitude",
        "longitude",
    ]
    with Replay.evenly(
        Dataset(spark, data_dir).read(WEATHER).select(input_cols), num_batches
    ) as replay:
        job = ExpiringLatestTable(
            replay.stream(), create_work_folder(spark, "latest_with_expiry_stream"), ttl
        )
        replay.play(job.start())
    return job.read()


def silence_alerts_stream(
    spark: SparkSession,
    data_dir: str,
    timeout: timedelta = 48 * HOUR,
    num_batches: int = REPLAY_BATCH_COUNT,
) -> DataFrame:
    """Raise an alert whenever a station is inactive for longer than ``timeout``, and close it if reporting resumes."""
    with Replay.evenly(
        Dataset(spark, data_dir).read(WEATHER).select(SENSOR_ID, APPENDED_AT),
        num_batches,
    ) as replay:
        job = SilenceAlerts(
            replay.stream(), create_work_folder(spark, "silence_alerts_stream"), timeout
        )
        replay.play(job.start())
    return job.alerts.read()


def flight_sessions_stream(
    spark: SparkSession, data_dir: str, gap: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Sessionize each drone's records into flights with start, end, record count, peak altitude and last known position."""
    job = Flights(
        Dataset(spark, data_dir).stream(DRONES),
        create_work_folder(spark, "flight_sessions_stream"),
        gap,
    )
    drain_and_stop(job.start())
    return job.read()
