"""Compute latest values from a stored log in a single batch run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lastknown.functions.columns import sorted_entries
from lastknown.operators import audits, history, latest, projection
from lastknown.sources.dataset import CARGO, DRONES, WEATHER, Dataset


def schema_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the sensor ID and then all value columns of the weather readings, preserving their names and order."""
    return projection.select_id_and_values(Dataset(spark, data_dir).log(WEATHER).read())


def group_by_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the drone log by the sensor ID in the payload, across all partitions, and summarize each drone's activity."""
    return audits.sensor_activity(Dataset(spark, data_dir).read(DRONES))


def latest_by_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each drone's latest latitude, longitude and altitude, resolved independently per column as in a backfill."""
    return latest.latest_by_offset(Dataset(spark, data_dir).read(DRONES))


def latest_keep_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each drone's latest record in full, preserving nulls."""
    return latest.last_records(Dataset(spark, data_dir).read(DRONES))


def latest_nested_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each container's latest values. Structs, arrays and maps are replaced entirely, never merged."""
    latest_df = latest.latest_by_offset(Dataset(spark, data_dir).read(CARGO))
    return latest_df.withColumn("settings", sorted_entries(col("settings")))


def latest_n_values(
    spark: SparkSession, data_dir: str, num_values: int = 5
) -> DataFrame:
    """Return each station's most recent temperature, humidity and health values, oldest first, for short-term trends."""
    output_names = {
        "temperature": "temperatures",
        "humidity": "humidities",
        "health": "healths",
    }
    return history.recent_values(
        Dataset(spark, data_dir).read(WEATHER), output_names, num_values
    )


def latest_by_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each drone's latest values by event time, so late data never overwrites them, and show where that matters."""
    return latest.latest_by_event_time(Dataset(spark, data_dir).read(DRONES))


def value_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each station's current values to their source records and report their staleness."""
    return history.value_provenance(Dataset(spark, data_dir).read(WEATHER))
