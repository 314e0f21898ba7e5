"""Geospatial analysis of current drone positions, based on their latest values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lastknown.functions.columns import SENSOR_ID
from lastknown.operators.fleet import grid_counts, find_mixed_positions
from lastknown.operators.groups import proximity_groups
from lastknown.operators.latest import latest_by_offset
from lastknown.operators.nearest import DISTANCE, LATITUDE, LONGITUDE, nearest_within
from lastknown.sources.dataset import DRONES, WEATHER, Dataset


def fleet_grid_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the drone count, airborne count and mean altitude per one-degree grid cell."""
    return grid_counts(latest_by_offset(Dataset(spark, data_dir).read(DRONES)))


def mixed_position_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find drones whose current coordinates come from different readings, with the distance to their last complete fix."""
    return find_mixed_positions(Dataset(spark, data_dir).read(DRONES))


def nearest_station_weather(
    spark: SparkSession, data_dir: str, radius_m: float = 5_000
) -> DataFrame:
    """Enrich each drone with the current weather at the nearest station within ``radius_m``."""
    dataset = Dataset(spark, data_dir)
    weather_cols = ["temperature", "wind_speed", "raining"]
    drones = latest_by_offset(dataset.read(DRONES), [LATITUDE, LONGITUDE])
    stations = latest_by_offset(
        dataset.read(WEATHER), [LATITUDE, LONGITUDE, *weather_cols]
    )
    station = col("site")
    return nearest_within(drones, stations, radius_m).select(
        SENSOR_ID,
        station[SENSOR_ID].alias("station_id"),
        DISTANCE,
        *(station[name].alias(name) for name in weather_cols),
    )


def drone_groups(
    spark: SparkSession, data_dir: str, link_distance_m: float = 100
) -> DataFrame:
    """Group drones into connected components, linking those currently within ``link_distance_m`` of each other."""
    return proximity_groups(
        latest_by_offset(Dataset(spark, data_dir).read(DRONES), [LATITUDE, LONGITUDE]),
        link_distance_m,
    )
