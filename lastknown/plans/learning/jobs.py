"""Train models on latest values, save them, and run inference."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lastknown.models.alarm_risk import predict_alarms
from lastknown.models.nowcast import nowcast_temperatures
from lastknown.models.regions import fit_regions
from lastknown.operators.latest import latest_by_offset
from lastknown.operators.nearest import LATITUDE, LONGITUDE
from lastknown.sources.dataset import CARGO, DRONES, WEATHER, Dataset
from lastknown.sources.folders import create_work_folder

HOLDOUT_START_DATE = date(2025, 3, 22)


def position_clusters(
    spark: SparkSession, data_dir: str, num_regions: int = 12
) -> DataFrame:
    """Cluster current drone positions into operating regions and assign each drone to one."""
    drones = latest_by_offset(
        Dataset(spark, data_dir).read(DRONES), [LATITUDE, LONGITUDE]
    )
    return fit_regions(
        drones, num_regions, create_work_folder(spark, "position_clusters")
    )


def temperature_nowcast(
    spark: SparkSession, data_dir: str, holdout_start: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Train a model of a station's current temperature and compare it with the last known value on the holdout set."""
    log = Dataset(spark, data_dir).read(WEATHER)
    return nowcast_temperatures(
        log, holdout_start, create_work_folder(spark, "temperature_nowcast")
    )


def cargo_alarm_risk(
    spark: SparkSession, data_dir: str, holdout_start: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Train a model to predict the alarm probability of a container's next reading, and score the holdout set."""
    return predict_alarms(
        Dataset(spark, data_dir).read(CARGO),
        holdout_start,
        create_work_folder(spark, "cargo_alarm_risk"),
    )
