"""Helpers for building small test logs."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from lastknown.session import create_small_dataframe
from lastknown.sources.folders import Folder
from lastknown.sources.logs import ParquetLog

START_TIME = datetime(2025, 3, 1)
LOG_COLUMNS = "log_partition int, log_offset bigint, sensorID string"
DRONE_VALUE_COLUMNS = "latitude double, longitude double, altitude double"


def at(**elapsed: float) -> datetime:
    return START_TIME + timedelta(**elapsed)


def create_drone_log(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return create_small_dataframe(spark, rows, f"{LOG_COLUMNS}, {DRONE_VALUE_COLUMNS}")


class AppendableLog:
    """A Parquet-backed log that a test can append to while a job reads it."""

    def __init__(self, folder: Folder, schema: str):
        self._folder = folder / "log"
        self._columns = schema
        self.add([])
        self.log = ParquetLog(self._folder, is_encoded="payload" in schema)

    def add(self, rows: list[tuple]) -> None:
        create_small_dataframe(self._folder.spark, rows, self._columns).coalesce(
            1
        ).write.parquet(self._folder.path, mode="append")


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
