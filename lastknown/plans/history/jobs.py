"""Changelogs, snapshots and diffs of the latest-value table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lastknown.functions.clock import moment
from lastknown.functions.columns import OFFSET, PARTITION, SENSOR_ID
from lastknown.operators import history, snapshots
from lastknown.operators.projection import value_columns
from lastknown.sources.change_table import ChangeTable
from lastknown.sources.dataset import DRONES, WEATHER, Dataset
from lastknown.sources.folders import create_work_folder
from lastknown.sources.tables import DailyTable, materialize_to_parquet


def emit_changes_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full changelog of the drone table, with each drone's state after every record."""
    log = Dataset(spark, data_dir).read(DRONES)
    return history.change_history(log).select(
        PARTITION, OFFSET, SENSOR_ID, *value_columns(log.schema)
    )


def changelog_compaction(
    spark: SparkSession, data_dir: str, cutoff_date: date = date(2025, 3, 21)
) -> DataFrame:
    """Write the drone changelog, then compact the changes before ``cutoff_date`` into one snapshot row per drone."""
    log = Dataset(spark, data_dir).read(DRONES)
    changelog = ChangeTable(
        create_work_folder(spark, "changelog_compaction"), log.schema
    )
    changelog.rebuild(log)
    changelog.compact(cutoff_date)
    changelog.store.clean_up()
    return changelog.read()


def daily_snapshots(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2025, 3, 1),
    end_date: date = date(2025, 3, 31),
) -> DataFrame:
    """Write and return an end-of-day snapshot of the drone table for each day in the date range."""
    snapshots_df = snapshots.daily_snapshots(
        Dataset(spark, data_dir).read(DRONES), start_date, end_date
    )
    table = DailyTable(
        create_work_folder(spark, "daily_snapshots"),
        snapshots_df.schema,
        snapshots.SNAPSHOT_DATE,
    )
    table.replace_days(snapshots_df, start_date, end_date)
    return table.read()


def table_diff(
    spark: SparkSession, data_dir: str, since: date = date(2025, 3, 15)
) -> DataFrame:
    """Return the drones inserted or updated since the given date, with old and new values, for a downstream sync."""
    return snapshots.changes_since(Dataset(spark, data_dir).read(DRONES), moment(since))


def effective_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a per-column drone change feed with old and new values, excluding no-op updates."""
    return history.effective_changes(Dataset(spark, data_dir).read(DRONES))


def health_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a history table with the validity intervals of each station's health values."""
    intervals = history.value_intervals(
        Dataset(spark, data_dir).read(WEATHER), "health"
    )
    return materialize_to_parquet(
        intervals, create_work_folder(spark, "health_intervals")
    )
