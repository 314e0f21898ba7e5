"""Keep a stored latest-value table correct across restarts, failures, backfills and invalid readings."""

from collections.abc import Sequence
from datetime import date

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from lastknown.functions.clock import moment
from lastknown.functions.columns import APPENDED_AT, LOG_ORDER, SENSOR_ID, SENT_AT
from lastknown.operators.fleet import invalid_position_reason
from lastknown.operators.snapshots import with_merge_effect
from lastknown.session import union_by_name
from lastknown.sources.dataset import CARGO, DRONES, WEATHER, Dataset
from lastknown.sources.folders import create_work_folder
from lastknown.sources.latest_table import (
    BACKFILL_BATCH_ID,
    FIRST_BATCH,
    LAST_BATCH,
    LatestTable,
    table_name,
)
from lastknown.sources.tables import Batch
from lastknown.streaming.changes import Changelog
from lastknown.streaming.replay import Replay
from lastknown.streaming.runner import drain_and_stop, start_job
from lastknown.streaming.validation import ValidatedLatestTable

BATCH_BOUNDARIES = (date(2025, 3, 11), date(2025, 3, 21))


def incremental_state(
    spark: SparkSession, data_dir: str, stop_date: date = date(2025, 3, 15)
) -> DataFrame:
    """Stop the drone table's job, restart it on the rest of the log, and return a table snapshot from each run."""
    log_df = Dataset(spark, data_dir).read(DRONES).drop(SENT_AT)
    folder = create_work_folder(spark, table_name(DRONES))
    snapshots = []
    with Replay(log_df, [stop_date]) as topic:
        for stage in ("stopped", "resumed"):
            topic.release()
            table = LatestTable.for_log(folder, log_df)
            drain_and_stop(
                start_job(topic.stream().drop(APPENDED_AT), folder, table.upsert)
            )
            snapshots.append(table.read().select(lit(stage).alias("stage"), "*"))
    return union_by_name(snapshots)


def materialize_table(
    spark: SparkSession,
    data_dir: str,
    batch_boundaries: Sequence[date] = BATCH_BOUNDARIES,
    failing_batch_id: int = 1,
) -> DataFrame:
    """Upsert the weather log in micro-batches, inject a failure before one commit, and restart to exercise recovery.

    Returns the stored table, with the first and last batch that contained a record for each station.
    """
    log_df = Dataset(spark, data_dir).read(WEATHER).drop(SENT_AT)
    table = LatestTable.for_log(create_work_folder(spark, table_name(WEATHER)), log_df)
    failure_message = f"recovery drill: stopping between writing and committing batch {failing_batch_id}"

    def upsert_until_failure(batch_df: DataFrame, batch: Batch) -> None:
        if batch.number == failing_batch_id:
            table.store.stage(table.states_of(batch_df, batch))
            raise InterruptedError(failure_message)
        table.upsert(batch_df, batch)

    with Replay(log_df, batch_boundaries) as topic:
        try:
            topic.play(start_job(topic.stream(), table.folder, upsert_until_failure))
        except StreamingQueryException as error:
            if failure_message not in str(error):
                raise
            topic.play(start_job(topic.stream(), table.folder, table.upsert))
    batch_cols = [
        col(FIRST_BATCH).alias("first_batch"),
        col(LAST_BATCH).alias("last_batch"),
    ]
    return table.store.read().select(*table.schema.names, *batch_cols)


def emit_changes_stream(
    spark: SparkSession,
    data_dir: str,
    batch_boundaries: Sequence[date] = BATCH_BOUNDARIES,
) -> DataFrame:
    """Publish the drone table's changelog as the log arrives in micro-batches, and return the full changelog."""
    with Replay(
        Dataset(spark, data_dir).read(DRONES).drop(SENT_AT), batch_boundaries
    ) as topic:
        changelog = Changelog(
            topic.stream(), create_work_folder(spark, "emit_changes_stream")
        )
        topic.play(changelog.start())
    return changelog.table.read()


def backfill_then_stream(
    spark: SparkSession,
    data_dir: str,
    backfill_until: date = date(2025, 3, 21),
    stream_from: date = date(2025, 3, 18),
) -> DataFrame:
    """Backfill the cargo table, continue with an overlapping stream, and label each sensor with its source."""
    dataset = Dataset(spark, data_dir)
    selected_cols = [
        *LOG_ORDER,
        SENSOR_ID,
        "load_kg",
        "serviced_on",
        "battery_pct",
        "alarm",
    ]
    backfill_df = (
        dataset.read(CARGO)
        .filter(col(APPENDED_AT) < moment(backfill_until))
        .select(selected_cols)
    )
    stream_df = (
        dataset.stream(CARGO)
        .filter(col(APPENDED_AT) >= moment(stream_from))
        .select(selected_cols)
    )
    table = LatestTable.for_log(
        create_work_folder(spark, table_name(CARGO)), backfill_df
    )
    table.upsert(backfill_df)
    drain_and_stop(start_job(stream_df, table.folder, table.upsert))
    seen_by = when(col(LAST_BATCH) == BACKFILL_BATCH_ID, "backfill").when(
        col(FIRST_BATCH) == BACKFILL_BATCH_ID, "both"
    )
    return table.store.read().select(
        *table.schema.names, seen_by.otherwise("stream").alias("seen_by")
    )


def history_backfill_merge(
    spark: SparkSession, data_dir: str, live_from: date = date(2025, 3, 21)
) -> DataFrame:
    """Merge historical drone records into the live table, and report the effect on each sensor."""
    log_df = Dataset(spark, data_dir).read(DRONES)
    is_live = col(APPENDED_AT) >= moment(live_from)
    table = LatestTable.for_log(create_work_folder(spark, table_name(DRONES)), log_df)
    table.upsert(log_df.filter(is_live))
    before_df = table.read()
    table.upsert(log_df.filter(~is_live))
    return with_merge_effect(before_df, table.read())


def validated_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the drone table from valid readings only, so that receiver faults are never stored as positions."""
    stream_df = Dataset(spark, data_dir).stream(DRONES)
    job = ValidatedLatestTable(
        stream_df,
        create_work_folder(spark, "validated_latest"),
        invalid_position_reason(),
    )
    drain_and_stop(job.start())
    return job.table.read()
