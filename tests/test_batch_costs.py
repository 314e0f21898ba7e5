"""Tests that small micro-batches scan only a fraction of large tables and that idle jobs delay polling."""

from datetime import timedelta

import pytest
from pyspark.sql.functions import col, concat, lit

from lastknown.functions.clock import HOUR, moment
from lastknown.sources import tables
from lastknown.sources.folders import Folder
from lastknown.sources.latest_table import LatestTable
from lastknown.sources.logs import ParquetLog
from lastknown.streaming.activity import ExpiringLatestTable, Flights, SilenceAlerts
from lastknown.streaming.lookups import LookupService
from lastknown.streaming.resends import ReadingDeduplicator
from lastknown.streaming.runner import drain_and_stop, start_job
from lastknown.streaming.summaries import GroupTotals
from tests.logs import START_TIME

RECORD_COUNT = 200_000


def records(ids_df):
    """Generate one record per ``id``, each with a unique sensor ID, at twelve-second intervals."""
    timestamp = moment(START_TIME) + col("id") * lit(timedelta(seconds=12))
    return ids_df.select(
        lit(0).alias("log_partition"),
        (col("id") * 64).alias("log_offset"),
        concat(lit("s"), "id").alias("sensorID"),
        *(timestamp.alias(name) for name in ("appended_at", "sent_at")),
        *(
            (col("id") % 7).cast("double").alias(name)
            for name in ("latitude", "longitude", "altitude")
        ),
    )


def lookup_service(stream, folder):
    table = LatestTable.for_log(folder / "served", stream)
    table.upsert(records(folder.spark.range(RECORD_COUNT)))
    request_exprs = [
        "log_offset AS request_id",
        "sent_at AS requested_at",
        "'t' AS sensor_type",
        "sensorID",
    ]
    return LookupService(
        stream.selectExpr(request_exprs), folder, {"t": (table, ["altitude"])}
    )


JOBS = {
    "unique readings": ReadingDeduplicator,
    "flights": lambda stream, folder: Flights(stream, folder, HOUR),
    "lookups": lookup_service,
    "totals": lambda stream, folder: GroupTotals(stream, folder, "altitude", {}),
    "alerts": lambda stream, folder: SilenceAlerts(stream, folder, 48 * HOUR),
    "expiry": lambda stream, folder: ExpiringLatestTable(stream, folder, 12 * HOUR),
}


def count_scanned_rows(query, spark):
    """Return the total number of input rows scanned by one run of a streaming query."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    context.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(str(query.runId)))
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    return sum(
        context.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )


@pytest.mark.parametrize("name", JOBS)
def test_small_batch_avoids_full_table_scan(spark, folder, monkeypatch, name):
    monkeypatch.setattr(tables, "FULL_SEGMENT_BYTES", 200_000)
    log_folder = folder / "log"
    records(spark.range(RECORD_COUNT)).write.parquet(log_folder.path)
    job = JOBS[name](ParquetLog(log_folder).stream(), folder / "job")
    drain_and_stop(job.start())

    late_and_new_ids_df = spark.range(
        RECORD_COUNT - 500, RECORD_COUNT + 501, 1_000, numPartitions=1
    )
    records(late_and_new_ids_df).write.parquet(log_folder.path, mode="append")
    drain_and_stop(query := job.start())
    assert 0 < count_scanned_rows(query, spark) < RECORD_COUNT / 5


def test_job_on_remote_storage_sets_polling_delay_without_changing_session(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(Folder, "is_local", lambda _: False)
    config_key = "spark.sql.streaming.pollingDelay"
    polling_delays = []
    log_folder = folder / "log"
    records(spark.range(1)).write.parquet(log_folder.path)

    def record_polling_delay(batch_df, _):
        polling_delays.append(batch_df.sparkSession.conf.get(config_key))

    drain_and_stop(
        start_job(ParquetLog(log_folder).stream(), folder / "job", record_polling_delay)
    )
    assert polling_delays == ["1s"]
    assert spark.conf.get(config_key, None) is None
