"""Tests that streaming results are unaffected by batch boundaries or by a crash before any commit."""

from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from lastknown.functions.clock import HOUR
from lastknown.operators.fleet import invalid_position_reason
from lastknown.plans import load_sql_definitions
from lastknown.plans.messages.jobs import message_quarantine, topic_fanout_stream
from lastknown.session import get_shuffle_partitions
from lastknown.sources import logs, tables
from lastknown.sources.dataset import (
    CARGO,
    DRONES,
    MESSAGES,
    REQUESTS,
    WEATHER,
    Dataset,
)
from lastknown.sources.folders import Folder, Journal
from lastknown.sources.latest_table import LatestTable
from lastknown.streaming.activity import ExpiringLatestTable, Flights, SilenceAlerts
from lastknown.streaming.changes import Changelog
from lastknown.streaming.lookups import LookupService
from lastknown.streaming.messages import TopicFanout
from lastknown.streaming.replay import Replay
from lastknown.streaming.resends import ReadingDeduplicator
from lastknown.streaming.runner import drain_and_stop, running
from lastknown.streaming.summaries import ClosingValues, GroupTotals
from lastknown.streaming.validation import ValidatedLatestTable
from tests.compare import assert_matches_sql, collect_sorted_rows, connect_duckdb
from tests.logs import LOG_COLUMNS, AppendableLog, at


class CrashRecoveryHarness:
    """Streams a table of edge-case data to a job in three batches, recreating the job after every stop.

    During the second batch, a crash is injected after each commit. This exercises recovery from every partial state
    in which some of the job's tables have committed the batch but the others, or the Spark checkpoint, have not.
    """

    def __init__(self, folder, data_dir, monkeypatch):
        self.data = Dataset(folder.spark, data_dir)
        self._folder = folder
        self._data_dir = data_dir
        self._monkeypatch = monkeypatch
        monkeypatch.setattr(tables, "MAX_SEGMENTS", 2)

    def run(self, table_name, job_factory, boundaries=None):
        """Run the job over three batches split at the ``boundaries`` dates and return a fresh job instance.

        Without ``boundaries``, rows are assigned round-robin, so duplicate records can arrive in different batches.
        """
        source_df = self.data.read(table_name)
        arrow_table = pq.read_table(
            f"{self._data_dir}/{table_name}.parquet"
        ).rename_columns(source_df.columns)
        timestamps = arrow_table["appended_at"].to_pylist() if boundaries else []
        batch_ids = [
            sum(ts.date() >= boundary for boundary in boundaries) for ts in timestamps
        ] or [n % 3 for n in range(len(arrow_table))]
        (self._folder / "log").create()
        stream = self._folder.spark.readStream.schema(source_df.schema).parquet(
            (self._folder / "log").path
        )
        for batch_id in range(3):
            pq.write_table(
                arrow_table.filter([n == batch_id for n in batch_ids]),
                f"{self._folder.path}/log/{batch_id}.parquet",
            )
            if batch_id == 1:
                self._die_after_each_commit(
                    lambda: job_factory(stream, self._folder / "job").start()
                )
            else:
                drain_and_stop(job_factory(stream, self._folder / "job").start())
        return job_factory(stream, self._folder / "job")

    def check(self, result_df, query_name):
        assert_matches_sql(
            result_df,
            connect_duckdb(self._data_dir).sql(load_sql_definitions()[query_name]),
        )

    def _die_after_each_commit(self, start_query):
        original_publish = Journal.publish

        def publish_then_crash(journal, version, document):
            original_publish(journal, version, document)
            raise InterruptedError("power cut")

        with self._monkeypatch.context() as patch:
            patch.setattr(Journal, "publish", publish_then_crash)
            for crash_count in range(5):
                try:
                    drain_and_stop(start_query())
                    break
                except StreamingQueryException as exc:
                    assert "power cut" in str(exc)
        assert 0 < crash_count < 4


@pytest.fixture
def ordeal(folder, awkward_data, monkeypatch):
    return CrashRecoveryHarness(folder, awkward_data, monkeypatch)


BATCH_BOUNDARIES = (date(2025, 3, 11), date(2025, 3, 21))


def test_changelog_persists_state_and_leaves_session_conf_unchanged(
    spark, ordeal, tmp_path
):
    original_conf = spark.conf.getAll
    ordeal.check(
        ordeal.run(DRONES, Changelog, BATCH_BOUNDARIES).table.read(),
        "emit_changes_stream",
    )
    assert any(tmp_path.rglob("*.changelog"))
    assert spark.conf.getAll == original_conf


def test_validated_table_and_quarantine(ordeal):
    job = ordeal.run(
        DRONES,
        lambda stream, folder: ValidatedLatestTable(
            stream, folder, invalid_position_reason()
        ),
    )
    ordeal.check(job.table.read(), "validated_latest")
    invalid_df = (
        ordeal.data.read(DRONES)
        .withColumn("reason", invalid_position_reason())
        .dropna(subset="reason")
        .distinct()
    )
    assert collect_sorted_rows(job.quarantine.read()) == collect_sorted_rows(invalid_df)


def test_deduplicates_readings_and_routes_null_keys_to_side_output(ordeal):
    job = ordeal.run(DRONES, ReadingDeduplicator)
    ordeal.check(job.table.read(), "resend_dedup_stream")
    unidentified_df = ordeal.data.read(DRONES).filter(
        "sensorID IS NULL OR sent_at IS NULL"
    )
    assert collect_sorted_rows(job.unidentified.read()) == collect_sorted_rows(
        unidentified_df
    )


def test_hourly_closing_values(ordeal):
    job = ordeal.run(
        DRONES, lambda stream, folder: ClosingValues(stream, folder, HOUR, "hour_start")
    )
    ordeal.check(job.table.read(), "hourly_latest_stream")


def test_flight_sessions(ordeal):
    job = ordeal.run(
        DRONES, lambda stream, folder: Flights(stream, folder, timedelta(minutes=10))
    )
    ordeal.check(job.read(), "flight_sessions_stream")


def test_group_totals(ordeal):
    sums = {
        "wet": col("raining"),
        "sum": col("humidity"),
        "count": col("humidity").isNotNull(),
    }
    totals_df = ordeal.run(
        WEATHER, lambda stream, folder: GroupTotals(stream, folder, "health", sums)
    ).totals.read()
    select_exprs = [
        "health",
        "sensors AS stations",
        "wet AS raining_stations",
        "try_divide(sum, count) AS mean_humidity",
    ]
    ordeal.check(totals_df.selectExpr(select_exprs), "health_counts_stream")


@pytest.mark.parametrize("cuts", [BATCH_BOUNDARIES, None])
def test_silence_alerts(ordeal, cuts):
    job = ordeal.run(
        WEATHER, lambda stream, folder: SilenceAlerts(stream, folder, 48 * HOUR), cuts
    )
    ordeal.check(job.alerts.read(), "silence_alerts_stream")


@pytest.mark.parametrize("cuts", [(date(2025, 3, 27), date(2025, 4, 1)), None])
def test_expiry(ordeal, cuts):
    job = ordeal.run(
        WEATHER,
        lambda stream, folder: ExpiringLatestTable(stream, folder, 72 * HOUR),
        cuts,
    )
    ordeal.check(
        job.read().drop("humidity", "wind_speed", "raining"),
        "latest_with_expiry_stream",
    )


def test_lookup_service(folder, ordeal):
    lookup_tables = {}
    for name, value_column in {
        DRONES: "altitude",
        WEATHER: "temperature",
        CARGO: "battery_pct",
    }.items():
        lookup_tables[name] = (
            LatestTable.for_log(folder / name, ordeal.data.read(name)),
            [value_column],
        )
        lookup_tables[name][0].upsert(ordeal.data.read(name))
    job = ordeal.run(
        REQUESTS,
        lambda stream, job_folder: LookupService(stream, job_folder, lookup_tables),
    )
    ordeal.check(job.answers.read().drop("requested_at"), "lookup_stream")


def test_fanout(spark, ordeal, awkward_data):
    job = ordeal.run(
        MESSAGES,
        lambda stream, folder: TopicFanout(stream, folder, ordeal.data.registry),
    )
    single_batch_df = topic_fanout_stream(spark, awkward_data)
    assert sorted(job.tables()) == ["door_contacts", "power_meters"]
    for topic, table in job.tables().items():
        assert collect_sorted_rows(table.read()) == collect_sorted_rows(
            single_batch_df.filter(col("topic") == topic).select(table.schema.names)
        )
    assert collect_sorted_rows(
        job.quarantine.read().drop("appended_at")
    ) == collect_sorted_rows(message_quarantine(spark, awkward_data))


def test_silence_alert_is_raised_once_and_closed_on_next_reading(folder):
    topic = AppendableLog(folder, "sensorID string, appended_at timestamp_ntz")
    job = SilenceAlerts(topic.log.stream(), folder / "job", 48 * HOUR)

    def ingest_and_scan_alerts(*rows):
        topic.add(list(rows))
        drain_and_stop(job.start())
        return collect_sorted_rows(job.alerts.scan(job.alerts.segments()))

    assert ingest_and_scan_alerts(("s", at()), (None, at(hours=48))) == []
    assert ingest_and_scan_alerts((None, at(hours=49))) == [("s", at(), None)]
    assert ingest_and_scan_alerts((None, at(hours=99))) == [("s", at(), None)]
    ingest_and_scan_alerts(("s", at(hours=100)))
    assert collect_sorted_rows(job.alerts.read()) == [("s", at(), at(hours=100))]


def test_expired_sensor_is_evicted_and_its_state_is_reset(folder):
    topic = AppendableLog(
        folder, f"{LOG_COLUMNS}, appended_at timestamp_ntz, level int"
    )
    job = ExpiringLatestTable(topic.log.stream(), folder / "job", 72 * HOUR)

    def ingest_and_read(*rows):
        topic.add(list(rows))
        drain_and_stop(job.start())
        return collect_sorted_rows(job.read())

    assert ingest_and_read((0, 0, "s", at(), 5), (0, 1, None, at(hours=72), 0)) == [
        ("s", at(), 5)
    ]
    assert ingest_and_read((0, 2, None, at(hours=73), 0)) == []
    assert job.store.read().filter("sensorID = 's'").isEmpty()
    assert ingest_and_read((0, 3, "s", at(hours=74), None)) == [
        ("s", at(hours=74), None)
    ]


def test_batches_between_sweeps_only_append_and_reads_exclude_expired_sensors(folder):
    topic = AppendableLog(
        folder, f"{LOG_COLUMNS}, appended_at timestamp_ntz, level int"
    )
    job = ExpiringLatestTable(
        topic.log.stream(), folder / "job", 72 * HOUR, sweep_every=100 * HOUR
    )
    topic.add(
        [
            (0, 0, "gone", at(), 1),
            (0, 1, "back", at(), 2),
            (0, 2, "steady", at(hours=10), 3),
        ]
    )
    drain_and_stop(job.start())
    (first_segment,) = job.store.segments()
    topic.add(
        [(0, 3, "back", at(hours=80), None), (0, 4, "steady", at(hours=80), None)]
    )
    drain_and_stop(job.start())
    assert first_segment in job.store.segments()
    assert collect_sorted_rows(job.read()) == [
        ("back", at(hours=80), None),
        ("steady", at(hours=10), 3),
    ]


def test_empty_replay_interval_produces_its_own_batch(folder):
    topic = AppendableLog(
        folder, f"{LOG_COLUMNS}, appended_at timestamp_ntz, level int"
    )
    topic.add([(0, 0, "s", at(days=25), 5)])
    with Replay(topic.log.read(), BATCH_BOUNDARIES) as replay:
        changelog = Changelog(replay.stream(), folder / "job")
        replay.play(changelog.start())
        assert collect_sorted_rows(replay.read()) == collect_sorted_rows(
            topic.log.read()
        )
    assert collect_sorted_rows(changelog.table.read()) == [(2, "s", 5)]


def test_alerts_and_expiry_are_independent_of_backlog_batching(
    spark, folder, sample_data, monkeypatch
):
    monkeypatch.setattr(logs, "BATCH_BYTES_PER_CORE", 1)
    weather_df = (
        Dataset(spark, sample_data)
        .read(WEATHER)
        .drop("humidity", "wind_speed", "raining")
    )
    for partition in range(4):
        weather_df.filter(col("log_partition") == partition).write.parquet(
            (folder / "log").path, mode="append"
        )
    stream = logs.ParquetLog(folder / "log").stream()
    alerts_job = SilenceAlerts(stream, folder / "a", 48 * HOUR)
    expiry_job = ExpiringLatestTable(stream, folder / "e", 72 * HOUR)
    with running(alerts_job.start()), running(expiry_job.start()):
        pass
    assert alerts_job.alerts.version == expiry_job.store.version == 4
    assert_matches_sql(
        alerts_job.alerts.read(),
        connect_duckdb(sample_data).sql(
            load_sql_definitions()["silence_alerts_stream"]
        ),
    )
    assert_matches_sql(
        expiry_job.read(),
        connect_duckdb(sample_data).sql(
            load_sql_definitions()["latest_with_expiry_stream"]
        ),
    )


def test_late_record_beyond_max_delay_fails_job(folder):
    topic = AppendableLog(
        folder, f"{LOG_COLUMNS}, appended_at timestamp_ntz, level int"
    )
    job = ExpiringLatestTable(
        topic.log.stream(), folder / "job", 72 * HOUR, max_delay=timedelta(days=10)
    )
    topic.add([(0, 0, "s", at(), 1), (0, 1, "other", at(days=30), 2)])
    drain_and_stop(job.start())
    topic.add([(0, 2, "s", at(days=2), None)])
    with pytest.raises(StreamingQueryException, match="longer max_delay"):
        drain_and_stop(job.start())


@pytest.mark.parametrize("chosen", [3, None])
def test_state_partition_count_is_configurable_and_defaults_to_shuffle_partitions(
    spark, folder, chosen
):
    topic = AppendableLog(folder, f"{LOG_COLUMNS}, level int")
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 40)
    stream = logs.ParquetLog(Folder(session, topic.log.folder.path)).stream()
    drain_and_stop(
        Changelog(stream, Folder(session, folder.path) / "job", chosen).start()
    )
    assert len((folder / "job/progress/main/state/0").names()) == (
        chosen or get_shuffle_partitions(session)
    )
    assert session.conf.get("spark.sql.shuffle.partitions") == "40"


def test_replay_reads_source_once(folder, tmp_path):
    topic = AppendableLog(folder, f"{LOG_COLUMNS}, appended_at timestamp_ntz")
    topic.add(rows := [(0, day, "s", at(days=day)) for day in (1, 15, 25)])
    with Replay(topic.log.read(), BATCH_BOUNDARIES) as replay:
        replay.release()
        # Corrupt the source files so that a second read would fail.
        for file in (tmp_path / "log").glob("*.parquet"):
            file.write_text("gone")
        replay.release()
        replay.release()
        assert collect_sorted_rows(replay.read()) == collect_sorted_rows(rows)
