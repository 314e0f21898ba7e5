"""Tests for stored tables: atomic commits, idempotent writes, compaction, bucketing and partition overwrites."""

from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, concat, lit, rand, when

from lastknown.operators.latest import last_records, latest_by_offset
from lastknown.session import create_small_dataframe
from lastknown.sources import folders, tables
from lastknown.sources.change_table import ChangeTable
from lastknown.sources.dataset import DRONES, Dataset
from lastknown.sources.latest_table import LatestTable
from lastknown.sources.seen import DistinctTable, OffsetSet
from lastknown.sources.tables import Batch, DailyTable, StoredTable
from lastknown.streaming.activity import SilenceAlerts
from tests.compare import collect_sorted_rows
from tests.logs import at, create_drone_log, get_executed_plan


def test_staged_rows_are_invisible_and_batch_appends_are_idempotent(spark, folder):
    table = StoredTable(folder, spark.range(0).schema)
    table.stage(spark.range(5))
    assert table.read().isEmpty()
    table.append(spark.range(2), Batch("main", 0))
    snapshot_df = table.read()

    reopened_table = StoredTable(folder, table.schema)
    reopened_table.append(spark.range(2), Batch("main", 0))
    reopened_table.append(spark.range(7, 8), Batch("other", 0))
    assert collect_sorted_rows(table.read()) == [(0,), (1,), (7,)]
    assert collect_sorted_rows(snapshot_df) == [(0,), (1,)]


def test_replaced_files_are_deleted_only_by_their_writer_after_grace_period(
    spark, folder, monkeypatch
):
    schema = spark.range(0).schema
    StoredTable(folder, schema).replace(spark.range(1))
    (other_writer_segment,) = (folder / "data").names()
    table = StoredTable(folder, schema)
    table.replace(spark.range(2))
    snapshot_df = table.read()
    table.replace(spark.range(3))
    assert snapshot_df.count() == 2

    monkeypatch.setattr(tables, "READER_GRACE_SECONDS", 0)
    table.replace(spark.range(4))
    assert set((folder / "data").names()) == {
        other_writer_segment,
        table.segments()[0].name,
    }


def test_small_segments_are_compacted(spark, folder, monkeypatch):
    monkeypatch.setattr(tables, "MAX_SEGMENTS", 2)
    table = StoredTable(folder, spark.range(0).schema)
    for batch_id in range(5):
        table.append(spark.range(batch_id, batch_id + 1), Batch("main", batch_id))
        assert len(table.segments()) <= 2
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(spark.range(5))


@pytest.fixture
def large_log(spark):
    value_columns = [
        rand(seed).alias(name)
        for seed, name in enumerate(["latitude", "longitude", "altitude"])
    ]
    position_columns = [lit(0).alias("log_partition"), col("id").alias("log_offset")]
    return spark.range(20_000).select(
        *position_columns, concat(lit("s"), "id").alias("sensorID"), *value_columns
    )


def test_small_batches_do_not_rewrite_large_segment(
    spark, folder, large_log, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_SEGMENTS", 3)
    table = LatestTable.for_log(folder, large_log)
    table.upsert(large_log)
    (base_segment,) = table.store.segments()
    updates = [(0, 50_000 + i, f"s{i % 2}", float(i), None, None) for i in range(5)]
    for batch_id, update in enumerate(updates):
        table.upsert(create_drone_log(spark, [update]), Batch("main", batch_id))
    assert base_segment in table.store.segments()
    assert len(table.store.segments()) <= 3
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        latest_by_offset(large_log.union(create_drone_log(spark, updates)))
    )


def test_lookup_prunes_large_table_to_one_bucket(spark, folder, large_log, monkeypatch):
    monkeypatch.setattr(tables, "FULL_SEGMENT_BYTES", 400_000)
    table = LatestTable.for_log(folder, large_log)
    table.upsert(large_log)
    table.upsert(create_drone_log(spark, [(0, 50_000, "s7", -1.0, None, None)]))
    assert table.store.segments()[0].buckets > 4

    _, _, _, _, longitude, altitude = large_log.filter("sensorID = 's7'").first()
    assert collect_sorted_rows(table.lookup("s7")) == [
        ("s7", -1.0, longitude, altitude)
    ]
    plan = get_executed_plan(table.lookup("s7"))
    assert "PartitionFilters: [isnotnull(sensor_bucket" in plan
    assert plan.count("EqualTo(sensorID,s7)") == 2
    assert table.read().count() == 20_000


def test_subsequent_backlog_batches_are_written_once(
    spark, folder, large_log, monkeypatch
):
    monkeypatch.setattr(tables, "FULL_SEGMENT_BYTES", 400_000)
    table = LatestTable.for_log(folder, large_log)
    table.upsert(large_log)
    initial_dir_count = len((folder / "data").names())
    updates_df = large_log.withColumns(
        {"log_offset": col("log_offset") + 50_000, "altitude": -col("altitude")}
    )
    table.upsert(updates_df)
    assert len((folder / "data").names()) == initial_dir_count + 1
    assert [segment.buckets > 4 for segment in table.store.segments()] == [True, True]

    table.upsert(updates_df.limit(0))
    sensor_df = updates_df.filter("sensorID = 's7'")
    assert (
        collect_sorted_rows(table.lookup("s7"))
        == collect_sorted_rows(table.lookup_all(sensor_df))
        == collect_sorted_rows(latest_by_offset(sensor_df))
    )
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        latest_by_offset(updates_df)
    )


def test_bucket_count_scales_with_batch_size(spark, folder, large_log, monkeypatch):
    monkeypatch.setattr(tables, "FULL_SEGMENT_BYTES", 100_000)
    table = LatestTable.for_log(folder, large_log)
    table.upsert(large_log.filter("log_offset < 2500"))
    table.upsert(large_log)
    assert all(
        segment.size <= 100_000 * segment.buckets for segment in table.store.segments()
    )
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        latest_by_offset(large_log)
    )


def test_compacting_small_segments_preserves_retractions_of_alerts_in_large_segment(
    spark, folder, large_log, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_SEGMENTS", 2)
    timestamp = lit("2025-03-01").cast("timestamp_ntz")
    alerts = SilenceAlerts(
        large_log.withColumn("appended_at", timestamp), folder, timedelta(hours=1)
    ).alerts
    raised_alerts_df = large_log.select(
        "sensorID",
        timestamp.alias("silent_since"),
        when(lit(False), timestamp).alias("resumed_at"),
    )
    alerts.append(raised_alerts_df)
    for batch_id in range(2):
        alerts.revise(
            raised_alerts_df.filter(col("sensorID") == f"s{batch_id}"),
            raised_alerts_df.limit(0),
            Batch("main", batch_id),
        )
    assert len(alerts.segments()) == 2
    assert alerts.read().count() == 19_998


def test_replace_days_overwrites_only_target_partitions_and_deletes_old_files(
    spark, folder, tmp_path, monkeypatch
):
    def create_daily_df(*pairs):
        return create_small_dataframe(
            spark,
            [(date(2025, 3, day), text) for day, text in pairs],
            "day date, text string",
        )

    monkeypatch.setattr(tables, "READER_GRACE_SECONDS", 0)
    table = DailyTable(folder, create_daily_df().schema, "day")
    table.replace_days(create_daily_df((1, "kept"), (2, "old"), (3, "gone")))
    table.replace_days(create_daily_df((2, "new")), date(2025, 3, 2), date(2025, 3, 3))
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        create_daily_df((1, "kept"), (2, "new"))
    )
    assert sorted(path.name for path in tmp_path.rglob("day=*")) == [
        "day=2025-03-01",
        "day=2025-03-02",
    ]
    with pytest.raises(ValueError, match="2025-03-01"):
        table.replace_days(
            create_daily_df((1, "stray")), date(2025, 3, 2), date(2025, 3, 3)
        )


def test_deduplicates_across_batches_scanning_only_matching_days(spark, folder):
    def create_events_df(*event_ids):
        return create_small_dataframe(
            spark,
            [(n, None, at(days=n)) for n in event_ids],
            "n int, note string, at timestamp_ntz",
        )

    table = DistinctTable(folder, create_events_df().schema, ["n", "note"], "at")
    table.append(create_events_df(1, 1, 2))
    table.append(create_events_df(2, 3))
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        create_events_df(1, 2, 3)
    )
    assert "EqualTo(_day,2025-03-04)" in get_executed_plan(
        table.unseen(create_events_df(3))
    )


def test_changelog_compaction_preserves_latest_state_and_is_idempotent(
    spark, folder, awkward_data
):
    log_df = Dataset(spark, awkward_data).read(DRONES)
    change_table = ChangeTable(folder, log_df.schema)
    change_table.rebuild(log_df)
    uncompacted_df = change_table.read()
    change_table.compact(date(2025, 3, 21))
    compacted_rows = collect_sorted_rows(change_table.read())
    change_table.compact(date(2025, 3, 21))
    assert collect_sorted_rows(change_table.read()) == compacted_rows
    assert len(compacted_rows) < uncompacted_df.count()
    assert collect_sorted_rows(
        last_records(change_table.read()).select(latest_by_offset(log_df).columns)
    ) == collect_sorted_rows(latest_by_offset(log_df))


def test_cleanup_after_compaction_frees_space_or_reports_files_from_earlier_process(
    spark, folder, sample_data, monkeypatch
):
    log_df = Dataset(spark, sample_data).read(DRONES)
    change_table = ChangeTable(folder, log_df.schema)
    change_table.rebuild(log_df)
    uncompacted_size = folder.size()
    change_table.compact(date(2025, 3, 21))
    compacted_rows = collect_sorted_rows(change_table.read())
    with monkeypatch.context() as new_process_patch:
        new_process_patch.setattr(folders, "_own_folders", {})
        assert (
            len(change_table.store.clean_up()) == 20
            and folder.size() > uncompacted_size
        )
    assert change_table.store.clean_up() == [] and folder.size() < uncompacted_size / 2
    assert collect_sorted_rows(change_table.read()) == compacted_rows


def test_offset_set_tracks_exact_offsets_regardless_of_order(spark, folder):
    def create_offsets_df(*rows):
        return create_small_dataframe(
            spark, rows, "log_partition int, log_offset bigint"
        )

    seen_offsets = OffsetSet(folder)
    for batch_df in [
        create_offsets_df((0, 63), (0, 64), (1, 2**63 - 1)),
        create_offsets_df((0, 1), (0, 63), (2, -(2**63))),
    ]:
        seen_offsets.append(seen_offsets.words_of(batch_df))
    assert collect_sorted_rows(seen_offsets.summary()) == [
        (0, 3, 64),
        (1, 1, 2**63 - 1),
        (2, 1, -(2**63)),
    ]
    assert collect_sorted_rows(
        seen_offsets.unseen(
            create_offsets_df((0, 0), (0, 1), (0, 63), (1, 63), (2, -(2**63)))
        )
    ) == [(0, 0), (1, 63)]
