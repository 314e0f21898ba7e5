"""Operational jobs for live sensor types: SQL access, subscriptions, lag, recovery, switchover and corrections."""

from collections.abc import Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, when

from lastknown.functions.clock import EPOCH, moment
from lastknown.functions.columns import (
    APPENDED_AT,
    OFFSET,
    PARTITION,
    SENSOR_ID,
    SENT_AT,
    TOPIC,
    columns,
)
from lastknown.manager import SensorTypes
from lastknown.operators.lookups import SENSOR_TYPE, union_by_type
from lastknown.operators.offsets import count_records
from lastknown.operators.projection import select_id_and_values
from lastknown.operators.schemas import SCHEMA_VERSION, VALUE_SUFFIX
from lastknown.plans.managers import (
    add_decoded_topics,
    for_each_type,
    replayed_sensor_types,
)
from lastknown.session import union_by_name
from lastknown.sources.dataset import (
    DECODED_TOPICS,
    DRONES,
    ERASURES,
    INSERTS,
    MESSAGES,
    METERS,
    WEATHER,
    Dataset,
)
from lastknown.sources.feeds import ENTRY
from lastknown.sources.folders import create_work_folder
from lastknown.sources.latest_table import table_name
from lastknown.sources.registry import SchemaRegistry
from lastknown.sources.tables import materialize_to_parquet
from lastknown.sources.topics import Topics
from lastknown.sources.type_table import IS_DELETED, Exclusions, TypeTable
from lastknown.streaming.replay import Replay
from lastknown.streaming.runner import drain_and_stop, running, start_job
from lastknown.streaming.subscribers import Subscriber

DEFAULT_CUTOFF_DATE = date(2025, 3, 21)


def query_tables_by_name(
    spark: SparkSession, data_dir: str, cutoff_date: date = date(2025, 3, 15)
) -> DataFrame:
    """Query the drone and weather tables in SQL at the cutoff, after catching up, and after removing a type."""
    dataset = Dataset(spark, data_dir)
    type_names = [DRONES, WEATHER]
    with replayed_sensor_types(
        dataset, {name: dataset.read(name) for name in type_names}, cutoff_date
    ) as (manager, replay_remaining):

        def query_table(table: str) -> DataFrame:
            try:
                df = spark.sql(f"SELECT *, true AS resolved FROM {table}")
            except AnalysisException as error:
                if error.getCondition() != "TABLE_OR_VIEW_NOT_FOUND":
                    raise
                df = spark.sql("SELECT false AS resolved")
            return df.withColumn("table_name", lit(table))

        def snapshot_tables(stage: str) -> DataFrame:
            df = union_by_name(query_table(table_name(name)) for name in type_names)
            return materialize_to_parquet(
                df.withColumn("stage", lit(stage)), manager.folder.fresh("answers")
            )

        add_decoded_topics(manager, type_names)
        early_df = snapshot_tables("early")
        replay_remaining()
        for_each_type(manager, manager.catch_up)
        current_df = snapshot_tables("current")
        manager.remove(WEATHER)
        snapshots_df = union_by_name([early_df, current_df, snapshot_tables("removed")])
    value_cols = ["latitude", "longitude", "altitude", "temperature", "health"]
    return snapshots_df.select(
        "stage", "table_name", SENSOR_ID, "resolved", *value_cols
    )


def changelog_subscribers(
    spark: SparkSession,
    data_dir: str,
    batch_boundaries: Sequence[date] = (date(2025, 3, 11), DEFAULT_CUTOFF_DATE),
    initial_version: int = 2,
) -> DataFrame:
    """Return the meter changelog rows that an early and a late subscriber receive during schema evolution."""
    dataset = Dataset(spark, data_dir)
    folder = create_work_folder(spark, "changelog_subscribers")
    registry = SchemaRegistry(folder / "schemas")
    is_newer_version = (col("subject") == METERS + VALUE_SUFFIX) & (
        col(SCHEMA_VERSION) > initial_version
    )
    registry.adopt(dataset.registry.read().filter(~is_newer_version))
    with (
        Replay(
            dataset.read(MESSAGES).filter(col(TOPIC) == METERS),
            batch_boundaries,
            is_encoded=True,
        ) as topic,
        SensorTypes(folder, Topics(folder, registry, {METERS: topic})) as manager,
    ):

        def create_subscriber(name: str) -> Subscriber:
            return Subscriber(manager.table(METERS), folder / "subscribers" / name)

        def process_next_batch() -> None:
            topic.release()
            manager.catch_up(METERS)

        manager.add(METERS, METERS, initial_version)
        with running(create_subscriber("early").start()):
            process_next_batch()
            registry.adopt(dataset.registry.read().filter(is_newer_version))
            process_next_batch()
        subscribers = {name: create_subscriber(name) for name in ("early", "late")}
        with (
            running(subscribers["early"].start()),
            running(subscribers["late"].start()),
        ):
            process_next_batch()
        manager.remove(METERS)
    received_df = union_by_name(
        subscriber.received.read().withColumn("subscriber", lit(name))
        for name, subscriber in subscribers.items()
    )
    output_cols = [
        "subscriber",
        col(ENTRY).alias("batch_id"),
        SENSOR_ID,
        "energy_wh",
        "voltage",
        "circuit",
        "tariff",
    ]
    return received_df.select(output_cols).withColumn(
        "circuit", col("circuit").cast("int")
    )


def table_lag(
    spark: SparkSession, data_dir: str, stop_date: date = DEFAULT_CUTOFF_DATE
) -> DataFrame:
    """Return each sensor type's consumer lag per partition, while its job is stopped and after it resumes."""

    def with_arrival_time(log_df: DataFrame) -> DataFrame:
        """Assign arrival times so each partition first replays all offsets up to its highest before the stop date."""
        max_offsets_df = (
            log_df.filter(col(APPENDED_AT) < moment(stop_date))
            .groupBy(PARTITION)
            .agg(F.max(OFFSET).alias("held"))
        )
        arrival_time = when(col(OFFSET) <= col("held"), moment(EPOCH)).otherwise(
            moment(stop_date)
        )
        return log_df.join(broadcast(max_offsets_df), PARTITION, "left").select(
            *columns(log_df.columns), arrival_time.alias("arrival")
        )

    dataset = Dataset(spark, data_dir)
    logs = {
        name: with_arrival_time(log_df)
        for name, log_df in dataset.decoded_logs().items()
    }
    with replayed_sensor_types(dataset, logs, stop_date, "arrival") as (
        manager,
        replay_remaining,
    ):

        def measure_lag(stage: str) -> DataFrame:
            lag_df = union_by_type(for_each_type(manager, manager.lag))
            return materialize_to_parquet(
                lag_df.select(lit(stage).alias("stage"), "*"),
                manager.folder.fresh("lag"),
            )

        add_decoded_topics(manager)
        for_each_type(manager, manager.stop)
        replay_remaining()
        stopped_lag_df = measure_lag("stopped")
        for_each_type(manager, manager.catch_up)
        return stopped_lag_df.union(measure_lag("resumed"))


def recover_sensor_types(
    spark: SparkSession,
    data_dir: str,
    shutdown_date: date = DEFAULT_CUTOFF_DATE,
    type_to_remove: str = WEATHER,
) -> DataFrame:
    """Recover the stored sensor types in a new manager, remove one, resume the others, and return recovery metrics."""
    dataset = Dataset(spark, data_dir)
    with replayed_sensor_types(dataset, dataset.decoded_logs(), shutdown_date) as (
        original_manager,
        replay_remaining,
    ):
        add_decoded_topics(original_manager)
        original_manager.close()
        replay_remaining()
        with SensorTypes(original_manager.folder, original_manager.topics) as manager:

            def count_consumed(name: str) -> int:
                return manager.consumed(name).agg(F.sum("records")).first()[0] or 0

            def recover_type(name: str) -> DataFrame:
                table = manager.table(name)
                metrics = {
                    "rows_found": table.read().count(),
                    "rows_now": None,
                    "records_resumed": 0,
                }
                leftover_files = None
                if name == type_to_remove:
                    manager.remove(name)
                    leftover_files = table.folder.file_count()
                else:
                    consumed_before = count_consumed(name)
                    manager.catch_up(name)
                    metrics |= {
                        "rows_now": table.read().count(),
                        "records_resumed": count_consumed(name) - consumed_before,
                    }
                return count_records(manager.topics.open(name).read()).select(
                    *(
                        lit(count).cast("long").alias(metric)
                        for metric, count in metrics.items()
                    ),
                    col("records").alias("topic_records"),
                    lit(leftover_files).cast("long").alias("leftover_files"),
                )

            return materialize_to_parquet(
                union_by_type(for_each_type(manager, recover_type)),
                manager.folder / "report",
            )


def topic_switchover(
    spark: SparkSession, data_dir: str, new_topic: str = "drone_locations_2"
) -> DataFrame:
    """Switch the live drone type to a new topic of inserts, and return its table with their sensors flagged ``moved``."""
    dataset = Dataset(spark, data_dir)
    folder = create_work_folder(spark, "topic_switchover")
    registry = SchemaRegistry(folder / "schemas")
    registry.adopt(dataset.registry.read())
    with SensorTypes(
        folder, Topics(folder, registry, {DRONES: dataset.log(DRONES)})
    ) as manager:
        manager.add(DRONES, DRONES)
        topic = manager.topics.create(new_topic, manager.table(DRONES).schema)
        topic.append(dataset.read(INSERTS), ["insert_id"])
        manager.switch(DRONES, new_topic)
        manager.catch_up(DRONES)
        moved_df = (
            topic.read().select(SENSOR_ID).distinct().withColumn("moved", lit(True))
        )
        return (
            manager.table(DRONES)
            .read()
            .join(moved_df, SENSOR_ID, "left")
            .fillna(False, "moved")
        )


def sensor_erasure(
    spark: SparkSession, data_dir: str, erasure_date: date = DEFAULT_CUTOFF_DATE
) -> DataFrame:
    """Apply erasure requests, and return the sensors remaining in the tables, changelogs and rebuilt tables."""
    dataset = Dataset(spark, data_dir)
    requests_df = dataset.read(ERASURES)
    with replayed_sensor_types(dataset, dataset.decoded_logs(), erasure_date) as (
        manager,
        replay_remaining,
    ):

        def snapshot_remaining(
            source: str, dfs_by_type: dict[str, DataFrame]
        ) -> DataFrame:
            output_cols = [
                SENSOR_TYPE,
                SENSOR_ID,
                "altitude",
                "temperature",
                "battery_pct",
            ]
            return materialize_to_parquet(
                union_by_type(dfs_by_type).select(
                    lit(source).alias("read_from"), *output_cols
                ),
                manager.folder / source,
            )

        add_decoded_topics(manager)
        for_each_type(
            manager,
            lambda name: manager.erase(
                name, requests_df.filter(col(SENSOR_TYPE) == name)
            ),
        )
        replay_remaining()
        for_each_type(manager, manager.catch_up)
        tables_df = snapshot_remaining(
            "table", {name: manager.table(name).read() for name in DECODED_TOPICS}
        )
        changelogs_df = snapshot_remaining(
            "changelog",
            {name: manager.table(name).last_changes() for name in DECODED_TOPICS},
        )
        for_each_type(manager, manager.remove)
        return union_by_name(
            [
                tables_df,
                changelogs_df,
                snapshot_remaining("rebuilt", add_decoded_topics(manager)),
            ]
        )


def retract_readings(
    spark: SparkSession,
    data_dir: str,
    faulty_from: date = date(2025, 3, 24),
    faulty_until: date = date(2025, 3, 27),
) -> DataFrame:
    """Retract a period of faulty readings from the drone table, and return each drone with the resulting ``effect``."""
    dataset = Dataset(spark, data_dir)
    folder = create_work_folder(spark, "retract_readings")
    log_df = dataset.read(DRONES)
    table = TypeTable(
        folder, select_id_and_values(log_df).schema, Exclusions(folder / "exclusions")
    )
    drain_and_stop(
        start_job(dataset.stream(DRONES).drop(SENT_AT), folder, table.upsert)
    )
    last_entry = table.changelog.newest()
    table.retract(log_df, faulty_from, faulty_until)
    effect = when(col(IS_DELETED), "deleted").otherwise("corrected")
    corrections_df = table.changelog.read(after=last_entry).select(
        SENSOR_ID, effect.alias("effect")
    )
    return (
        table.read()
        .join(corrections_df, SENSOR_ID, "full")
        .fillna("unchanged", "effect")
    )
