"""Single-key, bulk, point-in-time and streaming lookups by sensor ID."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, trunc, when, xxhash64
from pyspark.sql.types import StructType

from lastknown.functions.clock import moment
from lastknown.functions.columns import SENSOR_ID, SENT_AT, columns
from lastknown.manager import AsyncSensorTypes, SensorTypes
from lastknown.operators import lookups
from lastknown.operators.lookups import REQUEST_ID, REQUESTED_AT, SENSOR_TYPE
from lastknown.operators.projection import value_columns
from lastknown.plans.managers import add_decoded_topics, new_sensor_types
from lastknown.session import create_empty_dataframe, union_by_name
from lastknown.sources.dataset import CARGO, DRONES, REQUESTS, WEATHER, Dataset
from lastknown.sources.folders import create_work_folder
from lastknown.sources.latest_table import LatestTable, table_name
from lastknown.sources.tables import materialize_to_parquet
from lastknown.sources.topics import Topics
from lastknown.streaming.lookups import LookupService
from lastknown.streaming.replay import Replay
from lastknown.streaming.runner import drain_and_stop


def pull_query(
    spark: SparkSession, data_dir: str, sensor_id: str = "uav-patrol-01"
) -> DataFrame:
    """Look up one drone's current values in the materialized drone table."""
    with new_sensor_types(spark, data_dir, "pull_query") as manager:
        manager.add(DRONES, DRONES)
        manager.catch_up(DRONES)
        return manager.lookup(DRONES, sensor_id)


def bulk_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve all drone requests from the materialized table in a single batch."""
    dataset = Dataset(spark, data_dir)
    log = dataset.read(DRONES)
    table = LatestTable.for_log(create_work_folder(spark, table_name(DRONES)), log)
    table.upsert(log)
    responses = lookups.answer(
        dataset.requests_for(DRONES).drop(REQUESTED_AT), table.read()
    )
    return responses.select(REQUEST_ID, SENSOR_ID, "found", *table.values)


def lookup_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the point-in-time result of each past drone request, as of its request time."""
    dataset = Dataset(spark, data_dir)
    return lookups.answer_as_of(
        dataset.requests_for(DRONES), dataset.read(DRONES)
    ).drop(REQUESTED_AT)


def lookup_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits, requests made before the sensor's first record, and requests for unknown IDs per sensor type and day."""
    dataset = Dataset(spark, data_dir)
    return lookups.hit_rates(dataset.read(REQUESTS), dataset.decoded_logs())


def lookup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve a stream of requests, each from its sensor type's materialized table, and return all responses."""
    value_col_by_type = {
        DRONES: "altitude",
        WEATHER: "temperature",
        CARGO: "battery_pct",
    }
    with new_sensor_types(spark, data_dir, "lookup_stream") as manager:
        add_decoded_topics(manager)
        lookup_tables = {
            name: (manager.table(name), [col])
            for name, col in value_col_by_type.items()
        }
    service = LookupService(
        Dataset(spark, data_dir).stream(REQUESTS),
        manager.folder / "answers",
        lookup_tables,
    )
    drain_and_stop(service.start())
    return service.answers.read().select(
        REQUEST_ID, SENSOR_TYPE, SENSOR_ID, "outcome", *value_col_by_type.values()
    )


def concurrent_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run concurrent async lookups, one per sensor type and request week, and count the rows and values each returns."""
    group_cols = [SENSOR_TYPE, "week_start"]
    week_start = trunc(F.col(REQUESTED_AT).cast("date"), "week").alias("week_start")
    requests = (
        Dataset(spark, data_dir)
        .read(REQUESTS)
        .select(SENSOR_TYPE, week_start, SENSOR_ID)
        .distinct()
    )
    with (
        new_sensor_types(spark, data_dir, "concurrent_lookups") as manager,
        AsyncSensorTypes(manager) as async_manager,
    ):
        add_decoded_topics(manager)
        staged_df = materialize_to_parquet(
            requests.withColumn("call", xxhash64(*group_cols)),
            manager.folder / "asked",
            split_by=["call"],
        )
        calls = staged_df.groupBy("call", *group_cols).agg(
            count(SENSOR_ID).alias("ids_asked")
        )
        futures = {
            call_id: async_manager.lookup_all(
                name,
                staged_df.filter(F.col("call") == call_id),
                manager.folder.fresh("answer"),
            )
            for call_id, name in calls.select("call", SENSOR_TYPE).collect()
        }

    def count_results(call_id: int, df: DataFrame) -> DataFrame:
        value_count = sum(
            count(col) for col in columns(value_columns(df.schema))
        ).alias("values_returned")
        return df.agg(
            lit(call_id).alias("call"), count("*").alias("rows_returned"), value_count
        )

    counts = [
        count_results(call_id, future.result())
        for call_id, future in futures.items()
        if not future.exception()
    ]
    empty_df = create_empty_dataframe(
        spark, StructType.fromDDL("call long, rows_returned long, values_returned long")
    )
    outcome = (
        when(F.col("rows_returned").isNull(), "failed")
        .otherwise("answered")
        .alias("outcome")
    )
    report = calls.join(union_by_name([empty_df, *counts]), "call", "left")
    return report.select(
        *group_cols, "ids_asked", outcome, "rows_returned", "values_returned"
    )


def lookup_during_catch_up(
    spark: SparkSession, data_dir: str, num_batches: int = 3
) -> DataFrame:
    """Serve drone requests while the newly added sensor type is still processing its backlog.

    A request is served as soon as the table has advanced past its request time, while the job continues with the
    next batch. Each response reads one consistent ``table_version``, covering all records appended before
    ``complete_before``, which is null once the table has caught up.
    """
    dataset = Dataset(spark, data_dir)
    folder = create_work_folder(spark, "lookup_during_catch_up")
    pending_df = dataset.requests_for(DRONES)
    responses = []
    with (
        Replay.evenly(dataset.read(DRONES).drop(SENT_AT), num_batches) as replay,
        SensorTypes(
            folder, Topics(folder, dataset.registry, {DRONES: replay})
        ) as manager,
    ):
        replay.release()
        manager.add(DRONES, DRONES)
        table = manager.table(DRONES)
        for complete_before in [
            *map(moment, replay.cuts),
            lit(None).cast("timestamp_ntz"),
        ]:
            manager.catch_up(DRONES)
            snapshot_df, version = table.read(), table.store.version
            if not replay.is_over:
                replay.release()
            is_due = coalesce(F.col(REQUESTED_AT) < complete_before, lit(True))
            metadata_cols = [
                lit(version).alias("table_version"),
                complete_before.alias("complete_before"),
            ]
            output_cols = [
                REQUEST_ID,
                SENSOR_ID,
                *metadata_cols,
                "found",
                *table.values,
            ]
            responses.append(
                materialize_to_parquet(
                    lookups.answer(pending_df.filter(is_due), snapshot_df).select(
                        output_cols
                    ),
                    folder.fresh("answers"),
                )
            )
            pending_df = pending_df.filter(~is_due)
    return union_by_name(responses)
