"""Audit reports on sensor activity and the data quality of a log's latest values."""

import string
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_count,
    bit_or,
    bool_or,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    size,
    sort_array,
    struct,
    translate,
    trim,
    when,
    zeroifnull,
)

from lastknown.functions.clock import SECOND, elapsed
from lastknown.functions.columns import (
    APPENDED_AT,
    LOG_ORDER,
    OFFSET,
    PARTITION,
    SENSOR_ID,
    SENT_AT,
    column,
)
from lastknown.operators.latest import POSITIONS, latest_state
from lastknown.operators.lookups import SENSOR_TYPE, union_by_type
from lastknown.operators.offsets import offset_bit, build_offset_bitmaps
from lastknown.operators.projection import drop_null_ids, value_columns
from lastknown.operators.skew import salted_join
from lastknown.operators.timeline import running_max, build_ascending_timeline
from lastknown.session import checkpoint_dataframe, union_by_name


def sensor_activity(log: DataFrame) -> DataFrame:
    """Return each sensor's distinct record count, partition count, and first and last append times."""
    first_col = "first_appended_at"
    last_col = "last_appended_at"
    bounds = [F.min(first_col).alias(first_col), F.max(last_col).alias(last_col)]
    records = drop_null_ids(log).withColumns(
        {first_col: col(APPENDED_AT), last_col: col(APPENDED_AT)}
    )
    return (
        build_offset_bitmaps(records, [SENSOR_ID, PARTITION], *bounds)
        .groupBy(SENSOR_ID)
        .agg(
            F.sum(bit_count("_bits")).alias("records"),
            count_distinct(PARTITION).alias("partitions_used"),
            *bounds,
        )
    )


def find_late_readings(log: DataFrame) -> DataFrame:
    """Find sensors with out-of-order readings, which could overwrite newer values.

    Readings whose sender timestamp is null or later than the append time are ignored.
    """
    sent_at = col(SENT_AT)
    max_sent_at = col("_newest_so_far")
    records = (
        build_ascending_timeline(log.filter(sent_at <= col(APPENDED_AT)))
        .running({"_newest_so_far": running_max(sent_at)})
        .rows
    )
    is_late = sent_at < max_sent_at
    flagged_df = records.withColumns(
        {
            "records": lit(1),
            "late_records": is_late.cast("int"),
            "worst_lag_seconds": when(is_late, elapsed(sent_at, max_sent_at, SECOND)),
            "ends_late": is_late,
        }
    )
    aggs = {"records": F.sum, "late_records": F.sum, "worst_lag_seconds": F.max}
    sensors = latest_state(flagged_df, ["ends_late"], tallies=aggs)
    return sensors.filter(col("late_records") > 0).select(SENSOR_ID, *aggs, "ends_late")


def find_multi_partition_sensors(log: DataFrame) -> DataFrame:
    """Find sensors in multiple partitions and check whether their highest log position was also appended last."""
    return (
        drop_null_ids(log)
        .groupBy(SENSOR_ID, PARTITION)
        .agg(
            F.max(OFFSET).alias(OFFSET),
            F.max(struct(APPENDED_AT, *LOG_ORDER)).alias("newest"),
        )
        .groupBy(SENSOR_ID)
        .agg(
            sort_array(collect_list(PARTITION)).alias("log_partitions"),
            F.max(struct(*LOG_ORDER)).alias("top"),
            F.max("newest").dropFields(APPENDED_AT).alias("newest"),
        )
        .filter(size("log_partitions") > 1)
        .select(
            SENSOR_ID,
            "log_partitions",
            col("top")[PARTITION].alias("top_partition"),
            col("top")[OFFSET].alias("top_offset"),
            col("newest")[PARTITION].alias("newest_partition"),
            col("newest")[OFFSET].alias("newest_offset"),
            (col("top") == col("newest")).alias("agrees"),
        )
    )


def column_coverage(log: DataFrame) -> DataFrame:
    """For each value column, count the records and sensors that populate it and the sensors that forward-fill it."""
    flags = {name: f"_filled_{i}" for i, name in enumerate(value_columns(log.schema))}
    flag_exprs = {
        flag: when(column(name).isNotNull(), True) for name, flag in flags.items()
    } | {"_any": lit(True)}
    records = drop_null_ids(log).withColumns(flag_exprs)

    def count_by_column(
        df: DataFrame, count_fn: Callable[[str], dict[str, Column]]
    ) -> DataFrame:
        entries = [
            struct(
                lit(name).alias("column_name"),
                *(expr.alias(label) for label, expr in count_fn(flag).items()),
            )
            for name, flag in flags.items()
        ]
        return df.agg(array(*entries).alias("entries")).select(inline("entries"))

    def record_counts(flag: str) -> dict[str, Column]:
        return {
            "records": F.sum(bit_count("_bits")),
            "filled_records": F.sum(bit_count(flag)),
        }

    def sensor_counts(flag: str) -> dict[str, Column]:
        is_forward_filled = col(POSITIONS)[flag] < col(POSITIONS)["_any"]
        return {
            "sensors": count("*"),
            "filled_sensors": count(flag),
            "carried_sensors": count_if(is_forward_filled),
        }

    # Record counts skip grouping by sensor and sensor counts skip deduplication, so neither shuffles the full log.
    filled_bits = [
        bit_or(when(col(flag), offset_bit())).alias(flag) for flag in flags.values()
    ]
    bitmaps = build_offset_bitmaps(records, [PARTITION], *filled_bits)
    sensors = latest_state(records, list(flag_exprs))
    counts = union_by_name(
        [
            count_by_column(bitmaps, record_counts),
            count_by_column(sensors, sensor_counts),
        ]
    )
    return counts.groupBy("column_name").agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in counts.columns[1:])
    )


def sensor_directory(logs: Mapping[str, DataFrame]) -> DataFrame:
    """List each sensor ID with its sensor types and the number of other IDs that differ only in case or padding."""
    records = union_by_type(
        {
            name: drop_null_ids(log).select(SENSOR_ID, APPENDED_AT)
            for name, log in logs.items()
        }
    )
    reported_types = [
        when(bool_or(col(SENSOR_TYPE) == name), name) for name in sorted(logs)
    ]
    sensors = checkpoint_dataframe(
        records.groupBy(SENSOR_ID).agg(
            array_compact(array(*reported_types)).alias("sensor_types"),
            F.min(APPENDED_AT).alias("first_seen"),
            F.max(APPENDED_AT).alias("last_seen"),
        )
    ).withColumn(
        "_plain",
        translate(trim(SENSOR_ID), string.ascii_uppercase, string.ascii_lowercase),
    )
    id_collisions = (
        sensors.groupBy("_plain")
        .agg((count("*") - 1).alias("lookalikes"))
        .filter(col("lookalikes") > 0)
    )
    directory = salted_join(sensors, id_collisions, ["_plain"], [SENSOR_ID], "left")
    return directory.drop("_plain").withColumn("lookalikes", zeroifnull("lookalikes"))
