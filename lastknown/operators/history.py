"""Record-level change history and provenance of each sensor's latest values."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    count_if,
    explode,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from lastknown.functions.clock import SECOND, elapsed, newest
from lastknown.functions.columns import (
    APPENDED_AT,
    LOG_ORDER,
    OFFSET,
    PARTITION,
    SENSOR_ID,
    any_of,
    column,
    differs,
)
from lastknown.operators.projection import value_columns
from lastknown.operators.timeline import (
    running_max,
    build_ascending_timeline,
    last_known,
    build_descending_timeline,
    total,
)


def change_history(log: DataFrame) -> DataFrame:
    """Return every record with its value columns forward-filled per sensor."""
    return (
        build_ascending_timeline(log)
        .running({name: last_known(column(name)) for name in value_columns(log.schema)})
        .rows
    )


def effective_changes(log: DataFrame) -> DataFrame:
    """Return one row per record and changed column, with the old and new values.

    All value columns must have the same data type.
    """
    prev_cols = {
        name: f"_previous_{i}" for i, name in enumerate(value_columns(log.schema))
    }
    records = (
        build_ascending_timeline(log)
        .running(
            {
                prev: last_known(column(name)).before()
                for name, prev in prev_cols.items()
            }
        )
        .rows
    )
    changes = [
        struct(
            lit(name).alias("column_name"),
            col(prev).alias("old_value"),
            column(name).alias("new_value"),
        )
        for name, prev in prev_cols.items()
    ]
    return (
        records.select(PARTITION, OFFSET, SENSOR_ID, inline(array(*changes)))
        .filter(
            col("new_value").isNotNull() & differs(col("new_value"), col("old_value"))
        )
        .select(PARTITION, OFFSET, "column_name", SENSOR_ID, "old_value", "new_value")
    )


def value_intervals(log: DataFrame, value_col: str) -> DataFrame:
    """Collapse each sensor's runs of equal non-null values in ``value_col`` into SCD Type 2 validity intervals."""
    value = column(value_col)
    interval_no = col("interval_no")
    is_start = differs(value, col("_previous"))
    records = (
        build_ascending_timeline(log.filter(value.isNotNull()))
        .running({"_previous": last_known(value).before()})
        .running({"interval_no": total(is_start.cast("bigint"))})
        .rows
    )
    # A record that starts an interval also closes the previous one, so emit an entry for both.
    current = struct(interval_no, value, lit(False).alias("ends"))
    previous = struct(
        (interval_no - 1).alias("interval_no"),
        col("_previous").alias(value_col),
        lit(True).alias("ends"),
    )
    entries = when(is_start & (interval_no > 1), array(current, previous)).otherwise(
        array(current)
    )
    return (
        records.select(
            SENSOR_ID,
            when(is_start, col(APPENDED_AT)).alias("changed_at"),
            inline(entries),
        )
        .groupBy(SENSOR_ID, interval_no, value)
        .agg(
            F.max(when(~col("ends"), col("changed_at"))).alias("valid_from"),
            F.max(when(col("ends"), col("changed_at"))).alias("valid_to"),
            count_if(~col("ends")).alias("records"),
        )
    )


def recent_values(
    log: DataFrame, output_cols: Mapping[str, str], limit: int
) -> DataFrame:
    """Collect each sensor's last ``limit`` non-null values per column, oldest first.

    ``output_cols`` maps each value column to the name of its output array column.
    """
    rank_cols = {name: f"_rank_{i}" for i, name in enumerate(output_cols)}
    counts = {
        rank: total(column(name).isNotNull().cast("bigint"))
        for name, rank in rank_cols.items()
    }
    is_recent = {
        name: column(name).isNotNull() & (col(rank) <= limit)
        for name, rank in rank_cols.items()
    }
    entries = {
        name: when(is_recent[name], struct(*LOG_ORDER, column(name).alias("value")))
        for name in output_cols
    }
    return (
        build_descending_timeline(log)
        .running({**counts, "_records": total(lit(1))})
        # Always keep the latest record so that a sensor with only null values still appears, with empty arrays.
        .rows.filter(any_of(is_recent.values()) | (col("_records") == 1))
        .groupBy(SENSOR_ID)
        .agg(
            *(
                sort_array(collect_list(entries[name]))["value"].alias(
                    output_cols[name]
                )
                for name in output_cols
            )
        )
    )


def value_provenance(log: DataFrame) -> DataFrame:
    """Return each current value's source record, the number of later records, and its age at the end of the log."""
    later_flags = {
        name: f"_later_{i}" for i, name in enumerate(value_columns(log.schema))
    }
    aggs = {
        flag: running_max(when(column(name).isNotNull(), True)).before()
        for name, flag in later_flags.items()
    }
    records = (
        build_descending_timeline(log)
        .running({**aggs, "records_since": total(lit(1)).before()})
        .rows
    )
    is_source = {
        name: column(name).isNotNull() & col(flag).isNull()
        for name, flag in later_flags.items()
    }
    sourced_cols = array_compact(
        array(*(when(condition, name) for name, condition in is_source.items()))
    )
    return records.filter(any_of(is_source.values())).select(
        SENSOR_ID,
        explode(sourced_cols).alias("column_name"),
        PARTITION,
        OFFSET,
        APPENDED_AT,
        "records_since",
        elapsed(col(APPENDED_AT), newest(log, APPENDED_AT), SECOND).alias(
            "age_seconds"
        ),
    )
