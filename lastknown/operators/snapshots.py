"""Point-in-time snapshots of the latest-value table, and diffs against its current state."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    date_sub,
    explode,
    greatest,
    lead,
    lit,
    max_by,
    sequence,
    size,
    struct,
    when,
)

from lastknown.functions.columns import (
    APPENDED_AT,
    SENSOR_ID,
    any_of,
    column,
    columns,
    differs,
)
from lastknown.operators.latest import POSITIONS, latest_state
from lastknown.operators.projection import drop_null_ids, value_columns

SNAPSHOT_DATE = "snapshot_date"


def daily_snapshots(log: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Return end-of-day snapshots of the table, flagging whether each sensor ``reported`` on that day.

    The log is pre-aggregated to one state per sensor and day, so each window partition has at most one row per day.
    """
    values = value_columns(log.schema)
    appended_on = col(APPENDED_AT).cast("date")
    records = drop_null_ids(log).filter(appended_on <= end_date)
    records = records.withColumns(
        {"_day": greatest(appended_on, lit(start_date)), "_reported_on": appended_on}
    )
    daily_states = latest_state(
        records, values, [SENSOR_ID, "_day"], {"_reported_on": F.max}
    )

    sensor_window = Window.partitionBy(SENSOR_ID).orderBy("_day")
    valid_until = coalesce(date_sub(lead("_day").over(sensor_window), 1), lit(end_date))
    forward_filled = {
        name: max_by(column(name), col(POSITIONS)[name]).over(sensor_window)
        for name in values
    }
    return (
        daily_states.withColumns({**forward_filled, "_until": valid_until})
        .withColumn(SNAPSHOT_DATE, explode(sequence("_day", "_until")))
        .withColumn("reported", col("_reported_on") == col(SNAPSHOT_DATE))
        .select(SNAPSHOT_DATE, SENSOR_ID, *columns(values), "reported")
    )


def changes_since(log: DataFrame, since: Column) -> DataFrame:
    """Return old and new values for the sensors ``added`` or ``changed`` by records appended at or after ``since``."""
    values = value_columns(log.schema)
    has_changed = any_of(
        differs(column(f"_part_{name}"), column(name)) for name in values
    )
    return (
        _latest_overall_and_subset(log, col(APPENDED_AT) < since)
        .filter(~col("_in_part") | has_changed)
        .select(
            SENSOR_ID,
            when(col("_in_part"), "changed").otherwise("added").alias("change_kind"),
            *(column(f"_part_{name}").alias(f"old_{name}") for name in values),
            *(column(name).alias(f"new_{name}") for name in values),
        )
    )


def rebuild_loss(log: DataFrame, retention_start: Column) -> DataFrame:
    """Return the sensors that would be missing or differ in a table rebuilt from records since ``retention_start``."""
    values = sorted(value_columns(log.schema))
    affected = array_compact(
        array(*(when(differs(column(f"_part_{n}"), column(n)), n) for n in values))
    )
    return (
        _latest_overall_and_subset(log, col(APPENDED_AT) >= retention_start)
        .select(
            SENSOR_ID,
            (~col("_in_part")).alias("sensor_lost"),
            affected.alias("affected_columns"),
        )
        .filter(col("sensor_lost") | (size("affected_columns") > 0))
    )


def with_merge_effect(before: DataFrame, after: DataFrame) -> DataFrame:
    """Add the merge ``effect`` to each row of ``after``: ``inserted``, ``updated`` or ``unchanged``."""
    values = value_columns(after.schema)
    old_values = before.select(SENSOR_ID, struct(*columns(values)).alias("_old"))
    has_changed = any_of(differs(col("_old")[name], column(name)) for name in values)
    effect = (
        when(col("_old").isNull(), "inserted")
        .when(has_changed, "updated")
        .otherwise("unchanged")
    )
    return (
        after.join(old_values, SENSOR_ID, "left")
        .withColumn("effect", effect)
        .drop("_old")
    )


def _latest_overall_and_subset(log: DataFrame, subset_filter: Column) -> DataFrame:
    """Compute the latest values over all records and, as ``_part_<name>``, over a subset, without a join."""
    values = value_columns(log.schema)
    masked = {f"_part_{name}": when(col("_in_part"), column(name)) for name in values}
    records = (
        drop_null_ids(log).withColumn("_in_part", subset_filter).withColumns(masked)
    )
    return latest_state(records, [*values, *masked], tallies={"_in_part": F.max})
