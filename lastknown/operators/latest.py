"""Compute each sensor's latest values: per column, the non-null value at the highest log position.

A *state* is a row of latest values that also stores each value's log position in ``_positions``. Merging these values
is order-independent and idempotent, so a backfill, a stream, a replayed batch and a restored archive all produce the
same table. It also lets partial aggregation reduce a high-volume sensor to a few rows before any shuffle.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, max_by, struct, when
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from lastknown.functions.columns import (
    APPENDED_AT,
    LOG_ORDER,
    OFFSET,
    PARTITION,
    SENSOR_ID,
    SENT_AT,
    any_of,
    column,
    columns,
    differs,
    last_non_null,
    position,
)
from lastknown.operators.projection import drop_null_ids, value_columns

POSITIONS = "_positions"
_OFFSET_PREFIX = "_offset_of_"

# Extra columns to aggregate with the latest values. Each function must be able to merge its results: min, max or sum.
Aggregations = Mapping[str, Callable[[Column], Column]]

# Returns the source offset and partition of a column's value. The offset is null when the value is null.
_PositionGetter = Callable[[str], tuple[Column, Column]]

# Nested values may contain maps, which Spark cannot compare.
_NESTED = (ArrayType, MapType, StructType)
_VARIABLE_WIDTH = (StringType, BinaryType, *_NESTED)


def latest_by_offset(
    log: DataFrame, value_cols: Sequence[str] | None = None
) -> DataFrame:
    """Return one row per sensor with the latest value of each of ``value_cols`` (default: all value columns).

    On a stream in update mode, this emits the full current row of every sensor in the micro-batch.
    """
    return latest_state(
        drop_null_ids(log), value_cols or value_columns(log.schema)
    ).drop(POSITIONS)


def latest_state(
    log: DataFrame,
    value_cols: Sequence[str],
    keys: Sequence[str] = (SENSOR_ID,),
    tallies: Aggregations | None = None,
) -> DataFrame:
    """Return one state per key, with the keys, the latest values, the ``tallies`` aggregates and ``_positions``."""
    if not (value_cols and _can_hash_aggregate(log, value_cols)):
        return _aggregate_latest(log, keys, value_cols, _record_position, tallies)
    offsets = {name: _record_position(name)[0] for name in value_cols}
    reduced_df = log.groupBy(*keys, PARTITION).agg(
        *(max_by(column(name), offset).alias(name) for name, offset in offsets.items()),
        *(
            F.max(offset).alias(_OFFSET_PREFIX + name)
            for name, offset in offsets.items()
        ),
        *_build_aggregates(tallies),
    )
    return _aggregate_latest(
        reduced_df, keys, value_cols, _reduced_partition_position, tallies
    )


def merge_states(
    states: DataFrame,
    keys: Sequence[str] = (SENSOR_ID,),
    tallies: Aggregations | None = None,
) -> DataFrame:
    """Merge any number of states into one per key."""
    value_cols = (
        states.schema[POSITIONS].dataType.names if POSITIONS in states.columns else []
    )
    return _aggregate_latest(states, keys, value_cols, _state_position, tallies)


def as_baseline_state(states: DataFrame) -> DataFrame:
    """Reset each value's log position to the minimum, so that any record supersedes it."""
    min_position = struct(lit(-(2**63)).alias(OFFSET), lit(-(2**31)).alias(PARTITION))
    value_cols = states.schema[POSITIONS].dataType.names
    return states.withColumn(
        POSITIONS,
        struct(
            *(when(column(c).isNotNull(), min_position).alias(c) for c in value_cols)
        ),
    )


def last_records(log: DataFrame, value_cols: Sequence[str] | None = None) -> DataFrame:
    """Return each sensor's last record, including nulls, for sensor types where a null clears the value."""
    value_cols = value_cols or value_columns(log.schema)
    log = drop_null_ids(log)
    if _can_hash_aggregate(log, value_cols):
        log = log.groupBy(SENSOR_ID, PARTITION).agg(
            F.max(OFFSET).alias(OFFSET),
            *(max_by(column(name), OFFSET).alias(name) for name in value_cols),
        )
    record = struct(PARTITION, OFFSET, *columns(value_cols))
    return (
        log.groupBy(SENSOR_ID)
        .agg(max_by(record, position()).alias("record"))
        .select(SENSOR_ID, "record.*")
    )


def latest_by_event_time(log: DataFrame) -> DataFrame:
    """Return the latest values by event time, with ``differs`` flagging any mismatch with the latest by log position.

    Event time is the sender timestamp, falling back to the append time if it is null or later than the append time.
    """
    value_cols = value_columns(log.schema)
    event_order = struct(least(SENT_AT, APPENDED_AT), *LOG_ORDER)
    by_time = [last_non_null(column(name), event_order) for name in value_cols]
    by_offset = [last_non_null(column(name), position()) for name in value_cols]
    return (
        drop_null_ids(log)
        .groupBy(SENSOR_ID)
        .agg(
            *(value.alias(name) for name, value in zip(value_cols, by_time)),
            any_of(map(differs, by_time, by_offset)).alias("differs"),
        )
    )


def _can_hash_aggregate(log: DataFrame, value_cols: Sequence[str]) -> bool:
    """Return whether to pre-aggregate by log partition, within which the offset alone orders the records.

    Spark can then use hash aggregation for fixed-width values, which is about three times as fast as sorting the whole
    log. Other types need a sort anyway, and a streaming query allows only one aggregation.
    """
    return not log.isStreaming and not any(
        isinstance(log.schema[c].dataType, _VARIABLE_WIDTH) for c in value_cols
    )


def _build_aggregates(tallies: Aggregations | None) -> list[Column]:
    return [
        agg_fn(column(name)).alias(name) for name, agg_fn in (tallies or {}).items()
    ]


def _record_position(name: str) -> tuple[Column, Column]:
    return when(column(name).isNotNull(), col(OFFSET)), col(PARTITION)


def _reduced_partition_position(name: str) -> tuple[Column, Column]:
    return column(_OFFSET_PREFIX + name), col(PARTITION)


def _state_position(name: str) -> tuple[Column, Column]:
    origin = col(POSITIONS)[name]
    return origin[OFFSET], origin[PARTITION]


def _aggregate_latest(
    df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    origin: _PositionGetter,
    tallies: Aggregations | None,
) -> DataFrame:
    if not value_cols:
        return df.groupBy(*keys).agg(*_build_aggregates(tallies))
    is_nested = [isinstance(df.schema[name].dataType, _NESTED) for name in value_cols]
    aggs, values, positions = zip(
        *(
            _latest_value_exprs(name, nested, origin)
            for name, nested in zip(value_cols, is_nested)
        )
    )
    states = df.groupBy(*keys).agg(*aggs, *_build_aggregates(tallies))
    return states.select(
        *keys, *values, *columns(tallies or ()), struct(*positions).alias(POSITIONS)
    )


@lru_cache(maxsize=4_096)
def _latest_value_exprs(
    name: str, is_nested: bool, origin: _PositionGetter
) -> tuple[Column, Column, Column]:
    """Build the aggregate that selects a column's latest entry, plus expressions for its value and position.

    Cached because every batch and lookup needs the same expressions, and building them takes about a hundred JVM calls.
    """
    offset, partition = origin(name)
    entry = struct(
        offset.alias(OFFSET), partition.alias(PARTITION), column(name).alias("value")
    )
    if is_nested:
        latest_entry = max_by(
            entry, when(offset.isNotNull(), struct(offset, partition))
        )
    else:
        latest_entry = F.max(when(offset.isNotNull(), entry))
    return (
        latest_entry.alias(name),
        column(name)["value"].alias(name),
        column(name).dropFields("value").alias(name),
    )
