"""Compact a log without changing the latest-value table derived from it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    inline,
    lit,
    max_by,
    struct,
    transform,
    when,
)

from lastknown.functions.columns import LOG_ORDER, SENSOR_ID, columns, position
from lastknown.operators.projection import drop_null_ids, value_columns


def compact_log(log: DataFrame) -> DataFrame:
    """Keep each sensor's last record and the source records of its latest values, unmodified and deduplicated.

    Uses a single aggregation, so each task discards the superseded records it reads before the shuffle.
    """
    log = drop_null_ids(log)
    record = struct(*columns(log.drop(SENSOR_ID).columns))
    conditions = [
        lit(True),
        *(value.isNotNull() for value in columns(value_columns(log.schema))),
    ]
    latest_records = array(
        *(max_by(record, when(condition, position())) for condition in conditions)
    )

    def get_position(entry: Column) -> Column:
        return struct(*(entry[name].alias(name) for name in LOG_ORDER))

    def is_first_occurrence(entry: Column, i: Column) -> Column:
        return entry.isNotNull() & (
            array_position(transform("_kept", get_position), get_position(entry))
            == i + 1
        )

    return (
        log.groupBy(SENSOR_ID)
        .agg(latest_records.alias("_kept"))
        .select(SENSOR_ID, inline(F.filter("_kept", is_first_occurrence)))
        .select(*columns(log.columns))
    )
