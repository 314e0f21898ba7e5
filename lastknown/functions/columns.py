"""Standard log column names and expressions shared by the operators."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    conv,
    lit,
    map_entries,
    max_by,
    md5,
    sort_array,
    struct,
    substring,
    when,
)

SENSOR_ID = "sensorID"
OFFSET = "log_offset"
PARTITION = "log_partition"
APPENDED_AT = "appended_at"
SENT_AT = "sent_at"

LOG_COLUMNS = (PARTITION, OFFSET, APPENDED_AT, SENT_AT)

# Unique key and sort order of the log. On equal offsets, the higher partition counts as later.
LOG_ORDER = (OFFSET, PARTITION)

# Raw messages have these columns instead of a sensor ID and value columns.
TOPIC = "topic"
PAYLOAD = "payload"

# Rejection reason. Null for valid records.
REASON = "reason"


def column(name: str) -> Column:
    """Reference a top-level column by its exact name, even if the name contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def columns(names: Iterable[str]) -> list[Column]:
    return [column(name) for name in names]


def is_sensor_id(name: str) -> bool:
    """Return whether a column or field name matches the sensor ID column, ignoring case."""
    return name.lower() == SENSOR_ID.lower()


def position() -> Column:
    """Return a record's log position as a sortable (offset, partition) struct."""
    return struct(*LOG_ORDER)


def last_non_null(value: Column, order: Column) -> Column:
    """Aggregate to the non-null value with the highest ``order``. NaN counts as non-null."""
    return max_by(value, when(value.isNotNull(), order))


def partition_for_sensor(sensor_id: Column, num_partitions: int) -> Column:
    """Hash a sensor ID to a topic partition, using MD5 so that producers in any language can reproduce it."""
    digest = md5(coalesce(sensor_id, lit("")))
    return (conv(substring(digest, 1, 8), 16, 10).cast("bigint") % num_partitions).cast(
        "int"
    )


def differs(left: Column, right: Column) -> Column:
    """Test for null-safe inequality: null equals null and NaN equals NaN."""
    return ~left.eqNullSafe(right)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, lit(False))


def is_finite(value: Column) -> Column:
    """Return false for both infinities and for NaN, which Spark sorts above infinity. Null input gives null."""
    return F.abs(value) < float("inf")


def sorted_entries(mapping: Column) -> Column:
    """Convert a map to an array of entries sorted by key. Unlike maps, these arrays can be compared."""
    return sort_array(map_entries(mapping))
