"""Sessionization: group a sensor's records into sessions, split wherever inactivity exceeds a given gap.

Spark's session windows send all of a sensor's records to one task. Here the records are first pre-aggregated into
time buckets as long as the gap, so no bucket spans two sessions. A task's rows per sensor are then bounded by the
time range, regardless of record volume. As with states, the result of merging sessions is independent of order.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lead, lit

from lastknown.functions.clock import period_start
from lastknown.functions.columns import SENSOR_ID
from lastknown.operators.latest import Aggregations, latest_state, merge_states

STARTED_AT = "started_at"
ENDED_AT = "ended_at"
SESSION_BOUNDS: Aggregations = {STARTED_AT: F.min, ENDED_AT: F.max}


def build_partial_sessions(
    log: DataFrame,
    time_col: str,
    gap: timedelta,
    values: Sequence[str] = (),
    tallies: Aggregations | None = None,
) -> DataFrame:
    """Build one partial session per sensor and time bucket, with its start, end, latest values and aggregates."""
    bucketed = log.withColumns(
        {
            STARTED_AT: col(time_col),
            ENDED_AT: col(time_col),
            "_period": period_start(col(time_col), gap),
        }
    )
    return latest_state(
        bucketed, values, [SENSOR_ID, "_period"], {**SESSION_BOUNDS, **(tallies or {})}
    ).drop("_period")


def join_spells(
    spells: DataFrame, gap: timedelta, tallies: Aggregations | None = None
) -> DataFrame:
    """Merge each sensor's sessions that overlap or are at most ``gap`` apart."""
    is_new_session = col(STARTED_AT) > _active_until() + lit(gap)
    numbered = spells.withColumn("_opens", is_new_session).withColumn(
        "_spell", count_if("_opens").over(_sensor_time_window())
    )
    return merge_states(
        numbered, [SENSOR_ID, "_spell"], {**SESSION_BOUNDS, **(tallies or {})}
    ).drop("_spell")


def find_inactivity_gaps(spells: DataFrame, gap: timedelta, now: Column) -> DataFrame:
    """Find inactive periods longer than ``gap``, from ``silent_since`` to ``resumed_at`` (or ``now`` if null)."""
    return spells.select(
        SENSOR_ID,
        _active_until(Window.currentRow).alias("silent_since"),
        lead(STARTED_AT).over(_sensor_time_window()).alias("resumed_at"),
    ).filter(coalesce("resumed_at", now) > col("silent_since") + lit(gap))


def _sensor_time_window() -> WindowSpec:
    return Window.partitionBy(SENSOR_ID).orderBy(STARTED_AT)


def _active_until(frame_end: int = -1) -> Column:
    return F.max(ENDED_AT).over(
        _sensor_time_window().rowsBetween(Window.unboundedPreceding, frame_end)
    )
