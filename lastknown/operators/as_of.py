"""Point-in-time (as-of) joins against a sensor log.

A range join on time would pair every query for a sensor with all of its records. Instead, queries and records
are unioned into one timeline, and each query reads the running aggregates at its own row.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, when

from lastknown.functions.columns import (
    APPENDED_AT,
    LOG_ORDER,
    SENSOR_ID,
    column,
    columns,
)
from lastknown.operators.projection import drop_null_ids
from lastknown.operators.timeline import RunningAggregate, Timeline, running_max
from lastknown.session import union_by_name


def running_latest(value: Column) -> RunningAggregate:
    """Track the non-null value with the highest log position so far, in the ``value`` field of a struct."""
    return running_max(
        when(value.isNotNull(), struct(*LOG_ORDER, value.alias("value")))
    )


def as_of_join(
    queries: DataFrame,
    id_cols: Sequence[str],
    timestamp_col: str,
    log: DataFrame,
    aggs: Mapping[str, RunningAggregate],
    sees_same_instant: bool,
) -> DataFrame:
    """Return each distinct query with ``aggs`` computed over its sensor's records appended before the query time.

    ``id_cols`` names the one or two integer columns that uniquely identify a query. If ``sees_same_instant`` is true,
    records appended exactly at the query time are also included.
    """
    # Align queries with the log schema: the timestamp becomes ``appended_at`` and the IDs become the log position.
    aliases = {name: f"_asked_{name}" for name in queries.columns}
    aliases |= {
        SENSOR_ID: SENSOR_ID,
        timestamp_col: APPENDED_AT,
        **dict(zip(id_cols, LOG_ORDER)),
    }
    aligned_queries = queries.select(
        *(column(name).alias(aliases[name]) for name in queries.columns)
    )
    combined_df = union_by_name(
        [
            aligned_queries.withColumn("_goes_last", lit(sees_same_instant)),
            drop_null_ids(log).withColumn("_goes_last", lit(not sees_same_instant)),
        ]
    )
    is_query = col("_goes_last") == sees_same_instant
    record_aggs = {
        name: replace(agg, value=when(~is_query, agg.value))
        for name, agg in aggs.items()
    }
    return (
        Timeline.of(combined_df, [SENSOR_ID], [APPENDED_AT, "_goes_last", *LOG_ORDER])
        .running(record_aggs)
        .rows.filter(is_query)
        .select(
            *(column(aliases[name]).alias(name) for name in queries.columns),
            *columns(aggs),
        )
    )
