"""Batch lookups. Each request has a ``request_id``, a ``requested_at``, a ``sensor_type`` and a sensor ID."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from lastknown.functions.columns import APPENDED_AT, SENSOR_ID, column
from lastknown.operators.as_of import as_of_join, running_latest
from lastknown.operators.projection import drop_null_ids, value_columns
from lastknown.operators.skew import find_hot_keys, salted_join
from lastknown.operators.timeline import running_max
from lastknown.session import union_by_name

REQUEST_ID = "request_id"
REQUESTED_AT = "requested_at"
SENSOR_TYPE = "sensor_type"


def union_by_type(dfs_by_type: Mapping[str, DataFrame]) -> DataFrame:
    """Union the DataFrames of several sensor types, adding ``sensor_type`` as the first column."""
    return union_by_name(
        df.select(lit(name).alias(SENSOR_TYPE), "*") for name, df in dfs_by_type.items()
    )


def answer(
    requests: DataFrame, table: DataFrame, keys: Sequence[str] = (SENSOR_ID,)
) -> DataFrame:
    """Left-join distinct requests to ``table`` and add a ``found`` flag. Hot keys are salted to avoid skew."""
    lookup_df = table.select(lit(True).alias("found"), "*")
    results = salted_join(
        requests.distinct(),
        lookup_df,
        keys,
        [REQUEST_ID],
        "left",
        find_hot_keys(requests, keys),
    )
    return results.withColumn("found", col("found").isNotNull())


def route_requests(requests: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Look up each request in the table for its sensor type. Every request gets an ``outcome``, even if invalid."""
    is_known_type = col(SENSOR_TYPE).isin(*tables)
    outcome = (
        when(col("found"), "found")
        .when(is_known_type, "no_rows")
        .otherwise("unknown_type")
    )
    results = answer(requests, union_by_type(tables), [SENSOR_TYPE, SENSOR_ID])
    return results.withColumn("found", outcome).withColumnRenamed("found", "outcome")


def answer_as_of(requests: DataFrame, log: DataFrame) -> DataFrame:
    """Return each request's point-in-time result. Append time determines visibility; log position, precedence."""
    value_cols = value_columns(log.schema)
    aggs = {
        "found": running_max(lit(True)),
        **{name: running_latest(column(name)) for name in value_cols},
    }
    results = as_of_join(
        requests, [REQUEST_ID], REQUESTED_AT, log, aggs, sees_same_instant=True
    )
    latest_values = {name: column(name)["value"] for name in value_cols}
    return results.withColumns({"found": col("found").isNotNull(), **latest_values})


def hit_rates(requests: DataFrame, logs: Mapping[str, DataFrame]) -> DataFrame:
    """Count hits, requests made before the sensor's first record, and requests for unknown IDs, per type and day."""
    keys = [SENSOR_TYPE, SENSOR_ID]
    records = union_by_type(
        {
            name: drop_null_ids(log).select(SENSOR_ID, APPENDED_AT)
            for name, log in logs.items()
        }
    )
    first_seen = records.groupBy(*keys).agg(F.min(APPENDED_AT).alias("first_seen"))
    return (
        answer(requests.filter(col(SENSOR_TYPE).isin(*logs)), first_seen, keys)
        .groupBy(SENSOR_TYPE, col(REQUESTED_AT).cast("date").alias("requested_on"))
        .agg(
            count("*").alias("requests"),
            count_if(col("first_seen") <= col(REQUESTED_AT)).alias("hits"),
            count_if(col("first_seen") > col(REQUESTED_AT)).alias("too_early"),
            count_if(~col("found")).alias("unknown_ids"),
        )
    )
