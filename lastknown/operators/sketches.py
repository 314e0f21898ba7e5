"""Approximate daily metrics for topic sizing and monitoring. Small sketches are shuffled instead of sensor IDs."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    approx_percentile,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    xxhash64,
)

from lastknown.functions.clock import MILLISECOND, elapsed
from lastknown.functions.columns import APPENDED_AT, LOG_ORDER, SENSOR_ID, SENT_AT
from lastknown.operators.lookups import SENSOR_TYPE, union_by_type
from lastknown.operators.projection import drop_null_ids
from lastknown.operators.skew import frequent_items

APPENDED_ON = "appended_on"

# 2**15 HyperLogLog registers give a standard error of 0.6% at 16 KB per sketch.
DISTINCT_SKETCH_BITS = 15

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def _day() -> Column:
    return col(APPENDED_AT).cast("date").alias(APPENDED_ON)


def active_sensors(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Estimate the daily and cumulative distinct sensor counts for each sensor type."""
    activity = union_by_type(
        {
            name: drop_null_ids(log).select(SENSOR_ID, _day())
            for name, log in logs.items()
        }
    )
    cumulative_window = Window.partitionBy(SENSOR_TYPE).orderBy(APPENDED_ON)
    # Hash the IDs because the sketch ignores empty strings, which are valid sensor IDs.
    sketch = hll_sketch_agg(xxhash64(SENSOR_ID), DISTINCT_SKETCH_BITS)
    return (
        activity.groupBy(SENSOR_TYPE, APPENDED_ON)
        .agg(sketch.alias("sketch"))
        .select(
            SENSOR_TYPE,
            APPENDED_ON,
            hll_sketch_estimate("sketch").alias("active_sensors"),
            hll_sketch_estimate(hll_union_agg("sketch").over(cumulative_window)).alias(
                "known_sensors"
            ),
        )
    )


def hot_sensors(log: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find daily heavy hitters: every sensor with at least ``min_share`` of the rows, and none with under half that."""
    return (
        drop_null_ids(log)
        .groupBy(_day())
        .agg(
            count("*").alias("rows"),
            frequent_items(col(SENSOR_ID), int(2 / min_share)).alias("top"),
        )
        .select(APPENDED_ON, "rows", inline("top"))
        .filter(col("count") >= 0.75 * min_share * col("rows"))
        .select(
            APPENDED_ON,
            col("item").alias(SENSOR_ID),
            col("count").alias("estimated_rows"),
        )
    )


def delay_quantiles(
    logs: Mapping[str, DataFrame], percentiles: tuple[int, ...] = (50, 95, 99)
) -> DataFrame:
    """Estimate ingestion delay percentiles in ms per sensor type and day, excluding negative delays from clock skew."""
    sent_at = col(SENT_AT)
    appended_at = col(APPENDED_AT)
    delay = elapsed(sent_at, appended_at, MILLISECOND).alias("delay")
    delays = {
        name: log.filter(sent_at <= appended_at).select(*LOG_ORDER, _day(), delay)
        for name, log in logs.items()
    }
    quantiles = approx_percentile(
        "delay", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    return (
        union_by_type({name: df.distinct() for name, df in delays.items()})
        .groupBy(SENSOR_TYPE, APPENDED_ON)
        .agg(
            count("*").alias("records"),
            *(
                quantiles[index].alias(f"p{percentile}_ms")
                for index, percentile in enumerate(percentiles)
            ),
        )
    )
