"""Validation rules and summaries for sensor types that report latitude, longitude and altitude."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, floor, when

from lastknown.functions.columns import SENSOR_ID, any_of, columns, differs, is_finite
from lastknown.functions.sphere import great_circle_m, is_valid_position
from lastknown.operators.latest import latest_by_offset
from lastknown.operators.nearest import (
    DISTANCE,
    LATITUDE,
    LONGITUDE,
    filter_valid_positions,
)

ALTITUDE = "altitude"


def invalid_position_reason() -> Column:
    """Return the reason a position reading is invalid, or null if it is valid. Null coordinates are allowed."""
    return (
        when(col(SENSOR_ID).isNull(), "null_id")
        .when(
            any_of(~is_finite(col(name)) for name in (LATITUDE, LONGITUDE, ALTITUDE)),
            "not_finite",
        )
        .when(F.abs(LATITUDE) > 90, "latitude_out_of_range")
        .when(F.abs(LONGITUDE) > 180, "longitude_out_of_range")
    )


def find_mixed_positions(log: DataFrame) -> DataFrame:
    """Return sensors whose current position mixes coordinates from different readings, with their last complete fix.

    Latest values are tracked per column, so a reading with only one coordinate is paired with an older value of the
    other. ``distance_m`` is the distance from that position to the fix, if both are valid.
    """
    latitude = col(LATITUDE)
    longitude = col(LONGITUDE)
    is_complete = latitude.isNotNull() & longitude.isNotNull()
    fix_cols = {
        "fix_latitude": when(is_complete, latitude),
        "fix_longitude": when(is_complete, longitude),
    }
    fix_latitude, fix_longitude = columns(fix_cols)
    both_valid = is_valid_position(latitude, longitude) & is_valid_position(
        fix_latitude, fix_longitude
    )
    return (
        latest_by_offset(log.withColumns(fix_cols), [LATITUDE, LONGITUDE, *fix_cols])
        .filter(
            is_complete
            & (differs(latitude, fix_latitude) | differs(longitude, fix_longitude))
        )
        .withColumn(
            DISTANCE,
            when(
                both_valid,
                great_circle_m(latitude, longitude, fix_latitude, fix_longitude),
            ),
        )
    )


def grid_counts(table: DataFrame) -> DataFrame:
    """Aggregate a latest-value table by one-degree cell: drone count, airborne count and mean airborne altitude."""
    altitude = col(ALTITUDE)
    airborne_altitude = when(is_finite(altitude) & (altitude > 0), altitude)
    return (
        filter_valid_positions(table)
        .groupBy(
            *(
                floor(name).cast("int").alias(f"cell_{name}")
                for name in (LATITUDE, LONGITUDE)
            )
        )
        .agg(
            count("*").alias("drones"),
            count(airborne_altitude).alias("airborne"),
            avg(airborne_altitude).alias("mean_altitude"),
        )
    )
