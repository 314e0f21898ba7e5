"""Arithmetic on ``timestamp_ntz`` values that is independent of the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, window

EPOCH = date(1970, 1, 1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def moment(when: date) -> Column:
    """Convert a date or naive datetime to ``timestamp_ntz``. Plain ``lit`` would apply the system time zone."""
    return lit(when.isoformat()).cast("timestamp_ntz")


def elapsed(start: Column, end: Column, unit: timedelta) -> Column:
    """Return the number of whole units from ``start`` to ``end``."""
    return call_function("div", end - start, lit(unit))


def period_start(timestamp: Column, duration: timedelta) -> Column:
    """Return the start of the tumbling window containing ``timestamp``.

    Selecting this column drops rows with a null timestamp.
    """
    return window(timestamp, f"{duration // MILLISECOND} milliseconds")["start"]


def newest(df: DataFrame, time_column: str) -> Column:
    """Return the maximum of ``time_column`` as a scalar subquery, which avoids a join."""
    return df.agg(F.max(time_column)).scalar()
