"""Skew-resistant running aggregates over the ordered rows of each key.

A window partitioned by sensor sends all rows of a hot sensor to a single task. A ``Timeline`` detects skewed keys by
sampling and splits each into *ranges* of consecutive rows. The window runs per range, and its result is then merged
with the aggregates of the preceding ranges. Sampling affects only the partitioning, never the result.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    broadcast,
    coalesce,
    collect_list,
    collect_set,
    count,
    explode,
    get,
    greatest,
    lag,
    last,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from lastknown.functions.columns import (
    LOG_ORDER,
    SENSOR_ID,
    any_of,
    differs,
    last_non_null,
)
from lastknown.operators.projection import drop_exact_duplicates, drop_null_ids
from lastknown.session import get_shuffle_partitions

# Within these limits a range is a small fraction of a task's rows, so hash partitioning distributes the ranges evenly.
MIN_STRETCH_ROWS = 25_000
MAX_STRETCH_ROWS = 1_000_000
RANGES_PER_TASK = 16
SAMPLES_PER_RANGE = 16

# Caps the sample and broadcast sizes. Ranges may exceed their usual size to keep their count within this limit.
MAX_RANGES = 200_000

# Each row's binary search covers fewer than 2**PAGE_BITS boundaries at a time.
PAGE_BITS = 9

_IS_BOUNDARY = "_is_cut"
_RANGE_ID = "_stretch"


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate over a timeline. Build one with ``last_known``, ``running_max`` or ``total``.

    ``accumulate`` is the window function applied within a range, ``summarize`` aggregates a whole range given the
    value and the sort key, and ``continue_from`` merges the result within a range with that of the preceding ranges.
    """

    value: Column
    accumulate: Callable[[Column], Column]
    summarize: Callable[[Column, Column], Column]
    continue_from: Callable[[Column, Column], Column]
    ignores_copies: bool = True
    last_row: int = Window.currentRow

    def before(self) -> RunningAggregate:
        """Return the same aggregate with the current row excluded from the window frame."""
        return replace(self, last_row=-1)


def last_known(value: Column) -> RunningAggregate:
    """Build an aggregate that forward-fills the most recent non-null value."""
    return RunningAggregate(
        value, lambda col: last(col, ignorenulls=True), last_non_null, coalesce
    )


def running_max(value: Column) -> RunningAggregate:
    """Build a running maximum."""
    return RunningAggregate(value, F.max, lambda col, _: F.max(col), greatest)


def total(value: Column) -> RunningAggregate:
    """Build a running sum that starts at zero."""

    def add(range_sum: Column, prefix_sum: Column) -> Column:
        return coalesce(range_sum, lit(0)) + coalesce(prefix_sum, lit(0))

    return RunningAggregate(
        value, F.sum, lambda col, _: F.sum(col), add, ignores_copies=False
    )


@dataclass(frozen=True)
class Timeline:
    """Rows in ascending ``order`` per key. Rows with the same key and order values are duplicates and count once."""

    cut_rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    has_copies: bool
    has_cuts: bool
    is_sorted: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        has_copies: bool = True,
    ) -> Timeline:
        """Build a timeline, eagerly counting and sampling the rows to determine the range boundaries."""
        boundaries = _sample_range_boundaries(df, keys, order)
        if boundaries is None:
            return cls(df, keys, order, has_copies, has_cuts=False)
        if has_copies and boundaries.fall_within_copies:
            df = drop_exact_duplicates(df, [*keys, *order])
            has_copies = False
        return cls(
            _assign_range_ids(df, keys, order, boundaries),
            keys,
            order,
            has_copies,
            has_cuts=True,
        )

    @property
    def rows(self) -> DataFrame:
        return self.cut_rows.drop(_IS_BOUNDARY, _RANGE_ID)

    def running(self, aggregates: Mapping[str, RunningAggregate]) -> Timeline:
        """Add or replace one column per aggregate. Chained calls share a single shuffle and sort of the rows."""
        if self.has_copies and not all(
            agg.ignores_copies for agg in aggregates.values()
        ):
            # Deduplicate first so that sums do not double-count.
            return self.running({}).running(aggregates)

        partition_cols = (
            [*self.keys, _IS_BOUNDARY, _RANGE_ID] if self.has_cuts else self.keys
        )
        window = Window.partitionBy(*partition_cols).orderBy(*self.order)
        range_aggs = {
            f"_own_{i}": agg.accumulate(agg.value).over(
                _cumulative_window(window, agg.last_row)
            )
            for i, agg in enumerate(aggregates.values())
        }
        is_new = any_of(
            differs(lag(name).over(window), F.col(name)) for name in self.order
        )
        df = self.cut_rows
        if not self.is_sorted:
            # The window would also shuffle and sort, but only after widening each row with every aggregate's input.
            df = df.repartition(*partition_cols).sortWithinPartitions(
                *partition_cols, *self.order
            )
        df = df.withColumns(
            {**range_aggs, "_is_new": is_new if self.has_copies else lit(True)}
        ).filter("_is_new")

        prefix_cols = [f"_earlier_{i}" for i in range(len(aggregates))]
        if self.has_cuts and aggregates:
            prefix_df = self._totals_before(dict(zip(prefix_cols, aggregates.values())))
            use_broadcast = all(
                _has_fixed_width(prefix_df.schema[name].dataType)
                for name in prefix_cols
            )
            df = _join_range_values(
                df, prefix_df, [*self.keys, _RANGE_ID], use_broadcast
            )
        results = {
            name: agg.continue_from(
                F.col(range_col), F.col(prefix_col) if self.has_cuts else lit(None)
            )
            for (name, agg), range_col, prefix_col in zip(
                aggregates.items(), range_aggs, prefix_cols
            )
        }
        df = df.withColumns(results).drop("_is_new", *range_aggs, *prefix_cols)
        return replace(self, cut_rows=df, has_copies=False, is_sorted=True)

    def _totals_before(self, aggregates: Mapping[str, RunningAggregate]) -> DataFrame:
        """Return one row per range of each split key, with every aggregate computed over the preceding ranges."""
        totals = (
            self.cut_rows.filter(_IS_BOUNDARY)
            .groupBy(*self.keys, _RANGE_ID)
            .agg(
                *(
                    agg.summarize(agg.value, struct(*self.order)).alias(name)
                    for name, agg in aggregates.items()
                )
            )
        )
        window = _cumulative_window(
            Window.partitionBy(*self.keys).orderBy(_RANGE_ID), -1
        )
        return totals.withColumns(
            {
                name: agg.accumulate(F.col(name)).over(window)
                for name, agg in aggregates.items()
            }
        )


def build_ascending_timeline(log: DataFrame) -> Timeline:
    """Build a timeline of each sensor's records, oldest first."""
    return Timeline.of(drop_null_ids(log), [SENSOR_ID], LOG_ORDER)


def build_descending_timeline(log: DataFrame) -> Timeline:
    """Build a timeline of each sensor's records, newest first."""
    reversed_order = {f"_reversed_{name}": bitwise_not(name) for name in LOG_ORDER}
    return Timeline.of(
        drop_null_ids(log).withColumns(reversed_order),
        [SENSOR_ID],
        list(reversed_order),
    )


def _cumulative_window(window: WindowSpec, last_row: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, last_row)


@dataclass(frozen=True)
class _RangeBoundaries:
    by_key: DataFrame
    most_per_key: int
    fall_within_copies: bool


def _sample_range_boundaries(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> _RangeBoundaries | None:
    """Sample range boundaries for each skewed key, collecting them once so that retried tasks use the same ones."""
    row_count = df.count()
    target_rows = row_count / (
        RANGES_PER_TASK * get_shuffle_partitions(df.sparkSession)
    )
    rows_per_range = max(
        MIN_STRETCH_ROWS, min(target_rows, MAX_STRETCH_ROWS), row_count / MAX_RANGES
    )
    if row_count <= rows_per_range:
        return None

    samples_per_range = min(SAMPLES_PER_RANGE, int(rows_per_range))
    boundaries = (
        df.select(*keys, *order)
        .sample(fraction=samples_per_range / rows_per_range, seed=0)
        .withColumn(
            "_rank", row_number().over(Window.partitionBy(*keys).orderBy(*order))
        )
        .filter(F.col("_rank") % samples_per_range == 0)
        .groupBy(*keys)
        .agg(
            sort_array(collect_set(struct(*order))).alias("_cuts"),
            count("*").alias("_drawn"),
        )
        .toArrow()
    )
    if not boundaries.num_rows:
        return None
    distinct_counts = pc.list_value_length(boundaries["_cuts"])
    schema = df.select(*keys, array(struct(*order)).alias("_cuts")).schema
    return _RangeBoundaries(
        by_key=df.sparkSession.createDataFrame(
            boundaries.drop_columns("_drawn"), schema
        ),
        most_per_key=pc.max(distinct_counts).as_py(),
        fall_within_copies=pc.any(
            pc.less(distinct_counts, boundaries["_drawn"])
        ).as_py(),
    )


def _assign_range_ids(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    boundaries: _RangeBoundaries,
) -> DataFrame:
    """Assign each row a range ID by binary search: the number of its key's boundaries at or before the row.

    Wide rows are copied at every step along with their boundary array, so boundaries are joined one page at a time.
    """
    sort_key = struct(*order)
    range_id = F.col(_RANGE_ID)
    position = F.col("_passed")
    bits = boundaries.most_per_key.bit_length()
    df = df.withColumn(_RANGE_ID, lit(0))
    for lowest_bit in reversed(range(0, bits, PAGE_BITS)):
        stride = 1 << lowest_bit
        if bits <= PAGE_BITS:
            df = _join_range_values(df, boundaries.by_key, keys)
        else:
            df = _join_range_values(
                df,
                _build_boundary_pages(boundaries.by_key, keys, stride),
                [*keys, _RANGE_ID],
            )
        df = df.withColumns(
            {
                _IS_BOUNDARY: F.col("_cuts").isNotNull() | (range_id > 0),
                "_passed": lit(0),
            }
        )
        for bit in reversed(range(min(PAGE_BITS, bits - lowest_bit))):
            probe = position + (1 << bit)
            df = df.withColumn(
                "_passed",
                when(get("_cuts", probe - 1) <= sort_key, probe).otherwise(position),
            )
        # The explode is an optimizer barrier: Catalyst would otherwise inline the steps into an exponentially large expression.
        df = df.withColumn(
            _RANGE_ID, explode(array(range_id + position * stride))
        ).drop("_cuts", "_passed")
    return df


def _build_boundary_pages(
    boundaries_df: DataFrame, keys: Sequence[str], stride: int
) -> DataFrame:
    """Group every ``stride``-th boundary into pages, keyed by the range ID from the previous, coarser search pass."""
    ordinal = F.col("_index") + 1
    page_offset = ordinal % (stride << PAGE_BITS)
    return (
        boundaries_df.select(*keys, posexplode("_cuts").alias("_index", "_cut"))
        .filter((ordinal % stride == 0) & (page_offset > 0))
        .groupBy(*keys, (ordinal - page_offset).alias(_RANGE_ID))
        .agg(sort_array(collect_list("_cut")).alias("_cuts"))
    )


def _has_fixed_width(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return all(_has_fixed_width(field.dataType) for field in data_type)
    return not isinstance(data_type, (StringType, BinaryType, ArrayType, MapType))


def _join_range_values(
    df: DataFrame, range_df: DataFrame, keys: Sequence[str], use_broadcast: bool = True
) -> DataFrame:
    """Left join a DataFrame of at most about ``MAX_RANGES`` entries, using null-safe equality on the join keys.

    Entries with strings or arrays have no size bound, so Spark picks their join strategy from runtime statistics.
    """
    key_aliases = {name: f"_attached_{name}" for name in keys}
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in key_aliases.items()
    ]
    right_df = range_df.withColumnsRenamed(key_aliases)
    return df.join(
        broadcast(right_df) if use_broadcast else right_df, conditions, "left"
    ).drop(*key_aliases.values())
