"""Parquet tables with atomic, idempotent batch writes.

Plain Parquet directories provide neither guarantee, so each write is staged in a new *segment* directory and becomes
visible only when a small commit file references it. The commit also records the last batch ID of each writing job.
A table supports one writer process at a time and any number of readers.
"""

from __future__ import annotations

import math
import threading
import time
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod
from pyspark.sql.types import StructType

from lastknown.functions.columns import SENSOR_ID, columns
from lastknown.session import create_empty_dataframe, union_by_name
from lastknown.sources.folders import Folder, Journal, ManagedFolder, release

# Small segments are compacted into one when their count exceeds this limit.
MAX_SEGMENTS = 16
FULL_SEGMENT_BYTES = 256 * 2**20

# Retention period for files removed from the table, so that in-flight queries can finish reading them.
READER_GRACE_SECONDS = 6 * 3600

# Maximum number of values in a pushed-down IN filter. A longer list would skip very little data.
MAX_IN_FILTER_VALUES = 1_000


def materialize_to_parquet(
    df: DataFrame, folder: Folder, split_by: Sequence[str] = ()
) -> DataFrame:
    """Write an immutable dataset to a new plain Parquet directory and read it back."""
    df.write.parquet(folder.path, partitionBy=list(split_by))
    return folder.spark.read.schema(df.schema).parquet(folder.path)


def apply_pushdown_filters(
    df: DataFrame, lookup_df: DataFrame, *names: str
) -> DataFrame:
    """Filter each named column to its values in ``lookup_df`` for data skipping, unless there are too many values."""
    for name in names:
        values = [
            value
            for (value,) in lookup_df.select(name)
            .distinct()
            .take(MAX_IN_FILTER_VALUES + 1)
        ]
        if len(values) <= MAX_IN_FILTER_VALUES:
            in_filter = col(name).isin([value for value in values if value is not None])
            df = df.filter(
                in_filter | col(name).isNull() if None in values else in_filter
            )
    return df


class Batch(NamedTuple):
    """Identifier of a streaming job's micro-batch. Spark reuses the batch number on replay."""

    job: str
    number: int


@dataclass(frozen=True)
class Segment:
    """Directory of immutable Parquet files, optionally partitioned into ``days`` or sensor ``buckets``."""

    name: str
    size: int
    days: list[str] = field(default_factory=list)
    buckets: int = 0

    @property
    def pieces(self) -> set[str]:
        """Names of the independently removable parts: the segment itself and each of its date partitions."""
        return {self.name, *(f"{self.name}/{day}" for day in self.days)}


def _get_segment_parts(segments: Sequence[Segment]) -> set[str]:
    return {part for segment in segments for part in segment.pieces}


class StoredTable:
    """Table that supports batch appends and overwrites. A write can store ``notes`` metadata in the same commit."""

    # Maximum rows per Parquet page, the unit that a filtered scan can skip.
    PAGE_ROWS = 20_000

    def __init__(self, folder: Folder, schema: StructType):
        self.folder = folder
        self.schema = schema
        self.on_commit: Callable[[], None] = lambda: None
        self._commits = Journal(folder / "commits", {"segments": [], "batches": {}})
        self._commit_lock = threading.RLock()
        self._written: dict[str, ManagedFolder] = {}
        self._retired: list[tuple[float, ManagedFolder]] = []

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._commits.latest()[0]

    @property
    def notes(self) -> dict:
        return self.snapshot()[1]

    def segments(self) -> list[Segment]:
        return self.snapshot()[0]

    def snapshot(self) -> tuple[list[Segment], dict]:
        """Return the segments and metadata of the latest commit."""
        commit = self._commits.latest()[1]
        return [Segment(**entry) for entry in commit["segments"]], commit.get(
            "notes", {}
        )

    def has(self, batch: Batch | None) -> bool:
        """Return whether the batch has already been committed."""
        return batch is not None and batch.number <= self._commits.latest()[1][
            "batches"
        ].get(batch.job, -1)

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later commits."""
        return self.scan(self.segments())

    def append(
        self, df: DataFrame, batch: Batch | None = None, **notes: object
    ) -> None:
        """Append rows, unless the batch has already been committed."""
        if not self.has(batch):
            self.add(self.stage(df), batch, **notes)

    def replace(
        self, df: DataFrame, batch: Batch | None = None, **notes: object
    ) -> None:
        """Overwrite the entire table, unless the batch has already been committed."""
        if not self.has(batch):
            segment = self.stage(df)
            self._commit(lambda _: [segment], batch, **notes)

    def clean_up(self) -> list[str]:
        """Vacuum unreferenced files. Only call this when there are no active writers or readers of older versions.

        Returns the unreferenced directories written by another process, which their owner can safely delete.
        """
        data_dir = self.folder / "data"
        segments = {segment.name: segment for segment in self.segments()}
        unreferenced = [
            data_dir / name for name in data_dir.names() if name not in segments
        ]
        for name, segment in segments.items():
            partitions = (data_dir / name).names() if segment.days else []
            unreferenced += [
                data_dir / name / part
                for part in partitions
                if part.partition("=")[2] not in segment.days
            ]
        return release(unreferenced)

    def stage(self, df: DataFrame, *split_by: str) -> Segment:
        """Write rows to an uncommitted segment. Use ``scan`` to read it back and ``add`` to commit it."""
        folder = (self.folder / "data").fresh("segment")
        self._written[folder.name] = folder
        extra_partition_cols = [
            name for name in split_by if name not in self.schema.names
        ]
        writer = df.select(*columns(self.schema.names), *extra_partition_cols).write
        writer.option("parquet.page.row.count.limit", self.PAGE_ROWS).parquet(
            folder.path, partitionBy=list(split_by)
        )
        return Segment(folder.name, folder.size())

    def add(
        self, segment: Segment, batch: Batch | None = None, **notes: object
    ) -> None:
        """Commit a staged segment, then run compaction if needed."""
        with self._commit_lock:
            if self.has(batch):
                return
            self._commit(lambda segments: [*segments, segment], batch, **notes)
            if to_compact := self._due_for_folding(self.segments()):
                compacted = self._fold(to_compact)
                self._commit(
                    lambda segments: [
                        compacted,
                        *(seg for seg in segments if seg not in to_compact),
                    ]
                )

    def scan(self, segments: Sequence[Segment]) -> DataFrame:
        """Read the raw stored rows of the given segments."""
        return self._scan(segments, lambda _: lit(True))

    def _scan(
        self, segments: Sequence[Segment], partition_filter: Callable[[Segment], Column]
    ) -> DataFrame:
        def read_segments(*selected: Segment) -> DataFrame:
            paths = [(self.folder / "data" / segment.name).path for segment in selected]
            return self.folder.spark.read.schema(self.schema).parquet(*paths)

        unpartitioned = [seg for seg in segments if not (seg.days or seg.buckets)]
        dfs = [
            read_segments(seg).filter(partition_filter(seg))
            for seg in segments
            if seg not in unpartitioned
        ]
        dfs += [read_segments(*unpartitioned)] if unpartitioned else []
        return union_by_name(
            dfs or [create_empty_dataframe(self.folder.spark, self.schema)]
        ).select(*columns(self.schema.names))

    def _due_for_folding(self, segments: list[Segment]) -> list[Segment]:
        small_segments = [
            segment for segment in segments if segment.size < FULL_SEGMENT_BYTES
        ]
        return small_segments if len(small_segments) > MAX_SEGMENTS else []

    def _fold(self, segments: Sequence[Segment]) -> Segment:
        return self.stage(self.scan(segments).hint("rebalance"))

    def _commit(
        self,
        update_segments: Callable[[list[Segment]], list[Segment]],
        batch: Batch | None = None,
        **notes: object,
    ) -> None:
        with self._commit_lock:
            version, last_commit = self._commits.latest()
            old_segments = self.segments()
            new_segments = update_segments(old_segments)
            metadata = {
                "batches": last_commit["batches"] | (dict([batch]) if batch else {}),
                "notes": self.notes | notes,
            }
            self._commits.publish(
                version + 1, {"segments": list(map(asdict, new_segments)), **metadata}
            )
            self.on_commit()
            self._retire(
                _get_segment_parts(old_segments) - _get_segment_parts(new_segments)
            )

    def _retire(self, names: set[str]) -> None:
        """Queue removed parts for deletion if this instance wrote them, and delete any past the retention period."""
        now = time.monotonic()
        self._retired += [
            (now, self._written.pop(name)) for name in names if name in self._written
        ]
        while self._retired and self._retired[0][0] + READER_GRACE_SECONDS <= now:
            self._retired.pop(0)[1].remove()


class DailyTable(StoredTable):
    """Date-partitioned table that can overwrite individual partitions without rewriting the others."""

    def __init__(self, folder: Folder, schema: StructType, date_col: str):
        super().__init__(folder, schema)
        self.day = date_col

    def replace_days(
        self, df: DataFrame, first: date = date.min, last: date = date.max
    ) -> None:
        """Overwrite all partitions from ``first`` to ``last`` inclusive. Every row must fall within that range."""
        staged = self.stage(df)
        if out_of_range := _exclude_date_range([staged], first, last):
            raise ValueError(
                f"the days {out_of_range[0].days} do not lie from {first} to {last}"
            )
        self._commit(
            lambda segments: [
                seg
                for seg in [*_exclude_date_range(segments, first, last), staged]
                if seg.days
            ]
        )

    @property
    def dropped_until(self) -> date:
        """The latest partition date removed by ``drop_days``."""
        return date.fromisoformat(self.notes.get("dropped_until", date.min.isoformat()))

    def drop_days(self, last: date) -> None:
        """Drop all partitions up to and including ``last`` without reading them."""
        if expired_days := [
            day
            for segment in self.segments()
            for day in segment.days
            if day <= last.isoformat()
        ]:
            cutoff = max(*expired_days, self.dropped_until.isoformat())
            self._commit(
                lambda segments: _exclude_date_range(segments, date.min, last),
                dropped_until=cutoff,
            )

    def stage(self, df: DataFrame, *split_by: str) -> Segment:
        segment = super().stage(df, self.day, *split_by)
        partitions_by_day = {
            part.name.partition("=")[2]: part
            for part in self._written[segment.name].parts()
        }
        self._written |= {
            f"{segment.name}/{day}": part for day, part in partitions_by_day.items()
        }
        return replace(segment, days=list(partitions_by_day))

    def scan(self, segments: Sequence[Segment]) -> DataFrame:
        return self._scan(
            segments, lambda segment: col(self.day).cast("string").isin(segment.days)
        )


def _exclude_date_range(
    segments: Sequence[Segment], first: date, last: date
) -> list[Segment]:
    def get_days_outside_range(segment: Segment) -> list[str]:
        return [
            day for day in segment.days if not first <= date.fromisoformat(day) <= last
        ]

    return [
        replace(segment, days=days)
        for segment in segments
        if (days := get_days_outside_range(segment))
    ]


class SensorTable(StoredTable):
    """Merge-on-read table of sensor rows. Updates are appended, so write cost is proportional to batch size.

    ``merge`` combines rows from multiple segments into the current state, regardless of order. Each appended DataFrame
    must already be merged. Large segments are bucketed by sensor ID, so a point lookup reads one bucket from each.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType,
        merge: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(folder, schema)
        self.merge = merge
        self._last_size = 0

    def read(self, segments: Sequence[Segment] | None = None) -> DataFrame:
        """Return the merged rows of the current snapshot, or of the snapshot defined by ``segments``."""
        segments = self.segments() if segments is None else segments
        return self._merged(self.scan(segments), segments)

    def read_sensor(self, sensor_id: str) -> DataFrame:
        """Return the rows for a single sensor. The ID is matched literally, including any quotes or wildcards."""
        id_literal = lit(sensor_id).cast("string")
        segments = self.segments()
        df = self._scan(
            segments,
            lambda segment: col("sensor_bucket")
            == _bucket_id(id_literal, segment.buckets),
        )
        return self._merged(df.filter(col(SENSOR_ID) == id_literal), segments)

    def read_sensors(self, lookup_df: DataFrame) -> DataFrame:
        """Return the rows for the sensors in ``lookup_df``, pruning buckets and filtering rows before the merge."""
        segments = self.segments()
        sensor_ids_df = lookup_df.select(SENSOR_ID).distinct()

        def build_bucket_filter(segment: Segment) -> Column:
            buckets = sensor_ids_df.select(
                _bucket_id(col(SENSOR_ID), segment.buckets)
            ).distinct()
            return col("sensor_bucket").isin(
                [bucket for (bucket,) in buckets.collect()]
            )

        return self._merged(
            self._scan(segments, build_bucket_filter).join(sensor_ids_df, SENSOR_ID),
            segments,
        )

    def stage(self, df: DataFrame, *split_by: str) -> Segment:
        """Stage rows, bucketing them if the previous batch was large, since backlog batches are similar in size."""
        segment = self._stage_for_size(self._last_size, df, *split_by)
        self._last_size = segment.size
        return segment

    def _merged(self, df: DataFrame, segments: Sequence[Segment]) -> DataFrame:
        return self.merge(df) if len(segments) > 1 else df

    def _due_for_folding(self, segments: list[Segment]) -> list[Segment]:
        """Select segments for size-tiered compaction, so that small batches never trigger a full table rewrite."""
        if len(segments) <= MAX_SEGMENTS:
            return [
                seg
                for seg in segments
                if seg.size > FULL_SEGMENT_BYTES * max(seg.buckets, 1)
            ]
        to_compact: list[Segment] = []
        for segment in sorted(segments, key=lambda seg: seg.size):
            if len(to_compact) < 2 or segment.size <= 2 * sum(
                seg.size for seg in to_compact
            ):
                to_compact.append(segment)
        return to_compact

    def _fold(self, segments: Sequence[Segment]) -> Segment:
        return self._stage_for_size(
            sum(seg.size for seg in segments),
            self._merged(self.scan(segments), segments),
        )

    def _stage_for_size(self, size: int, df: DataFrame, *split_by: str) -> Segment:
        if size <= FULL_SEGMENT_BYTES:
            return super().stage(df, *split_by)
        buckets = math.ceil(4 * size / FULL_SEGMENT_BYTES)
        # Rebalancing splits a bucket across multiple tasks if the data is much larger than the ``size`` estimate.
        rebalanced_df = df.hint("rebalance", buckets, SENSOR_ID)
        bucketed_df = rebalanced_df.withColumn(
            "sensor_bucket", _bucket_id(col(SENSOR_ID), buckets)
        )
        segment = super().stage(
            bucketed_df.sortWithinPartitions("sensor_bucket", SENSOR_ID),
            "sensor_bucket",
            *split_by,
        )
        # An empty write creates no bucket directories, so there is no partition column for a scan to filter on.
        return (
            replace(segment, buckets=buckets)
            if self._written[segment.name].names()
            else segment
        )


def _bucket_id(sensor_id: Column, buckets: int) -> Column:
    """Compute the bucket ID with Spark's hash partitioning formula, so that each task writes one bucket."""
    return pmod(F.hash(sensor_id), lit(buckets))
