"""Jobs that track sensor activity: flight sessionization, inactivity alerts, and latest-value tables with a TTL.

The clock is log time: the maximum ``appended_at`` seen across all records. Replaying historical data therefore gives
the same results as the live job. Batches may arrive out of order, as when a large backlog is processed file by file.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.types import StructType

from lastknown.errors import LateRecordError
from lastknown.functions.clock import DAY, moment
from lastknown.functions.columns import (
    APPENDED_AT,
    SENSOR_ID,
    SENT_AT,
    columns,
    differs,
    is_finite,
)
from lastknown.operators.fleet import ALTITUDE
from lastknown.operators.latest import merge_states
from lastknown.operators.nearest import LATITUDE, LONGITUDE
from lastknown.operators.projection import (
    drop_exact_duplicates,
    drop_null_ids,
    value_columns,
)
from lastknown.operators.spells import (
    ENDED_AT,
    SESSION_BOUNDS,
    STARTED_AT,
    join_spells,
    find_inactivity_gaps,
    build_partial_sessions,
)
from lastknown.session import cached, create_empty_dataframe, union_by_name
from lastknown.sources.folders import Folder
from lastknown.sources.seen import OffsetSet
from lastknown.sources.tables import (
    Batch,
    DailyTable,
    Segment,
    SensorTable,
    StoredTable,
)
from lastknown.streaming.runner import StreamingJob

_ENDED_ON = "ended_on"


class Flights(StreamingJob):
    """Sessionizes each drone's records into flights by event time, splitting on inactivity longer than ``gap``.

    Each batch stores partial flights, which are merged on read. Unlike with a watermarked session window, an
    arbitrarily late record is still counted and can merge two flights.
    """

    TALLIES = {"records": F.sum, "peak_altitude": F.max}

    def __init__(self, records: DataFrame, folder: Folder, gap: timedelta):
        super().__init__(
            drop_null_ids(records).filter(col(SENT_AT).isNotNull()), folder
        )
        self._gap = gap
        self._join = partial(join_spells, gap=gap, tallies=self.TALLIES)
        schema = self._flights_of(
            create_empty_dataframe(folder.spark, self.stream.schema)
        ).schema
        self._table = SensorTable(folder, schema, self._join)
        self._counted = OffsetSet(folder / "counted_offsets")

    def read(self) -> DataFrame:
        return self._table.read().select(
            SENSOR_ID, *SESSION_BOUNDS, *self.TALLIES, LATITUDE, LONGITUDE
        )

    def _on_batch(self, records: DataFrame, batch: Batch) -> None:
        if not self._counted.has(batch):
            # Commit the offsets last so a retried batch treats the same records as new.
            self._table.append(
                self._flights_of(self._counted.unseen(drop_exact_duplicates(records))),
                batch,
            )
            self._counted.append(self._counted.words_of(records), batch)

    def _flights_of(self, records: DataFrame) -> DataFrame:
        altitude = col(ALTITUDE)
        metrics = records.withColumns(
            {"records": lit(1), "peak_altitude": when(is_finite(altitude), altitude)}
        )
        return self._join(
            build_partial_sessions(
                metrics, SENT_AT, self._gap, [LATITUDE, LONGITUDE], self.TALLIES
            )
        )


class _AlertTable(SensorTable):
    """Late records only shorten a gap, so the earliest ``resumed_at`` is kept. A zero-length gap retracts an alert."""

    KEY = (SENSOR_ID, "silent_since")

    def __init__(self, folder: Folder):
        schema = StructType.fromDDL(
            f"{SENSOR_ID} string, silent_since timestamp_ntz, resumed_at timestamp_ntz"
        )
        super().__init__(
            folder,
            schema,
            partial(merge_states, keys=self.KEY, tallies={"resumed_at": F.min}),
        )

    def read(self, segments: Sequence[Segment] | None = None) -> DataFrame:
        return (
            super()
            .read(segments)
            .filter(differs(col("resumed_at"), col("silent_since")))
        )

    def revise(
        self, old_alerts: DataFrame, new_alerts: DataFrame, batch: Batch
    ) -> None:
        """Append the differences between ``old_alerts`` and ``new_alerts`` for a set of sensors."""
        before = old_alerts.select(*self.KEY, struct("resumed_at").alias("was"))
        after = new_alerts.select(*self.KEY, struct("resumed_at").alias("now"))
        changed = before.join(after, list(self.KEY), "full").filter(
            differs(col("was"), col("now"))
        )
        resumed_at = when(col("now").isNull(), col("silent_since")).otherwise(
            col("now.resumed_at")
        )
        self.append(changed.withColumn("resumed_at", resumed_at), batch)


class _LastSeenTable(DailyTable):
    """Last-seen timestamps of the sensors that have not yet timed out."""

    def __init__(self, folder: Folder):
        schema = StructType.fromDDL(
            f"{SENSOR_ID} string, {ENDED_AT} timestamp_ntz, {_ENDED_ON} date"
        )
        super().__init__(folder, schema, _ENDED_ON)

    def _fold(self, segments: Sequence[Segment]) -> Segment:
        return self.stage(_with_end_date(_get_last_seen(self.scan(segments))))


class SilenceAlerts(StreamingJob):
    """Emits an alert when a sensor has been inactive for longer than ``timeout``, measured in log time.

    ``resumed_at`` is null until the sensor reports again. Activity sessions are stored per sensor, so a late record
    shortens, splits or retracts the alerts it overlaps. A batch reads only the sessions of its own sensors and the
    list of sensors seen within the last ``timeout``. Neither grows with the history.
    """

    def __init__(self, records: DataFrame, folder: Folder, timeout: timedelta):
        super().__init__(records.select(SENSOR_ID, APPENDED_AT), folder)
        self._patience = timeout
        schema = StructType.fromDDL(
            f"{SENSOR_ID} string, {STARTED_AT} timestamp_ntz, {ENDED_AT} timestamp_ntz"
        )
        self.alerts = _AlertTable(folder)
        self._spells = SensorTable(
            folder / "spells", schema, partial(join_spells, gap=timeout)
        )
        self._watched = _LastSeenTable(folder / "watched")

    def _on_batch(self, records: DataFrame, batch: Batch) -> None:
        if (
            self._spells.has(batch)
            or (max_time := records.agg(F.max(APPENDED_AT)).first()[0]) is None
        ):
            return
        previous_time = _get_metadata_timestamp(self._spells, "clock") or max_time
        now = max(previous_time, max_time)
        staged = self._spells.stage(
            self._spells.merge(
                build_partial_sessions(
                    drop_null_ids(records), APPENDED_AT, self._patience
                )
            )
        )
        incoming = self._spells.scan([staged])
        is_timed_out = col(ENDED_AT) < moment(now - self._patience)
        timed_out = _get_last_seen(
            _read_sessions_ended_since(self._watched, previous_time - self._patience)
        ).filter(is_timed_out)
        newly_inactive = timed_out.join(incoming, SENSOR_ID, "left_anti").withColumn(
            STARTED_AT, col(ENDED_AT)
        )
        with cached(
            union_by_name([self._spells.read_sensors(incoming), newly_inactive])
        ) as existing:
            old_alerts = find_inactivity_gaps(
                existing, self._patience, moment(previous_time)
            )
            self.alerts.revise(
                old_alerts,
                find_inactivity_gaps(
                    union_by_name([incoming, existing]), self._patience, moment(now)
                ),
                batch,
            )
        self._watched.append(_with_end_date(incoming.filter(~is_timed_out)), batch)
        # Commit the sessions last so a retried batch treats the same alerts as new.
        self._spells.add(staged, batch, **_serialize_timestamps(clock=now))
        self._watched.drop_days((now - self._patience - DAY).date())


class ExpiringLatestTable(StreamingJob):
    """A latest-value table in which a sensor expires after more than ``ttl`` without a record.

    Reads always exclude expired sensors. Most batches only append their own rows. Whenever log time has advanced by
    ``sweep_every``, a batch evicts expired sensors by rewriting the table, which contains only recent sensors.

    A late record can show that an evicted sensor was still active. Evicted rows are therefore retained by day for
    ``max_delay`` and restored when a late record arrives for their sensor. The job fails if a record needs rows
    that have already been deleted.
    """

    def __init__(
        self,
        records: DataFrame,
        folder: Folder,
        ttl: timedelta,
        sweep_every: timedelta = DAY,
        max_delay: timedelta = 90 * DAY,
    ):
        super().__init__(records, folder)
        self._lifetime = ttl
        self._sweep_every = sweep_every
        self._max_delay = max_delay
        self._values = value_columns(records.schema)
        empty_sessions = self._spells_of(
            create_empty_dataframe(folder.spark, records.schema)
        )
        self.store = SensorTable(
            folder, empty_sessions.schema, partial(join_spells, gap=ttl)
        )
        self._swept = DailyTable(
            folder / "swept", _with_end_date(empty_sessions).schema, _ENDED_ON
        )

    def read(self) -> DataFrame:
        """Return the latest values of the sensors that have not expired."""
        segments, metadata = self.store.snapshot()
        now = datetime.fromisoformat(metadata["clock"]) if segments else datetime.max
        active_sessions = self.store.read(segments).filter(self._is_alive(now))
        return active_sessions.select(
            SENSOR_ID, col(STARTED_AT).alias("alive_since"), *columns(self._values)
        )

    def _on_batch(self, records: DataFrame, batch: Batch) -> None:
        min_time, max_time = records.agg(F.min(APPENDED_AT), F.max(APPENDED_AT)).first()
        if self.store.has(batch) or max_time is None:
            return
        now = max(_get_metadata_timestamp(self.store, "clock") or max_time, max_time)
        next_sweep = _get_metadata_timestamp(
            self.store, "next_sweep"
        ) or min_time + max(self._lifetime, self._sweep_every)
        incoming = self._with_revived(self._spells_of(records), min_time)
        if now <= next_sweep:
            self.store.append(
                self.store.merge(incoming),
                batch,
                **_serialize_timestamps(clock=now, next_sweep=next_sweep),
            )
            return
        metadata = _serialize_timestamps(
            clock=now, swept_at=now, next_sweep=now + self._sweep_every
        )
        with cached(
            self.store.merge(
                union_by_name([incoming, self.store.scan(self.store.segments())])
            )
        ) as sessions:
            self._swept.append(
                _with_end_date(sessions.filter(~self._is_alive(now))), batch
            )
            self.store.replace(sessions.filter(self._is_alive(now)), batch, **metadata)
        self._swept.drop_days((now - self._max_delay - self._lifetime - DAY).date())

    def _with_revived(self, incoming: DataFrame, min_time: datetime) -> DataFrame:
        """Return the incoming sessions plus any evicted sessions they may merge with."""
        swept_at = _get_metadata_timestamp(self.store, "swept_at")
        if swept_at is None or min_time >= swept_at:
            return incoming
        if (min_time - self._lifetime).date() <= self._swept.dropped_until:
            raise LateRecordError(
                f"a record of {min_time} needs expired rows that were deleted; rebuild with a longer max_delay"
            )
        late = incoming.filter(col(STARTED_AT) < moment(swept_at))
        restored = _read_sessions_ended_since(
            self._swept, min_time - self._lifetime
        ).join(late, SENSOR_ID, "left_semi")
        return union_by_name([incoming, restored])

    def _spells_of(self, records: DataFrame) -> DataFrame:
        return build_partial_sessions(
            drop_null_ids(records), APPENDED_AT, self._lifetime, self._values
        )

    def _is_alive(self, now: datetime) -> Column:
        return col(ENDED_AT) >= moment(now - self._lifetime)


def _serialize_timestamps(**timestamps: datetime) -> dict[str, str]:
    return {key: timestamp.isoformat() for key, timestamp in timestamps.items()}


def _get_metadata_timestamp(table: StoredTable, key: str) -> datetime | None:
    return datetime.fromisoformat(table.notes[key]) if key in table.notes else None


def _get_last_seen(sessions: DataFrame) -> DataFrame:
    return sessions.groupBy(SENSOR_ID).agg(F.max(ENDED_AT).alias(ENDED_AT))


def _with_end_date(sessions: DataFrame) -> DataFrame:
    return sessions.withColumn(_ENDED_ON, col(ENDED_AT).cast("date"))


def _read_sessions_ended_since(table: DailyTable, since: datetime) -> DataFrame:
    return (
        table.read()
        .filter((col(_ENDED_ON) >= since.date()) & (col(ENDED_AT) >= moment(since)))
        .drop(_ENDED_ON)
    )
