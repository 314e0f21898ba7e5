"""A latest-value table with a changelog, supporting sensor erasure and retraction of faulty time ranges."""

import threading
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, max_by, struct, to_json
from pyspark.sql.types import BooleanType, StructField, StructType

from lastknown.functions.clock import moment
from lastknown.functions.columns import APPENDED_AT, SENSOR_ID, any_of, columns, differs
from lastknown.operators.latest import as_baseline_state
from lastknown.operators.schemas import ID_ONLY_SCHEMA
from lastknown.session import union_by_name
from lastknown.sources.feeds import ENTRY, Feed
from lastknown.sources.folders import Folder, Journal
from lastknown.sources.latest_table import LatestTable
from lastknown.sources.tables import Batch, StoredTable

IS_DELETED = "_is_deleted"


class Exclusions:
    """Erased sensors and retracted periods of a sensor type, stored separately so they survive a table rebuild."""

    def __init__(self, folder: Folder):
        self._sensors = StoredTable(folder / "sensors", ID_ONLY_SCHEMA)
        self._periods = Journal(folder / "periods", [])

    def add_sensors(self, sensors: DataFrame) -> None:
        new_ids = self.without_erased(sensors.select(SENSOR_ID).dropna().distinct())
        if not new_ids.isEmpty():
            self._sensors.append(new_ids)

    def add_period(self, start: date, end: date) -> None:
        version, periods = self._periods.latest()
        if (period := [start.isoformat(), end.isoformat()]) not in periods:
            self._periods.publish(version + 1, [*periods, period])

    def holds_erased(self, df: DataFrame) -> bool:
        return not df.join(self._sensors.read(), SENSOR_ID, "left_semi").isEmpty()

    def without_erased(self, df: DataFrame) -> DataFrame:
        return (
            df.join(self._sensors.read(), SENSOR_ID, "left_anti")
            if self._sensors.version
            else df
        )

    def is_retracted(self) -> Column:
        periods = (
            [moment(datetime.fromisoformat(time)) for time in period]
            for period in self._periods.latest()[1]
        )
        return any_of(
            (col(APPENDED_AT) >= start) & (col(APPENDED_AT) < end)
            for start, end in periods
        )

    def purge(self, feed: Feed) -> list[str]:
        """Rewrite a feed without the erased sensors. Return the stale folders that only their writer may delete."""
        if self.holds_erased(feed.read()):
            feed.rewrite(self.without_erased(feed.read()))
        return feed.clean_up()


class TypeTable(LatestTable):
    """A latest-value table that publishes the full row of each affected sensor to ``changelog`` on every write."""

    def __init__(self, folder: Folder, schema: StructType, exclusions: Exclusions):
        super().__init__(folder, schema)
        self.exclusions = exclusions
        self.changelog = Feed(
            folder / "changelog",
            StructType([*self.schema, StructField(IS_DELETED, BooleanType())]),
        )
        self.write_lock = threading.RLock()

    def upsert(self, records: DataFrame, batch: Batch | None = None) -> None:
        with self.write_lock:
            if self.changelog.has(batch):
                return
            states = self.states_of(
                records.filter(~self.exclusions.is_retracted()), batch
            )
            staged = self.store.stage(self.exclusions.without_erased(states))
            is_first_write = not self.store.segments()
            # Commit the changelog last so it never publishes a row that is not yet in the table.
            self.store.add(staged, batch)
            upserted_rows = (
                self.read()
                if is_first_write
                else self.lookup_all(self.store.scan([staged]))
            )
            self.changelog.append(
                upserted_rows.withColumn(IS_DELETED, lit(False)), batch
            )

    def last_changes(self) -> DataFrame:
        """Reconstruct the table from each sensor's latest changelog entry, excluding deleted sensors."""
        return self._last_entries().filter(~col(IS_DELETED)).drop(ENTRY, IS_DELETED)

    def compact_changelog(self) -> list[str]:
        """Keep only each sensor's latest change. Lagging subscribers skip earlier changes but still converge.

        Return the stale folders that only their writer may delete.
        """
        with self.write_lock:
            self.changelog.rewrite(self._last_entries())
            return self.changelog.clean_up()

    def erase(self, sensors: DataFrame) -> list[str]:
        """Hard-delete sensors from the table and changelog files, and exclude them from future writes.

        Invalidates previously read DataFrames. Return the stale folders that only their writer may delete.
        """
        with self.write_lock:
            self.exclusions.add_sensors(sensors)
            if self.exclusions.holds_erased(self.store.scan(self.store.segments())):
                self.store.replace(self.exclusions.without_erased(self.store.read()))
            return [*self.store.clean_up(), *self.exclusions.purge(self.changelog)]

    def retract(self, log: DataFrame, start: date, end: date) -> None:
        """Retract the records appended in ``[start, end)`` and exclude them from future writes.

        Affected sensors are recomputed from ``log``. Updated and deleted rows are published to the changelog.
        """
        with self.write_lock:
            self.exclusions.add_period(start, end)
            is_retracted = self.exclusions.is_retracted()
            before = self.store.scan(
                [self.store.stage(self.store.read_sensors(log.filter(is_retracted)))]
            )
            recomputed = self.states_of(log.filter(~is_retracted)).join(
                before, SENSOR_ID, "left_semi"
            )
            after = self.store.scan([self.store.stage(recomputed)])
            # Compare values as JSON because they may contain maps, which Spark cannot compare directly.
            values_json = to_json(struct(*columns(self.values)))
            old_values = before.select(SENSOR_ID, values_json.alias("_before"))
            joined = old_values.join(
                after.withColumn("_after", values_json), SENSOR_ID, "left"
            )
            corrections = joined.filter(differs(col("_before"), col("_after")))
            # Commit the table last so a retry after a failure still finds the rows to correct.
            if not corrections.isEmpty():
                self.changelog.append(
                    corrections.withColumn(IS_DELETED, col("_after").isNull())
                )
            self.store.replace(
                union_by_name(
                    [self.store.read().join(before, SENSOR_ID, "left_anti"), after]
                )
            )

    def yield_to(self, job: str) -> None:
        """Give a new job's records precedence over existing values, regardless of offset. Applied once per job."""
        with self.write_lock:
            if self.store.notes.get("yielded_to") != job:
                self.store.replace(as_baseline_state(self.store.read()), yielded_to=job)

    def _last_entries(self) -> DataFrame:
        by_sensor = self.changelog.read().groupBy(SENSOR_ID)
        return by_sensor.agg(max_by(struct("*"), ENTRY).alias("change")).select(
            "change.*"
        )
