"""Incrementally maintained aggregates over a stream's latest values."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, zeroifnull
from pyspark.sql.types import LongType, StructField, StructType

from lastknown.functions.clock import period_start
from lastknown.functions.columns import APPENDED_AT, SENSOR_ID, SENT_AT, column
from lastknown.session import union_by_name
from lastknown.sources.folders import Folder
from lastknown.sources.latest_table import LatestTable
from lastknown.sources.tables import Batch, StoredTable
from lastknown.streaming.runner import StreamingJob

SENSORS = "sensors"


class ClosingValues(StreamingJob):
    """Maintains each sensor's latest values per event-time window, using log time when event time is null.

    A watermark would drop readings that arrive weeks late, and a state store without one would grow unbounded. The
    stored table is the only state here, so a late reading can update a window of any age.
    """

    def __init__(
        self, records: DataFrame, folder: Folder, length: timedelta, period_column: str
    ):
        super().__init__(
            records.withColumn(
                period_column, period_start(coalesce(SENT_AT, APPENDED_AT), length)
            ),
            folder,
        )
        self.table = LatestTable.for_log(
            folder, self.stream, keys=[SENSOR_ID, period_column]
        )

    def _on_batch(self, records: DataFrame, batch: Batch) -> None:
        self.table.upsert(records, batch)


class GroupTotals(StreamingJob):
    """Maintains a ``sensors`` count and integer ``sums`` over the sensors' latest values, grouped by one column.

    Each batch subtracts the affected sensors from their old groups and adds them to their new ones, which avoids
    re-aggregating the rest of the table.
    """

    def __init__(
        self,
        records: DataFrame,
        folder: Folder,
        group_by: str,
        sums: Mapping[str, Column],
    ):
        super().__init__(records, folder)
        self._group = column(group_by)
        self._sums = {SENSORS: lit(1), **sums}
        schema = StructType(
            [
                records.schema[group_by],
                *(StructField(name, LongType()) for name in self._sums),
            ]
        )
        self.table = LatestTable.for_log(folder, records)
        self.totals = StoredTable(folder / "totals", schema)

    def _on_batch(self, records: DataFrame, batch: Batch) -> None:
        store = self.table.store
        if store.has(batch):
            return
        # Commit the table last so a retried batch still reads the old rows.
        staged = store.stage(self.table.states_of(records, batch))
        incoming = store.scan([staged])
        old_states = store.read_sensors(incoming)
        new_states = store.merge(union_by_name([old_states, incoming]))
        totals = (
            union_by_name(
                [
                    self.totals.read(),
                    self._shares(old_states, -1),
                    self._shares(new_states, 1),
                ]
            )
            .groupBy(self._group)
            .agg(*(F.sum(name).alias(name) for name in self._sums))
        )
        self.totals.replace(totals.filter(col(SENSORS) > 0), batch)
        store.add(staged, batch)

    def _shares(self, states: DataFrame, sign: int) -> DataFrame:
        deltas = [
            (zeroifnull(value.cast("bigint")) * sign).alias(name)
            for name, value in self._sums.items()
        ]
        return states.select(self._group, *deltas)
