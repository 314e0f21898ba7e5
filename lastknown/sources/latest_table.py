"""Materialized latest-value table for a sensor type."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from lastknown.functions.columns import OFFSET, PARTITION, SENSOR_ID
from lastknown.operators.latest import (
    POSITIONS,
    Aggregations,
    latest_state,
    merge_states,
)
from lastknown.operators.projection import select_id_and_values, drop_null_ids
from lastknown.sources.folders import Folder
from lastknown.sources.tables import Batch, SensorTable

FIRST_BATCH = "_first_batch"
LAST_BATCH = "_last_batch"

# Batch ID assigned to records loaded by a batch job rather than a stream.
BACKFILL_BATCH_ID = -1

_POSITION_SCHEMA = StructType(
    [StructField(OFFSET, LongType()), StructField(PARTITION, IntegerType())]
)


def table_name(sensor_type: str) -> str:
    return f"{sensor_type}_materialized"


class LatestTable:
    """Table with one row per key, holding the latest value of each non-key, non-aggregated column in ``schema``.

    Streams, backfills and archives all write through ``upsert``, in any order. ``store`` holds the full state,
    including each value's log position and the IDs of the first and last batches that updated the row.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType,
        keys: Sequence[str] = (SENSOR_ID,),
        tallies: Aggregations | None = None,
    ):
        self.folder = folder
        self.keys = keys
        self.tallies = {**(tallies or {}), FIRST_BATCH: F.min, LAST_BATCH: F.max}
        self.values = [
            name
            for name in schema.names
            if name not in keys and name not in self.tallies
        ]
        self.schema = StructType(
            [schema[name] for name in (*keys, *self.values, *(tallies or {}))]
        )
        state_schema = (
            StructType([*self.schema])
            .add(FIRST_BATCH, IntegerType())
            .add(LAST_BATCH, IntegerType())
        )
        state_schema.add(
            POSITIONS,
            StructType([StructField(name, _POSITION_SCHEMA) for name in self.values]),
        )
        self.store = SensorTable(
            folder, state_schema, partial(merge_states, keys=keys, tallies=self.tallies)
        )

    @classmethod
    def for_log(
        cls,
        folder: Folder,
        log_df: DataFrame,
        keys: Sequence[str] = (SENSOR_ID,),
        tallies: Aggregations | None = None,
    ) -> LatestTable:
        """Create a table whose schema is derived from the log's ID and value columns."""
        return cls(folder, select_id_and_values(log_df).schema, keys, tallies)

    def upsert(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Atomically insert new sensors and update existing ones."""
        self.store.append(self.states_of(df, batch), batch)

    def states_of(self, df: DataFrame, batch: Batch | None = None) -> DataFrame:
        """Aggregate records into per-key state rows to merge into the table."""
        batch_id = lit(batch.number if batch else BACKFILL_BATCH_ID)
        batch_df = drop_null_ids(df).withColumns(
            {FIRST_BATCH: batch_id, LAST_BATCH: batch_id}
        )
        return latest_state(batch_df, self.values, self.keys, self.tallies)

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later batches."""
        return _drop_metadata_columns(self.store.read())

    def lookup(self, sensor_id: str) -> DataFrame:
        """Return the rows for a single sensor."""
        return _drop_metadata_columns(self.store.read_sensor(sensor_id))

    def lookup_all(self, lookup_df: DataFrame) -> DataFrame:
        """Return the rows for the sensors in the ``sensorID`` column of ``lookup_df``."""
        return _drop_metadata_columns(self.store.read_sensors(lookup_df))


def _drop_metadata_columns(state_df: DataFrame) -> DataFrame:
    return state_df.drop(POSITIONS, FIRST_BATCH, LAST_BATCH)
