"""A stored changelog with one change per record. Older changes can be compacted into a snapshot."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import BooleanType, DateType, StructType

from lastknown.functions.columns import APPENDED_AT, OFFSET, PARTITION, SENSOR_ID
from lastknown.operators.history import change_history
from lastknown.operators.latest import last_records
from lastknown.operators.projection import value_columns
from lastknown.sources.folders import Folder
from lastknown.sources.tables import DailyTable

IN_SNAPSHOT = "in_snapshot"
_CHANGED_ON = "changed_on"


class ChangeTable:
    """A changelog partitioned by record date, so compaction neither reads nor rewrites recent changes."""

    def __init__(self, folder: Folder, log_schema: StructType):
        self._values = value_columns(log_schema)
        schema = StructType(
            [log_schema[name] for name in (PARTITION, OFFSET, SENSOR_ID, *self._values)]
        )
        self.store = DailyTable(
            folder,
            schema.add(IN_SNAPSHOT, BooleanType()).add(_CHANGED_ON, DateType()),
            _CHANGED_ON,
        )

    def read(self) -> DataFrame:
        return self.store.read().drop(_CHANGED_ON)

    def rebuild(self, log_df: DataFrame) -> None:
        """Overwrite the changelog with the full change history of a log."""
        metadata_cols = {
            IN_SNAPSHOT: lit(False),
            _CHANGED_ON: col(APPENDED_AT).cast("date"),
        }
        self.store.replace_days(change_history(log_df).withColumns(metadata_cols))

    def compact(self, cutoff_date: date) -> None:
        """Compact changes before ``cutoff_date`` to the latest per sensor. A sensor's current row is always retained."""
        snapshot_date = cutoff_date - timedelta(days=1)
        snapshot_df = last_records(
            self.store.read().filter(col(_CHANGED_ON) <= snapshot_date), self._values
        )
        metadata_cols = {IN_SNAPSHOT: lit(True), _CHANGED_ON: lit(snapshot_date)}
        self.store.replace_days(
            snapshot_df.withColumns(metadata_cols), last=snapshot_date
        )
