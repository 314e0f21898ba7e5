"""Deduplicate an at-least-once topic into a table of unique readings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lastknown.functions.columns import SENSOR_ID, SENT_AT, columns
from lastknown.operators.projection import value_columns
from lastknown.sources.folders import Folder
from lastknown.sources.seen import DistinctTable
from lastknown.sources.tables import Batch, StoredTable
from lastknown.streaming.runner import StreamingJob


class ReadingDeduplicator(StreamingJob):
    """Deduplicates readings on sensor ID, event time and all value columns, ignoring partition and offset.

    Rows with a null sensor ID or event time cannot be deduplicated, so they are written to ``unidentified`` unchanged.
    """

    def __init__(self, records: DataFrame, folder: Folder):
        super().__init__(records, folder)
        self._identity = [SENSOR_ID, SENT_AT, *value_columns(records.schema)]
        self.table = DistinctTable(
            folder,
            records.select(columns(self._identity)).schema,
            self._identity,
            SENT_AT,
        )
        self.unidentified = StoredTable(folder / "unidentified", records.schema)

    def _on_batch(self, records: DataFrame, batch: Batch) -> None:
        has_dedup_key = col(SENSOR_ID).isNotNull() & col(SENT_AT).isNotNull()
        self.table.append(
            records.filter(has_dedup_key).select(columns(self._identity)), batch
        )
        self.unidentified.append(records.filter(~has_dedup_key), batch)
