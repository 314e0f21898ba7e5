"""Subscribe to the changelog of a sensor type's table without reading its topic."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from lastknown.sources.feeds import ENTRY
from lastknown.sources.folders import Folder
from lastknown.sources.tables import Batch, StoredTable
from lastknown.sources.type_table import IS_DELETED, TypeTable
from lastknown.streaming.runner import IMMEDIATE_TRIGGER_INTERVAL, StreamingJob


class Subscriber(StreamingJob):
    """Copies each change of a table exactly once into ``received``, which also stores the subscriber's progress.

    A new subscriber starts with a full snapshot of the table, tagged with the latest changelog entry number.
    """

    def __init__(self, table: TypeTable, folder: Folder):
        super().__init__(table.changelog.stream(), folder)
        self._table = table
        self.received = StoredTable(folder, table.changelog.schema)

    def start(self, interval: str = IMMEDIATE_TRIGGER_INTERVAL) -> StreamingQuery:
        if "reached" not in self.received.notes:
            latest = self._table.changelog.newest()
            snapshot = self._table.read().filter(lit(latest >= 0))
            self.received.append(
                snapshot.withColumns({ENTRY: lit(latest), IS_DELETED: lit(False)}),
                reached=latest,
            )
        return super().start(interval)

    def _on_batch(self, df: DataFrame, batch: Batch) -> None:
        """Read changes by entry number to skip rows redelivered after an erasure. The stream is only a trigger."""
        last_processed = self.received.notes["reached"]
        latest = self._table.changelog.newest()
        if latest > last_processed:
            self.received.append(
                self._table.changelog.read(last_processed, latest), reached=latest
            )
