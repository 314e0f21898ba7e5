"""Publish the changelog of a latest-value table as readings arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from lastknown.operators.latest import latest_by_offset
from lastknown.session import get_shuffle_partitions
from lastknown.sources.folders import Folder
from lastknown.sources.tables import Batch, StoredTable
from lastknown.streaming.runner import (
    IMMEDIATE_TRIGGER_INTERVAL,
    MAIN_JOB,
    StreamingJob,
    start_job,
)

BATCH_ID = "batch_id"

# State never expires, so keep it on disk in RocksDB. Changelog checkpointing uploads only each batch's changes.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class Changelog(StreamingJob):
    """Emits the full current row of every sensor in a batch, whether or not a value changed.

    Each sensor's row is kept in Spark's state store, so batches do not read a stored table. ``state_partitions``
    cannot change after the first start, so size it for the expected number of sensors. It defaults to the session's
    shuffle partition count.
    """

    def __init__(
        self, records: DataFrame, folder: Folder, state_partitions: int | None = None
    ):
        super().__init__(latest_by_offset(records), folder)
        self._state_partitions = state_partitions or get_shuffle_partitions(
            folder.spark
        )
        self.table = StoredTable(folder, _with_batch_id(self.stream, 0).schema)

    def start(self, interval: str = IMMEDIATE_TRIGGER_INTERVAL) -> StreamingQuery:
        shuffle_config = {"spark.sql.shuffle.partitions": str(self._state_partitions)}
        return start_job(
            self.stream,
            self.folder,
            self._on_batch,
            interval,
            MAIN_JOB,
            "update",
            _ROCKSDB_STATE_CONFIG,
            shuffle_config,
        )

    def _on_batch(self, changes: DataFrame, batch: Batch) -> None:
        if self.table.has(batch):
            # Spark commits a batch's state only when its rows are consumed, so a retried batch needs a no-op write.
            changes.write.save(format="noop", mode="append")
        else:
            self.table.append(_with_batch_id(changes, batch.number), batch)


def _with_batch_id(changes: DataFrame, batch_id: int) -> DataFrame:
    return changes.select(lit(batch_id).alias(BATCH_ID), "*")
