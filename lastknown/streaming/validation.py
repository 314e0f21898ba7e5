"""Quarantine invalid readings before they reach a latest-value table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from lastknown.functions.columns import APPENDED_AT, LOG_ORDER, REASON, SENSOR_ID
from lastknown.session import union_by_name
from lastknown.sources.folders import Folder
from lastknown.sources.latest_table import LatestTable
from lastknown.sources.seen import DistinctTable
from lastknown.sources.tables import Batch
from lastknown.streaming.runner import StreamingJob


class ValidatedLatestTable(StreamingJob):
    """A latest-value table of valid readings, with a count of each sensor's ``rejected`` records.

    ``rejection_reason`` evaluates to null for valid records. Each rejected record is quarantined exactly once.
    """

    def __init__(self, records: DataFrame, folder: Folder, rejection_reason: Column):
        super().__init__(records.withColumn(REASON, rejection_reason), folder)
        records_with_count = records.withColumn("rejected", lit(0).cast("bigint"))
        self.table = LatestTable.for_log(
            folder, records_with_count, tallies={"rejected": F.sum}
        )
        self.quarantine = DistinctTable(
            folder / "quarantine", self.stream.schema, LOG_ORDER, APPENDED_AT
        )

    def _on_batch(self, records: DataFrame, batch: Batch) -> None:
        if self.quarantine.has(batch):
            return
        # Commit the quarantine last so a retried batch treats the same records as new.
        staged_rejects = self.quarantine.stage(
            self.quarantine.unseen(records.filter(col(REASON).isNotNull()))
        )
        reject_counts = self.quarantine.scan([staged_rejects]).select(
            SENSOR_ID, *LOG_ORDER, lit(1).alias("rejected")
        )
        valid_records = records.filter(col(REASON).isNull()).withColumn(
            "rejected", lit(0)
        )
        self.table.upsert(union_by_name([valid_records, reject_counts]), batch)
        self.quarantine.add(staged_rejects, batch)
