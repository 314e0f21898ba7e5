"""Serve a stream of lookup requests."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StringType, StructField, StructType

from lastknown.functions.columns import SENSOR_ID, columns
from lastknown.operators.lookups import (
    REQUEST_ID,
    REQUESTED_AT,
    SENSOR_TYPE,
    route_requests,
)
from lastknown.sources.folders import Folder
from lastknown.sources.latest_table import LatestTable
from lastknown.sources.seen import DistinctTable
from lastknown.sources.tables import Batch
from lastknown.streaming.runner import StreamingJob


class LookupService(StreamingJob):
    """Responds to each request once, using its sensor type's table as of processing time.

    ``sources`` maps each sensor type to its table and the columns to include in the response.
    """

    def __init__(
        self,
        requests: DataFrame,
        folder: Folder,
        sources: Mapping[str, tuple[LatestTable, Sequence[str]]],
    ):
        super().__init__(requests, folder)
        self._served = sources
        value_fields = {
            name: table.schema[name]
            for table, names in sources.values()
            for name in names
        }
        schema = StructType(
            [
                *requests.schema,
                StructField("outcome", StringType()),
                *value_fields.values(),
            ]
        )
        self.answers = DistinctTable(folder, schema, [REQUEST_ID], REQUESTED_AT)

    def _on_batch(self, requests: DataFrame, batch: Batch) -> None:
        if self.answers.has(batch):
            return
        rows_by_type = {
            name: table.lookup_all(requests.filter(col(SENSOR_TYPE) == name)).select(
                SENSOR_ID, *columns(column_names)
            )
            for name, (table, column_names) in self._served.items()
        }
        responses = route_requests(
            self.answers.unseen(requests, with_copies=True), rows_by_type
        )
        self.answers.add(self.answers.stage(responses), batch)
