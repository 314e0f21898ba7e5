"""The components of a registered sensor type: its stream, table, streaming job and SQL views."""

from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lastknown.functions.columns import APPENDED_AT, OFFSET, PARTITION, columns
from lastknown.operators.offsets import partition_lag
from lastknown.session import TempView
from lastknown.sources.feeds import ENTRY, Feed
from lastknown.sources.folders import Folder
from lastknown.sources.latest_table import table_name
from lastknown.sources.seen import DistinctTable, OffsetSet
from lastknown.sources.tables import Batch
from lastknown.sources.type_table import Exclusions, TypeTable
from lastknown.streaming.messages import Route, message_quarantine, route_messages
from lastknown.streaming.named import NamedStream
from lastknown.streaming.runner import MAIN_JOB, list_jobs, start_job


class SensorType:
    """An open sensor type. ``switches`` counts its topic switchovers, each of which creates a new job."""

    def __init__(
        self,
        name: str,
        stream: NamedStream,
        folder: Folder,
        exclusions: Exclusions,
        switches: int = 0,
    ):
        self.table = TypeTable(folder, stream.schema, exclusions)
        self.query: StreamingQuery | None = None
        self.follow(stream, switches)
        self.view = TempView(table_name(name), self.table.read())
        self.table.store.on_commit = self.refresh_view

    @cached_property
    def quarantine(self) -> DistinctTable:
        return message_quarantine(self.table.folder)

    @cached_property
    def _decoded(self) -> Feed:
        """Decoded readings of a raw topic. Decoding them all requires a job that queries the registry for each batch."""
        record_schema = self.stream.records().schema
        metadata_fields = [
            record_schema[name]
            for name in (PARTITION, OFFSET, APPENDED_AT)
            if name not in self.stream.schema.names
        ]
        return Feed(
            self.table.folder / "readings",
            StructType([*metadata_fields, *self.stream.schema]),
        )

    def follow(self, stream: NamedStream, switches: int) -> None:
        self.stream, self.switches = stream, switches
        self.consumed = OffsetSet(self.table.folder / "consumed" / _job_name(switches))

    def refresh_view(self) -> None:
        self.view.refresh(self.table.read)

    def jobs(self) -> list[str]:
        """List the jobs that write to the table, excluding the finished jobs of previous topics."""
        return [
            job
            for job in list_jobs(self.table.folder)
            if job not in map(_job_name, range(self.switches))
        ]

    def start(self, trigger_interval: str) -> None:
        stream_df, job = self.stream.records(), _job_name(self.switches)
        if self.switches:
            self.table.yield_to(job)
        if not self.stream.log.is_encoded:
            required_cols = {PARTITION, OFFSET, APPENDED_AT, *self.table.schema.names}
            stream_df = stream_df.select(
                columns(name for name in stream_df.columns if name in required_cols)
            )
        self.query = start_job(
            stream_df, self.table.folder, self._on_batch, trigger_interval, job
        )

    def stop(self) -> None:
        if self.query:
            self.query.stop()
        self.query = None

    def close(self) -> None:
        self.stop()
        self.stream.drop()
        self.view.drop()

    def readings(self) -> DataFrame:
        return (
            self._decoded.stream().drop(ENTRY)
            if self.stream.log.is_encoded
            else self.stream.records()
        )

    def lag(self) -> DataFrame:
        log_df = self.stream.log.read()
        append_time = (
            col(APPENDED_AT)
            if self.stream.has_log_time
            else lit(None).cast("timestamp_ntz")
        )
        offsets_df = log_df.select(PARTITION, OFFSET, append_time.alias(APPENDED_AT))
        applied_df = self.consumed.summary().select(
            PARTITION, col("highest_offset").alias("applied_offset")
        )
        return partition_lag(offsets_df, self.consumed.unseen(offsets_df), applied_df)

    def erase(self, sensors_df: DataFrame) -> list[str]:
        with self.table.write_lock:
            leftover_paths = self.table.erase(sensors_df)
            return leftover_paths + (
                self.table.exclusions.purge(self._decoded)
                if self.stream.log.is_encoded
                else []
            )

    def _on_batch(self, batch_df: DataFrame, batch: Batch) -> None:
        if not self.consumed.has(batch):
            stage_offsets = inheritable_thread_target(batch_df.sparkSession)(
                self.consumed.stage
            )
            with ThreadPoolExecutor(1) as pool:
                offsets_future = pool.submit(
                    stage_offsets, self.consumed.words_of(batch_df)
                )
                self._apply(batch_df, batch)
            self.consumed.add(offsets_future.result(), batch)

    def _apply(self, batch_df: DataFrame, batch: Batch) -> None:
        if self.stream.log.is_encoded:
            routes = {self.stream.topic: Route(self.table.schema, self._apply_decoded)}
            route_messages(
                routes, self.quarantine, self.stream.registry, batch_df, batch
            )
        else:
            self.table.upsert(batch_df, batch)

    def _apply_decoded(self, readings_df: DataFrame, batch: Batch) -> None:
        with self.table.write_lock:
            self.table.upsert(readings_df, batch)
            self._decoded.append(
                self.table.exclusions.without_erased(readings_df), batch
            )


def _job_name(switches: int) -> str:
    return f"{MAIN_JOB}-{switches}" if switches else MAIN_JOB
