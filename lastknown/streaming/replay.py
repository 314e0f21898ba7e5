"""Replay a stored log as a stream in its original arrival order."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from lastknown.functions.clock import moment
from lastknown.functions.columns import APPENDED_AT
from lastknown.session import create_empty_dataframe
from lastknown.sources.folders import Folder, create_work_folder
from lastknown.sources.logs import STRICT_READ_OPTIONS
from lastknown.streaming.runner import running

_REPLAY_BATCH = "wave_no"


class Replay:
    """A log that replays another log in batches, split on ``arrival_column`` at the given ``cutoffs``.

    A file stream processes files in write order regardless of their contents; a replay feeds it in log time order
    instead. The log is copied to shared storage in one pass, partitioned by batch, and each batch is then published
    with a rename. The copies are removed when the ``with`` block exits.
    """

    def __init__(
        self,
        log: DataFrame,
        cutoffs: Sequence[date],
        arrival_column: str = APPENDED_AT,
        is_encoded: bool = False,
    ):
        self.is_encoded = is_encoded
        self.cuts = cutoffs
        self.released = 0
        self._log = log
        self._arrival = arrival_column
        self._folder = create_work_folder(log.sparkSession, "replay")
        self._waves = self._folder / "waves"
        self._waves.create()

    @classmethod
    def evenly(cls, log: DataFrame, num_batches: int) -> Replay:
        """Create a replay whose batches span equal time intervals."""
        start, end = log.agg(F.min(APPENDED_AT), F.max(APPENDED_AT)).first()
        return cls(
            log,
            (
                [start + (end - start) / num_batches * i for i in range(1, num_batches)]
                if start
                else []
            ),
        )

    @property
    def is_over(self) -> bool:
        return self.released > len(self.cuts)

    def read(self) -> DataFrame:
        paths = [(self._waves / name).path for name in self._waves.names()]
        return self._folder.spark.read.schema(self._log.schema).parquet(*paths)

    def stream(self) -> DataFrame:
        reader = self._folder.spark.readStream.options(
            **STRICT_READ_OPTIONS, recursiveFileLookup=True
        )
        return reader.schema(self._log.schema).parquet(self._waves.path)

    def release(self) -> None:
        """Publish the next batch to the stream."""
        batch_folder = self._copy / f"{_REPLAY_BATCH}={self.released}"
        if not batch_folder.exists():
            # Write an empty file so an interval with no records still triggers a micro-batch.
            create_empty_dataframe(batch_folder.spark, self._log.schema).write.parquet(
                batch_folder.path
            )
        batch_folder.publish_as(self._waves / str(self.released))
        self.released += 1

    def play(self, query: StreamingQuery) -> None:
        """Feed each remaining batch, even if empty, to the query as one micro-batch, then stop the query."""
        with running(query):
            while not self.is_over:
                if self.released:
                    query.processAllAvailable()
                self.release()

    @cached_property
    def _copy(self) -> Folder:
        batch_index = sum(
            (
                (col(self._arrival) >= moment(cutoff)).cast("int")
                for cutoff in self.cuts
            ),
            lit(0),
        )
        folder = self._folder / "copy"
        self._log.withColumn(_REPLAY_BATCH, batch_index).write.parquet(
            folder.path, partitionBy=_REPLAY_BATCH
        )
        return folder

    def __enter__(self) -> Replay:
        return self

    def __exit__(self, *_: object) -> None:
        self._folder.remove()
