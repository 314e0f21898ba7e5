"""Start, drain and stop streaming jobs."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lastknown.sources.folders import Folder
from lastknown.sources.tables import Batch

MAIN_JOB = "main"
IMMEDIATE_TRIGGER_INTERVAL = "0 seconds"

_DEFAULTS = {
    # Each job runs in a cloned session. With isolation, each clone recompiles its code and starts new Python workers.
    "spark.sql.artifact.isolation.enabled": "false",
    # Avoid caching a small batch with a partition count sized for the largest shuffle.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

# Without Hadoop's native library, the default checkpoint file manager spawns several processes per local rename.
_DEFAULTS_FOR_LOCAL_FILES = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    )
}

# By default an idle job lists its input 100 times per second, which remote storage throttles or charges for.
# Unlike a trigger interval, the polling delay never slows down backlog processing.
_DEFAULTS_FOR_REMOTE_FILES = {"spark.sql.streaming.pollingDelay": "1s"}

# Start jobs one at a time, since startup modifies the session config and initializes the Py4J callback server.
_start_lock = threading.RLock()


def start_job(
    stream: DataFrame,
    folder: Folder,
    on_batch: Callable[[DataFrame, Batch], None],
    interval: str = IMMEDIATE_TRIGGER_INTERVAL,
    job: str = MAIN_JOB,
    output_mode: str = "append",
    defaults: Mapping[str, str] | None = None,
    overrides: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start a job, or resume it from its checkpoint, without blocking.

    The checkpoint is stored in ``folder`` alongside the output tables, because keeping one without the other would
    make a later run silently skip records. ``interval`` is the trigger interval. ``overrides`` and ``defaults`` are
    Spark settings for this job; ``defaults`` apply only to keys the user has not set.
    """
    with _start_lock:
        writer = stream.writeStream.foreachBatch(
            lambda df, batch_id: on_batch(df, Batch(job, batch_id))
        )
        return _start_query(
            writer.outputMode(output_mode),
            folder,
            job,
            interval,
            defaults or {},
            overrides or {},
        )


class StreamingJob(ABC):
    """Base class for jobs that commit each micro-batch of a stream to the tables in their folder."""

    def __init__(self, stream: DataFrame, folder: Folder):
        self.stream = stream
        self.folder = folder

    def start(self, interval: str = IMMEDIATE_TRIGGER_INTERVAL) -> StreamingQuery:
        """Start the job, or resume it from its checkpoint, without blocking."""
        return start_job(self.stream, self.folder, self._on_batch, interval)

    @abstractmethod
    def _on_batch(self, df: DataFrame, batch: Batch, /) -> None:
        """Process one micro-batch. A failed batch is retried, and some tables may already have committed it."""


def list_jobs(folder: Folder) -> list[str]:
    """List the jobs, running or stopped, that have a checkpoint in ``folder``."""
    return (folder / "progress").names()


@contextmanager
def running(query: StreamingQuery) -> Iterator[StreamingQuery]:
    """Keep a query running during a ``with`` block, then process all available data and stop it."""
    try:
        yield query
        query.processAllAvailable()
    finally:
        query.stop()


def drain_and_stop(query: StreamingQuery) -> None:
    """Process all available data, then stop the query."""
    with running(query):
        pass


class FolderSink:
    """A Parquet file sink that writes every row of a stream exactly once, even across restarts."""

    def __init__(self, stream: DataFrame, folder: Folder):
        self._stream = stream
        self._folder = folder
        self._rows_path = (folder / "rows").path

    def start(self, interval: str = IMMEDIATE_TRIGGER_INTERVAL) -> StreamingQuery:
        writer = self._stream.writeStream.format("parquet").option(
            "path", self._rows_path
        )
        return _start_query(writer, self._folder, MAIN_JOB, interval, {}, {})

    def read(self) -> DataFrame:
        return self._folder.spark.read.schema(self._stream.schema).parquet(
            self._rows_path
        )


def _start_query(
    writer: DataStreamWriter,
    folder: Folder,
    job: str,
    interval: str,
    defaults: Mapping[str, str],
    overrides: Mapping[str, str],
) -> StreamingQuery:
    """Start a query with job-specific settings, then restore the session config, which the query copies on start."""
    writer = writer.queryName(f"{folder.path}#{job}").trigger(processingTime=interval)
    conf = folder.spark.conf
    storage_defaults = (
        _DEFAULTS_FOR_LOCAL_FILES if folder.is_local() else _DEFAULTS_FOR_REMOTE_FILES
    )
    all_defaults = {**_DEFAULTS, **storage_defaults, **defaults}
    with _start_lock:
        job_config = {
            key: value
            for key, value in all_defaults.items()
            if conf.get(key, None) is None
        } | dict(overrides)
        previous_config = {key: conf.get(key, None) for key in job_config}
        try:
            for key, value in job_config.items():
                conf.set(key, value)
            return writer.start(checkpointLocation=(folder / "progress" / job).path)
        finally:
            for key, value in previous_config.items():
                if value is None:
                    conf.unset(key)
                else:
                    conf.set(key, value)
