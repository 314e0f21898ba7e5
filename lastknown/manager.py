"""Register, query and remove sensor types."""

from __future__ import annotations

import hashlib
import logging
import threading
from collections.abc import Callable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor, wait
from contextlib import ExitStack
from dataclasses import dataclass, field
from datetime import date
from functools import partial
from typing import NamedTuple
from weakref import WeakValueDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row
from pyspark.sql.types import StructType

from lastknown.errors import (
    AlreadyExists,
    TablePathMismatchError,
    RequestRejectedError,
    UnexpectedJobCountError,
    UnfitSchema,
    UnknownSensorTypeError,
)
from lastknown.sensor_type import SensorType
from lastknown.sources.folders import MAX_LABEL_LENGTH, Folder, Journal, release
from lastknown.sources.latest_table import table_name
from lastknown.sources.tables import materialize_to_parquet
from lastknown.sources.topics import Topics, validate_name, validate_topic_name
from lastknown.sources.type_table import Exclusions, TypeTable
from lastknown.streaming.named import NamedStream
from lastknown.streaming.runner import IMMEDIATE_TRIGGER_INTERVAL

logger = logging.getLogger(__name__)

# Marker file in a table's folder that records which sensor type owns it.
_OWNER_FILE = "_owner.json"


class SensorTypeDescription(NamedTuple):
    """Metadata and job status of a sensor type."""

    topic: str
    schema_version: int
    schema: StructType
    stream_view: str
    table_view: str
    table_path: str
    jobs: list[str]
    is_running: bool


class SensorTypes:
    """The sensor types registered in one folder. Each has a table of latest values and a job that maintains it.

    In SQL, a type's stream is ``<name>`` and its table is ``<name>_materialized``, which reflects every micro-batch
    committed by this instance's job. Registrations, tables and checkpoints are persisted, so a later process can open
    the same folder, read the tables and ``resume`` the jobs. ``interval`` is the trigger interval: the minimum time
    between a job's micro-batches.
    """

    def __init__(
        self, folder: Folder, topics: Topics, interval: str = IMMEDIATE_TRIGGER_INTERVAL
    ):
        self.folder = folder
        self.topics = topics
        self._interval = interval
        self._registrations = Journal(folder / "registrations", {})
        self._open_types: dict[str, SensorType] = {}
        self._type_locks: WeakValueDictionary[str, threading.RLock] = (
            WeakValueDictionary()
        )
        self._lock = threading.Lock()

    def names(self) -> list[str]:
        """Return the sorted names of the registered types."""
        return sorted(self._registrations.latest()[1])

    def add(self, name: str, topic: str, schema_version: int | None = None) -> None:
        """Start maintaining ``<name>_materialized`` from the topic's earliest offset, and return without waiting.

        The table uses the topic's latest schema, or ``schema_version``, and that schema is fixed until the type is
        removed. On failure, all changes are rolled back.
        """
        validate_name(name)
        validate_topic_name(topic)
        with self._lock_of(name), ExitStack() as rollback:
            if name in self.names():
                raise AlreadyExists(f"the sensor type {name} is registered already")
            stream = rollback.enter_context(
                NamedStream(self.topics, name, topic, schema_version)
            )
            folder = rollback.enter_context(
                (self.folder / "tables").fresh(table_name(name))
            )
            folder.publish_json(_OWNER_FILE, name)
            sensor_type = SensorType(name, stream, folder, self._exclusions(name))
            rollback.callback(sensor_type.close)
            sensor_type.start(self._interval)
            entry = {
                "topic": topic,
                "schema_version": stream.version.schema_version,
                "folder": folder.name,
            }
            self._register(name, entry)
            self._open_types[name] = sensor_type
            rollback.pop_all()

    def remove(self, name: str) -> list[str]:
        """Stop the type's job, delete its table, changelog and checkpoint, and drop its views. The topic is kept.

        The library only deletes data created by the current process, through any manager. If an earlier process added
        the type, its folder is returned for the caller to delete. That folder is never reused, so adding the name
        again always rebuilds from the earliest offset.
        """
        with self._lock_of(name):
            sensor_type = self._open(name)
            if len(jobs := sensor_type.jobs()) != 1:
                raise UnexpectedJobCountError(
                    f"{table_name(name)} should be fed by one job, but has {jobs}"
                )
            sensor_type.stop()
            self._register(name, None)
            self._open_types.pop(name).close()
            return _report_leftovers(release([sensor_type.table.folder]))

    def switch(self, name: str, topic: str) -> None:
        """Drain the current topic and switch to one with the same columns, whose records supersede all earlier ones."""
        with self._lock_of(name):
            sensor_type = self._open(name)
            with NamedStream(
                self.topics, name, validate_topic_name(topic)
            ) as target_stream:
                if sorted(target_stream.schema, key=str) != sorted(
                    sensor_type.stream.schema, key=str
                ):
                    raise UnfitSchema(
                        f"the topic {topic} does not have the columns of {table_name(name)}"
                    )
            if topic == sensor_type.stream.topic:
                raise AlreadyExists(
                    f"the sensor type {name} follows the topic {topic} already"
                )
            self.catch_up(name)
            sensor_type.stop()
            updates = {
                "topic": topic,
                "schema_version": target_stream.version.schema_version,
                "switches": sensor_type.switches + 1,
            }
            self._register(name, self._registrations.latest()[1][name] | updates)
            self.resume(name)

    def erase(self, name: str, sensors: DataFrame) -> list[str]:
        """Permanently delete the sensors listed in the ``sensorID`` column from the type's table and changelog.

        Neither later readings nor a rebuild restore them; the topic is not changed. Returns the stale folders written
        by an earlier process. The erasure is complete once the caller has deleted those.
        """
        return _report_leftovers(self._open(name).erase(sensors))

    def retract(self, name: str, start: date, end: date) -> None:
        """Retract the records appended in ``[start, end)`` from the table, and publish corrections."""
        sensor_type = self._open(name)
        if sensor_type.switches or not sensor_type.stream.has_log_time:
            raise RequestRejectedError(
                f"the topic of {name} must hold all its records, with the times at which they were appended"
            )
        sensor_type.table.retract(sensor_type.stream.readings_so_far(), start, end)

    def catch_up(self, name: str) -> None:
        """Block until all records currently in the topic are applied to the table. Job failures are raised here."""
        with self._lock_of(name):
            sensor_type = self._open(name)
            if sensor_type.query is None or not (
                sensor_type.query.isActive or sensor_type.query.exception()
            ):
                sensor_type.start(self._interval)
            query = sensor_type.query
        query.processAllAvailable()

    def stop(self, name: str) -> None:
        """Stop the type's job. Its table stays readable."""
        with self._lock_of(name):
            self._open(name).stop()

    def resume(self, name: str) -> None:
        """Restart a stopped or failed job from the first record not yet committed to the table."""
        with self._lock_of(name):
            if not self.describe(name).is_running:
                self._open(name).start(self._interval)

    def table(self, name: str) -> TypeTable:
        """Return the type's stored table, which is readable whether or not its job is running."""
        return self._open(name).table

    def lookup(self, name: str, sensor_id: str) -> DataFrame:
        """Return a sensor's current row, or an empty DataFrame if the ID is unknown."""
        return self.table(name).lookup(sensor_id)

    def latest_readings(self, name: str, sensor_id: str) -> list[Row]:
        """Collect the result of ``lookup`` to the driver."""
        return self.lookup(name, sensor_id).collect()

    def readings(self, name: str) -> DataFrame:
        """Stream the type's readings from the earliest offset. For a raw topic, they arrive as the job decodes them."""
        return self._open(name).readings()

    def changes(self, name: str) -> DataFrame:
        """Stream the stored changelog: ``_entry``, which orders the changes, the row, and ``_is_deleted``."""
        return self.table(name).changelog.stream()

    def consumed(self, name: str) -> DataFrame:
        """Return the number of ``records`` consumed by the job and the ``highest_offset`` for each topic partition."""
        return self._open(name).consumed.summary()

    def lag(self, name: str) -> DataFrame:
        """Return the current consumer lag per partition in records and seconds, even if the job is stopped."""
        return self._open(name).lag()

    def rejected_messages(self, name: str) -> DataFrame:
        """Return the type's quarantined raw messages, with their log positions and rejection reasons."""
        return self._open(name).quarantine.read()

    def describe(self, name: str) -> SensorTypeDescription:
        """Return the type's topic, schema, views, table path and jobs."""
        sensor_type = self._open(name)
        return SensorTypeDescription(
            topic=sensor_type.stream.topic,
            schema_version=sensor_type.stream.version.schema_version,
            schema=sensor_type.table.schema,
            stream_view=sensor_type.stream.view,
            table_view=sensor_type.view.name,
            table_path=sensor_type.table.folder.path,
            jobs=sensor_type.jobs(),
            is_running=bool(sensor_type.query and sensor_type.query.isActive),
        )

    def close(self) -> None:
        """Stop all jobs and drop their views. The types stay registered and their tables readable."""
        for name in list(self._open_types):
            with self._lock_of(name):
                if sensor_type := self._open_types.pop(name, None):
                    sensor_type.close()

    def __enter__(self) -> SensorTypes:
        return self

    def __exit__(self, *_: object) -> None:
        self.close()

    def _lock_of(self, name: str) -> threading.RLock:
        """Return the lock that serializes calls for one type without blocking other types."""
        with self._lock:
            return self._type_locks.setdefault(name, threading.RLock())

    def _register(self, name: str, entry: dict | None) -> None:
        """Upsert a type's registration, or delete it if ``entry`` is None."""
        with self._lock:
            version, registrations = self._registrations.latest()
            updated = {**registrations, name: entry}
            self._registrations.publish(
                version + 1, {key: value for key, value in updated.items() if value}
            )

    def _exclusions(self, name: str) -> Exclusions:
        # The digest prevents name collisions caused by truncation or case-insensitive file systems.
        label = f"{name[:MAX_LABEL_LENGTH]}-{hashlib.sha256(name.encode()).hexdigest()[:16]}"
        return Exclusions(self.folder / "exclusions" / label)

    def _table_folder(self, name: str, folder_name: str) -> Folder:
        tables = self.folder / "tables"
        folder = tables / folder_name
        if (
            folder_name not in tables.names()
            or (folder / _OWNER_FILE).exists()
            and folder.read_json(_OWNER_FILE) != name
        ):
            raise TablePathMismatchError(
                f"{folder.path} is not the table of the sensor type {name}"
            )
        return folder

    def _open(self, name: str) -> SensorType:
        """Open the type from its latest registration, which another process may have changed since the last call."""
        with self._lock_of(name):
            entry = self._registrations.latest()[1].get(name, {})
            if name in self._open_types and self._open_types[
                name
            ].table.folder.name != entry.get("folder"):
                self._open_types.pop(name).close()
            if not entry:
                raise UnknownSensorTypeError(f"no sensor type {name!r} is registered")
            create_stream = partial(
                NamedStream, self.topics, name, entry["topic"], entry["schema_version"]
            )
            sensor_type = self._open_types.get(name)
            switches = entry.get("switches", 0)
            if sensor_type is None:
                folder = self._table_folder(name, entry["folder"])
                self._open_types[name] = SensorType(
                    name, create_stream(), folder, self._exclusions(name), switches
                )
            elif sensor_type.switches != switches:
                sensor_type.stream.drop()
                sensor_type.follow(create_stream(), switches)
            return self._open_types[name]


def _report_leftovers(stale_paths: list[str]) -> list[str]:
    if stale_paths:
        logger.warning(
            "These folders of an earlier process are no longer used and can be deleted: %s",
            stale_paths,
        )
    return stale_paths


@dataclass
class _TypeExecutor:
    """Execution state of one type: a single-threaded executor, its last add or remove, and its pending lookups."""

    turns: ThreadPoolExecutor = field(
        default_factory=partial(ThreadPoolExecutor, 1, "sensor-type")
    )
    last_change: list[Future] = field(default_factory=list)
    lookups: list[Future] = field(default_factory=list)


class AsyncSensorTypes:
    """A non-blocking wrapper around ``SensorTypes``. Each call returns a future holding its result or exception.

    A type's adds, catch-ups and removals run in submission order. Up to ``max_concurrent_lookups`` lookups run
    concurrently. A lookup waits for an earlier add or removal of its type, but never for a catch-up: it reads the
    table's current state. Different types do not block each other.
    """

    def __init__(self, types: SensorTypes, max_concurrent_lookups: int = 16):
        self._types = types
        self._lanes: dict[str, _TypeExecutor] = {}
        self._readers = ThreadPoolExecutor(max_concurrent_lookups, "sensor-lookup")
        self._in_job_group = inheritable_thread_target(types.folder.spark)
        self._lock = threading.RLock()

    def add(
        self, name: str, topic: str, schema_version: int | None = None
    ) -> Future[None]:
        return self._change(name, partial(self._types.add, name, topic, schema_version))

    def add_all(self, topics: Mapping[str, str]) -> dict[str, Future[DataFrame]]:
        """Start every type before waiting for any. Each future holds the caught-up table, or that type's exception."""
        add_futures = {name: self.add(name, topic) for name, topic in topics.items()}

        def catch_up_and_read(name: str) -> DataFrame:
            add_futures[name].result()
            self._types.catch_up(name)
            return self._types.table(name).read()

        return {
            name: self.submit(name, partial(catch_up_and_read, name)) for name in topics
        }

    def catch_up(self, name: str) -> Future[None]:
        return self.submit(name, partial(self._types.catch_up, name))

    def latest_readings(self, name: str, sensor_id: str) -> Future[list[Row]]:
        return self.read(name, lambda table: table.lookup(sensor_id).collect())

    def lookup_all(
        self, name: str, sensors: DataFrame, output_folder: Folder
    ) -> Future[DataFrame]:
        """Look up the current rows of ``sensors`` and write them to a new folder, regardless of result size."""
        return self.read(
            name,
            lambda table: materialize_to_parquet(
                table.lookup_all(sensors), output_folder
            ),
        )

    def remove(self, name: str) -> Future[list[str]]:
        return self._change(name, partial(self._types.remove, name))

    def read(self, name: str, query: Callable[[TypeTable], object]) -> Future:
        """Run an arbitrary lookup on the type's table, in the caller's Spark job group."""
        with self._lock:
            executor = self._lanes.setdefault(name, _TypeExecutor())
            func = _after(executor.last_change, lambda: query(self._types.table(name)))
            future = self._readers.submit(self._in_job_group(func))
            executor.lookups = [
                *(lookup for lookup in executor.lookups if not lookup.done()),
                future,
            ]
            return future

    def submit(self, name: str, func: Callable[[], object]) -> Future:
        """Run ``func`` after the type's earlier calls, excluding lookups, in the caller's Spark job group."""
        return self._lanes.setdefault(name, _TypeExecutor()).turns.submit(
            self._in_job_group(func)
        )

    def _change(self, name: str, func: Callable[[], object]) -> Future:
        with self._lock:
            executor = self._lanes.setdefault(name, _TypeExecutor())
            executor.last_change = [self.submit(name, _after(executor.lookups, func))]
            return executor.last_change[0]

    def __enter__(self) -> AsyncSensorTypes:
        return self

    def __exit__(self, *_: object) -> None:
        """Wait for pending calls to finish."""
        for executor in self._lanes.values():
            executor.turns.shutdown()
        self._readers.shutdown()


def _after(
    dependencies: list[Future], func: Callable[[], object]
) -> Callable[[], object]:
    def wait_and_run() -> object:
        wait(dependencies)
        return func()

    return wait_and_run
