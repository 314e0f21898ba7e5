"""Helpers for the Spark session and the shared storage that holds intermediate job data."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def create_session_builder() -> SparkSession.Builder:
    """Return a session builder with recommended settings. These are optional, as the jobs run in any session."""
    return (
        SparkSession.builder.appName("lastknown").config("spark.ui.enabled", "false")
        # Recording the Python call site of every column expression costs more than planning a small batch.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder accessible to all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    path = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        path = tempfile.mkdtemp(prefix="lastknown-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of the ``with`` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count or the default parallelism, whichever is larger."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def create_empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.range(0).select(
        [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few metadata rows. Using Arrow avoids starting Python workers to read them."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    if not records:
        return create_empty_dataframe(spark, schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


class TempView:
    """A temporary view that exposes a DataFrame to SQL until it is dropped.

    Spark's view names are case-insensitive and session-scoped. If the requested name is already in use, the existing
    view is left unchanged and this view's ``name`` gets a random suffix.
    """

    def __init__(self, name: str, rows: DataFrame):
        self._spark = rows.sparkSession
        self._lock = threading.Lock()
        self._is_dropped = False
        try:
            rows.createTempView(name)
        except AnalysisException as error:
            if error.getCondition() != "TEMP_TABLE_OR_VIEW_ALREADY_EXISTS":
                raise
            name = f"{name}_{uuid.uuid4().hex[:8]}"
            rows.createTempView(name)
        self.name = name

    def refresh(self, read_fn: Callable[[], DataFrame]) -> None:
        with self._lock:
            if not self._is_dropped:
                read_fn().createOrReplaceTempView(self.name)

    def drop(self) -> None:
        with self._lock:
            if not self._is_dropped:
                self._spark.catalog.dropTempView(self.name)
            self._is_dropped = True
