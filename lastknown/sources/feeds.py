"""Single-writer, multi-reader feeds of rows, published as sequential entries."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import IntegerType, StructField, StructType

from lastknown.functions.columns import columns
from lastknown.session import create_empty_dataframe
from lastknown.sources.folders import Folder, release
from lastknown.sources.logs import IN_ORDER_FILE_AGE
from lastknown.sources.tables import Batch

ENTRY = "_entry"

_MANIFEST = "_manifest.json"


class Feed:
    """Numbered Parquet folders, each published by an atomic rename. ``_entry`` holds a row's entry number."""

    def __init__(self, folder: Folder, schema: StructType):
        self.folder = folder
        self.schema = StructType([StructField(ENTRY, IntegerType()), *schema])
        self._entries = folder / "entries"
        self._known = max(map(int, self._entries.names()), default=-1)

    def newest(self) -> int:
        """Return the latest entry number, or -1 if there are no entries."""
        self._known = self._entries.first_missing(str, self._known + 1) - 1
        return self._known

    def has(self, batch: Batch | None) -> bool:
        return batch is not None and batch.number <= self._manifest(self.newest())[
            "batches"
        ].get(batch.job, -1)

    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Publish rows as the next entry, unless their batch has already been committed."""
        if not self.has(batch):
            self._publish(df.withColumn(ENTRY, lit(self.newest() + 1)), batch)

    def rewrite(self, df: DataFrame) -> None:
        """Replace all existing entries with the given rows, preserving their ``_entry`` values."""
        self._publish(df, None, first=self.newest() + 1)

    def read(self, after: int = -1, until: int | None = None) -> DataFrame:
        """Read the rows with entry numbers in ``(after, until]``. Earlier entries are not scanned."""
        latest_entry = self.newest()
        first_entry = max(after + 1, self._manifest(latest_entry)["first"])
        paths = [
            (self._entries / str(entry_number)).path
            for entry_number in range(first_entry, latest_entry + 1)
        ]
        if not paths:
            return create_empty_dataframe(self.folder.spark, self.schema)
        df = self.folder.spark.read.schema(self.schema).parquet(*paths)
        return df.filter(
            col(ENTRY).between(after + 1, latest_entry if until is None else until)
        )

    def stream(self) -> DataFrame:
        """Stream all rows from the earliest entry. Rows retained by a ``rewrite`` are redelivered."""
        self._entries.create()
        # Missing files are safe to ignore: only a rewrite removes them, and its entry contains the retained rows.
        options = {
            "recursiveFileLookup": True,
            "ignoreMissingFiles": True,
            "maxFileAge": IN_ORDER_FILE_AGE,
        }
        return (
            self.folder.spark.readStream.options(**options)
            .schema(self.schema)
            .parquet(self._entries.path)
        )

    def clean_up(self) -> list[str]:
        """Delete superseded and uncommitted entries owned by this process, and return the paths of unowned ones."""
        first_entry = self._manifest(self.newest())["first"]
        superseded = [
            self._entries / name
            for name in self._entries.names()
            if int(name) < first_entry
        ]
        return release(
            [
                *superseded,
                *(
                    self.folder / name
                    for name in self.folder.names()
                    if name != "entries"
                ),
            ]
        )

    def _manifest(self, entry_number: int) -> dict:
        return (
            (self._entries / str(entry_number)).read_json(_MANIFEST)
            if entry_number >= 0
            else {"first": 0, "batches": {}}
        )

    def _publish(
        self, df: DataFrame, batch: Batch | None, **manifest_updates: int
    ) -> None:
        previous_entry = self.newest()
        manifest = self._manifest(previous_entry) | manifest_updates
        manifest["batches"].update([batch] if batch else [])
        staging_folder = self.folder.fresh("draft")
        df.select(columns(self.schema.names)).write.parquet(staging_folder.path)
        staging_folder.publish_json(_MANIFEST, manifest)
        self._entries.create()
        staging_folder.publish_as(self._entries / str(previous_entry + 1))
