"""Deduplication tables that track processed records to avoid unbounded state store growth.

Both tables are sorted by columns that each batch filters on, which enables page skipping via Parquet statistics.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    length,
    pmod,
    shiftleft,
    shiftright,
    zeroifnull,
)
from pyspark.sql.types import DateType, IntegerType, StructField, StructType

from lastknown.functions.columns import OFFSET, PARTITION, columns
from lastknown.operators.offsets import WORD_BITS, offset_bit, build_offset_bitmaps
from lastknown.operators.projection import drop_exact_duplicates
from lastknown.sources.folders import Folder
from lastknown.sources.tables import Batch, Segment, StoredTable, apply_pushdown_filters


class DistinctTable(StoredTable):
    """Append-only table that deduplicates rows, no matter how late the duplicates arrive.

    Duplicates share the date of ``timestamp_col`` and the hash bucket of ``dedup_keys``. A batch reads only its own
    dates and buckets, so checking a late row scans a thousandth of that day's data.
    """

    SLOTS = 1_000
    PAGE_ROWS = 2_000

    def __init__(
        self,
        folder: Folder,
        schema: StructType,
        dedup_keys: Sequence[str],
        timestamp_col: str,
    ):
        sort_fields = [
            StructField("_day", DateType()),
            StructField("_slot", IntegerType()),
        ]
        super().__init__(folder, StructType([*schema, *sort_fields]))
        self._identity = dedup_keys
        hash_bucket = pmod(F.hash(*columns(dedup_keys)), self.SLOTS)
        self._places = {"_day": col(timestamp_col).cast("date"), "_slot": hash_bucket}

    def read(self) -> DataFrame:
        return super().read().drop(*self._places)

    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        if not self.has(batch):
            self.add(self.stage(self.unseen(df)), batch)

    def unseen(self, df: DataFrame, with_copies: bool = False) -> DataFrame:
        """Return the distinct rows not yet in the table. With ``with_copies``, the caller must deduplicate them."""
        incoming_df = df if with_copies else drop_exact_duplicates(df, self._identity)
        if not (segments := self.segments()):
            return incoming_df
        stored_df = apply_pushdown_filters(
            self.scan(segments), df.withColumns(self._places), *self._places
        )
        return incoming_df.join(
            stored_df,
            [incoming_df[key].eqNullSafe(stored_df[key]) for key in self._identity],
            "left_anti",
        )

    def stage(self, df: DataFrame, *split_by: str) -> Segment:
        return super().stage(
            df.withColumns(self._places).sortWithinPartitions(*self._places), *split_by
        )


class OffsetSet(StoredTable):
    """Per-partition bitmap of the offsets a job has consumed. Offsets can be added in any order."""

    # Group bitmap words into blocks of 2**10, roughly the finest granularity at which a scan can skip data.
    BLOCK_BITS = 10
    PAGE_ROWS = 2_000

    def __init__(self, folder: Folder):
        super().__init__(
            folder,
            StructType.fromDDL(
                f"{PARTITION} int, _word bigint, _bits bigint, _block bigint"
            ),
        )

    def words_of(self, df: DataFrame) -> DataFrame:
        """Encode the records' offsets as bitmap words to pass to ``append``."""
        return build_offset_bitmaps(df, [PARTITION])

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the records whose (partition, offset) pair is not in the set."""
        if not (segments := self.segments()):
            return df
        indexed_df = df.withColumn("_word", shiftright(OFFSET, WORD_BITS))
        bitmap_df = self._merged(
            apply_pushdown_filters(
                self.scan(segments), self._in_blocks(indexed_df), "_block", PARTITION
            )
        )
        is_unseen = zeroifnull("_bits").bitwiseAND(offset_bit()) == 0
        return (
            indexed_df.join(bitmap_df, [PARTITION, "_word"], "left")
            .filter(is_unseen)
            .select(columns(df.columns))
        )

    def summary(self) -> DataFrame:
        """Return the record count (``records``) and ``highest_offset`` for each partition."""
        max_offset = shiftleft("_word", WORD_BITS) + (length(F.bin("_bits")) - 1)
        by_partition = self._merged(self.read()).groupBy(PARTITION)
        return by_partition.agg(
            F.sum(bit_count("_bits")).alias("records"),
            F.max(max_offset).alias("highest_offset"),
        )

    def stage(self, df: DataFrame, *split_by: str) -> Segment:
        return super().stage(
            self._in_blocks(df).sortWithinPartitions("_word"), *split_by
        )

    def _fold(self, segments: Sequence[Segment]) -> Segment:
        return self.stage(self._merged(self.scan(segments)))

    def _in_blocks(self, df: DataFrame) -> DataFrame:
        return df.withColumn("_block", shiftright("_word", self.BLOCK_BITS))

    @staticmethod
    def _merged(bitmap_df: DataFrame) -> DataFrame:
        return bitmap_df.groupBy(PARTITION, "_word").agg(bit_or("_bits").alias("_bits"))
