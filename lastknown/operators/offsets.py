"""Assign partitions and offsets to new records, and check a log for lag and offset gaps."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    from_json,
    greatest,
    lag,
    length,
    lit,
    regexp_extract_all,
    shiftright,
    shiftrightunsigned,
    size,
    zeroifnull,
)

from lastknown.functions.clock import SECOND, elapsed
from lastknown.functions.columns import (
    APPENDED_AT,
    OFFSET,
    PARTITION,
    column,
    partition_for_sensor,
)
from lastknown.operators.projection import find_sensor_id
from lastknown.operators.timeline import Timeline, total

WORD_BITS = 6
BLOCK_BITS = 20


def assign_positions(
    df: DataFrame,
    order_by: Sequence[str],
    next_offsets: Sequence[int],
    has_duplicates: bool = False,
) -> DataFrame:
    """Assign partitions by sensor ID, and offsets in ``order_by`` order starting at each partition's next offset.

    Offsets within a partition are assigned in parallel, so a topic with few partitions loads as fast as one with many.
    """
    partition = partition_for_sensor(
        column(find_sensor_id(df.schema)), len(next_offsets)
    )
    timeline = Timeline.of(
        df.withColumn(PARTITION, partition), [PARTITION], order_by, has_duplicates
    )
    start_offsets = from_json(lit(str(list(next_offsets))), "array<bigint>")
    numbered = timeline.running({OFFSET: total(lit(1)).before()}).rows
    return numbered.withColumn(OFFSET, col(OFFSET) + start_offsets[col(PARTITION)])


def build_offset_bitmaps(
    log: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Pack each key's offsets into 64-bit bitmaps (``_bits``) indexed by ``_word``. Duplicates set the same bit.

    Counting set bits gives the distinct record count while shuffling as few as one row per 64 records.
    """
    words = log.groupBy(*keys, shiftright(OFFSET, WORD_BITS).alias("_word"))
    return words.agg(bit_or(offset_bit()).alias("_bits"), *aggregates)


def offset_bit() -> Column:
    """Return the bit mask for a record's offset within its 64-bit word."""
    return call_function(
        "shiftleft", lit(1).cast("bigint"), col(OFFSET).bitwiseAND(63).cast("int")
    )


def count_records(log: DataFrame) -> DataFrame:
    """Return a single row with the log's distinct record count in ``records``."""
    return build_offset_bitmaps(log, [PARTITION]).agg(
        coalesce(F.sum(bit_count("_bits")), lit(0)).alias("records")
    )


def partition_lag(
    log: DataFrame, pending: DataFrame, applied_offsets: DataFrame
) -> DataFrame:
    """Return each partition's applied and end offsets, pending record count, and oldest pending timestamp.

    ``seconds_behind`` is measured from the oldest pending record to the latest record in the whole log.
    """
    end_offsets = log.groupBy(PARTITION).agg(
        F.max(OFFSET).alias("end_offset"), F.max(APPENDED_AT).alias("newest")
    )
    backlog = (
        build_offset_bitmaps(pending, [PARTITION], F.min(APPENDED_AT).alias("oldest"))
        .groupBy(PARTITION)
        .agg(
            F.sum(bit_count("_bits")).alias("records"),
            F.min("oldest").alias("waiting_since"),
        )
    )
    latest_appended_at = F.max("newest").over(Window.partitionBy())
    return (
        end_offsets.join(applied_offsets, PARTITION, "left")
        .join(backlog, PARTITION, "left")
        .select(
            PARTITION,
            "applied_offset",
            "end_offset",
            zeroifnull("records").alias("records_behind"),
            "waiting_since",
            zeroifnull(elapsed(col("waiting_since"), latest_appended_at, SECOND)).alias(
                "seconds_behind"
            ),
        )
    )


def offset_gaps(log: DataFrame, keys: Sequence[str] = (PARTITION,)) -> DataFrame:
    """Return the offset range, record and duplicate counts, and offset gap statistics for each key.

    To avoid sorting a whole partition, offsets are summarized per 64-bit word, and adjacent summaries are merged in
    blocks of bounded size until one is left.
    """
    words = build_offset_bitmaps(
        log,
        keys,
        F.min(OFFSET).alias("first_offset"),
        F.max(OFFSET).alias("last_offset"),
        count("*").alias("rows"),
    ).withColumn("records", bit_count("_bits").cast("bigint"))
    gaps = regexp_extract_all(F.bin("_bits"), lit("(0+)1"))
    spans = words.withColumns(
        {
            "gaps": size(gaps).cast("bigint"),
            "longest_gap": coalesce(length(array_max(gaps)), lit(0)).cast("bigint"),
            # Flipping the sign bit preserves ordering and makes the shifts below converge on one block for any offsets.
            "_block": shiftrightunsigned(
                col("first_offset").bitwiseXOR(-(1 << 63)), WORD_BITS
            ),
        }
    )
    for _ in range(WORD_BITS, 64, BLOCK_BITS):
        spans = _merge_spans(
            spans.withColumn("_block", shiftright("_block", BLOCK_BITS)),
            [*keys, "_block"],
        )
    return spans.select(
        *keys,
        "first_offset",
        "last_offset",
        "records",
        (col("rows") - col("records")).alias("repeats"),
        "gaps",
        (col("last_offset") - col("first_offset") - col("records") + 1).alias(
            "missing"
        ),
        "longest_gap",
    )


def _merge_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    previous_end = lag("last_offset").over(
        Window.partitionBy(*keys).orderBy("first_offset")
    )
    return (
        spans.withColumn("_gap", col("first_offset") - previous_end - 1)
        .groupBy(*keys)
        .agg(
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            F.sum("rows").alias("rows"),
            F.sum("records").alias("records"),
            (F.sum("gaps") + count_if(col("_gap") > 0)).alias("gaps"),
            greatest(F.max("longest_gap"), F.max("_gap")).alias("longest_gap"),
        )
    )
