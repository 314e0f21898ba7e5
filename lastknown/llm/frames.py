"""DataFrame helpers that keep partitions balanced when group sizes are heavily skewed."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    lit,
    pmod,
    shiftright,
    transform,
    xxhash64,
)

from lastknown.session import get_shuffle_partitions
from lastknown.sources.folders import create_work_folder
from lastknown.sources.tables import materialize_to_parquet

_scratch: ContextVar[ExitStack | None] = ContextVar("scratch", default=None)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to Parquet in the shared folder and read it back to truncate its lineage."""
    folder = create_work_folder(df.sparkSession, label)
    if cleanup_stack := _scratch.get():
        cleanup_stack.enter_context(folder)
    return materialize_to_parquet(df, folder)


@contextmanager
def scratch_space() -> Iterator[None]:
    """On exit, delete the intermediate tables that ``materialize`` created in the block. Write results before then."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_scratch.reset, _scratch.set(cleanup_stack))
        yield


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often it is referenced, even inside lambdas."""
    return transform(array(value), lambda bound: body(bound))[0]


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    having: Column | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Add group-level aggregates to each row, keeping only the groups that satisfy ``having``.

    Unlike a window function, this never shuffles a whole group into one partition: rows are salted by ``salt_by``,
    and the aggregates are replicated only to the salts present in the group. Rows with a null key are dropped.
    """
    salted = df.withColumn(
        "_salt",
        pmod(xxhash64(salt_by), get_shuffle_partitions(df.sparkSession)).cast("int"),
    )
    groups = salted.groupBy(*keys).agg(
        collect_set("_salt").alias("_salt"),
        *(expr.alias(name) for name, expr in aggregates.items()),
    )
    if having is not None:
        groups = groups.filter(having)
    return salted.join(
        groups.withColumn("_salt", explode("_salt")), [*keys, "_salt"]
    ).drop("_salt")


def with_shuffled_offsets(
    df: DataFrame,
    group_col: str,
    id_col: str,
    amount_col: str,
    seed: int,
    tier: Column | int = 0,
) -> DataFrame:
    """Add ``offset``, the sum of ``amount_col`` over the group's preceding rows in a seeded random order.

    ``id_col`` must be unique within a group. The order is split into range buckets that are summed in parallel, so no
    task holds a whole group. The result does not depend on the bucket count. Rows with a lower ``tier`` come first.
    """
    bucket_bits = get_shuffle_partitions(df.sparkSession).bit_length() + 1
    keyed = df.withColumn("_lot", xxhash64(lit(seed), group_col, id_col))
    keyed = keyed.withColumn(
        "_lane", shiftright("_lot", 64 - bucket_bits) + tier * 2**bucket_bits
    )

    def sum_preceding(value_col: str, keys: list[str], order_by: list[str]) -> Column:
        window = (
            Window.partitionBy(*keys)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return F.sum(value_col).over(window) - col(value_col)

    buckets = keyed.groupBy(group_col, "_lane").agg(F.sum(amount_col).alias("_total"))
    buckets = buckets.select(
        group_col,
        "_lane",
        sum_preceding("_total", [group_col], ["_lane"]).alias("offset"),
    )
    local_offset = sum_preceding(amount_col, [group_col, "_lane"], ["_lot", id_col])
    return (
        keyed.join(buckets, [group_col, "_lane"])
        .withColumn("offset", col("offset") + local_offset)
        .drop("_lot", "_lane")
    )
