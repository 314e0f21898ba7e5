"""Hot key detection and salted joins for skewed data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    count,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from lastknown.session import get_shuffle_partitions

MIN_HOT_ROWS = 25_000

# The maximum number of items that Spark's approx_top_k can return at the accuracy used here.
MAX_HOT_KEYS = 31_250


def frequent_items(item: Column, k: int) -> Column:
    """Aggregate the top ``k`` items as structs of ``item`` and approximate ``count``, using a fixed-size sketch.

    The error in each count is less than ``1 / (10 * k)`` of the total row count.
    """
    return call_function("approx_top_k", item, lit(k), lit(32 * k))


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the hashes of the keys with too many rows for one task. This scans the key columns once."""
    # At most k keys can each exceed 1 / k of the rows, so the top k includes every hot key.
    k = min(4 * get_shuffle_partitions(df.sparkSession), MAX_HOT_KEYS)
    stats = df.agg(
        count("*").alias("rows"), frequent_items(xxhash64(*keys), k).alias("top")
    ).first()
    threshold = max(MIN_HOT_ROWS, stats.rows / k)
    return [entry["item"] for entry in stats.top if entry["count"] > threshold]


def salted_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_columns: Sequence[str],
    how: str = "inner",
    hot: Sequence[int] | None = None,
) -> DataFrame:
    """Inner or left join ``skewed_df`` to ``lookup_df``, which must have a bounded number of rows per key.

    Hot keys are salted by ``salt_columns`` to spread them across tasks, and only their rows in ``lookup_df`` are
    replicated. Pass their hashes as ``hot`` when they are cheaper to compute from a source other than ``skewed_df``.
    """
    hot = find_hot_keys(skewed_df, keys) if hot is None else hot
    if not hot:
        return skewed_df.join(lookup_df, list(keys), how)
    num_salts = 4 * get_shuffle_partitions(skewed_df.sparkSession)
    is_hot = xxhash64(*keys).isin(*hot)
    salted = skewed_df.withColumn(
        "_salt", when(is_hot, pmod(F.hash(*salt_columns), lit(num_salts))).otherwise(0)
    )
    replicated = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")
