"""Helpers for processing Arrow batches with NumPy in bounded memory."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

Definition = TypeVar("Definition")
Loaded = TypeVar("Loaded")

# Approximate text batch size, chosen so that the derived arrays fit in the CPU cache.
TEXT_BATCH_BYTES = 2**19


def encode_utf8(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes for use in tasks, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def iter_text_batches(texts: pa.Array | pa.ChunkedArray) -> Iterator[list[bytes]]:
    """Yield texts in order, in batches of about ``TEXT_BATCH_BYTES``. Individual texts are never split."""
    batch_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
        // TEXT_BATCH_BYTES
    )
    for start, stop in _iter_key_runs(batch_ids):
        yield texts[start:stop].to_pylist()


def map_texts(
    text: Column | str, batch_fn: Callable[[list[bytes]], Sequence], return_type: str
) -> Column:
    """Apply ``batch_fn`` to batches of texts in an Arrow UDF. It must return one ``return_type`` value per text."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_in_batches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                pa.array(batch_fn(batch), arrow_type)
                for batch in iter_text_batches(texts)
            ]
        )

    return arrow_udf(apply_in_batches, spark_type)(encode_utf8(text))


def group_batches_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Group consecutive rows by integer key into iterators of batch slices. Per-group overhead is negligible."""
    slices = (
        batch.slice(start, stop - start)
        for batch in batches
        if batch.num_rows
        for start, stop in _iter_key_runs(batch[key].to_numpy())
    )
    return groupby(slices, lambda batch_slice: batch_slice[key][0].as_py())


def cache_per_worker(
    spark: SparkSession, loader: Callable[[Definition], Loaded], definition: Definition
) -> Callable[[], Loaded]:
    """Broadcast a fixed-size ``definition`` and return a getter for tasks that loads it once per Python worker."""
    broadcast_state = spark.sparkContext.broadcast({"definition": definition})

    def get_or_load() -> Loaded:
        state = broadcast_state.value
        if "loaded" not in state:
            state["loaded"] = loader(state["definition"])
        return state["loaded"]

    return get_or_load


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the indices of the given ranges into a single array."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive ranges, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_padded_matrix(
    vectors: pa.Array | pa.ChunkedArray, dtype: type, width: int = 0
) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padded to the longest vector or to ``width``, whichever is larger."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=width)), dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _iter_key_runs(keys: np.ndarray) -> Iterator[tuple[int, int]]:
    return pairwise(
        [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
    )
