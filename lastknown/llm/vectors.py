"""Column expressions on embedding vectors."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, floor, forall, lit, transform, when

from lastknown.functions.columns import is_finite


def is_valid_vector(vector: Column) -> Column:
    """Return whether a vector is non-null and has no null, NaN or infinite components."""
    return coalesce(forall(vector, is_finite), lit(False))


def quantize_vector(vector: Column, scale: int) -> Column:
    """Quantize each component x to the integer floor(scale * x). Return null for an invalid vector."""
    return when(
        is_valid_vector(vector),
        transform(vector, lambda x: floor(x.cast("double") * scale)),
    )
