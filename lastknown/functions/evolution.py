"""Schema evolution helpers for reading values written with a different schema version."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, struct, transform, transform_values, when
from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    FractionalType,
    IntegerType,
    IntegralType,
    LongType,
    MapType,
    NullType,
    NumericType,
    ShortType,
    StringType,
    StructField,
    StructType,
)

# Within each chain, a type can be promoted losslessly to any later type.
TYPE_PROMOTIONS = (
    (ByteType(), ShortType(), IntegerType(), LongType()),
    (ByteType(), ShortType(), IntegerType(), DoubleType()),
    (ByteType(), ShortType(), FloatType(), DoubleType()),
)


def widen_type(dtype: DataType) -> DataType:
    """Recursively widen int to long and float to double, to accommodate later schema versions that widen them."""
    match dtype:
        case IntegerType():
            return LongType()
        case FloatType():
            return DoubleType()
        case ArrayType():
            return ArrayType(widen_type(dtype.elementType))
        case MapType():
            return MapType(dtype.keyType, widen_type(dtype.valueType))
        case StructType():
            return StructType(
                [StructField(field.name, widen_type(field.dataType)) for field in dtype]
            )
    return dtype


def is_lossless_cast(target: DataType, source: DataType) -> bool:
    """Return whether the target type can represent every value of the source type."""
    match source, target:
        case NullType(), _:
            return True
        case StructType(), StructType():
            target_types = {field.name.lower(): field.dataType for field in target}
            return all(
                is_lossless_cast(target_types.get(field.name.lower()), field.dataType)
                for field in source
            )
        case ArrayType(), ArrayType():
            return is_lossless_cast(target.elementType, source.elementType)
        case MapType(), MapType():
            return source.keyType == target.keyType and is_lossless_cast(
                target.valueType, source.valueType
            )
        case DecimalType(), DecimalType():
            return (
                source.scale <= target.scale
                and source.precision - source.scale <= target.precision - target.scale
            )
    return source == target or any(
        source in chain and target in chain[chain.index(source) :]
        for chain in TYPE_PROMOTIONS
    )


def promote(value: Column, source: DataType, target: DataType) -> Column:
    """Cast a value to the target type, or to null if it is incompatible. Struct fields match by name, ignoring case."""
    match source, target:
        case _ if source == target:
            return value
        case StructType(), StructType():
            source_fields = {field.name.lower(): field for field in source}

            def promote_field(field: StructField) -> Column:
                matched = source_fields.get(field.name.lower())
                promoted = (
                    promote(value[matched.name], matched.dataType, field.dataType)
                    if matched
                    else lit(None)
                )
                return promoted.cast(field.dataType).alias(field.name)

            return when(value.isNotNull(), struct(*map(promote_field, target)))
        case ArrayType(), ArrayType():
            return transform(
                value,
                lambda item: promote(item, source.elementType, target.elementType),
            )
        case MapType(), MapType():
            return transform_values(
                value, lambda _, item: promote(item, source.valueType, target.valueType)
            )
        case (
            (IntegralType(), NumericType())
            | (FractionalType(), FractionalType())
            | (_, StringType())
        ):
            return value.try_cast(target)
    return lit(None).cast(target)
