"""Normalize readings of any schema to the column layout that the other operators expect."""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, first, lit
from pyspark.sql.types import BinaryType, DoubleType, FloatType, StringType, StructType

from lastknown.errors import UnfitSchema
from lastknown.functions.columns import (
    LOG_COLUMNS,
    LOG_ORDER,
    SENSOR_ID,
    column,
    columns,
    is_sensor_id,
)
from lastknown.functions.evolution import is_lossless_cast


def find_sensor_id(schema: StructType) -> str:
    """Return the name of the ``sensorID`` column, ignoring case. It must be unique and of string type."""
    matches = [field for field in schema if is_sensor_id(field.name)]
    if len(matches) != 1:
        raise UnfitSchema(
            f"need exactly one {SENSOR_ID} column, found {len(matches)} in {schema.names}"
        )
    if not isinstance(matches[0].dataType, StringType):
        raise UnfitSchema(
            f"{matches[0].name} must be a string, not {matches[0].dataType.simpleString()}"
        )
    return matches[0].name


def value_columns(schema: StructType) -> list[str]:
    """Return all column names except the sensor ID and log metadata, in schema order."""
    return [
        name
        for name in schema.names
        if name not in LOG_COLUMNS and not is_sensor_id(name)
    ]


def select_id_and_values(readings: DataFrame) -> DataFrame:
    """Select the sensor ID, aliased to ``sensorID``, followed by the value columns."""
    sensor_id = column(find_sensor_id(readings.schema)).alias(SENSOR_ID)
    return readings.select(sensor_id, *columns(value_columns(readings.schema)))


def normalize_sensor_id_column(readings: DataFrame) -> DataFrame:
    """Rename the sensor ID column to ``sensorID``."""
    return readings.withColumnRenamed(find_sensor_id(readings.schema), SENSOR_ID)


def drop_null_ids(readings: DataFrame) -> DataFrame:
    """Drop readings with a null sensor ID. The empty string is a valid ID."""
    return normalize_sensor_id_column(readings).filter(col(SENSOR_ID).isNotNull())


def conform_to_schema(
    df: DataFrame, schema: StructType, keep: Sequence[str] = (), strict: bool = False
) -> DataFrame:
    """Select the ``keep`` columns, then the schema's fields, matched by name ignoring case and cast to its types.

    Missing columns are filled with nulls and extra columns are dropped. If ``strict``, extra columns and lossy casts
    raise ``UnfitSchema`` instead.
    """
    by_name = {name.lower(): name for name in df.columns}
    field_names = {name.lower() for name in schema.names}
    if len(by_name) < len(df.columns):
        raise UnfitSchema(f"some of the columns {df.columns} differ only in case")
    extra_columns = [
        name
        for name in df.columns
        if name.lower() not in field_names and name not in keep
    ]
    if strict and extra_columns:
        raise UnfitSchema(
            f"the columns {extra_columns} are not among the fields {schema.names}"
        )
    for field in schema if strict else ():
        source_type = (
            df.schema[by_name[field.name.lower()]].dataType
            if field.name.lower() in by_name
            else field.dataType
        )
        if not is_lossless_cast(field.dataType, source_type):
            raise UnfitSchema(
                f"{field.simpleString()} cannot hold every {source_type.simpleString()} exactly"
            )

    passthrough = [
        df.schema[name]
        for name in keep
        if name in df.columns and name.lower() not in field_names
    ]
    matched = [
        (
            column(by_name[f.name.lower()])
            if f.name.lower() in by_name
            else lit(None).cast(f.dataType)
        ).alias(f.name)
        for f in schema
    ]
    try:
        return df.select(*columns(f.name for f in passthrough), *matched).to(
            StructType([*passthrough, *schema])
        )
    except AnalysisException as error:
        raise UnfitSchema(
            f"{df.schema.simpleString()} does not fit {schema.simpleString()}"
        ) from error


def drop_exact_duplicates(df: DataFrame, keys: Sequence[str] = LOG_ORDER) -> DataFrame:
    """Deduplicate identical rows, identified by their ``keys`` columns.

    Unlike ``dropDuplicates``, this also groups by string and binary columns, so Spark can hash instead of sort. Floats
    are never returned as grouping keys, which would normalize -0.0 to 0.0. Duplicates are combined before the shuffle.
    """
    group_keys, aggregates = [], []
    for index, field in enumerate(df.schema):
        value = column(field.name)
        is_float = isinstance(field.dataType, (FloatType, DoubleType))
        is_group_key = field.name in keys or isinstance(
            field.dataType, (StringType, BinaryType)
        )
        if is_group_key:
            group_keys.append(value.alias(f"_key_{index}") if is_float else value)
        if is_float or not is_group_key:
            aggregates.append(first(value).alias(field.name))
    deduplicated = (
        df.groupBy(*group_keys).agg(*aggregates) if aggregates else df.distinct()
    )
    return deduplicated.select(*columns(df.columns))
