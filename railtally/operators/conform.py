"""Conform legacy and external tables to a declared schema."""

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    NullType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from railtally import schemas
from railtally.errors import MissingColumnsError
from railtally.functions.times import instant_to_utc, parse_utc

# Maps column names in legacy trip files to their current names.
LEGACY_TRIP_COLUMN_MAP = {
    "TripDate": "trip_start_date",
    "start_station": "location_signature_departure",
    "end_station": "location_signature_arrival",
    "start_planned": "departure_advertised",
    "start_actual": "departure_actual",
    "end_planned": "arrival_advertised",
    "end_actual": "arrival_actual",
    "duration_min": "duration_actual_minutes",
    "trip_canceled": "canceled",
}


def standard_name(name: str) -> str:
    """Convert a field name to snake case. `Order` is a reserved word, so it becomes `order_no`."""
    return (
        "order_no"
        if name == "Order"
        else re.sub(r"(?<=[a-z])(?=[A-Z])", "_", name).lower()
    )


def require_columns(
    df: DataFrame, required_cols: Iterable[str], source_name: str
) -> None:
    """Raise `MissingColumnsError` if `df` lacks required columns, reporting `source_name` and every missing column."""
    existing_cols = set(df.columns)
    if missing_cols := [name for name in required_cols if name not in existing_cols]:
        raise MissingColumnsError(
            f"Required columns are missing from {source_name}: {', '.join(missing_cols)}"
        )


def _cast_value(value: Column, source_type: DataType, target_type: DataType) -> Column:
    """Cast a value, matching nested fields by name and normalizing timestamps to UTC."""
    if source_type.simpleString() == target_type.simpleString():
        return value
    match source_type, target_type:
        case StringType(), TimestampNTZType():
            return parse_utc(value)
        case TimestampType(), TimestampNTZType() | DateType():
            return instant_to_utc(value).cast(target_type)
        case LongType(), TimestampNTZType() | DateType():
            # Convert epoch nanoseconds to microseconds, rounding down.
            micros = F.call_function(
                "div", value - F.pmod(value, F.lit(1000)), F.lit(1000)
            )
            return instant_to_utc(F.timestamp_micros(micros)).cast(target_type)
        case (
            IntegerType() | DoubleType(),
            TimestampNTZType() | ArrayType() | StructType(),
        ):
            # All-null columns written by pandas end up with a numeric type.
            return F.when(
                value.isNotNull(),
                F.raise_error(f"Found a number for {target_type.simpleString()}"),
            ).cast(target_type)
        case ArrayType(), ArrayType():
            return F.transform(
                value,
                lambda item: _cast_value(
                    item, source_type.elementType, target_type.elementType
                ),
            )
        case StructType(), StructType():
            source_fields = {
                standard_name(field.name): (value[field.name], field.dataType)
                for field in source_type
            }
            null_field = (F.lit(None), NullType())
            fields = [
                _cast_value(
                    *source_fields.get(field.name, null_field), field.dataType
                ).alias(field.name)
                for field in target_type
            ]
            return F.when(value.isNotNull(), F.struct(*fields))
    return value.cast(target_type)


def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Rename and cast the columns declared in `schema`, leaving other columns unchanged."""
    renames = {
        name: standard_name(name) for name in df.columns if name not in schema.names
    }
    if renames := {old: new for old, new in renames.items() if new in schema.names}:
        df = df.withColumnsRenamed(renames)
    casts = {
        field.name: _cast_value(
            F.col(field.name), field.dataType, schema[field.name].dataType
        )
        for field in df.schema
        if field.name in schema.names and field.dataType != schema[field.name].dataType
    }
    return df.withColumns(casts) if casts else df


def add_missing_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Add a typed null column for each field in `schema` that is missing from `df`."""
    existing_cols = set(df.columns)
    null_cols = {
        field.name: F.lit(None).cast(field.dataType)
        for field in schema
        if field.name not in existing_cols
    }
    return df.withColumns(null_cols) if null_cols else df


def conform_trips(trips: DataFrame, source_name: str = "the trips") -> DataFrame:
    """Conform trips from any schema version to the 24 standard columns, followed by any extra columns."""
    existing_cols = {standard_name(name) for name in trips.columns}
    renames = {
        old: new
        for old, new in LEGACY_TRIP_COLUMN_MAP.items()
        if new not in existing_cols
    }
    trips = cast_to_schema(trips.withColumnsRenamed(renames), schemas.TRIPS)
    require_columns(trips, schemas.TRIP_KEY, source_name)
    extra_cols = [name for name in trips.columns if name not in schemas.TRIPS.names]
    return add_missing_columns(trips, schemas.TRIPS).select(
        *schemas.TRIPS.names, *extra_cols
    )
