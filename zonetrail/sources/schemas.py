"""Input schema definitions and validation."""

from collections.abc import Collection, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, lit, struct, when
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructType,
)

from zonetrail.functions.times import to_local_timestamp

EVENT_SCHEMA = (
    StructType()
    .add("event_type", StringType())
    .add("lat", DoubleType())
    .add("lon", DoubleType())
    .add(
        "event",
        StructType()
        .add("message_id", LongType())
        .add("message_from", LongType())
        .add("message_to", LongType())
        .add("message_ts", StringType())
        .add("datetime", StringType())
        .add("reaction_from", LongType())
        .add("reaction_type", StringType())
        .add("user", LongType())
        .add("subscription_channel", StringType())
        .add("message", StringType()),
    )
    .add("load_date", DateType())
)

# Fields that the marts do not require. They are read as null when missing from a feed.
OPTIONAL_EVENT_FIELDS = ("load_date", "event.message", "event.reaction_type")

# Zone file columns are read as strings, so invalid values can be reported instead of failing the read.
ZONE_FILE_SCHEMA = (
    StructType()
    .add("id", StringType())
    .add("city", StringType())
    .add("lat", StringType())
    .add("lng", StringType())
    .add("timezone", StringType())
)

# Maps each target type to the source types that can be cast to it losslessly.
_CONVERTIBLE_TYPES = {
    "bigint": ("tinyint", "smallint", "int"),
    "double": ("tinyint", "smallint", "int", "float"),
    "string": ("timestamp", "timestamp_ntz"),
}


class SchemaError(ValueError):
    """Raised when an input field is missing or has an unexpected type."""


def check_schema(
    actual: StructType,
    expected: StructType,
    source: str,
    optional_fields: Collection[str] = (),
    convert: bool = False,
) -> None:
    """Validate a schema, raising a ``SchemaError`` that lists all missing required fields and type mismatches.

    With ``convert``, also accept types that ``conform_to_schema`` can cast.
    """
    actual_types = dict(_iter_leaf_types(actual))
    errors = []
    for name, expected_type in _iter_leaf_types(expected):
        if name not in actual_types:
            if name not in optional_fields:
                errors.append(f"{name} is missing")
        elif actual_types[name] != expected_type and not (
            convert and _is_convertible(actual_types[name], expected_type)
        ):
            errors.append(
                f"{name} is {actual_types[name].simpleString()} instead of {expected_type.simpleString()}"
            )
    if errors:
        raise SchemaError(f"Cannot read {source}: {'; '.join(errors)}")


def conform_to_schema(
    df: DataFrame,
    schema: StructType,
    source: str,
    optional_fields: Collection[str] = (),
) -> DataFrame:
    """Select and cast fields by name to match ``schema``. Raise ``SchemaError`` if this cannot be done losslessly.

    Numeric types are widened, and timestamps become UTC strings with microsecond precision. Missing
    ``optional_fields`` are filled with null, and null structs stay null.
    """
    check_schema(df.schema, schema, source, optional_fields, convert=True)
    actual_types = dict(_iter_leaf_types(df.schema))

    def cast_field(name: str, target_type: DataType) -> Column:
        if isinstance(target_type, StructType):
            fields = (
                cast_field(f"{name}.{field.name}", field.dataType).alias(field.name)
                for field in target_type
            )
            return when(isnotnull(name), struct(*fields))
        if name not in actual_types:
            return lit(None).cast(target_type)
        return (
            to_local_timestamp(name, "'UTC'")
            if actual_types[name].simpleString() == "timestamp"
            else col(name)
        ).cast(target_type)

    return df.select(
        *(cast_field(field.name, field.dataType).alias(field.name) for field in schema)
    )


def _is_convertible(source_type: DataType, target_type: DataType) -> bool:
    return source_type.simpleString() in _CONVERTIBLE_TYPES.get(
        target_type.simpleString(), ()
    )


def _iter_leaf_types(
    schema: StructType, prefix: str = ""
) -> Iterator[tuple[str, DataType]]:
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from _iter_leaf_types(field.dataType, f"{prefix}{field.name}.")
        else:
            yield prefix + field.name, field.dataType
