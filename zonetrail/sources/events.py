"""Raw event readers and the canonical definitions of an event's actor, time and position."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, sha2, to_json, when

from zonetrail.functions.geo import has_valid_coordinates
from zonetrail.functions.times import parse_timestamp
from zonetrail.operators.rows import compute_once, skew_join
from zonetrail.sources.schemas import (
    EVENT_SCHEMA,
    OPTIONAL_EVENT_FIELDS,
    check_schema,
    conform_to_schema,
)

MESSAGE, REACTION, SUBSCRIPTION = EVENT_TYPES = ("message", "reaction", "subscription")
TYPE_COUNTS = ("messages", "reactions", "subscriptions")

_ACTOR_FIELDS = {
    MESSAGE: "event.message_from",
    REACTION: "event.reaction_from",
    SUBSCRIPTION: "event.user",
}


def read_events(spark: SparkSession, path: str, convert: bool = False) -> DataFrame:
    """Read raw events with the declared schema, failing fast with ``SchemaError`` on a mismatch.

    With ``convert``, accept any field type that casts losslessly to the declared one (see ``conform_to_schema``).
    """
    if convert:
        return conform_to_schema(
            spark.read.parquet(path),
            EVENT_SCHEMA,
            f"events at {path}",
            OPTIONAL_EVENT_FIELDS,
        )
    _check_event_schema(spark, path)
    return spark.read.schema(EVENT_SCHEMA).parquet(path).selectExpr(*EVENT_SCHEMA.names)


def read_event_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream raw events from Parquet files as they arrive under ``path``, oldest file first.

    The schema of existing files is validated as in ``read_events``.
    """
    if spark.read.schema(EVENT_SCHEMA).parquet(path).inputFiles():
        _check_event_schema(spark, path)
    reader = spark.readStream.schema(EVENT_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path).selectExpr(*EVENT_SCHEMA.names)


def has_type(types: Sequence[str] = EVENT_TYPES) -> Column:
    """Return a predicate matching rows whose event type is in ``types``."""
    if not types or not set(types) <= set(EVENT_TYPES):
        raise ValueError(f"Event types must be among {EVENT_TYPES}, not {types}")
    return expr(f"event_type IN ({', '.join(map(repr, types))})")


def actor_id(types: Sequence[str] = EVENT_TYPES) -> Column:
    """Return the ID of the user who sent, reacted or subscribed, or null for event types not in ``types``."""
    return expr(
        f"CASE event_type {' '.join(f'WHEN {name!r} THEN {_ACTOR_FIELDS[name]}' for name in types)} END"
    )


def event_time() -> Column:
    """Return a raw event's time: the message timestamp if it can be parsed, otherwise the server timestamp."""
    return coalesce(
        when(has_type([MESSAGE]), parse_timestamp("event.message_ts")),
        when(has_type(), parse_timestamp("event.datetime")),
    )


def has_position() -> Column:
    """Return a predicate matching raw events with valid coordinates."""
    return has_valid_coordinates("lat", "lon")


def content_hash() -> Column:
    """Return a SHA-256 hash of a raw event's type, coordinates and payload, stable across runs and deliveries."""
    # Adding zero normalizes -0.0 to 0.0; the two compare equal but serialize differently.
    content = expr("struct(event_type, lat + 0 AS lat, lon + 0 AS lon, event)")
    return sha2(to_json(content, {"ignoreNullFields": "true"}), 256)


def exclude_actors(raw_df: DataFrame, users_df: DataFrame) -> DataFrame:
    """Filter out raw events whose actor matches a ``user_id`` in ``users_df``."""
    return skew_join(
        raw_df.withColumn("user_id", actor_id()), users_df, "user_id", how="left_anti"
    ).drop("user_id")


def drop_message_bodies(raw_df: DataFrame) -> DataFrame:
    """Drop the message text field from raw events."""
    return raw_df.withColumn("event", col("event").dropFields("message"))


def parse_events(
    raw_df: DataFrame, types: Sequence[str] = EVENT_TYPES, **extra_cols: Column
) -> DataFrame:
    """Parse and flatten raw events of the given types. Spark prunes any columns that a job does not use.

    ``user_id`` is the actor. It and ``event_time`` are null when unknown; ``lat`` and ``lon`` are both null unless
    both are valid. ``extra_cols`` are evaluated against the raw row and override columns of the same name.
    """
    events_df = raw_df.filter(has_type(types))
    position_cols = {name: when(has_position(), expr(name)) for name in ("lat", "lon")}
    derived_cols = {
        "user_id": actor_id(types),
        "event_time": event_time(),
        **position_cols,
        **extra_cols,
    }
    passthrough_cols = (
        "event_type",
        "event.message_id",
        "event.message_to",
        "event.subscription_channel channel",
        "load_date",
    )
    return events_df.withColumns(derived_cols).selectExpr(
        *passthrough_cols, *derived_cols
    )


def get_sent_messages(raw_df: DataFrame) -> DataFrame:
    """Return parsed messages with a non-null sender."""
    return parse_events(raw_df.filter("event.message_from IS NOT NULL"), [MESSAGE])


def get_channel_events(raw_df: DataFrame, event_type: str = SUBSCRIPTION) -> DataFrame:
    """Return parsed events of the given type with a non-null subscriber (as ``user_id``) and ``channel``."""
    valid_df = raw_df.filter(
        "event.user IS NOT NULL AND event.subscription_channel IS NOT NULL"
    )
    return parse_events(valid_df, [event_type], user_id=expr("event.user"))


def filter_with_position(events_df: DataFrame) -> DataFrame:
    """Keep parsed events that have a position."""
    return events_df.filter("lat IS NOT NULL")


def filter_with_event_time(events_df: DataFrame) -> DataFrame:
    """Keep parsed events that have an event time."""
    return compute_once(events_df, "event_time").filter("event_time IS NOT NULL")


def filter_with_actor(events_df: DataFrame) -> DataFrame:
    """Keep parsed events that have an actor."""
    return events_df.filter("user_id IS NOT NULL")


def counts_by_type() -> list[Column]:
    """Return the count aggregates ``messages``, ``reactions`` and ``subscriptions``."""
    return [
        expr(f"count_if(event_type = {name!r}) AS {alias}")
        for name, alias in zip(EVENT_TYPES, TYPE_COUNTS)
    ]


def _check_event_schema(spark: SparkSession, path: str) -> None:
    check_schema(
        spark.read.parquet(path).schema,
        EVENT_SCHEMA,
        f"events at {path}",
        OPTIONAL_EVENT_FIELDS,
    )
