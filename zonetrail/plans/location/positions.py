"""Latest user positions, and position backfill for events without coordinates."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, isnull, row_number, struct, when

from zonetrail.functions.geo import distance_km
from zonetrail.functions.times import DAY, to_micros, micros_between
from zonetrail.operators.rows import greatest_per_group, repeat_rows
from zonetrail.operators.timeline import Timelines, latest
from zonetrail.operators.zoning import Zones
from zonetrail.sources.events import (
    filter_with_actor,
    filter_with_event_time,
    filter_with_position,
    get_sent_messages,
    parse_events,
)

# Sort key for selecting a user's latest message. Nulls sort lowest.
LATEST_ORDER = ("event_time", "message_id", "lat", "lon")


def latest_messages(messages: DataFrame) -> DataFrame:
    """Return each user's latest message, with no fallback to an older one if it has no position.

    Can be applied incrementally to the union of a previous result and newer messages.
    """
    return greatest_per_group(messages, ["user_id"], LATEST_ORDER)


def user_positions(raw: DataFrame) -> DataFrame:
    """Return ``user_id``, ``event_time``, ``lat`` and ``lon`` for users whose latest message has a position."""
    return filter_with_position(latest_messages(get_sent_messages(raw))).drop(
        "message_id"
    )


def get_latest_zoned_messages(
    messages: DataFrame, zones: Zones, *zone_columns: str
) -> DataFrame:
    """Return each sender's latest message with its zone and the requested ``zone_columns``."""
    return zones.assign(
        latest_messages(messages).select(
            "user_id", "message_id", "event_time", "lat", "lon"
        ),
        *zone_columns
    )


def rank_zones_by_distance(positions: DataFrame, zones: Zones) -> DataFrame:
    """Compute ``distance_km`` from each user to every zone centre, with ``zone_rank`` 1 for the nearest."""
    distances = zones.describe(
        zones.for_each(positions), "lat", "lng", prefix="centre_"
    ).select(
        "user_id",
        "zone_id",
        distance_km("lat", "lon", "centre_lat", "centre_lng").alias("distance_km"),
    )
    distance_window = Window.partitionBy("user_id").orderBy("distance_km", "zone_id")
    return distances.withColumn("zone_rank", row_number().over(distance_window))


def backfill_positions(
    raw: DataFrame, zones: Zones, max_age: timedelta = DAY
) -> DataFrame:
    """Return timestamped events that lack a position, filled with the actor's last known position.

    ``source_time``, ``lat``, ``lon`` and ``zone_id`` are null if the actor has no position within ``max_age`` before
    the event.
    """
    is_missing_position = isnull("lat")
    event_to_fill = when(is_missing_position, struct("event_type", "message_id"))
    events = filter_with_event_time(filter_with_actor(parse_events(raw))).withColumn(
        "question", event_to_fill
    )
    event_counts = events.groupBy(
        "user_id", "event_time", "question", "lat", "lon"
    ).count()

    # The "question" column is null for events with a position, so they sort first on equal timestamps.
    timelines = Timelines(
        event_counts, "user_id", ["event_time", "question", "lat", "lon"]
    )
    known_position = when(
        ~is_missing_position,
        struct(col("event_time").alias("source_time"), "lat", "lon"),
    )
    is_recent = micros_between("source.source_time", "event_time") <= to_micros(max_age)
    backfilled = (
        timelines.look_back(source=latest(known_position))
        .filter(is_missing_position)
        .withColumn("source", when(is_recent, col("source")))
        .select("user_id", "question.*", "event_time", "source.*", "count")
    )
    return zones.assign(repeat_rows(backfilled, "count"))
