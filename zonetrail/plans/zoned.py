"""Base views for most jobs: events and messages with a timestamp, a position and an assigned zone."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from zonetrail.functions.times import utc_date
from zonetrail.operators.zoning import Zones
from zonetrail.sources.events import (
    EVENT_TYPES,
    filter_with_event_time,
    filter_with_position,
    get_sent_messages,
    parse_events,
)

# Sort key for a user's messages. Messages that match on all three columns are duplicates.
MESSAGE_ORDER = ("event_time", "message_id", "zone_id")


def get_zoned_events(
    raw_events: DataFrame,
    zones: Zones,
    *zone_columns: str,
    types: Sequence[str] = EVENT_TYPES,
    **extra_columns: Column
) -> DataFrame:
    """Return parsed events that have a time and position, adding ``event_date``, ``zone_id`` and ``zone_columns``."""
    return _assign_zones(
        parse_events(raw_events, types, **extra_columns), zones, zone_columns
    )


def get_zoned_messages(
    raw_events: DataFrame, zones: Zones, *zone_columns: str
) -> DataFrame:
    """Like ``get_zoned_events``, but restricted to messages that have a sender."""
    return _assign_zones(get_sent_messages(raw_events), zones, zone_columns)


def _assign_zones(
    events: DataFrame, zones: Zones, zone_columns: Sequence[str]
) -> DataFrame:
    return zones.assign(
        filter_with_event_time(filter_with_position(events)), *zone_columns
    ).withColumn("event_date", utc_date("event_time"))
