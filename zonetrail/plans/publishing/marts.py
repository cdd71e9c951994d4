"""Mart definitions and their build options."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime, timezone
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, when

from zonetrail.functions.times import utc_date
from zonetrail.operators.zoning import Zones
from zonetrail.plans.activity.mart import (
    build_activity_mart,
    daily_activity,
    get_first_messages,
    build_running_activity_mart,
)
from zonetrail.plans.social.recommendations import RADIUS_KM, build_recommendation_mart
from zonetrail.plans.social.relations import PAIR_KEYS
from zonetrail.plans.travel.stays import (
    HOME_THRESHOLD_DAYS,
    find_stays,
    build_travel_mart,
)
from zonetrail.plans.zoned import get_zoned_events
from zonetrail.sinks.reports import observe_counts
from zonetrail.sinks.scratch import materialize_with_metrics
from zonetrail.sources.events import (
    EVENT_TYPES,
    MESSAGE,
    SUBSCRIPTION,
    TYPE_COUNTS,
    filter_with_actor,
    has_type,
    parse_events,
)


@dataclass(frozen=True)
class MartOptions:
    """Configuration for building the marts.

    Attributes:
        home_after_days: Number of days a stay must exceed for the city to become the user's home.
        radius_km: Exclusive upper bound on the distance between the latest positions of recommended users.
        by_year: Group weeks and months by year in the zone marts.
        processed_at: Processing timestamp for the recommendations. Defaults to the start of their build.
        loaded_until: Inclusive load date cutoff, for point-in-time rebuilds.
        account_scores: Path to a table with ``user_id`` and ``automated``. Events of automated accounts are excluded.
        convert_types: Accept event fields with mismatched types if they can be cast losslessly.
        counted_types: Event types counted in the zone marts.
        count_server_times: Whether the zone marts fall back to the server timestamp when a message has no timestamp.
        any_message_is_first: Whether a message without a timestamp or position can be a sender's first, in which case
            the zone marts count no registration for that sender. Null timestamps then sort first.
        channels_from: Event type from which channel memberships are derived.
        legacy_angles: Assign zones using the legacy formula, which treated degrees as radians.
    """

    home_after_days: int = HOME_THRESHOLD_DAYS
    radius_km: float = RADIUS_KM
    by_year: bool = False
    processed_at: datetime | None = None
    loaded_until: date | None = None
    account_scores: str | None = None
    convert_types: bool = False
    counted_types: tuple[str, ...] = EVENT_TYPES
    count_server_times: bool = True
    any_message_is_first: bool = False
    channels_from: str = SUBSCRIPTION
    legacy_angles: bool = False


# Reproduces the legacy marts' behaviour, for reconciliation with previously published figures.
LEGACY_OPTIONS = MartOptions(
    counted_types=(MESSAGE,),
    count_server_times=False,
    any_message_is_first=True,
    channels_from=MESSAGE,
    legacy_angles=True,
)


class BuildResult(NamedTuple):
    """A mart's ``rows`` and a ``gaps`` callback that takes the published rows and returns excluded event counts."""

    rows: DataFrame
    gaps: Callable[[DataFrame], dict] = lambda published: {}


class Mart(NamedTuple):
    """A mart's default directory ``name`` and the function to ``build`` it from raw events."""

    name: str
    build: Callable[[DataFrame, Zones, MartOptions], BuildResult]


def _build_user_mart(raw: DataFrame, zones: Zones, options: MartOptions) -> BuildResult:
    messages, get_quality_metrics = observe_counts(
        parse_events(raw, [MESSAGE]).select(
            "user_id", "message_id", "event_time", "lat", "lon"
        ),
        "count(*) AS messages",
        "count_if(user_id IS NULL) AS no_sender",
        "count_if(event_time IS NULL) AS no_time",
        "count_if(lat IS NULL) AS no_position",
    )
    zoned_messages = zones.assign(
        messages.dropna(subset=["user_id", "event_time", "lat"])
    )
    mart_df = build_travel_mart(
        find_stays(zoned_messages, zones), zones, options.home_after_days
    )
    return BuildResult(
        mart_df, lambda published: get_quality_metrics(not published.isEmpty())
    )


def _build_zone_mart(raw: DataFrame, zones: Zones, options: MartOptions) -> BuildResult:
    events = zones.assign(
        parse_events(_with_counted_times(raw, options), options.counted_types)
    )
    events = events.withColumn("event_date", utc_date("event_time"))
    daily_counts, quality_metrics = materialize_with_metrics(
        daily_activity(events, options.any_message_is_first).withColumn(
            "counted", sum(map(col, TYPE_COUNTS))
        ),
        "daily",
        events=expr("coalesce(sum(counted), 0)"),
        no_time=expr("coalesce(sum(if(event_date IS NULL, counted, 0)), 0)"),
        no_position=expr("coalesce(sum(if(zone_id IS NULL, counted, 0)), 0)"),
    )
    return BuildResult(
        build_activity_mart(daily_counts, options.by_year),
        lambda published: quality_metrics,
    )


def _build_running_zone_mart(
    raw: DataFrame, zones: Zones, options: MartOptions
) -> BuildResult:
    raw = _with_counted_times(raw, options)
    events = get_zoned_events(raw, zones, types=options.counted_types)
    candidates = filter_with_actor(events)
    if options.any_message_is_first:
        candidates = zones.assign(parse_events(raw, options.counted_types))
    registrations = get_first_messages(candidates.filter(has_type([MESSAGE]))).dropna(
        subset=["event_time", "zone_id"]
    )
    return BuildResult(
        build_running_activity_mart(events, registrations, options.by_year)
    )


def _build_recommendation_mart(
    raw: DataFrame, zones: Zones, options: MartOptions
) -> BuildResult:
    processed_at = lit(options.processed_at or datetime.now(timezone.utc)).alias(
        "processed_dttm"
    )
    pairs = build_recommendation_mart(
        raw, zones, options.radius_km, options.channels_from
    )
    return BuildResult(pairs.select(*PAIR_KEYS, processed_at, "zone_id", "local_time"))


def _with_counted_times(raw: DataFrame, options: MartOptions) -> DataFrame:
    if options.count_server_times:
        return raw
    server_time = when(~has_type([MESSAGE]), col("event.datetime"))
    return raw.withColumn("event", col("event").withField("datetime", server_time))


USER_MART = Mart("first_mart", _build_user_mart)
ZONE_MART = Mart("second_mart", _build_zone_mart)
RUNNING_ZONE_MART = Mart("second_mart_running", _build_running_zone_mart)
RECOMMENDATION_MART = Mart("third_mart", _build_recommendation_mart)

STANDARD_MARTS = (USER_MART, ZONE_MART, RECOMMENDATION_MART)
