"""Friend recommendations: users who share a channel, were last seen close together, and have never been in contact."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import any_value, col, count

from zonetrail.functions.geo import distance_km
from zonetrail.operators.overlap import find_overlapping_pairs
from zonetrail.operators.proximity import close_pairs
from zonetrail.operators.rows import both_ways, skew_join
from zonetrail.operators.zoning import Zones
from zonetrail.plans.location.positions import user_positions
from zonetrail.plans.social.relations import (
    PAIR_KEYS,
    contact_pairs,
    memberships,
    exclude_contacts,
)
from zonetrail.sinks.scratch import materialize
from zonetrail.sources.events import SUBSCRIPTION

RADIUS_KM = 1.0


def find_nearby_members(
    positions: DataFrame,
    members: DataFrame,
    radius_km: float = RADIUS_KM,
    involving: str | None = None,
) -> DataFrame:
    """Return the member pairs of each ``channel`` that are strictly within the radius, with their ``distance_km``.

    The join key includes both channel and grid cell, which avoids a full cross join within large channels. The matched
    ``positions`` rows are returned as the ``left`` and ``right`` structs. See ``close_pairs`` for ``involving``.
    """
    member_positions = materialize(members.join(positions, "user_id"), "members")
    pairs = close_pairs(
        member_positions, "user_id", radius_km, keys=["channel"], involving=involving
    )
    return pairs.withColumns(
        {"user_left": col("left.user_id"), "user_right": col("right.user_id")}
    )


def recommend_friends(
    nearby_pairs: DataFrame, contacts: DataFrame, *extra_exprs: str
) -> DataFrame:
    """Aggregate ``find_nearby_members`` output to one row per non-contact pair, with a ``shared_channels`` count.

    ``extra_exprs`` are SQL expressions for additional columns, which must be constant across a pair's channels.
    """
    pairs = nearby_pairs.selectExpr(*PAIR_KEYS, *extra_exprs)
    extra_aggs = (
        any_value(name).alias(name) for name in pairs.columns[len(PAIR_KEYS) :]
    )
    return exclude_contacts(
        pairs.groupBy(*PAIR_KEYS).agg(*extra_aggs, count("*").alias("shared_channels")),
        contacts,
    )


def recommended_pairs(
    raw_events: DataFrame, *extra_exprs: str, radius_km: float = RADIUS_KM
) -> DataFrame:
    """Run ``recommend_friends`` on inputs derived from raw events."""
    return recommend_friends(
        find_nearby_members(
            user_positions(raw_events), memberships(raw_events), radius_km
        ),
        contact_pairs(raw_events),
        *extra_exprs,
    )


def zoned_recommendations(
    positions: DataFrame,
    members: DataFrame,
    contacts: DataFrame,
    zones: Zones,
    radius_km: float = RADIUS_KM,
    involving: str | None = None,
) -> DataFrame:
    """Return recommended pairs with the ``zone_id`` and ``local_time`` of the left user's latest message."""
    nearby_pairs = find_nearby_members(
        zones.assign(positions, "local_time"), members, radius_km, involving
    )
    return recommend_friends(
        nearby_pairs, contacts, "left.zone_id", "left.local_time"
    ).drop("shared_channels")


def build_recommendation_mart(
    raw_events: DataFrame,
    zones: Zones,
    radius_km: float = RADIUS_KM,
    channels_from: str = SUBSCRIPTION,
) -> DataFrame:
    """Build ``zoned_recommendations`` from raw events, deriving memberships from the ``channels_from`` event type."""
    members = memberships(raw_events, channels_from)
    return zoned_recommendations(
        user_positions(raw_events), members, contact_pairs(raw_events), zones, radius_km
    )


def friends_of_friends(raw_events: DataFrame) -> DataFrame:
    """Return non-contact pairs with at least two ``mutual_friends``, and their distance if known."""
    contacts = materialize(contact_pairs(raw_events), "contacts")
    friends = both_ways(
        contacts.filter("mutual").select(*PAIR_KEYS), *PAIR_KEYS, "owner", "item"
    )
    pairs = (
        find_overlapping_pairs(friends)
        .select("left", "right", "shared")
        .toDF(*PAIR_KEYS, "mutual_friends")
    )
    pairs = exclude_contacts(pairs, contacts)
    positions = user_positions(raw_events).select("user_id", "lat", "lon")
    for user_col in PAIR_KEYS:
        pairs = skew_join(
            pairs,
            positions.toDF(user_col, f"{user_col}_lat", f"{user_col}_lon"),
            user_col,
            how="left",
        )
    distance = distance_km(
        "user_left_lat", "user_left_lon", "user_right_lat", "user_right_lon"
    )
    return pairs.select(*PAIR_KEYS, "mutual_friends", distance.alias("distance_km"))
