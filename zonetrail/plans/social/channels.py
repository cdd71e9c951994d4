"""Channel analytics: candidate friend pairs, subscriber overlap and top channels per zone."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, desc, expr

from zonetrail.operators.overlap import (
    MAX_SHORT_LIST,
    find_overlapping_pairs,
    find_shared_items,
    find_similar_pairs,
)
from zonetrail.operators.pair_counts import count_close_pairs
from zonetrail.operators.proximity import is_within_radius
from zonetrail.operators.rows import skew_join, top_per_group, union_all
from zonetrail.operators.zoning import Zones
from zonetrail.plans.location.positions import user_positions
from zonetrail.plans.social.overlaps import channel_overlaps
from zonetrail.plans.social.recommendations import RADIUS_KM
from zonetrail.plans.social.relations import (
    PAIR_KEYS,
    contact_pairs,
    memberships,
    exclude_contacts,
)
from zonetrail.session import run_concurrently
from zonetrail.sinks.scratch import materialize
from zonetrail.sources.events import get_channel_events, filter_with_position


def channel_sizes(members: DataFrame) -> DataFrame:
    """Count the ``subscribers`` of each ``channel``."""
    return members.groupBy("channel").agg(count("*").alias("subscribers"))


def count_channel_pairs(raw: DataFrame, radius_km: float = RADIUS_KM) -> DataFrame:
    """Count subscribers, subscriber pairs, non-contact pairs and nearby non-contact pairs per channel.

    Non-contact pairs are never enumerated. They are counted by subtracting the channel's contact pairs from all pairs.
    """
    members, positions = run_concurrently(
        raw.sparkSession,
        lambda: materialize(memberships(raw), "memberships"),
        lambda: materialize(
            user_positions(raw).select("user_id", "lat", "lon"), "positions"
        ),
    )
    contacts = contact_pairs(raw)
    for user_column in PAIR_KEYS:
        user_locations = positions.selectExpr(
            f"user_id AS {user_column}", f"struct(lat, lon) AS {user_column}_at"
        )
        contacts = skew_join(contacts, user_locations, user_column, how="left")
    contacts = contacts.select(
        *PAIR_KEYS,
        is_within_radius("user_left_at", "user_right_at", radius_km).alias("nearby"),
    )
    contact_counts = (
        find_shared_items(
            contacts, *PAIR_KEYS, _to_owner_items(members, "user_id", "channel")
        )
        .groupBy(col("item").alias("channel"))
        .agg(count("*").alias("contacts"), count_if("nearby").alias("nearby_contacts"))
    )
    return (
        channel_sizes(members)
        .join(contact_counts, "channel", "left")
        .join(
            count_close_pairs(
                members.join(positions, "user_id"), radius_km, ["channel"]
            ),
            "channel",
            "left",
        )
        .fillna(0)
        .withColumn("all_pairs", expr("subscribers * (subscribers - 1) DIV 2"))
        .selectExpr(
            "channel",
            "subscribers",
            "all_pairs",
            "all_pairs - contacts AS noncontact_pairs",
            "close_pairs - nearby_contacts AS nearby_pairs",
        )
    )


def find_non_contacts_sharing_channels(raw: DataFrame) -> DataFrame:
    """Find pairs of users who share at least two ``channels`` and have never messaged each other."""
    pairs = find_overlapping_pairs(
        _to_owner_items(memberships(raw), "user_id", "channel")
    ).drop("jaccard")
    return exclude_contacts(
        pairs.toDF(*PAIR_KEYS, "shared_channels", "channels"), contact_pairs(raw)
    )


def similar_subscribers(
    members: DataFrame, min_jaccard: float = 0.5, min_channels: int = 3
) -> DataFrame:
    """Find all user pairs with at least ``min_channels`` each and channel Jaccard similarity >= ``min_jaccard``."""
    pairs = find_similar_pairs(
        _to_owner_items(members, "user_id", "channel"), min_jaccard, min_channels
    )
    return pairs.drop("items").toDF(*PAIR_KEYS, "shared_channels", "jaccard")


def find_related_channels(
    members: DataFrame, per_channel: int = 5, heavy_above: int = MAX_SHORT_LIST
) -> DataFrame:
    """Return each channel's exact top ``per_channel`` related channels by Jaccard similarity of their subscribers.

    For a given set of shared users, smaller channels have higher similarity. Besides the pairs listed by
    ``channel_overlaps``, candidates can therefore be pruned to the few smallest channels per user and per group.
    """

    def get_smallest_channels(df: DataFrame, group_key: str) -> DataFrame:
        ranked = top_per_group(
            df, [group_key], ["subscribers", "channel"], per_channel + 1, "rank"
        )
        return ranked.selectExpr(group_key, "channel AS related_channel")

    members = materialize(members, "memberships")
    sizes = materialize(channel_sizes(members), "channel-sizes")
    listed_overlaps, groups, group_overlaps = channel_overlaps(members, heavy_above)
    single_user_candidates = skew_join(
        members,
        get_smallest_channels(skew_join(members, sizes, "channel"), "user_id"),
        "user_id",
    )
    smallest_per_group = get_smallest_channels(
        groups.join(sizes, "channel").withColumnRenamed("group", "related_group"),
        "related_group",
    )
    group_candidates = skew_join(
        groups, skew_join(group_overlaps, smallest_per_group, "related_group"), "group"
    )
    candidates = (
        union_all(
            listed_overlaps,
            group_candidates,
            single_user_candidates.selectExpr("*", "1L AS shared_users"),
        )
        .filter("channel != related_channel")
        .groupBy("channel", "related_channel")
        .agg(F.max("shared_users").alias("shared_users"))
    )
    candidates_with_sizes = skew_join(
        skew_join(candidates, sizes, "channel"),
        sizes.toDF("related_channel", "others"),
        "related_channel",
    )
    candidates = candidates_with_sizes.selectExpr(
        "*", "shared_users / (subscribers + others - shared_users) AS jaccard"
    )
    order_by = [desc("jaccard"), desc("shared_users"), "related_channel"]
    return top_per_group(
        candidates, ["channel"], order_by, per_channel, "related_rank"
    ).select("channel", "related_rank", "related_channel", "shared_users", "jaccard")


def top_channels_per_zone(
    raw: DataFrame, zones: Zones, per_zone: int = 10
) -> DataFrame:
    """Return the top channels by distinct users who subscribed in each zone, with their share of its subscribers."""
    subscriptions = zones.assign(filter_with_position(get_channel_events(raw)))
    user_count = count_distinct("user_id")
    subscriber_counts = subscriptions.groupBy("zone_id", "channel").agg(
        user_count.alias("subscribers")
    )
    return (
        top_per_group(
            subscriber_counts,
            ["zone_id"],
            [desc("subscribers"), "channel"],
            per_zone,
            "channel_rank",
        )
        .join(
            subscriptions.groupBy("zone_id").agg(user_count.alias("zone_users")),
            "zone_id",
        )
        .selectExpr(
            "zone_id",
            "channel_rank",
            "channel",
            "subscribers",
            "subscribers / zone_users AS share",
        )
    )


def _to_owner_items(
    members: DataFrame, owner_column: str, item_column: str
) -> DataFrame:
    return members.select(owner_column, item_column).toDF("owner", "item")
