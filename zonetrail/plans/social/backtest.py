"""Backtest friend recommendations against later contacts, without enumerating all pairs in dense groups.

Users are grouped by ``circle``, a composite key of their zone and largest channel. All nearby pairs within a circle
share a channel and a zone, so they can be counted directly. Only cross-circle pairs are enumerated, and contact pairs
are checked individually.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from zonetrail.operators.overlap import find_shared_items
from zonetrail.operators.pair_counts import count_close_pairs
from zonetrail.operators.proximity import close_pairs, is_within_radius
from zonetrail.operators.rows import (
    greatest_per_group,
    skew_join,
    union_all,
    with_group_size,
)
from zonetrail.operators.zoning import Zones
from zonetrail.plans.social.recommendations import RADIUS_KM
from zonetrail.plans.social.relations import PAIR_KEYS
from zonetrail.sinks.scratch import materialize


def backtest(
    positions: DataFrame,
    members: DataFrame,
    contacts: DataFrame,
    later_contacts: DataFrame,
    zones: Zones,
) -> DataFrame:
    """Count ``recommended``, later ``contacted`` and mutually contacted (``both_ways``) pairs by left user's zone."""
    members = materialize(members, "memberships")
    largest_channels = greatest_per_group(
        with_group_size(members, "channel", "size"), ["user_id"], ["size", "channel"]
    )
    users = zones.assign(positions.join(largest_channels, "user_id"))
    users = materialize(
        users.selectExpr("user_id", "lat", "lon", "struct(zone_id, channel) AS circle"),
        "users",
    )
    located_members = materialize(skew_join(members, users, "user_id"), "members")

    same_circle_counts = count_close_pairs(users, RADIUS_KM, ["circle"]).selectExpr(
        "circle.zone_id", "close_pairs AS pairs"
    )
    cross_circle_pairs = close_pairs(
        located_members, "user_id", RADIUS_KM, keys=["channel"], apart="circle"
    )
    cross_circle_pairs = cross_circle_pairs.selectExpr(
        "left.circle.zone_id", "left.user_id user_left", "right.user_id user_right"
    ).distinct()
    nearby_contacts = _filter_nearby_member_contacts(
        union_all(contacts.selectExpr(*PAIR_KEYS, "true AS known"), later_contacts),
        users,
        located_members,
    )
    partial_counts = union_all(
        same_circle_counts,
        cross_circle_pairs.selectExpr("zone_id", "1L AS pairs"),
        nearby_contacts.selectExpr(
            "zone_id",
            "if(known, -1L, 0L) AS pairs",
            "if(known, NULL, mutual) AS mutual",
        ),
    )
    return (
        partial_counts.groupBy("zone_id")
        .agg(
            F.sum("pairs").alias("recommended"),
            count("mutual").alias("contacted"),
            count_if("mutual").alias("both_ways"),
        )
        .filter("recommended > 0")
        .withColumn("contact_rate", col("contacted") / col("recommended"))
    )


def _filter_nearby_member_contacts(
    contacts: DataFrame, users: DataFrame, located_members: DataFrame
) -> DataFrame:
    """Return the distinct contact pairs that are nearby and share a channel, with the left user's ``zone_id``."""
    pairs = contacts.groupBy(*PAIR_KEYS).agg(
        expr("count(known) > 0 AS known"), F.max("mutual").alias("mutual")
    )
    user_locations = users.selectExpr("user_id", "struct(lat, lon, circle.zone_id)")
    for user_column in PAIR_KEYS:
        pairs = skew_join(
            pairs, user_locations.toDF(user_column, f"{user_column}_at"), user_column
        )
    nearby_pairs = pairs.filter(
        is_within_radius("user_left_at", "user_right_at", RADIUS_KM)
    )
    nearby_pairs = nearby_pairs.select(
        *PAIR_KEYS, "known", "mutual", "user_left_at.zone_id"
    )
    return (
        find_shared_items(
            nearby_pairs,
            *PAIR_KEYS,
            located_members.selectExpr("user_id AS owner", "channel AS item"),
        )
        .drop("item")
        .distinct()
    )
