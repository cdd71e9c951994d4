"""Subscriber overlap between channels, avoiding a quadratic self-join for heavy users with thousands of channels.

Channels are grouped by their set of heavy subscribers. The overlap from heavy users is identical for all channel pairs
across two groups, so it is computed once per group pair.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, col, concat_ws, count, lit, xxhash64

from zonetrail.operators.overlap import (
    MAX_SHORT_LIST,
    find_overlapping_pairs,
    find_shared_items,
)
from zonetrail.operators.rows import (
    both_ways,
    least_per_group,
    skew_join,
    union_all,
    with_group_size,
)
from zonetrail.sinks.scratch import materialize


class ChannelOverlaps(NamedTuple):
    """All channel pairs with at least two ``shared_users``, in both directions.

    Attributes:
        listed: ``channel`` and ``related_channel`` for pairs that share at least one non-heavy user.
        groups: The ``group`` of each ``channel`` that has a heavy subscriber.
        between_groups: ``group`` and ``related_group`` (possibly equal) covering all remaining pairs.
    """

    listed: DataFrame
    groups: DataFrame
    between_groups: DataFrame


def channel_overlaps(
    members: DataFrame, heavy_above: int = MAX_SHORT_LIST
) -> ChannelOverlaps:
    """Compute overlaps from deduplicated memberships. Users with more than ``heavy_above`` channels count as heavy."""
    members = materialize(
        with_group_size(members.select("channel", "user_id"), "user_id", "own"),
        "memberships",
    )
    heavy_members = members.filter(col("own") > heavy_above)
    light_members = members.filter(col("own") <= heavy_above)
    # Identify each set of heavy subscribers by a 128-bit hash, since the set itself can be too large for one row.
    subscriber_hash = concat_ws(
        ":", *(bit_xor(xxhash64(lit(seed), "user_id")) for seed in (1, 2))
    )
    groups = heavy_members.groupBy("channel").agg(
        subscriber_hash.alias("group"), count("*").alias("shared_users")
    )
    groups = materialize(groups, "channel-groups")
    group_members = skew_join(
        heavy_members, least_per_group(groups, ["group"], ["channel"]), "channel"
    )
    group_members = materialize(
        group_members.selectExpr("group AS owner", "user_id AS item"), "group-members"
    )

    cross_group_overlaps = find_overlapping_pairs(group_members).selectExpr(
        "`left`", "`right`", "shared AS shared_users"
    )
    same_group_overlaps = (
        groups.filter("shared_users > 1")
        .selectExpr("group", "group AS related_group", "shared_users")
        .distinct()
    )
    group_overlaps = union_all(
        both_ways(cross_group_overlaps, "left", "right", "group", "related_group"),
        same_group_overlaps,
    )
    groups = groups.drop("shared_users")
    return ChannelOverlaps(
        _count_listed_overlaps(
            skew_join(light_members, groups, "channel", how="left"), group_members
        ),
        groups,
        group_overlaps,
    )


def _count_listed_overlaps(
    light_members: DataFrame, group_members: DataFrame
) -> DataFrame:
    group_keys = ["group", "related_group"]
    related_members = light_members.selectExpr(
        "user_id", "channel AS related_channel", "group AS related_group"
    )
    pairs = light_members.join(related_members, "user_id").filter(
        "channel < related_channel"
    )
    pairs = pairs.groupBy("channel", "related_channel", *group_keys).agg(
        count("*").alias("light")
    )
    pairs = materialize(
        pairs.filter("light > 1 OR group IS NOT NULL AND related_group IS NOT NULL"),
        "channel-pairs",
    )
    shared_heavy_users = find_shared_items(
        pairs.select(*group_keys).distinct(), *group_keys, group_members
    )
    totals = skew_join(
        pairs, shared_heavy_users.groupBy(*group_keys).count(), *group_keys, how="left"
    ).selectExpr(
        "channel", "related_channel", "light + coalesce(count, 0) AS shared_users"
    )
    return both_ways(
        totals.filter("shared_users > 1"),
        "channel",
        "related_channel",
        "channel",
        "related_channel",
    )
