"""Top-k friend suggestions per user, without enumerating every pair in dense areas.

Candidates are ranked by shared channel count, then distance, then id. The search expands in steps, in order of distance
and id. Once a user has k suggestions and the last shares m channels, a new candidate must share more than m to qualify.
At least one of those channels is outside the user's m most popular, so later steps prune those m channels. If there
are no dense areas, the search takes a single step.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit

from zonetrail.functions.geo import grid_cell, km_to_chord
from zonetrail.operators.overlap import find_shared_items
from zonetrail.operators.proximity import join_within_radius
from zonetrail.operators.rows import (
    both_ways,
    skew_join,
    top_per_group,
    union_all,
    with_group_size,
)
from zonetrail.operators.tiling import tiled_join
from zonetrail.operators.timeline import Timelines, total
from zonetrail.plans.social.recommendations import RADIUS_KM
from zonetrail.plans.social.relations import PAIR_KEYS
from zonetrail.sinks.scratch import materialize, materialize_with_count

TARGET_CANDIDATE_COUNT = 200

_SUGGESTION_KEYS = ["user_id", "candidate_id"]
_MIN_RADIUS_KM = 1e-4


def get_top_suggestions(
    positions: DataFrame,
    members: DataFrame,
    contacts: DataFrame,
    per_user: int = 10,
    crowd: int = TARGET_CANDIDATE_COUNT,
) -> DataFrame:
    """Return each user's top ``per_user`` candidates from the recommended pairs, ranked by ``suggestion_rank``.

    ``crowd`` is the approximate limit on candidates per user and channel in the first search step. The result is
    exact for any value.
    """
    member_positions = materialize(
        members.join(positions.select("user_id", "lat", "lon"), "user_id"), "members"
    )
    steps = _build_search_steps(member_positions, crowd)
    contacts = both_ways(contacts.select(*PAIR_KEYS), *PAIR_KEYS, *_SUGGESTION_KEYS)
    seeking = member_positions
    suggestions = None
    if len(steps) > 1:
        contacts = materialize(contacts, "contacts")
        seeking = materialize(_with_popularity_rank(member_positions), "seeking")
    for search_step in steps:
        matches = search_step(seeking.select(*member_positions.columns)).filter(
            "user_id != candidate_id"
        )
        if suggestions is not None:
            # Recompute shared channels so that pruned channels are still counted.
            matches = union_all(
                matches, suggestions.select(*matches.columns)
            ).distinct()
            matches = find_shared_items(
                matches,
                *_SUGGESTION_KEYS,
                member_positions.selectExpr("user_id AS owner", "channel AS item"),
            )
        candidates = matches.groupBy(*_SUGGESTION_KEYS).agg(
            count("*").alias("shared_channels"), expr("min(distance_km) km")
        )
        non_contacts = candidates.withColumnRenamed("km", "distance_km").join(
            contacts, _SUGGESTION_KEYS, "left_anti"
        )
        order_by = [desc("shared_channels"), "distance_km", "candidate_id"]
        suggestions = materialize(
            top_per_group(
                non_contacts, ["user_id"], order_by, per_user, "suggestion_rank"
            ),
            "suggestions",
        )
        if search_step is steps[-1]:
            break
        thresholds = suggestions.filter(col("suggestion_rank") == per_user).selectExpr(
            "user_id", "shared_channels AS beaten"
        )
        seeking = skew_join(seeking, thresholds, "user_id", how="left").filter(
            "(popularity <= beaten) IS NOT TRUE"
        )
        seeking, remaining_count = materialize_with_count(
            seeking.drop("beaten"), "seeking"
        )
        if not remaining_count:
            break
    return suggestions.select(
        "user_id", "suggestion_rank", "candidate_id", "shared_channels", "distance_km"
    )


def _with_popularity_rank(member_positions: DataFrame) -> DataFrame:
    """Add a 1-based ``popularity`` rank to each user's 100 largest channels. Unranked channels are never pruned."""
    with_subscriber_counts = with_group_size(
        member_positions.select("channel", "user_id"), "channel", "subscribers"
    )
    ranked = top_per_group(
        with_subscriber_counts,
        ["user_id"],
        [desc("subscribers"), "channel"],
        100,
        "popularity",
    )
    return member_positions.join(
        ranked.drop("subscribers"), ["user_id", "channel"], "left"
    )


def _build_search_steps(
    member_positions: DataFrame, crowd: int
) -> list[Callable[[DataFrame], DataFrame]]:
    """Build the candidate search functions: lowest ids at the same position first, then increasing radii."""

    def max_group_size(df: DataFrame, *keys) -> int:
        return df.groupBy("channel", *keys).count().agg(F.max("count")).first()[0] or 0

    radii = [RADIUS_KM]
    distinct_positions = member_positions.select("channel", "lat", "lon").distinct()
    while (
        radii[0] > _MIN_RADIUS_KM
        and max_group_size(distinct_positions, grid_cell(km_to_chord(radii[0]))) > crowd
    ):
        radii.insert(0, radii[0] / 4)
    steps = []
    if (max_colocated := max_group_size(member_positions, "lat", "lon")) > crowd:
        users = member_positions.selectExpr(
            "user_id", "xxhash64(lat, lon) AS spot"
        ).distinct()
        user_ranks = Timelines(users, "spot", ["user_id"]).look_back(
            place=total(lit(1))
        )
        ranked_members = materialize(
            skew_join(member_positions, user_ranks, "user_id"), "queues"
        )
        limit = crowd
        while limit < max_colocated:
            steps.append(
                partial(
                    _find_candidates_at_same_position,
                    ranked_members.filter(col("place") < limit),
                )
            )
            limit *= 16
    return steps + [
        partial(_find_candidates_within_radius, radius_km, member_positions)
        for radius_km in radii
    ]


def _find_candidates_at_same_position(
    offered: DataFrame, seeking: DataFrame
) -> DataFrame:
    join_keys = ["channel", "lat", "lon"]
    matches = tiled_join(
        seeking,
        offered.selectExpr(*join_keys, "user_id AS candidate_id"),
        join_keys,
        lit(True),
    )
    return matches.selectExpr(*_SUGGESTION_KEYS, "0d AS distance_km")


def _find_candidates_within_radius(
    radius_km: float, offered: DataFrame, seeking: DataFrame
) -> DataFrame:
    matches = join_within_radius(seeking, offered, radius_km, keys=["channel"])
    return matches.selectExpr(
        "left.user_id", "right.user_id AS candidate_id", "distance_km"
    )
