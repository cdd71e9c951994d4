"""Channel recommendations for each subscriber, based on association rules between channels.

A rule's confidence measures how strongly subscribing to one channel predicts subscribing to another. Each candidate
is scored by its strongest rule among those whose antecedent matches the user's channels. Candidates without a rule
fall back to a popularity score, which ranks below every rule-based score.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, least, lit

from zonetrail.operators.overlap import MAX_SHORT_LIST
from zonetrail.operators.rows import skew_join, top_per_group, union_all
from zonetrail.operators.timeline import Timelines, total
from zonetrail.plans.social.channels import channel_sizes
from zonetrail.plans.social.overlaps import ChannelOverlaps, channel_overlaps
from zonetrail.sinks.scratch import materialize, materialize_with_count

# Pseudocount added to each channel's subscriber count, which shrinks the confidence of rules from tiny channels.
_SHRINKAGE = 5

# Rule antecedents (premises): a specific channel, any channel in a group, or empty for the popularity fallback.
_CHANNEL_PREMISE = "concat('has ', channel) AS premise"
_GROUP_PREMISE = "concat('in ', group) AS premise"
_DEFAULT_PREMISE = "'anyone' AS premise"
# Rule support is discounted by one, since a single shared subscriber is treated as noise.
_SCORE = f"nvl2(subscribers, 1 + (support - 1) / (subscribers + {_SHRINKAGE}), support / (support + 1))"


def suggest_channels(
    members: DataFrame, per_user: int = 10, heavy_above: int = MAX_SHORT_LIST
) -> DataFrame:
    """Return the top channels each subscriber has not joined, with ``suggestion_rank`` and ``score``.

    A user with n channels is already subscribed to at most n of a premise's consequents, so only its top
    n + ``per_user`` rules need scoring. The result is identical to scoring every channel for every user.
    """
    members = materialize(members, "memberships")
    sizes = materialize(channel_sizes(members), "channel-sizes")
    overlaps = channel_overlaps(members, heavy_above)
    rules = _rank_association_rules(overlaps, sizes)
    members_with_sizes = skew_join(members, sizes, "channel")
    # Within a group, the user's smallest channel yields the highest-confidence rules.
    by_user_group = skew_join(members_with_sizes, overlaps.groups, "channel").groupBy(
        "user_id", "group"
    )
    premises = union_all(
        members_with_sizes.selectExpr("user_id", _CHANNEL_PREMISE, "subscribers"),
        by_user_group.agg(F.min("subscribers").alias("subscribers")).selectExpr(
            "user_id", _GROUP_PREMISE, "subscribers"
        ),
        members.selectExpr("user_id", _DEFAULT_PREMISE).distinct(),
    )
    premises = skew_join(
        premises,
        members.groupBy("user_id").agg(count("*").alias("own_channels")),
        "user_id",
    )
    depth = least(col("own_channels") + per_user, "count")
    premises = skew_join(
        premises, rules.groupBy("premise").count(), "premise"
    ).withColumn("depth", depth)
    premises = materialize(
        premises.select("user_id", "premise", "subscribers", "depth"), "premises"
    )
    return _find_top_consequents(
        premises, rules, members, per_user, first_depth=heavy_above + per_user
    )


def _find_top_consequents(
    premises: DataFrame,
    rules: DataFrame,
    members: DataFrame,
    per_user: int,
    first_depth: int,
) -> DataFrame:
    """Scan each premise's ranked rules in growing batches until the next cannot enter the user's top ``per_user``."""
    previous_results, start, stop = [], 0, first_depth
    while True:
        batch = premises.selectExpr(
            "*", f"explode(sequence({start}L, least(depth, {stop}) - 1)) AS place"
        )
        scored = (
            union_all(
                skew_join(batch, rules, "premise", "place").withColumn(
                    "score", expr(_SCORE)
                ),
                *previous_results,
            )
            .groupBy("user_id", "channel")
            .agg(F.max("score").alias("score"))
            .join(members, ["user_id", "channel"], "left_anti")
        )
        top_k = top_per_group(
            scored, ["user_id"], [desc("score"), "channel"], per_user, "suggestion_rank"
        )
        top_k = materialize(
            top_k.select("user_id", "suggestion_rank", "channel", "score"),
            "suggestions",
        )
        cutoffs = top_k.filter(col("suggestion_rank") == per_user).selectExpr(
            "user_id", "(-score, channel) AS last"
        )
        next_rules = skew_join(
            premises.filter(col("depth") > stop),
            rules.filter(col("place") == stop),
            "premise",
        )
        candidates = skew_join(next_rules, cutoffs, "user_id", how="left").filter(
            f"last IS NULL OR (-{_SCORE}, channel) < last"
        )
        premises, remaining_count = materialize_with_count(
            candidates.select(*premises.columns), "premises"
        )
        if not remaining_count:
            return top_k
        previous_results = [top_k]
        start = stop
        stop = 8 * stop


def _rank_association_rules(overlaps: ChannelOverlaps, sizes: DataFrame) -> DataFrame:
    """Return each rule's ``premise``, consequent ``channel``, ``support`` and 0-based rank per premise (``place``)."""
    consequents = overlaps.groups.withColumnRenamed("group", "related_group")
    group_rules = skew_join(consequents, overlaps.between_groups, "related_group")
    rules = union_all(
        overlaps.listed.selectExpr(
            _CHANNEL_PREMISE, "related_channel AS channel", "shared_users AS support"
        ),
        group_rules.selectExpr(_GROUP_PREMISE, "channel", "shared_users AS support"),
        sizes.selectExpr(_DEFAULT_PREMISE, "channel", "subscribers AS support"),
    )
    ordered_rules = Timelines(
        rules.selectExpr("*", "-support AS weakness"),
        "premise",
        ["weakness", "channel"],
    )
    return materialize(
        ordered_rules.look_back(place=total(lit(1))).drop("weakness"), "rules"
    )
