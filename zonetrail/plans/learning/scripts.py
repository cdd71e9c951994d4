"""Supervised bot detection, trained on moderator verdicts and applied to all accounts, including unreviewed ones.

The features capture scripted behaviour: bursts, fixed intervals, impossible travel, unanswered messages, and bot farms
that share coordinates or subscribe to a channel in the same hour. Counts are converted to smoothed shares of an
account's events, so low-volume accounts can be scored too.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr

from zonetrail.functions.times import HOUR, period_index
from zonetrail.operators.rows import skew_join
from zonetrail.operators.timeline import Timelines, latest
from zonetrail.plans.learning.accounts import build_account_profiles
from zonetrail.plans.learning.logistic import fit_probability
from zonetrail.sinks.scratch import materialize
from zonetrail.sources.events import (
    SUBSCRIPTION,
    filter_with_actor,
    has_type,
    parse_events,
)

_BURST_SECONDS = 60
_TIMER_TOLERANCE = 0.01
_MIN_BOT_FARM_ACCOUNTS = 3

_COUNT_COLUMNS = (
    "burst_gaps",
    "even_gaps",
    "impossible_hops",
    "silent_recipients",
    "on_shared_spots",
    "in_step",
)
_FEATURES = {
    "size": "ln(event_count)",
    **{
        f"share of {column}": f"{column} / (event_count + 2)"
        for column in _COUNT_COLUMNS
    },
    **{
        f"squared share of {column}": f"pow({column} / (event_count + 2), 2)"
        for column in _COUNT_COLUMNS
    },
    "bursts to strangers": "least(burst_gaps, silent_recipients) / (event_count + 2)",
    "farm": "ln(1 + least(on_shared_spots, in_step))",
}


def score_automation(raw: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Train on ``verdicts`` and return each actor's bot probability (``score``), ``automated`` flag and signals."""
    events = filter_with_actor(parse_events(raw)).select(
        "user_id", "event_type", "event_time", "lat", "lon", "channel"
    )
    events = materialize(events.distinct(), "events")
    subscriptions = events.filter(has_type([SUBSCRIPTION])).withColumn(
        "hour", period_index("event_time", HOUR)
    )
    profiles = (
        build_account_profiles(raw)
        .join(_count_timing_patterns(events), "user_id", "left")
        .join(
            _count_shared_key_events(events, ["lat", "lon"], "on_shared_spots"),
            "user_id",
            "left",
        )
        .join(
            _count_shared_key_events(subscriptions, ["channel", "hour"], "in_step"),
            "user_id",
            "left",
        )
    )
    profiles = materialize(profiles.fillna(0), "accounts")
    score = fit_probability(
        profiles.join(verdicts, "user_id"), _FEATURES, col("automated")
    )
    return profiles.select(
        "user_id",
        score.alias("score"),
        (score >= 0.5).alias("automated"),
        "event_count",
        *_COUNT_COLUMNS,
    )


def _count_timing_patterns(events: DataFrame) -> DataFrame:
    """Count each account's burst gaps between events, and longer gaps that match the previous gap within tolerance."""
    times = (
        events.selectExpr("user_id", "unix_micros(event_time) / 1e6 AS second")
        .dropna()
        .distinct()
    )
    gaps = Timelines(times, "user_id", ["second"]).look_back(
        before=latest(col("second"))
    )
    gaps = gaps.selectExpr("user_id", "second", "second - before AS gap")
    is_burst = col("gap") < _BURST_SECONDS
    is_periodic = expr(f"abs(gap - last_gap) < {_TIMER_TOLERANCE} * gap")
    return (
        Timelines(gaps, "user_id", ["second"])
        .look_back(last_gap=latest(col("gap")))
        .groupBy("user_id")
        .agg(
            count_if(is_burst).alias("burst_gaps"),
            count_if(is_periodic & ~is_burst).alias("even_gaps"),
        )
    )


def _count_shared_key_events(
    events: DataFrame, keys: list[str], output_column: str
) -> DataFrame:
    """Count each account's events whose ``keys`` are shared by at least ``_MIN_BOT_FARM_ACCOUNTS`` accounts."""
    user_key_counts = events.dropna(subset=keys).groupBy("user_id", *keys).count()
    shared_keys = (
        user_key_counts.groupBy(*keys)
        .count()
        .filter(col("count") >= _MIN_BOT_FARM_ACCOUNTS)
    )
    return (
        skew_join(user_key_counts, shared_keys.select(*keys), *keys, how="left_semi")
        .groupBy("user_id")
        .agg(F.sum("count").alias(output_column))
    )
