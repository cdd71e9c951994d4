"""Unsupervised bot detection.

Each signal is compared with its distribution over all accounts and is an outlier beyond Tukey's outer fence
(Q3 + 3 * IQR). Every account is scored. Low event counts are weak evidence, so such accounts are smoothly
down-weighted, both in the quartiles and in their own score.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    bround,
    ceil,
    col,
    count,
    expr,
    floor,
    greatest,
    lit,
    percentile,
    sort_array,
    when,
)

from zonetrail.functions.times import HOUR, period_index
from zonetrail.plans.social.relations import contact_pairs
from zonetrail.plans.travel.movement import find_impossible_hops, user_fixes
from zonetrail.sinks.scratch import materialize
from zonetrail.sources.events import filter_with_actor, parse_events

# Signal name -> (SQL expression, minimum IQR). The minimum applies when nearly all accounts have the same value.
_SIGNALS = {
    "volume": ("ln(event_count)", 0.5),
    "rhythm": ("ln(1 + hours_per_day)", 0.2),
    "recipients": ("ln(1 + silent_recipients)", 0.5),
    "movement": ("ln(1 + impossible_hops)", 0.5),
}
_OUTLIER_THRESHOLD = 3
# Event counts at which an account reaches half its quartile weight and half its signal strength, respectively.
_HALF_WEIGHT_EVENTS = 50
_HALF_STRENGTH_EVENTS = 2


def score_accounts(raw_events: DataFrame) -> DataFrame:
    """Return each actor's profile with a bot ``score`` from 0 to 1 and the outlier signals as ``reasons``.

    The score exceeds 0.5, and the account is flagged as ``automated``, when at least two signals are outliers.
    """
    profiles = materialize(build_account_profiles(raw_events), "accounts")
    n_events = col("event_count")
    weight = ceil(1000 * n_events / (n_events + _HALF_WEIGHT_EVENTS))
    strength = n_events / (n_events + _HALF_STRENGTH_EVENTS)
    # Logarithms rounded to two decimals have low cardinality, so exact quartiles need only a small histogram.
    rounded_signals = (bround(expr(signal), 2) for signal, _ in _SIGNALS.values())
    quartiles = profiles.select(
        *(percentile(value, [0.25, 0.75], weight) for value in rounded_signals)
    ).first()
    signal_scores = {}
    for (name, (signal, min_iqr)), signal_quartiles in zip(_SIGNALS.items(), quartiles):
        q1, q3 = signal_quartiles or (0.0, 0.0)
        scaled_excess = (expr(signal) - q3) / (
            _OUTLIER_THRESHOLD * max(q3 - q1, min_iqr)
        )
        signal_scores[name] = strength * greatest(scaled_excess, lit(0.0))

    second_highest = sort_array(array(*signal_scores.values()), asc=False)[1]
    return profiles.select(
        "user_id",
        (second_highest / (1 + second_highest)).alias("score"),
        (second_highest > 1).alias("automated"),
        array_compact(
            array(*(when(score > 1, name) for name, score in signal_scores.items()))
        ).alias("reasons"),
        *profiles.drop("user_id").columns,
    )


def build_account_profiles(raw_events: DataFrame) -> DataFrame:
    """Count each actor's events, active hours per active day, recipients who never replied, and impossible hops."""
    hour = period_index("event_time", HOUR)
    activity = (
        filter_with_actor(parse_events(raw_events))
        .select("user_id", hour.alias("hour"))
        .groupBy("user_id", floor(col("hour") / 24))
        .agg(
            count("*").alias("events"),
            expr("bit_count(bit_or(shiftleft(1, int(pmod(hour, 24))))) AS hours"),
        )
        .groupBy("user_id")
        .agg(F.sum("events").alias("event_count"), avg("hours").alias("hours_per_day"))
    )
    one_way_contacts = (
        contact_pairs(raw_events)
        .filter("NOT mutual")
        .groupBy(col("lowest_sender").alias("user_id"))
    )
    hops = find_impossible_hops(user_fixes(raw_events)).groupBy("user_id")
    return (
        activity.join(
            one_way_contacts.agg(count("*").alias("silent_recipients")),
            "user_id",
            "left",
        )
        .join(hops.agg(count("*").alias("impossible_hops")), "user_id", "left")
        .fillna(0)
    )
