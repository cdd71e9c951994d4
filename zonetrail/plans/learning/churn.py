"""Churn prediction for recently active users.

Training data comes from the event history: features are computed as of one horizon before the cutoff, and activity
in the final horizon provides the labels.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count_distinct,
    datediff,
    explode,
    expr,
    isnull,
    lit,
    when,
    zeroifnull,
)

from zonetrail.functions.times import utc_date
from zonetrail.operators.zoning import Zones
from zonetrail.plans.learning.horizon import HORIZON_DAYS
from zonetrail.plans.learning.logistic import fit_probability
from zonetrail.sinks.scratch import materialize
from zonetrail.sources.events import (
    MESSAGE,
    filter_with_actor,
    filter_with_event_time,
    parse_events,
)

_FEATURES = {
    "recent activity": "ln(active_days)",
    "earlier activity": "ln(1 + earlier_active_days)",
    "silence": "days_silent",
    "tenure": "ln(1 + days_known)",
    "travel": "ln(1 + zones_seen)",
    "contacts": "ln(1 + contacts)",
}


def score_churn(raw: DataFrame, zones: Zones, cutoff: date) -> DataFrame:
    """Return ``active_days`` and next-horizon churn probability for users active in the horizon up to ``cutoff``."""
    features = materialize(_build_churn_features(raw, zones, cutoff), "profiles")
    current = features.filter("days_back = 0")
    previous = features.filter("days_back > 0")
    examples = previous.join(
        current.select("user_id", lit(True).alias("stayed")), "user_id", "left"
    )
    score = fit_probability(examples, _FEATURES, isnull("stayed"))
    return current.select("user_id", "active_days", score.alias("score"))


def with_churn_outcome(
    scores: DataFrame, future_raw: DataFrame, cutoff: date
) -> DataFrame:
    """Add ``churned``, which is true if the user has no events in the horizon after ``cutoff``."""
    in_horizon = datediff(utc_date("event_time"), lit(cutoff)).between(1, HORIZON_DAYS)
    retained_users = (
        filter_with_event_time(filter_with_actor(parse_events(future_raw)))
        .filter(in_horizon)
        .select("user_id")
        .distinct()
    )
    return scores.join(
        retained_users.withColumn("churned", lit(False)), "user_id", "left"
    ).fillna({"churned": True})


def _build_churn_features(raw: DataFrame, zones: Zones, cutoff: date) -> DataFrame:
    """Build features for recently active users as of ``cutoff`` and one horizon earlier (``days_back`` > 0)."""
    age = col("age")
    is_recent = age < HORIZON_DAYS

    def count_active_days(min_age: int) -> Column:
        """Count the distinct active days in one horizon using a bitmask."""
        in_period = age.between(min_age, min_age + HORIZON_DAYS - 1)
        return zeroifnull(
            bit_count(bit_or(when(in_period, expr(f"shiftleft(1L, age - {min_age})"))))
        )

    return (
        zones.assign(filter_with_event_time(filter_with_actor(parse_events(raw))))
        .withColumn("days_back", explode(lit([0, HORIZON_DAYS])))
        .withColumn(
            "age", datediff(lit(cutoff), utc_date("event_time")) - col("days_back")
        )
        .filter(age >= 0)
        .groupBy("user_id", "days_back")
        .agg(
            count_active_days(0).alias("active_days"),
            count_active_days(HORIZON_DAYS).alias("earlier_active_days"),
            F.min(age).alias("days_silent"),
            F.max(age).alias("days_known"),
            count_distinct(when(is_recent, col("zone_id"))).alias("zones_seen"),
            count_distinct(
                when(is_recent & (col("event_type") == MESSAGE), col("message_to"))
            ).alias("contacts"),
        )
        .filter("active_days > 0")
    )
