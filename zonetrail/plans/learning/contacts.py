"""Link prediction: which recommended user pairs will start messaging each other.

The model is trained on the pairs that would have been recommended one horizon before the cutoff.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, datediff, greatest, least, lit

from zonetrail.functions.times import utc_date
from zonetrail.operators.overlap import find_shared_items
from zonetrail.operators.rows import both_ways, with_group_size
from zonetrail.plans.learning.horizon import HORIZON_DAYS
from zonetrail.plans.learning.logistic import fit_probability
from zonetrail.plans.location.positions import user_positions
from zonetrail.plans.social.recommendations import find_nearby_members
from zonetrail.plans.social.relations import (
    PAIR_KEYS,
    contact_pairs,
    memberships,
    exclude_contacts,
)
from zonetrail.session import run_concurrently
from zonetrail.sinks.scratch import materialize

_FEATURES = {
    "common contacts": "ln(1 + common_contacts)",
    "common channels": "ln(shared_channels)",
    "niche of the smallest common channel": "ln(smallest_channel)",
    "distance": "distance_km",
    "silence of the quieter user": "ln(1 + longer_silence)",
    "silence of the livelier user": "ln(1 + shorter_silence)",
}

_UNKNOWN_SILENCE_DAYS = 365


def score_contacts(raw: DataFrame, cutoff: date) -> DataFrame:
    """Return each recommended pair's ``score``: the probability of a first message in the horizon after ``cutoff``."""
    training_cutoff = cutoff - timedelta(HORIZON_DAYS)
    in_feature_window = col("load_date") <= training_cutoff

    def fit_model() -> Column:
        examples = with_contact_outcome(
            _build_pair_features(raw.filter(in_feature_window), training_cutoff),
            raw.filter(~in_feature_window),
        )
        return fit_probability(examples, _FEATURES, col("contacted"))

    score, pairs = run_concurrently(
        raw.sparkSession, fit_model, lambda: _build_pair_features(raw, cutoff)
    )
    return pairs.select(*PAIR_KEYS, score.alias("score"))


def with_contact_outcome(pairs: DataFrame, future_raw: DataFrame) -> DataFrame:
    """Add ``contacted``, which is true if ``future_raw`` contains a message between the two users."""
    contacted = contact_pairs(future_raw).select(
        *PAIR_KEYS, lit(True).alias("contacted")
    )
    return pairs.join(contacted, PAIR_KEYS, "left").fillna({"contacted": False})


def _build_pair_features(raw: DataFrame, cutoff: date) -> DataFrame:
    """Return the recommended pairs with the input columns required by ``_FEATURES``."""
    days_inactive = coalesce(
        datediff(lit(cutoff), utc_date("event_time")), lit(_UNKNOWN_SILENCE_DAYS)
    )
    positions = user_positions(raw).withColumn(
        "silence", greatest(days_inactive, lit(0))
    )
    members = with_group_size(memberships(raw), "channel", "subscribers")
    nearby_members, contacts = run_concurrently(
        raw.sparkSession,
        lambda: find_nearby_members(positions, members),
        lambda: materialize(contact_pairs(raw).select(*PAIR_KEYS), "contacts"),
    )
    pairs = nearby_members.groupBy(*PAIR_KEYS).agg(
        count("*").alias("shared_channels"),
        F.min("left.subscribers").alias("smallest_channel"),
        F.min("distance_km").alias("distance_km"),
        F.max(greatest("left.silence", "right.silence")).alias("longer_silence"),
        F.min(least("left.silence", "right.silence")).alias("shorter_silence"),
    )
    pairs = materialize(exclude_contacts(pairs, contacts), "pairs")
    common_contacts = find_shared_items(
        pairs.select(*PAIR_KEYS),
        *PAIR_KEYS,
        both_ways(contacts, *PAIR_KEYS, "owner", "item")
    )
    common_contact_counts = common_contacts.groupBy(*PAIR_KEYS).agg(
        count("*").alias("common_contacts")
    )
    return pairs.join(common_contact_counts, PAIR_KEYS, "left").fillna(
        {"common_contacts": 0}
    )
