"""Contact and membership relations for the social jobs. Events without a timestamp or position are included."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, greatest, least

from zonetrail.sources.events import SUBSCRIPTION, get_channel_events, get_sent_messages

# Unordered user pairs are stored in canonical order, with the lower id on the left.
PAIR_KEYS = ["user_left", "user_right"]


def addressed_messages(raw_events: DataFrame) -> DataFrame:
    """Return parsed messages that have both a sender and a recipient."""
    return get_sent_messages(raw_events).filter("message_to IS NOT NULL")


def message_links(raw_events: DataFrame) -> DataFrame:
    """Return distinct directed edges from sender (``source``) to recipient (``target``), excluding self-loops."""
    edges = addressed_messages(raw_events).selectExpr(
        "user_id AS source", "message_to AS target"
    )
    return edges.filter("source != target").distinct()


def contact_pairs(raw_events: DataFrame) -> DataFrame:
    """Return pairs of distinct users with at least one message between them.

    A pair is ``mutual`` if each user has messaged the other. Otherwise, ``lowest_sender`` is the only sender.
    """
    return (
        addressed_messages(raw_events)
        .filter("user_id != message_to")
        .groupBy(
            least("user_id", "message_to").alias(PAIR_KEYS[0]),
            greatest("user_id", "message_to").alias(PAIR_KEYS[1]),
        )
        .agg(
            (F.min("user_id") < F.max("user_id")).alias("mutual"),
            F.min("user_id").alias("lowest_sender"),
        )
    )


def exclude_contacts(pairs: DataFrame, contacts: DataFrame) -> DataFrame:
    """Filter out pairs of users who are already contacts."""
    return pairs.join(contacts, PAIR_KEYS, "left_anti")


def contact_list(raw_events: DataFrame) -> DataFrame:
    """Return sent and received counts and first and last message times per (``user_a``, ``user_b``) contact pair.

    Each pair appears in both directions. Self-messages produce a single row and count as both sent and received.
    """
    pairs = (
        addressed_messages(raw_events)
        .groupBy(
            least("user_id", "message_to").alias("low"),
            greatest("user_id", "message_to").alias("high"),
        )
        .agg(
            expr("count_if(user_id <= message_to) AS upwards"),
            expr("count_if(user_id >= message_to) AS downwards"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
        )
    )
    both_directions_expr = """inline(slice(array(
        named_struct('user_a', low, 'user_b', high, 'sent', upwards, 'received', downwards),
        named_struct('user_a', high, 'user_b', low, 'sent', downwards, 'received', upwards)
    ), 1, if(low = high, 1, 2)))"""
    return pairs.selectExpr(both_directions_expr, "first_time", "last_time")


def subscription_history(raw_events: DataFrame) -> DataFrame:
    """Return the first subscription time and subscription count for each ``channel`` and ``user_id``."""
    return (
        get_channel_events(raw_events)
        .groupBy("channel", "user_id")
        .agg(
            F.min("event_time").alias("first_subscribed"),
            count("*").alias("subscription_count"),
        )
    )


def memberships(raw_events: DataFrame, event_type: str = SUBSCRIPTION) -> DataFrame:
    """Return the distinct (``channel``, ``user_id``) pairs from events of the given type."""
    return (
        get_channel_events(raw_events, event_type)
        .select("channel", "user_id")
        .distinct()
    )
