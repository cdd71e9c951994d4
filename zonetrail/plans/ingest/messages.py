"""Message flattening and deduplication."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, lit, struct

from zonetrail.sources.events import get_sent_messages

MESSAGE_COLUMNS = ("message_id", "user_id", "message_to", "event_time", "lat", "lon")

_VERSION_ORDER = ("event_time", "load_date", "user_id", "message_to", "lat", "lon")


def clean_messages(raw_events: DataFrame) -> DataFrame:
    """Return all messages that have a sender, including duplicates."""
    return get_sent_messages(raw_events).select(*MESSAGE_COLUMNS)


def deduplicate_messages(raw_events: DataFrame) -> DataFrame:
    """Return the earliest version of each message id, with its ``load_date`` and the id's row count as ``copies``.

    Versions are ordered with nulls last. Messages without an id cannot be deduplicated and are all kept.
    """
    messages = get_sent_messages(raw_events)
    nulls_last_keys = [
        key
        for name in _VERSION_ORDER
        for key in (isnull(name).alias(f"no_{name}"), name)
    ]
    deduplicated = (
        messages.filter("message_id IS NOT NULL")
        .groupBy("message_id")
        .agg(
            F.min(struct(*nulls_last_keys)).alias("version"), count("*").alias("copies")
        )
        .select("message_id", "version.*", "copies")
    )
    null_id_messages = messages.filter("message_id IS NULL").withColumn(
        "copies", lit(1).cast("bigint")
    )
    columns = [*MESSAGE_COLUMNS, "load_date", "copies"]
    return deduplicated.select(*columns).union(null_id_messages.select(*columns))
