"""Consolidation of event feeds from different exporters into a single table that every job can read."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, when

from zonetrail.operators.rows import union_all
from zonetrail.sinks.parquet import overwrite
from zonetrail.sources.events import actor_id, event_time, has_position, read_events


def unify_feeds(
    spark: SparkSession, feed_paths: Mapping[str, str], output_dir: str
) -> DataFrame:
    """Overwrite ``output_dir`` with the union of all feeds and return the written rows.

    ``feed_paths`` maps feed names to paths. Rows are conformed to the declared schema and tagged with their feed name
    in ``source``. All values are preserved, including invalid ones. Every feed is validated before anything is written.
    """
    feeds = [
        read_events(spark, path, convert=True).withColumn("source", lit(name))
        for name, path in feed_paths.items()
    ]
    return overwrite(union_all(*feeds), output_dir)


def flatten_events(unified_events: DataFrame) -> DataFrame:
    """Flatten events of all types, parsed as in downstream jobs, replacing the message body with ``body_length``."""
    return unified_events.select(
        "source",
        "event_type",
        "event.message_id",
        actor_id().alias("user_id"),
        "event.message_to",
        "event.reaction_type",
        col("event.subscription_channel").alias("channel"),
        event_time().alias("event_time"),
        *(when(has_position(), col(name)).alias(name) for name in ("lat", "lon")),
        length("event.message").alias("body_length"),
        "load_date",
    )
