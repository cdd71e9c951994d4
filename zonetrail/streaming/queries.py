"""Queries that replay a data directory's event history through a streaming job and return its output."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from zonetrail.plans.incremental.activity import HourlyCountTable, ZoneActivityTable
from zonetrail.plans.incremental.base import IncrementalTable
from zonetrail.plans.incremental.positions import LastPositionTable, RecommendationTable
from zonetrail.plans.incremental.travel import UserTravelTable
from zonetrail.sinks.scratch import new_scratch_path
from zonetrail.sources.tables import SourceTables
from zonetrail.streaming import jobs
from zonetrail.streaming.replay import replay


def _run_incremental_stream(
    spark: SparkSession, data_dir: str, kind: type[IncrementalTable]
) -> DataFrame:
    tables = SourceTables(spark, data_dir)
    table = kind(spark, new_scratch_path(spark, "stream"), tables.zones)
    replay(
        tables.events,
        new_scratch_path(spark, "inbox"),
        lambda inbox: jobs.start_incremental_updates(inbox, table),
    )
    return table.current()


def stream_zone_tagging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streamed events tagged with their nearest zone and local time."""
    tables = SourceTables(spark, data_dir)
    output_dir = new_scratch_path(spark, "stream")
    start_query = partial(jobs.tag_events, zones=tables.zones, output_dir=output_dir)
    replay(tables.events, new_scratch_path(spark, "inbox"), start_query, bodies=True)
    return jobs.read_tagged_events(spark, output_dir)


def stream_message_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated messages from a feed with at-least-once delivery."""
    tables = SourceTables(spark, data_dir)
    output_dir = new_scratch_path(spark, "stream")
    replay(
        tables.events,
        new_scratch_path(spark, "inbox"),
        lambda inbox: jobs.deduplicate_messages(inbox, output_dir),
    )
    return jobs.read_unique_messages(spark, output_dir)


def stream_zone_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly event counts per zone, excluding events that arrive more than two days late."""
    return _run_incremental_stream(spark, data_dir, HourlyCountTable)


def stream_zone_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zone mart, updated incrementally as events arrive."""
    return _run_incremental_stream(spark, data_dir, ZoneActivityTable)


def stream_last_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's last position, updated incrementally as messages arrive out of order."""
    return _run_incremental_stream(spark, data_dir, LastPositionTable)


def stream_user_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user mart, updated incrementally as messages arrive."""
    return _run_incremental_stream(spark, data_dir, UserTravelTable)


def stream_friend_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return friend recommendations, updated incrementally as users move, subscribe and contact each other."""
    return _run_incremental_stream(spark, data_dir, RecommendationTable)
