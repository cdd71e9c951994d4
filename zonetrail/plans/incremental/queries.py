"""Queries that build marts from a data directory's history, apply its new delivery and report the changes."""

from pyspark.sql import DataFrame, SparkSession

from zonetrail.plans.incremental.activity import ZoneActivityTable
from zonetrail.plans.incremental.base import IncrementalTable
from zonetrail.plans.incremental.positions import RecommendationTable
from zonetrail.plans.incremental.travel import UserTravelTable
from zonetrail.sinks.scratch import new_scratch_path
from zonetrail.sources.tables import EVENTS, NEW_EVENTS, SourceTables


def _compute_mart_changes(
    spark: SparkSession, data_dir: str, kind: type[IncrementalTable]
) -> DataFrame:
    tables = SourceTables(spark, data_dir)
    mart = kind(spark, new_scratch_path(spark, "incremental"), tables.zones)
    mart.apply(tables.events, delivery_id=EVENTS)
    mart.apply(tables.new_events, delivery_id=NEW_EVENTS)
    return mart.changes()


def user_travel_mart_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user mart after the new delivery, with each row marked as inserted, updated or unchanged."""
    return _compute_mart_changes(spark, data_dir, UserTravelTable)


def zone_activity_mart_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zone mart after the new delivery, with each row marked as inserted, updated or unchanged."""
    return _compute_mart_changes(spark, data_dir, ZoneActivityTable)


def friend_recommendations_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recommendations added, kept or removed by the new delivery."""
    return _compute_mart_changes(spark, data_dir, RecommendationTable)
