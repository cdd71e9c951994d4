"""Location queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from zonetrail.plans.location import audit, nearness, places, positions
from zonetrail.plans.location.event_store import (
    BY_REGION,
    DistinctEventStore,
    EventStore,
)
from zonetrail.plans.location.positions import user_positions
from zonetrail.plans.social.relations import contact_pairs
from zonetrail.plans.travel.movement import user_fixes
from zonetrail.sinks.scratch import new_scratch_path
from zonetrail.sources.events import get_sent_messages
from zonetrail.sources.tables import SourceTables


def nearest_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each geolocated event to its nearest zone and store the result partitioned by day."""
    tables = SourceTables(spark, data_dir)
    store = EventStore(spark, new_scratch_path(spark, "zoned-events"))
    store.replace(tables.events, tables.zones)
    return store.read()


def zoned_events_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the new batch into the deduplicated event store and summarize the inserted rows per day and zone."""
    tables = SourceTables(spark, data_dir)
    store = DistinctEventStore(spark, new_scratch_path(spark, "zoned-events"))
    store.merge(tables.events, tables.zones)
    return store.summary(store.merge(tables.new_events, tables.zones))


def zone_revision_reassignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the revised zone list to the stored events and report the reassignments between zones."""
    tables = SourceTables(spark, data_dir)
    store = EventStore(spark, new_scratch_path(spark, "zoned-events"), BY_REGION)
    store.replace(tables.events, tables.zones)
    return store.revise(tables.revised_zones)


def legacy_zone_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events assigned to the wrong zone by the legacy distance formula, which treated degrees as radians."""
    tables = SourceTables(spark, data_dir)
    return audit.legacy_zone_confusion(tables.events, tables.zones)


def last_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location and time of each user's latest message."""
    tables = SourceTables(spark, data_dir)
    return positions.get_latest_zoned_messages(
        get_sent_messages(tables.events), tables.zones, "city", "local_time"
    )


def user_zone_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all zones by distance from each user's latest position."""
    tables = SourceTables(spark, data_dir)
    return positions.rank_zones_by_distance(user_positions(tables.events), tables.zones)


def position_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing event positions and zones from the same user's events in the preceding 24 hours."""
    tables = SourceTables(spark, data_dir)
    return positions.backfill_positions(tables.events, tables.zones)


def nearest_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each geolocated message to the nearest entry in the fine-grained place list."""
    tables = SourceTables(spark, data_dir)
    return places.assign_nearest_place(tables.events, tables.places)


def place_catchment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each place's catchment: the users whose latest position is within 1 km."""
    tables = SourceTables(spark, data_dir)
    return places.compute_catchments(user_positions(tables.events), tables.places)


def pairs_within_km(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all user pairs whose latest positions are within 1 km of each other."""
    tables = SourceTables(spark, data_dir)
    return nearness.find_nearby_users(
        user_positions(tables.events), contact_pairs(tables.events), tables.zones
    )


def nearest_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each user's five nearest neighbours, with no distance limit."""
    return nearness.find_nearest_users(
        user_positions(SourceTables(spark, data_dir).events)
    )


def position_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users' latest positions by density, independently of the zone list."""
    return nearness.cluster_user_positions(
        user_positions(SourceTables(spark, data_dir).events)
    )


def colocation_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users who were within 1 km and ten minutes of each other on at least two days."""
    return nearness.find_encounters(user_fixes(SourceTables(spark, data_dir).events))
