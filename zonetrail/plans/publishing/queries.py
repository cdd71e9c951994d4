"""Queries that build marts from a data directory, publish them to a scratch directory and read them back."""

from pyspark.sql import DataFrame, SparkSession

from zonetrail.plans.publishing import marts
from zonetrail.plans.publishing.jobs import publish_all, publish_mart
from zonetrail.plans.publishing.marts import LEGACY_OPTIONS, Mart, MartOptions
from zonetrail.plans.publishing.purge import MartStore, purge_and_report
from zonetrail.sinks.scratch import new_scratch_path
from zonetrail.sources.reviews import get_latest_verdicts
from zonetrail.sources.tables import EVENTS, ZONES, SourceTables


def _paths(spark: SparkSession, data_dir: str) -> tuple[str, str, str]:
    tables = SourceTables(spark, data_dir)
    return tables.path(EVENTS), tables.path(ZONES), new_scratch_path(spark, "marts")


def _publish(
    spark: SparkSession, data_dir: str, mart: Mart, options: MartOptions = MartOptions()
) -> DataFrame:
    return publish_mart(spark, mart, *_paths(spark, data_dir), options=options)


def user_travel_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the user mart: each user's current city, home city, visited cities and local time."""
    return _publish(spark, data_dir, marts.USER_MART)


def zone_activity_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the zone mart: weekly and monthly messages, reactions, subscriptions and registrations per zone."""
    return _publish(spark, data_dir, marts.ZONE_MART)


def zone_activity_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the zone mart with calendar year and ISO week year, so periods are not aggregated across years."""
    return _publish(spark, data_dir, marts.ZONE_MART, MartOptions(by_year=True))


def legacy_zone_activity_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the legacy zone mart: only messages with their own timestamp, zoned with degrees treated as radians."""
    return _publish(spark, data_dir, marts.ZONE_MART, LEGACY_OPTIONS)


def zone_activity_running_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the zone mart with one row per event and its zone's weekly and monthly running totals."""
    return _publish(spark, data_dir, marts.RUNNING_ZONE_MART)


def friend_recommendations_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the recommendation mart: non-contacts who share a channel and whose latest positions are within 1 km."""
    return _publish(spark, data_dir, marts.RECOMMENDATION_MART)


def all_marts_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the user, zone and recommendation marts in one resumable run and return their row counts."""
    return publish_all(spark, *_paths(spark, data_dir))


def banned_account_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge accounts that moderators flagged as automated from events and marts, and report the impact per zone."""
    tables = SourceTables(spark, data_dir)
    store = MartStore(spark, new_scratch_path(spark, "marts"))
    store.fill(tables.all_feeds, tables.zones)
    return purge_and_report(
        store, get_latest_verdicts(tables.reviews).filter("automated"), tables.zones
    )
