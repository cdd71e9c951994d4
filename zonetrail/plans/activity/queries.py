"""Activity queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from zonetrail.plans.activity import audience, mart, patterns, sketches
from zonetrail.plans.zoned import get_zoned_events, get_zoned_messages
from zonetrail.sinks.parquet import overwrite
from zonetrail.sinks.scratch import new_scratch_path
from zonetrail.sources.events import content_hash
from zonetrail.sources.tables import SourceTables


def _load_zoned_events(tables: SourceTables, *detail_columns: str) -> DataFrame:
    return get_zoned_events(tables.events, tables.zones, *detail_columns)


def _load_registrations(tables: SourceTables) -> DataFrame:
    return mart.get_first_messages(get_zoned_messages(tables.events, tables.zones))


def _build_mart(tables: SourceTables) -> DataFrame:
    return mart.build_activity_mart(mart.daily_activity(_load_zoned_events(tables)))


def registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's registration time and zone, based on their first message."""
    return mart.build_registration_table(
        _load_registrations(SourceTables(spark, data_dir))
    )


def event_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event counted in the zone mart with its key, zone, calendar columns and flags, for drill-down."""
    tables = SourceTables(spark, data_dir)
    columns = (
        "event_key",
        "message_id",
        "user_id",
        "event_time",
        "event_date",
        "zone_id",
    )
    events = get_zoned_events(
        tables.events, tables.zones, event_key=content_hash()
    ).select("event_type", *columns)
    return mart.with_event_flags(mart.with_registration_flags(events)).select(
        *columns, "month", "week", *mart.MEASURES
    )


def zone_week_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zone mart's weekly totals, one row per zone and week number, so they are safe to sum."""
    return mart.period_totals(_build_mart(SourceTables(spark, data_dir)), "week")


def zone_month_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zone mart's monthly totals, one row per zone and month number, so they are safe to sum."""
    return mart.period_totals(_build_mart(SourceTables(spark, data_dir)), "month")


def zone_calendar_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate activity by day, week and month of each year, per zone and across all zones."""
    return patterns.calendar_totals(_load_zoned_events(SourceTables(spark, data_dir)))


def zone_local_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each zone's activity by local weekday and hour."""
    return patterns.local_hour_profile(
        _load_zoned_events(SourceTables(spark, data_dir), "local_time")
    )


def zone_activity_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a zone's activity exceeded three times its baseline from the previous four weeks."""
    return patterns.detect_spikes(_load_zoned_events(SourceTables(spark, data_dir)))


def activity_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and users per grid cell at three zoom levels."""
    return patterns.build_heatmap(SourceTables(spark, data_dir).events)


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events, starting a new session after more than 30 minutes of inactivity."""
    tables = SourceTables(spark, data_dir)
    return patterns.sessionize(tables.events, tables.zones)


def zone_message_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages between zones, locating each recipient by the last message they had sent."""
    tables = SourceTables(spark, data_dir)
    return patterns.message_flows(get_zoned_messages(tables.events, tables.zones))


def zone_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each zone's distinct users per day and over trailing 7- and 28-day windows."""
    return audience.active_users(_load_zoned_events(SourceTables(spark, data_dir)))


def zone_daily_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users in each zone at the end of every day, including inactive users."""
    tables = SourceTables(spark, data_dir)
    return audience.daily_population(
        get_zoned_messages(tables.events, tables.zones), tables.zones
    )


def registration_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for cohorts defined by registration zone and month."""
    tables = SourceTables(spark, data_dir)
    return audience.cohort_retention(tables.events, _load_registrations(tables))


def approx_zone_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per zone and month, with totals across both, from persisted sketches."""
    user_sketches = sketches.monthly_user_sketches(
        _load_zoned_events(SourceTables(spark, data_dir))
    )
    return sketches.estimate_distinct_users(
        overwrite(user_sketches, new_scratch_path(spark, "user-sketches"))
    )


def approx_zone_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of users shared by each pair of zones."""
    tables = SourceTables(spark, data_dir)
    return sketches.estimate_audience_overlap(tables.events, tables.zones)


def approx_zone_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of event distance from the zone centre, to show where the zone list is too coarse."""
    tables = SourceTables(spark, data_dir)
    return sketches.distance_quantiles(tables.events, tables.zones)


def approx_heavy_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find senders who account for at least 2% of a zone's messages and therefore skew its metrics."""
    tables = SourceTables(spark, data_dir)
    return sketches.find_heavy_senders(tables.events, tables.zones)
