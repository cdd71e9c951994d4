"""Travel queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from zonetrail.plans.travel import journeys, movement, stays
from zonetrail.plans.zoned import get_zoned_messages
from zonetrail.sources.tables import SourceTables


def _load_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = SourceTables(spark, data_dir)
    return stays.find_stays(
        get_zoned_messages(tables.events, tables.zones), tables.zones
    )


def city_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's city stays with their start time, end time and duration in days."""
    return _load_stays(spark, data_dir).drop(
        "prev_time", "next_time", "first", "last", "chunk"
    )


def city_run_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last message of each stay, for tracing a stay back to the raw events."""
    return stays.get_stay_bounds(_load_stays(spark, data_dir))


def actual_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's current city and latest local time without building the full user mart."""
    tables = SourceTables(spark, data_dir)
    return stays.get_current_cities(
        get_zoned_messages(tables.events, tables.zones), tables.zones
    )


def home_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's home city, or null if no stay qualifies."""
    return stays.get_home_cities(_load_stays(spark, data_dir))


def travel_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's visited cities in order as a delimited string, for tools that cannot read arrays."""
    return stays.build_travel_paths(_load_stays(spark, data_dir))


def city_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly origin-destination matrix of moves between cities."""
    return journeys.monthly_flows(_load_stays(spark, data_dir))


def frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three-city routes travelled by multiple users."""
    return journeys.find_shared_routes(_load_stays(spark, data_dir))


def trips_from_home(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's trips from their home city, with the cities visited and the return time."""
    return journeys.find_trips(_load_stays(spark, data_dir))


def home_relocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user relocations: a long stay in one city followed by a long stay in another."""
    return journeys.find_relocations(_load_stays(spark, data_dir))


def city_visitors_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each city's monthly senders, split into residents, visitors and users with no known home city."""
    tables = SourceTables(spark, data_dir)
    return journeys.monthly_visitors(
        get_zoned_messages(tables.events, tables.zones), tables.zones
    )


def user_mobility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-user mobility metrics: total distance, longest hop, maximum distance from origin and zone count."""
    tables = SourceTables(spark, data_dir)
    return movement.compute_mobility_metrics(
        movement.user_fixes(tables.events), tables.zones
    )


def impossible_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hops with implausible speeds, which suggest bad coordinates or shared accounts."""
    return movement.find_impossible_hops(
        movement.user_fixes(SourceTables(spark, data_dir).events)
    )
