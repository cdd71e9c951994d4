"""Cleaning and validation queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from zonetrail.operators.rows import union_all
from zonetrail.plans.ingest import feeds, messages, quality, zone_files
from zonetrail.sinks.scratch import new_scratch_path
from zonetrail.sources.tables import EVENTS, PARTNER_EVENTS, PLACES, ZONES, SourceTables
from zonetrail.sources.zones import read_zone_list


def messages_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw messages as a flat, typed table with a single canonical timestamp."""
    return messages.clean_messages(SourceTables(spark, data_dir).events)


def messages_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one version of each message, dropping resent or redelivered duplicates."""
    return messages.deduplicate_messages(SourceTables(spark, data_dir).events)


def event_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid, late and duplicate rows in each daily delivery, and quarantine the invalid ones."""
    return quality.validate_events(
        SourceTables(spark, data_dir).events, new_scratch_path(spark, "validation")
    )


def event_stable_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct event with a deterministic key and its number of copies."""
    return quality.deduplicate_events(SourceTables(spark, data_dir).events)


def event_feeds_unify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the first-party and partner feeds into one table with the declared schema and return it flattened."""
    paths = {
        name: SourceTables(spark, data_dir).path(name)
        for name in (EVENTS, PARTNER_EVENTS)
    }
    return feeds.flatten_events(
        feeds.unify_feeds(spark, paths, new_scratch_path(spark, "unified-events"))
    )


def zone_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the zone files and return the parsed zone or the rejection reason for each line."""
    return zone_files.load_zone_files(
        SourceTables(spark, data_dir).zone_file_lines,
        new_scratch_path(spark, "zone-load"),
    )


def zones_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zone and place lists with typed values, flagging the rows that jobs can use as ``usable``."""
    tables = SourceTables(spark, data_dir)
    zone_lists = (
        read_zone_list(spark, tables.path(name)).withColumn("source", lit(name))
        for name in (ZONES, PLACES)
    )
    return union_all(*zone_lists).select(
        "source", "zone_id", "city", "lat", "lng", "timezone", "usable"
    )
