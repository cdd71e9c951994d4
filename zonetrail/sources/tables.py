"""The standard layout of a data directory: one ``<name>.parquet`` file or directory per table."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from zonetrail.operators.zoning import Zones
from zonetrail.sources.events import read_events
from zonetrail.sources.zones import read_zone_list

EVENTS = "geo_events"
NEW_EVENTS = "geo_events_new"
ZONES = "geo_zones"
REVISED_ZONES = "geo_zones_revised"
PLACES = "geo_places"
ZONE_FILE_LINES = "zone_file_lines"
PARTNER_EVENTS = "partner_events"
REVIEWS = "account_reviews"
ALL_TABLES = (
    EVENTS,
    NEW_EVENTS,
    ZONES,
    REVISED_ZONES,
    PLACES,
    ZONE_FILE_LINES,
    PARTNER_EVENTS,
    REVIEWS,
)


@dataclass(frozen=True)
class SourceTables:
    """The source tables in a data directory, each loaded lazily on first access."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        """Return the table's Parquet path."""
        return f"{self.folder}/{table}.parquet"

    @cached_property
    def events(self) -> DataFrame:
        """The raw event history."""
        return read_events(self.spark, self.path(EVENTS))

    @cached_property
    def new_events(self) -> DataFrame:
        """Raw events from the incremental delivery that follows the history."""
        return read_events(self.spark, self.path(NEW_EVENTS))

    @cached_property
    def all_feeds(self) -> DataFrame:
        """The union of the raw event history and the partner app's feed, which is exported with different types."""
        return self.events.unionByName(
            read_events(self.spark, self.path(PARTNER_EVENTS), convert=True)
        )

    @cached_property
    def reviews(self) -> DataFrame:
        """The moderators' reviews of accounts."""
        return self.spark.read.parquet(self.path(REVIEWS))

    @cached_property
    def zones(self) -> Zones:
        """The city zones."""
        return Zones(read_zone_list(self.spark, self.path(ZONES)))

    @cached_property
    def revised_zones(self) -> Zones:
        """The next revision of the city zones."""
        return Zones(read_zone_list(self.spark, self.path(REVISED_ZONES)))

    @cached_property
    def places(self) -> DataFrame:
        """The normalized, fine-grained list of neighborhoods and villages. Unlike the zones, it has no size limit."""
        return read_zone_list(self.spark, self.path(PLACES))

    @cached_property
    def zone_file_lines(self) -> DataFrame:
        """Raw lines from zone files submitted by editors."""
        return self.spark.read.parquet(self.path(ZONE_FILE_LINES))
