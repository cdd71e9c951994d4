"""Events persisted with their assigned zone, so downstream jobs can skip parsing and zone assignment."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    expr,
    isnull,
    lit,
    unhex,
)

from zonetrail.functions.times import utc_date
from zonetrail.operators.zoning import Zones
from zonetrail.sinks.folders import Folder
from zonetrail.sinks.merge import insert_missing
from zonetrail.sinks.parquet import LOAD_COLUMN, replace_table
from zonetrail.sinks.reports import observe_counts, write_report
from zonetrail.sinks.rewrite import TableRewriter
from zonetrail.sinks.scratch import materialize
from zonetrail.sources.events import (
    content_hash,
    filter_with_event_time,
    filter_with_position,
    parse_events,
)

# Partition columns. Daily jobs read by date, while a zone change affects every date but only a few ten-degree regions.
BY_DAY = "event_date"
BY_REGION = "region"

_EVENT_COLUMNS = {
    "event_type": "string",
    "message_id": "bigint",
    "user_id": "bigint",
    "event_time": "timestamp",
    "event_date": "date",
    "lat": "double",
    "lon": "double",
}
_ZONE_DETAILS = {
    "city": "string",
    "distance_km": "double",
    "local_time": "timestamp_ntz",
}
_ZONE_COLUMNS = {"zone_id": "bigint", **_ZONE_DETAILS}


@dataclass(frozen=True)
class EventStore:
    """Parquet table of all events with a position, including duplicates, partitioned by ``layout``."""

    spark: SparkSession
    path: str
    layout: str = BY_DAY

    def read(self) -> DataFrame:
        """Read the stored events."""
        if self._rewriter.is_pending():
            raise RuntimeError(
                f"A revision of {self.path} was stopped midway; run it again to complete it"
            )
        return _read_events(
            self.spark,
            self.path,
            {BY_REGION: "int"} if self.layout == BY_REGION else {},
        )

    def replace(self, raw: DataFrame, zones: Zones) -> None:
        """Overwrite the store, keeping events without a timestamp and reporting the count without a position."""
        events = parse_events(raw).drop("message_to", "channel", "load_date")
        events, get_counts = observe_counts(
            events, "count_if(lat IS NULL) AS no_position"
        )
        zoned_events = _with_zones(filter_with_position(events), zones)
        if self.layout == BY_REGION:
            zoned_events = zoned_events.selectExpr(
                "*",
                f"int(floor(lat / 10 + 9) * 100 + floor(lon / 10 + 18)) AS {BY_REGION}",
            )
        replace_table(zoned_events, self.path, [self.layout])
        write_report(
            self.spark,
            self.path,
            get_counts(Folder(self.spark, self.path).count_entries("*=*") > 0),
        )

    def revise(self, zones: Zones) -> DataFrame:
        """Apply a new version of the zone table and return event and user counts by old and new zone.

        Only partitions with changed events are rewritten, so reapplying the same version writes nothing. An
        interrupted revision loses no events and is completed by the next run.
        """
        self._rewriter.finish()
        stored_events = self.read()
        reassignment_keys = ["zone_id", "new_zone_id", "city", "new_city"]
        reassignments = materialize(
            zones.assign(stored_events, *_ZONE_DETAILS, prefix="new_")
            .withColumn("stale", _any_column_changed(*_ZONE_COLUMNS))
            .groupBy(
                *reassignment_keys,
                "user_id",
                "stale",
                expr(f"if(stale, {self.layout}, NULL) AS stale_partition"),
            )
            .count(),
            "zone-moves",
        )
        if stale_partitions := [
            value
            for (value,) in reassignments.filter("stale")
            .select("stale_partition")
            .distinct()
            .collect()
        ]:
            affected_events = stored_events.filter(
                col(self.layout).isin(stale_partitions)
                | (isnull(self.layout) & lit(None in stale_partitions))
            )
            self._rewriter.rewrite(
                zones.assign(affected_events.drop(*_ZONE_COLUMNS), *_ZONE_DETAILS)
            )
        return (
            reassignments.groupBy(*reassignment_keys)
            .agg(
                F.sum("count").alias("event_count"),
                count_distinct("user_id").alias("user_count"),
            )
            .withColumn("changed", _any_column_changed("zone_id", "city"))
            .withColumnsRenamed({"zone_id": "old_zone_id", "city": "old_city"})
        )

    @property
    def _rewriter(self) -> TableRewriter:
        return TableRewriter(
            self.spark, self.path, f"{self.path}/_rewrite", [self.layout]
        )


@dataclass(frozen=True)
class DistinctEventStore:
    """Deduplicated table of events with a timestamp and position, partitioned by day and loaded incrementally."""

    spark: SparkSession
    path: str

    def read(self) -> DataFrame:
        """Read the stored events, with their ``event_key`` and the ``load_id`` of the merge that inserted them."""
        return _read_events(
            self.spark, self.path, {"event_key": "binary", LOAD_COLUMN: "string"}
        )

    def merge(self, raw: DataFrame, zones: Zones) -> str:
        """Insert new events into their event-date partitions, however late they arrive, and return the load id."""
        events = (
            filter_with_event_time(
                filter_with_position(parse_events(raw, event_key=unhex(content_hash())))
            )
            .drop("load_date")
            .distinct()
        )
        return insert_missing(
            _with_zones(events, zones, "event_key"), self.path, ["event_key"], BY_DAY
        )

    def summary(self, load_id: str) -> DataFrame:
        """Return row counts per day and zone: from other loads, inserted by ``load_id``, and in total."""
        is_inserted = col(LOAD_COLUMN) == load_id
        by_day_and_zone = self.read().groupBy("event_date", "zone_id")
        counts = by_day_and_zone.agg(
            count_if(~is_inserted).alias("rows_before"),
            count_if(is_inserted).alias("rows_inserted"),
        )
        return counts.selectExpr("*", "rows_before + rows_inserted AS rows_after")


def _read_events(
    spark: SparkSession, path: str, extra_columns: dict[str, str]
) -> DataFrame:
    columns = {**_EVENT_COLUMNS, **_ZONE_COLUMNS, **extra_columns}
    return (
        spark.read.schema(", ".join(map(" ".join, columns.items())))
        .parquet(path)
        .selectExpr(*columns)
    )


def _with_zones(events: DataFrame, zones: Zones, *extra_columns: str) -> DataFrame:
    projected = events.withColumn("event_date", utc_date("event_time")).selectExpr(
        *_EVENT_COLUMNS, *extra_columns
    )
    return zones.assign(projected, *_ZONE_DETAILS)


def _any_column_changed(*columns: str) -> Column:
    return expr(
        " OR ".join(f"{column} IS DISTINCT FROM new_{column}" for column in columns)
    )
