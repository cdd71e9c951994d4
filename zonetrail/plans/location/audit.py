"""Audit of zone assignment errors in the legacy marts, whose distance formula treated degrees as radians."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from zonetrail.operators.zoning import Zones
from zonetrail.sources.events import filter_with_position, parse_events


def legacy_zone_confusion(raw: DataFrame, zones: Zones) -> DataFrame:
    """Return the confusion matrix of correct versus legacy zone assignments for events with a position."""
    legacy_zones = Zones(zones.table, legacy_angles=True)
    assignments = legacy_zones.assign(
        zones.assign(filter_with_position(parse_events(raw))), prefix="legacy_"
    )
    counts = assignments.groupBy("zone_id", "legacy_zone_id").agg(
        count("*").alias("event_count")
    )
    share = col("event_count") / F.sum("event_count").over(
        Window.partitionBy("zone_id")
    )
    return counts.withColumns(
        {"share": share, "agrees": col("zone_id") == col("legacy_zone_id")}
    )
