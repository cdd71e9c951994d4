"""Distance metrics over each user's location fixes: the distinct timestamps and positions of their events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnull,
    lit,
    struct,
    try_divide,
    zeroifnull,
)

from zonetrail.functions.geo import distance_km
from zonetrail.functions.times import HOUR, to_micros, micros_between
from zonetrail.operators.timeline import Timelines, first_non_null, latest, total
from zonetrail.operators.zoning import Zones
from zonetrail.sources.events import (
    filter_with_actor,
    filter_with_event_time,
    filter_with_position,
    parse_events,
)


def user_fixes(raw_events: DataFrame) -> DataFrame:
    """Return distinct (``user_id``, ``event_time``, ``lat``, ``lon``) rows from events that have all four values."""
    return (
        filter_with_event_time(
            filter_with_actor(filter_with_position(parse_events(raw_events)))
        )
        .select("user_id", "event_time", "lat", "lon")
        .distinct()
    )


def compute_mobility_metrics(fixes: DataFrame, zones: Zones) -> DataFrame:
    """Compute each user's fix and zone counts, total distance, longest hop and maximum distance from the first fix."""
    distance_from_origin = distance_km("origin.lat", "origin.lon", "lat", "lon")
    return (
        zones.assign(_with_previous_position(fixes))
        .withColumns(
            {
                "hop_km": zeroifnull("hop_km"),
                "reach_km": zeroifnull(distance_from_origin),
            }
        )
        .groupBy("user_id")
        .agg(
            count("*").alias("fix_count"),
            count_distinct("zone_id").alias("zone_count"),
            F.sum("hop_km").alias("path_km"),
            F.max("hop_km").alias("longest_hop_km"),
            F.max("reach_km").alias("reach_km"),
        )
    )


def find_impossible_hops(
    fixes: DataFrame, min_km: float = 100, max_kmh: float = 1000
) -> DataFrame:
    """Return hops longer than ``min_km`` between consecutive fixes that exceed ``max_kmh`` or have zero duration."""
    elapsed_hours = micros_between("previous.event_time", "event_time") / to_micros(
        HOUR
    )
    return (
        _with_previous_position(fixes)
        .filter(col("hop_km") > min_km)
        .withColumn("speed_kmh", try_divide("hop_km", elapsed_hours))
        .filter(isnull("speed_kmh") | (col("speed_kmh") > max_kmh))
        .selectExpr(
            "user_id",
            "earlier_fixes + 1 AS fix_no",
            "previous.event_time AS from_time",
            "event_time AS to_time",
            "hop_km AS distance_km",
            "speed_kmh",
        )
    )


def _with_previous_position(fixes: DataFrame) -> DataFrame:
    """Add the user's ``previous`` fix, the distance from it as ``hop_km``, and their first fix as ``origin``."""
    return (
        Timelines(fixes, "user_id", ["event_time", "lat", "lon"])
        .look_back(
            previous=latest(struct("event_time", "lat", "lon")),
            origin=first_non_null(struct("lat", "lon")),
            earlier_fixes=total(lit(1)),
        )
        .withColumn("hop_km", distance_km("previous.lat", "previous.lon", "lat", "lon"))
    )
