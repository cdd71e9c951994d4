"""Spatial joins against the fine-grained place table, which is too large to cross join with positions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from zonetrail.functions.geo import chord_to_km
from zonetrail.operators.neighbours import with_nearest_sites
from zonetrail.operators.proximity import join_within_radius
from zonetrail.operators.rows import skew_join
from zonetrail.sinks.scratch import materialize
from zonetrail.sources.events import MESSAGE, filter_with_position, parse_events


def _select_usable_places(places: DataFrame) -> DataFrame:
    return places.filter("usable").selectExpr(
        "zone_id AS place_id", "city AS place_name", "lat", "lng AS lon"
    )


def assign_nearest_place(raw: DataFrame, places: DataFrame) -> DataFrame:
    """Match each message with a position to the nearest place centre at any distance; null if no place is usable."""
    places = _select_usable_places(places)
    messages = filter_with_position(parse_events(raw, [MESSAGE])).select(
        "message_id", "user_id", "event_time", "lat", "lon"
    )
    matches = with_nearest_sites(
        messages, places.withColumnRenamed("place_id", "site_id"), k=1
    ).withColumns(
        {
            "place_id": expr("nearest[0].site_id"),
            "distance_km": chord_to_km("nearest[0].chord"),
        }
    )
    enriched = skew_join(
        matches, places.select("place_id", "place_name"), "place_id", how="left"
    )
    return enriched.select(*messages.columns, "place_id", "place_name", "distance_km")


def compute_catchments(
    positions: DataFrame, places: DataFrame, radius_km: float = 1.0
) -> DataFrame:
    """Return each usable place's user count, mean distance and closest user, for users strictly within the radius."""
    places = _select_usable_places(places)
    # Deduplicate user and place coordinates so that each distance is computed once.
    locations = positions.groupBy("lat", "lon").agg(
        count("*").alias("users"), F.min("user_id").alias("site_id")
    )
    locations = materialize(locations, "spots")
    user_count = col("right.users")
    catchments = (
        join_within_radius(
            places.select("lat", "lon").distinct(), locations.drop("site_id"), radius_km
        )
        .groupBy("left.lat", "left.lon")
        .agg(
            F.sum(user_count).alias("user_count"),
            (F.sum(user_count * col("distance_km")) / F.sum(user_count)).alias(
                "mean_km"
            ),
        )
    )
    catchments = with_nearest_sites(
        materialize(catchments, "catchments"), locations, k=1
    )
    return skew_join(places, catchments, "lat", "lon", how="left").selectExpr(
        "place_id",
        "zeroifnull(user_count) AS user_count",
        "mean_km",
        "nearest[0].site_id AS closest_user",
    )
