"""Current and historical proximity between users, independent of zones and channels."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    count_distinct,
    lit,
    posexplode,
    unix_micros,
)

from zonetrail.functions.geo import chord_to_km
from zonetrail.functions.times import MINUTE, to_micros, utc_date
from zonetrail.operators.density import density_clusters
from zonetrail.operators.neighbours import with_nearest_sites
from zonetrail.operators.proximity import close_pairs, find_colocated_visits
from zonetrail.operators.rows import skew_join
from zonetrail.operators.zoning import Zones
from zonetrail.sinks.scratch import materialize, materialize_with_count

FIXES_PER_VISIT = 10_000
USER_PAIR_COLUMNS = ("left.user_id AS user_left", "right.user_id AS user_right")


def find_nearby_users(
    positions: DataFrame, contacts: DataFrame, zones: Zones, radius_km: float = 1.0
) -> DataFrame:
    """Return all user pairs strictly within the radius, with the left user's zone and an ``in_contact`` flag."""
    points = materialize(
        zones.assign(positions.select("user_id", "lat", "lon")), "positions"
    )
    pairs = close_pairs(points, "user_id", radius_km).selectExpr(
        *USER_PAIR_COLUMNS, "distance_km", "left.zone_id"
    )
    contact_flags = contacts.select(
        "user_left", "user_right", lit(True).alias("in_contact")
    )
    return pairs.join(contact_flags, ["user_left", "user_right"], "left").fillna(
        {"in_contact": False}
    )


def find_nearest_users(positions: DataFrame, k: int = 5) -> DataFrame:
    """Return each user's ``k`` nearest neighbours, with no distance limit, ranked by distance and then by id."""
    points = materialize(positions.select("user_id", "lat", "lon"), "positions")
    # Request k + 1 to allow for the self-match. Both sides are the same size, so neither is worth broadcasting.
    matches = with_nearest_sites(
        points, points.withColumnRenamed("user_id", "site_id"), k + 1, broadcast_limit=0
    )
    neighbours = F.slice(
        F.filter("nearest", lambda site: site["site_id"] != col("user_id")), 1, k
    )
    return matches.select(
        "user_id", posexplode(neighbours).alias("index", "other")
    ).select(
        "user_id",
        (col("index") + 1).alias("neighbour_rank"),
        col("other.site_id").alias("neighbour_id"),
        chord_to_km("other.chord").alias("distance_km"),
    )


def cluster_user_positions(
    positions: DataFrame, radius_km: float = 1.0, min_neighbours: int = 4
) -> DataFrame:
    """Return each user's ``role`` (core, border or noise) and ``cluster_id`` from density-based clustering."""
    clusters = density_clusters(
        positions.withColumnRenamed("user_id", "id"), radius_km, min_neighbours
    )
    return clusters.withColumnRenamed("id", "user_id")


def find_encounters(
    fixes: DataFrame,
    radius_km: float = 1.0,
    max_gap: timedelta = 10 * MINUTE,
    min_days: int = 2,
) -> DataFrame:
    """Return user pairs whose location fixes were close in space and time on at least ``min_days`` distinct days.

    An encounter is dated by the earlier of its two fixes. For comparison, fixes are grouped into visits: a user's
    timestamps at one position on one day, spanning at most ``max_gap``. Two nearby visits form an encounter if and
    only if their time ranges are at most ``max_gap`` apart.
    """
    gap_micros = to_micros(max_gap)
    visit_pairs = find_colocated_visits(
        _group_into_visits(materialize(fixes, "fixes"), gap_micros),
        "user_id",
        "began",
        radius_km,
        2 * max_gap,
    )
    lower_bound = f"greatest(left.first, right.first) - {gap_micros}"
    first_met = f"array_min(filter(if(left.first < right.first, left.times, right.times), time -> time >= {lower_bound}))"
    # Scan the earlier visit's timestamps only if its first one is too early to match the other visit.
    first_met = f"if(least(left.first, right.first) >= {lower_bound}, least(left.first, right.first), {first_met})"
    return (
        visit_pairs.filter(f"least(left.last, right.last) >= {lower_bound}")
        .selectExpr(
            *USER_PAIR_COLUMNS,
            f"timestamp_micros({first_met}) AS first_met",
            "timestamp_micros(least(left.last, right.last)) AS last_met",
            "distance_km",
        )
        .groupBy("user_left", "user_right")
        .agg(
            count_distinct(utc_date("first_met")).alias("meeting_days"),
            F.min("first_met").alias("first_met"),
            F.max("last_met").alias("last_met"),
            F.min("distance_km").alias("closest_km"),
        )
        .filter(col("meeting_days") >= min_days)
    )


def _group_into_visits(fixes: DataFrame, gap_micros: int) -> DataFrame:
    """Return visits with ``times``, ``first`` and ``last`` in microseconds, salting bursts to limit visit size."""
    keys = ["user_id", "lat", "lon", "day", "period"]
    bucketed = fixes.withColumns(
        {"day": utc_date("event_time"), "time": unix_micros("event_time")}
    )
    bucketed = bucketed.selectExpr(
        "*", f"time - pmod(time, {gap_micros + 1}) AS period"
    )
    bursts = (
        bucketed.groupBy(*keys)
        .agg(ceil(count("*") / FIXES_PER_VISIT).alias("parts"))
        .filter("parts > 1")
    )
    bursts, burst_count = materialize_with_count(bursts, "bursts")
    if burst_count:
        bucketed = skew_join(bucketed, bursts, *keys, how="left").selectExpr(
            "*", "pmod(xxhash64(time), parts) AS part"
        )
        keys.append("part")
    visits = bucketed.groupBy(*keys).agg(collect_list("time").alias("times"))
    time_bounds = (
        "array_min(times) AS first",
        "array_max(times) AS last",
        "timestamp_micros(array_min(times)) AS began",
    )
    return materialize(
        visits.selectExpr("user_id", "lat", "lon", "times", *time_bounds), "visits"
    )
