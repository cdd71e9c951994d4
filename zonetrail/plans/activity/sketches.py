"""Approximate aggregations using fixed-size sketches. Each scans the events once and shuffles only the sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    percentile_approx,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
)

from zonetrail.functions.times import utc_month_start
from zonetrail.operators.zoning import Zones
from zonetrail.sinks.scratch import materialize
from zonetrail.sources.events import (
    filter_with_actor,
    filter_with_position,
    get_sent_messages,
    parse_events,
)

# Sketches of 2 ** 14 entries have a standard error of about 0.8%.
_LOG_SKETCH_SIZE = 14

_QUANTILES = {"p50_km": 0.5, "p90_km": 0.9, "p99_km": 0.99}


def monthly_user_sketches(events: DataFrame) -> DataFrame:
    """Compute the exact ``event_count`` and a HyperLogLog sketch of ``users`` per zone and month."""
    return (
        filter_with_actor(events)
        .groupBy("zone_id", utc_month_start("event_time").alias("month_start"))
        .agg(
            count("*").alias("event_count"),
            hll_sketch_agg("user_id", _LOG_SKETCH_SIZE).alias("users"),
        )
    )


def estimate_distinct_users(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct users per zone and month. Null keys mark all-zone or all-time totals."""
    return sketches.cube("zone_id", "month_start").agg(
        F.sum("event_count").alias("event_count"),
        hll_sketch_estimate(hll_union_agg("users")).alias("approx_users"),
    )


def estimate_audience_overlap(raw_events: DataFrame, zones: Zones) -> DataFrame:
    """Estimate the union and intersection user counts for each pair of non-empty zones, using theta sketches."""
    audiences = zones.assign(
        filter_with_actor(filter_with_position(parse_events(raw_events)))
    ).groupBy("zone_id")
    audiences = materialize(
        audiences.agg(theta_sketch_agg("user_id", _LOG_SKETCH_SIZE).alias("users")),
        "audiences",
    )
    pairs = (
        zones.for_each(audiences.toDF("zone_a", "users_a"))
        .filter("zone_a < zone_id")
        .join(audiences, "zone_id")
    )
    union_size = theta_sketch_estimate(
        theta_union("users_a", "users", _LOG_SKETCH_SIZE)
    )
    overlap_size = theta_sketch_estimate(theta_intersection("users_a", "users"))
    return pairs.withColumn("approx_union", union_size).select(
        "zone_a",
        col("zone_id").alias("zone_b"),
        "approx_union",
        least(overlap_size, "approx_union").alias("approx_shared"),
    )


def distance_quantiles(
    raw_events: DataFrame, zones: Zones, rank_error: float = 0.001
) -> DataFrame:
    """Compute the approximate p50, p90 and p99 and the exact maximum of event distance from each zone's centre."""
    quantiles = percentile_approx(
        "distance_km", list(_QUANTILES.values()), int(1 / rank_error)
    )
    summary = (
        zones.assign(filter_with_position(parse_events(raw_events)), "distance_km")
        .groupBy("zone_id")
        .agg(
            count("*").alias("event_count"),
            quantiles.alias("quantiles"),
            F.max("distance_km").alias("max_km"),
        )
    )
    quantile_columns = (
        col("quantiles")[index].alias(name) for index, name in enumerate(_QUANTILES)
    )
    return summary.select("zone_id", "event_count", *quantile_columns, "max_km")


def find_heavy_senders(
    raw_events: DataFrame, zones: Zones, min_share: float = 0.02
) -> DataFrame:
    """Find all heavy hitters: senders with at least ``min_share`` of a zone's geolocated messages.

    False positives are possible, but never below half of ``min_share``. A frequent-items sketch that tracks n senders
    has an error of less than 3/n of the zone's message count.
    """
    top_k = int(2 / min_share) + 1
    max_items_tracked = int(30 / min_share)
    return (
        zones.assign(filter_with_position(get_sent_messages(raw_events)))
        .groupBy("zone_id")
        .agg(
            count("*").alias("zone_messages"),
            expr(f"approx_top_k(user_id, {top_k}, {max_items_tracked}) AS senders"),
        )
        .select(
            "zone_id",
            inline("senders").alias("user_id", "approx_messages"),
            "zone_messages",
        )
        .filter(col("approx_messages") >= 0.75 * min_share * col("zone_messages"))
    )
