"""User segmentation by travel frequency, duration and distance.

Users with a single stay are stay-at-homes by definition. The rest are clustered with k-means on standardised features.
Centres are initialised to fixed low, medium and high values so that the result is deterministic.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    bround,
    col,
    count,
    element_at,
    expr,
    greatest,
    lit,
    struct,
    when,
)

from zonetrail.functions.geo import distance_km
from zonetrail.operators.zoning import Zones
from zonetrail.sinks.scratch import materialize

STAY_AT_HOME = "stay_at_home"
TRAVELLING_SEGMENTS = ("occasional_visitor", "regular_traveller", "nomad")

_FEATURES = ("ln(stay_count)", "ln(city_count)", "sqrt(away_share)", "ln(1 + visit_km)")
_IS_TRAVELLER = "stay_count > 1"
_CONVERGENCE_TOLERANCE = 0.02


def segment_travellers(
    stays: DataFrame, zones: Zones, max_iterations: int = 1_000
) -> DataFrame:
    """Return each user's ``segment`` and the underlying travel profile (see ``build_travel_profiles``).

    Raises ``ArithmeticError`` if k-means does not converge within ``max_iterations``.
    """
    profiles = materialize(build_travel_profiles(stays, zones), "profiles")
    stat_exprs = (
        f"array(avg({feature}), stddev_pop({feature}))" for feature in _FEATURES
    )
    feature_stats = zip(
        _FEATURES, profiles.filter(_IS_TRAVELLER).selectExpr(*stat_exprs).first()
    )
    z_scores = (
        f"({feature} - {_reduce_precision(mean)}d) / {_reduce_precision(stddev) or 1}d"
        for feature, (mean, stddev) in feature_stats
    )
    standardised = profiles.selectExpr("*", f"array({', '.join(z_scores)}) AS features")

    centres_by_mobility = sorted(
        _fit_centres(standardised.filter(_IS_TRAVELLER), max_iterations), key=sum
    )
    cluster_label = element_at(
        lit(list(TRAVELLING_SEGMENTS)), _nearest_centre_index(centres_by_mobility)
    )
    segment = when(expr(_IS_TRAVELLER), cluster_label).otherwise(STAY_AT_HOME)
    return standardised.select(
        "user_id", segment.alias("segment"), *profiles.drop("user_id").columns
    )


def build_travel_profiles(stays: DataFrame, zones: Zones) -> DataFrame:
    """Return each user's ``stay_count``, ``city_count`` and ``main_city``, where they spent the most days.

    ``away_share`` is the share of days spent elsewhere. ``farthest_km`` is the maximum distance from the main city to
    a visited city, and ``visit_km`` is the distance from the main city summed over all stays.
    """
    user_city_stats = stays.groupBy("user_id", "city").agg(
        count("*").alias("stays"),
        F.sum(greatest("diff_in_days", lit(1))).alias("days"),
        F.min("first.zone_id").alias("zone_id"),
    )
    main_city = F.max(struct("days", "city", "lat", "lng")).over(
        Window.partitionBy("user_id")
    )
    km_from_main_city = distance_km("main.lat", "main.lng", "lat", "lng")
    return (
        zones.describe(user_city_stats, "lat", "lng")
        .withColumn("main", main_city)
        .groupBy("user_id")
        .agg(
            F.sum("stays").alias("stay_count"),
            count("*").alias("city_count"),
            F.max("main.city").alias("main_city"),
            (1 - F.max("days") / F.sum("days")).alias("away_share"),
            F.max(km_from_main_city).alias("farthest_km"),
            bround(F.sum(col("stays") * km_from_main_city), 6).alias("visit_km"),
        )
    )


def _fit_centres(travellers: DataFrame, max_iterations: int) -> list[list[float]]:
    """Run k-means, updating each centre to the mean ``features`` of its cluster until convergence."""
    centres = [[level] * len(_FEATURES) for level in (-1.0, 0.0, 1.0)]
    mean_features = array(
        *(expr(f"avg(features[{index}])") for index in range(len(_FEATURES)))
    )
    for _ in range(max_iterations):
        cluster_means = dict(
            travellers.groupBy(_nearest_centre_index(centres).alias("centre"))
            .agg(mean_features)
            .collect()
        )
        previous_centres = centres
        centres = [
            list(map(_reduce_precision, cluster_means.get(cluster_id, centre)))
            for cluster_id, centre in enumerate(previous_centres, start=1)
        ]
        if max(map(math.dist, previous_centres, centres)) < _CONVERGENCE_TOLERANCE:
            return centres
    raise ArithmeticError(
        f"The traveller segments did not settle in {max_iterations} steps"
    )


def _nearest_centre_index(centres: list[list[float]]) -> Column:
    """Return the 1-based index of the centre closest to a row's ``features``."""
    distance_exprs = (
        " + ".join(
            f"pow(features[{i}] - {coordinate}d, 2)"
            for i, coordinate in enumerate(centre)
        )
        for centre in centres
    )
    squared_distances = array(*map(expr, distance_exprs))
    return array_position(squared_distances, array_min(squared_distances)).cast("int")


def _reduce_precision(value: float | None) -> float:
    """Round to six decimal places, since distributed floating-point sums vary slightly between runs."""
    return round(value or 0.0, 6)
