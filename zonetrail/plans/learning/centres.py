"""Spherical k-means over all event positions, used to propose better zone centres.

Centres are initialized from the busiest existing zones, so results are deterministic. To escape poor local optima, two
clusters are merged whenever moving the freed centre to a poorly fitted point reduces the total error. Most iterations
run on events pre-aggregated into small grid cells; the final ones use exact positions. Each iteration collects one row
per centre to the driver.
"""

import math
from itertools import combinations
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bround,
    col,
    count,
    desc,
    element_at,
    expr,
    floor,
    lit,
)

from zonetrail.functions.geo import (
    Vector,
    chord_to_km,
    km_to_chord,
    vector_to_lat_lon,
    unit_vector,
    lat_lon_to_vector,
)
from zonetrail.operators.rows import sum_columns
from zonetrail.operators.zoning import Zones, with_nearest_centre
from zonetrail.sinks.scratch import materialize
from zonetrail.sources.events import filter_with_position, parse_events

_CELLS_PER_DEGREE = 100
_CONVERGENCE_CHORD = km_to_chord(1.0)


class _Cluster(NamedTuple):
    """A cluster's event count and the sum of its events' unit vectors."""

    events: int
    resultant: np.ndarray

    @property
    def centre(self) -> Vector:
        """The centroid, rounded to 0.0001 degrees to remove floating-point noise from distributed sums."""
        return lat_lon_to_vector(
            *(round(angle, 4) for angle in vector_to_lat_lon(self.resultant))
        )


def fit_centres(
    raw_events: DataFrame, zones: Zones, k: int = 24, max_steps: int = 1_000
) -> DataFrame:
    """Fit up to ``k`` centres and return each with its nearest existing zone, event count and mean event distance.

    Raises ``ArithmeticError`` if the centres do not converge within ``max_steps`` iterations.
    """
    locations = materialize(
        filter_with_position(parse_events(raw_events))
        .groupBy("lat", "lon")
        .agg(count("*").alias("events")),
        "spots",
    )
    cells = locations.groupBy(
        *(floor(col(axis) * _CELLS_PER_DEGREE) for axis in ("lat", "lon"))
    ).agg(
        _weighted_mean(col("lat")).alias("lat"),
        _weighted_mean(col("lon")).alias("lon"),
        *sum_columns("events"),
    )
    cells = materialize(cells.select(*locations.columns), "cells")
    centres = _busiest_zone_centres(cells, zones, k)
    for points in (cells, locations):
        centres = _run_kmeans(points, centres, k, max_steps)

    centre_coords = element_at(
        lit([list(vector_to_lat_lon(centre)) for centre in centres]), col("centre_id")
    )
    fitted = (
        with_nearest_centre(locations, centres)
        .groupBy(col("centre").alias("centre_id"))
        .agg(
            F.sum("events").alias("event_count"),
            _weighted_mean(chord_to_km("chord")).alias("mean_km"),
        )
        .withColumns(
            {"lat": bround(centre_coords[0], 10), "lon": bround(centre_coords[1], 10)}
        )
    )
    return zones.assign(fitted).select(
        "centre_id", "lat", "lon", "zone_id", "event_count", "mean_km"
    )


def _busiest_zone_centres(points: DataFrame, zones: Zones, k: int) -> list[Vector]:
    event_counts = zones.assign(points).groupBy("zone_id").agg(*sum_columns("events"))
    ranked = zones.table.join(event_counts, "zone_id", "left").orderBy(
        desc("events"), "zone_id"
    )
    return [lat_lon_to_vector(zone.lat, zone.lng) for zone in ranked.take(k)]


def _run_kmeans(
    points: DataFrame, centres: list[Vector], k: int, max_steps: int
) -> list[Vector]:
    """Iterate until every centre moves less than the convergence tolerance."""
    for _ in range(max_steps):
        new_centres = _update_centres(points, centres, k) or centres
        if (
            len(new_centres) == len(centres)
            and max(map(math.dist, centres, new_centres)) < _CONVERGENCE_CHORD
        ):
            return centres
        centres = new_centres
    raise ArithmeticError(f"The zone centres did not settle in {max_steps} steps")


def _update_centres(points: DataFrame, centres: list[Vector], k: int) -> list[Vector]:
    """Recompute centroids, then seed unused centres, or those freed by a low-cost merge, at the highest-error points."""
    resultant = array(
        *(F.sum(col("events") * axis) for axis in unit_vector().values())
    ).alias("resultant")
    worst_point = expr(
        "max(struct(events * chord * chord AS misfit, chord, events, lat, lon)) AS worst"
    )
    summary = (
        with_nearest_centre(points, centres)
        .groupBy("centre")
        .agg(*sum_columns("events"), resultant, worst_point)
    )
    rows = sorted(summary.collect())
    clusters = {
        row.centre: _Cluster(row.events, np.array(row.resultant)) for row in rows
    }
    new_clusters = []
    for row in sorted(rows, key=lambda row: row.worst, reverse=True):
        if (
            row.centre not in clusters
            or row.worst.events == row.events
            or row.worst.chord < _CONVERGENCE_CHORD
        ):
            continue
        seed_cluster = _Cluster(
            row.worst.events,
            row.worst.events
            * np.array(lat_lon_to_vector(row.worst.lat, row.worst.lon)),
        )
        remaining = {
            **clusters,
            row.centre: _Cluster(*map(np.subtract, clusters[row.centre], seed_cluster)),
        }
        if len(remaining) + len(new_clusters) < k or _merge_cheapest_clusters(
            remaining, row.worst.misfit
        ):
            clusters = remaining
            new_clusters.append(seed_cluster)
    return [cluster.centre for cluster in [*clusters.values(), *new_clusters]]


def _merge_cheapest_clusters(clusters: dict[int, _Cluster], max_cost: float) -> bool:
    """Merge the lowest-cost pair in place if its cost is below ``max_cost``, and return whether it was merged.

    The cost is the increase in the sum of squared chord distances.
    """

    def merge_cost(pair: tuple[int, int]) -> float:
        a, b = (clusters[cluster_id].resultant for cluster_id in pair)
        return 2 * (np.linalg.norm(a) + np.linalg.norm(b) - np.linalg.norm(a + b))

    pair = min(combinations(clusters, 2), key=merge_cost, default=None)
    if not pair or merge_cost(pair) >= max_cost:
        return False
    clusters[pair[0]] = _Cluster(*map(np.add, clusters[pair[0]], clusters.pop(pair[1])))
    return True


def _weighted_mean(value: Column) -> Column:
    return F.sum(value * col("events")) / F.sum("events")
