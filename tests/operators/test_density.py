import random

import pytest

from tests.support.builders import make_df
from tests.support.compare import assert_same_rows, haversine_km
from tests.support.graphs import reference_components
from tests.support.points import (
    make_edge_case_points,
    point_rows,
    random_positions_near,
)
from zonetrail.operators.density import density_clusters


def make_dense_clusters():
    """Build dense clusters about one radius apart, so their connectivity depends on individual point pairs."""
    rng = random.Random(2)
    centres = random_positions_near(rng, (-36, 180), 70, km=5)
    return dict(
        enumerate(
            point
            for centre in centres
            for point in random_positions_near(rng, centre, 4, km=0.25) * 5
        )
    )


def make_barely_connected_cells():
    """Build two dense grid cells connected by one pair, in which neither point is the closest to the other cell's centre."""
    west = [(0.0019, 0.0034), (0.0034, 0.0013), (0.0047, 0.0037)]
    east = [(0.0042, 0.013), (0.0023, 0.0124), (0.0014, 0.0123)]
    return dict(enumerate((west + east) * 2))


def brute_force_dbscan(points):
    neighbours = {
        position: {b for b in points if haversine_km(position, points[b]) < 1}
        for position in set(points.values())
    }
    core_ids = {a for a in points if len(neighbours[points[a]]) > 4}
    components = reference_components(
        (a, b) for a in core_ids for b in neighbours[points[a]] & core_ids
    )
    for a in points:
        cluster_id = min(
            (min(components[b]) for b in neighbours[points[a]] & core_ids), default=None
        )
        yield a, (
            "core" if a in core_ids else "noise" if cluster_id is None else "border"
        ), cluster_id


@pytest.mark.parametrize(
    "points",
    [
        make_edge_case_points(1, 60, km=3.2),
        make_dense_clusters(),
        make_barely_connected_cells(),
        {},
    ],
    ids=["scattered", "clumps", "barely linked", "none"],
)
def test_clusters_match_brute_force(spark, points):
    actual_df = density_clusters(
        make_df(spark, point_rows(points), "id bigint, lat double, lon double"),
        1,
        min_neighbours=4,
    )
    assert_same_rows(actual_df, list(brute_force_dbscan(points)))
