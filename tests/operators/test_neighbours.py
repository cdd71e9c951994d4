import numpy as np
import pytest

from tests.support.builders import make_df
from tests.support.compare import haversine_km, collect_sorted_rows
from tests.support.points import make_edge_case_points, point_rows
from zonetrail.operators.box_tree import SiteIndex
from zonetrail.operators.neighbours import with_nearest_sites

BROADCAST = {}
TILED = {"broadcast_limit": 0, "tile_rows": 10}


def nearest_ids(spark, positions, sites, k, **options):
    positions_df = make_df(spark, positions, "id int, lat double, lon double")
    nearest_df = with_nearest_sites(
        positions_df,
        make_df(spark, sites, "site_id bigint, lat double, lon double"),
        k,
        **options
    )
    return dict(collect_sorted_rows(nearest_df.select("id", "nearest.site_id")))


@pytest.mark.parametrize("size", [1, 2, 17, 33, 500])
@pytest.mark.parametrize("k", [1, 6, 40])
def test_index_matches_brute_force_on_grid_with_distance_ties(size, k):
    rng = np.random.default_rng(size)
    sites = rng.integers(0, 6, (size, 3)).astype(float)
    points = rng.integers(-20, 20, (1500, 3)) / 2
    ids = np.arange(size) + 2**60
    squared_distances = ((points[:, None] - sites) ** 2).sum(axis=2)
    assert (
        SiteIndex(ids, sites).nearest(points, k)[0]
        == ids[squared_distances.argsort(kind="stable")[:, :k]]
    ).all()


@pytest.mark.parametrize("options", [BROADCAST, TILED], ids=["broadcast", "tiled"])
@pytest.mark.parametrize("k", [1, 5])
def test_knn_join_matches_brute_force_for_near_and_far_points(spark, k, options):
    sites = make_edge_case_points(1, 60, km=3)
    positions = [
        *make_edge_case_points(2, 20, km=4).values(),
        *make_edge_case_points(3, 10, km=5000).values(),
        *sites.values(),
    ]
    expected = {
        point_id: sorted(
            sites, key=lambda site_id: haversine_km(position, sites[site_id])
        )[:k]
        for point_id, position in enumerate(positions)
    }
    rows = [*point_rows(dict(enumerate(positions))), (-1, None, None)]
    assert nearest_ids(spark, rows, point_rows(sites), k, **options) == {
        **expected,
        -1: None,
    }


@pytest.mark.parametrize("options", [BROADCAST, TILED], ids=["broadcast", "tiled"])
def test_handles_fewer_than_k_sites(spark, options):
    assert nearest_ids(spark, [(0, 0, 0)], [(7, 5, 5), (8, 1, 1)], 5, **options) == {
        0: [8, 7]
    }
    assert nearest_ids(spark, [(0, 0, 0)], [], 5, **options) == {0: None}
