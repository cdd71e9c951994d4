import random
from collections import Counter
from datetime import timedelta
from itertools import combinations, product

import pytest

from tests.support.builders import make_df
from tests.support.compare import assert_same_rows, haversine_km
from tests.support.points import (
    make_edge_case_points,
    point_rows,
    random_positions_near,
)
from zonetrail.operators.pair_counts import count_close_pairs
from zonetrail.operators.proximity import (
    close_pairs,
    find_colocated_visits,
    join_within_radius,
)

PAIR_COLUMNS = ("left.id AS a", "right.id AS b", "distance_km")


def make_points_df(spark, points):
    return make_df(spark, point_rows(points), "id bigint, lat double, lon double")


def brute_force_pairs(points, radius_km):
    pair_distances = (
        (a, b, haversine_km(points[a], points[b])) for a, b in combinations(points, 2)
    )
    return [pair for pair in pair_distances if pair[2] < radius_km]


@pytest.mark.parametrize(
    ("radius_km", "tile_rows"),
    [(1, 2000), (1, 4), (0.05, 2000), (900, 2000), (15000, 2000)],
)
def test_close_pairs_match_brute_force(spark, radius_km, tile_rows):
    points = make_edge_case_points(1, 40, km=min(2 * radius_km, 3000))
    actual_df = close_pairs(
        make_points_df(spark, points), "id", radius_km, tile_rows=tile_rows
    )
    assert_same_rows(
        actual_df.selectExpr(*PAIR_COLUMNS), brute_force_pairs(points, radius_km)
    )


def test_filters_pairs_by_join_keys_and_flag(spark):
    points = make_edge_case_points(2, 40, km=1.5)
    flagged_df = make_points_df(spark, points).selectExpr(
        "*", "id % 2 AS parity", "id % 3 = 0 AS moved"
    )
    actual_df = close_pairs(flagged_df, "id", 1, keys=["parity"], involving="moved")
    expected = [
        (a, b, km)
        for a, b, km in brute_force_pairs(points, 1)
        if a % 2 == b % 2 and 0 in (a % 3, b % 3)
    ]
    assert_same_rows(actual_df.selectExpr(*PAIR_COLUMNS), expected)


def test_radius_threshold_has_millimetre_precision(spark):
    points = {0: (10.0, 20.0), 1: (10.006, 20.006)}
    km = haversine_km(*points.values())
    assert [
        close_pairs(make_points_df(spark, points), "id", km + offset).count()
        for offset in (-1e-6, 1e-6)
    ] == [0, 1]


def test_join_within_radius_matches_brute_force(spark):
    left = make_edge_case_points(3, 10, km=2)
    right = make_edge_case_points(4, 30, km=2)
    pair_distances = (
        (a, b, haversine_km(left[a], right[b])) for a, b in product(left, right)
    )
    actual_df = join_within_radius(
        make_points_df(spark, left), make_points_df(spark, right), 1, tile_rows=4
    )
    assert_same_rows(
        actual_df.selectExpr(*PAIR_COLUMNS),
        [pair for pair in pair_distances if pair[2] < 1],
    )


@pytest.mark.parametrize("max_comparisons", [20, 10_000])
def test_pair_counts_match_brute_force_within_and_across_clusters(
    spark, max_comparisons
):
    rng = random.Random(5)
    clusters = [
        ((0.0, 0.0), 0.001),
        ((0.004, 0.0), 0.02),
        ((0.009, 0.0), 0.02),
        ((0.0, 0.0), 0),
        ((0.0, 0.005), 1.5),
    ]
    points = dict(
        enumerate(
            point
            for centre, km in clusters
            for point in random_positions_near(rng, centre, 150, km)
        )
    )
    keyed_df = make_points_df(spark, points).selectExpr("*", "id % 2 AS parity")
    counts_df = count_close_pairs(keyed_df, 1, ["parity"], max_comparisons)
    assert_same_rows(
        counts_df,
        list(
            Counter(
                a % 2 for a, b, _ in brute_force_pairs(points, 1) if a % 2 == b % 2
            ).items()
        ),
    )


@pytest.mark.parametrize("tile_rows", [2000, 3])
def test_colocated_visits_match_brute_force(spark, tile_rows):
    rng = random.Random(6)
    points = make_edge_case_points(6, 60, km=1.5)
    user_ids = {point_id: rng.choice([0, 0, 0, 1, 2, 3]) for point_id in points}
    timestamps = {point_id: 300 * rng.randrange(-15, 15) for point_id in points}
    rows = [(*row, user_ids[row[0]], timestamps[row[0]]) for row in point_rows(points)]
    visits_df = make_df(
        spark, rows, "id int, lat double, lon double, who int, second int"
    )
    actual_df = find_colocated_visits(
        visits_df.selectExpr("*", "timestamp_seconds(second) t"),
        "who",
        "t",
        1,
        timedelta(0, 600),
        tile_rows,
    )
    expected_pairs = [
        (a, b, km)
        for a, b, km in brute_force_pairs(points, 1)
        if user_ids[a] != user_ids[b] and abs(timestamps[a] - timestamps[b]) <= 600
    ]
    assert_same_rows(
        actual_df.selectExpr(*PAIR_COLUMNS),
        [(*sorted((a, b), key=user_ids.get), km) for a, b, km in expected_pairs],
    )


def test_radius_must_be_positive(spark):
    with pytest.raises(ValueError, match="positive"):
        close_pairs(make_points_df(spark, {}), "id", 0)
