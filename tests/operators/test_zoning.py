from datetime import datetime

import pytest

from tests.support.builders import ALDER, ZONE_ROWS, make_df, make_zones
from tests.support.compare import assert_same_rows, haversine_km, collect_sorted_rows
from tests.support.odd_tables import ZONES
from tests.support.points import make_edge_case_points, point_rows
from zonetrail.operators.zoning import ZoneListError


def make_positions_df(spark, rows):
    return make_df(spark, rows, "id int, lat double, lon double").selectExpr(
        "*", "timestamp_seconds(0) AS event_time"
    )


def test_nearest_zone_handles_ties_nulls_and_antimeridian(spark):
    zones = make_zones(spark, [(9, "Twin", "-36", "174", "UTC"), *ZONE_ROWS])
    positions_df = make_positions_df(
        spark, [(0, *ALDER), (1, -21, 179), (2, None, None)]
    )
    actual_df = zones.assign(positions_df, "city", "distance_km", "local_time")
    assert_same_rows(
        actual_df.drop("lat", "lon", "event_time"),
        [
            (0, 1, "Alder", 0.0, datetime(1970, 1, 1, 12)),
            (1, 3, "Cedar", haversine_km((-21, 179), (-21, -175)), None),
            (2, None, None, None, None),
        ],
    )


@pytest.mark.parametrize("legacy_angles", [False, True])
def test_joined_zone_lookup_matches_inlined_lookup(spark, legacy_angles):
    positions_df = make_positions_df(
        spark, [*point_rows(make_edge_case_points(1, 30, km=5000)), (-1, None, None)]
    )
    inlined, joined = (
        make_zones(spark, ZONES, legacy_angles=legacy_angles, inline_limit=limit)
        for limit in (48, 2)
    )
    detail_columns = ("city", "timezone", "distance_km", "local_time")
    assert_same_rows(
        joined.assign(positions_df, *detail_columns),
        inlined.assign(positions_df, *detail_columns),
    )
    for zones in (inlined, joined):
        all_zones_df = zones.describe(zones.for_each(spark.range(1)), "city").select(
            "zone_id", "city"
        )
        assert collect_sorted_rows(all_zones_df) == sorted(
            zone[:2] for zone in ZONES[:7]
        )


@pytest.mark.parametrize(
    "rows", [[(1, "Lost", "n/a", "174", "UTC")], [ZONE_ROWS[0], (1, *ZONE_ROWS[1][1:])]]
)
def test_rejects_zone_list_with_duplicate_ids_or_no_valid_zones(spark, rows):
    with pytest.raises(ZoneListError):
        make_zones(spark, rows)


def test_detects_duplicate_id_at_end_of_long_zone_list(spark):
    with pytest.raises(ZoneListError, match="twice"):
        make_zones(spark, [(min(i, 59), "Town", str(i), "0", "UTC") for i in range(61)])
