from datetime import datetime

import pytest

from tests.support.builders import (
    ALDER,
    BIRCH,
    CEDAR,
    day_timestamp,
    make_events_df,
    message,
    reaction,
    make_zones,
)
from tests.support.compare import haversine_km, collect_sorted_rows
from zonetrail.plans.travel.journeys import find_relocations, find_trips
from zonetrail.plans.travel.movement import find_impossible_hops, user_fixes
from zonetrail.plans.travel.stays import (
    find_stays,
    build_travel_mart,
    build_travel_paths,
)
from zonetrail.plans.zoned import get_zoned_messages
from zonetrail.sinks.scratch import materialize

ONE_MESSAGE, STAYED_27, STAYED_28, PASSED_THROUGH, TWO_PLACES_AT_ONCE, MOVED = range(6)

HISTORIES = {
    ONE_MESSAGE: [(0, ALDER), (0, ALDER)],
    STAYED_27: [(0.01, ALDER), (1, ALDER), (27.99, BIRCH), (28, BIRCH)],
    STAYED_28: [
        (0.99, ALDER),
        (1, ALDER),
        (28.01, BIRCH),
        (29, BIRCH),
        (30, CEDAR),
        (31, ALDER),
        (32, BIRCH),
    ],
    PASSED_THROUGH: [(0, ALDER), (2, ALDER), (20, BIRCH), (30, CEDAR), (31, CEDAR)],
    TWO_PLACES_AT_ONCE: [(0, BIRCH), (0, ALDER)],
    MOVED: [(0, ALDER), (40, ALDER), (41, CEDAR), (42, BIRCH), (80, BIRCH)],
}


@pytest.fixture(scope="module")
def stays(spark, zones):
    rows = [
        message(user, day_timestamp(day), position)
        for user, history in HISTORIES.items()
        for day, position in history
    ]
    user = ONE_MESSAGE
    ignored_rows = [
        reaction(user, day_timestamp(5), BIRCH),
        message(user, day_timestamp(6), None),
        message(user, None, BIRCH),
    ]
    return materialize(
        find_stays(
            get_zoned_messages(make_events_df(spark, rows + ignored_rows), zones), zones
        ),
        "stays",
    )


def test_single_message_stay_is_measured_from_previous_message(stays):
    durations_df = stays.filter(f"user_id = {PASSED_THROUGH}").select(
        "stay_no", "city", "message_count", "diff_in_days"
    )
    assert collect_sorted_rows(durations_df) == [
        (1, "Alder", 2, 20),
        (2, "Birch", 1, 28),
        (3, "Cedar", 2, 2),
    ]


def test_home_city_requires_single_stay_or_more_than_27_calendar_days(stays, zones):
    assert collect_sorted_rows(
        build_travel_mart(stays, zones).select("user_id", "home_city", "travel_array")
    ) == [
        (ONE_MESSAGE, "Alder", ["Alder"]),
        (STAYED_27, None, ["Alder", "Birch"]),
        (STAYED_28, "Alder", ["Alder", "Birch", "Cedar", "Alder", "Birch"]),
        (PASSED_THROUGH, "Birch", ["Alder", "Birch", "Cedar"]),
        (TWO_PLACES_AT_ONCE, None, ["Alder", "Birch"]),
        (MOVED, "Birch", ["Alder", "Cedar", "Birch"]),
    ]


def test_unknown_time_zone_is_preserved_with_null_local_time(stays, zones):
    mart_df = build_travel_mart(stays, zones).select(
        "user_id", "timezone", "local_time"
    )
    local_times = {user: rest for user, *rest in collect_sorted_rows(mart_df)}
    assert local_times[ONE_MESSAGE] == ["Pacific/Auckland", datetime(2021, 1, 1, 13)]
    assert local_times[PASSED_THROUGH] == ["Pacific/Nowhere", None]


def test_trips_start_only_from_home_city(stays):
    assert collect_sorted_rows(
        find_trips(stays).selectExpr(
            "user_id", "trip_no", "returned_at IS NOT NULL", "cities"
        )
    ) == [
        (STAYED_28, 1, True, ["Birch", "Cedar"]),
        (STAYED_28, 2, False, ["Birch"]),
        (PASSED_THROUGH, 1, False, ["Cedar"]),
    ]


def test_relocations_ignore_short_stays_between_homes(stays):
    assert collect_sorted_rows(find_relocations(stays)) == [
        (MOVED, 1, "Alder", "Birch", datetime(2021, 2, 12), 39)
    ]


def test_simultaneous_distant_positions_are_flagged_as_impossible_hop(spark):
    rows = [
        message(1, day_timestamp(0), ALDER),
        reaction(1, day_timestamp(0), BIRCH),
        message(1, day_timestamp(1), ALDER),
    ]
    [(_, fix_no, _, _, km, speed)] = collect_sorted_rows(
        find_impossible_hops(user_fixes(make_events_df(spark, rows)))
    )
    assert (fix_no, km, speed) == (2, pytest.approx(haversine_km(ALDER, BIRCH)), None)


def test_travel_path_escapes_separator_in_city_names(spark):
    zones = make_zones(
        spark, [(1, "A>B", "-36", "174", "UTC"), (2, "C\\", "-20", "166", "UTC")]
    )
    events_df = make_events_df(
        spark,
        [
            message(1, day_timestamp(0), ALDER),
            message(1, day_timestamp(1), BIRCH),
            message(1, day_timestamp(2), ALDER),
        ],
    )
    assert collect_sorted_rows(
        build_travel_paths(find_stays(get_zoned_messages(events_df, zones), zones))
    ) == [(1, 3, r"A\>B>C\\>A\>B")]
