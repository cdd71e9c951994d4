"""Test named queries against hand-computed results on a tiny event history."""

from datetime import date

import pytest

from tests.support.builders import (
    ALDER,
    BIRCH,
    ZONE_ROWS,
    day_timestamp,
    make_event_table,
    message,
    reaction,
    subscription,
    write_table,
    make_zone_table,
)
from tests.support.compare import collect_sorted_rows
from zonetrail.catalog import QUERIES

# Saturday 30 January to Monday 1 February 2021. Users 1 and 2 go to Birch and back; user 3 sends one message.
HISTORY = [
    message(1, day_timestamp(29), ALDER, to=2),
    message(1, day_timestamp(30), BIRCH, to=2),
    message(1, day_timestamp(31), ALDER),
    message(2, day_timestamp(29.5), ALDER, to=1),
    message(2, None, BIRCH, datetime=day_timestamp(30)),
    message(2, day_timestamp(30.5), ALDER, to=1),
    message(3, day_timestamp(29), ALDER),
    reaction(None, day_timestamp(31), ALDER),
    subscription(1, "news", day_timestamp(29), ALDER),
    subscription(2, "news", day_timestamp(29), ALDER),
    subscription(2, "art", day_timestamp(29), ALDER),
]
SATURDAY = date(2021, 1, 30)
SUNDAY = date(2021, 1, 31)
MONDAY = date(2021, 2, 1)
JANUARY = date(2021, 1, 1)

# Query name -> (filter condition, expected rows after filtering).
EXPECTED = {
    "zone_active_users": (
        "zone_id = 2",
        [(2, SATURDAY, 0, 0, 0), (2, SUNDAY, 2, 2, 2), (2, MONDAY, 0, 2, 2)],
    ),
    "zone_daily_population": (
        "zone_id = 1",
        [(1, SATURDAY, 3, 3, 0), (1, SUNDAY, 2, 0, 1), (1, MONDAY, 3, 1, 0)],
    ),
    "registration_cohorts": (
        "true",
        [(1, JANUARY, 0, 3, 3, 1), (1, JANUARY, 1, 3, 1, 1 / 3)],
    ),
    "zone_message_flows": (
        "true",
        [(1, None, 1, 1, 1), (1, 1, 1, 1, 1), (1, 2, 1, 1, 1), (2, 2, 1, 1, 1)],
    ),
    "zone_calendar_totals": (
        "grain = 'week' AND zone_id IS NULL",
        [
            ("week", date(2021, 1, 25), None, 6, 0, 3, 3, 3),
            ("week", MONDAY, None, 1, 1, 0, 0, 1),
        ],
    ),
    "activity_heatmap": (
        "cells_per_degree = 16",
        [(16, -576, 2784, 9, 3), (16, -320, 2656, 2, 2)],
    ),
    "city_flows": (
        "true",
        [
            (JANUARY, "Alder", "Birch", 2, 2, 18),
            (JANUARY, "Birch", "Alder", 1, 1, 12),
            (MONDAY, "Birch", "Alder", 1, 1, 24),
        ],
    ),
    "frequent_routes": ("true", [("Alder", "Birch", "Alder", 2, 2, True)]),
    "top_channels_by_zone": ("true", [(1, 1, "news", 2, 1), (1, 2, "art", 1, 0.5)]),
    # User 2 has a message with a null message_ts. It sorts first, so their registration is not counted in any week.
    "legacy_zone_activity_mart": (
        "week = 4 AND zone_id = 1",
        [(1, 4, 1, 4, 0, 0, 2, 4, 0, 0, 2)],
    ),
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    directory = tmp_path_factory.mktemp("example")
    write_table(make_event_table(HISTORY), directory / "geo_events.parquet")
    write_table(make_zone_table(ZONE_ROWS), directory / "geo_zones.parquet")
    return str(directory)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_computed_rows(spark, data_dir, name):
    condition, expected = EXPECTED[name]
    assert (
        collect_sorted_rows(QUERIES[name](spark, data_dir).filter(condition))
        == expected
    )
