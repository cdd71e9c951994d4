"""Jobs with small outputs on dense data: checked against brute force where feasible, then run at larger scale."""

import random
from collections import Counter, defaultdict
from datetime import datetime
from itertools import combinations, permutations

import pytest

from tests.support.builders import ALDER, make_df, make_zones
from tests.support.compare import assert_same_rows, haversine_km, collect_sorted_rows
from tests.support.points import point_rows, random_positions_near
from zonetrail.operators.pair_counts import count_close_pairs
from zonetrail.plans.learning.channels import suggest_channels
from zonetrail.plans.location.nearness import find_encounters
from zonetrail.plans.location.places import compute_catchments
from zonetrail.plans.social.backtest import backtest
from zonetrail.plans.social.channels import find_related_channels
from zonetrail.plans.social.suggestions import get_top_suggestions

POSITION_SCHEMA = "user_id bigint, lat double, lon double"
MEMBER_SCHEMA = "channel string, user_id bigint"
CONTACT_SCHEMA = "user_left bigint, user_right bigint, mutual boolean"


class Town:
    """Spatially skewed test data: 60 users at one point, a dense square around it, and a sparse outer area."""

    def __init__(self):
        rng = random.Random(0)
        points = (
            [ALDER] * 60
            + random_positions_near(rng, ALDER, 120, 0.1)
            + random_positions_near(rng, ALDER, 60, 2)
        )
        self.at = dict(enumerate(rng.sample(points, len(points))))
        channel_probs = {"all": 0.9, "half": 0.5, "some": 0.2, "few": 0.04}
        self.channels = {
            user: {name for name, prob in channel_probs.items() if rng.random() < prob}
            for user in self.at
        }
        pairs = list(combinations(self.at, 2))
        self.contacts = dict.fromkeys(rng.sample(pairs, 2_000) + pairs[:230], False)
        self.later = {pair: rng.random() < 0.5 for pair in rng.sample(pairs, 2_000)}
        shared_counts = (
            (a, b, len(self.channels[a] & self.channels[b])) for a, b in pairs
        )
        candidates = (
            (a, b, count, haversine_km(self.at[a], self.at[b]))
            for a, b, count in shared_counts
        )
        self.recommended = [
            pair
            for pair in candidates
            if pair[2] and pair[3] < 1 and pair[:2] not in self.contacts
        ]

    def tables(self, spark):
        members = make_df(
            spark,
            [(name, user) for user, names in self.channels.items() for name in names],
            MEMBER_SCHEMA,
        )
        return (
            make_df(spark, point_rows(self.at), POSITION_SCHEMA),
            members,
            make_contacts_df(spark, self.contacts),
        )


def make_contacts_df(spark, contacts: dict):
    return make_df(
        spark, [(*pair, mutual) for pair, mutual in contacts.items()], CONTACT_SCHEMA
    )


@pytest.fixture(scope="module")
def festival(spark):
    """50,000 subscribers of one channel within 500 m of one point, giving over a billion recommended pairs."""
    coords = dict(
        enumerate(random_positions_near(random.Random(1), ALDER, 50_000, 0.35))
    )
    positions = make_df(spark, point_rows(coords), POSITION_SCHEMA)
    return coords, (
        positions,
        positions.selectExpr("'all' AS channel", "user_id"),
        make_contacts_df(spark, {(1, 2): True}),
    )


def test_suggestions_match_brute_force_in_dense_area(spark):
    town, candidates = Town(), defaultdict(list)
    for a, b, shared, km in town.recommended:
        candidates[a].append((-shared, km, b))
        candidates[b].append((-shared, km, a))
    expected = [
        (user, rank, other, -neg_shared, km)
        for user, user_candidates in candidates.items()
        for rank, (neg_shared, km, other) in enumerate(
            sorted(user_candidates)[:4], start=1
        )
    ]
    assert_same_rows(
        get_top_suggestions(*town.tables(spark), per_user=4, crowd=25), expected
    )


def test_backtest_matches_brute_force_across_zone_boundary(spark):
    town = Town()
    zones = make_zones(
        spark,
        [
            (1, "South", "-36.0099", "174", "UTC"),
            (2, "North", "-35.9899", "174", "UTC"),
        ],
    )
    outcomes = defaultdict(list)
    for a, b, *_ in town.recommended:
        south_km, north_km = (
            haversine_km(town.at[a], (lat, 174)) for lat in (-36.0099, -35.9899)
        )
        outcomes[1 if south_km < north_km else 2].append(town.later.get((a, b)))
    expected = [
        (zone, len(flags), len(flags) - flags.count(None), flags.count(True))
        for zone, flags in outcomes.items()
    ]
    actual = backtest(*town.tables(spark), make_contacts_df(spark, town.later), zones)
    assert_same_rows(actual.drop("contact_rate"), expected)


def test_suggestions_at_scale(festival):
    coords, tables = festival
    suggestions = get_top_suggestions(*tables)
    assert suggestions.count() == 10 * len(coords)
    nearest = sorted(coords, key=lambda user: haversine_km(coords[0], coords[user]))[
        1:11
    ]
    assert [
        row[2] for row in collect_sorted_rows(suggestions.filter("user_id = 0"))
    ] == nearest


def test_backtest_at_scale(spark, zones, festival):
    later_contacts = make_contacts_df(
        spark, {(1, 2): True, (3, 4): True, (5, 6): False}
    )
    assert collect_sorted_rows(
        backtest(*festival[1], later_contacts, zones).drop("contact_rate")
    ) == [(1, 25_000 * 49_999 - 1, 2, 1)]


def test_counts_close_pairs_in_cluster_wider_than_radius(spark):
    """40,000 users are evenly spaced along the equator, so distance depends only on the difference in index."""
    positions = spark.range(40_000).selectExpr(
        "'all' AS channel", "0d AS lat", "id * 5e-7 AS lon"
    )
    expected = sum(
        40_000 - offset
        for offset in range(1, 40_000)
        if haversine_km((0, 0), (0, offset * 5e-7)) < 1
    )
    assert collect_sorted_rows(count_close_pairs(positions, 1, ["channel"])) == [
        ("all", expected)
    ]


def test_catchments_avoid_sort_aggregate_over_pairs(spark, festival, written_plans):
    coords, (positions, *_) = festival
    places = positions.selectExpr(
        "user_id zone_id", "'Tent' city", "lat", "lon lng", "user_id < 100 AS usable"
    )
    actual = collect_sorted_rows(compute_catchments(positions, places))
    assert [(place, count, closest) for place, count, _, closest in actual] == [
        (n, len(coords), n) for n in range(100)
    ]
    assert actual[0][2] == pytest.approx(
        sum(haversine_km(coords[0], point) for point in coords.values()) / len(coords)
    )
    pair_plans = [
        plan for plan in list(written_plans) if "mean_km" in plan and "_cell" in plan
    ]
    assert pair_plans and not any("SortAggregate" in plan for plan in pair_plans)


def test_encounters_compare_visits_instead_of_individual_positions(spark):
    """Two users each send 50,000 positions within a minute on two days; the second user starts 601 seconds later."""
    seconds_expr = "user_id * 601 + id DIV 100000 * 86400 + id % 100000 DIV 2 / 1000.0"
    events = spark.range(200_000).selectExpr(
        "id % 2 AS user_id", f"timestamp_seconds({seconds_expr}) AS event_time"
    )
    first_met = datetime(1970, 1, 1, 0, 0, 1)
    last_met = datetime(1970, 1, 2, 0, 0, 49, 999_000)
    assert collect_sorted_rows(
        find_encounters(events.selectExpr("*", "0d AS lat", "0d AS lon"))
    ) == [(0, 1, 2, first_met, last_met, 0)]


def test_heavy_subscriber_handling_preserves_channel_overlap(spark):
    rng = random.Random(2)
    user_channels = {
        user: rng.sample(range(60), rng.choice([1, 2, 3, 5, 30])) for user in range(40)
    }
    rows = [
        (f"c{channel:02}", user)
        for user, channels in user_channels.items()
        for channel in channels
    ]
    sizes = Counter(
        channel for channels in user_channels.values() for channel in channels
    )
    candidates = defaultdict(list)
    for (a, b), shared in Counter(
        pair
        for channels in user_channels.values()
        for pair in permutations(channels, 2)
    ).items():
        candidates[f"c{a:02}"].append(
            (-shared / (sizes[a] + sizes[b] - shared), -shared, f"c{b:02}")
        )
    expected = [
        (channel, rank, other, -neg_shared, -neg_jaccard)
        for channel, channel_candidates in candidates.items()
        for rank, (neg_jaccard, neg_shared, other) in enumerate(
            sorted(channel_candidates)[:3], start=1
        )
    ]
    members = make_df(spark, rows, MEMBER_SCHEMA)
    assert_same_rows(
        find_related_channels(members, per_channel=3, heavy_above=5), expected
    )
    assert_same_rows(
        suggest_channels(members, 3, heavy_above=5),
        suggest_channels(members, 3, heavy_above=99),
    )


def test_users_in_every_channel_do_not_cause_pair_explosion(spark):
    heavy_members = spark.range(150_000).selectExpr(
        "format_string('c%05d', id DIV 3) AS channel", "id % 3 AS user_id"
    )
    members = heavy_members.union(
        make_df(spark, [("c49998", 9), ("c49999", 9)], MEMBER_SCHEMA)
    )
    related = find_related_channels(members, per_channel=2).filter("channel = 'c49999'")
    assert collect_sorted_rows(related.drop("channel")) == [
        (1, "c49998", 4, 1),
        (2, "c00000", 3, 0.75),
    ]
    assert collect_sorted_rows(suggest_channels(members, per_user=2)) == [
        (9, 1, "c00000", 1 + 2 / 9),
        (9, 2, "c00001", 1 + 2 / 9),
    ]
