"""Compare sketch estimates with exact values on sample tables, edge-case rows and inputs beyond sketch capacity."""

import math
from itertools import combinations

import pytest
from pyspark.sql.functions import col

from tests.support.builders import ALDER, BIRCH, make_events_df, message
from tests.support.compare import collect_sorted_rows, run_sql
from zonetrail.plans.activity import queries, sketches
from zonetrail.plans.zoned import get_zoned_events


@pytest.fixture(scope="module", params=["large_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def events(data_dir):
    return run_sql(data_dir, "nearest_zone").to_pandas()


def test_distinct_users_per_zone_and_month(spark, data_dir, events):
    valid_events = events.dropna(subset=["user_id", "event_date"])
    valid_events = valid_events.assign(
        month=[day.replace(day=1) for day in valid_events.event_date], all="all"
    )
    exact = {
        key: (len(group), group.user_id.nunique())
        for grouping_set in (
            ["zone_id", "month"],
            ["zone_id", "all"],
            ["all", "month"],
            ["all", "all"],
        )
        for key, group in valid_events.groupby(grouping_set)
    }
    estimates = collect_sorted_rows(queries.approx_zone_users(spark, data_dir))
    assert len(estimates) == len(exact)
    for zone, month, event_count, user_count in estimates:
        expected_events, expected_users = exact[zone or "all", month or "all"]
        assert (event_count, user_count) == (
            expected_events,
            pytest.approx(expected_users, rel=0.05, abs=2),
        )


def test_audience_overlap(spark, data_dir, events):
    audiences = events.dropna(subset="user_id").groupby("zone_id").user_id.apply(set)
    estimates = collect_sorted_rows(queries.approx_zone_overlap(spark, data_dir))
    assert [row[:2] for row in estimates] == list(combinations(audiences.index, 2))
    for a, b, approx_union, approx_intersection in estimates:
        exact_union = len(audiences[a] | audiences[b])
        assert (approx_union, approx_intersection) == pytest.approx(
            (exact_union, len(audiences[a] & audiences[b])),
            abs=max(3, 0.03 * exact_union),
        )


def test_distance_quantiles(spark, data_dir, events):
    distances = events.groupby("zone_id").distance_km.apply(sorted)
    estimates = collect_sorted_rows(
        queries.approx_zone_distance_quantiles(spark, data_dir)
    )
    assert [row[0] for row in estimates] == list(distances.index)
    for zone, count, *quantiles, max_km in estimates:
        assert (count, max_km) == (
            len(distances[zone]),
            pytest.approx(distances[zone][-1]),
        )
        for prob, estimate in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = max(1, math.floor((prob - 0.005) * count))
            max_rank = min(count, math.ceil((prob + 0.005) * count))
            assert (
                distances[zone][min_rank - 1] - 1e-9
                <= estimate
                <= distances[zone][max_rank - 1] + 1e-9
            )


def test_heavy_senders(spark, data_dir, events):
    counts = (
        events[events.event_type == "message"].groupby(["zone_id", "user_id"]).size()
    )
    totals = counts.groupby("zone_id").sum()
    estimates = {
        (zone, user): rest
        for zone, user, *rest in collect_sorted_rows(
            queries.approx_heavy_senders(spark, data_dir)
        )
    }
    assert (
        set(counts[counts / totals >= 0.02].index)
        <= set(estimates)
        <= set(counts[counts / totals >= 0.01].index)
    )
    for key, (estimate, total) in estimates.items():
        assert (estimate, total) == (
            pytest.approx(counts[key], abs=0.01 * total),
            totals[key[0]],
        )


def test_estimates_remain_accurate_beyond_sketch_capacity(spark, zones):
    """Users 0 to 119,999 send messages in one zone and 80,000 to 199,999 in another; user 7 sends an extra 2,500."""
    senders_expr = f"""CASE WHEN lat = {BIRCH[0]} THEN sequence(80000, 199999)
        ELSE concat(sequence(0, 119999), array_repeat(7, 2500)) END"""
    raw_df = (
        make_events_df(spark, [message(0, position=ALDER), message(0, position=BIRCH)])
        .selectExpr("*", f"explode({senders_expr}) AS sender")
        .withColumn(
            "event",
            col("event").withField("message_from", col("sender").cast("bigint")),
        )
        .repartition(8)
    )
    user_counts = sketches.estimate_distinct_users(
        sketches.monthly_user_sketches(get_zoned_events(raw_df, zones))
    )
    assert collect_sorted_rows(user_counts)[0] == (
        None,
        None,
        242_500,
        pytest.approx(200_000, rel=0.03),
    )
    assert collect_sorted_rows(sketches.estimate_audience_overlap(raw_df, zones))[0][
        2:
    ] == pytest.approx((200_000, 40_000), abs=6000)
    assert collect_sorted_rows(sketches.find_heavy_senders(raw_df, zones)) == [
        (1, 7, pytest.approx(2501, abs=300), 122_500)
    ]
