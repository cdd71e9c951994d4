from datetime import datetime

import pytest

from tests.support.builders import (
    ALDER,
    BIRCH,
    day_timestamp,
    make_events_df,
    make_df,
    message,
    subscription,
)
from tests.support.compare import collect_sorted_rows, run_sql
from tests.support.graphs import reference_page_rank
from zonetrail.plans.social.channels import find_related_channels
from zonetrail.plans.social.recommendations import build_recommendation_mart

NEXT_DOOR = (ALDER[0] + 0.0089, ALDER[1])
TOO_FAR = (ALDER[0] + 0.009, ALDER[1])

NO_CONTACT_EVENTS = [message(1), message(2, day_timestamp(1), NEXT_DOOR)]
NO_CONTACT_EVENTS += [
    subscription(user, channel, None, None)
    for user in (1, 2)
    for channel in ("news", "sport")
]


@pytest.mark.parametrize(
    ("further", "recommended"),
    [
        ([], True),
        ([message(1, None, None, to=1), message(2, day_timestamp(0), BIRCH)], True),
        ([message(2, None, None, to=1)], False),
        ([message(2, day_timestamp(2), TOO_FAR)], False),
        ([message(2, day_timestamp(2), None)], False),
    ],
    ids=[
        "two channels",
        "older messages",
        "undated contact",
        "moved away",
        "last message without position",
    ],
)
def test_recommendation_eligibility(spark, zones, further, recommended):
    pairs_df = build_recommendation_mart(
        make_events_df(spark, NO_CONTACT_EVENTS + further), zones
    )
    assert (
        collect_sorted_rows(pairs_df)
        == [(1, 2, 1, datetime(2021, 1, 1, 13))] * recommended
    )


def test_using_channels_from_messages_is_opt_in(spark, zones):
    events_df = make_events_df(
        spark,
        [message(user, user=user, subscription_channel="news") for user in (1, 2)],
    )
    assert build_recommendation_mart(events_df, zones).count() == 0
    assert (
        build_recommendation_mart(events_df, zones, channels_from="message").count()
        == 1
    )


def test_user_subscribed_to_all_channels_does_not_cause_pair_explosion(spark):
    """Enumerating all 2.5 billion pairs of these channels would not finish."""
    rows = [(f"c{i:05}", 0) for i in range(50_000)] + [("c49998", 1), ("c49999", 1)]
    related_df = find_related_channels(
        make_df(spark, rows, "channel string, user_id bigint"), per_channel=2
    )
    assert collect_sorted_rows(
        related_df.filter("channel = 'c49999'").drop("channel")
    ) == [(1, "c49998", 2, 1), (2, "c00000", 1, 0.5)]


@pytest.mark.query("contact_influence", "small_dir")
def test_influence_is_within_one_percent_of_converged_page_rank(result, small_dir):
    edges = [
        (src, dst)
        for src, dst, sent, *_ in collect_sorted_rows(
            run_sql(small_dir, "contacts_symmetric")
        )
        if sent and src != dst
    ]
    zone_by_user = dict(
        collect_sorted_rows(
            run_sql(small_dir, "last_position").select(["user_id", "zone_id"])
        )
    )
    rows = collect_sorted_rows(result)
    assert {user: score for user, score, _ in rows} == pytest.approx(
        reference_page_rank(edges), rel=0.01
    )
    assert all(zone == zone_by_user.get(user) for user, _, zone in rows)
