from datetime import date

from tests.support.builders import (
    BIRCH,
    day_timestamp,
    make_events_df,
    message,
    reaction,
    subscription,
)
from tests.support.compare import collect_sorted_rows, get_operator_metrics
from zonetrail.plans.activity.mart import (
    build_activity_mart,
    daily_activity,
    get_first_messages,
    build_running_activity_mart,
)
from zonetrail.plans.activity.patterns import calendar_totals, sessionize, detect_spikes
from zonetrail.plans.zoned import get_zoned_events, get_zoned_messages

# ISO week 53 of 2020 runs from Monday 28 December to Sunday 3 January.
NEW_YEAR_EVENTS = [
    message(1, "2020-12-31 23:00:00"),
    message(1, "2020-12-31 23:00:00"),
    message(None, "2021-01-01 00:30:00"),
    reaction(2, "2021-01-04 10:00:00"),
    subscription(2, "news", "2022-01-04 10:00:00"),
]


def test_week_spanning_two_months_reports_totals_in_both(spark, zones):
    daily_df = daily_activity(
        get_zoned_events(make_events_df(spark, NEW_YEAR_EVENTS), zones)
    )
    assert collect_sorted_rows(build_activity_mart(daily_df)) == [
        (1, 1, 1, *(0, 1, 1, 0), *(1, 1, 1, 0)),
        (1, 53, 1, *(3, 0, 0, 1), *(1, 1, 1, 0)),
        (12, 53, 1, *(3, 0, 0, 1), *(2, 0, 0, 1)),
    ]
    by_year_df = build_activity_mart(daily_df, by_year=True).select(
        "year", "week_year", "week", "week_message", "month_reaction"
    )
    assert collect_sorted_rows(by_year_df) == [
        (2020, 2020, 53, 3, 0),
        (2021, 2020, 53, 3, 1),
        (2021, 2021, 1, 0, 1),
        (2022, 2022, 1, 0, 0),
    ]


def test_running_totals_include_events_with_same_timestamp(spark, zones):
    events_df = make_events_df(spark, NEW_YEAR_EVENTS)
    mart_df = build_running_activity_mart(
        get_zoned_events(events_df, zones),
        get_first_messages(get_zoned_messages(events_df, zones)),
    )
    totals = [
        row[1:]
        for row in collect_sorted_rows(
            mart_df.select("event_time", "week_message", "week_user", "month_message")
        )
    ]
    assert totals == [(2, 1, 2), (2, 1, 2), (3, 1, 1), (0, 0, 1), (0, 0, 1)]


def test_calendar_totals_count_distinct_users_per_period_across_zones_and_years(
    spark, zones
):
    rows = [
        *NEW_YEAR_EVENTS,
        message(1, "2021-01-02 08:00:00", BIRCH),
        reaction(1, "2021-01-02 09:00:00"),
    ]
    totals = {
        row[:3]: row[3:]
        for row in collect_sorted_rows(
            calendar_totals(get_zoned_events(make_events_df(spark, rows), zones))
        )
    }
    assert totals["day", date(2021, 1, 1), None] == (1, 0, 0, 0, 0)
    assert totals["day", date(2021, 1, 2), None] == (1, 1, 0, 0, 1)
    assert totals["week", date(2020, 12, 28), 1] == (3, 1, 0, 1, 1)
    assert totals["week", date(2020, 12, 28), 2] == (1, 0, 0, 0, 1)
    assert totals["week", date(2020, 12, 28), None] == (4, 1, 0, 1, 1)
    assert totals["month", date(2021, 1, 1), None] == (2, 2, 0, 0, 2)
    assert totals["month", date(2022, 1, 1), None] == (0, 0, 1, 0, 1)


def test_calendar_totals_do_not_explode_user_rows_per_period(spark, zones):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    totals_df = calendar_totals(
        get_zoned_events(make_events_df(session, map(message, range(500))), zones)
    )
    assert [row[3:] for row in totals_df.collect()] == [(500, 0, 0, 500, 500)] * 6
    assert max(get_operator_metrics(totals_df, "numOutputRows")) == 500


def test_gap_of_exactly_30_minutes_does_not_split_session(spark, zones):
    timestamps = [
        "2021-01-01 10:20:00",
        "2021-01-01 10:50:00",
        "2021-01-01 11:20:00.000001",
    ]
    rows = [
        message(1, timestamps[0], None),
        reaction(1, timestamps[1], BIRCH),
        message(1, timestamps[2], None),
    ]
    assert [
        row[3:]
        for row in collect_sorted_rows(sessionize(make_events_df(spark, rows), zones))
    ] == [(1, 1, 0, 2), (1, 0, 0, None)]


def test_spike_must_exceed_three_times_baseline(spark, zones):
    baseline_events = [reaction(1, day_timestamp(day)) for day in range(28)] * 4
    rows = [
        *baseline_events,
        *[reaction(1, day_timestamp(28))] * 12,
        *[reaction(1, day_timestamp(28), BIRCH)] * 10,
    ]
    assert collect_sorted_rows(
        detect_spikes(get_zoned_events(make_events_df(spark, rows), zones))
    ) == [(2, date(2021, 1, 29), 10, 0.0, None)]
