from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.support.builders import (
    ALDER,
    BIRCH,
    ZONE_ROWS,
    day_timestamp,
    make_events_df,
    message,
    subscription,
    make_zones,
)
from tests.support.compare import (
    parquet_file_mtimes,
    physical_plan,
    collect_sorted_rows,
)
from zonetrail.operators.rows import SemiJoinFilter
from zonetrail.operators.zoning import ZoneListError
from zonetrail.plans.incremental.activity import HourlyCountTable, ZoneActivityTable
from zonetrail.plans.incremental.positions import LastPositionTable, RecommendationTable
from zonetrail.plans.incremental.travel import UserTravelTable
from zonetrail.sources.tables import SourceTables


@pytest.fixture
def deliver(spark, zones, tmp_path, monkeypatch):
    """Load history, then apply a delivery three times: interrupted before commit, retried, and replayed as a no-op."""

    def interrupt_commit(*_):
        raise InterruptedError

    def apply_delivery(table_cls, history, delivery):
        def open_table():
            return table_cls(spark, str(tmp_path), zones)

        assert open_table().apply(make_events_df(spark, history), "history")
        failing_table = open_table()
        monkeypatch.setattr(failing_table.store, "commit", interrupt_commit)
        with pytest.raises(InterruptedError):
            failing_table.apply(make_events_df(spark, delivery), "delivery")
        assert open_table().apply(make_events_df(spark, delivery), "delivery")
        mtimes = parquet_file_mtimes(tmp_path)
        assert not open_table().apply(make_events_df(spark, delivery), "delivery")
        assert parquet_file_mtimes(tmp_path) == mtimes
        return open_table()

    return apply_delivery


def test_late_message_splits_existing_stay(deliver):
    history = [
        message(1, day_timestamp(0)),
        message(1, day_timestamp(10)),
        message(2),
        message(3),
    ]
    changes = deliver(
        UserTravelTable,
        history,
        [message(1, day_timestamp(5), BIRCH), message(2), message(4)],
    ).changes()
    assert collect_sorted_rows(
        changes.select("user_id", "home_city", "travel_array", "change_type")
    ) == [
        (1, None, ["Alder", "Birch", "Alder"], "updated"),
        (2, "Alder", ["Alder"], "unchanged"),
        (3, "Alder", ["Alder"], "unchanged"),
        (4, "Alder", ["Alder"], "inserted"),
    ]


def test_split_stay_durations_are_recomputed(deliver):
    """Without the day 40 and 42 messages inside the original stay, Birch would wrongly become the home city."""
    history = [message(1, day_timestamp(day)) for day in (0, 40, 42, 43)]
    mart = deliver(
        UserTravelTable, history, [message(1, day_timestamp(41), BIRCH)]
    ).current()
    assert collect_sorted_rows(mart.select("home_city", "travel_count")) == [
        ("Alder", 3)
    ]


def test_earlier_message_updates_registration(deliver):
    history = [message(1, day_timestamp(40)), message(2, day_timestamp(70))]
    changes = deliver(
        ZoneActivityTable, history, [message(1, day_timestamp(5), BIRCH)]
    ).changes()
    assert collect_sorted_rows(
        changes.select("month", "zone_id", "week_message", "week_user", "change_type")
    ) == [
        (1, 2, 1, 1, "inserted"),
        (2, 1, 1, 0, "updated"),
        (3, 1, 1, 1, "unchanged"),
    ]


def test_recommendations_reflect_subscription_contact_and_position_changes(deliver):
    history = [message(user, day_timestamp(5)) for user in range(8)] + [
        subscription(user, f"c{user // 2}") for user in range(7)
    ]
    delivery = [
        message(3, day_timestamp(1), to=2),
        message(5, day_timestamp(9), BIRCH),
        subscription(7, "c3"),
    ]
    table = deliver(RecommendationTable, history, delivery)
    assert [row[:3] for row in collect_sorted_rows(table.changes())] == [
        (0, 1, "kept"),
        (2, 3, "removed"),
        (4, 5, "removed"),
        (6, 7, "added"),
    ]
    assert [row[:2] for row in collect_sorted_rows(table.current())] == [(0, 1), (6, 7)]


def test_older_message_does_not_overwrite_newer_message(deliver):
    delivery = [message(1, day_timestamp(1), BIRCH), message(2, day_timestamp(9), None)]
    table = deliver(
        LastPositionTable,
        [message(1, day_timestamp(5)), message(2, day_timestamp(5))],
        delivery,
    )
    assert collect_sorted_rows(table.current().select("user_id", "lat", "zone_id")) == [
        (1, ALDER[0], 1),
        (2, None, None),
    ]


def test_events_over_two_days_late_are_quarantined(deliver):
    on_time, at_cutoff, too_late = (
        message(day, loaded=date(2021, 1, day)) for day in (1, 3, 4)
    )
    table = deliver(HourlyCountTable, [on_time], [at_cutoff, too_late])
    assert collect_sorted_rows(table.current().select("messages")) == [(2,)]
    assert collect_sorted_rows(table.too_late().select("user_id")) == [(4,)]


def test_rejects_delivery_with_different_zone_list(spark, zones, tmp_path):
    events = make_events_df(spark, [message(1)])
    LastPositionTable(spark, str(tmp_path), zones).apply(events, "first")
    assert LastPositionTable(
        spark, str(tmp_path), make_zones(spark, ZONE_ROWS[::-1])
    ).apply(events, "same zones")
    with pytest.raises(ZoneListError, match="another zone list"):
        LastPositionTable(spark, str(tmp_path), make_zones(spark, ZONE_ROWS[1:])).apply(
            events, "fewer zones"
        )


@pytest.mark.parametrize(
    ("kind", "written"),
    [
        (UserTravelTable, {"messages": 1, "stays": 3, "mart": 1}),
        (LastPositionTable, {"mart": 1}),
        (ZoneActivityTable, {"registrations": 0, "daily": 1, "mart": 1}),
        (HourlyCountTable, {"too_late": 0, "mart": 1}),
        (
            RecommendationTable,
            {"latest_messages": 1, "memberships": 0, "contacts": 1, "mart": 1},
        ),
    ],
)
def test_single_message_delivery_writes_only_changed_rows(
    spark, zones, tmp_path, kind, written
):
    history = [
        message(user, day_timestamp(day), loaded=None)
        for user in range(30)
        for day in (0, 10)
    ]
    table = kind(spark, str(tmp_path), zones)
    table.apply(
        make_events_df(
            spark, history + [subscription(user, "news") for user in range(30)]
        ),
        "history",
    )
    table.apply(
        make_events_df(spark, [message(7, day_timestamp(5), BIRCH, to=8, loaded=None)]),
        "delivery",
    )
    assert {
        path.parent.name: pq.read_table(path).num_rows
        for path in tmp_path.glob("*/version=2")
    } == written


def test_small_user_filter_is_pushed_down_to_log_scan(spark, zones, tmp_path):
    table = UserTravelTable(spark, str(tmp_path), zones)
    table.apply(make_events_df(spark, [message(user) for user in range(30)]), "history")
    plan = physical_plan(
        table.store.log("messages", user_id=SemiJoinFilter(spark.range(7, 8), "id"))
    )
    assert "EqualTo(user_id,7)" in plan and "Join" not in plan


@pytest.mark.parametrize("kind", [UserTravelTable, RecommendationTable])
def test_incremental_build_matches_full_build_across_compaction(
    spark, odd_dir, tmp_path, kind
):
    tables = SourceTables(spark, odd_dir)
    full_table, incremental_table = (
        kind(spark, str(tmp_path / name), tables.zones) for name in ("once", "parts")
    )
    full_table.apply(tables.events, "history")
    incremental_table.store.compact_every = 2
    for batch_id in range(4):
        incremental_table.apply(
            tables.events.filter(f"pmod(hash(event), 4) = {batch_id}"), str(batch_id)
        )
    assert collect_sorted_rows(incremental_table.current()) == collect_sorted_rows(
        full_table.current()
    )
