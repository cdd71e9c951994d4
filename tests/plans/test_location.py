from datetime import date

import pytest

from tests.support.builders import (
    ALDER,
    BIRCH,
    CEDAR,
    ZONE_ROWS,
    day_timestamp,
    make_events_df,
    message,
    reaction,
    make_zones,
)
from tests.support.compare import parquet_file_mtimes, collect_sorted_rows
from tests.support.kills import killed_while_replacing_partitions
from zonetrail.plans.location.event_store import (
    BY_DAY,
    BY_REGION,
    DistinctEventStore,
    EventStore,
)
from zonetrail.plans.location.positions import backfill_positions
from zonetrail.sinks.reports import read_report


def test_backfill_lookback_is_exactly_24_hours(spark, zones):
    lookup_times = [
        day_timestamp(-0.1),
        day_timestamp(0),
        day_timestamp(1),
        day_timestamp(1),
        "2021-01-02 00:00:00.000001",
    ]
    rows = [
        reaction(1, day_timestamp(0), BIRCH),
        message(1, day_timestamp(0), ALDER),
        *(message(1, time, None) for time in lookup_times),
    ]
    actual = backfill_positions(make_events_df(spark, rows), zones).select(
        "event_time", "zone_id"
    )
    assert [zone for _, zone in collect_sorted_rows(actual)] == [None, 2, 2, 2, None]


def test_store_keeps_undated_events_and_reports_missing_positions(
    spark, zones, tmp_path
):
    store = EventStore(spark, str(tmp_path))
    store.replace(make_events_df(spark, [message(9, day_timestamp(9))]), zones)
    store.replace(
        make_events_df(
            spark, [message(1), message(2, None), message(3, position=None)]
        ),
        zones,
    )
    assert collect_sorted_rows(store.read().select("user_id", "event_date")) == [
        (1, date(2021, 1, 1)),
        (2, None),
    ]
    assert (tmp_path / "event_date=2021-01-01").is_dir()
    assert read_report(spark, str(tmp_path)) == {"no_position": 1}


@pytest.mark.parametrize("layout", [BY_DAY, BY_REGION])
def test_revision_rewrites_only_changed_partitions_and_is_idempotent(
    spark, zones, tmp_path, layout
):
    store = EventStore(spark, str(tmp_path), layout)
    store.replace(
        make_events_df(
            spark,
            [message(1), message(2, day_timestamp(1), BIRCH), message(3, None, CEDAR)],
        ),
        zones,
    )
    revised_zones = make_zones(
        spark, [ZONE_ROWS[0], (2, "Birch Bay", *ZONE_ROWS[1][2:])]
    )
    mtimes_before = parquet_file_mtimes(tmp_path)

    assert collect_sorted_rows(store.revise(revised_zones)) == [
        (1, 1, "Alder", "Alder", 1, 1, False),
        (2, 2, "Birch", "Birch Bay", 1, 1, True),
        (3, 2, "Cedar", "Birch Bay", 1, 1, True),
    ]
    assert collect_sorted_rows(store.read().select("user_id", "city")) == [
        (1, "Alder"),
        (2, "Birch Bay"),
        (3, "Birch Bay"),
    ]
    mtimes_after = parquet_file_mtimes(tmp_path)
    assert len(mtimes_before.items() & mtimes_after.items()) == 1

    assert store.revise(revised_zones).filter("changed").isEmpty()
    assert parquet_file_mtimes(tmp_path) == mtimes_after


def test_store_writes_report_when_all_positions_are_missing(spark, zones, tmp_path):
    EventStore(spark, str(tmp_path)).replace(
        make_events_df(spark, [message(3, position=None)]), zones
    )
    assert read_report(spark, str(tmp_path)) == {"no_position": 1}


def test_revision_recovers_from_interrupted_partition_overwrite(spark, zones, tmp_path):
    store = EventStore(spark, str(tmp_path))
    revised_zones = make_zones(spark, ZONE_ROWS[:1])
    store.replace(
        make_events_df(
            spark,
            [
                message(1),
                message(2, day_timestamp(1)),
                message(3, day_timestamp(1), BIRCH),
            ],
        ),
        zones,
    )
    with killed_while_replacing_partitions(tmp_path):
        store.revise(revised_zones)
    with pytest.raises(RuntimeError, match="stopped midway"):
        store.read()
    store.revise(revised_zones)
    assert collect_sorted_rows(store.read().select("user_id", "zone_id")) == [
        (1, 1),
        (2, 1),
        (3, 1),
    ]


def test_merge_appends_only_new_events_without_rewriting_files(spark, zones, tmp_path):
    store = DistinctEventStore(spark, str(tmp_path))
    store.merge(
        make_events_df(spark, [message(1), message(1), message(2, day_timestamp(300))]),
        zones,
    )
    mtimes_before = parquet_file_mtimes(tmp_path)
    delivery = [
        message(2, day_timestamp(300), loaded=date(2022, 2, 2)),
        message(3),
        message(4, day_timestamp(301)),
    ]

    # The first call simulates a run that was interrupted after publishing one date partition.
    store.merge(make_events_df(spark, delivery[2:]), zones)
    assert collect_sorted_rows(
        store.summary(store.merge(make_events_df(spark, delivery), zones)).drop(
            "zone_id"
        )
    ) == [
        (date(2021, 1, 1), 1, 1, 2),
        (date(2021, 10, 28), 1, 0, 1),
        (date(2021, 10, 29), 1, 0, 1),
    ]
    mtimes_after = parquet_file_mtimes(tmp_path)
    assert mtimes_before.items() < mtimes_after.items() and len(mtimes_after) == 4

    store.merge(make_events_df(spark, delivery), zones)
    assert parquet_file_mtimes(tmp_path) == mtimes_after
