from datetime import date

import pytest

from tests.support.builders import (
    day_timestamp,
    make_event_table,
    make_events_df,
    message,
    make_raw_event,
    write_table,
)
from tests.support.compare import collect_sorted_rows
from zonetrail.plans.incremental.activity import ZoneActivityTable
from zonetrail.streaming import jobs
from zonetrail.streaming.replay import split_by_load_date


@pytest.fixture
def feed(spark, tmp_path):
    """Run each batch through a job twice, simulating a crash between the sink write and the checkpoint commit."""

    def run(start_query, *batches):
        inbox = jobs.Inbox(spark, str(tmp_path / "inbox"))
        for batch_id, rows in enumerate(batches):
            write_table(
                make_event_table(rows), tmp_path / "inbox" / f"{batch_id}.parquet"
            )
            start_query(inbox, str(tmp_path / "out")).awaitTermination()
            for commit_file in list(
                (tmp_path / "out/_checkpoint/commits").glob(f"*{batch_id}*")
            ):
                commit_file.unlink()
            restarted_query = start_query(inbox, str(tmp_path / "out"))
            restarted_query.awaitTermination()
            assert restarted_query.lastProgress["batchId"] == batch_id
        return str(tmp_path / "out")

    return run


def test_tagging_writes_each_row_exactly_once(spark, zones, feed):
    first_batch = [message(1), message(1), message(2, position=None)]
    second_batch = [message(3, None), make_raw_event("preview")]
    output_path = feed(
        lambda inbox, path: jobs.tag_events(inbox, zones, path),
        first_batch,
        second_batch,
    )
    assert collect_sorted_rows(
        jobs.read_tagged_events(spark, output_path).select("user_id", "zone_id")
    ) == [(1, 1), (1, 1), (3, 1)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{output_path}/quarantine").select("reason")
    ) == [("no_position",), ("unknown_type",)]


def test_deduplication_drops_late_arriving_duplicates(spark, feed):
    first_batch = [
        message(1, day_timestamp(0), message_id=1),
        message(1, day_timestamp(300), message_id=2),
    ]
    second_batch = [
        message(1, "2021-01-01T00:00:00Z", message_id=1),
        message(1, day_timestamp(1), message_id=1),
        message(1, day_timestamp(2)),
    ]
    output_path = feed(jobs.deduplicate_messages, first_batch, second_batch)
    assert collect_sorted_rows(
        jobs.read_unique_messages(spark, output_path).select("message_id")
    ) == [(1,), (1,), (2,)]


def test_replayed_batch_is_counted_once(spark, zones, feed):
    def start_query(inbox, path):
        return jobs.start_incremental_updates(
            inbox, ZoneActivityTable(spark, path, zones)
        )

    output_path = feed(start_query, [message(1)], [message(1)])
    assert collect_sorted_rows(
        ZoneActivityTable(spark, output_path, zones)
        .current()
        .select("week_message", "week_user")
    ) == [(2, 1)]


def test_long_running_query_starts_on_empty_inbox(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    query = jobs.deduplicate_messages(
        jobs.Inbox(spark, f"{tmp_path}/inbox", interval="0 seconds"), f"{tmp_path}/out"
    )
    try:
        write_table(
            make_event_table([message(1, message_id=1)] * 2),
            tmp_path / "staged.parquet",
        )
        (tmp_path / "staged.parquet").rename(tmp_path / "inbox" / "0.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    assert jobs.read_unique_messages(spark, f"{tmp_path}/out").count() == 1


@pytest.mark.parametrize(
    ("days", "expected"),
    [
        ([1, 4, 5, 10, None], [[1, 4], [5], [None, 10]]),
        ([7, 7], [[7, 7]]),
        ([None], [[None]]),
    ],
)
def test_replay_emits_each_row_once_in_load_date_order(spark, days, expected):
    raw_df = make_events_df(
        spark, [message(1, loaded=day and date(2021, 1, day)) for day in days]
    )
    batches = [
        collect_sorted_rows(batch_df.selectExpr("day(load_date)"))
        for batch_df in split_by_load_date(raw_df, 3)
    ]
    assert [[day for (day,) in batch] for batch in batches] == expected
