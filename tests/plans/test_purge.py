from tests.support.builders import (
    BIRCH,
    day_timestamp,
    make_events_df,
    make_df,
    message,
    subscription,
)
from tests.support.compare import parquet_file_mtimes, collect_sorted_rows
from tests.support.kills import killed_while_replacing_partitions
from zonetrail.plans.publishing.purge import EVENTS, MartStore, purge_and_report

HISTORY = [
    *(row for user in (1, 2, 3) for row in (message(user), subscription(user, "news"))),
    message(4, day_timestamp(1), BIRCH, to=2),
    message(None, day_timestamp(1), BIRCH),
]


def test_purge_deletes_only_banned_user_rows_and_is_idempotent(spark, zones, tmp_path):
    store = MartStore(spark, str(tmp_path))
    store.fill(make_events_df(spark, HISTORY), zones)
    banned_users = make_df(spark, [(2,), (2,), (None,), (99,)], "user_id bigint")
    report = purge_and_report(store, banned_users, zones)
    assert collect_sorted_rows(report) == [
        (1, 6, 4, 3, 2, 3, 1),
        (2, 2, 2, 1, 1, 0, 0),
        (3, *[0] * 6),
    ]
    assert collect_sorted_rows(store.read("first_mart").select("user_id")) == [
        (1,),
        (3,),
        (4,),
    ]

    mtimes = parquet_file_mtimes(tmp_path / EVENTS)
    assert collect_sorted_rows(purge_and_report(store, banned_users, zones))[0] == (
        1,
        4,
        4,
        2,
        2,
        1,
        1,
    )
    assert parquet_file_mtimes(tmp_path / EVENTS) == mtimes


def test_purge_recovers_from_interrupted_partition_overwrite(spark, zones, tmp_path):
    store = MartStore(spark, str(tmp_path))
    store.fill(make_events_df(spark, [message(user) for user in range(100)]), zones)
    banned_users = spark.range(50).toDF("user_id")
    with killed_while_replacing_partitions(tmp_path):
        store.purge(banned_users)
    store.purge(banned_users)
    assert collect_sorted_rows(store.read(EVENTS).select("user_id")) == [
        (user,) for user in range(50, 100)
    ]
    assert collect_sorted_rows(store.zone_counts(zones))[0] == (1, 50, 50, 0)
