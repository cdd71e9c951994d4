from datetime import date, datetime, timezone

import pyarrow as pa
import pytest

from tests.support.builders import (
    ZONE_ROWS,
    make_event_table,
    message,
    reaction,
    subscription,
    write_table,
)
from tests.support.compare import parquet_file_mtimes, collect_sorted_rows
from zonetrail.plans.publishing.jobs import publish_all, publish_mart
from zonetrail.plans.publishing.marts import (
    RECOMMENDATION_MART,
    USER_MART,
    ZONE_MART,
    BuildResult,
    MartOptions,
)
from zonetrail.sinks.reports import read_report
from zonetrail.sources.schemas import SchemaError

EVENTS = [message(1), message(2), subscription(1, "news"), subscription(2, "news")]
INCOMPLETE_EVENTS = [
    message(None),
    message(3, "n/a"),
    message(4, position=None),
    reaction(5, None, None),
]


@pytest.fixture
def paths(tmp_path):
    """Return paths to the events, a zone CSV with mixed decimal separators, and the output directory."""
    lines = [
        "id;city;lat;lng;timezone",
        *(";".join(map(str, row)) for row in ZONE_ROWS),
    ]
    (tmp_path / "zones.csv").write_text("\n".join(lines))
    events_path = write_table(
        make_event_table(EVENTS + INCOMPLETE_EVENTS), tmp_path / "events.parquet"
    )
    return events_path, f"{tmp_path}/zones.csv", f"{tmp_path}/out"


def test_rerun_overwrites_previous_output(spark, paths, tmp_path):
    write_table(
        pa.table({"user_id": [99]}), tmp_path / "out" / "users" / "part-old.parquet"
    )
    write_table(
        pa.table({"user_id": [98]}),
        tmp_path / "out/users/_temporary/0/task_1/part-stopped.parquet",
    )
    assert collect_sorted_rows(
        publish_mart(spark, USER_MART, *paths, name="users").select("user_id")
    ) == [(1,), (2,)]
    report = read_report(spark, f"{tmp_path}/out/users")
    assert report == {"messages": 5, "no_sender": 1, "no_time": 1, "no_position": 1}


def test_zone_mart_reports_excluded_events(spark, paths):
    assert collect_sorted_rows(publish_mart(spark, ZONE_MART, *paths)) == [
        (1, 53, 1, *(3, 0, 2, 2) * 2)
    ]
    assert read_report(spark, f"{paths[2]}/second_mart") == {
        "events": 8,
        "no_time": 2,
        "no_position": 2,
    }


def test_recommendations_include_processing_timestamp(spark, paths):
    started_at = datetime.now(timezone.utc)
    [(*_, processed_at, _, _)] = collect_sorted_rows(
        publish_mart(spark, RECOMMENDATION_MART, *paths)
    )
    assert (
        started_at
        <= processed_at.replace(tzinfo=timezone.utc)
        <= datetime.now(timezone.utc)
    )


def test_mart_can_be_rebuilt_as_of_earlier_load_date(spark, paths, tmp_path):
    rows = [message(user, loaded=date(2021, 1, user)) for user in (1, 2, 3)]
    write_table(make_event_table(rows), tmp_path / "events.parquet")
    mart = publish_mart(
        spark, USER_MART, *paths, options=MartOptions(loaded_until=date(2021, 1, 2))
    )
    assert collect_sorted_rows(mart.select("user_id")) == [(1,), (2,)]


def test_automated_accounts_can_be_excluded(spark, paths, tmp_path):
    scores_path = write_table(
        pa.table({"user_id": [1, 2], "automated": [True, False]}),
        tmp_path / "scores.parquet",
    )
    mart = publish_mart(
        spark, USER_MART, *paths, options=MartOptions(account_scores=scores_path)
    )
    assert collect_sorted_rows(mart.select("user_id")) == [(2,)]


@pytest.mark.parametrize("name", ["", "..", "a/b"])
def test_mart_name_must_be_plain_directory_name(spark, paths, name):
    with pytest.raises(ValueError, match="plain folder name"):
        publish_mart(spark, USER_MART, *paths, name=name)


def test_schema_mismatch_fails_before_writing(spark, paths, tmp_path):
    write_table(
        make_event_table(EVENTS).drop_columns("lat"), tmp_path / "events.parquet"
    )
    with pytest.raises(SchemaError):
        publish_all(spark, *paths)
    assert not (tmp_path / "out").exists()


def test_publish_stops_on_failure_resumes_and_rebuilds_for_new_input(
    spark, paths, tmp_path
):
    failing_mart = ZONE_MART._replace(
        build=lambda raw_df, *_: BuildResult(
            raw_df.selectExpr("int(raise_error('lost')) AS month")
        )
    )
    with pytest.raises(Exception, match="lost"):
        publish_all(spark, *paths, marts=[USER_MART, failing_mart, RECOMMENDATION_MART])
    published_mtimes = parquet_file_mtimes(tmp_path / "out")
    assert {name.split("/")[0] for name in published_mtimes} == {"first_mart"}

    assert collect_sorted_rows(publish_all(spark, *paths)) == [
        (1, "first_mart", 2),
        (2, "second_mart", 1),
        (3, "third_mart", 1),
    ]
    assert published_mtimes.items() < parquet_file_mtimes(tmp_path / "out").items()

    write_table(make_event_table([message(7)]), tmp_path / "events.parquet")
    assert collect_sorted_rows(publish_all(spark, *paths)) == [
        (1, "first_mart", 1),
        (2, "second_mart", 1),
        (3, "third_mart", 0),
    ]
