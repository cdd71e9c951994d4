import math

import pytest

from tests.support.builders import (
    ALDER,
    day_timestamp,
    make_events_df,
    make_df,
    message,
    make_raw_event,
)
from tests.support.compare import collect_sorted_rows
from zonetrail.plans.ingest import queries
from zonetrail.plans.ingest.messages import deduplicate_messages
from zonetrail.plans.ingest.quality import deduplicate_events, validate_events
from zonetrail.plans.ingest.zone_files import load_zone_files, read_zone_lines
from zonetrail.sources.tables import SourceTables
from zonetrail.sources.zones import read_zone_list

# Synthetic lines, most deliberately invalid, mapped to their expected results.
LINES = {
    "1;Alder;-36,5;174;UTC": ("ok", 1, "Alder", -36.5, 174.0, "UTC"),
    ' +2 ; " Birch; old town " ; 0.00001 ; "180" ; Etc/GMT+5 ': (
        "ok",
        2,
        "Birch; old town",
        1e-5,
        180.0,
        "Etc/GMT+5",
    ),
    "3;Cedar;1;2": "bad_shape",
    '3;"Cedar;1";2;UTC': "bad_shape",
    "3;Cedar;1;2;UTC;": "bad_shape",
    "3,Cedar,1,2,UTC": "bad_shape",
    ";;;;": "bad_id",
    "3.0;Cedar;1;2;UTC": "bad_id",
    "9223372036854775808;Cedar;1;2;UTC": "bad_id",
    '3;"";NaN;2;UTC': "no_city",
    "3;Cedar;91;2;utc": "bad_position",
    "3;Cedar;1;2;+02:00": "bad_timezone",
    "01;Alder again;1;2;UTC": "duplicate",
    "3;Cedar;1;2;UTC": ("ok", 3, "Cedar", 1.0, 2.0, "UTC"),
}


def test_zone_lines_get_first_matching_status(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text(
        "\r\n".join(["id;city;lat;lng;timezone", *LINES, "", "   "])
    )
    (tmp_path / "in" / "b.csv").write_text("4;Header;1;2;UTC\n3;Later file;1;2;UTC\n")
    actual = load_zone_files(
        read_zone_lines(spark, str(tmp_path / "in")), str(tmp_path)
    )

    outcomes = [*LINES.values(), "duplicate"]
    expected = [
        (status, *[None] * 5) if isinstance(status, str) else status
        for status in outcomes
    ]
    assert [row[2:] for row in collect_sorted_rows(actual)] == expected
    quarantine = spark.read.parquet(f"{tmp_path}/quarantine").filter(
        "file_name LIKE '%/in/a.csv'"
    )["line", "reason"]
    assert dict(collect_sorted_rows(quarantine)) == {
        line: status for line, status in LINES.items() if isinstance(status, str)
    }
    assert read_zone_list(spark, f"{tmp_path}/zones").filter("usable").count() == 3


def test_load_result_includes_every_sample_zone_line(spark, small_dir):
    lines = SourceTables(spark, small_dir).zone_file_lines.filter(
        "line_no > 1 AND trim(line) != ''"
    )
    actual = collect_sorted_rows(queries.zone_file_load(spark, small_dir))
    assert [row[:2] for row in actual] == collect_sorted_rows(
        lines.select("file_name", "line_no")
    )
    accepted_ids = [row[3] for row in actual if row[2] == "ok"]
    assert len(accepted_ids) == len(set(accepted_ids)) > len(actual) * 0.8


def test_accepted_zones_round_trip_through_csv_lines(spark, small_dir, tmp_path):
    accepted = [
        row
        for row in collect_sorted_rows(queries.zone_file_load(spark, small_dir))
        if row[2] == "ok"
    ]
    lines = [
        (*row[:2], ";".join(f'"{value}"' for value in row[3:])) for row in accepted
    ]
    reloaded = load_zone_files(
        make_df(spark, lines, "file_name string, line_no bigint, line string"),
        str(tmp_path),
    )
    assert collect_sorted_rows(reloaded) == accepted


def test_invalid_rows_are_quarantined_unchanged_with_all_reasons(spark, tmp_path):
    rows = [
        message(1),
        message(1),
        message(None, position=(999.0, 1.0)),
        message(2, "n/a"),
        make_raw_event("preview", user=3),
    ]
    report = validate_events(make_events_df(spark, rows), str(tmp_path))
    assert [row[1:] for row in collect_sorted_rows(report)] == [
        ("message", 4, 1, 1, 1, 2, 3, 1),
        ("preview", 1, 1, 1, 0, 1, 0, 0),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/quarantine").select(
            "reasons", "lat", "event.message_ts"
        )
    ) == [
        (["no_actor", "no_position"], 999.0, day_timestamp(0)),
        (["no_actor", "no_time"], ALDER[0], None),
        (["no_time"], ALDER[0], "n/a"),
    ]


@pytest.mark.parametrize(
    ("first", "second", "same"),
    [
        (message(1), message(1, loaded=None), True),
        (
            message(1, position=(math.nan, 0.0)),
            message(1, position=(math.nan, -0.0)),
            True,
        ),
        (message(1, position=(math.nan, 0.0)), message(1, position=(None, 0.0)), False),
        (message(1, to=None), message(None, to=1), False),
        (message(1, message=""), message(1), False),
        (
            message(1, message="a" * 40_000 + "b"),
            message(1, message="a" * 40_000 + "c"),
            False,
        ),
    ],
)
def test_event_keys_depend_only_on_content(spark, first, second, same):
    first_only, combined = (
        collect_sorted_rows(deduplicate_events(make_events_df(spark, rows)))
        for rows in ([first], [second, first])
    )
    assert len(combined) == (1 if same else 2)
    assert first_only[0][0] in [row[0] for row in combined]


def test_deduplication_keeps_message_with_earliest_non_null_timestamp(spark):
    rows = [
        message(user, time, message_id=5)
        for user, time in ((1, None), (2, day_timestamp(2)), (3, day_timestamp(1)))
    ]
    deduplicated_df = deduplicate_messages(
        make_events_df(spark, [*rows, message(4), message(4)])
    )
    assert collect_sorted_rows(
        deduplicated_df.select("message_id", "user_id", "copies")
    ) == [(None, 4, 1), (None, 4, 1), (5, 3, 3)]
