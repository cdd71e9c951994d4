from datetime import datetime

import pyarrow as pa
import pytest

from tests.support.builders import (
    ALDER,
    ZONE_ROWS,
    day_timestamp,
    make_event_table,
    make_events_df,
    message,
    make_raw_event,
    reaction,
    write_table,
    make_zone_table,
)
from tests.support.compare import collect_sorted_rows
from zonetrail.sources.events import (
    read_event_stream,
    read_events,
    get_sent_messages,
    parse_events,
)
from zonetrail.sources.schemas import SchemaError
from zonetrail.sources.zones import read_zone_list


@pytest.mark.parametrize("read", [read_events, read_event_stream])
def test_schema_error_lists_all_mismatches(spark, tmp_path, read):
    table = (
        make_event_table([message(1)])
        .drop_columns("lon")
        .set_column(1, "lat", pa.array(["-36.0"]))
    )
    table = table.set_column(2, "event", pa.array([{"message_id": 1}]))
    with pytest.raises(
        SchemaError,
        match="lat is string instead of double; lon is missing; event.message_from is",
    ):
        read(spark, write_table(table, tmp_path / "events.parquet"))


def test_extra_and_missing_optional_columns_are_allowed(spark, tmp_path):
    write_table(
        make_event_table([message(1)]).drop_columns("load_date"),
        tmp_path / "date=2021-01-01" / "events.parquet",
    )
    assert collect_sorted_rows(
        get_sent_messages(read_events(spark, str(tmp_path))).select(
            "user_id", "load_date"
        )
    ) == [(1, None)]


def test_user_time_and_position_are_parsed_by_event_type(spark):
    rows = [
        message(1, day_timestamp(1), datetime=day_timestamp(2)),
        message(2, "n/a", (-36.0, 999.0), datetime=day_timestamp(2)),
        reaction(3, None, message_ts=day_timestamp(1), message_from=9),
        make_raw_event("MESSAGE", message_from=4, message_ts=day_timestamp(1)),
        {**message(5), "event": None},
    ]
    assert collect_sorted_rows(
        parse_events(make_events_df(spark, rows)).select(
            "user_id", "event_time", "lat", "lon"
        )
    ) == [
        (None, None, *ALDER),
        (1, datetime(2021, 1, 2), *ALDER),
        (2, datetime(2021, 1, 3), None, None),
        (3, None, *ALDER),
    ]


def test_unknown_event_types_are_rejected(spark):
    with pytest.raises(ValueError, match="Event types"):
        parse_events(make_events_df(spark, []), ["preview"])


def test_csv_and_parquet_produce_same_zones(spark, tmp_path):
    lines = [
        "﻿id;city;lat;lng;timezone",
        *(";".join(map(str, row)) for row in ZONE_ROWS),
    ]
    (tmp_path / "zones.csv").write_text("\r\n".join(lines), encoding="utf-8")
    expected = [
        (1, "Alder", -36.0, 174.0, "Pacific/Auckland", "Pacific/Auckland", True),
        (2, "Birch", -20.0, 166.0, "Pacific/Noumea", "Pacific/Noumea", True),
        (3, "Cedar", -21.0, -175.0, None, "Pacific/Nowhere", True),
    ]
    assert (
        collect_sorted_rows(read_zone_list(spark, str(tmp_path / "zones.csv")))
        == expected
    )
    assert (
        collect_sorted_rows(
            read_zone_list(
                spark,
                write_table(make_zone_table(ZONE_ROWS), tmp_path / "zones.parquet"),
            )
        )
        == expected
    )


def test_zone_csv_with_wrong_delimiter_raises_schema_error(spark, tmp_path):
    (tmp_path / "zones.csv").write_text("id,city,lat,lng,timezone\n1,Alder,0,0,UTC\n")
    with pytest.raises(SchemaError, match="id, city, lat, lng, timezone missing"):
        read_zone_list(spark, str(tmp_path / "zones.csv"))
