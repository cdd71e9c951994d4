import math
from datetime import date, datetime

import pytest

from tests.support.builders import make_df
from tests.support.compare import collect_sorted_rows
from zonetrail.functions.geo import (
    distance_km,
    has_valid_coordinates,
    vector_to_lat_lon,
    lat_lon_to_vector,
)
from zonetrail.functions.text import parse_coordinate, parse_id
from zonetrail.functions.times import (
    parse_timestamp,
    utc_date,
    utc_hour_start,
    utc_month_start,
    to_local_timestamp,
)


def apply(spark, column, inputs):
    return dict(
        collect_sorted_rows(
            make_df(spark, [(text,) for text in inputs], "text string").select(
                "text", column
            )
        )
    )


def test_iso_timestamps_are_parsed_as_utc_unless_offset_is_given(spark):
    expected = {
        "2021-06-17 21:40:00": datetime(2021, 6, 17, 21, 40),
        " 2021-06-17T21:40:00Z ": datetime(2021, 6, 17, 21, 40),
        "2021-06-17T21:40:00+12:00": datetime(2021, 6, 17, 9, 40),
        "2021-06-17 21:40:00-0330": datetime(2021, 6, 18, 1, 10),
        "2021-06-17 21:40:00.1234569": datetime(2021, 6, 17, 21, 40, 0, 123456),
        # This time falls in a daylight saving gap in the session time zone.
        "2021-03-14 02:30:00": datetime(2021, 3, 14, 2, 30),
        "1969-12-31 23:59:59.5": datetime(1969, 12, 31, 23, 59, 59, 500000),
    }
    assert apply(spark, parse_timestamp("text"), expected) == expected


def test_malformed_timestamps_parse_to_null(spark):
    # Synthetic, deliberately malformed inputs.
    inputs = [
        "",
        "n/a",
        "now",
        "17.06.2021 21:40",
        "2021-02-30 10:00:00",
        "2021-06-17 25:00:00",
        "2021-6-7 1:2:3",
    ]
    inputs += [
        "2021-06-17 21:40:00 Europe/Paris",
        "2021-06-17 21:40:00\n",
        "0000-00-00 00:00:00",
        None,
    ]
    assert apply(spark, parse_timestamp("text"), inputs) == dict.fromkeys(inputs)


def test_timestamp_truncation_uses_utc(spark):
    df = make_df(
        spark, [("2021-03-01 00:10:00",), ("1969-12-31 23:59:59.5",)], "text string"
    )
    df = df.withColumn("t", parse_timestamp("text"))
    assert collect_sorted_rows(
        df.select(utc_date("t"), utc_month_start("t"), utc_hour_start("t"))
    ) == [
        (date(1969, 12, 31), date(1969, 12, 1), datetime(1969, 12, 31, 23)),
        (date(2021, 3, 1), date(2021, 3, 1), datetime(2021, 3, 1)),
    ]


def test_local_timestamp_handles_daylight_saving(spark):
    rows = [
        ("2021-04-03 13:30:00", "Pacific/Auckland"),
        ("2021-04-03 14:30:00", "Pacific/Auckland"),
    ]
    df = make_df(
        spark, [*rows, (None, "UTC"), (rows[0][0], None)], "text string, zone string"
    )
    local_times_df = df.withColumn("t", parse_timestamp("text")).select(
        to_local_timestamp("t", "zone")
    )
    assert collect_sorted_rows(local_times_df) == [
        (None,),
        (None,),
        (datetime(2021, 4, 4, 2, 30),),
        (datetime(2021, 4, 4, 2, 30),),
    ]


@pytest.mark.parametrize(
    ("points", "km"),
    [
        ((10, 20, 10, 20), 0),
        ((0, 179.5, 0, -179.5), 6371 * math.pi / 180),
        ((90, 0, 0, 77), 6371 * math.pi / 2),
        ((-33.3, 20.1, 33.3, -159.9), 6371 * math.pi),
        ((None, 0, 0, 0), None),
    ],
)
def test_distance(spark, points, km):
    distance_df = make_df(
        spark, [points], "a double, b double, c double, d double"
    ).select(distance_km(*"abcd"))
    assert distance_df.first()[0] == pytest.approx(km)


def test_has_valid_coordinates_accepts_bounds_and_rejects_null_and_nan(spark):
    rows = [
        (90, -180, True),
        (0, 0, True),
        (90.1, 0, False),
        (0, 181, False),
        (math.nan, 0, False),
        (0, None, False),
    ]
    points_df = make_df(spark, rows, "lat double, lon double, wanted boolean")
    assert all(
        actual is expected
        for actual, expected in points_df.select(
            has_valid_coordinates("lat", "lon"), "wanted"
        ).collect()
    )


def test_lat_lon_vector_round_trip():
    assert vector_to_lat_lon(lat_lon_to_vector(-36.5, -179.25)) == pytest.approx(
        (-36.5, -179.25)
    )


def test_parse_coordinate_accepts_only_point_or_comma_decimals(spark):
    invalid_inputs = ["90.1", "NaN", "1,2.5", "5d", "0x1p2", "", "5°"]
    expected = {" -27,5 ": -27.5, "+.5": 0.5, "90": 90.0} | dict.fromkeys(
        invalid_inputs
    )
    assert apply(spark, parse_coordinate("text", 90), expected) == expected


def test_parse_id_accepts_only_signed_64_bit_integers(spark):
    expected = {"+007": 7, str(-(2**63)): -(2**63)} | dict.fromkeys(
        [str(2**63), "1.0", "1e3", "\t1", "", "z1"]
    )
    assert apply(spark, parse_id("text"), expected) == expected
