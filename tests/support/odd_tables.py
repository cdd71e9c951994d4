"""Generate a small synthetic dataset of edge cases: ties, missing values, duplicates and invalid values."""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa

from tests.support.builders import (
    make_event_table,
    message,
    make_raw_event,
    reaction,
    subscription,
    write_table,
    make_zone_table,
)

ZONES = [
    (7, "Seam", "-17,5", "179,999", "Pacific/Fiji"),
    (3, "start", "-36.0", "174.0", "Pacific/Auckland"),
    (4, "start", "-36.2", "174.3", "Australia/Lord_Howe"),
    (9, 'O\'Hara \\ "Ā"', " -21.0", "-175.0 ", "Pacific/Nowhere"),
    (2, "finish", "-21", "-175", None),
    (-5, "", "89.999", "10", "UTC"),
    (11, "Empty", "-60", "-60", "America/Sao_Paulo"),
    (12, "Swapped", "174", "-36", "Pacific/Auckland"),
    (13, "Garbled", "36°S", None, "pacific/auckland"),
]
REVISED_ZONES = [
    (7, "Seam Bay", *ZONES[0][2:]),
    ZONES[1],
    ZONES[3],
    ZONES[5],
    (20, "New", "-36.1", "174.2", "UTC"),
]

_USERS = [*range(-1, 38), 2**40]
_CHANNELS = ["news", "News", "news ", "", "ü", "ü", "𝄞", "￮", "x" * 300]
_CLUSTER_CENTRES = [(-17.5, 179.999), (-36.0, 174.0), (-36.2, 174.3), (-21.0, -175.0)]
_EDGE_CASE_POSITIONS = [
    None,
    (math.nan, 1.0),
    (1.0, None),
    (-999.0, -999.0),
    (0.0, 0.0),
    (-17.5, 180.0),
    (89.999, -120.0),
]
_INVALID_TIMESTAMPS = [None, "", "n/a", "2021-02-30 10:00:00", "17.06.2021 21:40"]
# Dates around a new year whose first days fall in ISO week 53, and around daylight saving transitions.
_BUSY_DAYS = [
    datetime(2020, 12, 31, 23),
    datetime(2021, 1, 31, 23),
    datetime(2021, 3, 14, 2),
    datetime(2021, 4, 3, 13),
]


def write_edge_case_tables(output_dir: Path, seed: int = 0, size: int = 900) -> str:
    rng = random.Random(seed)
    history = [_random_event(rng, 0) for _ in range(size)]
    history += [
        {**row, "load_date": row["load_date"] + timedelta(rng.choice([0, 3]))}
        for row in history[::9]
    ]
    new_events = [
        _random_event(rng, rng.choice([-3, 0, 20, 365])) for _ in range(size // 8)
    ] + history[::50]
    places = [
        (
            place_id,
            "Spot",
            *map(str, _random_position_near(rng, rng.choice(_CLUSTER_CENTRES))),
            None,
        )
        for place_id in range(size // 20)
    ]
    lines = [
        {
            "file_name": name,
            "line_no": line_no,
            "line": ";".join(f'"{value}"' for value in zone),
        }
        for name, zone_rows in (
            ("b.csv", ZONES[:3] + ZONES[4:]),
            ("a.csv", REVISED_ZONES[:2]),
        )
        for line_no, zone in enumerate(zone_rows, start=1)
    ]
    tables = {
        "geo_events": make_event_table(history),
        "geo_events_new": make_event_table(new_events),
        "geo_zones": make_zone_table(ZONES),
        "geo_zones_revised": make_zone_table(REVISED_ZONES),
        "geo_places": make_zone_table([*places, (-1, "Lost", "NaN", "1,2.3", "UTC")]),
        "zone_file_lines": pa.Table.from_pylist(lines),
        "partner_events": _as_partner_feed(
            [_random_event(rng, 1) for _ in range(size // 8)]
        ),
        "account_reviews": pa.Table.from_pylist(
            [_random_review(rng, review_id) for review_id in range(30)]
        ),
    }
    for name, table in tables.items():
        write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def _as_partner_feed(rows: list[dict]) -> pa.Table:
    """Convert rows to the partner schema: timestamps instead of strings, reordered fields and no message body."""
    timestamp_fields = dict.fromkeys(["message_ts", "datetime"], pa.timestamp("us"))
    for event in filter(None, (row["event"] for row in rows)):
        for name in timestamp_fields:
            event[name] = (
                None
                if event.get(name) in _INVALID_TIMESTAMPS
                else datetime.fromisoformat(event[name].strip())
            )
    schema = make_event_table([]).schema
    fields = {
        field.name: field.type
        for field in schema.field("event").type
        if field.name != "message"
    } | timestamp_fields
    event_field = pa.field("event", pa.struct(sorted(fields.items())))
    return pa.Table.from_pylist(
        rows, schema.set(schema.get_field_index("event"), event_field)
    )


def _random_review(rng: random.Random, review_id: int) -> dict:
    return {
        "review_id": review_id,
        "user_id": rng.choice([None, 404, *_USERS[::3]]),
        "reviewed_on": rng.choice(_BUSY_DAYS[:2]).date(),
        "verdict": rng.choice(
            ["automated", "automated", "human", "unsure", "Automated", None]
        ),
    }


def _random_position_near(
    rng: random.Random, centre: tuple[float, float]
) -> tuple[float, float]:
    """Pick one of 12 fixed positions around ``centre``, so that exact coordinates repeat."""
    offset_rng = random.Random(rng.randrange(12))
    return (
        centre[0] + offset_rng.uniform(-0.008, 0.008),
        (centre[1] + offset_rng.uniform(-0.008, 0.008) + 180) % 360 - 180,
    )


def _random_event(rng: random.Random, day_offset: int) -> dict:
    def maybe_inject_edge_case(edge_cases, default):
        return rng.choice(edge_cases) if rng.random() < 0.08 else default

    user = 1 if rng.random() < 1 / 3 else rng.choice(_USERS)
    event_time = rng.choice(_BUSY_DAYS) + timedelta(
        day_offset + rng.choice([0, 0, 0, 1, 27, 28]), 600 * rng.randrange(9)
    )
    timestamp_variants = [
        f"{event_time}",
        f" {event_time.isoformat()}Z",
        f"{event_time + timedelta(hours=12)}+12:00",
    ]
    raw_timestamp = maybe_inject_edge_case(
        _INVALID_TIMESTAMPS, rng.choice(timestamp_variants)
    )
    centre = (
        _CLUSTER_CENTRES[user % len(_CLUSTER_CENTRES)]
        if rng.random() < 0.7
        else rng.choice(_CLUSTER_CENTRES)
    )
    common_kwargs = {
        "position": maybe_inject_edge_case(
            _EDGE_CASE_POSITIONS, _random_position_near(rng, centre)
        ),
        "loaded": event_time.date() + timedelta(rng.choice([0, 0, 0, 2, 3])),
    }
    actor = maybe_inject_edge_case([None], user)
    channel = maybe_inject_edge_case([None], rng.choice(_CHANNELS))
    type_draw = rng.random()
    if type_draw < 0.6:
        recipient = maybe_inject_edge_case(
            [None, user, 99], user // 8 * 8 + (user + rng.choice([-3, -1, 1, 3])) % 8
        )
        fields = {
            "message_id": maybe_inject_edge_case([None], rng.randrange(300)),
            "datetime": rng.choice([None, f"{event_time}.1234567"]),
        }
        return message(
            actor,
            raw_timestamp,
            to=recipient,
            user=user,
            subscription_channel=channel,
            **fields,
            **common_kwargs,
        )
    if type_draw < 0.75:
        return reaction(
            actor, raw_timestamp, message_ts="2001-01-01 00:00:00", **common_kwargs
        )
    if type_draw < 0.96:
        return subscription(actor, channel, raw_timestamp, **common_kwargs)
    if type_draw < 0.98:
        return make_raw_event(
            "MESSAGE", message_from=user, message_ts=raw_timestamp, **common_kwargs
        )
    return {
        **make_raw_event("message", **common_kwargs),
        "event": rng.choice([None, {}]),
    }
