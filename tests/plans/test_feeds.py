from datetime import datetime

import pyarrow as pa
import pytest

from tests.support.builders import make_event_table, message, write_table
from tests.support.compare import collect_sorted_rows
from zonetrail.plans.ingest.feeds import flatten_events, unify_feeds
from zonetrail.sources.events import read_events
from zonetrail.sources.schemas import SchemaError

# This local time does not exist in the test session's time zone (DST gap).
EVENT_TIME = datetime(2021, 3, 14, 2, 30, 0, 123456)


def write_alternate_schema_feed(output_dir, **type_overrides: pa.DataType) -> str:
    """Write a message and a null-struct row, with event fields reversed, types overridden and no message body."""
    schema = make_event_table([]).schema
    fields = {
        field.name: field.type
        for field in reversed(list(schema.field("event").type))
        if field.name != "message"
    }
    schema = schema.set(
        schema.get_field_index("event"),
        pa.field("event", pa.struct(fields | type_overrides)),
    )
    rows = [
        message(2, EVENT_TIME if "message_ts" in type_overrides else None),
        {**message(3), "event": None},
    ]
    return write_table(pa.Table.from_pylist(rows, schema), output_dir / "other.parquet")


@pytest.mark.parametrize("timezone", [None, "UTC"])
def test_casting_timestamps_and_int32_ids_is_opt_in(spark, tmp_path, timezone):
    standard_feed = write_table(
        make_event_table([message(1, "n/a", message="😀")]), tmp_path / "own.parquet"
    )
    alternate_feed = write_alternate_schema_feed(
        tmp_path, message_ts=pa.timestamp("us", timezone), message_from=pa.int32()
    )
    with pytest.raises(SchemaError, match="message_from is int"):
        read_events(spark, alternate_feed)

    unified_df = unify_feeds(
        spark, {"own": standard_feed, "other": alternate_feed}, f"{tmp_path}/store"
    )
    assert collect_sorted_rows(
        flatten_events(unified_df).select(
            "source", "user_id", "event_time", "body_length"
        )
    ) == [
        ("other", None, None, None),
        ("other", 2, EVENT_TIME, None),
        ("own", 1, None, 1),
    ]
    validated_df = read_events(spark, f"{tmp_path}/store").selectExpr(
        "event IS NULL", "event.message_ts"
    )
    assert collect_sorted_rows(validated_df) == [
        (False, str(EVENT_TIME)),
        (False, "n/a"),
        (True, None),
    ]


def test_lossy_cast_fails_before_writing(spark, tmp_path):
    with pytest.raises(SchemaError, match="message_from is double instead of bigint"):
        unify_feeds(
            spark,
            {"other": write_alternate_schema_feed(tmp_path, message_from=pa.float64())},
            f"{tmp_path}/store",
        )
    assert not (tmp_path / "store").exists()
