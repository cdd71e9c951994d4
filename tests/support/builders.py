"""Builders for test events and zones. All names, users and positions are synthetic."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from zonetrail.operators.zoning import Zones
from zonetrail.sources.schemas import EVENT_SCHEMA
from zonetrail.sources.zones import normalize_zones

ALDER = (-36.0, 174.0)
BIRCH = (-20.0, 166.0)
CEDAR = (-21.0, -175.0)

ZONE_ROWS = [
    (1, "Alder", "-36.0", "174.0", "Pacific/Auckland"),
    (2, "Birch", "-20,0", "166,0", "Pacific/Noumea"),
    (3, "Cedar", " -21.0 ", "-175", "Pacific/Nowhere"),
]

LOAD_DATE = date(2021, 12, 31)

_ZONE_SCHEMA = pa.schema(
    {"id": pa.int64(), **dict.fromkeys(("city", "lat", "lng", "timezone"), pa.string())}
)


def day_timestamp(days: float) -> str:
    """Return the timestamp string for the given number of days after the start of 2021."""
    return str(datetime(2021, 1, 1) + timedelta(days=days))


def make_raw_event(event_type, position=ALDER, loaded=LOAD_DATE, **fields) -> dict:
    lat, lon = position or (None, None)
    return {
        "event_type": event_type,
        "lat": lat,
        "lon": lon,
        "event": fields,
        "load_date": loaded,
    }


def message(sender, time=day_timestamp(0), position=ALDER, to=None, **more) -> dict:
    return make_raw_event(
        "message", position, message_from=sender, message_to=to, message_ts=time, **more
    )


def reaction(user, time=day_timestamp(0), position=ALDER, **more) -> dict:
    return make_raw_event(
        "reaction", position, reaction_from=user, datetime=time, **more
    )


def subscription(user, channel, time=day_timestamp(0), position=ALDER, **more) -> dict:
    return make_raw_event(
        "subscription",
        position,
        user=user,
        subscription_channel=channel,
        datetime=time,
        **more
    )


def make_event_table(rows) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(EVENT_SCHEMA))


def make_zone_table(rows) -> pa.Table:
    return _make_arrow_table(rows, _ZONE_SCHEMA)


def make_events_df(spark, rows):
    return spark.createDataFrame(make_event_table(rows))


def make_zones(spark, rows, **options) -> Zones:
    return Zones(
        normalize_zones(spark.createDataFrame(make_zone_table(rows))), **options
    )


def make_df(spark, rows, schema: str):
    """Create a DataFrame from tuples, using Arrow so that no Python workers are needed."""
    return spark.createDataFrame(
        _make_arrow_table(rows, to_arrow_schema(StructType.fromDDL(schema)))
    )


def write_table(table: pa.Table, path: Path) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, path)
    return str(path)


def _make_arrow_table(rows, schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
