"""Timestamp parsing and bucketing, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr, trunc

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# An ISO datetime with optional fractional seconds, and the UTC offset that may follow it.
_ISO_DATETIME_PATTERN = r"^\d\d\d\d-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d+)?"
_ISO_OFFSET_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def parse_timestamp(column: str) -> Column:
    """Parse an ISO timestamp, assuming UTC if it has no offset. Return null for invalid dates and other formats."""
    # Subtracting two TIMESTAMP_NTZ values involves no time zone, whereas casting to TIMESTAMP uses the session's.
    since_epoch = f"try_cast(trim({column}) AS TIMESTAMP_NTZ) - {_EPOCH_NTZ}"
    return expr(rf"""CASE
            WHEN trim({column}) RLIKE r'{_ISO_DATETIME_PATTERN}\z' THEN timestamp_micros(({since_epoch}) DIV {_MICROSECOND})
            WHEN trim({column}) RLIKE r'{_ISO_DATETIME_PATTERN}{_ISO_OFFSET_PATTERN}\z' THEN try_cast(trim({column}) AS TIMESTAMP_LTZ)
        END""")


def to_local_timestamp(timestamp: str, timezone: str) -> Column:
    """Convert ``timestamp`` to local time in ``timezone``, as a TIMESTAMP_NTZ."""
    return expr(
        f"timestampadd(MICROSECOND, unix_micros(from_utc_timestamp({timestamp}, {timezone})), {_EPOCH_NTZ})"
    )


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def micros_between(start: str, end: str) -> Column:
    """Return the exact elapsed time from ``start`` to ``end`` in microseconds."""
    return expr(f"unix_micros({end}) - unix_micros({start})")


def period_index(timestamp: str, duration: timedelta) -> Column:
    """Return the epoch-based index of the period containing ``timestamp``. ``duration`` must be whole seconds."""
    return expr(_period_index_sql(timestamp, duration))


def utc_date(timestamp: str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return expr(f"date_from_unix_date(int({_period_index_sql(timestamp, DAY)}))")


def utc_month_start(timestamp: str) -> Column:
    """Return the first day of the UTC month containing ``timestamp``."""
    return trunc(utc_date(timestamp), "month")


def utc_hour_start(timestamp: str) -> Column:
    """Truncate ``timestamp`` to the start of its UTC hour."""
    return expr(
        f"timestamp_micros({_period_index_sql(timestamp, HOUR)} * {to_micros(HOUR)})"
    )


def _period_index_sql(timestamp: str, duration: timedelta) -> str:
    return f"floor(unix_seconds({timestamp}) / {duration.total_seconds()}d)"
