"""Incrementally maintained event counts per zone."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, zeroifnull

from zonetrail.functions.times import utc_hour_start
from zonetrail.operators.rows import SemiJoinFilter, union_all
from zonetrail.plans.activity.mart import (
    DAY_KEYS,
    build_activity_mart,
    daily_counts,
    daily_registrations,
    get_first_messages,
)
from zonetrail.plans.incremental.base import RESULT_TABLE, IncrementalTable
from zonetrail.plans.zoned import get_zoned_events, get_zoned_messages
from zonetrail.sinks.scratch import materialize
from zonetrail.sinks.versions import VersionedTables, get_changed_rows
from zonetrail.sources.events import counts_by_type


class ZoneActivityTable(IncrementalTable):
    """Incremental zone mart. Daily event counts only increase, but a late message can backdate a registration."""

    keys = ("month", "week", "zone_id")
    state_keys = {"daily": DAY_KEYS, "registrations": ["user_id"]}

    def _advance(self, raw_events: DataFrame) -> DataFrame:
        deltas = union_all(
            daily_counts(get_zoned_events(raw_events, self.zones)),
            self._move_registrations(raw_events),
        )
        daily_totals = self.store.upsert(
            "daily", _add_to_stored_counts(self.store, "daily", DAY_KEYS, deltas)
        )
        if not self.store.version:
            return build_activity_mart(daily_totals)
        zone_filter = SemiJoinFilter(daily_totals, "zone_id")
        mart = build_activity_mart(
            self.store.read("daily", self.store.version + 1, zone_id=zone_filter)
        )
        return get_changed_rows(
            self.store.read(RESULT_TABLE, zone_id=zone_filter), mart, self.keys
        )

    def _move_registrations(self, raw_events: DataFrame) -> DataFrame:
        """Upsert new or earlier first messages and return the resulting deltas to daily registration counts."""
        first_messages = get_first_messages(get_zoned_messages(raw_events, self.zones))
        if not self.store.version:
            return daily_registrations(
                self.store.upsert("registrations", first_messages)
            )
        first_messages = materialize(first_messages, "first-messages")
        existing = materialize(
            self.store.read(
                "registrations", user_id=SemiJoinFilter(first_messages, "user_id")
            ),
            "registrations",
        )
        upserted = self.store.upsert(
            "registrations",
            get_first_messages(union_all(first_messages, existing)).subtract(existing),
        )
        retractions = daily_registrations(
            existing.join(upserted, "user_id", "left_semi")
        )
        return union_all(
            daily_registrations(upserted),
            retractions.withColumn("registrations", -col("registrations")),
        )


class HourlyCountTable(IncrementalTable):
    """Event counts by type, zone and UTC hour. Events more than ``max_days_late`` days late go to a separate log."""

    keys = ("zone_id", "hour_start")
    state_keys = {"too_late": ["load_date"]}
    max_days_late = 2

    def too_late(self) -> DataFrame:
        """Return the zoned events excluded from the counts for arriving too late."""
        return self.store.log("too_late")

    def _advance(self, raw_events: DataFrame) -> DataFrame:
        events = get_zoned_events(raw_events, self.zones).withColumn(
            "hour_start", utc_hour_start("event_time")
        )
        is_too_late = (
            zeroifnull(datediff("load_date", "event_date")) > self.max_days_late
        )
        self.store.append("too_late", events.filter(is_too_late))
        counts = events.filter(~is_too_late).groupBy(*self.keys).agg(*counts_by_type())
        return _add_to_stored_counts(self.store, RESULT_TABLE, self.keys, counts)


def _add_to_stored_counts(
    store: VersionedTables, table: str, keys: Sequence[str], counts: DataFrame
) -> DataFrame:
    """Return the stored totals plus ``counts``, for only the keys present in ``counts``."""
    if store.version:
        counts = materialize(counts, "counts")
        counts = union_all(
            counts, store.read(table).join(counts, list(keys), "left_semi")
        )
    return counts.groupBy(*keys).agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in counts.drop(*keys).columns)
    )
