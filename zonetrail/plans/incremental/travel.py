"""Incremental updates to the user mart that avoid reprocessing each user's full history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonetrail.operators.rows import SemiJoinFilter, skew_join, union_all
from zonetrail.plans.incremental.base import IncrementalTable
from zonetrail.plans.travel.stays import find_stays, build_travel_mart
from zonetrail.plans.zoned import MESSAGE_ORDER, get_zoned_messages
from zonetrail.sinks.scratch import materialize, materialize_with_count

_STAY_COLUMNS = (
    "user_id",
    "chunk",
    "city",
    "first",
    "last",
    "prev_time",
    "next_time",
    "diff_in_days",
)


class UserTravelTable(IncrementalTable):
    """The user mart, upserted for the senders of each delivery.

    A stored stay keeps only its first and last message. Intermediate messages are needed only when a late message from
    another city splits the stay, in which case they are read from the log of all zoned messages.
    """

    keys = ("user_id",)
    state_keys = {"stays": ["user_id"], "messages": ["user_id", "event_time"]}

    def _advance(self, raw_events: DataFrame) -> DataFrame:
        messages = self.store.append(
            "messages",
            get_zoned_messages(raw_events, self.zones).select(
                "user_id", *MESSAGE_ORDER
            ),
        )
        if self.store.version:
            stored_stays = materialize(
                self.store.read("stays", user_id=SemiJoinFilter(messages, "user_id")),
                "stays",
            )
            boundary_messages = stored_stays.selectExpr(
                "user_id", "inline(array(first, last))"
            )
            messages = union_all(
                messages,
                boundary_messages,
                self._inside_split_stays(stored_stays, messages),
            )
        stays = self.store.upsert(
            "stays", find_stays(messages, self.zones).select(*_STAY_COLUMNS)
        )
        return build_travel_mart(stays, self.zones)

    def _inside_split_stays(
        self, stays: DataFrame, new_messages: DataFrame
    ) -> DataFrame:
        """Return logged messages for stays that overlap the time range of the user's new messages from another city."""
        time_ranges = (
            self.zones.describe(new_messages, "city", prefix="new_")
            .groupBy("user_id", "new_city")
            .agg(
                F.min("event_time").alias("new_since"),
                F.max("event_time").alias("new_until"),
            )
        )
        replay_ranges, user_count = materialize_with_count(
            skew_join(stays, time_ranges, "user_id")
            .filter(
                "city != new_city AND new_since <= last.event_time AND new_until >= first.event_time"
            )
            .groupBy("user_id")
            .agg(
                F.min("first.event_time").alias("since"),
                F.max("last.event_time").alias("until"),
            ),
            "split-stays",
        )
        if not user_count:
            return new_messages.limit(0)
        history = skew_join(
            self.store.log(
                "messages", user_id=SemiJoinFilter(replay_ranges, "user_id")
            ),
            replay_ranges,
            "user_id",
        )
        return history.filter("event_time BETWEEN since AND until").select(
            *new_messages.columns
        )
