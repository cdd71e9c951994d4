"""Incrementally maintained latest user positions and the recommendations derived from them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, isnull, struct, when

from zonetrail.operators.proximity import prefilter_by_radius
from zonetrail.operators.rows import SemiJoinFilter, union_all
from zonetrail.plans.incremental.base import RESULT_TABLE, IncrementalTable
from zonetrail.plans.location.positions import (
    get_latest_zoned_messages,
    latest_messages,
)
from zonetrail.plans.social.recommendations import RADIUS_KM, zoned_recommendations
from zonetrail.plans.social.relations import PAIR_KEYS, contact_pairs, memberships
from zonetrail.session import run_concurrently
from zonetrail.sinks.scratch import materialize
from zonetrail.sinks.versions import VersionedTables, get_changed_rows
from zonetrail.sources.events import filter_with_position, get_sent_messages


class LastPositionTable(IncrementalTable):
    """Each sender's latest message and its zone. Late-arriving older messages are ignored."""

    keys = ("user_id",)

    def _advance(self, raw_events: DataFrame) -> DataFrame:
        return get_latest_zoned_messages(
            _get_latest_message_candidates(raw_events, self.store, RESULT_TABLE),
            self.zones,
        )


class RecommendationTable(IncrementalTable):
    """Incrementally maintained friend recommendation pairs.

    A pair can change only if one of its users sends a message or joins a channel. Only pairs involving those users are
    recomputed; all other stored pairs are left unchanged.
    """

    keys = tuple(PAIR_KEYS)
    state_keys = {
        "latest_messages": ["user_id"],
        "memberships": ["user_id"],
        "contacts": PAIR_KEYS,
    }

    def changes(self) -> DataFrame:
        """Return the pairs added, kept or removed by the latest delivery. Removed pairs have their previous values."""
        before, after = (
            pairs.select(*PAIR_KEYS, struct("zone_id", "local_time").alias(name))
            for name, pairs in (("before", self._previous()), ("after", self.current()))
        )
        change_type = (
            when(isnull("before"), "added")
            .when(isnull("after"), "removed")
            .otherwise("kept")
        )
        joined = before.join(after, PAIR_KEYS, "full").withColumn(
            "details", coalesce("after", "before")
        )
        return joined.select(*PAIR_KEYS, change_type.alias("change_type"), "details.*")

    def _advance(self, raw_events: DataFrame) -> DataFrame:
        store = self.store
        next_version = self.store.version + 1
        senders, new_memberships, new_contacts = run_concurrently(
            self.spark,
            lambda: store.upsert(
                "latest_messages",
                latest_messages(
                    _get_latest_message_candidates(raw_events, store, "latest_messages")
                ),
            ),
            lambda: self._log_unknown(
                "memberships", memberships(raw_events), "user_id"
            ),
            lambda: self._log_unknown(
                "contacts", contact_pairs(raw_events).select(*PAIR_KEYS), "user_left"
            ),
        )
        if not store.version:
            return zoned_recommendations(
                filter_with_position(senders).drop("message_id"),
                new_memberships,
                new_contacts,
                self.zones,
            )

        affected_users = (
            union_all(senders, new_memberships)
            .selectExpr("user_id", "true AS touched")
            .distinct()
        )
        affected_filter = SemiJoinFilter(affected_users, "user_id")
        all_positions = filter_with_position(
            store.read("latest_messages", next_version)
        )
        affected_positions = filter_with_position(
            store.read("latest_messages", next_version, user_id=affected_filter)
        )
        neighbours = prefilter_by_radius(
            all_positions.drop("message_id"), affected_positions, RADIUS_KM
        ).join(affected_users, "user_id", "left")
        neighbours = materialize(neighbours.fillna({"touched": False}), "neighbours")
        neighbour_filter = SemiJoinFilter(neighbours, "user_id")
        members = store.log("memberships", next_version, user_id=neighbour_filter)
        contacts = store.log("contacts", next_version, user_left=neighbour_filter)
        recomputed_pairs = zoned_recommendations(
            neighbours, members, contacts, self.zones, involving="touched"
        )
        stored_pairs = union_all(
            store.read(RESULT_TABLE, user_left=affected_filter),
            store.read(RESULT_TABLE, user_right=affected_filter),
        )
        return get_changed_rows(stored_pairs.distinct(), recomputed_pairs, PAIR_KEYS)

    def _log_unknown(self, table: str, df: DataFrame, user_column: str) -> DataFrame:
        if self.store.version:
            df = materialize(df, table)
            df = df.join(
                self.store.log(table, **{user_column: SemiJoinFilter(df, user_column)}),
                df.columns,
                "left_anti",
            )
        return self.store.append(table, df)


def _get_latest_message_candidates(
    raw_events: DataFrame, store: VersionedTables, table: str
) -> DataFrame:
    """Union a delivery's messages with the latest message stored in ``table`` for each of their senders."""
    messages = get_sent_messages(raw_events)
    return (
        union_all(
            messages, store.read(table, user_id=SemiJoinFilter(messages, "user_id"))
        )
        if store.version
        else messages
    )
