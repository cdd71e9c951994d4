"""Event and mart storage that supports purging banned accounts."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, pmod

from zonetrail.functions.times import utc_date
from zonetrail.operators.rows import skew_join, sum_columns, union_all
from zonetrail.operators.zoning import Zones
from zonetrail.plans.activity.mart import (
    build_activity_mart,
    daily_activity,
    period_totals,
)
from zonetrail.plans.publishing.marts import (
    RECOMMENDATION_MART,
    USER_MART,
    ZONE_MART,
    Mart,
    MartOptions,
)
from zonetrail.plans.social.relations import PAIR_KEYS
from zonetrail.session import run_concurrently
from zonetrail.sinks.parquet import replace_table
from zonetrail.sinks.rewrite import TableRewriter
from zonetrail.sinks.scratch import materialize
from zonetrail.sources.events import parse_events

EVENTS = "events"
ZONE_COUNTS = ("events", "users", "pairs")

_NUM_BUCKETS = 32
_EVENT_COLUMNS = (
    "event_type string, message_id bigint, message_to bigint, channel string, load_date date, user_id bigint, "
    "event_time timestamp, lat double, lon double, zone_id bigint, bucket int"
)


@dataclass(frozen=True)
class MartStore:
    """Stores the three marts and all parsed events under ``folder``. Geolocated events are assigned a zone.

    Events are hash-partitioned by actor, so purging a few accounts leaves most files untouched.
    """

    spark: SparkSession
    folder: str

    def fill(self, raw: DataFrame, zones: Zones) -> None:
        """Overwrite the events table and all three marts."""

        def write_events() -> None:
            events = zones.assign(parse_events(raw)).withColumn("bucket", _bucket_id())
            replace_table(events, self._path(EVENTS), ["bucket"])
            self._rebuild_zone_mart()

        def write_mart(mart: Mart) -> None:
            replace_table(
                mart.build(raw, zones, MartOptions()).rows, self._path(mart.name)
            )

        self.recover()
        run_concurrently(
            self.spark,
            write_events,
            partial(write_mart, USER_MART),
            partial(write_mart, RECOMMENDATION_MART),
        )

    def read(self, table: str) -> DataFrame:
        """Read the ``EVENTS`` table or a mart by name."""
        reader = (
            self.spark.read.schema(_EVENT_COLUMNS)
            if table == EVENTS
            else self.spark.read
        )
        return reader.parquet(self._path(table))

    def purge(self, accounts: DataFrame) -> None:
        """Delete the events of each ``user_id`` in ``accounts`` and update the marts.

        Idempotent and safe to retry after an interruption. Other users' stays, positions, channels and contacts with
        each other do not depend on the deleted events, so the user and recommendation marts only need row deletes.
        """
        self.recover()
        accounts = materialize(
            accounts.select(col("user_id").cast("bigint")).dropna().distinct(), "banned"
        )
        run_concurrently(
            self.spark,
            partial(self._purge_events, accounts),
            partial(self._purge_mart, accounts, USER_MART.name, "user_id"),
            partial(self._purge_mart, accounts, RECOMMENDATION_MART.name, *PAIR_KEYS),
        )

    def recover(self) -> None:
        """Complete pending rewrites from an interrupted purge, so that no table is missing other accounts' rows."""
        for table in (EVENTS, USER_MART.name, ZONE_MART.name, RECOMMENDATION_MART.name):
            self._rewriter(table).finish()

    def zone_counts(self, zones: Zones) -> DataFrame:
        """Count the stored ``events``, registered ``users`` and recommended ``pairs`` for every zone."""
        partial_counts = union_all(
            self.read(EVENTS).selectExpr("zone_id", "1L AS events"),
            period_totals(self.read(ZONE_MART.name), "month").selectExpr(
                "zone_id", "registrations AS users"
            ),
            self.read(RECOMMENDATION_MART.name).selectExpr("zone_id", "1L AS pairs"),
        )
        totals = partial_counts.groupBy("zone_id").agg(*sum_columns(*ZONE_COUNTS))
        return zones.table.select("zone_id").join(totals, "zone_id", "left").fillna(0)

    def _purge_events(self, accounts: DataFrame) -> None:
        buckets = [
            bucket for (bucket,) in accounts.select(_bucket_id()).distinct().collect()
        ]
        events = self.read(EVENTS).filter(col("bucket").isin(buckets))
        flagged_events = skew_join(
            events, accounts.withColumn("banned", lit(True)), "user_id", how="left"
        )
        bucket_counts = flagged_events.groupBy("bucket").agg(
            count("banned").alias("banned"), count("*").alias("rows")
        )
        if affected_buckets := bucket_counts.filter("banned > 0").collect():
            retained = flagged_events.filter(
                col("bucket").isin([row.bucket for row in affected_buckets])
                & isnull("banned")
            )
            empty_partitions = [
                f"bucket={row.bucket}"
                for row in affected_buckets
                if row.banned == row.rows
            ]
            self._rewriter(EVENTS).rewrite(retained.drop("banned"), empty_partitions)
        self._rebuild_zone_mart()

    def _purge_mart(
        self, accounts: DataFrame, mart_name: str, *user_columns: str
    ) -> None:
        retained = existing = self.read(mart_name)
        for column in user_columns:
            retained = skew_join(
                retained, accounts.toDF(column), column, how="left_anti"
            )
        self._rewriter(mart_name).rewrite(retained.select(*existing.columns))

    def _rebuild_zone_mart(self) -> None:
        events = self.read(EVENTS).withColumn("event_date", utc_date("event_time"))
        self._rewriter(ZONE_MART.name).rewrite(
            build_activity_mart(daily_activity(events))
        )

    def _rewriter(self, table: str) -> TableRewriter:
        return TableRewriter(
            self.spark,
            self._path(table),
            self._path(f"_rewrite/{table}"),
            ["bucket"] * (table == EVENTS),
        )

    def _path(self, table: str) -> str:
        return f"{self.folder}/{table}"


def purge_and_report(store: MartStore, accounts: DataFrame, zones: Zones) -> DataFrame:
    """Purge the accounts and return the ``zone_counts`` before and after the purge."""

    def get_zone_counts(suffix: str) -> DataFrame:
        return store.zone_counts(zones).withColumnsRenamed(
            {name: f"{name}_{suffix}" for name in ZONE_COUNTS}
        )

    store.recover()
    counts_before = materialize(get_zone_counts("before"), "before-purge")
    store.purge(accounts)
    columns = [
        f"{name}_{suffix}" for name in ZONE_COUNTS for suffix in ("before", "after")
    ]
    return counts_before.join(get_zone_counts("after"), "zone_id").select(
        "zone_id", *columns
    )


def _bucket_id() -> Column:
    return pmod(F.hash("user_id"), _NUM_BUCKETS)
