"""Streaming jobs. Each stores its checkpoint in its output directory and resumes from it on restart.

Spark may reprocess a micro-batch after a restart, so all writes are idempotent. Rows can arrive weeks late and must
still be processed, which rules out watermarks. State is therefore kept in Parquet tables rather than in a state
store that would grow without bound.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import trunc, when
from pyspark.sql.streaming import StreamingQuery

from zonetrail.functions.times import utc_date
from zonetrail.operators.zoning import Zones
from zonetrail.plans.incremental.base import IncrementalTable
from zonetrail.session import run_concurrently
from zonetrail.sinks.merge import insert_missing
from zonetrail.sinks.parquet import overwrite
from zonetrail.sinks.scratch import scratch_scope
from zonetrail.sources.events import (
    filter_with_event_time,
    has_position,
    has_type,
    filter_with_position,
    read_event_stream,
    get_sent_messages,
    parse_events,
    drop_message_bodies,
)

_MESSAGE_KEY_TYPES = {
    "message_id": "bigint",
    "user_id": "bigint",
    "message_to": "bigint",
    "event_time": "timestamp",
}


@dataclass(frozen=True)
class Inbox:
    """A landing directory for event files.

    With a trigger ``interval`` such as "1 minute", a job runs indefinitely; otherwise it stops once it has caught up.
    """

    spark: SparkSession
    path: str
    files_per_batch: int | None = None
    interval: str | None = None

    def start(
        self,
        output_dir: str,
        process_batch: Callable[[DataFrame, int], object],
        bodies: bool = False,
    ) -> StreamingQuery:
        """Call ``process_batch`` with each raw micro-batch and its ID. Drop message bodies unless ``bodies`` is set."""

        def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                process_batch(batch_df, batch_id)

        events_df = read_event_stream(self.spark, self.path, self.files_per_batch)
        if not bodies:
            events_df = drop_message_bodies(events_df)
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = events_df.writeStream.foreachBatch(process_batch_with_cleanup).trigger(
            **trigger
        )
        return writer.option("checkpointLocation", f"{output_dir}/_checkpoint").start()


def start_incremental_updates(inbox: Inbox, table: IncrementalTable) -> StreamingQuery:
    """Apply each micro-batch to an incremental table as one delivery."""
    return inbox.start(
        table.folder,
        lambda batch_df, batch_id: table.apply(batch_df, f"batch-{batch_id}"),
    )


def tag_events(inbox: Inbox, zones: Zones, output_dir: str) -> StreamingQuery:
    """Write geolocated events with zone and local time to ``tagged``, and the rest with a reason to ``quarantine``."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        tagged_df = zones.assign(
            filter_with_position(parse_events(batch_df)), "distance_km", "local_time"
        ).select(
            "event_type",
            "message_id",
            "user_id",
            "event_time",
            "load_date",
            "zone_id",
            "distance_km",
            "local_time",
        )
        reason = when(has_type(), when(~has_position(), "no_position")).otherwise(
            "unknown_type"
        )
        rejected_df = batch_df.withColumn("reason", reason).filter("reason IS NOT NULL")
        run_concurrently(
            batch_df.sparkSession,
            lambda: overwrite(tagged_df, f"{output_dir}/tagged/batch={batch_id}"),
            lambda: overwrite(rejected_df, f"{output_dir}/quarantine/batch={batch_id}"),
        )

    return inbox.start(output_dir, process_batch, bodies=True)


def read_tagged_events(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the tagged events written so far by ``tag_events``."""
    return spark.read.parquet(f"{output_dir}/tagged").drop("batch")


def deduplicate_messages(inbox: Inbox, output_dir: str) -> StreamingQuery:
    """Write each message with an ID and event time to ``messages`` exactly once, however late duplicates arrive.

    Duplicates have the same event time, so each micro-batch is checked only against the week partitions it touches.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        messages_df = (
            filter_with_event_time(
                get_sent_messages(batch_df).filter("message_id IS NOT NULL")
            )
            .select(*_MESSAGE_KEY_TYPES)
            .distinct()
        )
        with_week_df = messages_df.withColumn(
            "week_start", trunc(utc_date("event_time"), "week")
        )
        insert_missing(
            with_week_df,
            f"{output_dir}/messages",
            list(_MESSAGE_KEY_TYPES),
            "week_start",
        )

    return inbox.start(output_dir, process_batch)


def read_unique_messages(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the messages written so far by ``deduplicate_messages``."""
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _MESSAGE_KEY_TYPES.items()
    )
    return (
        spark.read.schema(schema)
        .parquet(f"{output_dir}/messages")
        .select(*_MESSAGE_KEY_TYPES)
    )
