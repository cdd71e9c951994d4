"""Data quality checks and event deduplication. Rows with an unknown event type are included."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    expr,
    greatest,
    isnull,
    unhex,
    when,
)

from zonetrail.functions.times import utc_date
from zonetrail.operators.rows import compute_once
from zonetrail.session import run_concurrently
from zonetrail.sinks.parquet import overwrite
from zonetrail.sources.events import actor_id, content_hash, event_time, has_position


def _defect_conditions() -> dict[str, Column]:
    return {
        "no_actor": actor_id().isNull(),
        "no_time": isnull("event_time"),
        "no_position": ~has_position(),
    }


def build_quality_report(raw_events: DataFrame) -> DataFrame:
    """Count total, invalid, late and duplicate rows per ``load_date`` and ``event_type``."""
    defects = _defect_conditions()
    flags = {**defects, "late_rows": utc_date("event_time") < col("load_date")}
    counts_by_hash = (
        raw_events.withColumn("event_time", event_time())
        .withColumns({**flags, "content": unhex(content_hash())})
        .groupBy("load_date", "event_type", "content", *flags)
        .count()
        .withColumn("defective", greatest(*defects))
    )
    return counts_by_hash.groupBy("load_date", "event_type").agg(
        F.sum("count").alias("row_count"),
        *(
            expr(f"sum(if({flag}, count, 0)) AS {flag}")
            for flag in [*defects, "defective", "late_rows"]
        ),
        F.sum(col("count") - 1).alias("repeated_rows"),
    )


def find_invalid_rows(raw_events: DataFrame) -> DataFrame:
    """Return the unmodified raw rows that lack an actor, timestamp or position, with an array of ``reasons``."""
    reasons = array_compact(
        array(
            *(when(condition, name) for name, condition in _defect_conditions().items())
        )
    )
    events = compute_once(
        raw_events.withColumn("event_time", event_time()), "event_time"
    )
    return events.filter(greatest(*_defect_conditions().values())).select(
        *raw_events.columns, reasons.alias("reasons")
    )


def validate_events(raw_events: DataFrame, output_dir: str) -> DataFrame:
    """Write the ``quality`` and ``quarantine`` tables under ``output_dir`` and return the quality report."""
    report, _ = run_concurrently(
        raw_events.sparkSession,
        lambda: overwrite(build_quality_report(raw_events), f"{output_dir}/quality"),
        lambda: overwrite(find_invalid_rows(raw_events), f"{output_dir}/quarantine"),
    )
    return report


def deduplicate_events(raw_events: DataFrame) -> DataFrame:
    """Deduplicate events by content, using the content hash as a deterministic ``event_key``."""
    keyed_events = raw_events.select(
        content_hash().alias("event_key"),
        "event_type",
        "event.message_id",
        actor_id().alias("user_id"),
        event_time().alias("event_time"),
        "load_date",
    )
    return keyed_events.groupBy(*keyed_events.drop("load_date").columns).agg(
        count("*").alias("copies"), F.min("load_date").alias("first_load_date")
    )
