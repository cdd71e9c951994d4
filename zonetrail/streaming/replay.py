"""Replay historical events through a streaming job to backfill its tables before it goes live."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull
from pyspark.sql.streaming import StreamingQuery

from zonetrail.sources.events import drop_message_bodies
from zonetrail.streaming.jobs import Inbox

# Small row groups improve read parallelism when a delivery has only a few files.
_ROW_GROUP_BYTES = 4 * 2**20


def replay(
    raw_df: DataFrame,
    inbox_path: str,
    start_query: Callable[[Inbox], StreamingQuery],
    num_deliveries: int = 3,
    bodies: bool = False,
) -> None:
    """Copy events into an inbox in ``load_date`` order, running the query to completion after each delivery.

    Message bodies account for most of the data volume, so they are copied only if ``bodies`` is set.
    """
    for delivery_df in split_by_load_date(
        raw_df if bodies else drop_message_bodies(raw_df), num_deliveries
    ):
        delivery_df.write.mode("append").option(
            "parquet.block.size", _ROW_GROUP_BYTES
        ).parquet(inbox_path)
        start_query(Inbox(raw_df.sparkSession, inbox_path)).awaitTermination()


def split_by_load_date(raw_df: DataFrame, num_splits: int) -> list[DataFrame]:
    """Split rows into up to ``num_splits`` consecutive, equal-length ``load_date`` ranges, with null dates last."""
    min_date, max_date = raw_df.agg(F.min("load_date"), F.max("load_date")).first()
    end_dates = (
        {
            min_date + (max_date - min_date) * i // num_splits
            for i in range(1, num_splits)
        }
        - {max_date}
        if min_date
        else ()
    )
    splits, remaining_df = [], raw_df
    for end_date in sorted(end_dates):
        splits.append(remaining_df.filter(col("load_date") <= end_date))
        remaining_df = raw_df.filter(
            (col("load_date") > end_date) | isnull("load_date")
        )
    return [*splits, remaining_df]
