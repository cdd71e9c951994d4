"""Crash-safe overwrites of a table with rows derived from that same table."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from zonetrail.sinks.folders import ManagedFolder
from zonetrail.sinks.parquet import replace_partitions, replace_table
from zonetrail.sinks.reports import read_report, write_report


@dataclass(frozen=True)
class TableRewriter:
    """Rewrites the table at ``path`` or, if ``partition_by`` is set, only the partitions present in the new rows.

    New rows are first written under ``staging``, which must survive an overwrite of the table. The rewrite is then
    marked as pending, after which ``finish`` can complete it in this run or a later one.
    """

    spark: SparkSession
    path: str
    staging: str
    partition_by: Sequence[str] = ()

    def rewrite(self, rows: DataFrame, emptied: Sequence[str] = ()) -> None:
        """Stage and commit ``rows``, and truncate the partition folders listed in ``emptied``."""
        staging_folder = ManagedFolder(self.spark, f"{self.staging}/{uuid.uuid4().hex}")
        replace_table(rows, staging_folder.path)
        write_report(
            self.spark,
            self.staging,
            {"rows": staging_folder.path, "emptied": list(emptied)},
        )
        self.finish()
        staging_folder.remove()

    def is_pending(self) -> bool:
        """Return whether a rewrite is incomplete, in which case the table may be missing rows."""
        return bool(read_report(self.spark, self.staging))

    def finish(self) -> None:
        """Complete the pending rewrite, if any. Call this before reading the table for another rewrite."""
        if pending := read_report(self.spark, self.staging):
            rows = self.spark.read.parquet(pending["rows"])
            (replace_partitions if self.partition_by else replace_table)(
                rows, self.path, self.partition_by
            )
            for folder in pending["emptied"]:
                replace_table(
                    rows.drop(*self.partition_by).limit(0), f"{self.path}/{folder}"
                )
            write_report(self.spark, self.staging, {})
