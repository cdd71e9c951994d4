"""Parquet writers that are safe to retry after an interrupted run."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import lit

LOAD_COLUMN = "load_id"


def overwrite(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with an unpartitioned table and return a DataFrame that reads it back."""
    replace_table(rows, path)
    return read_with_schema_of(rows, path)


def replace_table(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite the entire table at ``path``, including any files left by interrupted runs."""
    _writer(rows, partition_by).mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).parquet(path)


def replace_partitions(rows: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
    _writer(rows, partition_by).mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).parquet(path)


def append_load(rows: DataFrame, path: str, partition_col: str) -> str:
    """Append rows to a partitioned table under a new load id, and return the id.

    By default, appends share a staging directory, so one append can commit files left by an earlier, killed job.
    Setting a separate attempt id gives each load its own staging directory.
    """
    load_id = uuid.uuid4()
    writer = _writer(
        rows.withColumn(LOAD_COLUMN, lit(load_id.hex)), [partition_col]
    ).mode("append")
    writer.option(
        "mapreduce.job.application.attempt.id", 1 + load_id.int % 2**30
    ).parquet(path)
    return load_id.hex


def read_with_schema_of(reference_df: DataFrame, path: str) -> DataFrame:
    """Read a table using the schema of ``reference_df``. Skips schema inference, so the table may have no files."""
    return reference_df.sparkSession.read.schema(reference_df.schema).parquet(path)


def _writer(rows: DataFrame, partition_by: Sequence[str]) -> DataFrameWriter:
    if partition_by:
        # Rebalance so that a small partition is written as one file and a large one is split across tasks.
        rows = rows.hint("rebalance", *partition_by)
    return rows.write.partitionBy(*partition_by)
