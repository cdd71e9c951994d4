"""Insert-only merges into a partitioned Parquet table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from zonetrail.sinks.folders import Folder
from zonetrail.sinks.parquet import append_load, read_with_schema_of
from zonetrail.sinks.scratch import materialize_with_metrics


def insert_missing(
    df: DataFrame, path: str, keys: Sequence[str], partition_col: str
) -> str:
    """Insert rows whose ``keys`` are not yet in the table (using null-safe equality) and return the load id.

    ``df`` must have unique keys, and ``partition_col`` must be a date column determined by those keys. Only partitions
    present in ``df`` are listed and read, and only those with new rows are written. The merge is idempotent: rerunning
    it after a success or a failure at any point inserts only the rows that are still missing.
    """
    table = Folder(df.sparkSession, path)
    if table.count_entries(f"{partition_col}=*"):
        dates = expr(f"array_join(collect_set(string({partition_col})), ',')")
        df, metrics = materialize_with_metrics(df, "incoming", dates=dates)
        partition_glob = f"{partition_col}={{{metrics['dates']}}}"
        if table.count_entries(partition_glob):
            existing_keys = read_with_schema_of(
                df.select(*keys), f"{path}/{partition_glob}"
            )
            df = df.join(
                existing_keys,
                [df[key].eqNullSafe(existing_keys[key]) for key in keys],
                "left_anti",
            )
    return append_load(df, path, partition_col)
