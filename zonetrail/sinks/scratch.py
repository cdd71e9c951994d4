"""Intermediate tables in the cluster's shared checkpoint directory.

Materialized tables survive executor loss, truncate the lineage of iterative jobs, and give the optimizer accurate
size statistics. They are stored in a per-application directory that is deleted on exit, or in a scope's directory.
"""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from zonetrail.sinks.folders import ManagedFolder
from zonetrail.sinks.parquet import overwrite

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_application_folders: dict[tuple[str, str], str] = {}
_lock = threading.Lock()
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode falls back to the temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can read and write"
        )
    return Path(tempfile.gettempdir()).as_uri()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path that is cleaned up when the enclosing ``scratch_scope``, or else the application, exits."""
    return f"{_scope_folder.get() or _get_application_folder(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete a block's intermediate tables on exit, so they do not accumulate in long-running jobs."""
    folder = ManagedFolder(spark, new_scratch_path(spark, "scope"))
    token = _scope_folder.set(folder.path)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Eagerly write ``rows`` to scratch storage and return a DataFrame that reads them back."""
    return overwrite(rows, new_scratch_path(rows.sparkSession, label))


def materialize_with_metrics(
    rows: DataFrame, label: str, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and return the result with the aggregate metrics observed during the write."""
    observation = Observation()
    stored_df = materialize(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in metrics.items())
        ),
        label,
    )
    return stored_df, observation.get


def materialize_with_count(rows: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and return the result with its row count."""
    stored_df, metrics = materialize_with_metrics(rows, label, rows_written=count("*"))
    return stored_df, metrics["rows_written"]


def _get_application_folder(spark: SparkSession) -> str:
    with _lock:
        parent_dir = get_shared_folder(spark).rstrip("/")
        cache_key = spark.sparkContext.applicationId, parent_dir
        if cache_key not in _application_folders:
            folder = ManagedFolder(spark, f"{parent_dir}/zonetrail-{uuid.uuid4().hex}")
            folder.remove_on_exit()
            _application_folders[cache_key] = folder.path
        return _application_folders[cache_key]
