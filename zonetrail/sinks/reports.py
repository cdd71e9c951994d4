"""Run reports, stored as a JSON sidecar file in the table's folder. Parquet readers ignore the file."""

import json
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from zonetrail.sinks.folders import Folder

REPORT_FILE = "_report.json"

log = logging.getLogger(__name__)


def observe_counts(
    df: DataFrame, *count_exprs: str
) -> tuple[DataFrame, Callable[[bool], dict]]:
    """Return ``df`` with the SQL aggregates ``count_exprs`` as observed metrics, and a function to retrieve them.

    Call the function after the job, passing whether the job produced any output. Metrics are collected during
    execution, so stage retries may inflate them. Spark prunes empty stages along with their metrics, so if there was
    no output, ``df`` is read a second time to compute the counts.
    """
    observation = Observation()

    def get_counts(has_result: bool) -> dict:
        return (
            observation.get
            if has_result
            else df.selectExpr(*count_exprs).first().asDict()
        )

    return df.observe(observation, *map(expr, count_exprs)), get_counts


def write_report(spark: SparkSession, path: str, report: dict) -> None:
    """Log the report and write it to the table folder at ``path``."""
    log.info("Wrote %s: %s", path, report)
    Folder(spark, path).write_text(REPORT_FILE, json.dumps(report, indent=2))


def read_report(spark: SparkSession, path: str) -> dict:
    """Read the report for the table at ``path``, or return an empty dict if it is missing or partially written."""
    try:
        return json.loads(Folder(spark, path).read_text(REPORT_FILE) or "{}")
    except json.JSONDecodeError:
        return {}
