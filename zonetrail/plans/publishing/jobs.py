"""Entry points for publishing a single mart or all marts in sequence."""

import hashlib
import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, count, lit, xxhash64

from zonetrail.operators.rows import union_all
from zonetrail.operators.zoning import Zones
from zonetrail.plans.publishing.marts import STANDARD_MARTS, Mart, MartOptions
from zonetrail.sinks.parquet import overwrite
from zonetrail.sinks.reports import read_report, write_report
from zonetrail.sinks.scratch import scratch_scope
from zonetrail.sources.events import read_events, exclude_actors
from zonetrail.sources.zones import read_zone_list

log = logging.getLogger(__name__)


def publish_mart(
    spark: SparkSession,
    mart: Mart,
    events_path: str,
    zones_path: str,
    output_dir: str,
    name: str | None = None,
    options: MartOptions = MartOptions(),
) -> DataFrame:
    """Build a mart, overwrite ``<output_dir>/<name>`` with it, and return the published rows.

    ``zones_path`` is a Parquet table or a semicolon-delimited file. A data quality report written alongside the mart
    counts the events with a missing actor, timestamp or position.
    """
    path = _mart_path(output_dir, mart.name if name is None else name)
    return _Inputs.open(spark, events_path, zones_path, options).publish(mart, path)


def publish_all(
    spark: SparkSession,
    events_path: str,
    zones_path: str,
    output_dir: str,
    options: MartOptions = MartOptions(),
    run_id: str | None = None,
    marts: Sequence[Mart] = STANDARD_MARTS,
) -> DataFrame:
    """Publish the marts sequentially and return the ``step``, ``mart`` name and ``row_count`` of each.

    Inputs are validated before anything is written, and a failure aborts the remaining marts. Marts already published
    under the same run ID are skipped, so a retry resumes an interrupted run. ``run_id`` defaults to a fingerprint of
    the options and input files.
    """
    inputs = _Inputs.open(spark, events_path, zones_path, options)
    run_id = run_id or _fingerprint(spark, events_path, zones_path, options)
    summaries = []
    for step, mart in enumerate(marts, start=1):
        path = _mart_path(output_dir, mart.name)
        if read_report(spark, path).get("run_id") == run_id:
            log.info("Keeping %s, which run %s has already finished", path, run_id)
            published = spark.read.parquet(path)
        else:
            published = inputs.publish(mart, path, run_id=run_id)
        summaries.append(
            published.select(lit(step), lit(mart.name), count("*")).toDF(
                "step", "mart", "row_count"
            )
        )
    return union_all(*summaries)


@dataclass(frozen=True)
class _Inputs:
    raw: DataFrame
    zones: Zones
    options: MartOptions

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        events_path: str,
        zones_path: str,
        options: MartOptions,
    ) -> "_Inputs":
        """Load the inputs, raising if the events do not match the declared schema or there are no valid zones."""
        raw = read_events(spark, events_path, options.convert_types)
        if options.loaded_until:
            raw = raw.filter(col("load_date") <= options.loaded_until)
        if options.account_scores:
            raw = exclude_actors(
                raw, spark.read.parquet(options.account_scores).filter("automated")
            )
        return cls(
            raw,
            Zones(
                read_zone_list(spark, zones_path), legacy_angles=options.legacy_angles
            ),
            options,
        )

    def publish(self, mart: Mart, path: str, **metadata: str) -> DataFrame:
        """Build the mart and write it to ``path`` with its report.

        The report acts as a completion marker: the overwrite deletes the old one, and the new one is written last.
        """
        spark = self.raw.sparkSession
        with scratch_scope(spark):
            mart_df, get_quality_metrics = mart.build(
                self.raw, self.zones, self.options
            )
            published = overwrite(mart_df, path)
            write_report(spark, path, {**get_quality_metrics(published), **metadata})
        return published


def _mart_path(output_dir: str, name: str) -> str:
    if name in ("", ".", "..") or "/" in name:
        raise ValueError(f"A mart name must be a plain folder name, not {name!r}")
    return f"{output_dir}/{name}"


def _fingerprint(
    spark: SparkSession, events_path: str, zones_path: str, options: MartOptions
) -> str:
    """Hash the options and each input file's path, size and modification time, without reading file contents."""
    paths = [path for path in (events_path, zones_path, options.account_scores) if path]
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(paths)
    )
    file_summary = files.agg(
        count("*"), bit_xor(xxhash64("path", "length", "modificationTime"))
    ).first()
    return hashlib.sha256(f"{tuple(file_summary)} {options}".encode()).hexdigest()[:16]
