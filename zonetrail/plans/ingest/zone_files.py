"""Line-by-line parsing and validation of the semicolon-delimited zone files submitted by editors."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    get,
    isnull,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    trim,
    when,
)

from zonetrail.operators.rows import compute_once, least_per_group
from zonetrail.operators.timeline import Timelines, total
from zonetrail.session import run_concurrently
from zonetrail.sinks.parquet import overwrite
from zonetrail.sinks.scratch import materialize
from zonetrail.sources.schemas import ZONE_FILE_SCHEMA
from zonetrail.sources.zones import normalize_zones

_LINE_KEYS = ("file_name", "line_no")
_VALUE_COLUMNS = ("zone_id", "city", "lat", "lng", "timezone")

# Matches a field and its trailing delimiter: either a quoted value or anything up to the next semicolon.
_FIELD_PATTERN = r'( *"[^"]*" *|[^;]*);'
_QUOTED_PATTERN = r'^"([^"]*)"\z'


def read_zone_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files at ``path`` as rows of ``file_name`` (full path), ``line_no`` (1-based) and ``line``."""
    lines = spark.read.text(path).selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS place",
        "value AS line",
    )
    numbered = Timelines(lines, "file_name", ["block", "place"]).look_back(
        earlier=total(lit(1))
    )
    return numbered.selectExpr("file_name", "earlier + 1 AS line_no", "line")


def check_zone_lines(lines: DataFrame) -> DataFrame:
    """Parse and validate all lines except headers and blanks, setting ``status`` to the first failed check.

    When otherwise valid lines share an id, the first by file name and line number is ``ok`` and the rest are
    marked ``duplicate``.
    """
    data_lines = lines.filter((col("line_no") != 1) & (trim("line") != ""))
    tokenized = compute_once(
        data_lines,
        "fields",
        regexp_extract_all(concat("line", lit(";")), lit(_FIELD_PATTERN)),
    )
    fields = {
        name: _unquote(get("fields", index))
        for index, name in enumerate(ZONE_FILE_SCHEMA.names)
    }
    parsed = normalize_zones(
        tokenized.withColumns(fields), keep=[*_LINE_KEYS, "line", "fields"]
    )
    reject_reason = (
        when(size("fields") != len(ZONE_FILE_SCHEMA), "bad_shape")
        .when(isnull("zone_id"), "bad_id")
        .when(col("city") == "", "no_city")
        .when(~col("usable"), "bad_position")
        .when(isnull("timezone"), "bad_timezone")
    )
    checked = materialize(
        parsed.select(
            *_LINE_KEYS, "line", reject_reason.alias("status"), *_VALUE_COLUMNS
        ),
        "zone-lines",
    )

    valid = checked.filter("status IS NULL")
    first_per_id = least_per_group(valid, ["zone_id"], _LINE_KEYS).withColumn(
        "status", lit("ok")
    )
    labelled = (
        valid.drop("status")
        .join(first_per_id, ["zone_id", *_LINE_KEYS], "left")
        .fillna({"status": "duplicate"})
    )
    return checked.filter("status IS NOT NULL").unionByName(labelled)


def load_zone_files(lines: DataFrame, output_dir: str) -> DataFrame:
    """Write accepted lines to ``zones`` and rejected lines to ``quarantine``, and return the status of each line.

    The ``zones`` table can be passed to any job as its zone list.
    """
    checked = check_zone_lines(lines)
    accepted = (
        checked.filter("status = 'ok'")
        .select(*_VALUE_COLUMNS, *_LINE_KEYS)
        .withColumnRenamed("zone_id", "id")
    )
    rejected = checked.filter("status != 'ok'").select(
        *_LINE_KEYS, "line", col("status").alias("reason")
    )
    accepted, rejected = run_concurrently(
        lines.sparkSession,
        lambda: overwrite(accepted, f"{output_dir}/zones"),
        lambda: overwrite(rejected, f"{output_dir}/quarantine"),
    )
    loaded = accepted.withColumnRenamed("id", "zone_id").select(
        *_LINE_KEYS, lit("ok").alias("status"), *_VALUE_COLUMNS
    )
    return loaded.unionByName(
        rejected.select(*_LINE_KEYS, col("reason").alias("status")),
        allowMissingColumns=True,
    )


def _unquote(field: Column) -> Column:
    return trim(regexp_replace(trim(field), _QUOTED_PATTERN, "$1"))
