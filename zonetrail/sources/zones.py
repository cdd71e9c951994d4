"""Zone and place lists: ``id, city, lat, lng, timezone`` as Parquet or semicolon-delimited CSV."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_contains, expr, lit, split, when

from zonetrail.functions.geo import MAX_LAT, MAX_LON
from zonetrail.functions.text import parse_coordinate, parse_id
from zonetrail.sources.schemas import ZONE_FILE_SCHEMA, SchemaError

# IANA names that Spark resolves although Java does not list them.
_UNLISTED_TIMEZONES = ("EST", "GMT+0", "GMT-0", "HST", "MST")


def read_zone_list(spark: SparkSession, path: str) -> DataFrame:
    """Read and normalize a zone list from Parquet, or else from CSV with a header (see ``normalize_zones``)."""
    if path.endswith(".parquet") or any(
        file.endswith(".parquet") for file in spark.read.text(path).inputFiles()
    ):
        raw_df = spark.read.parquet(path)
    else:
        raw_df = spark.read.csv(
            path,
            header=True,
            sep=";",
            escape='"',
            ignoreLeadingWhiteSpace=True,
            ignoreTrailingWhiteSpace=True,
        )
    missing_cols = [
        name for name in ZONE_FILE_SCHEMA.names if name not in raw_df.columns
    ]
    if missing_cols:
        raise SchemaError(
            f"Cannot read zones at {path}: {', '.join(missing_cols)} missing among {raw_df.columns}"
        )
    return normalize_zones(raw_df)


def normalize_zones(raw_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse a zone list into typed columns. Invalid values become null instead of failing the job.

    ``timezone`` is null unless it is an IANA name, while ``listed_timezone`` preserves the raw value. A row is
    ``usable`` when it has an ID and both coordinates. The columns in ``keep`` are passed through.
    """
    timezone = expr("timezone")
    typed_cols = {
        "zone_id": parse_id("id"),
        "city": expr("coalesce(city, '')"),
        "lat": parse_coordinate("lat", MAX_LAT),
        "lng": parse_coordinate("lng", MAX_LON),
        "timezone": when(
            array_contains(_iana_timezones(raw_df.sparkSession), timezone), timezone
        ),
        "listed_timezone": timezone,
    }
    usable_expr = (
        "zone_id IS NOT NULL AND lat IS NOT NULL AND lng IS NOT NULL AS usable"
    )
    return raw_df.withColumns(typed_cols).selectExpr(*keep, *typed_cols, usable_expr)


def _iana_timezones(spark: SparkSession) -> Column:
    """Return the IANA time zone names supported by the cluster as a constant array column."""
    jvm_timezones = (
        spark._jvm.java.time.ZoneId.getAvailableZoneIds()
        .toString()
        .strip("[]")
        .split(", ")
    )
    names = [
        name
        for name in [*jvm_timezones, *_UNLISTED_TIMEZONES]
        if not name.startswith("SystemV/")
    ]
    return split(lit(",".join(names)), ",")
