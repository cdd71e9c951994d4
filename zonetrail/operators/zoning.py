"""Assign positions to the zone with the nearest centre."""

import json
import math
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    collect_list,
    count,
    count_distinct,
    element_at,
    explode,
    expr,
    from_json,
    get,
    lit,
    pmod,
    sequence,
)

from zonetrail.functions.geo import Vector, chord_to_km, unit_vector, lat_lon_to_vector
from zonetrail.functions.times import to_local_timestamp
from zonetrail.operators.neighbours import with_nearest_sites
from zonetrail.operators.rows import compute_once, skew_join

# Each centre adds about 125 bytes to a generated method, and the JVM does not JIT-compile methods over 8,000 bytes.
MAX_INLINE_CENTRES = 48

_IDS_PER_BLOCK = 1_000


class ZoneListError(ValueError):
    """Raised when the zone list cannot be used to assign zones."""


class Zones:
    """Zone lookup backed by the usable rows of a typed zone list.

    Up to ``inline_limit`` zones are inlined into the query plan, so that assigning zones needs neither a join nor a
    shuffle and also works on streams. Larger lists use a nearest-neighbour join.

    ``legacy_angles`` treats degrees as radians, as earlier versions of the marts did. This is incorrect and exists
    only to reproduce and audit their results.
    """

    def __init__(
        self,
        zones_df: DataFrame,
        *,
        legacy_angles: bool = False,
        inline_limit: int = MAX_INLINE_CENTRES,
    ):
        self.table = zones_df.filter("usable")
        self._legacy_angles = legacy_angles
        head = self.table.take(inline_limit + 1)
        if not head:
            raise ZoneListError("The zone list has no zone with valid coordinates")
        if len(head) <= inline_limit:
            self._inline = sorted(head, key=lambda zone: zone.zone_id)
            self._count = len(head)
            distinct_id_count = len({zone.zone_id for zone in head})
        else:
            self._inline = None
            self._count, distinct_id_count = self.table.agg(
                count("*"), count_distinct("zone_id")
            ).first()
        if distinct_id_count < self._count:
            raise ZoneListError("The zone list has an id twice")

    @cached_property
    def digest(self) -> str:
        """A content hash that distinguishes zone lists that could produce different results."""
        content_hash = "bit_xor(xxhash64(zone_id, city, lat, lng, listed_timezone))"
        return self.table.selectExpr(
            f"hex(xxhash64({content_hash}, {self._legacy_angles}))"
        ).first()[0]

    def assign(self, df: DataFrame, *extra_cols: str, prefix: str = "") -> DataFrame:
        """Add the ``zone_id`` nearest to each row's ``lat`` and ``lon``; ties go to the lowest id.

        ``extra_cols`` can include ``distance_km`` to the centre, ``local_time`` of the row's ``event_time``, or columns
        of the zone list. All added columns are prefixed with ``prefix`` and are null for rows without coordinates.
        """
        zoned = self._compare(df) if self._inline else self._search(df)
        attributes = {
            "timezone" if name == "local_time" else name for name in extra_cols
        } - {"distance_km"}
        if attributes:
            zoned = self.describe(
                zoned, *sorted(attributes), prefix="_", key="_zone_id"
            )
        derived_cols = {
            "distance_km": chord_to_km("_chord"),
            "local_time": to_local_timestamp("event_time", "_timezone"),
        }
        new_cols = {
            prefix + name: derived_cols.get(name, expr(f"_{name}"))
            for name in ["zone_id", *extra_cols]
        }
        return zoned.withColumns(new_cols).selectExpr(*df.columns, *new_cols)

    def describe(
        self, df: DataFrame, *attributes: str, prefix: str = "", key: str = "zone_id"
    ) -> DataFrame:
        """Look up zone ``attributes`` by the zone id in column ``key`` and add them, prefixed with ``prefix``."""
        if not self._inline:
            lookup = self.table.selectExpr(
                f"zone_id AS {key}",
                *(f"{name} AS {prefix}{name}" for name in attributes),
            )
            return skew_join(df, lookup, key, how="left")
        position = array_position(self._values("zone_id"), expr(key)).cast("int")
        return df.withColumns(
            {
                prefix + name: get(self._values(name), position - 1)
                for name in attributes
            }
        )

    def for_each(self, df: DataFrame) -> DataFrame:
        """Cross join ``df`` with every ``zone_id``. Large zone lists are hashed into blocks of bounded size."""
        if self._inline:
            return df.withColumn("zone_id", explode(self._values("zone_id")))
        num_blocks = math.ceil(self._count / _IDS_PER_BLOCK)
        blocks = self.table.groupBy(pmod(F.hash("zone_id"), num_blocks).alias("_block"))
        replicated = df.withColumn(
            "_block", explode(sequence(lit(0), lit(num_blocks - 1)))
        )
        joined = skew_join(
            replicated, blocks.agg(collect_list("zone_id").alias("_ids")), "_block"
        )
        return joined.withColumn("zone_id", explode("_ids")).drop("_block", "_ids")

    def _values(self, attribute: str) -> Column:
        """Return one column of the inlined zone list as a constant array."""
        as_json = lit(json.dumps([zone[attribute] for zone in self._inline]))
        return from_json(
            as_json, f"array<{self.table.schema[attribute].dataType.simpleString()}>"
        )

    def _angles(self, lat: str, lon: str) -> tuple[str, str]:
        return (
            (f"degrees({lat})", f"degrees({lon})")
            if self._legacy_angles
            else (lat, lon)
        )

    def _compare(self, df: DataFrame) -> DataFrame:
        scale = math.degrees(1) if self._legacy_angles else 1
        centres = [
            lat_lon_to_vector(zone.lat * scale, zone.lng * scale)
            for zone in self._inline
        ]
        nearest = with_nearest_centre(
            df, centres, *self._angles("lat", "lon"), prefix="_"
        )
        return nearest.withColumn(
            "_zone_id", element_at(self._values("zone_id"), expr("_centre"))
        )

    def _search(self, df: DataFrame) -> DataFrame:
        sites = self.table.selectExpr("zone_id", *self._angles("lat", "lng")).toDF(
            "site_id", "lat", "lon"
        )
        nearest = with_nearest_sites(df, sites, 1, *self._angles("lat", "lon"))
        return nearest.selectExpr(
            "*", "nearest[0].site_id AS _zone_id", "nearest[0].chord AS _chord"
        )


def with_nearest_centre(
    df: DataFrame,
    centres: Sequence[Vector],
    lat: str = "lat",
    lon: str = "lon",
    prefix: str = "",
) -> DataFrame:
    """Add the nearest ``centre`` (1-based index, lowest on ties) and its ``chord`` distance, prefixed with ``prefix``."""
    # Replace null with NaN to avoid a null check per term in the generated code.
    vector = {
        axis: coalesce(value, lit(math.nan))
        for axis, value in unit_vector(lat, lon, "_").items()
    }
    squared_distances = ", ".join(
        " + ".join(
            f"({axis} - {value!r}d) * ({axis} - {value!r}d)"
            for axis, value in zip(vector, centre)
        )
        for centre in centres
    )
    distances_df = df.withColumns(vector).selectExpr(
        "*", f"array({squared_distances}) AS _squares"
    )
    distances_df = distances_df.selectExpr(
        "*", "nanvl(array_min(_squares), NULL) AS _least"
    )
    nearest = expr(
        f"struct(int(array_position(_squares, _least)) AS {prefix}centre, sqrt(_least) AS {prefix}chord)"
    )
    return compute_once(distances_df, "_best", nearest).selectExpr(
        *df.columns, "_best.*"
    )
