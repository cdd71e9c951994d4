"""Distance joins that find all pairs of positions within a radius.

The sphere is partitioned into latitude bands, and each band into roughly square cells. Rows on one side (sites) are
keyed by their own cell; rows on the other (probes) are replicated to the few cells within their radius. The result is
an equi-join whose cost scales with the number of close pairs, including at the poles and across the antimeridian.

Inputs need valid ``lat`` and ``lon``. Results have the join ``keys``, the other columns of both rows as structs
``left`` and ``right``, and their ``distance_km``.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from zonetrail.functions.geo import (
    EARTH_RADIUS_KM,
    chord_to_km,
    km_to_chord,
    unit_vector,
)
from zonetrail.functions.times import to_micros
from zonetrail.operators.rows import skew_join
from zonetrail.operators.tiling import TILE_ROWS, tiled_join, tiled_join_between_owners

_SQUARED_CHORD = " + ".join(
    f"(_probe_{axis} - _site_{axis}) * (_probe_{axis} - _site_{axis})" for axis in "xyz"
)


def join_within_radius(
    left: DataFrame,
    right: DataFrame,
    radius_km: float,
    *,
    keys: Sequence[str] = (),
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Join rows that have equal ``keys`` and are strictly within the radius. ``left`` should be the smaller side."""
    grid = _Grid(radius_km)
    joined = tiled_join(
        grid.probes(left, keys),
        grid.sites(right, keys),
        [*keys, "_cell"],
        grid.is_close(),
        tile_rows,
    )
    probe_exprs = [
        f"probe_{name} AS {name}" for name in left.columns if name not in keys
    ]
    site_exprs = [
        f"site_{name} AS {name}" for name in right.columns if name not in keys
    ]
    return _select_pairs(joined, keys, left=probe_exprs, right=site_exprs)


def prefilter_by_radius(
    points: DataFrame, centres: DataFrame, radius_km: float
) -> DataFrame:
    """Semi-join the points to the cells within the radius of any centre. May keep points outside the radius."""
    grid = _Grid(radius_km)
    candidates = skew_join(
        grid.sites(points),
        grid.probes(centres).select("_cell").distinct(),
        "_cell",
        how="left_semi",
    )
    return candidates.selectExpr(*(f"site_{name} AS {name}" for name in points.columns))


def close_pairs(
    points: DataFrame,
    id_col: str,
    radius_km: float,
    *,
    keys: Sequence[str] = (),
    involving: str | None = None,
    apart: str | None = None,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return the unique pairs of points that have equal ``keys`` and are strictly within the radius.

    The point with the lower ``id_col`` is on the left. If given, ``involving`` names a boolean column that must be
    true for at least one of the points, and ``apart`` names a column in which the two must differ.
    """
    grid = _Grid(radius_km)
    is_ordered = col(f"probe_{id_col}") < col(f"site_{id_col}")
    if involving:
        # Two flagged points match in both directions. Keep the match whose probe has the lower id.
        probes = grid.probes(points.filter(involving), keys)
        dedup_filter = is_ordered | ~col(f"site_{involving}")
    else:
        # Close points cover each other's cells, so cells with an id below the point's own need not be probed.
        probes = grid.probes(points, keys).filter("_cell >= _home")
        dedup_filter = is_ordered | expr("_cell > _home")
    join = (
        partial(tiled_join_between_owners, owners=(f"probe_{apart}", f"site_{apart}"))
        if apart
        else tiled_join
    )
    joined = join(
        probes,
        grid.sites(points, keys),
        [*keys, "_cell"],
        dedup_filter & grid.is_close(),
        tile_rows=tile_rows,
    )
    return _select_ordered_pairs(joined, points.columns, id_col, keys)


def is_within_radius(left: str, right: str, radius_km: float) -> Column:
    """Return whether two ``lat``/``lon`` structs are strictly within the radius, computed exactly as in the joins."""
    a, b = (unit_vector(f"{side}.lat", f"{side}.lon") for side in (left, right))
    x, y, z = (a[axis] - b[axis] for axis in "xyz")
    return x * x + y * y + z * z < km_to_chord(radius_km) ** 2


def find_colocated_visits(
    visits: DataFrame,
    id_col: str,
    time_col: str,
    radius_km: float,
    max_gap: timedelta,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return the unique pairs of visits by different ids, strictly within the radius and at most ``max_gap`` apart.

    The visit with the lower ``id_col`` is on the left.
    """
    # Cells and time buckets are larger than the thresholds, so that most visits need little replication.
    grid = _Grid(radius_km, cell_scale=2)
    gap_micros = to_micros(max_gap)
    bucket_micros = 6 * gap_micros + 1

    def to_bucket(micros_sql: str) -> str:
        return f"{micros_sql} - pmod({micros_sql}, {bucket_micros})"

    # Replicate a visit to the previous bucket if it could match there. Keep each pair in its earlier visit's bucket.
    buckets = f"sequence({to_bucket(f'unix_micros({time_col}) - {gap_micros}')}, {to_bucket(f'unix_micros({time_col})')}, {bucket_micros})"
    bucketed = visits.selectExpr("*", f"explode({buckets}) AS _span")
    condition = grid.is_close() & expr(
        f"""abs(unix_micros(probe_{time_col}) - unix_micros(site_{time_col})) <= {gap_micros}
        AND {to_bucket(f"unix_micros(least(probe_{time_col}, site_{time_col}))")} = _span
        AND (probe_{id_col} < site_{id_col} OR _cell > _home)"""
    )
    joined = tiled_join_between_owners(
        grid.probes(bucketed, ["_span"]).filter("_cell >= _home"),
        grid.sites(bucketed, ["_span"]),
        ["_span", "_cell"],
        condition,
        (f"probe_{id_col}", f"site_{id_col}"),
        tile_rows,
    )
    return _select_ordered_pairs(joined, visits.columns, id_col, keys=())


@dataclass(frozen=True)
class _Grid:
    """A spatial grid whose cell side is ``cell_scale`` times the radius."""

    radius_km: float
    cell_scale: float = 1

    def __post_init__(self):
        if not self.radius_km > 0:
            raise ValueError(f"The radius must be positive, not {self.radius_km}")

    @property
    def _reach(self) -> float:
        """The radius in degrees of arc, with a margin that covers floating-point error."""
        return min(math.degrees(self.radius_km / EARTH_RADIUS_KM), 180) + 1e-6

    @property
    def _height(self) -> float:
        return self._reach * self.cell_scale

    def is_close(self) -> Column:
        """Return whether a probe and a site are strictly within the radius."""
        return expr(f"{_SQUARED_CHORD} < {km_to_chord(self.radius_km) ** 2}d")

    def sites(self, points: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
        """Assign each point to the ``_cell`` that contains it."""
        return self._side(points, keys, "site").withColumnRenamed("_home", "_cell")

    def probes(self, points: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
        """Replicate each point to every ``_cell`` that its radius may overlap. ``_home`` is its own cell."""
        radius_deg = f"{self._reach}d"
        # Longitude extent of the radius to the east and west. Near a pole it covers all longitudes.
        lon_delta = (
            f"degrees(asin(sin(radians({radius_deg})) / cos(radians(probe_lat))))"
        )
        lon_delta = f"if(abs(probe_lat) + {radius_deg} < 89.999999d, {lon_delta}, 180)"
        bands = f"sequence({self._band(f'probe_lat - {radius_deg}')}, {self._band(f'probe_lat + {radius_deg}')})"
        west = _lon_cell_index("probe_lon - _sweep", "_cells")
        east = _lon_cell_index("probe_lon + _sweep", "_cells")
        return (
            self._side(points, keys, "probe")
            .selectExpr("*", f"{lon_delta} AS _sweep")
            .selectExpr("*", f"explode({bands}) AS _band")
            .selectExpr("*", f"{self._cells_in('_band')} AS _cells")
            .selectExpr(
                "*",
                f"explode(sequence({west}, least({east}, {west} + _cells - 1))) AS _step",
            )
            .selectExpr(
                "* EXCEPT (_sweep, _band, _cells, _step)",
                f"{_cell_id('_band', '_step', '_cells')} AS _cell",
            )
        )

    def _side(self, points: DataFrame, keys: Sequence[str], side: str) -> DataFrame:
        """Select the keys and ``_home``, plus the other columns and the unit vector prefixed with ``side``."""
        prefixed_cols = [
            f"{name} AS {side}_{name}" for name in points.columns if name not in keys
        ]
        vector = unit_vector(prefix=f"_{side}_")
        band = self._band("lat")
        home_cell = _cell_id(
            band, _lon_cell_index("lon", self._cells_in(band)), self._cells_in(band)
        )
        return points.withColumns(vector).selectExpr(
            *keys, *prefixed_cols, *vector, f"{home_cell} AS _home"
        )

    def _band(self, lat: str) -> str:
        return f"floor(({lat} + 90) / {self._height}d)"

    def _cells_in(self, band: str) -> str:
        centre_lat = f"({band} + 0.5d) * {self._height}d - 90"
        return f"greatest(floor(360 * cos(radians({centre_lat})) / {self._height}d), 1)"


def _lon_cell_index(lon: str, cell_count: str) -> str:
    """Return SQL for the unwrapped cell index of a longitude, counted eastward from the antimeridian."""
    return f"floor(({lon} + 180) / 360 * {cell_count})"


def _cell_id(band: str, lon_index: str, cell_count: str) -> str:
    # Keep the key non-nullable, so that the join adds no null filter that would repeat the whole expression.
    return f"coalesce(shiftleft({band}, 32) + pmod({lon_index}, {cell_count}), -1)"


def _select_pairs(
    joined: DataFrame, keys: Sequence[str], left: Sequence[str], right: Sequence[str]
) -> DataFrame:
    """Select the keys, a struct of the aliased SQL expressions for each side, and ``distance_km``."""
    struct_exprs = (
        f"struct({', '.join(left)}) AS `left`",
        f"struct({', '.join(right)}) AS `right`",
    )
    with_distance = joined.withColumn(
        "distance_km", chord_to_km(f"sqrt({_SQUARED_CHORD})")
    )
    return with_distance.selectExpr(*keys, *struct_exprs, "distance_km")


def _select_ordered_pairs(
    joined: DataFrame, columns: Sequence[str], id_col: str, keys: Sequence[str]
) -> DataFrame:
    """Apply ``_select_pairs``, placing whichever of probe and site has the lower ``id_col`` on the left."""

    def build_exprs(first: str, second: str) -> list[str]:
        is_ordered = f"probe_{id_col} < site_{id_col}"
        return [
            f"if({is_ordered}, {first}_{name}, {second}_{name}) AS {name}"
            for name in columns
            if name not in keys
        ]

    return _select_pairs(
        joined,
        keys,
        left=build_exprs("probe", "site"),
        right=build_exprs("site", "probe"),
    )
