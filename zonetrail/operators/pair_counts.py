"""Count pairs of points within a radius without enumerating them in dense regions.

Points are grouped into grid cubes, each with a bounding box. Two cubes entirely within the radius of each other
contribute the product of their point counts. Cube pairs that straddle the radius are subdivided and reclassified until
they are small enough to compare point by point. The fraction of pairs compared falls as density increases.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, first, lit, struct, when

from zonetrail.functions.geo import grid_cell, km_to_chord, unit_vector
from zonetrail.operators.proximity import close_pairs
from zonetrail.operators.rows import skew_join, sum_columns, union_all
from zonetrail.operators.tiling import tiled_join
from zonetrail.sinks.scratch import materialize, materialize_with_metrics

MAX_COMPARISONS = 10_000

# Side length of the initial cubes, as a fraction of the radius.
_CUBE_SIDE_RATIO = 1 / 8


def count_close_pairs(
    points: DataFrame,
    radius_km: float,
    keys: Sequence[str],
    max_comparisons: int = MAX_COMPARISONS,
) -> DataFrame:
    """Count the pairs of points strictly within the radius for each group of ``keys``, as ``close_pairs``."""
    positions = materialize(
        points.groupBy(*keys, "lat", "lon").count().withColumns(unit_vector()), "spots"
    )
    cube_side = km_to_chord(radius_km) * _CUBE_SIDE_RATIO
    squared_radius = km_to_chord(radius_km) ** 2
    cubes = materialize(_aggregate_cubes(positions, keys, cube_side), "blobs")
    counts = [cubes.selectExpr(*keys, "count * (count - 1) DIV 2 AS pairs")]
    # A cube's diagonal is less than twice its side, so the padded radius finds every cube pair with close points.
    pairs = close_pairs(
        cubes, "cube", radius_km * (1 + 4 * _CUBE_SIDE_RATIO), keys=keys
    )
    while True:
        classified, metrics = materialize_with_metrics(
            _classify_cube_pairs(pairs, keys, squared_radius, max_comparisons),
            "blob-pairs",
            small=expr("count_if(is_small)"),
            large=expr("count_if(NOT is_small)"),
        )
        counts.append(classified.filter("is_small IS NULL"))
        if metrics["small"]:
            candidates = _expand_cube_pairs(
                classified.filter("is_small"),
                positions.withColumn("within", grid_cell(cube_side)),
                keys,
            )
            is_close = _squared_length("left.{0} - right.{0}") < squared_radius
            counts.append(
                candidates.filter(is_close).selectExpr(
                    *keys, "left.count * right.count AS pairs"
                )
            )
        if not metrics["large"]:
            return (
                union_all(*counts)
                .groupBy(*keys)
                .agg(F.sum("pairs").alias("close_pairs"))
            )
        subcubes = materialize(
            _aggregate_cubes(positions, keys, cube_side / 2).withColumn(
                "within", grid_cell(cube_side)
            ),
            "blobs",
        )
        pairs = _expand_cube_pairs(classified.filter("NOT is_small"), subcubes, keys)
        cube_side = cube_side / 2


def _aggregate_cubes(
    positions: DataFrame, keys: Sequence[str], cube_side: float
) -> DataFrame:
    """Return each cube's point count, distinct position count (``spots``), representative position and bounding box."""
    bounds = (
        expr(f"{bound}({axis}) AS {bound}_{axis}")
        for bound in ("min", "max")
        for axis in "xyz"
    )
    first_position = (first(name).alias(name) for name in ("lat", "lon"))
    cubes = positions.groupBy(*keys, grid_cell(cube_side).alias("cube"))
    return cubes.agg(
        *sum_columns("count"), count("*").alias("spots"), *first_position, *bounds
    )


def _classify_cube_pairs(
    pairs: DataFrame, keys: Sequence[str], squared_radius: float, max_comparisons: int
) -> DataFrame:
    """Return, per key, the count of ``pairs`` known to be close and one row per cube pair that straddles the radius."""
    min_dist_sq = _squared_length(
        "greatest(left.min_{0} - right.max_{0}, right.min_{0} - left.max_{0}, 0)"
    )
    max_dist_sq = _squared_length(
        "greatest(left.max_{0} - right.min_{0}, right.max_{0} - left.min_{0})"
    )
    boundary_exprs = {
        "left_cube": "left.cube",
        "right_cube": "right.cube",
        "is_small": f"left.spots * right.spots <= {max_comparisons}",
    }
    boundary_cols = (
        when(max_dist_sq >= squared_radius, expr(sql)).alias(name)
        for name, sql in boundary_exprs.items()
    )
    return (
        pairs.filter(min_dist_sq < squared_radius)
        .groupBy(*keys, *boundary_cols)
        .agg(expr("sum(left.count * right.count) AS pairs"))
    )


def _expand_cube_pairs(
    cube_pairs: DataFrame, children: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Expand each cube pair into all ``left`` and ``right`` pairs of ``children``, whose parent cube is ``within``."""
    cube_pairs = cube_pairs.select(*keys, "left_cube", "right_cube")

    def expand_side(side: str) -> DataFrame:
        child = struct(*children.drop(*keys, "within", "lat", "lon").columns).alias(
            side
        )
        return skew_join(
            children.select(*keys, col("within").alias(f"{side}_cube"), child),
            cube_pairs,
            *keys,
            f"{side}_cube",
        )

    return tiled_join(
        expand_side("left"), expand_side("right"), cube_pairs.columns, lit(True)
    )


def _squared_length(axis_template: str) -> Column:
    return expr(
        " + ".join(
            f"({axis_template}) * ({axis_template})".format(axis) for axis in "xyz"
        )
    )
