"""Exact density-based clustering (DBSCAN) that avoids enumerating neighbour pairs in dense regions.

Space is partitioned into cubes small enough that any two points in a cube are neighbours (Gan and Tao, "DBSCAN
revisited", 2015). In a dense cube (more than ``min_neighbours`` points), every point is a core point, so no comparisons
are needed. Neighbours are enumerated only for points in sparse cubes, and clusters are built from cubes, not points.
"""

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count, expr, struct, when

from zonetrail.functions.geo import grid_cell, km_to_chord, unit_vector
from zonetrail.operators.graph import connected_components
from zonetrail.operators.proximity import close_pairs
from zonetrail.operators.rows import both_ways, skew_join, union_all
from zonetrail.operators.tiling import tiled_join
from zonetrail.session import run_concurrently
from zonetrail.sinks.scratch import materialize, materialize_with_count

_AXES = ("x", "y", "z")
_LINK_KEYS = ("cube_id", "other_id")

# Offsets at which two cubes can contain neighbouring points. By symmetry, only half are needed.
_CUBE_OFFSETS = [
    offset for offset in itertools.product(range(-2, 3), repeat=3) if offset > (0, 0, 0)
]


def density_clusters(
    points: DataFrame, radius_km: float, min_neighbours: int
) -> DataFrame:
    """Cluster points (``id``, ``lat``, ``lon``) with DBSCAN and return their ``id``, ``role`` and ``cluster_id``.

    A core point has at least ``min_neighbours`` other points strictly within the radius. Connected core points form a
    cluster, identified by its lowest core id. A border point is assigned the lowest cluster id among its core
    neighbours. All other points are noise and have a null ``cluster_id``.
    """
    chord = km_to_chord(radius_km)
    points = points.select(
        "id", "lat", "lon", grid_cell(chord / math.sqrt(3) * (1 - 1e-9)).alias("cube")
    )
    cubes = points.groupBy("cube").agg(
        F.min("id").alias("cube_id"), (count("*") <= min_neighbours).alias("sparse")
    )
    points = materialize(skew_join(points, cubes, "cube"), "points")

    neighbours, dense_cube_links = run_concurrently(
        points.sparkSession,
        lambda: _find_sparse_neighbours(points, radius_km),
        lambda: _link_dense_cubes(
            _find_boundary_points(points.filter("NOT sparse"), chord), chord
        ),
    )
    with_counts = points.join(neighbours.groupBy("id").count(), "id", "left")
    core = materialize(
        with_counts.filter(f"NOT sparse OR count >= {min_neighbours}").select(
            "id", "cube_id"
        ),
        "core",
    )
    core_neighbours = skew_join(
        neighbours, core.selectExpr("id AS neighbour"), "neighbour", how="left_semi"
    )
    core_links = (
        skew_join(core_neighbours, core, "id", how="left_semi")
        .select(*_LINK_KEYS)
        .distinct()
    )
    clusters = _assign_cube_clusters(core, core_links.unionByName(dense_cube_links))

    memberships = union_all(
        core.selectExpr("id", "cube_id", "true AS is_core"),
        core_neighbours.selectExpr("id", "other_id AS cube_id", "false AS is_core"),
    )
    role = (
        when(bool_or("is_core"), "core")
        .when(count("is_core") > 0, "border")
        .otherwise("noise")
    )
    return (
        union_all(skew_join(memberships, clusters, "cube_id"), points.select("id"))
        .groupBy("id")
        .agg(role.alias("role"), F.min("cluster_id").alias("cluster_id"))
    )


def _find_sparse_neighbours(points: DataFrame, radius_km: float) -> DataFrame:
    """Return symmetric (``id``, ``neighbour``) pairs and their cube ids where either point is in a sparse cube."""
    pairs = close_pairs(points.drop("cube"), "id", radius_km, involving="sparse")
    endpoints = pairs.selectExpr(
        "struct(left.id, left.cube_id) AS a", "struct(right.id, right.cube_id) AS b"
    )
    endpoints = materialize(endpoints, "neighbours")
    return both_ways(endpoints, "a", "b", "own", "other").selectExpr(
        "own.*", "other.id neighbour", "other.cube_id other_id"
    )


def _find_boundary_points(points: DataFrame, chord: float) -> DataFrame:
    """Pair each distinct position with every other cube whose points' bounding box is closer than ``chord``."""
    points = points.withColumns(unit_vector())
    corners = (
        struct(*(agg_func(axis).alias(axis) for axis in _AXES))
        for agg_func in (F.min, F.max)
    )
    boxes = (
        points.groupBy("cube", "cube_id")
        .agg(*corners)
        .toDF("cube", "cube_id", "low", "high")
    )
    boxes = boxes.selectExpr("cube", "struct(cube_id, low, high) AS box")
    offsets = ", ".join(f"array{offset}" for offset in _CUBE_OFFSETS)
    adjacent = (
        boxes.selectExpr("*", f"explode(array({offsets})) AS step")
        .selectExpr(
            "box",
            "struct(cube.x + step[0] AS x, cube.y + step[1] AS y, cube.z + step[2] AS z) AS cube",
        )
        .join(boxes.toDF("cube", "next_box"), "cube")
    )
    neighbour_boxes = both_ways(adjacent, "box", "next_box", "own", "other").select(
        "own.cube_id", "other"
    )
    boundary_points = (
        skew_join(
            points.select("cube_id", *_AXES).distinct(), neighbour_boxes, "cube_id"
        )
        .filter(
            _squared_length("greatest(other.low.{0} - {0}, {0} - other.high.{0}, 0)")
            < chord**2
        )
        .withColumn(
            "to_middle", _squared_length("{0} - (other.low.{0} + other.high.{0}) / 2")
        )
        .selectExpr("cube_id", "other.cube_id AS other_id", *_AXES, "to_middle")
    )
    return materialize(boundary_points, "facing-points")


def _link_dense_cubes(boundary_points: DataFrame, chord: float) -> DataFrame:
    """Return the pairs of dense cubes connected by at least one pair of neighbouring points.

    Probing with each cube's point closest to the centre of the other's bounding box resolves nearly every link. Only
    the unresolved cube pairs compare all their boundary points.
    """
    swapped_cols = (
        "other_id AS cube_id",
        "cube_id AS other_id",
        "struct(x, y, z) AS partner",
    )
    is_close = _squared_length("{0} - partner.{0}") < chord**2
    probes = (
        boundary_points.selectExpr(*swapped_cols, "to_middle")
        .groupBy(*_LINK_KEYS)
        .agg(expr("min_by(partner, to_middle) partner"))
    )
    links = materialize(
        skew_join(boundary_points, probes, *_LINK_KEYS)
        .filter(is_close)
        .select(*_LINK_KEYS)
        .distinct(),
        "cube-links",
    )
    unresolved, num_unresolved = materialize_with_count(
        skew_join(boundary_points, links, *_LINK_KEYS, how="left_anti"), "facing-points"
    )
    if not num_unresolved:
        return links
    fallback_matches = tiled_join(
        unresolved, unresolved.selectExpr(*swapped_cols), _LINK_KEYS, is_close
    )
    return links.unionByName(fallback_matches.select(*_LINK_KEYS).distinct())


def _assign_cube_clusters(core: DataFrame, links: DataFrame) -> DataFrame:
    """Assign a ``cluster_id`` to each cube with a core point, using its lowest core id as its graph node id."""
    nodes = core.groupBy("cube_id").agg(F.min("id").alias("node"))
    edges = links.join(nodes.toDF("cube_id", "source"), "cube_id").join(
        nodes.toDF("other_id", "target"), "other_id"
    )
    components = connected_components(
        union_all(edges, nodes.selectExpr("node AS source", "node AS target"))
    )
    return nodes.join(components, "node").selectExpr(
        "cube_id", "component AS cluster_id"
    )


def _squared_length(component_template: str) -> Column:
    """Return a vector's squared length, given a SQL template for its components with ``{0}`` as the axis."""
    return expr(
        " + ".join(f"pow({component_template.format(axis)}, 2)" for axis in _AXES)
    )
