"""Exact k-nearest-neighbour join with no limit on distance or on the number of sites.

If the site count is small enough, the sites are broadcast and the input rows are not shuffled. Otherwise the sites
are partitioned into tiles of roughly equal size at the medians of a bounded sample, and each position is routed to
the tiles that may contain one of its nearest sites. The k-th nearest sampled site bounds the search distance, which
keeps the number of candidate tiles low in both dense and sparse regions. Sampling never affects the result.
"""

from collections.abc import Callable

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    ceil,
    count,
    expr,
    lit,
    pmod,
    xxhash64,
)

from zonetrail.functions.geo import unit_vector
from zonetrail.operators import box_tree, neighbour_tasks
from zonetrail.operators.box_tree import BoxTree, SiteIndex, next_power_of_two
from zonetrail.operators.neighbour_tasks import AXES
from zonetrail.operators.rows import skew_join, top_per_group
from zonetrail.session import get_shuffle_partitions
from zonetrail.sinks.scratch import materialize, materialize_with_count

MAX_BROADCAST_SITES = 200_000
TILE_ROWS = 100_000

_MAX_TILES = 65_536
_MIN_TILE_ROWS = 256
_SAMPLES_PER_TILE = 64
_NEAREST_TYPE = "array<struct<chord: double, site_id: bigint>>"

# Pickle the task modules by value, so executors need NumPy and Arrow but not this package.
cloudpickle.register_pickle_by_value(box_tree)
cloudpickle.register_pickle_by_value(neighbour_tasks)


def with_nearest_sites(
    rows: DataFrame,
    sites: DataFrame,
    k: int,
    lat: str = "lat",
    lon: str = "lon",
    *,
    broadcast_limit: int = MAX_BROADCAST_SITES,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Add ``nearest``: the ``chord`` and ``site_id`` of each row's ``k`` nearest sites, sorted by distance, then id.

    ``sites`` has ``site_id``, ``lat`` and ``lon``. The list is null if the row has no position or there are no sites.
    """
    # Among sites with identical coordinates, only the k lowest ids can appear in a result.
    eligible = top_per_group(
        sites, ["lat", "lon"], ["site_id"], k, "_rank"
    ).withColumns(unit_vector(prefix="_"))
    sites, site_count = materialize_with_count(
        eligible.select("site_id", *AXES), "sites"
    )
    if not site_count:
        return rows.withColumn("nearest", lit(None).cast(_NEAREST_TYPE))

    queries = rows.withColumns(unit_vector(lat, lon, prefix="_"))
    if site_count <= broadcast_limit:
        index = neighbour_tasks.build_site_index(sites.toArrow())
        result = queries.withColumn(
            "nearest",
            _apply_arrow_udf(neighbour_tasks.nearest_lists, _NEAREST_TYPE, index, k),
        )
    else:
        positions = queries.select(*AXES).dropna().distinct()
        result = skew_join(
            queries,
            _search_tiles(positions, sites, site_count, k, tile_rows),
            *AXES,
            how="left",
        )
    return result.select(*rows.columns, "nearest")


def _search_tiles(
    positions: DataFrame, sites: DataFrame, site_count: int, k: int, tile_rows: int
) -> DataFrame:
    """Partition the sites into tiles and return the ``nearest`` list for each distinct position."""
    partition_count = get_shuffle_partitions(sites.sparkSession)
    target_tile_count = max(
        site_count / tile_rows, min(partition_count, site_count / _MIN_TILE_ROWS)
    )
    tile_count = min(next_power_of_two(target_tile_count), _MAX_TILES)
    sample_size = tile_count * _SAMPLES_PER_TILE
    sample = sites.sample(min(1.0, sample_size / site_count), seed=0).limit(
        2 * sample_size
    )
    sample_index = neighbour_tasks.build_site_index(sample.toArrow(), leaves=tile_count)

    tiled = materialize(
        sites.withColumn(
            "tile", _apply_arrow_udf(neighbour_tasks.home_tiles, "bigint", sample_index)
        ),
        "tiles",
    )
    tiles = _apply_arrow_udf(
        neighbour_tasks.candidate_tiles,
        "array<bigint>",
        sample_index,
        _build_tile_box_tree(tiled, tile_count),
        k,
    )
    routed = materialize(
        positions.withColumn("tiles", tiles).selectExpr(
            *AXES, "explode(tiles) AS tile"
        ),
        "routes",
    )

    # Salt hot tiles so that several tasks search them, each with its own copy of the sites.
    # The shard counts have one row per tile, so they are safe to broadcast.
    shard_counts = broadcast(
        routed.groupBy("tile").agg(ceil(count("*") / tile_rows).alias("shards"))
    )
    queries = routed.join(shard_counts, "tile").withColumn(
        "shard", pmod(xxhash64(*AXES), "shards")
    )
    site_replicas = tiled.join(shard_counts, "tile").selectExpr(
        "*", "explode(sequence(0, shards - 1)) AS shard"
    )
    keys = ("tile", "shard")
    queries, site_replicas = (
        df.drop("shards").repartition(partition_count, *keys).groupBy(*keys)
        for df in (queries, site_replicas)
    )

    schema = ", ".join(
        [*(f"{axis} double" for axis in AXES), f"nearest {_NEAREST_TYPE}"]
    )
    per_tile = queries.cogroup(site_replicas).applyInArrow(
        neighbour_tasks.make_tile_search(k), schema
    )
    return per_tile.groupBy(*AXES).agg(
        expr(f"slice(sort_array(flatten(collect_list(nearest))), 1, {k}) AS nearest")
    )


def _build_tile_box_tree(tiled_sites: DataFrame, tile_count: int) -> BoxTree:
    """Build a tree from each tile's exact bounding box and site count. Collects at most ``_MAX_TILES`` rows."""
    extents = tiled_sites.groupBy("tile").agg(
        array(*map(F.min, AXES)).alias("low"),
        array(*map(F.max, AXES)).alias("high"),
        count("*").alias("size"),
    )
    low = np.full((tile_count, 3), np.inf)
    high = np.full((tile_count, 3), -np.inf)
    size = np.zeros(tile_count, int)
    for extent in extents.collect():
        low[extent.tile], high[extent.tile], size[extent.tile] = (
            extent.low,
            extent.high,
            extent.size,
        )
    return BoxTree(low, high, size)


def _apply_arrow_udf(
    func: Callable, return_type: str, *args: SiteIndex | BoxTree | int
) -> Column:
    """Call ``func(*args, x, y, z)`` on Arrow batches. Spark broadcasts the arguments if they are large."""
    return arrow_udf(lambda x, y, z: func(*args, x, y, z), return_type)(*AXES)
