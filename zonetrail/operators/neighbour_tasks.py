"""Executor-side functions for the nearest-neighbour join, operating on Arrow batches of unit vectors."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from zonetrail.operators.box_tree import BoxTree, SiteIndex

AXES = ("_x", "_y", "_z")


def build_site_index(sites: pa.Table, leaves: int | None = None) -> SiteIndex:
    """Build a spatial index from a table of ``site_id`` and unit vectors."""
    return SiteIndex(
        sites["site_id"].to_numpy(), _to_matrix(*sites.select(AXES).columns), leaves
    )


def nearest_lists(index: SiteIndex, k: int, *axes: pa.Array) -> pa.Array:
    """Return the list of the ``k`` nearest sites for each vector, or null for a null vector."""
    points = _to_matrix(*axes)
    null_mask = np.isnan(points).any(axis=1)
    site_ids, squared_chords = index.nearest(points[~null_mask], k)
    entries = pa.StructArray.from_arrays(
        [np.sqrt(squared_chords).ravel(), site_ids.ravel()], ["chord", "site_id"]
    )
    offsets = np.concatenate([[0], np.cumsum(~null_mask)]) * site_ids.shape[1]
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), entries, mask=pa.array(null_mask)
    )


def home_tiles(outline: SiteIndex, *axes: pa.Array) -> pa.Array:
    """Return the tile that each site belongs to."""
    return pa.array(outline.tree.home_leaves(_to_matrix(*axes)))


def candidate_tiles(
    outline: SiteIndex, tiles: BoxTree, k: int, *axes: pa.Array
) -> pa.Array:
    """Return, for each vector, the list of tiles that may contain one of its ``k`` nearest sites."""
    points = _to_matrix(*axes)
    upper_bounds = (
        outline.nearest(points, k)[1][:, -1].copy()
        if outline.size >= k
        else np.full(len(points), np.inf)
    )
    point_indices, tile_ids = tiles.candidate_leaves(points, k, upper_bounds)
    offsets = np.searchsorted(point_indices, np.arange(len(points) + 1))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), tile_ids)


def make_tile_search(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Return a cogroup function that finds the ``k`` nearest sites in a tile for each position routed to it."""

    def search_tile(positions: pa.Table, sites: pa.Table) -> pa.Table:
        positions = positions.select(AXES)
        return positions.append_column(
            "nearest", nearest_lists(build_site_index(sites), k, *positions.columns)
        )

    return search_tile


def _to_matrix(*axes: pa.Array) -> np.ndarray:
    return np.column_stack([axis.to_numpy(zero_copy_only=False) for axis in axes])
