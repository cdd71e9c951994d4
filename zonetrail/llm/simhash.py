"""Detect near-duplicate documents using SimHash fingerprints and pivot distance tables.

Fingerprints are deduplicated first, then their Hamming distances to a fixed set of pivots are computed. By the
triangle inequality, the difference between two fingerprints' distances to any pivot is a lower bound on their distance
to each other, so a pair is pruned when the largest difference exceeds the threshold. The remaining pairs are verified.

A pivot table prunes pairs but provides no join key, so fingerprints are also bucketed. Bucketing has no false
negatives: close fingerprints agree on at least one of ``max_distance + 1`` disjoint sets of bits. Oversized buckets
are split again on the unused bits, so no task holds a large group and the keys get longer as the corpus grows.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    sort_array,
    struct,
)

from zonetrail.llm.batches import sliced_udf, slice_by_size, values_of
from zonetrail.llm.corpus import (
    DOC_KEY,
    join_annotations,
    with_doc_key,
    select_one_per_key,
)
from zonetrail.operators.graph import connected_components
from zonetrail.operators.rows import skew_join, union_all
from zonetrail.sinks.scratch import materialize, materialize_with_count

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
BUCKET_ROWS = 4_096
NUM_PIVOTS = 32

_HASH_SEED = 42
_SHINGLES_PER_BATCH = 65_536
_TABLE_ROWS = 8_192
_PAIRS_PER_BATCH = 65_536
_INITIAL_PROBE_COUNTS = (4, 16, 64)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Add each document's ``fingerprint`` and its group's ``component_id`` and ``component_size`` (row count).

    A group is a connected component whose edges link fingerprints within Hamming distance ``max_distance``. Its id is
    the smallest document id, or null if all ids are null. Null, empty and blank texts have fingerprint zero and are
    linked like any other text. Long texts are not truncated, and duplicate rows share a group. Existing columns with
    the output names are overwritten, and empty input produces empty output.
    """
    groups = _assign_groups(docs, shingle_words, max_distance)
    return join_annotations(
        docs, groups.select(*DOC_KEY, "fingerprint", "component_id", "component_size")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unmodified row per ``near_duplicate_groups`` group, choosing the smallest id (nulls last).

    Ties on id are broken by text hash. Among rows with the same id and text, an arbitrary one is kept.
    """
    return select_one_per_key(
        docs,
        _assign_groups(docs, shingle_words, max_distance).filter(
            struct(*DOC_KEY) == col("first")
        ),
    )


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash fingerprint of ``text`` as a long.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes, including duplicates. Words are split on
    ASCII whitespace, and only A to Z are lowercased. Text with fewer than ``shingle_words`` words is a single shingle.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_fingerprint(text or b"", shingle_words)
                for text in values_of(texts)
            ],
            pa.int64(),
        )

    return sliced_udf(fingerprint_batch, "long")(text.cast("binary"))


def build_hamming_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Return (``source``, ``target``) edges with the same connected components as all close ``fingerprint`` pairs."""
    if 2**max_distance > bucket_rows:
        raise ValueError(
            f"Buckets of {bucket_rows} fingerprints cannot be split at a distance of {max_distance}"
        )
    bucket_key = ["mask", "bits"]
    num_parts = max_distance + 1
    members = (
        fingerprints.select("fingerprint")
        .distinct()
        .withColumn("masks", lit(_split_free_bits(0, num_parts)))
    )
    leaf_members = []
    while True:
        members = members.select("fingerprint", explode("masks").alias("mask"))
        members = members.selectExpr(
            "fingerprint", "bigint(mask) AS mask", "fingerprint & mask AS bits"
        )
        sizes = members.groupBy(*bucket_key).count()
        oversized, count = materialize_with_count(
            sizes.filter(col("count") > bucket_rows).drop("count"), "crowded"
        )
        leaf_members.append(
            skew_join(members, oversized, *bucket_key, how="left_anti")
            if count
            else members
        )
        if not count:
            break
        members = skew_join(
            members,
            oversized.withColumn("masks", _refine_masks(col("mask"), num_parts)),
            *bucket_key,
        )
        members = materialize(members.select("fingerprint", "masks"), "crowded-members")

    buckets = (
        union_all(*leaf_members)
        .groupBy(*bucket_key)
        .agg(sort_array(collect_list("fingerprint")).alias("members"))
    )
    find_edges = partial(_link_buckets, max_distance=max_distance)
    return (
        buckets.filter("size(members) > 1")
        .select("members")
        .mapInArrow(find_edges, "source long, target long")
    )


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    fingerprints = with_doc_key(docs).select(
        *DOC_KEY, "doc_id", fingerprint(col("text"), shingle_words).alias("fingerprint")
    )
    fingerprints = materialize(
        fingerprints.groupBy(*fingerprints.columns).count(), "fingerprints"
    )
    components = connected_components(
        build_hamming_edges(fingerprints, max_distance)
    ).selectExpr("node AS fingerprint", "component")
    members = skew_join(fingerprints, components, "fingerprint", how="left")
    members = members.withColumn("component", coalesce("component", "fingerprint"))
    groups = members.groupBy("component").agg(
        F.min("doc_id").alias("component_id"),
        F.sum("count").alias("component_size"),
        F.min(struct(*DOC_KEY)).alias("first"),
    )
    return skew_join(members, groups, "component")


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED)),
        np.uint64,
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def _split_free_bits(mask: int, num_parts: int) -> list[int]:
    """Split the unset bits of ``mask`` into ``num_parts`` disjoint sets and return ``mask`` extended by each set."""
    bits = np.int64(1) << np.arange(64)
    free_bits = bits[bits & mask == 0]
    return [
        mask | int(np.bitwise_or.reduce(free_bits[part::num_parts]))
        for part in range(num_parts)
    ]


def _refine_masks(mask: Column, num_parts: int) -> Column:
    @arrow_udf("array<long>")
    def split_masks(masks: pa.Array) -> pa.Array:
        encoded = masks.dictionary_encode()
        refined_masks = [
            _split_free_bits(value, num_parts)
            for value in encoded.dictionary.to_pylist()
        ]
        return pa.array(refined_masks, pa.list_(pa.int64())).take(encoded.indices)

    return split_masks(mask)


def _link_buckets(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield at most one edge per bucket member, regardless of how many close pairs it belongs to."""
    for batch in filter(len, batches):
        for chunk in slice_by_size(pc.list_value_length(batch["members"]), _TABLE_ROWS):
            buckets = batch["members"][chunk]
            fingerprints = buckets.flatten().to_numpy()
            roots = fingerprints[
                _find_bucket_components(
                    _PivotTable(fingerprints, max_distance),
                    buckets.value_parent_indices().to_numpy(),
                )
            ]
            yield pa.record_batch(
                {
                    "source": fingerprints[roots != fingerprints],
                    "target": roots[roots != fingerprints],
                }
            )


class _PivotTable:
    """Fingerprints and their Hamming distances to every pivot, packed eight distances per 64-bit word."""

    def __init__(self, fingerprints: np.ndarray, max_distance: int):
        self._prints = fingerprints.view(np.uint64)
        self._max_distance = max_distance
        pivots = np.random.default_rng(0).integers(
            2**64, size=NUM_PIVOTS, dtype=np.uint64
        )
        self._distances = (
            np.bitwise_count(self._prints[:, None] ^ pivots).view(np.uint64).T.copy()
        )

    def close_pairs(
        self, rows: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> np.ndarray:
        """Compare each ``rows[i]`` with ``rows[starts[i]:stops[i]]`` and return the close pairs as two index arrays."""
        pairs = []
        for chunk in slice_by_size(pa.array(stops - starts), _PAIRS_PER_BATCH):
            counts = stops[chunk] - starts[chunk]
            left = np.repeat(rows[chunk], counts)
            right = rows[
                np.arange(len(left))
                + np.repeat(stops[chunk] - np.cumsum(counts), counts)
            ]
            for distances in self._distances:
                differences = np.abs(
                    distances[left].view(np.int8) - distances[right].view(np.int8)
                )
                is_candidate = (differences > self._max_distance).view(np.uint64) == 0
                left = left[is_candidate]
                right = right[is_candidate]
            is_close = (
                np.bitwise_count(self._prints[left] ^ self._prints[right])
                <= self._max_distance
            )
            pairs.append([left[is_close], right[is_close]])
        return np.concatenate(pairs, axis=1)


def _find_bucket_components(table: _PivotTable, bucket_ids: np.ndarray) -> np.ndarray:
    """Return, for each table row, the lowest row index in its connected component within its bucket.

    Rows are compared only with rows of larger components. The first passes probe a few candidates, which merges most
    of a dense bucket, and the final pass probes all of them. The largest component never initiates a comparison.
    """
    roots = np.arange(len(bucket_ids))
    bucket_ends = np.searchsorted(bucket_ids, bucket_ids, side="right")
    for probe_count in (*_INITIAL_PROBE_COUNTS, len(bucket_ids)):
        component_sizes = np.bincount(roots)[roots]
        sorted_rows = np.lexsort([roots, component_sizes, bucket_ids])
        component_ids = np.cumsum(np.diff(roots[sorted_rows], prepend=-1) != 0)
        starts = np.searchsorted(component_ids, component_ids, side="right")
        pairs = table.close_pairs(
            sorted_rows, starts, np.minimum(starts + probe_count, bucket_ends)
        )
        roots = _find_component_roots(len(roots), *roots[pairs])[roots]
    return roots


def _find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the lowest node index in each node's connected component."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots
