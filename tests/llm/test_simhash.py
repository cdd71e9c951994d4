"""Test SimHash grouping against brute-force fingerprints and Hamming distances."""

import random
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_and_check_columns,
    make_documents_df,
    random_text,
    read_document_texts,
    with_colliding_columns,
)
from zonetrail.llm.queries import simhash_groups
from zonetrail.llm.simhash import (
    drop_near_duplicates,
    build_hamming_edges,
    near_duplicate_groups,
)
from zonetrail.operators.graph import connected_components


def reference_fingerprint(text) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [f"{xxhash.xxh64_intdigest(shingle, 42):064b}" for shingle in shingles]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes)), 2
    )


def reference_components(nodes, edges) -> dict:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def reference_groups(fingerprints, max_distance=4) -> dict:
    pairs = combinations(set(fingerprints), 2)
    return reference_components(
        fingerprints,
        ((a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance),
    )


def expected_rows(rows) -> Counter:
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    groups = reference_groups([fingerprint for _, fingerprint in fingerprints])
    members = {
        group: [doc_id for doc_id, fingerprint in fingerprints if fingerprint in group]
        for group in groups.values()
    }
    group_stats = {
        group: (min(set(ids) - {None}, default=None), len(ids))
        for group, ids in members.items()
    }
    return Counter(
        (doc_id, fingerprint, *group_stats[groups[fingerprint]])
        for doc_id, fingerprint in fingerprints
    )


def test_query_matches_brute_force(spark, small_dir):
    rows = simhash_groups(spark, small_dir).collect()
    assert all(row.fingerprint == f"{int(row.fingerprint, 16):016x}" for row in rows)
    assert Counter(
        (row[0], int(row[1], 16), *row[2:]) for row in rows
    ) == expected_rows(read_document_texts(small_dir))


def test_handles_edge_case_rows(spark):
    docs_df = with_colliding_columns(
        make_documents_df(spark, EDGE_CASE_ROWS), "fingerprint", "component_id"
    )
    rows = collect_and_check_columns(near_duplicate_groups(docs_df))
    actual = [
        (
            row["doc_id"],
            row["fingerprint"] % 2**64,
            row["component_id"],
            row["component_size"],
        )
        for row in rows
    ]
    assert Counter(actual) == expected_rows(EDGE_CASE_ROWS)


@pytest.mark.parametrize(("distance", "bucket_rows"), [(4, 64), (2, 2_048)])
def test_splitting_skewed_buckets_preserves_components(spark, distance, bucket_rows):
    rng = random.Random(1)
    sparse_fingerprints = {
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        for _ in range(700)
    }
    fingerprints = [
        bits - 2**63
        for bits in sparse_fingerprints | {rng.getrandbits(64) for _ in range(200)}
    ]
    edges = build_hamming_edges(
        spark.createDataFrame(zip(fingerprints), "fingerprint long"),
        distance,
        bucket_rows,
    ).collect()
    assert reference_components(fingerprints, edges) == reference_groups(
        fingerprints, distance
    )


def test_large_near_duplicate_group_has_bounded_edge_count(spark):
    """The input has every 14-bit pattern, so 12 million pairs are within the Hamming distance threshold."""
    edges_df = build_hamming_edges(spark.range(2**14).toDF("fingerprint")).distinct()
    assert edges_df.count() < 30 * 2**14
    assert connected_components(edges_df).select(
        "component", "component_size"
    ).distinct().collect() == [(0, 2**14)]


def test_deduplication_keeps_one_row_per_group(spark):
    original = random_text(1, 3_000)
    other = random_text(2, 40)
    rows = [
        (7, original),
        (3, original + " more"),
        (9, original.upper()),
        (4, other),
        (4, other),
        (None, random_text(3, 9)),
    ]
    deduplicated = collect_and_check_columns(
        drop_near_duplicates(
            with_colliding_columns(
                make_documents_df(spark, [*rows, (12, ""), (11, None)])
            )
        )
    )
    assert Counter(row["doc_id"] for row in deduplicated) == Counter([3, 4, None, 11])


def test_handles_empty_input(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).collect() == []
