"""Test the pruned top-k inner product search against brute-force scoring of all pairs."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import col

from tests.llm.support import run_sql, with_colliding_columns
from tests.support.compare import assert_same_rows
from zonetrail.llm import inner_products
from zonetrail.llm.inner_products import quantize, top_inner_products
from zonetrail.llm.queries import nearest_embeddings

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries, candidates, k) -> list[tuple]:
    rows = []
    for query_id, query in queries:
        scores = [
            (sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        top_k = sorted(
            (-min(max(score, -(2**63)), 2**63 - 1), vec_id) for score, vec_id in scores
        )[:k]
        rows += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(top_k, 1)
        ]
    return rows


def random_skewed_vectors(count: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    directions = rng.normal(size=(count, 3)) @ rng.normal(size=(3, 12))
    return (directions * rng.lognormal(2, 1, (count, 1))).astype(int)


def test_query_matches_reference_sql(spark, large_dir):
    assert_same_rows(
        nearest_embeddings(spark, large_dir),
        run_sql(large_dir, "nearest_embeddings", "embeddings"),
    )


def test_matches_brute_force_across_rounds_shards_and_blocks_with_duplicates(spark):
    vectors = random_skewed_vectors(1_000).tolist()
    candidates = list(enumerate([[0] * 12, *vectors, *[max(vectors)] * 500]))
    queries = candidates[::50]
    candidates_df = spark.createDataFrame(candidates, VECTOR_SCHEMA)
    result_df = top_inner_products(
        spark.createDataFrame(queries, VECTOR_SCHEMA),
        candidates_df,
        k=7,
        shard_rows=40,
        block_rows=8,
    )
    assert_same_rows(result_df, brute_force_top_k(queries, candidates, 7))


def test_most_pairs_are_pruned_before_exact_scoring(monkeypatch):
    vectors = random_skewed_vectors(5_000)
    exact_products = inner_products._exact_products
    scored = []
    monkeypatch.setattr(
        inner_products,
        "_exact_products",
        lambda *args: scored.extend(args[1]) or exact_products(*args),
    )
    shard = pa.table(
        {
            "vec_id": range(5_000),
            "vector": vectors.tolist(),
            "norm": np.linalg.norm(vectors, axis=1),
        }
    )
    query_block = shard[:50].append_column("floor", pa.nulls(50, pa.int64()))
    search = inner_products._ShardSearch(
        np.linalg.svd(vectors, full_matrices=False).Vh.T, head=3, k=5, skip_own_id=True
    )
    assert len(search.run(query_block, shard)) == 250
    assert len(scored) < 0.05 * 50 * 5_000


def test_edge_case_rows(spark):
    valid_rows = [
        (1, [1, 2]),
        (2, [2, 1]),
        (3, [3]),
        (4, []),
        (5, [-4, -4, 9]),
        (6, [2**62, 2**62]),
        (7, [2**53 + 1, 0]),
    ]
    ignored_rows = [(None, [9, 9]), (8, None), (9, [9, None]), (1, [1, 2]), (2, [0, 0])]
    vectors_df = with_colliding_columns(
        spark.createDataFrame(valid_rows + ignored_rows, VECTOR_SCHEMA),
        "norm",
        "score",
        "rank",
    )
    assert_same_rows(
        top_inner_products(vectors_df, vectors_df),
        brute_force_top_k(valid_rows, valid_rows, 10),
    )


def test_quantize_returns_null_for_non_finite_vectors(spark):
    embeddings = [[0.5, -0.0001], [math.nan], [1.0, -math.inf], [None], None, []]
    quantized_df = spark.createDataFrame(
        zip(embeddings), "embedding array<float>"
    ).select(quantize(col("embedding"), 1024))
    assert [row[0] for row in quantized_df.collect()] == [
        [512, -1],
        None,
        None,
        None,
        None,
        [],
    ]


def test_empty_inputs(spark):
    empty_df = spark.createDataFrame([], VECTOR_SCHEMA)
    single_row_df = spark.createDataFrame([(1, [1])], VECTOR_SCHEMA)
    assert (
        top_inner_products(single_row_df, empty_df).collect()
        == top_inner_products(empty_df, single_row_df).collect()
        == []
    )
