"""Exact top-k maximum inner product search, pruned with norms and SVD-rotated partial sums.

Candidates are sorted by descending norm and split into shards. Blocks of queries search these shards in rounds of
increasing size, with each query tracking its current k-th best score as a threshold. By the Cauchy-Schwarz inequality,
a query can stop early once its norm times the largest remaining candidate norm falls below that threshold.

Within a task, both sides are rotated onto the candidates' singular vectors so that the leading dimensions account for
most of the inner product. The partial sum over those dimensions plus the product of the residual norms is an upper
bound on the score. Exact integer products are computed only for pairs whose bound reaches the threshold.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, floor, forall, size, transform, when

from zonetrail.llm.batches import share
from zonetrail.llm.corpus import assign_row_numbers
from zonetrail.operators.rows import sum_columns, top_per_group, union_all
from zonetrail.session import get_shuffle_partitions
from zonetrail.sinks.scratch import materialize, materialize_with_count

SHARD_ROWS = 8_192
BLOCK_ROWS = 4_096
MAX_DIMENSIONS = 4_096

_ROUND_GROWTH_FACTOR = 8
_HEAD_ENERGY_RATIO = 0.8
_CANDIDATES_PER_BATCH = 128
_COMPONENTS_PER_BATCH = 2**21
# Bounds are relaxed by this fraction of the product of the two norms, which far exceeds any rounding error.
_TOLERANCE = 1e-9
_INT64_LIMITS = np.iinfo(np.int64)
_MATCH_SCHEMA = "query_id long, vec_id long, score long"


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``, clamped to a long. Return null if any is null or non-finite."""
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    return when(is_finite, transform(vector, lambda x: floor(x.cast("double") * scale)))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    skip_own_id: bool = True,
    shard_rows: int = SHARD_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return up to ``k`` top candidates per query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and an integer ``vector``; other columns are ignored. Ties go to the smaller id. Rows
    with a null id, vector or component are dropped, and ids are deduplicated by keeping the greatest vector.
    Short vectors are zero-padded. Scores are clamped to the range of a long. The result is empty if either input
    is empty.
    """
    spark = candidates.sparkSession
    # Duplicate vectors have equal scores, so only the k + 1 smallest ids per vector can be selected.
    candidates = top_per_group(
        _select_valid_vectors(candidates), ["vector"], ["vec_id"], k + 1, "copy"
    ).drop("copy")
    candidates, candidate_count = assign_row_numbers(
        candidates, "place", desc("norm"), "vec_id"
    )
    search = share(
        spark, _ShardSearch(*_compute_svd_rotation(candidates), k, skip_own_id)
    )
    queries = materialize(_select_valid_vectors(queries), "queries")
    top_k = spark.createDataFrame([], f"{_MATCH_SCHEMA}, rank int")

    start, stop = 0, shard_rows
    while start < candidate_count:
        round_candidates = candidates.filter(col("place").between(start, stop - 1))
        max_norm = round_candidates.agg(F.max("norm")).first()[0]
        thresholds = top_k.filter(col("rank") == k).selectExpr(
            "query_id AS vec_id", "score AS floor"
        )
        can_improve = col("floor").isNull() | (
            col("norm") * max_norm * (1 + _TOLERANCE) >= col("floor")
        )
        queries = (
            queries.drop("floor").join(thresholds, "vec_id", "left").filter(can_improve)
        )
        queries, active_count = materialize_with_count(queries, "open-queries")
        if not active_count:
            break
        shard_range = (
            start // shard_rows,
            (min(stop, candidate_count) - 1) // shard_rows,
        )
        cogrouped = _pair_blocks_with_shards(
            queries,
            round_candidates,
            shard_range,
            shard_rows,
            math.ceil(active_count / block_rows),
        )
        matches = cogrouped.applyInArrow(
            lambda block, shard: search.value.run(block, shard), _MATCH_SCHEMA
        )
        matches = union_all(matches, top_k.drop("rank"))
        top_k = materialize(
            top_per_group(matches, ["query_id"], [desc("score"), "vec_id"], k, "rank"),
            "best",
        )
        start, stop = stop, stop * _ROUND_GROWTH_FACTOR
    return top_k.select("query_id", "rank", "vec_id", "score")


@dataclass(frozen=True)
class _ShardSearch:
    """Top-k search of one shard for one query block. Partial sums use the first ``head`` columns of ``axes``."""

    axes: np.ndarray
    head: int
    k: int
    skip_own_id: bool

    def run(self, block: pa.Table, shard: pa.Table) -> pa.Table:
        """Return each query's top-k matches in the shard that meet its score threshold, ``floor``."""
        queries = self._side(block)
        candidates = self._side(shard.sort_by([("norm", "descending")]))
        thresholds = (
            block["floor"].fill_null(_INT64_LIMITS.min).to_numpy().astype(float)
        )
        top_k = np.empty((3, 0), np.int64)
        for start in range(0, len(shard), _CANDIDATES_PER_BATCH):
            batch_slice = slice(start, start + _CANDIDATES_PER_BATCH)
            norm_bounds = queries.norms * candidates.norms[start]
            active_queries = np.flatnonzero(
                norm_bounds * (1 + _TOLERANCE) >= thresholds
            )
            if not len(active_queries):
                break
            upper_bounds = (
                queries.outlines[active_queries] @ candidates.outlines[batch_slice].T
            )
            relaxed_thresholds = np.where(
                thresholds > _INT64_LIMITS.min,
                thresholds - _TOLERANCE * norm_bounds,
                -np.inf,
            )
            row_idx, col_idx = np.nonzero(
                upper_bounds >= relaxed_thresholds[active_queries, None]
            )
            query_idx = active_queries[row_idx]
            candidate_idx = start + col_idx
            if self.skip_own_id:
                ids_differ = queries.ids[query_idx] != candidates.ids[candidate_idx]
                query_idx = query_idx[ids_differ]
                candidate_idx = candidate_idx[ids_differ]
            matches = [
                query_idx,
                candidates.ids[candidate_idx],
                _exact_products(queries, query_idx, candidates, candidate_idx),
            ]
            top_k = self._keep_best(
                np.concatenate([top_k, matches], axis=1), thresholds
            )
        return pa.table(
            {"query_id": queries.ids[top_k[0]], "vec_id": top_k[1], "score": top_k[2]}
        )

    def _keep_best(self, matches: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """Keep the top-k matches per query and raise ``thresholds`` in place to the k-th best scores.

        Each column of ``matches`` holds a query index, a candidate id and a score.
        """
        query_idx, candidate_ids, scores = matches
        matches = matches[:, np.lexsort([candidate_ids, ~scores, query_idx])]
        ranks = np.arange(len(query_idx)) - np.searchsorted(matches[0], matches[0])
        kth_query_idx, _, kth_scores = matches[:, ranks == self.k - 1]
        thresholds[kth_query_idx] = np.maximum(thresholds[kth_query_idx], kth_scores)
        return matches[:, (ranks < self.k) & (matches[2] >= thresholds[matches[0]])]

    def _side(self, rows: pa.Table) -> "_Side":
        vectors = _to_matrix(rows["vector"].combine_chunks(), len(self.axes))
        rotated = vectors @ self.axes
        bound_vectors = np.column_stack(
            [rotated[:, : self.head], np.linalg.norm(rotated[:, self.head :], axis=1)]
        )
        return _Side(
            rows["vec_id"].to_numpy(), rows["norm"].to_numpy(), vectors, bound_vectors
        )


@dataclass(frozen=True)
class _Side:
    """Query or candidate vectors prepared for search.

    Each row of ``outlines`` holds a vector's leading rotated components and its residual norm. The inner product of
    two such rows is an upper bound on the score of the original vectors.
    """

    ids: np.ndarray
    norms: np.ndarray
    vectors: np.ndarray
    outlines: np.ndarray


def _exact_products(
    queries: _Side, query: np.ndarray, candidates: _Side, candidate: np.ndarray
) -> np.ndarray:
    scores = np.empty(len(query), np.int64)
    batch_size = _COMPONENTS_PER_BATCH // (1 + queries.vectors.shape[1])
    for start in range(0, len(query), batch_size):
        batch_slice = slice(start, start + batch_size)
        scores[batch_slice] = np.einsum(
            "ij,ij->i",
            queries.vectors[query[batch_slice]],
            candidates.vectors[candidate[batch_slice]],
        )
    for pair_idx in np.flatnonzero(
        queries.norms[query] * candidates.norms[candidate] > _INT64_LIMITS.max / 2
    ):
        exact_score = math.sumprod(
            queries.vectors[query[pair_idx]].tolist(),
            candidates.vectors[candidate[pair_idx]].tolist(),
        )
        scores[pair_idx] = min(max(exact_score, _INT64_LIMITS.min), _INT64_LIMITS.max)
    return scores


def _select_valid_vectors(rows: DataFrame) -> DataFrame:
    return (
        rows.selectExpr(
            "bigint(vec_id) AS vec_id", "CAST(vector AS array<bigint>) AS vector"
        )
        .filter("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
        .withColumn(
            "norm",
            expr("sqrt(aggregate(vector, 0d, (total, x) -> total + double(x) * x))"),
        )
    )


def _compute_svd_rotation(candidates: DataFrame) -> tuple[np.ndarray, int]:
    """Return the candidates' right singular vectors, via their Gram matrix, and how many capture most of the energy."""
    dimensions = candidates.agg(F.max(size("vector"))).first()[0] or 1
    if dimensions > MAX_DIMENSIONS:
        raise ValueError(
            f"Vectors have {dimensions} components; at most {MAX_DIMENSIONS} are supported"
        )

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((dimensions, dimensions))
        for batch in batches:
            vectors = _to_matrix(batch["vector"], dimensions).astype(float)
            gram += vectors.T @ vectors
        yield pa.record_batch(
            {"cell": np.flatnonzero(gram), "product": gram[gram != 0]}
        )

    cells = candidates.select("vector").mapInArrow(
        compute_partial_gram, "cell long, product double"
    )
    cells = cells.groupBy("cell").agg(*sum_columns("product")).toArrow()
    gram = np.zeros((dimensions, dimensions))
    gram.flat[cells["cell"].to_numpy()] = cells["product"].to_numpy()
    axes, energies, _ = np.linalg.svd(gram, hermitian=True)
    return (
        axes,
        int(np.searchsorted(np.cumsum(energies), _HEAD_ENERGY_RATIO * energies.sum()))
        + 1,
    )


def _pair_blocks_with_shards(
    queries: DataFrame,
    candidates: DataFrame,
    shard_range: tuple[int, int],
    shard_rows: int,
    block_count: int,
):
    """Cogroup every query block with every candidate shard in the inclusive ``shard_range``."""
    replicated = (
        queries.selectExpr(
            "*",
            f"pmod(xxhash64(vec_id), {block_count}) AS block",
            f"explode(sequence({shard_range[0]}L, {shard_range[1]}L)) AS shard",
        ),
        candidates.selectExpr(
            "*",
            f"explode(sequence(0L, {block_count - 1}L)) AS block",
            f"place DIV {shard_rows} AS shard",
        ),
    )
    # Fix the partition count so that AQE does not coalesce small but compute-heavy partitions.
    num_partitions = get_shuffle_partitions(queries.sparkSession)
    left, right = (
        df.repartition(num_partitions, "block", "shard").groupBy("block", "shard")
        for df in replicated
    )
    return left.cogroup(right)


def _to_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Stack the vectors as matrix rows, zero-padded or truncated to ``dimensions``."""
    sizes = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), max(dimensions, sizes.max(initial=0))), np.int64)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :dimensions]
