"""Iterative graph algorithms on an edge table with ``source`` and ``target`` columns.

Intermediate states are written to the shared checkpoint directory. Incoming messages are combined by partial
aggregation, so the incoming edges of a high-degree node are never shuffled to a single task.
"""

from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, count, expr, lit

from zonetrail.operators.rows import both_ways, skew_join, sum_columns, union_all
from zonetrail.sinks.scratch import materialize, materialize_with_count

MAX_TARGETS_PER_ROW = 10_000

_STEPS_PER_CHECKPOINT = 5
_STEPS_PER_ITERATE = 2
_ITERATES_PER_EXTRAPOLATION = 5
_MAX_EXTRAPOLATIONS = 40


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component`` (the lowest node id in that component) and ``component_size``.

    Edges are treated as undirected, and a self-loop only adds its node to the result. Each iteration contracts every
    node into a low-hash node at most two hops away. This removes a steady fraction of the nodes, so even long chains
    converge quickly (based on Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    edges, edge_count = materialize_with_count(_to_undirected(edges), "edges")
    merges = []
    while edge_count or not merges:
        merges.append(materialize(_select_leaders(edges, seed=len(merges)), "leaders"))
        for key in ("source", "target"):
            edges = (
                skew_join(edges, merges[-1].toDF(key, "leader"), key)
                .drop(key)
                .withColumnRenamed("leader", key)
            )
        edges, edge_count = materialize_with_count(
            _to_undirected(edges.filter("source != target")), "edges"
        )

    roots = merges.pop()
    for leaders in reversed(merges):
        resolved = skew_join(
            leaders, roots.toDF("leader", "root"), "leader", how="left"
        )
        roots = resolved.select("node", coalesce("root", "leader").alias("leader"))
    roots = materialize(roots, "roots")
    components = roots.groupBy("leader").agg(
        F.min("node").alias("component"), count("*").alias("component_size")
    )
    return skew_join(roots, components, "leader").drop("leader")


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Return each ``node`` with its PageRank ``score``, normalized to a mean of 1 and accurate to ``tolerance``.

    ``edges`` must be distinct and have no self-loops. The score of a dangling node is redistributed like a restart.
    This only rescales the solution, so it is omitted from the iteration and corrected by the final normalization.

    Every few iterates are combined with weights that minimize the residual (reduced rank extrapolation), which
    roughly halves the number of steps. A residual of at most e times the restart probability at every node guarantees
    that every score is within e of its limit. The mean residual likewise bounds the error added by normalization.
    """
    adjacency = _AdjacencyLists(edges)
    restart_prob = 1 - damping
    message_sql = (
        f"if(target = node, {restart_prob}d, {damping}d * score / degree) AS score"
    )

    def update_scores(scores: DataFrame) -> DataFrame:
        for _ in range(_STEPS_PER_ITERATE):
            scores = (
                adjacency.send(scores, message_sql)
                .groupBy("node")
                .agg(_max_parts(), *sum_columns("score"))
            )
        return materialize(scores, "scores")

    scores = adjacency.nodes.withColumn("score", lit(1.0))
    for _ in range(_MAX_EXTRAPOLATIONS):
        iterates = [scores]
        for _ in range(_ITERATES_PER_EXTRAPOLATION):
            iterates.append(update_scores(iterates[-1]))
        scores = _extrapolate(iterates)
        max_residual, mean_residual, mean = scores.selectExpr(
            "max(abs(change))", "avg(abs(change))", "avg(score)"
        ).first()
        if mean is None or max_residual + (1 + tolerance) * mean_residual / abs(
            mean
        ) <= restart_prob * tolerance * (1 - tolerance):
            return scores.select("node", (col("score") / mean).alias("score"))
    raise ArithmeticError(f"PageRank did not come within {tolerance} of its limit")


def propagate_labels(edges: DataFrame, steps: int) -> DataFrame:
    """Return each ``node`` with its ``label`` after synchronous label propagation.

    ``edges`` must be distinct and have no self-loops. Labels are initialized to the node id. In each step, a node
    takes the most frequent label among itself and its in-neighbours. Ties go to the lowest label.
    """
    adjacency = _AdjacencyLists(edges)
    state = adjacency.nodes.withColumn("label", col("node"))
    for step in range(1, steps + 1):
        votes = (
            adjacency.send(state, "label")
            .groupBy("node", "label")
            .agg(_max_parts(), expr("count(*) AS count"))
        )
        state = votes.groupBy("node").agg(_max_parts(), _most_frequent_label())
        if step % _STEPS_PER_CHECKPOINT == 0 or step == steps:
            state = materialize(state, "labels")
    return state.select("node", "label")


def spread_labels(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return each ``node`` reachable from ``seeds`` (``node``, ``label``) with its ``label`` and distance in ``hops``.

    Runs a multi-source breadth-first search. ``edges`` must be distinct and symmetric. A node takes the most frequent
    label among its neighbours one hop closer to the seeds. Ties go to the lowest label.
    """
    frontier, frontier_size = materialize_with_count(
        seeds.select("node", "label", lit(0).alias("hops")), "wave"
    )
    edges = materialize(
        skew_join(
            edges, frontier.selectExpr("node AS target"), "target", how="left_anti"
        ),
        "open-edges",
    )
    frontiers = [frontier]
    while frontier_size:
        messages = skew_join(
            edges, frontier.withColumnRenamed("node", "source"), "source"
        ).selectExpr("target AS node", "label")
        labelled = (
            messages.groupBy("node", "label")
            .count()
            .groupBy("node")
            .agg(_most_frequent_label())
        )
        # Edges are symmetric, so any visited neighbour is in the current or the previous frontier.
        unvisited = labelled.join(union_all(*frontiers[-2:]), "node", "left_anti")
        frontier, frontier_size = materialize_with_count(
            unvisited.withColumn("hops", lit(len(frontiers))), "wave"
        )
        frontiers.append(frontier)
    return union_all(*frontiers)


class _AdjacencyLists:
    """Size-bounded lists of outgoing edges. High-degree nodes are split into ``parts`` with separate join keys."""

    def __init__(self, edges: DataFrame):
        edges = materialize(edges.selectExpr("source AS node", "target"), "edges")
        nodes = (
            edges.selectExpr("posexplode(array(node, target)) AS (_end, node)")
            .groupBy("node")
            .agg(expr("count_if(_end = 0) AS degree"))
            .selectExpr("*", f"degree DIV {MAX_TARGETS_PER_ROW} + 1 AS parts")
        )
        adjacency = (
            union_all(
                skew_join(edges, nodes, "node"), nodes.selectExpr("*", "node AS target")
            )
            .groupBy(
                "node",
                "degree",
                "parts",
                expr("pmod(xxhash64(target), parts) AS _part"),
            )
            .agg(collect_list("target").alias("_targets"))
        )
        self._lists = materialize(adjacency, "fanout")
        self.nodes = self._lists.filter("array_contains(_targets, node)").select(
            "node", "parts"
        )

    def send(self, state: DataFrame, message_sql: str) -> DataFrame:
        """Emit a message row from each node to each of its targets and to itself, keyed by the receiving ``node``.

        ``message_sql`` can reference the sender's state, its ``degree`` and the ``target``. ``parts`` is set only on
        the message that a node sends to itself.
        """
        return (
            state.selectExpr("*", "explode(sequence(0, parts - 1)) AS _part")
            .join(self._lists.drop("parts"), ["node", "_part"])
            .selectExpr("*", "explode(_targets) AS target")
            .selectExpr(
                "target AS node", "if(target = node, parts, NULL) AS parts", message_sql
            )
        )


def _max_parts() -> Column:
    return expr("max(parts) AS parts")


def _to_undirected(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "least(source, target) AS source", "greatest(source, target) AS target"
    ).distinct()


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to a ``leader``: its min-hash neighbour or that neighbour's choice, whichever hashes lower."""
    neighbours = both_ways(edges, "source", "target", "node", "neighbour")
    # Rank self-loops last so that they never prevent a node from merging with its other neighbours.
    priority_sql = f"if(node = neighbour, {2**63 - 1}, xxhash64(neighbour, {seed}))"
    choices = neighbours.groupBy("node").agg(
        expr(f"min_by(neighbour, {priority_sql}) AS choice")
    )
    leader_sql = f"if(xxhash64(choice, {seed}) < xxhash64(next_choice, {seed}), choice, next_choice) AS leader"
    return skew_join(
        choices, choices.toDF("choice", "next_choice"), "choice"
    ).selectExpr("node", leader_sql)


def _most_frequent_label() -> Column:
    return expr("min(struct(-count, label)).label AS label")


def _extrapolate(iterates: list[DataFrame]) -> DataFrame:
    """Combine consecutive iterates to minimize the residual. Return the ``score`` and its residual as ``change``."""
    stacked = union_all(
        *(scores.selectExpr("*", f"{i} AS number") for i, scores in enumerate(iterates))
    )
    score_cols = [f"score_{i}" for i in range(len(iterates))]
    pivot_exprs = (
        expr(f"max(score) FILTER (WHERE number = {i}) AS {name}")
        for i, name in enumerate(score_cols)
    )
    pivoted = materialize(
        stacked.groupBy("node", "parts").agg(*pivot_exprs), "iterates"
    )

    residuals = [
        f"({current} - {previous})" for previous, current in pairwise(score_cols)
    ]
    gram_matrix = pivoted.selectExpr(
        *(f"coalesce(sum({a} * {b}), 0)" for a in residuals for b in residuals)
    ).first()
    gram_matrix = np.reshape(gram_matrix, (len(residuals), len(residuals)))
    ridge = np.eye(len(residuals)) * (np.trace(gram_matrix) * 1e-14 or 1)
    weights = np.linalg.solve(gram_matrix + ridge, np.ones(len(residuals)))

    def weighted_sum(terms: list[str]) -> str:
        return " + ".join(
            f"{weight}d * {term}"
            for weight, term in zip(weights / weights.sum(), terms)
        )

    return pivoted.selectExpr(
        "node",
        "parts",
        f"{weighted_sum(score_cols[1:])} AS score",
        f"{weighted_sum(residuals)} AS change",
    )
