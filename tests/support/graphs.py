"""Simple reference implementations of graph algorithms."""

import numpy as np


def reference_components(edges) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {}
    for a, b in edges:
        if b not in components.get(a, ()):
            merged = components.get(a, {a}) | components.get(b, {b})
            components.update(dict.fromkeys(merged, merged))
    return components


def reference_page_rank(edges) -> dict:
    """Return converged PageRank scores with a mean of 1. Dangling nodes distribute their score over all nodes."""
    nodes, indices = np.unique(np.array(list(edges)), return_inverse=True)
    sources, targets = indices.reshape(-1, 2).T
    out_degrees = np.bincount(sources, minlength=len(nodes))
    scores = np.ones(len(nodes))
    for _ in range(300):
        contributions = np.bincount(
            targets, scores[sources] / out_degrees[sources], len(nodes)
        )
        scores = 0.15 + 0.85 * (
            contributions + scores[out_degrees == 0].sum() / len(nodes)
        )
    return dict(zip(nodes.tolist(), scores))
