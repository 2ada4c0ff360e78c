"""Learned partitions of a vector space, fitted on a bounded sample.

The sample's neighbour graph is cut into parts of equal size with few edges between
them, by halving it again and again.  A softmax classifier then learns in which parts
a vector's neighbours lie, and so ranks the parts for any vector.
"""

from __future__ import annotations

import numpy as np

#: Neighbours of a vector in the graph, and rows compared with the whole sample at once.
NEIGHBOURS, ROWS = 10, 512


def unit(vectors: np.ndarray) -> np.ndarray:
    """The vectors at length 1; scaled by their largest component first, so that no square overflows."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def neighbour_graph(units: np.ndarray) -> np.ndarray:
    """Row numbers of every vector's nearest others."""
    k = min(NEIGHBOURS, len(units) - 1)
    found = []
    for start in range(0, len(units), ROWS):
        near = units[start : start + ROWS] @ units.T
        near[np.arange(len(near)), np.arange(start, start + len(near))] = -2
        found.append(np.argpartition(-near, k - 1, axis=1)[:, :k])
    return np.concatenate(found)


def halve(a: np.ndarray, b: np.ndarray, n: int, rng: np.random.Generator) -> np.ndarray:
    """Cut a graph of ``n`` nodes and edges ``a``-``b`` (each given both ways) into halves; true marks the second.

    A random value per node is averaged over neighbours until it varies slowly along
    edges, and its median makes the first cut.  Then nodes whose neighbours are
    mostly on the other side change places in pairs for as long as the cut shrinks.
    """
    degree = np.bincount(a, minlength=n)
    value = rng.standard_normal(n)
    for _ in range(60):
        value -= (value * (degree + 1)).sum() / (degree + 1).sum()
        value = (value + np.bincount(a, value[b], n)) / (degree + 1)
        value /= np.abs(value).max() or 1
    side = np.zeros(n, dtype=bool)
    side[np.argsort(value, kind="stable")[n // 2 :]] = True
    best, least = side, np.inf
    while (cut := np.count_nonzero(side[a] != side[b])) < least:
        best, least = side, cut
        gain = 2 * np.bincount(a, side[a] != side[b], n) - degree
        left, right = (np.flatnonzero(side == s) for s in (False, True))
        left, right = (x[np.argsort(-gain[x], kind="stable")] for x in (left, right))
        pairs = min(len(left), len(right))
        useful = np.count_nonzero(gain[left[:pairs]] + gain[right[:pairs]] > 0)
        swapped = (useful + 1) // 2  # neighbours that move together gain nothing
        side = side.copy()
        side[left[:swapped]], side[right[:swapped]] = True, False
    return best


def balanced_parts(graph: np.ndarray, depth: int, seed: int = 0) -> np.ndarray:
    """Number the nodes by part: 2 ** ``depth`` parts whose sizes differ by one at most per halving."""
    rng = np.random.default_rng(seed)
    n = len(graph)
    a, b = np.repeat(np.arange(n), graph.shape[1]), graph.ravel()
    a, b = np.concatenate([a, b]), np.concatenate([b, a])
    parts = np.zeros(n, dtype=np.int64)
    for _ in range(depth):
        inside = parts[a] == parts[b]
        a, b = a[inside], b[inside]
        halves = np.zeros(n, dtype=np.int64)
        for part in range(parts.max() + 1):
            nodes, edges = np.flatnonzero(parts == part), parts[a] == part
            halves[nodes] = halve(np.searchsorted(nodes, a[edges]), np.searchsorted(nodes, b[edges]), len(nodes), rng)
        parts = 2 * parts + halves
    return parts


def fit_router(units: np.ndarray, depth: int, steps: int = 300) -> np.ndarray:
    """Weights (one column per part, the last row a constant) that tell where a vector's neighbours lie."""
    n_parts = 1 << depth
    if depth == 0:
        return np.zeros((units.shape[1] + 1, 1))
    graph = neighbour_graph(units)
    parts = balanced_parts(graph, depth)
    wanted = np.zeros((len(units), n_parts))
    for column in graph.T:
        wanted[np.arange(len(units)), parts[column]] += 1
    wanted[np.arange(len(units)), parts] += 1
    wanted /= wanted.sum(axis=1, keepdims=True)
    x = np.hstack([units, np.ones((len(units), 1))])
    weights, mean, square = (np.zeros((x.shape[1], n_parts)) for _ in range(3))
    for step in range(1, steps + 1):  # Adam on the cross-entropy
        odds = np.exp(x @ weights - (x @ weights).max(axis=1, keepdims=True))
        slope = x.T @ (odds / odds.sum(axis=1, keepdims=True) - wanted) / len(x) + 1e-5 * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights -= 0.3 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-12)
    return weights


def ranked_parts(units: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Parts of every vector, the most probable first."""
    return np.argsort(-(units @ weights[:-1] + weights[-1]), axis=1, kind="stable")
