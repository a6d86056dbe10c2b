"""A flat neighbour graph of unit vectors in memory: robust pruning and range search.

All steps treat many vectors at once. Graphs are arrays with a row of neighbours per vector, filled up
with the number of vectors, which stands for none.
"""

from __future__ import annotations

import numpy as np

from reelcast.llm.pretokens import gather

DEGREE = 24
BEAM = 32
SLACK = 1.2
STARTS = 64
# A search goes on from vectors that miss the range by this much, which bridge gaps in the graph.
MARGIN = 0.02
ROWS_AT_ONCE = 256


def medoids(vectors: np.ndarray, seed: int = 0) -> np.ndarray:
    """Starting points of searches: the central vectors of up to ``STARTS`` groups around random ones."""
    pivots = np.random.default_rng(seed).choice(len(vectors), min(STARTS, len(vectors)), replace=False)
    group = (vectors @ vectors[pivots].T).argmax(axis=1)
    means = np.zeros((len(pivots), vectors.shape[1]), vectors.dtype)
    np.add.at(means, group, vectors)
    central = np.einsum("ij,ij->i", vectors, means[group])
    order = np.lexsort((-central, group))
    return order[np.unique(group[order], return_index=True)[1]]


def greedy_search(vectors: np.ndarray, graph: np.ndarray, starts: np.ndarray,
                  queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Walk towards each query, always from the best vector not yet left, keeping the best ``BEAM``.

    Returns their numbers and a table of the vectors seen by each query.
    """
    n, rows = len(vectors), np.arange(len(queries))
    seen = np.zeros((len(queries), n + 1), bool)
    seen[:, starts] = seen[:, n] = True
    found = np.full((len(queries), BEAM), n)
    close = np.full((len(queries), BEAM), -3.0, vectors.dtype)
    left = np.ones((len(queries), BEAM), bool)
    first = queries @ vectors[starts].T
    best, k = np.argsort(-first, axis=1)[:, :BEAM], min(BEAM, len(starts))
    found[:, :k], close[:, :k], left[:, :k] = starts[best], np.take_along_axis(first, best, axis=1), False
    while len(rows := np.flatnonzero(~left.all(axis=1))):
        pick = np.where(left[rows], -3, close[rows]).argmax(axis=1)
        left[rows, pick] = True
        near = graph[found[rows, pick]]
        new = ~seen[rows[:, None], near]
        seen[rows[:, None], near] = True
        own = np.full(near.shape, -3.0, vectors.dtype)
        which, _ = np.nonzero(new)
        own[new] = np.einsum("ij,ij->i", vectors[near[new]], queries[rows[which]])
        everything = np.concatenate([close[rows], own], axis=1)
        best = np.argpartition(-everything, BEAM - 1, axis=1)[:, :BEAM]
        found[rows] = np.take_along_axis(np.concatenate([found[rows], np.where(new, near, n)], axis=1), best, axis=1)
        left[rows] = np.take_along_axis(np.concatenate([left[rows], ~new], axis=1), best, axis=1)
        close[rows] = np.take_along_axis(everything, best, axis=1)
    return found, seen


def pruned(vectors: np.ndarray, own: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Choose neighbours for the vectors ``own``: the nearest first, dropping those that it makes redundant.

    A candidate is redundant when it is nearer to a chosen neighbour, by the factor ``SLACK``, than to
    the vector itself.
    """
    n = len(vectors)
    candidates = np.sort(candidates, axis=1)
    candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = n
    candidates[candidates == own[:, None]] = n
    points = np.concatenate([vectors, np.zeros((1, vectors.shape[1]), vectors.dtype)])[candidates]
    far = np.where(candidates == n, np.inf, 2 - 2 * np.einsum("ijk,ik->ij", points, vectors[own]))
    between = 2 - 2 * np.matmul(points, points.transpose(0, 2, 1))
    rows, chosen, open_ = np.arange(len(own)), np.full((len(own), DEGREE), n), far.copy()
    for place in range(DEGREE):
        pick = open_.argmin(axis=1)
        good = np.isfinite(open_[rows, pick])
        if not good.any():
            break
        chosen[good, place] = candidates[good, pick[good]]
        open_[rows, pick] = np.inf
        open_[SLACK**2 * between[rows, pick] <= far] = np.inf
    return chosen


def build(vectors: np.ndarray, seed: int = 0) -> np.ndarray:
    """Start from random links, then search for each vector and prune what it meets, in two rounds."""
    n, random = len(vectors), np.random.default_rng(seed)
    graph = random.integers(0, n, (n, DEGREE)) if n else np.zeros((0, DEGREE), int)
    graph[graph == np.arange(n)[:, None]] = n
    starts = medoids(vectors) if n else None
    for _ in range(2):
        order = random.permutation(n)
        for at in range(0, n, ROWS_AT_ONCE):
            own = order[at:at + ROWS_AT_ONCE]
            met, _ = greedy_search(vectors, graph, starts, vectors[own])
            graph[own] = pruned(vectors, own, np.concatenate([met, graph[own]], axis=1))
            # Link back; a vector that gains many links at once keeps a random choice before pruning.
            source, target = np.repeat(own, DEGREE), graph[own].ravel()
            source, target = source[target < n], target[target < n]
            mixed = random.permutation(len(target))
            mixed = mixed[np.argsort(target[mixed], kind="stable")]
            goal, first, count = np.unique(target[mixed], return_index=True, return_counts=True)
            place = np.arange(len(mixed)) - np.repeat(first, count)
            back = np.full((len(goal), DEGREE), n)
            few = place < DEGREE
            back[np.repeat(np.arange(len(goal)), count)[few], place[few]] = source[mixed][few]
            for part in range(0, len(goal), ROWS_AT_ONCE):
                some = goal[part:part + ROWS_AT_ONCE]
                graph[some] = pruned(vectors, some, np.concatenate([graph[some], back[part:part + ROWS_AT_ONCE]], axis=1))
    return graph


def range_search(vectors: np.ndarray, graph: np.ndarray, queries: np.ndarray, least: float,
                 places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, vector) with a similarity of ``least`` or more, verified in double precision.

    A greedy search from the medoids passes the surroundings of each query. From every vector in range
    (or nearly so) the search then goes on through its neighbours until no new one is.
    ``places`` has the number of each query that is itself among the vectors, where the search starts as
    well, and the number of vectors for the others.
    """
    if not len(vectors) or not len(queries):
        return np.zeros(0, int), np.zeros(0, int)
    small, starts, pairs = vectors.astype(np.float32), medoids(vectors), []
    # Links are followed both ways, since pruning can leave a vector that no other one names.
    source, target = np.nonzero(graph < len(vectors))[0], graph[graph < len(vectors)]
    both = np.unique(np.concatenate([source * len(vectors) + target, target * len(vectors) + source]))
    counts, linked = np.bincount(both // len(vectors), minlength=len(vectors)), both % len(vectors)
    offsets = np.cumsum(counts) - counts
    for at in range(0, len(queries), ROWS_AT_ONCE):
        some = queries[at:at + ROWS_AT_ONCE]
        _, seen = greedy_search(small, graph, starts, some.astype(np.float32))
        own = places[at:at + ROWS_AT_ONCE]
        seen[np.arange(len(own)), own] = True
        row, node = np.nonzero(seen[:, :-1])
        while len(row):
            close = np.einsum("ij,ij->i", vectors[node], some[row])
            pairs.append((row[close >= least] + at, node[close >= least]))
            row, node = row[close >= least - MARGIN], node[close >= least - MARGIN]
            row, node = np.repeat(row, counts[node]), linked[gather(offsets[node], counts[node])]
            new = ~seen[row, node]
            key = np.unique(row[new] * (len(vectors) + 1) + node[new])
            row, node = np.divmod(key, len(vectors) + 1)
            seen[row, node] = True
    return np.concatenate([p[0] for p in pairs]), np.concatenate([p[1] for p in pairs])
