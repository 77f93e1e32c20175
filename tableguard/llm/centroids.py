"""In-memory part of the vector index: balanced centroids and their neighbour graph.

Inner product search is reduced to nearest-neighbour search by adding a coordinate that maps every
vector onto the unit sphere (Bachrach et al., 2014). All distances in this module are squared
Euclidean distances in that augmented space.
"""

from typing import NamedTuple

import numpy as np

_GRAPH_DEGREE = 16
_BEAM_WIDTH = 32
_ITERATIONS = 8


class CentroidGraph(NamedTuple):
    """Centroids, their adjacency lists (``neighbours``), and the vectors' scale and spread."""

    centroids: np.ndarray
    neighbours: np.ndarray
    max_norm: float
    # Lower bound on the reference distance, which avoids division by zero in distance ratios.
    floor: float
    # Rank of the list that supplies a query's reference distance; 1 is the nearest list.
    yardstick: int = 1


def fit_centroid_graph(
    sample: np.ndarray, n_lists: int, max_norm: float, reference_rank: int = 1
) -> CentroidGraph:
    """Fit ``n_lists`` balanced clusters by bisecting k-means and build a graph of the centroids."""
    points = augment_vectors(sample, max_norm)
    centroids = np.array(
        _fit_balanced_centroids(points, n_lists, np.random.default_rng(0))
    )
    for _ in range(_ITERATIONS):
        centroids, spread = _run_lloyd_step(points, centroids)
    nearest = [
        np.argsort(squared_distances(block, centroids), axis=1)[
            :, : _GRAPH_DEGREE + 1
        ].copy()
        for block in iter_blocks(centroids)
    ]
    # A ring over all centroids keeps the graph connected; power-of-two skip links keep paths short.
    skip_links = np.arange(n_lists)[:, None] + 2 ** np.arange(n_lists.bit_length())
    neighbours = np.hstack([np.vstack(nearest), skip_links % n_lists])
    reference_rank = min(reference_rank, n_lists, _BEAM_WIDTH)
    return CentroidGraph(
        centroids, neighbours, max_norm, max(spread / 2, 1e-6), reference_rank
    )


def assign_lists(
    graph: CentroidGraph, vectors: np.ndarray, max_replicas: int, closure_ratio: float
) -> np.ndarray:
    """Assign each vector to its nearest list and replicate boundary vectors; unused slots are -1.

    A replica list must be within ``closure_ratio`` times the nearest distance. It is skipped if its
    centroid is much closer to an already assigned centroid than to the vector, because queries that
    probe it would also probe the assigned list.
    """
    distances = squared_distances(
        augment_vectors(vectors, graph.max_norm), graph.centroids
    )
    rows, assignments = np.arange(len(vectors)), []
    max_distance = closure_ratio * distances.min(axis=1)
    for _ in range(min(max_replicas, len(graph.centroids))):
        best = distances.argmin(axis=1)
        distance = distances[rows, best]
        distances[rows, best] = np.inf
        for prev in assignments:
            centroid_dist = np.square(
                graph.centroids[best] - graph.centroids[prev]
            ).sum(axis=1)
            redundant = (prev >= 0) & (4 * centroid_dist < distance)
            best = np.where(redundant | (distance > max_distance), -1, best)
        assignments.append(best)
    return np.stack(assignments, axis=1)


def select_probe_lists(
    graph: CentroidGraph,
    queries: np.ndarray,
    ratio: float,
    list_sizes: np.ndarray,
    min_count: int,
) -> np.ndarray:
    """Return a mask of the lists each query probes, using a batched best-first graph search.

    Selects all lists within ``ratio`` times the reference distance, with no cap on their number,
    plus as many more as needed for their ``list_sizes`` to total at least ``min_count``.
    """
    points = augment_queries(queries)
    shape = len(points), len(graph.centroids)
    frontier = np.full(shape, np.inf, np.float32)
    visited = np.full(shape, np.inf, np.float32)
    entry_nodes = np.linspace(0, shape[1] - 1, _BEAM_WIDTH).astype(int)
    frontier[:, entry_nodes] = squared_distances(points, graph.centroids[entry_nodes])
    beam = np.full((len(points), _BEAM_WIDTH), np.inf, np.float32)
    rows = np.arange(len(points))
    n_candidates = np.zeros(len(points), np.int64)
    while len(rows):
        node = frontier[rows].argmin(axis=1)
        distance = frontier[rows, node]
        reference_dist = np.maximum(beam[rows, graph.yardstick - 1], graph.floor)
        radius = np.maximum(ratio * reference_dist, beam[rows, -1])
        active = np.isfinite(distance) & (
            (distance <= radius) | (n_candidates[rows] < min_count)
        )
        rows = rows[active]
        node = node[active]
        distance = distance[active]
        visited[rows, node], frontier[rows, node] = distance, np.inf
        n_candidates[rows] += list_sizes[node]
        beam[rows] = np.sort(np.column_stack([beam[rows], distance]), axis=1)[
            :, :_BEAM_WIDTH
        ]

        neighbour_idx = rows[:, None], graph.neighbours[node]
        row, col = np.nonzero(
            np.isinf(frontier[neighbour_idx]) & np.isinf(visited[neighbour_idx])
        )
        row, new_nodes = rows[row], neighbour_idx[1][row, col]
        frontier[row, new_nodes] = np.square(
            points[row] - graph.centroids[new_nodes]
        ).sum(axis=1)

    order = np.argsort(visited, axis=1)
    below_min_count = (
        np.cumsum(list_sizes[order], axis=1) - list_sizes[order] < min_count
    )
    selected = np.empty(shape, bool)
    np.put_along_axis(selected, order, below_min_count, axis=1)
    return selected | (compute_distance_ratios(graph, visited) <= ratio)


def compute_distance_ratios(graph: CentroidGraph, distances: np.ndarray) -> np.ndarray:
    """Divide each query's list distances by its reference distance."""
    rank = graph.yardstick - 1
    return distances / np.maximum(
        np.partition(distances, rank, axis=1)[:, [rank]], graph.floor
    )


def augment_vectors(vectors: np.ndarray, max_norm: float) -> np.ndarray:
    """Scale indexed vectors by ``max_norm`` and append a coordinate that gives them unit norm."""
    scaled = vectors / max_norm
    extra_coord = np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0))
    return np.column_stack([scaled, extra_coord]).astype(np.float32)


def augment_queries(queries: np.ndarray) -> np.ndarray:
    """Map queries onto the unit sphere, where a smaller distance means a larger inner product."""
    scaled = queries / np.abs(queries).max(axis=1, keepdims=True)
    normalized = scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
    return np.pad(normalized, [(0, 0), (0, 1)]).astype(np.float32)


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances between points and centroids."""
    squared_norms = np.square(points).sum(axis=1)[:, None] + np.square(centroids).sum(
        axis=1
    )
    return np.maximum(squared_norms - 2 * points @ centroids.T, 0)


def iter_blocks(rows, size: int = 1024):
    """Yield consecutive slices small enough to compare against all centroids or an entire list."""
    return (rows[start : start + size] for start in range(0, len(rows), size))


def _fit_balanced_centroids(
    points: np.ndarray, n_lists: int, rng: np.random.Generator
) -> list:
    if n_lists == 1:
        return [points.mean(axis=0)]
    n_left = n_lists // 2
    split_idx = len(points) * n_left // n_lists
    direction = rng.standard_normal(points.shape[1], np.float32)
    for _ in range(_ITERATIONS):
        left, right = np.split(
            points[np.argpartition(points @ direction, split_idx)], [split_idx]
        )
        direction = right.mean(axis=0) - left.mean(axis=0)
    halves = ((left, n_left), (right, n_lists - n_left))
    return [
        centroid
        for half, count in halves
        for centroid in _fit_balanced_centroids(half, count, rng)
    ]


def _run_lloyd_step(
    points: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, float]:
    """Run one Lloyd iteration. Return the new centroids and median point-to-centroid distance."""
    labels = np.concatenate(
        [
            squared_distances(block, centroids).argmin(axis=1)
            for block in iter_blocks(points)
        ]
    )
    sums = centroids.copy()
    counts = np.bincount(labels, minlength=len(centroids)) + 1
    np.add.at(sums, labels, points)
    new_centroids = (sums / counts[:, None]).astype(np.float32)
    return new_centroids, float(
        np.median(np.square(points - new_centroids[labels]).sum(axis=1))
    )
