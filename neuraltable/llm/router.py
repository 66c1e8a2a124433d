"""Learned partitioning of a vector space, fitted on a bounded sample.

The sample's nearest-neighbour graph is split into balanced partitions that keep neighbours
together. One small classifier assigns each vector to a partition, and another predicts which
partitions hold its largest inner products. See Dong, Indyk, Razenshteyn and Wagner, "Learning space
partitions for nearest neighbor search" (2020).

High-norm vectors dominate inner product search, so the norm is included as a feature when building
the graph. Low-norm vectors then get their own partitions, which query routing learns to skip.
"""

from dataclasses import dataclass

import numpy as np

GRAPH_NEIGHBOURS = 15
SMOOTHING_STEPS = 12
TRAINING_STEPS, MOMENTUM = 80, 0.9
BALANCING_STEPS = 30


@dataclass(frozen=True)
class Router:
    """Two softmax classifiers over the same partitions, as matrices with biases in the last row."""

    placing: np.ndarray
    routing: np.ndarray

    @classmethod
    def from_bytes(cls, data: bytes, dim: int) -> "Router":
        """Deserialize the output of ``to_bytes`` for vectors of dimension ``dim``."""
        matrices = np.frombuffer(data).reshape(2 * dim + 3, -1)
        return cls(*np.split(matrices, [dim + 2]))

    def to_bytes(self) -> bytes:
        """Serialize both weight matrices for storage in a binary column."""
        return np.vstack([self.placing, self.routing]).tobytes()

    def place(self, vectors: np.ndarray) -> np.ndarray:
        """Return the partition that each vector is assigned to."""
        return (
            _to_routing_features(vectors) @ self.placing[:-1] + self.placing[-1]
        ).argmax(axis=1)

    def chances(self, queries: np.ndarray) -> np.ndarray:
        """Return the expected fraction of each query's neighbours in each partition."""
        return _softmax(
            _to_routing_features(queries)[:, :-1] @ self.routing[:-1] + self.routing[-1]
        )


def train_router(sample: np.ndarray, n_partitions: int) -> Router:
    """Partition the sample's graph and train on each vector's neighbour fractions per partition."""
    features = _to_routing_features(sample)
    standardized = _standardize(features)[0]
    graph = build_neighbour_graph(standardized)
    placement_weights = _fit_softmax_regression(
        features,
        partition_graph(standardized, graph, n_partitions)[graph],
        n_partitions,
    )
    logits = features @ placement_weights[:-1]
    # The classifier only approximates the balanced partitions, so adjust its biases to rebalance.
    for step in range(BALANCING_STEPS):
        sizes = np.bincount(
            (logits + placement_weights[-1]).argmax(axis=1), minlength=n_partitions
        )
        placement_weights[-1] -= np.log((sizes + 1) / (sizes.mean() + 1)) / (
            3 + step / 3
        )
    partition_ids = (logits + placement_weights[-1]).argmax(axis=1)
    directions = features[:, :-1]
    scaled = sample / np.abs(sample).max()
    return Router(
        placement_weights,
        _fit_softmax_regression(
            directions,
            partition_ids[_top_by_inner_product(directions, scaled, 0)],
            n_partitions,
        ),
    )


def build_neighbour_graph(points: np.ndarray) -> np.ndarray:
    """Return the indices of each point's nearest neighbours, including the point itself."""
    return _top_by_inner_product(points, points, -(points**2).sum(axis=1) / 2)


def partition_graph(
    points: np.ndarray, graph: np.ndarray, n_partitions: int
) -> np.ndarray:
    """Assign partition ids by recursive spectral bisection. Sizes differ by at most one or two."""
    partition_ids = np.zeros(len(graph), np.intp)

    def bisect(nodes: np.ndarray, first_id: int, count: int) -> None:
        if count == 1:
            partition_ids[nodes] = first_id
            return
        sorted_nodes = nodes[
            np.argsort(_approximate_fiedler_vector(points, graph, nodes), kind="stable")
        ]
        n_left = count // 2
        bisect(sorted_nodes[: len(nodes) * n_left // count], first_id, n_left)
        bisect(
            sorted_nodes[len(nodes) * n_left // count :],
            first_id + n_left,
            count - n_left,
        )

    bisect(np.arange(len(graph)), 0, n_partitions)
    return partition_ids


def _approximate_fiedler_vector(
    points: np.ndarray, graph: np.ndarray, nodes: np.ndarray
) -> np.ndarray:
    """Return per-node values that vary little along edges, so that any threshold cuts few edges.

    Starts from the projection onto the nodes' first principal component and repeatedly averages
    over neighbours, which is power iteration towards the graph's slowest-decaying eigenvector.
    """
    local_indices = np.full(len(graph), -1)
    local_indices[nodes] = np.arange(len(nodes))
    neighbours = local_indices[graph[nodes]]
    src = np.nonzero(neighbours >= 0)[0]
    dst = neighbours[neighbours >= 0]
    undirected_src = np.concatenate([src, dst])
    undirected_dst = np.concatenate([dst, src])
    degrees = 1 + np.bincount(undirected_src, minlength=len(nodes))
    centred = points[nodes] - points[nodes].mean(axis=0)
    values = centred @ np.linalg.svd(centred, full_matrices=False).Vh[0]
    for _ in range(SMOOTHING_STEPS):
        values = (
            values + np.bincount(undirected_src, values[undirected_dst], len(nodes))
        ) / degrees
    return values


def _top_by_inner_product(
    queries: np.ndarray, points: np.ndarray, offsets: np.ndarray | float
) -> np.ndarray:
    """Return the indices of the top-k points for each query, by inner product plus offset."""
    k = min(GRAPH_NEIGHBOURS + 1, len(points))
    score_batches = (
        queries[start : start + 128] @ points.T + offsets
        for start in range(0, len(queries), 128)
    )
    return np.concatenate(
        [np.argpartition(scores, -k)[:, -k:].copy() for scores in score_batches]
    )


def _fit_softmax_regression(
    features: np.ndarray, neighbour_partitions: np.ndarray, n_partitions: int
) -> np.ndarray:
    """Fit a softmax regression that predicts the fraction of a point's neighbours per partition."""
    targets = np.zeros((len(features), n_partitions), np.float32)
    np.add.at(targets, (np.arange(len(features))[:, None], neighbour_partitions), 1)
    targets /= neighbour_partitions.shape[1]
    inputs, mean, scale = _standardize(features)
    inputs = np.column_stack([inputs, np.ones(len(features), np.float32)])
    weights = velocity = np.zeros((inputs.shape[1], n_partitions), np.float32)
    for _ in range(TRAINING_STEPS):
        errors = _softmax(inputs @ weights) - targets
        velocity = MOMENTUM * velocity - 4 * inputs.T @ errors / len(features)
        weights = weights + velocity
    coefficients = weights[:-1].astype(float) / scale
    return np.vstack([coefficients, weights[-1] - mean @ coefficients])


def _standardize(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """Centre and scale to variance <= 1 in every direction, so one learning rate suits any data."""
    mean = points.mean(axis=0)
    scale = max(np.linalg.norm(points - mean, 2) / len(points) ** 0.5, 1e-9)
    return ((points - mean) / scale).astype(np.float32), mean, scale


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _to_routing_features(vectors: np.ndarray) -> np.ndarray:
    """Return each L2-normalized vector with the log of its original norm appended."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True)
    norms = np.linalg.norm(vectors / max_abs, axis=1, keepdims=True)
    return np.hstack([vectors / max_abs / norms, np.log(max_abs) + np.log(norms)])
