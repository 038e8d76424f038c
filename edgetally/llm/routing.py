"""Learn a partitioning of vector space from a sample, as in Dong et al., "Learning Space Partitions for Nearest
Neighbor Search" (2020).

The sample's k-NN graph is split into balanced partitions with few edges between them. A small neural network is then
trained to predict how any vector's neighbours are distributed over those partitions.
"""

from dataclasses import dataclass

import numpy as np

from edgetally.llm.vectors import iter_query_slices

_GRAPH_DEGREE = 10
_SMOOTHING_STEPS = 30
_SWAP_STEPS = 20
_HIDDEN_UNITS = 256
_EPOCHS = 15
_MIN_STEPS = 300
_BATCH_SIZE = 256
_LEARNING_RATE = 0.01
_MAX_DEVIATIONS = 1e4


@dataclass(frozen=True)
class Router:
    """A neural network with one hidden layer that maps vectors to partition logits."""

    centre: np.ndarray
    spread: float
    weights: tuple[np.ndarray, ...]

    @property
    def dimensions(self) -> int:
        return len(self.centre)

    @property
    def partitions(self) -> int:
        return len(self.weights[-1])

    def route(self, vectors: np.ndarray, top_k: int) -> np.ndarray:
        """Return each vector's ``top_k`` partitions in descending order of probability."""
        _, logits = _forward(
            _standardize(vectors, self.centre, self.spread), self.weights
        )
        return (
            logits.argmax(axis=1)[:, None]
            if top_k == 1
            else np.argsort(-logits, axis=1, kind="stable")[:, :top_k]
        )


def train_router(sample: np.ndarray, num_partitions: int, seed: int) -> Router:
    """Train a router on the distinct rows of a non-empty sample."""
    sample = np.unique(sample, axis=0)
    centre = np.median(sample, axis=0)
    scale = float(np.median(np.abs(sample - centre).mean(axis=1))) or 1.0
    points = _standardize(sample, centre, scale).astype(np.float32)
    rng = np.random.default_rng(seed)
    graph = build_neighbour_graph(points, _GRAPH_DEGREE)
    partition_ids = partition_graph(points, graph, num_partitions, rng)
    neighbourhood_labels = np.column_stack([partition_ids, partition_ids[graph]])
    return Router(
        centre, scale, _train(points, neighbourhood_labels, num_partitions, rng)
    )


def build_neighbour_graph(points: np.ndarray, degree: int) -> np.ndarray:
    """Return the row indices of each point's nearest neighbours, excluding the point itself."""
    degree = min(degree, len(points) - 1)
    half_sq_norms = (points**2).sum(axis=1) / 2
    graph = np.empty((len(points), degree), np.int64)
    for query_slice in iter_query_slices(len(points), len(points)):
        distance_scores = half_sq_norms - points[query_slice] @ points.T
        np.fill_diagonal(distance_scores[:, query_slice], np.inf)
        graph[query_slice] = np.argpartition(distance_scores, degree, axis=1)[
            :, :degree
        ]
    return graph


def partition_graph(
    points: np.ndarray, graph: np.ndarray, num_partitions: int, rng: np.random.Generator
) -> np.ndarray:
    """Assign each node a partition id by recursive bisection. Partitions are equal in size, up to rounding."""
    partition_ids = np.zeros(len(points), np.int64)
    edges = np.array([np.repeat(np.arange(len(points)), graph.shape[1]), graph.ravel()])
    stack = [
        (
            np.arange(len(points)),
            np.concatenate([edges, edges[::-1]], axis=1),
            num_partitions,
        )
    ]
    while stack:
        nodes, edges, num_partitions = stack.pop()
        if num_partitions == 1 or len(nodes) < 2:
            continue
        upper_mask = _bisect(
            points[nodes],
            edges,
            len(nodes) * (num_partitions // 2) // num_partitions,
            rng,
        )
        partition_ids[nodes[upper_mask]] += num_partitions - num_partitions // 2
        for side_mask, side_partitions in (
            (upper_mask, num_partitions // 2),
            (~upper_mask, num_partitions - num_partitions // 2),
        ):
            stack.append(
                (
                    nodes[side_mask],
                    (np.cumsum(side_mask) - 1)[edges[:, side_mask[edges].all(axis=0)]],
                    side_partitions,
                )
            )
    return partition_ids


def _bisect(
    points: np.ndarray, edges: np.ndarray, size: int, rng: np.random.Generator
) -> np.ndarray:
    """Return a mask of ``size`` nodes with a small edge cut, using spectral bisection refined by pairwise swaps."""

    def sum_over_neighbours(node_values: np.ndarray) -> np.ndarray:
        return np.bincount(edges[0], node_values[edges[1]], len(points))

    degree = np.maximum(sum_over_neighbours(np.ones(len(points))), 1)
    projection = points @ rng.standard_normal(points.shape[1])
    for _ in range(_SMOOTHING_STEPS):
        projection = projection + sum_over_neighbours(projection) / degree
        projection = projection - projection.mean()
    upper_mask = np.zeros(len(points), bool)
    upper_mask[np.argsort(projection, kind="stable")[:size]] = True

    for _ in range(_SWAP_STEPS):
        sign = np.where(upper_mask, 1.0, -1.0)
        gain = -sign * sum_over_neighbours(sign)
        # Consider a random half of the nodes. If all could move at once, neighbours would oscillate between sides.
        candidates = np.flatnonzero(rng.random(len(points)) < 0.5)
        candidates = candidates[np.argsort(-gain[candidates], kind="stable")]
        to_lower = candidates[upper_mask[candidates]]
        to_upper = candidates[~upper_mask[candidates]]
        to_lower, to_upper = to_lower[: len(to_upper)], to_upper[: len(to_lower)]
        should_swap = gain[to_lower] + gain[to_upper] > 0
        upper_mask[to_lower[should_swap]], upper_mask[to_upper[should_swap]] = (
            False,
            True,
        )
    return upper_mask


def _train(
    points: np.ndarray, labels: np.ndarray, num_classes: int, rng: np.random.Generator
) -> tuple[np.ndarray, ...]:
    """Train the network with Adam, minimising cross-entropy against each point's label distribution."""
    weights = []
    for fan_in, fan_out in (
        (points.shape[1], _HIDDEN_UNITS),
        (_HIDDEN_UNITS, num_classes),
    ):
        weights += [
            rng.standard_normal((fan_in, fan_out), np.float32) / fan_in**0.5,
            np.zeros(fan_out, np.float32),
        ]
    first_moments = [np.zeros_like(w) for w in weights]
    second_moments = [np.zeros_like(w) for w in weights]
    num_steps = max(_MIN_STEPS, _EPOCHS * len(points) // _BATCH_SIZE)
    for step in range(1, num_steps + 1):
        batch = rng.integers(len(points), size=_BATCH_SIZE)
        hidden, logits = _forward(points[batch], weights)
        logits_grad = np.exp(
            np.maximum(logits - logits.max(axis=1, keepdims=True), -30)
        )
        logits_grad /= logits_grad.sum(axis=1, keepdims=True)
        for label in labels[batch].T:
            logits_grad[np.arange(_BATCH_SIZE), label] -= 1 / labels.shape[1]
        hidden_grad = (logits_grad @ weights[2].T) * (hidden > 0)
        gradients = (
            points[batch].T @ hidden_grad,
            hidden_grad.sum(axis=0),
            hidden.T @ logits_grad,
            logits_grad.sum(axis=0),
        )
        step_size = (
            _LEARNING_RATE
            * (1 - step / num_steps)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weight, first_moment, second_moment, gradient in zip(
            weights, first_moments, second_moments, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            weight -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return tuple(weights)


def _forward(points: np.ndarray, weights) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.maximum(points @ weights[0] + weights[1], 0)
    return hidden, hidden @ weights[2] + weights[3]


def _standardize(vectors: np.ndarray, centre: np.ndarray, scale: float) -> np.ndarray:
    return np.clip((vectors - centre) / scale, -_MAX_DEVIATIONS, _MAX_DEVIATIONS)
