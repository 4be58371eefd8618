"""A hierarchical k-means tree with best-bin-first search (Muja and Lowe, 2014)."""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

KMEANS_ITERATIONS = 12


@dataclass(frozen=True)
class KMeansTree:
    """A k-means tree rooted at node 0. Depth-first numbering gives nearby leaves similar ids.

    Attributes:
        centres: Centroids, one row per node.
        margins: Expected amount by which a node's best point exceeds its centroid in inner product
            with a unit vector. Large, high-variance nodes have greater margins than tight clusters.
        children: Range of child node ids for each node, empty for a leaf.
        leaf_numbers: Mapping from node id to leaf id.
    """

    centres: np.ndarray
    margins: np.ndarray
    children: list[range]
    leaf_numbers: dict[int, int]

    @classmethod
    def fit(
        cls, points: np.ndarray, leaf_points: float, branching: int
    ) -> "KMeansTree":
        """Recursively cluster the distinct points until each leaf has about ``leaf_points``."""
        rng = np.random.default_rng(0)
        points = np.unique(points, axis=0)
        centroids = [points.mean(axis=0)]
        children = [range(0)]
        leaf_numbers = {}
        margins = [_estimate_margin(points)]
        stack = [(0, points)]
        while stack:
            node, node_points = stack.pop()
            num_clusters = min(
                branching, math.floor(len(node_points) / leaf_points + 0.5)
            )
            clusters = (
                _k_means(node_points, num_clusters, rng) if num_clusters > 1 else []
            )
            if len(clusters) < 2:
                leaf_numbers[node] = len(leaf_numbers)
                continue
            children[node] = range(len(centroids), len(centroids) + len(clusters))
            stack += zip(children[node], clusters)
            centroids += [cluster.mean(axis=0) for cluster in clusters]
            margins += map(_estimate_margin, clusters)
            children += [range(0)] * len(clusters)
        return cls(np.array(centroids), np.array(margins), children, leaf_numbers)

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Assign each point to a leaf by descending to the nearest child at each level."""
        leaf_ids = np.zeros(len(points), np.int32)
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, point_idx = stack.pop()
            if children := self.children[node]:
                labels = _find_nearest_centroids(
                    points[point_idx], self.centres[children.start : children.stop]
                )
                stack += [
                    (children[label], point_idx[labels == label])
                    for label in np.unique(labels)
                ]
            else:
                leaf_ids[point_idx] = self.leaf_numbers[node]
        return leaf_ids

    def best_bins(self, direction: np.ndarray) -> Iterator[int]:
        """Yield all leaf ids, expanding nodes by best expected inner product with ``direction``."""
        heap = [(0.0, 0)]
        while heap:
            _, node = heapq.heappop(heap)
            if children := self.children[node]:
                child_slice = slice(children.start, children.stop)
                expected_scores = (
                    self.centres[child_slice] @ direction + self.margins[child_slice]
                )
                for entry in zip((-expected_scores).tolist(), children):
                    heapq.heappush(heap, entry)
            else:
                yield self.leaf_numbers[node]


def _estimate_margin(points: np.ndarray) -> float:
    """Estimate the maximum of ``len(points)`` normal samples with the points' mean variance."""
    return math.sqrt(2 * math.log(len(points)) * points.var(axis=0).mean())


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((centroids**2).sum(axis=1) - 2 * (points @ centroids.T)).argmin(axis=1)


def _k_means(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Partition the points into at most ``num_clusters`` clusters using Lloyd's algorithm."""
    centroids = points[rng.choice(len(points), num_clusters, replace=False)]
    for _ in range(KMEANS_ITERATIONS):
        labels = _find_nearest_centroids(points, centroids)
        cluster_masks = np.unique(labels)[:, None] == labels
        centroids = (
            cluster_masks.astype(points.dtype)
            @ points
            / cluster_masks.sum(axis=1, keepdims=True)
        )
    return [points[mask] for mask in cluster_masks]
