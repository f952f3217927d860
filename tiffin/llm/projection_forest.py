"""A random-projection forest for maximum inner product search over a bounded set of vectors."""

import heapq
from collections.abc import Iterator
from itertools import islice

import numpy as np

_SPLIT_SAMPLE_SIZE = 256
_SPLIT_ROUNDS = 3
# Gather candidates in batches small enough to fit in the CPU cache.
_RERANK_BATCH_SIZE = 512


class ProjectionForest:
    """An index of trees that bisect the vectors along random directions into leaves of at most `leaf_size` vectors.

    An extra coordinate gives all vectors the same norm, reducing maximum inner product to nearest neighbour search.
    """

    def __init__(self, vectors: np.ndarray, trees: int, leaf_size: int, seed: int):
        self.vectors = vectors
        self._random = np.random.default_rng(seed)
        self._leaf_size = leaf_size
        self._planes = []
        self._children = []
        self.leaves = []
        self._scale = np.abs(vectors).max()
        self._radius = np.linalg.norm(vectors / self._scale, axis=1).max()
        points = self._on_sphere(vectors).astype(np.float32)
        self._roots = [self._grow(points, np.arange(len(points))) for _ in range(trees)]
        self._planes = np.reshape(self._planes, (-1, points.shape[1] + 1))
        self._normals, self._thresholds = (
            self._planes[:, :-2].astype(np.float64),
            self._planes[:, -1],
        )

    def _on_sphere(self, vectors: np.ndarray) -> np.ndarray:
        """Map vectors onto the unit sphere. Those with a larger norm than any indexed vector fall outside it."""
        scaled = vectors / self._scale / self._radius
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
        )

    def _grow(self, points: np.ndarray, indices: np.ndarray) -> int:
        """Build a subtree and return its node id. A leaf's id is the bitwise complement of its index."""
        if len(indices) <= self._leaf_size:
            self.leaves.append(indices)
            return ~(len(self.leaves) - 1)
        normal = self._direction(
            points[
                self._random.choice(
                    indices, min(len(indices), _SPLIT_SAMPLE_SIZE), replace=False
                )
            ]
        )
        projections = points[indices] @ normal
        half = len(indices) // 2
        order = np.argpartition(projections, half)
        self._children.append(
            (
                self._grow(points, indices[order[:half]]),
                self._grow(points, indices[order[half:]]),
            )
        )
        self._planes.append(np.append(normal, projections[order[half]]))
        return len(self._planes) - 1

    @staticmethod
    def _direction(sample: np.ndarray) -> np.ndarray:
        """Choose a split direction from two random points, then iteratively refine it using the centroid of each half."""
        direction = sample[0] - sample[1]
        half = len(sample) // 2
        for _ in range(_SPLIT_ROUNDS):
            sorted_sample = sample[np.argsort(sample @ direction)]
            direction = sorted_sample[-half:].sum(axis=0) - sorted_sample[:half].sum(
                axis=0
            )
        return direction / (np.linalg.norm(direction) or 1)

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's leaf index in the first tree. The vectors need not be in the index."""
        points = self._on_sphere(vectors)
        children = np.array(self._children)
        nodes = np.full(len(points), self._roots[0])
        while len(active := np.flatnonzero(nodes >= 0)):
            planes = self._planes[nodes[active]]
            is_above = (points[active] * planes[:, :-1]).sum(axis=1) >= planes[:, -1]
            nodes[active] = children[nodes[active], is_above.astype(int)]
        return ~nodes

    def leaves_by_promise(self, query: np.ndarray) -> Iterator[int]:
        """Yield the leaves of all trees in best-first order, by the sum of squared distances to the planes crossed."""
        scaled = query / np.abs(query).max()
        margins = (
            self._normals @ (scaled / np.linalg.norm(scaled)) - self._thresholds
        ).tolist()
        queue = sorted((0.0, root) for root in self._roots)
        while queue:
            cost, node = heapq.heappop(queue)
            while node >= 0:
                margin, (below, above) = margins[node], self._children[node]
                node, far_child = (above, below) if margin >= 0 else (below, above)
                heapq.heappush(queue, (cost + margin * margin, far_child))
            yield ~node

    def search(
        self, query: np.ndarray, count: int, n_probes: int, always_rerank: np.ndarray
    ) -> np.ndarray:
        """Rerank the vectors in the first `n_probes` leaves, probing more while there are fewer than `count` candidates.

        Vectors in the `always_rerank` mask are also candidates. Returns the indices of the top `count` by exact inner
        product, plus any that tie with them within floating-point tolerance.
        """
        leaves = (self.leaves[leaf] for leaf in self.leaves_by_promise(query))
        seen = always_rerank.copy()
        seen[np.concatenate(list(islice(leaves, n_probes)))] = True
        while np.count_nonzero(seen) < min(count, len(seen)):
            seen[next(leaves)] = True
        candidates = np.flatnonzero(seen)
        batches = (
            candidates[start : start + _RERANK_BATCH_SIZE]
            for start in range(0, len(candidates), _RERANK_BATCH_SIZE)
        )
        scores = np.concatenate(
            [self.vectors.take(batch, axis=0) @ query for batch in batches]
        )
        return candidates[_top_k_indices(scores, count)]

    def probes_for(self, queries: np.ndarray, count: int, recall: float) -> int:
        """Return the number of leaves to probe to reach `recall` on `queries`, measured against brute-force search."""
        required_probes = []
        for query in queries:
            leaves = [self.leaves[leaf] for leaf in self.leaves_by_promise(query)]
            first_seen = np.full(len(self.vectors), len(leaves))
            probe_ranks = np.repeat(
                np.arange(1, len(leaves) + 1), [len(leaf) for leaf in leaves]
            )
            np.minimum.at(first_seen, np.concatenate(leaves), probe_ranks)
            required_probes.append(
                np.sort(first_seen[_top_k_indices(self.vectors @ query, count)])[
                    -count:
                ]
            )
        return int(
            np.quantile(np.concatenate(required_probes), recall, method="higher")
        )


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    kth_score = np.partition(scores, -k)[-k] if len(scores) > k else -np.inf
    return np.flatnonzero(~(scores < kth_score - 1e-12 * abs(kth_score)))
