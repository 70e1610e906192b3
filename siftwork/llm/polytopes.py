"""Cross-polytope locality-sensitive hashing (Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, NIPS 2015).

A vector is pseudo-randomly rotated and hashed to the nearest cross-polytope vertex (signed axis). Each table's bucket
key is a pair of such hashes. A query probes the buckets formed by pairs of its nearest vertices.
"""

import numpy as np

from siftwork.llm.arrays import distinct, ranges

AXES = 64
VERTICES = 2 * AXES
BUCKETS = VERTICES**2
ROTATION_BATCH_VALUES = 1 << 17

# Cumulative number of nearest vertices probed after each stage. The last stage covers every bucket.
PROBE_DEPTHS = (1, 2, 3, 4, 6, 8, 10, 12, 16, 20, 24, 32, 48, 64, VERTICES)


class CrossPolytopeHasher:
    """Hash functions for ``tables`` LSH tables over fixed-dimension vectors. Deterministic given the same arguments."""

    def __init__(self, dimensions: int, tables: int, seed: int):
        self.tables = tables
        self._width = max(AXES, 1 << (dimensions - 1).bit_length())
        self._signs = np.random.default_rng(seed).choice(
            np.float32([-1, 1]), (3, self._width, 1, 2 * tables)
        )

    def rotate(self, vectors: np.ndarray) -> np.ndarray:
        """Apply three rounds of sign flips and unscaled fast Hadamard transforms.

        The result is indexed by ``[vector, table, hash, axis]``.
        """
        rotated = np.zeros((self._width, len(vectors), 2 * self.tables), np.float32)
        rotated[: vectors.shape[1]] = vectors.T[:, :, None]
        buffer = np.empty_like(rotated)
        for signs in self._signs:
            rotated *= signs
            for level in range(self._width.bit_length() - 1):
                source = rotated.reshape(1 << level, 2, -1)
                target = buffer.reshape(1 << level, 2, -1)
                np.add(source[:, 0], source[:, 1], out=target[:, 0])
                np.subtract(source[:, 0], source[:, 1], out=target[:, 1])
                rotated, buffer = buffer, rotated
        return np.moveaxis(rotated[:AXES], 0, -1).reshape(
            len(vectors), self.tables, 2, AXES
        )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return bucket ids, indexed by ``[vector, table]``."""
        batch_size = max(ROTATION_BATCH_VALUES // self._signs[0].size, 1)
        bucket_ids = []
        for start in range(0, len(vectors), batch_size):
            rotated = self.rotate(vectors[start : start + batch_size])
            axes = np.abs(rotated).argmax(axis=-1, keepdims=True)
            vertices = (axes + AXES * (np.take_along_axis(rotated, axes, -1) < 0))[
                ..., 0
            ]
            bucket_ids.append(vertices[..., 0] * VERTICES + vertices[..., 1])
        return np.concatenate(bucket_ids).astype(np.int16)

    def preferences(self, vectors: np.ndarray) -> np.ndarray:
        """Return all vertices in probe order, nearest first, indexed by ``[vector, table, hash, rank]``."""
        rotated = self.rotate(vectors)
        return np.argsort(np.concatenate([-rotated, rotated], axis=-1), axis=-1)

    def safe_cosines(self, recall: float, trials: int = 64) -> np.ndarray:
        """For each of ``PROBE_DEPTHS``, return the minimum cosine similarity that achieves the target ``recall``.

        Random rotations make the result independent of direction, so an estimate from random pairs holds for any data.
        """
        pairs = np.linalg.qr(
            np.random.default_rng(0).normal(size=(trials, self._width, 2))
        ).Q
        ranks = np.argsort(self.preferences(pairs[..., 0]), axis=-1)
        parallel = self.rotate(pairs[..., 0])
        orthogonal = self.rotate(pairs[..., 1])
        thresholds = np.full(len(PROBE_DEPTHS), np.inf)
        for cosine in np.linspace(1, -1, 101):
            neighbour = (
                np.float32(cosine) * parallel
                + np.float32(np.sqrt(1 - cosine**2)) * orthogonal
            )
            vertices = np.concatenate([neighbour, -neighbour], axis=-1).argmax(
                axis=-1, keepdims=True
            )
            hit_rates = np.mean(
                np.take_along_axis(ranks, vertices, -1).reshape(-1, 1) < PROBE_DEPTHS,
                axis=0,
            )
            thresholds[(1 - hit_rates**2) ** self.tables < 1 - recall] = cosine
        return thresholds


class HashTables:
    """An inverted index from ``(table, bucket)`` to row indices, built from ``buckets[row, table]``."""

    def __init__(self, buckets: np.ndarray):
        self._bases = np.arange(buckets.shape[1]) * BUCKETS
        keys = (buckets + self._bases).ravel()
        self._rows = np.argsort(keys) // buckets.shape[1]
        self._bounds = np.r_[
            0, np.cumsum(np.bincount(keys, minlength=len(self._bases) * BUCKETS))
        ]

    def probe(
        self, probe_order: np.ndarray, previous_depth: int, depth: int
    ) -> np.ndarray:
        """Return the distinct rows in the buckets added by extending the probe from ``previous_depth`` to ``depth``."""
        first, second = np.nonzero(
            np.maximum.outer(np.arange(depth), np.arange(depth)) >= previous_depth
        )
        keys = (
            self._bases[:, None]
            + probe_order[:, 0, first] * VERTICES
            + probe_order[:, 1, second]
        ).ravel()
        return distinct(self._rows[ranges(self._bounds[keys], self._bounds[keys + 1])])
