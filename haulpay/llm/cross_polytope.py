"""Multiprobe cross-polytope LSH for angular distance (Andoni et al., NeurIPS 2015).

Each vector is randomly rotated and hashed to the nearest signed axis. The rotation is approximated
by three rounds of sign flips and fast Hadamard transforms. Each table concatenates several such
hashes into a bucket ID. The last polytope may use only its leading axes, so the bucket count can be
any power of two.
"""

import numpy as np

_ROTATION_ROUNDS = 3


class CrossPolytopeHash:
    """LSH tables of ``2 ** bits`` buckets each, for vectors with ``width`` components."""

    def __init__(self, dimension: int, tables: int, bits: int, seed: int) -> None:
        self.width = 1 << (dimension - 1).bit_length()
        self.tables, self.buckets = tables, 1 << bits
        num_full_polytopes, extra_bits = divmod(bits, self.width.bit_length())
        self._axes = [self.width] * num_full_polytopes + (
            [1 << extra_bits - 1] if extra_bits else []
        )
        shape = (tables, len(self._axes), _ROTATION_ROUNDS, self.width, 1)
        self._signs = np.random.default_rng(seed).choice(np.float32([-1, 1]), shape)

    def home_buckets(self, vectors: np.ndarray, table: int) -> np.ndarray:
        """Return the bucket that each vector hashes to in the given table."""
        buckets = np.zeros(len(vectors), np.int64)
        for scores in self._closeness(vectors, table):
            buckets = buckets * scores.shape[1] + scores.argmax(axis=1)
        return buckets

    def probed_buckets(
        self, vectors: np.ndarray, table: int, num_probes: int
    ) -> np.ndarray:
        """Return up to ``num_probes`` closest buckets per vector, starting with its own bucket."""
        buckets = np.zeros((len(vectors), 1), np.int64)
        total_scores = np.zeros((len(vectors), 1))
        for scores in self._closeness(vectors, table):
            vertices, vertex_scores = _top_k_per_row(scores, num_probes)
            candidate_scores = total_scores[:, :, None] + vertex_scores[:, None, :]
            candidates = buckets[:, :, None] * scores.shape[1] + vertices[:, None, :]
            best, total_scores = _top_k_per_row(
                candidate_scores.reshape(len(vectors), -1), num_probes
            )
            buckets = np.take_along_axis(
                candidates.reshape(len(vectors), -1), best, axis=1
            )
        return buckets

    def _closeness(self, vectors: np.ndarray, table: int) -> list[np.ndarray]:
        """Project the normalized, rotated vectors onto the signed axes of each polytope."""
        scaled = vectors / np.maximum(abs(vectors).max(axis=1, keepdims=True), 1e-300)
        unit_vectors = scaled / np.maximum(
            np.linalg.norm(scaled, axis=1, keepdims=True), 1
        )
        projections = []
        for num_axes, signs_by_round in zip(
            self._axes, self._signs[table], strict=True
        ):
            rotated = np.ascontiguousarray(unit_vectors.T, np.float32)
            for signs in signs_by_round:
                rotated = hadamard_transform(rotated * signs)
            projections.append(
                np.concatenate([rotated[:num_axes], -rotated[:num_axes]]).T
            )
        return projections


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column of power-of-two length."""
    length, num_columns = columns.shape
    for level in range(length.bit_length() - 1):
        low, high = columns.reshape(
            length >> level + 1, 2, num_columns << level
        ).transpose(1, 0, 2)
        columns = np.stack([low + high, low - high], axis=1)
    return columns.reshape(length, num_columns) * length**-0.5


def _top_k_per_row(values: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    indices = np.argsort(-values, axis=1, kind="stable")[:, :k]
    return indices, np.take_along_axis(values, indices, axis=1)
