"""Cross-polytope LSH (Andoni et al., 2015): rotate a unit vector and hash it to the nearest signed axis."""

from dataclasses import dataclass
from math import ceil, prod

import numpy as np

from peerpitch.llm.arrays import random_uint64

_ROUNDS = 3


def hadamard(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column in O(d log d). The length d must be a power of two."""
    size, width = columns.shape
    for level in range(size.bit_length() - 1):
        halves = columns.reshape(size >> level + 1, 2, width << level)
        columns = np.stack(
            [halves[:, 0] + halves[:, 1], halves[:, 0] - halves[:, 1]], axis=1
        )
    return columns.reshape(size, width) / np.sqrt(size)


def _top_n(scores: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    indices = (
        np.argsort(-scores, axis=1, kind="stable")[:, :n]
        if n > 1
        else scores.argmax(axis=1)[:, None]
    )
    return np.take_along_axis(scores, indices, axis=1), indices


@dataclass(frozen=True)
class CrossPolytopes:
    """LSH tables whose bucket ids combine one signed axis from each of several polytopes.

    ``n_axes`` is the number of axes each polytope uses. ``signs`` holds, for each table and polytope, the sign flips
    that alternate with Hadamard transforms to form a pseudo-random rotation.
    """

    n_axes: tuple[int, ...]
    signs: np.ndarray

    @classmethod
    def sized_for(
        cls, dimension: int, n_buckets: float, n_tables: int
    ) -> "CrossPolytopes":
        """Build tables with one full polytope plus enough others to reach ``n_buckets``. The last may use fewer axes."""
        padded_dim = 1 << (max(dimension, 16) - 1).bit_length()
        n_axes = [padded_dim]
        while (remaining_factor := n_buckets / prod(2 * n for n in n_axes)) > 1:
            n_axes.append(min(padded_dim, ceil(remaining_factor / 2)))
        shape = n_tables, len(n_axes), _ROUNDS, padded_dim
        return cls(
            tuple(n_axes),
            np.where(random_uint64(prod(shape), 5) & 1, 1.0, -1.0).reshape(shape),
        )

    @property
    def n_tables(self) -> int:
        return len(self.signs)

    @property
    def n_buckets(self) -> int:
        """Number of buckets per table."""
        return prod(2 * n for n in self.n_axes)

    def buckets(
        self, vectors: np.ndarray, n_probes: int = 1, tables: slice = slice(None)
    ) -> np.ndarray:
        """Return the ``n_probes`` nearest buckets per vector and table, nearest first. Ids are unique across tables."""
        unit_vectors = np.zeros((self.signs.shape[-1], len(vectors)))
        unit_vectors[: vectors.shape[1]] = vectors.T / np.abs(vectors).max(axis=1)
        unit_vectors /= np.linalg.norm(unit_vectors, axis=0)
        return np.stack(
            [
                self._probe(unit_vectors, table, n_probes)
                for table in range(self.n_tables)[tables]
            ],
            axis=1,
        )

    def _probe(self, unit_vectors: np.ndarray, table: int, n_probes: int) -> np.ndarray:
        n_vectors = unit_vectors.shape[1]
        scores = np.zeros((n_vectors, 1))
        buckets = np.full((n_vectors, 1), table)
        for sign_flips, n_axes in zip(self.signs[table], self.n_axes):
            rotated = unit_vectors
            for signs in sign_flips:
                rotated = hadamard(rotated * signs[:, None])
            projections, vertices = _top_n(
                np.concatenate([rotated[:n_axes], -rotated[:n_axes]]).T, n_probes
            )
            scores, indices = _top_n(
                (scores[:, :, None] + projections[:, None]).reshape(n_vectors, -1),
                n_probes,
            )
            prefix_index, vertex_index = np.divmod(indices, vertices.shape[1])
            buckets = np.take_along_axis(
                buckets, prefix_index, 1
            ) * 2 * n_axes + np.take_along_axis(vertices, vertex_index, 1)
        return buckets
