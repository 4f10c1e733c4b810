"""Shingle sets, their MinHash signatures, and the comparisons that tasks make between them."""

from dataclasses import dataclass
from fractions import Fraction
from hashlib import sha256
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa

from peerpitch.llm.arrays import (
    to_binary_array,
    to_struct_array,
    flatten_strings,
    matrix_to_list_array,
    mix64,
    numbered,
    lengths_to_offsets,
    random_uint64,
    run_start_mask,
)
from peerpitch.llm.words import Words

# The chance that comparing signatures rejects a pair that is just at the threshold.
_SIGNATURE_MISS_PROBABILITY = 1e-7

# Intersections are counted over this many shingles at a time.
_SHINGLES_PER_BATCH = 2048


def _unpack_shingle_sets(sets: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_strings(sets)
    return data.view(np.uint64), offsets // 8


def intersection_sizes(left: pa.Array, right: pa.Array) -> np.ndarray:
    """How many shingles each packed set of ``left`` shares with each of ``right``, by incidence matrices."""
    sides = [_unpack_shingle_sets(left), _unpack_shingle_sets(right)]
    common = np.intersect1d(sides[0][0], sides[1][0])
    entries = []
    for shingles, offsets in sides:
        order = np.argsort(shingles)
        order = order[np.isin(shingles[order], common)]
        entries.append(
            (
                numbered(np.diff(offsets))[0][order],
                np.searchsorted(common, shingles[order]),
            )
        )

    def incidence(side: int, first: int) -> np.ndarray:
        rows, columns = entries[side]
        width = min(_SHINGLES_PER_BATCH, len(common) - first)
        part = slice(*np.searchsorted(columns, [first, first + width]))
        matrix = np.zeros((len(sides[side][1]) - 1, width), np.float32)
        matrix[rows[part], columns[part] - first] = 1
        return matrix

    sizes = np.zeros((len(left), len(right)), np.int32)
    for first in range(0, len(common), _SHINGLES_PER_BATCH):
        sizes += (incidence(0, first) @ incidence(1, first).T).astype(np.int32)
    return sizes


@dataclass(frozen=True)
class MinHash:
    """What makes two texts near duplicates, and the hashing that finds them.

    They are if the Jaccard similarity of their sets of ``shingle_words``-word shingles is at least ``threshold``. They
    are compared if all ``band_size`` minima of one of ``n_bands`` bands agree. A shingle is held as a 64-bit hash.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_bands: int = 25
    band_size: int = 5

    @property
    def n_hashes(self) -> int:
        return self.n_bands * self.band_size

    @property
    def miss_chance(self) -> float:
        """How likely a pair just at the threshold is to go unnoticed. It falls steeply for closer pairs."""
        return (
            1 - self.threshold**self.band_size
        ) ** self.n_bands + _SIGNATURE_MISS_PROBABILITY

    @property
    def min_agreement(self) -> int:
        """In how many places two signatures must agree for their sets to be worth comparing."""
        n, p = self.n_hashes, self.threshold
        chances = accumulate(
            comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return next(
            k
            for k, chance in enumerate(chances)
            if chance > _SIGNATURE_MISS_PROBABILITY
        )

    def alike(self, n_common: np.ndarray, n_together: np.ndarray) -> np.ndarray:
        """Whether sets with this intersection and this sum of sizes reach the threshold, in whole numbers."""
        share = Fraction(self.threshold).limit_denominator(1_000_000)
        return share.denominator * n_common.astype(np.int64) >= share.numerator * (
            n_together - n_common
        )

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The sorted distinct shingles of all texts, and the texts' offsets among them."""
        shingles, offsets = Words.of(texts).shingles(self.shingle_words)
        for start, end in zip(offsets, offsets[1:]):
            shingles[start:end].sort()
        distinct = run_start_mask(shingles, numbered(np.diff(offsets))[0])
        return shingles[distinct], lengths_to_offsets(distinct)[offsets]

    def minima(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """For each set, its least value under each function of the universal multiply-add-shift family."""
        filled = np.flatnonzero(np.diff(offsets))
        keys = shingles & 0xFFFFFFFF
        hashed = np.empty_like(shingles)
        starts = offsets[filled]
        minima = np.zeros((len(offsets) - 1, self.n_hashes), np.uint64)
        for column, (factor, summand) in enumerate(
            zip(random_uint64(self.n_hashes, 1), random_uint64(self.n_hashes, 2))
        ):
            np.multiply(keys, factor, out=hashed)
            hashed += summand
            minima[filled, column] = np.minimum.reduceat(hashed, starts)
        return minima >> 32

    def sketches(self, texts: pa.Array) -> pa.Array:
        """For each text the size and SHA-256 of its set, and its bucket in each band."""
        shingles, offsets = self.shingle_sets(texts)
        buckets = random_uint64(self.n_bands, 3)
        for minima in np.split(self.minima(shingles, offsets), self.band_size, axis=1):
            buckets = mix64(buckets + minima)
        return to_struct_array(
            n_shingles=np.diff(offsets),
            digest=pa.array(
                [sha256(one).digest() for one in np.split(shingles, offsets[1:-1])],
                pa.binary(),
            ),
            buckets=matrix_to_list_array(buckets.view(np.int64)),
        )

    def evidence(self, texts: pa.Array) -> pa.Array:
        """For each text its signature and its packed set. Keeping one byte of a minimum only ever adds agreement."""
        shingles, offsets = self.shingle_sets(texts)
        signature = matrix_to_list_array(self.minima(shingles, offsets).astype(np.int8))
        return to_struct_array(
            signature=signature, shingles=to_binary_array(shingles, offsets)
        )

    def confirm(self, left: pa.Array, right: pa.Array) -> pa.Array:
        """Whether each packed set of ``left`` is a near duplicate of the one beside it in ``right``."""
        (one, one_offsets), (other, other_offsets) = _unpack_shingle_sets(
            left
        ), _unpack_shingle_sets(right)
        pairs = zip(
            np.split(one, one_offsets[1:])[:-1], np.split(other, other_offsets[1:])
        )
        n_common = np.array(
            [len(np.intersect1d(*pair, assume_unique=True)) for pair in pairs], np.int64
        )
        return pa.array(
            self.alike(n_common, np.diff(one_offsets) + np.diff(other_offsets))
        )

    def links_between(
        self, left: pa.RecordBatch, right: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray]:
        """The ``component`` on either side of each near-duplicate pair of rows that are not in one component yet."""
        sides = left, right
        signatures = [
            side["signature"].flatten().to_numpy().reshape(-1, self.n_hashes).T.copy()
            for side in sides
        ]
        components = [side["component"].to_numpy() for side in sides]
        agreement = np.zeros((len(left), len(right)), np.min_scalar_type(self.n_hashes))
        for one, other in zip(*signatures):
            agreement += one[:, None] == other
        plausible = (agreement >= self.min_agreement) & (
            components[0][:, None] != components[1]
        )

        rows = np.flatnonzero(plausible.any(axis=1))
        columns = np.flatnonzero(plausible.any(axis=0))
        sets = left["shingles"].take(rows), right["shingles"].take(columns)
        sizes = [np.diff(_unpack_shingle_sets(side)[1]) for side in sets]
        linked = plausible[np.ix_(rows, columns)] & self.alike(
            intersection_sizes(*sets), sizes[0][:, None] + sizes[1]
        )
        row, column = np.nonzero(linked)
        return components[0][rows][row], components[1][columns][column]
