"""Compact window generation and verification of candidate duplicate passages.

A token here is the shingle that starts at a word. For a given hash function, a text's minimum token hash is the MinHash
of every subsequence that contains it, and the same holds recursively to its left and right. This recursion forms the
Cartesian tree of the token hashes. Each node is a *compact window*: one row representing all subsequences that share a
MinHash. A text of n words has about 2n / t nodes wide enough for t words (Peng, Wang and Deng, 2023).
"""

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from heapq import heappop, heappush
from itertools import accumulate, pairwise
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from peerpitch.llm.arrays import mix64, random_uint64, run_start_mask, sorted_columns
from peerpitch.llm.frames import Columns
from peerpitch.llm.parcels import pack_records, unpack_records
from peerpitch.llm.words import Words

# A window's subsequences start at byte offsets ``start`` through ``last_start``, and the last one ends at ``end``.
WINDOWS_SCHEMA = "signature bigint, doc_id bigint, start int, last_start int, end int"
PASSAGES_SCHEMA = (
    "doc_id bigint, start int, end int, n_words int, "
    "source_id bigint, source_start int, source_end int, similarity double"
)

_WINDOW_DTYPE = np.dtype(
    [
        ("signature", "<i8"),
        ("doc_id", "<i8"),
        ("start", "<i4"),
        ("last_start", "<i4"),
        ("end", "<i4"),
        ("recurs", "?"),
    ]
)

# Break ties between equal tokens by hashed position, which keeps the tree shallow for repetitive text.
_HASH_MULTIPLIER = 0x9E3779B1
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 1 << 32)


def cartesian_tree_nodes(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> np.ndarray:
    """Return rows ``low``, ``centre`` and ``high`` for tree nodes spanning at least ``width`` tokens, in text order.

    ``centre`` is the index of the minimum hash in ``[low, high)``. All texts' trees are built together, level by level.
    """
    tie_breaks = np.arange(len(hashes), dtype=np.uint32) * np.uint32(_HASH_MULTIPLIER)
    ranks = np.append(hashes >> 32 << 32 | tie_breaks, np.uint64(0))
    spans = np.column_stack([offsets[:-1], offsets[1:]])
    nodes = [np.empty((0, 3), np.int64)]
    while len(spans := spans[spans[:, 1] - spans[:, 0] >= width]):
        min_ranks = np.minimum.reduceat(ranks, spans.ravel())[::2]
        centres = (
            min_ranks.astype(np.uint32) * np.uint32(_HASH_MULTIPLIER_INVERSE)
        ).astype(np.int64)
        nodes.append(np.column_stack([spans[:, 0], centres, spans[:, 1]]))
        spans = np.column_stack(
            [spans[:, 0], centres, centres + 1, spans[:, 1]]
        ).reshape(-1, 2)
    nodes = np.concatenate(nodes)
    return nodes[np.argsort(nodes[:, 1])].T


def pack_windows_by_bucket(windows: Columns, n_buckets: int) -> Columns:
    """Hash-partition a slice's windows by signature and pack them by bucket.

    To avoid skew, only one window per signature in the slice is keyed by the signature alone. The rest are already
    known to be duplicates and are salted with their document ID, which spreads a hot signature across buckets.
    """
    fields = {name: np.asarray(values) for name, values in windows.items()}
    order = np.argsort(fields["signature"])
    is_run_start = run_start_mask(fields["signature"][order])
    is_duplicate, is_first = np.empty((2, len(order)), bool)
    is_duplicate[order], is_first[order] = (
        ~(is_run_start & np.roll(is_run_start, -1)),
        is_run_start,
    )
    keys = np.where(
        is_first, fields["signature"], fields["signature"] ^ fields["doc_id"]
    )
    return pack_records(
        mix64(keys.view(np.uint64)) % n_buckets,
        _WINDOW_DTYPE,
        recurs=is_duplicate,
        **fields,
    )


def recurring_windows(bucket: pa.Table) -> pa.Table:
    """Return the windows in a :func:`pack_windows_by_bucket` bucket whose signature occurs more than once."""
    windows = unpack_records(bucket["records"].to_pylist(), _WINDOW_DTYPE, "signature")
    is_run_start = run_start_mask(windows["signature"])
    is_duplicate = windows.pop("recurs") | ~(is_run_start & np.roll(is_run_start, -1))
    return pa.table({name: values[is_duplicate] for name, values in windows.items()})


class _Match(NamedTuple):
    """Matching token ranges in a target text and its source."""

    start: int
    end: int
    source_start: int
    source_end: int

    def similarity(self, target: Sequence[int], source: Sequence[int]) -> float:
        target_set = set(target[self.start : self.end])
        source_set = set(source[self.source_start : self.source_end])
        return len(target_set & source_set) / len(target_set | source_set)


def _find_matching_runs(
    target: Sequence[int], source: Sequence[int]
) -> Iterator[_Match]:
    """Greedily yield runs of ``target`` that occur in ``source``, preferring an occurrence after the previous match."""
    positions_by_token: dict[int, list[int]] = {}
    for position, token in enumerate(source):
        positions_by_token.setdefault(token, []).append(position)
    pos = source_pos = 0
    while pos < len(target):
        if not (candidates := positions_by_token.get(target[pos])):
            pos += 1
            continue
        start = pos
        source_start = source_pos = candidates[
            bisect_left(candidates, source_pos) % len(candidates)
        ]
        while (
            pos < len(target)
            and source_pos < len(source)
            and target[pos] == source[source_pos]
        ):
            pos, source_pos = pos + 1, source_pos + 1
        yield _Match(start, pos, source_start, source_pos)


def _rolling_hashes(tokens: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of ``width`` tokens by repeatedly doubling the hashed span."""
    span = 1
    while step := min(span, width - span):
        tokens = mix64(tokens[:-step]) + tokens[step:]
        span = span + step
    return tokens


def _group_runs_into_chains(
    runs: list[_Match], are_linked: Callable[[_Match, _Match], bool]
) -> Iterator[list[_Match]]:
    breaks = (i for i, pair in enumerate(pairwise(runs), 1) if not are_linked(*pair))
    return (runs[start:stop] for start, stop in pairwise([0, *breaks, len(runs)]))


@dataclass(frozen=True)
class PassageRule:
    """Matching criteria and MinHash parameters for near-duplicate passage detection.

    A passage has at least ``min_words`` words, and its shingle set has a Jaccard similarity of at least ``threshold``
    with its source's, regardless of order. To avoid including original text, it must begin and end with shingles from
    the source and contain at most ``max_gap`` consecutive unmatched shingles.

    Two subsequences are a candidate pair if at least ``min_collisions`` of their ``n_hashes`` MinHashes match. With the
    defaults, the false negative rate for a pair exactly at the threshold is 8 in 100,000.
    """

    min_words: int = 50
    shingle_words: int = 5
    threshold: float = 0.8
    n_hashes: int = 8
    min_collisions: int = 2

    @property
    def min_tokens(self) -> int:
        return self.min_words - self.shingle_words + 1

    @property
    def min_equal(self) -> int:
        """The minimum number of tokens a passage must share with its source."""
        return ceil(round(self.threshold * self.min_tokens, 6))

    @property
    def max_gap(self) -> int:
        """The maximum number of consecutive tokens in which a passage may differ from its source."""
        return self.min_words // 2

    def compact_windows(self, batch: pa.RecordBatch) -> Columns:
        """Compute the compact windows of each ``doc_id`` and ``text`` row for every hash function."""
        words = Words.of(batch["text"])
        tokens, offsets = words.shingles(self.shingle_words)
        parts = []
        for multiplier in random_uint64(self.n_hashes, 4) | 1:
            low, centre, high = cartesian_tree_nodes(
                tokens * multiplier, offsets, self.min_tokens
            )
            first = np.maximum(low, centre - self.min_tokens + 1)
            last = np.minimum(centre, high - self.min_tokens)
            parts.append((mix64(tokens[centre] + multiplier), first, last))
        signatures, first, last = map(np.concatenate, zip(*parts))
        text_idx = np.searchsorted(offsets, first, "right") - 1
        # Merge adjacent windows with the same signature, which occur in repetitive text.
        is_start = run_start_mask(signatures, text_idx)
        signatures = signatures[is_start]
        text_idx = text_idx[is_start]
        first = first[is_start]
        last = last[np.roll(is_start, -1)]
        word_shift = (words.offsets - offsets)[text_idx]
        return {
            "signature": signatures.view(np.int64),
            "doc_id": batch["doc_id"].take(text_idx),
            "start": words.starts[first + word_shift],
            "last_start": words.starts[last + word_shift],
            "end": words.ends[last + word_shift + self.min_words - 1],
        }

    def colliding_stretches(
        self, windows: pa.RecordBatch, keys: Sequence[str]
    ) -> Columns:
        """Interval join: merge each key's overlapping windows, keeping spans that reach ``min_collisions`` somewhere.

        Windows from the same hash function never overlap, so the number of active windows at a window's start equals
        the number of colliding hash functions. If ``source_start`` and ``source_end`` are present, each span gets the
        range enclosing those of its windows.
        """
        columns = sorted_columns(windows, [*keys, "start"])
        # Shift each key's positions past the previous key's, so that a single sweep handles all keys.
        shift = np.cumsum(run_start_mask(*(columns[key] for key in keys))) << 32
        starts, last_starts, ends = (
            shift + columns[name] for name in ("start", "last_start", "end")
        )
        n_active = np.arange(1, len(starts) + 1) - np.searchsorted(
            np.sort(last_starts), starts
        )
        group_starts = np.flatnonzero(
            starts > np.append(-1, np.maximum.accumulate(ends)[:-1])
        )
        is_candidate = (
            np.maximum.reduceat(n_active, group_starts) >= self.min_collisions
        )
        reducers = {
            name: np.maximum if name in ("end", "source_end") else np.minimum
            for name in columns
        }
        return {
            name: reducers[name].reduceat(values, group_starts)[is_candidate]
            for name, values in columns.items()
        }

    def verified_passages(self, batch: pa.RecordBatch) -> Columns:
        """Return the passages that each ``text`` excerpt, at byte offset ``start``, duplicates from ``source_text``."""
        target = Words.of(batch["text"])
        source = Words.of(batch["source_text"])
        target_tokens, target_offsets = target.shingles(self.shingle_words)
        source_tokens, source_offsets = source.shingles(self.shingle_words)
        passages = []
        for row, pair in enumerate(
            batch.drop_columns(["text", "source_text"]).to_pylist()
        ):
            target_slice = target_tokens[target_offsets[row] : target_offsets[row + 1]]
            source_slice = source_tokens[source_offsets[row] : source_offsets[row + 1]]
            passages.extend(
                self.passages_of_pair(
                    pair,
                    target.bounds(row),
                    target_slice,
                    source.bounds(row),
                    source_slice,
                )
            )
        names = (field.split()[0] for field in PASSAGES_SCHEMA.split(","))
        return {name: [passage[name] for passage in passages] for name in names}

    def passages_of_pair(
        self,
        pair: dict,
        bounds: tuple,
        tokens: np.ndarray,
        source_bounds: tuple,
        source_tokens: np.ndarray,
    ) -> Iterator[dict]:
        """Yield the passages shared by two excerpts, given the :meth:`Words.bounds` and tokens of each."""
        (starts, ends), (source_starts, source_ends), end_shift = (
            bounds,
            source_bounds,
            self.shingle_words - 2,
        )
        aligned = self._passages(tokens.tolist(), source_tokens.tolist())
        for match, similarity in (
            *aligned,
            *self._ambiguous_repeats(tokens, source_tokens),
        ):
            yield pair | {
                "start": pair["start"] + starts[match.start],
                "end": pair["start"] + ends[match.end + end_shift],
                "source_start": pair["source_start"]
                + source_starts[match.source_start],
                "source_end": pair["source_start"]
                + source_ends[match.source_end + end_shift],
                "n_words": match.end - match.start + end_shift + 1,
                "similarity": similarity,
            }

    def _ambiguous_repeats(
        self, target: np.ndarray, source: np.ndarray
    ) -> Iterator[tuple[_Match, float]]:
        """Yield a small covering set of exact matches when duplicate source tokens could cause a misalignment."""
        width = self.min_tokens
        if (
            min(len(target), len(source)) < width
            or run_start_mask(np.sort(source)).all()
        ):
            return
        source_hashes, source_positions = np.unique(
            _rolling_hashes(source, width), return_index=True
        )
        target_hashes = _rolling_hashes(target, width)
        hash_idx = np.searchsorted(source_hashes, target_hashes) % len(source_hashes)
        starts = np.flatnonzero(source_hashes[hash_idx] == target_hashes).tolist()
        i = 0
        while i < len(starts):
            start = starts[i]
            source_start = int(source_positions[hash_idx[starts[i]]])
            max_length = min(len(target) - start, len(source) - source_start)
            length = int(
                np.append(
                    target[start:][:max_length] != source[source_start:][:max_length],
                    True,
                ).argmax()
            )
            if length >= width:
                yield _Match(
                    start, start + length, source_start, source_start + length
                ), 1.0
            i = max(i + 1, bisect_right(starts, start + length) - 1)

    def _passages(
        self, target: list[int], source: list[int]
    ) -> Iterator[tuple[_Match, float]]:
        """Group nearby matching runs into chains and verify each chain."""

        def are_close_in_target(run: _Match, next_run: _Match) -> bool:
            return next_run.start - run.end <= self.max_gap

        def are_aligned_in_source(run: _Match, next_run: _Match) -> bool:
            return 0 <= next_run.source_start - run.source_end <= self.max_gap

        runs = (
            [_Match(0, len(target), 0, len(source))]
            if target == source
            else list(_find_matching_runs(target, source))
        )
        for chain in _group_runs_into_chains(runs, are_close_in_target):
            if sum(run.end - run.start for run in chain) < self.min_equal:
                continue
            if any(
                next_run.source_start < run.source_end
                for run, next_run in pairwise(chain)
            ):
                yield from self._rearranged_stretches(chain, target, source)
            for aligned in _group_runs_into_chains(chain, are_aligned_in_source):
                yield from self._similar_stretches(aligned, target, source)

    def _rearranged_stretches(
        self, runs: list[_Match], target: list[int], source: list[int]
    ) -> Iterator[tuple[_Match, float]]:
        """From each run, yield the longest span that is similar enough to the source range enclosing its runs.

        Only a token's first occurrence in the chain counts as a match, so the counts give a lower bound on similarity.
        """
        seen: set[int] = set()
        n_matched = np.zeros(len(runs) + 1, np.int64)
        for i, run in enumerate(runs, 1):
            seen.update(target[run.start : run.end])
            n_matched[i] = len(seen)
        starts, ends, source_starts, source_ends = np.array(runs).T
        i = 0
        while n_matched[-1] - n_matched[i] >= self.min_equal:
            low = np.minimum.accumulate(source_starts[i:])
            high = np.maximum.accumulate(source_ends[i:])
            n_shared = n_matched[i + 1 :] - n_matched[i]
            lengths = ends[i:] - starts[i]
            is_similar = n_shared / (lengths + high - low - n_shared) >= self.threshold
            for last in np.flatnonzero(is_similar & (lengths >= self.min_tokens))[
                -1:
            ].tolist():
                match = _Match(
                    runs[i].start, runs[i + last].end, int(low[last]), int(high[last])
                )
                yield match, match.similarity(target, source)
                i += last
            i += 1

    def _similar_stretches(
        self, runs: list[_Match], target: list[int], source: list[int]
    ) -> Iterator[tuple[_Match, float]]:
        """Yield a small covering set of the long and similar enough spans, each verified by exact Jaccard similarity.

        With m matching tokens in spans of lengths a and b, m / (a + b - m) reaches the threshold t when
        (1 + t) m - t (a + b) >= 0. That is a difference of prefix scores, so binary search finds the farthest end.
        """

        def prefix_score(n_matched: int, pos: int, source_pos: int) -> float:
            return round(
                (1 + self.threshold) * n_matched - self.threshold * (pos + source_pos),
                6,
            )

        n_matched = [0, *accumulate(run.end - run.start for run in runs)]
        negated_scores = [
            -prefix_score(n, run.end, run.source_end)
            for n, run in zip(n_matched[1:], runs)
        ]
        suffix_min = list(accumulate(reversed(negated_scores), min))[::-1]
        candidates = []
        for i, first in enumerate(runs):
            last = runs[
                max(
                    bisect_right(
                        suffix_min,
                        -prefix_score(n_matched[i], first.start, first.source_start),
                    )
                    - 1,
                    i,
                )
            ]
            longest = _Match(first.start, last.end, first.source_start, last.source_end)
            candidates += (
                match
                for match in (longest, first)
                if match.end - match.start >= self.min_tokens
            )

        # Greedy interval cover: of the spans starting in the covered range (or else the next ones), take the farthest end.
        covered_end, i, heap = 0, 0, []
        while i < len(candidates) or heap:
            limit = covered_end if heap else max(covered_end, candidates[i].start)
            while i < len(candidates) and candidates[i].start <= limit:
                heappush(heap, (-candidates[i].end, candidates[i]))
                i += 1
            _, match = heappop(heap)
            if (
                match.end > covered_end
                and (similarity := match.similarity(target, source)) >= self.threshold
            ):
                covered_end = match.end
                yield match, similarity
