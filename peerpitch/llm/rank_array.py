"""Vectorized BPE pair merging on contiguous rank arrays.

Each word is a row of token IDs, with a parallel row holding the merge rank of each adjacent pair. A merge step finds
the minimum rank, merges that pair, and recomputes the two neighbouring ranks. Words with the same token count are
batched into one matrix and merged together, then combined with the batch of words that are one token shorter.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from peerpitch.llm.arrays import numbered, lengths_to_offsets

# Words with more tokens than this are merged individually, using fewer scans.
SHORT_WORD = 128


@dataclass(frozen=True)
class MergeTable:
    """Lookup table of BPE merge rules.

    ``pairs[i]`` packs two token IDs whose merge has rank ``ranks[i]``, and rank ``r`` produces token ``products[r]``.
    ``is_ordered`` is true if no merge consumes a token produced by itself or a later merge, as in trained tables.
    """

    pairs: np.ndarray
    ranks: np.ndarray
    products: np.ndarray
    is_ordered: bool

    @classmethod
    def of(cls, merges: Sequence[tuple[int, int, int]]) -> "MergeTable":
        """Build a table from ``(left, right, merged)`` IDs in rank order. A duplicate pair takes its last rank."""
        left, right, merged_ids = np.array(merges, np.int64).reshape(-1, 3).T
        n_merges = len(merged_ids)
        pairs, reversed_indices = np.unique(
            (left << 32 | right)[::-1], return_index=True
        )
        rank_by_merged_id = {
            merged_id: rank for rank, (_, _, merged_id) in enumerate(merges)
        }
        is_ordered = all(
            rank_by_merged_id.get(token_id, -1) < rank
            for rank, merge in enumerate(merges)
            for token_id in merge[:2]
        )
        # Append a sentinel larger than any pair so that searchsorted always returns a valid index.
        ranks = np.append(n_merges - 1 - reversed_indices, n_merges).astype(np.int32)
        return cls(
            np.append(pairs, np.iinfo(np.int64).max),
            ranks,
            merged_ids.astype(np.int32),
            is_ordered,
        )

    @property
    def no_merge(self) -> int:
        """The sentinel rank for a pair with no merge rule."""
        return len(self.products)

    def merge(
        self, token_ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge each word's lowest-rank pair (leftmost on ties) until no rule applies. Return token IDs and offsets."""
        widths = np.diff(offsets)
        merged_ids = token_ids.copy()
        merged_widths = widths.copy()
        for word_indices, rows in self._merge_short(token_ids, offsets):
            (
                merged_ids[offsets[word_indices, None] + np.arange(rows.shape[1])],
                merged_widths[word_indices],
            ) = (rows, rows.shape[1])
        for word_idx in np.flatnonzero(widths > SHORT_WORD):
            row = self._merge_long(
                token_ids[offsets[word_idx] : offsets[word_idx + 1]].copy()
            )
            merged_ids[offsets[word_idx] :][: len(row)], merged_widths[word_idx] = (
                row,
                len(row),
            )
        word_idx, position = numbered(merged_widths)
        return merged_ids[offsets[word_idx] + position], lengths_to_offsets(
            merged_widths
        )

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self.pairs, pair_keys)
        return np.where(
            self.pairs[indices] == pair_keys, self.ranks[indices], self.no_merge
        )

    def _merge_short(
        self, token_ids: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices and token rows of fully merged short words, batched by final width in descending order."""
        widths = np.diff(offsets)
        max_width = int(widths.max(initial=1, where=widths <= SHORT_WORD))
        word_indices = np.empty(0, np.int64)
        rows = np.empty((0, max_width), np.int32)
        ranks = np.empty((0, max_width - 1), np.int32)
        for width in range(max_width, 1, -1):
            new_indices = np.flatnonzero(widths == width)
            new_rows = token_ids[offsets[new_indices, None] + np.arange(width)]
            word_indices = np.concatenate([word_indices, new_indices])
            rows = np.concatenate([rows, new_rows])
            ranks = np.concatenate(
                [ranks, self._rank(new_rows[:, :-1], new_rows[:, 1:])]
            )

            merge_positions = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(word_indices)), merge_positions]
            can_merge = min_ranks < self.no_merge
            yield word_indices[~can_merge], rows[~can_merge]

            keep_mask = can_merge[:, None] & (
                np.arange(width) != merge_positions[:, None]
            )
            word_indices = word_indices[can_merge]
            merge_positions = merge_positions[can_merge]
            row_indices = np.arange(can_merge.sum())
            rows = rows[keep_mask].reshape(len(word_indices), width - 1)
            ranks = ranks[keep_mask[:, :-1]].reshape(len(word_indices), width - 2)
            rows[row_indices, merge_positions] = self.products[min_ranks[can_merge]]
            for neighbour_positions in (merge_positions - 1, merge_positions):
                valid_rows = row_indices[
                    (neighbour_positions >= 0) & (neighbour_positions < width - 2)
                ]
                cols = neighbour_positions[valid_rows]
                ranks[valid_rows, cols] = self._rank(
                    rows[valid_rows, cols], rows[valid_rows, cols + 1]
                )
        yield word_indices, rows

    def _merge_long(self, row: np.ndarray) -> np.ndarray:
        """Apply all merges to a single long word.

        In an ordered table a merge never creates a lower-rank pair, so one scan handles all pairs of the minimum rank.
        The number of scans is then bounded by the number of merge rules, regardless of word length.
        """
        ranks = self._rank(row[:-1], row[1:])
        while (min_rank := ranks.min(initial=self.no_merge)) < self.no_merge:
            positions = np.flatnonzero(ranks == min_rank)[
                : None if self.is_ordered else 1
            ]
            # When matching pairs overlap, as in "aaaa", merge every other one.
            run_starts = np.maximum.accumulate(
                np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
            )
            positions = positions[(positions - run_starts) % 2 == 0]
            row[positions] = self.products[min_rank]
            row = np.delete(row, positions + 1)
            ranks = np.delete(ranks, positions)
            merged_positions = positions - np.arange(len(positions))
            stale_positions = np.concatenate(
                [
                    merged_positions[merged_positions > 0] - 1,
                    merged_positions[merged_positions < len(ranks)],
                ]
            )
            ranks[stale_positions] = self._rank(
                row[stale_positions], row[stale_positions + 1]
            )
        return row
