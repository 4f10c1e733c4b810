"""Executor-side search for matching passages in all earlier sources that contain an excerpt's tokens.

Each excerpt comes with its ``known`` passages, and the words outside them are *uncovered*. A source is pruned only
when match counts prove that none of its passages can include an uncovered word.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from peerpitch.llm.arrays import numbered, run_start_mask
from peerpitch.llm.census import TOKEN_STATS_DTYPE
from peerpitch.llm.frames import Columns
from peerpitch.llm.parcels import unpack_records
from peerpitch.llm.windows import PassageRule
from peerpitch.llm.words import Words

PROBES_SCHEMA = "family bigint, probes array<bigint>, until bigint"

# An excerpt scans its sources in batches that start small and grow to about this many token matches.
_FIRST_TURN, _MATCHES_PER_TURN = 8, 1 << 15
# Fixed-point scale for scores, in integer units per token.
_PARTS = 1000


def _uncovered_word_indices(
    word_starts: np.ndarray, known_passages: list[dict] | None
) -> np.ndarray:
    is_uncovered = np.ones(len(word_starts), bool)
    for passage in known_passages or ():
        is_uncovered[
            slice(*np.searchsorted(word_starts, [passage["start"], passage["end"]]))
        ] = False
    return np.flatnonzero(is_uncovered)


def _unfillable_gap_sizes(positions: np.ndarray, is_unique: np.ndarray) -> np.ndarray:
    """Count the source tokens between each match and the previous one, for gaps that no match in any order can fill."""
    gaps = np.zeros(len(positions), np.int64)
    sorted_positions = np.sort(positions)
    gap_ends = 1 + np.flatnonzero(
        (np.diff(positions) > 1) & is_unique[1:] & is_unique[:-1]
    )
    gap_ends = gap_ends[
        sorted_positions[np.searchsorted(sorted_positions, positions[gap_ends]) - 1]
        == positions[gap_ends - 1]
    ]
    gaps[gap_ends] = positions[gap_ends] - positions[gap_ends - 1] - 1
    return gaps


class _TokenIndex:
    """Inverted index of where ``query_tokens`` occur in each source. Sources below ``min_matches`` are excluded.

    Positions do not count query tokens that repeat within a source, because those could match elsewhere.
    """

    def __init__(
        self,
        tokens: np.ndarray,
        offsets: np.ndarray,
        query_tokens: np.ndarray,
        min_matches: int,
    ):
        self._n_sources = len(offsets) - 1
        self._tokens = np.unique(query_tokens)
        self._n_needed = min_matches
        token_ids = np.searchsorted(self._tokens, tokens) % len(self._tokens)
        positions = np.flatnonzero(self._tokens[token_ids] == tokens)
        source_idx = np.searchsorted(offsets, positions, "right") - 1
        has_min_matches = np.bincount(source_idx)[source_idx] >= min_matches
        positions = positions[has_min_matches]
        source_idx = source_idx[has_min_matches]
        self._keys, first_idx, entry_idx, self._count = np.unique_all(
            token_ids[positions] * self._n_sources + source_idx
        )
        is_counted = np.ones(len(tokens), bool)
        is_counted[positions[self._count[entry_idx] > 1]] = False
        self._source = source_idx[first_idx].astype(np.min_scalar_type(self._n_sources))
        self._place = np.cumsum(is_counted)[positions[first_idx]]

    def _entries(self, tokens: np.ndarray, *source_indices: int) -> list[np.ndarray]:
        """Return the offset of each token's index entry for each given source, or its insertion point if absent."""
        keys = np.searchsorted(self._tokens, tokens) * self._n_sources
        return [
            np.searchsorted(self._keys, keys + source_idx)
            for source_idx in source_indices
        ]

    def matches(
        self, tokens: np.ndarray, n_sources: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of matches in the first ``n_sources`` as (source indices, positions in ``tokens``, gaps).

        A gap is a lower bound on the source tokens skipped before the match, or -1 for a source's first match.
        """
        _, inverse, query_counts = np.unique(
            tokens, return_inverse=True, return_counts=True
        )
        query_counts, start = query_counts[inverse], 0
        while start < n_sources:
            stop = min(
                start
                + min(3 * start + _FIRST_TURN, 1 + _MATCHES_PER_TURN // len(tokens)),
                n_sources,
            )
            low, high, end = self._entries(tokens, start, stop, n_sources)
            high, start = (
                (end, n_sources)
                if (end - low).sum() <= _FIRST_TURN * len(tokens)
                else (high, stop)
            )
            query_idx, entry_offsets = numbered(high - low)
            entries = low[query_idx] + entry_offsets
            source_idx = self._source[entries]
            source_freq = self._count[entries]
            query_freq = query_counts[query_idx]
            # Cap the matches of a token repeated in the excerpt at its frequency in the source.
            has_min_matches = (
                np.bincount(source_idx, np.minimum(source_freq / query_freq, 1)).round()
                >= self._n_needed
            )
            if has_min_matches.any():
                order = np.argsort(source_idx, kind="stable")
                order = order[has_min_matches.take(source_idx[order])]
                gaps = _unfillable_gap_sizes(
                    self._place[entries[order]], (source_freq * query_freq == 1)[order]
                )
                gaps[run_start_mask(source_idx[order])] = -1
                yield source_idx[order], query_idx[order], gaps

    def places_held(self, tokens: np.ndarray, n_sources: int) -> np.ndarray:
        """Return the positions of the tokens that occur in any of the first ``n_sources``."""
        return np.flatnonzero(np.less(*self._entries(tokens, 0, n_sources)))


@dataclass(frozen=True)
class SourceSearch:
    """Finds the earlier excerpts that contribute an additional passage under ``rule``."""

    rule: PassageRule

    def probes(self, batch: pa.RecordBatch, reach: int) -> Columns:
        """Return the excerpts that may have another passage, with ``probes``: tokens of which its source must have one.

        ``seen`` holds statistics for the tokens that occur in earlier documents. A passage's rarest matching token is
        enough to find its source, so a token is a probe only if it could form a passage with tokens of similar or
        higher frequency. Tokens with the same ``roll`` occur in the same sources, and excerpts in the same ``family``
        mostly share their sources. ``until`` is an exclusive upper bound on source IDs that admits roughly ``reach``
        sources at most. It equals the excerpt's own ID once all sources are included.
        """
        words, results = Words.of(batch["text"]), []
        tokens, offsets = words.shingles(self.rule.shingle_words)
        for row, excerpt in enumerate(
            batch.select(["doc_id", "start", "known", "seen"]).to_pylist()
        ):
            uncovered = _uncovered_word_indices(
                excerpt["start"] + words.bounds(row)[0], excerpt["known"]
            )
            if not len(uncovered):
                continue
            positions, doc_freqs, earliest_ids, source_set_hashes = unpack_records(
                [excerpt["seen"]], TOKEN_STATS_DTYPE, "place"
            ).values()
            freq_buckets = np.log2(doc_freqs).astype(np.int64)
            is_probe = np.zeros(len(positions), bool)
            remaining = np.arange(len(positions))
            while len(
                remaining := remaining[
                    self._promising(
                        positions[remaining], np.zeros_like(remaining), uncovered
                    )
                ]
            ):
                is_rarest = freq_buckets[remaining] == freq_buckets[remaining].min()
                is_probe[remaining[is_rarest]], remaining = True, remaining[~is_rarest]
            if len(probe_idx := np.flatnonzero(is_probe)):
                distinct_idx = probe_idx[
                    np.unique(source_set_hashes[probe_idx], return_index=True)[1]
                ]
                probes = tokens[offsets[row] + positions[distinct_idx]].view(np.int64)
                most_frequent = probe_idx[doc_freqs[probe_idx].argmax()]
                family = int(earliest_ids[most_frequent])
                doc_id = excerpt["doc_id"]
                id_limit = min(
                    doc_id,
                    family
                    + 1
                    + (doc_id - family) * reach // int(doc_freqs[most_frequent]),
                )
                results.append(
                    {"row": row, "family": family, "probes": probes, "until": id_limit}
                )
        selected_rows = batch.take(
            np.array([excerpt["row"] for excerpt in results], np.int64)
        )
        probe_columns = {
            name: [excerpt[name] for excerpt in results]
            for name in ("family", "probes", "until")
        }
        return (
            dict(zip(selected_rows.column_names, selected_rows.columns)) | probe_columns
        )

    def passages(self, excerpts: pa.Table, sources: pa.Table) -> Iterator[dict]:
        """Yield the passages that include uncovered words of each excerpt, scanning the earliest sources first.

        ``taken`` holds the start offsets of the newly covered words. The search for an excerpt stops at its ``until``
        ID, if present, or as soon as all sources combined could not cover another word.
        """
        if not (excerpts.num_rows and sources.num_rows):
            return
        sources = sources.sort_by(
            [("source_id", "ascending"), ("source_start", "ascending")]
        )
        query_words = Words.of(excerpts["text"].combine_chunks())
        source_words = Words.of(sources["source_text"].combine_chunks())
        (query_tokens, query_offsets), (tokens, offsets) = (
            words.shingles(self.rule.shingle_words)
            for words in (query_words, source_words)
        )
        index = _TokenIndex(tokens, offsets, query_tokens, self.rule.min_equal)
        source_ids = sources["source_id"].to_numpy()
        source_keys = sources.select(["source_id", "source_start"]).to_pylist()
        for row, excerpt in enumerate(excerpts.drop_columns("text").to_pylist()):
            word_starts = (
                excerpt["start"]
                + query_words.starts[
                    query_words.offsets[row] : query_words.offsets[row + 1]
                ]
            )
            uncovered = _uncovered_word_indices(word_starts, excerpt.pop("known"))
            excerpt_tokens = query_tokens[query_offsets[row] : query_offsets[row + 1]]
            n_sources = int(
                np.searchsorted(source_ids, excerpt.get("until", excerpt["doc_id"]))
            )
            candidates = self._hopeful(
                index.places_held(excerpt_tokens, n_sources), uncovered
            )
            for match_sources, match_idx, gaps in (
                index.matches(excerpt_tokens[candidates], n_sources)
                if len(candidates)
                else ()
            ):
                positions = candidates[match_idx]
                n_uncovered = len(uncovered)
                for source_idx in np.unique(
                    match_sources[self._promising(positions, gaps, uncovered)]
                ).tolist():
                    # Recheck, since earlier sources may already have covered the words this one could add.
                    source_slice = slice(
                        *np.searchsorted(match_sources, [source_idx, source_idx + 1])
                    )
                    if not self._promising(
                        positions[source_slice], gaps[source_slice], uncovered
                    ).any():
                        continue
                    pair = excerpt | source_keys[source_idx]
                    source_tokens = tokens[
                        offsets[source_idx] : offsets[source_idx + 1]
                    ]
                    for passage in self.rule.passages_of_pair(
                        pair,
                        query_words.bounds(row),
                        excerpt_tokens,
                        source_words.bounds(source_idx),
                        source_tokens,
                    ):
                        in_passage = (word_starts[uncovered] >= passage["start"]) & (
                            word_starts[uncovered] < passage["end"]
                        )
                        if in_passage.any():
                            yield passage | {
                                "taken": word_starts[uncovered[in_passage]]
                            }
                            uncovered = uncovered[~in_passage]
                if len(uncovered) < n_uncovered and not len(
                    self._hopeful(candidates, uncovered)
                ):
                    break

    def _hopeful(self, positions: np.ndarray, uncovered: np.ndarray) -> np.ndarray:
        """Return the positions that pass :meth:`_promising` in the best case: a source with exactly these tokens."""
        return positions[
            self._promising(positions, np.zeros_like(positions), uncovered)
        ]

    def _promising(
        self, positions: np.ndarray, source_gaps: np.ndarray, uncovered: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the matches whose chain has a sufficiently long and similar span with an uncovered word.

        Chaining and scoring are the same as in the verification step. The penalty for a chain break exceeds what any
        two chains can score.
        """
        if not (len(positions) and len(uncovered)):
            return np.zeros(len(positions), bool)
        rule = self.rule
        gaps = np.diff(positions, prepend=positions[0]) - 1
        is_break = (source_gaps < 0) | (gaps < 0) | (gaps > rule.max_gap)
        chain_ids = np.cumsum(is_break)
        upper_bound = int(positions.max()) + rule.min_words
        token_cost = int(rule.threshold * _PARTS)
        cum_score = np.cumsum(
            np.where(
                is_break,
                -2 * upper_bound * _PARTS,
                _PARTS - token_cost * (1 + gaps + source_gaps),
            )
        )
        # Only consider run starts: extending a span back to the start of its first run of matches never lowers its score.
        run_starts = np.flatnonzero(gaps | source_gaps)
        next_uncovered = np.append(uncovered, upper_bound)[
            np.searchsorted(uncovered, positions[run_starts])
        ]
        min_end_positions = (
            np.clip(
                next_uncovered, positions[run_starts] + rule.min_words - 1, upper_bound
            )
            - rule.shingle_words
            + 1
        )
        min_end_idx = np.searchsorted(
            chain_ids * upper_bound + positions,
            chain_ids[run_starts] * upper_bound + min_end_positions,
        )
        suffix_max = np.append(
            np.maximum.accumulate(cum_score[::-1])[::-1], np.iinfo(np.int64).min
        )
        is_candidate = np.zeros(chain_ids[-1] + 1, bool)
        is_candidate[
            chain_ids[
                run_starts[
                    suffix_max[min_end_idx]
                    >= cum_score[run_starts] - (_PARTS - token_cost)
                ]
            ]
        ] = True
        return is_candidate[chain_ids]
