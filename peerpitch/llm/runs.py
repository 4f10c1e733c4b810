"""Detect periodic runs: spans that repeat the same word sequence, as seen in degenerate model output and spam.

Runs are found by the automaton in :mod:`~peerpitch.llm.automaton`. A bigram frequency prefilter skips spans that
cannot contain a run, which eliminates nearly all normal prose. The operator works row by row and needs no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from peerpitch.errors import PeerpitchError
from peerpitch.llm.arrays import (
    GOLDEN_GAMMA,
    to_list_array,
    to_struct_array,
    mix64,
    lengths_to_offsets,
    run_start_mask,
)
from peerpitch.llm.automaton import find_maximal_runs
from peerpitch.llm.frames import with_text_results

_RESULT_SCHEMA = "n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"

# Number of prefilter passes. The first counts bigrams per text, and later ones recount per remaining candidate span.
_N_COUNTS = 3


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened non-empty words with per-text offsets."""
    word_lists = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(word_lists.values).to_numpy() > 0
    return (
        word_lists.values.filter(is_word),
        lengths_to_offsets(is_word)[word_lists.offsets.to_numpy()],
    )


@dataclass(frozen=True)
class RunRule:
    """Thresholds for a run: at least ``min_words`` words and ``min_repeats`` repetitions of its smallest period."""

    min_words: int = 6
    min_repeats: int = 4

    def __post_init__(self) -> None:
        if self.min_repeats < 2:
            raise PeerpitchError("a run must hold its period at least twice")

    def stretches(self, word_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return sorted ``(start, end)`` candidate word spans such that every run is fully contained in one.

        Every bigram in a run occurs at least ``min_repeats - 1`` times within it, so no run can include a rarer
        bigram. Bigrams are counted in hash buckets, where collisions can only cause false positives.
        """
        group_ids = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        positions = np.flatnonzero(group_ids[1:] == group_ids[:-1])
        group_ids = group_ids[positions]
        is_span_start = np.empty(0, bool)
        for _ in range(_N_COUNTS):
            bigram_keys = (word_ids[positions] << 32 | word_ids[positions + 1]).view(
                np.uint64
            ) + group_ids.view(np.uint64) * GOLDEN_GAMMA
            buckets = (mix64(bigram_keys) >> 63 - len(positions).bit_length()).view(
                np.int64
            )
            is_frequent = np.bincount(buckets)[buckets] >= self.min_repeats - 1
            positions = positions[is_frequent]
            is_span_start = run_start_mask(positions - np.arange(len(positions)))
            group_ids = np.cumsum(is_span_start)
            is_long = np.bincount(group_ids)[group_ids] >= self.min_words - 1
            positions = positions[is_long]
            group_ids = group_ids[is_long]
            is_span_start = is_span_start[is_long]
        return np.column_stack(
            [positions[is_span_start], positions[np.roll(is_span_start, -1)] + 2]
        )

    def apply(self, texts: pa.Array) -> pa.Array:
        """Return a struct of ``n_words``, ``runs`` and ``collapsed`` for each text in the batch."""
        words, offsets = _split_words(texts)
        word_ids = words.dictionary_encode().indices.to_numpy().astype(np.int64)
        detected_runs = []
        keep_mask = np.ones(len(word_ids), bool)
        for span_start, span_end in self.stretches(word_ids, offsets).tolist():
            for start, length, period in find_maximal_runs(
                word_ids[span_start:span_end].tolist(), self.min_words, self.min_repeats
            ):
                detected_runs.append((span_start + start, length, period))
                keep_mask[span_start + start + period : span_start + start + length] = (
                    False
                )
        start, length, period = np.array(detected_runs, np.int64).reshape(-1, 3).T
        run_offsets = np.searchsorted(start, offsets)
        runs = to_struct_array(
            start=start - np.repeat(offsets[:-1], np.diff(run_offsets)),
            length=length,
            period=period,
        )
        collapsed = pc.binary_join(
            to_list_array(
                words.filter(keep_mask).cast(pa.string()),
                lengths_to_offsets(keep_mask)[offsets],
            ),
            " ",
        )
        return to_struct_array(
            n_words=np.diff(offsets),
            runs=to_list_array(runs, run_offsets),
            collapsed=collapsed,
        )


def find_runs(docs_df: DataFrame, rule: RunRule = RunRule()) -> DataFrame:
    """Detect periodic runs in each row's text and add ``n_words``, ``runs`` and ``collapsed`` columns.

    Words are split on ASCII whitespace and compared exactly. A run is a maximal span in which words ``period`` apart
    are equal, where ``period`` is the smallest such distance. ``start`` is the zero-based index of its first word.
    Runs may overlap or nest, and are sorted by start and then period. ``collapsed`` drops every word after the first
    period of any run and joins the remaining words with single spaces.

    Null or blank text has no runs and collapses to an empty string. Duplicate rows each get their own result.
    """
    return with_text_results(docs_df, rule.apply, _RESULT_SCHEMA)


def most_repeated_run(runs_col: str = "runs") -> str:
    """Build a SQL expression that selects the run with the highest ``length / period``, or null if there are none.

    Ratios are compared exactly, and ties resolve to the first run.
    """
    has_higher_ratio = "run.length * best.period > best.length * run.period"
    return f"aggregate({runs_col}, get({runs_col}, 0), (best, run) -> if({has_higher_ratio}, run, best))"
