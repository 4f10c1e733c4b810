"""Tests for periodic run detection, compared with a brute-force search over every period and position."""

from itertools import groupby, product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from peerpitch.errors import PeerpitchError
from peerpitch.llm.automaton import SuffixAutomaton, find_maximal_runs
from peerpitch.llm.runs import RunRule, find_runs, most_repeated_run
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, table, with_conflicting_columns
from tests.test_plans import get_physical_plan


def brute_force_runs(words, min_words=6, min_repeats=4):
    min_periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        for is_equal, group in groupby(a == b for a, b in zip(words, words[period:])):
            group_size = len(list(group))
            if is_equal and group_size + period >= max(min_words, min_repeats * period):
                min_periods.setdefault((start, group_size + period), period)
            start += group_size
    return sorted(
        ((*span, period) for span, period in min_periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def result_by_brute_force(text, min_words=6, min_repeats=4):
    words = [word.decode() for word in (text or "").encode().split()]
    runs = brute_force_runs(words, min_words, min_repeats)
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return (
        len(words),
        runs,
        " ".join(word for i, word in enumerate(words) if i not in dropped),
    )


def fibonacci_word(n_letters):
    previous, current = "a", "ab"
    while len(current) < n_letters:
        previous, current = current, current + previous
    return current[:n_letters]


def test_automaton_matches_brute_force_on_all_short_sequences():
    for words in [
        *product("ab", repeat=12),
        *product("abc", repeat=8),
        fibonacci_word(600),
    ]:
        assert list(find_maximal_runs(words, 2, 2)) == brute_force_runs(words, 2, 2)


@pytest.mark.parametrize(
    "words",
    [fibonacci_word(10_000), "a" * 10_000, "b".join("a" * n for n in range(200))],
    ids=lambda words: words[:9],
)
def test_rotations_per_word_are_at_most_logarithmic(words, monkeypatch):
    rotations, rotate = [], SuffixAutomaton._rotate
    monkeypatch.setattr(
        SuffixAutomaton,
        "_rotate",
        lambda self, state: rotations.append(rotate(self, state)),
    )
    list(find_maximal_runs(words, 2, 2))
    assert len(rotations) < 2 * len(words) * len(words).bit_length()


NESTED_REPEATS = st.recursive(
    st.sampled_from(["a ", "A ", "b\n", "é c \t"]),
    lambda inner: st.tuples(
        st.lists(inner, max_size=3).map("".join), st.integers(1, 6)
    ).map(lambda x: x[0] * x[1]),
    max_leaves=6,
).map(lambda text: text[:900])


@settings(max_examples=300, deadline=None)
@given(
    st.lists(NESTED_REPEATS, min_size=1, max_size=4),
    st.sampled_from([(6, 4), (2, 2), (9, 3)]),
)
def test_span_pruning_misses_no_runs(texts, thresholds):
    actual = RunRule(*thresholds).apply(pa.array(texts)).to_pylist()
    actual = [
        (row["n_words"], [tuple(run.values()) for run in row["runs"]], row["collapsed"])
        for row in actual
    ]
    assert actual == [result_by_brute_force(text, *thresholds) for text in texts]


def test_sample_corpus_matches_brute_force(spark, texts):
    rows = find_runs(table(spark, texts.items())).collect()
    assert len(rows) == len(texts)
    assert all(row[2:] == result_by_brute_force(row.text) for row in rows)


def test_most_repeated_run_breaks_ties_by_first_occurrence(spark):
    texts = [
        "x y " * 4 + "z " * 6,
        "a b " * 6 + "c " * 6,
        "a b c " * 4 + "a . " + "d e " * 4 + "d",
        "none",
    ]
    result_df = find_runs(table(spark, enumerate(texts))).selectExpr(
        most_repeated_run()
    )
    assert [row[0] for row in result_df.collect()] == [
        (8, 6, 1),
        (0, 12, 2),
        (14, 9, 2),
        None,
    ]


def test_handles_edge_case_rows(spark):
    texts = [None, *EDGE_CASE_TEXTS, "no " * 5, "no " * 6, "no " * 6]
    phrase = prose(1, 50_000)
    docs_df = with_conflicting_columns(
        table(spark, [(None, text) for text in [*texts, f"once {f'{phrase} ' * 4}end"]])
    )
    result_df = find_runs(docs_df)
    *rows, long_row = result_df.select("n_words", "runs", "collapsed").collect()
    assert rows == list(map(result_by_brute_force, texts))
    assert long_row == (200_002, [(1, 200_000, 50_000)], f"once {phrase} end")
    assert find_runs(
        result_df
    ).columns == result_df.columns and "Exchange" not in get_physical_plan(result_df)
    assert find_runs(table(spark, [])).collect() == []
    with pytest.raises(PeerpitchError):
        RunRule(min_repeats=1)
