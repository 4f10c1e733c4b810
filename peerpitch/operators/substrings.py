"""Substring join that uses an n-gram index to avoid a cross join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from peerpitch.functions.sql import literal_list
from peerpitch.staging import lookup

_NGRAM_SIZES = (16, 8, 4, 2, 1, 0)


def join_on_substring(
    texts: DataFrame,
    text_col: str,
    substrings: DataFrame,
    substring_col: str,
    on: Sequence[str] = (),
) -> DataFrame:
    """Join rows with equal ``on`` keys where ``text_col`` contains ``substring_col`` as a literal substring.

    Each text is exploded into n-grams of a few fixed sizes. Each substring uses its longest prefix of one of those
    sizes as an equi-join key, and candidates are then verified against the full substring. Only the first
    occurrence counts, so every pair appears once. A null text matches only the empty substring.
    """
    text_expr = f"coalesce({text_col}, '')"
    ngrams = (
        texts.selectExpr(
            "*",
            f"length({text_expr}) AS _length",
            f"explode(array({literal_list(_NGRAM_SIZES)})) AS _size",
        )
        .filter("_size <= _length")
        .selectExpr(
            "*", "explode(sequence(1, if(_size = 0, 1, _length - _size + 1))) AS _start"
        )
        .selectExpr("*", f"substr({text_expr}, _start, _size) AS _anchor")
    )
    size_cases = " ".join(
        f"WHEN length({substring_col}) >= {size} THEN {size}" for size in _NGRAM_SIZES
    )
    keyed_substrings = substrings.selectExpr(
        "*", f"left({substring_col}, CASE {size_cases} END) AS _anchor"
    )
    return (
        ngrams.join(lookup(keyed_substrings), [*on, "_anchor"])
        .filter(f"_size = 0 OR instr({text_expr}, {substring_col}) = _start")
        .drop("_length", "_size", "_start", "_anchor")
    )
