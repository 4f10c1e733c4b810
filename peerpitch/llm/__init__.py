"""Operators that prepare a text corpus for training language models. Nothing else in the library depends on them.

A corpus is a DataFrame with a ``text`` column and, where documents need an identifier, an integer ``doc_id``. Every
operator treats null text as empty, replaces invalid UTF-8 with U+FFFD, processes text of any length without truncation,
and returns an empty result for empty input. Extra columns never affect the result, whatever their names: operators that
add columns pass them through, overwriting any that share a name with an output column, and other operators drop them.
"""
