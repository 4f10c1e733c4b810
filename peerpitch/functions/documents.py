"""Strict JSON parsing with no partial results."""

from pyspark.sql import DataFrame

from peerpitch.functions.sql import literal

# Matches up to and including the next NaN outside a string literal.
_BARE_NAN_PATTERN = r'\G((?:[^"N]++|"(?:[^"\\]++|\\.)*+")*+)NaN'


def replace_json_nan_with_null(text: str) -> str:
    """Replace every unquoted ``NaN`` in a JSON string with ``null``."""
    return f"if(contains({text}, 'NaN'), regexp_replace({text}, r'{_BARE_NAN_PATTERN}', '$1null'), {text})"


def with_parsed_json(df: DataFrame, text: str, schema: str) -> DataFrame:
    """Add a ``document`` column with the text parsed as ``schema``; null unless it is exactly one matching JSON value.

    ``from_json`` alone returns partial results for malformed input and ignores trailing content after a complete value.
    The text is therefore wrapped in an envelope: a map that must parse to exactly its two sentinel keys. The keys
    include the text's hash, so the input cannot close the envelope early and forge them. The ``inline`` generator stops
    Spark from re-parsing the JSON for every filter on the result.
    """
    envelope = (
        """concat('{"_values":{"<', _seal, '":', _text, ',">', _seal, '":null}}')"""
    )
    envelope_schema = literal(f"_values map<string, {schema}>, _broken string")
    options = "'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', '_broken'"
    is_valid = (
        "_broken IS NULL AND map_keys(_values) = array('<' || _seal, '>' || _seal)"
    )
    return (
        df.selectExpr("*", f"{text} AS _text")
        .selectExpr("*", "hex(xxhash64(_text)) AS _seal")
        .selectExpr(
            "*",
            f"inline(array(from_json({envelope}, {envelope_schema}, map({options}))))",
        )
        .selectExpr(
            "*", f"if({is_valid}, get(map_values(_values), 0), NULL) AS document"
        )
        .drop("_text", "_seal", "_values", "_broken")
    )
