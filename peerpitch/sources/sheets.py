"""Parser for a provider's season stat sheets: CSV files with two header rows, the group and the stat.

Columns vary between sheets, so no single schema fits them all and they are parsed with Spark's string functions.
"""

from pyspark.sql import DataFrame

from peerpitch.staging import spread

# Matches one cell and its trailing comma. A quoted cell may contain commas and escaped (doubled) quotes.
_CELL_PATTERN = r'((?:"(?:[^"]++|"")*+"|(?!"))[^,]*+),'
_QUOTED_PATTERN = r'\A"((?:[^"]++|"")*+)"'

_LINES_EXPR = r"filter(split(body, r'\r?\n'), line -> line <> '')"
_UNQUOTE_EXPR = f"""if(startswith(cell, '"'), replace(regexp_replace(cell, r'{_QUOTED_PATTERN}', '$1'), '""', '"'), cell)"""
# Splits a line into cells, or returns null if it has an unclosed quote.
_CELLS_EXPR = rf"""CASE WHEN NOT contains(line, '"') THEN split(line, ',')
    WHEN (line || ',') RLIKE r'\A(?:{_CELL_PATTERN})*+\z'
    THEN transform(regexp_extract_all(line || ',', r'{_CELL_PATTERN}'), cell -> {_UNQUOTE_EXPR}) END"""
_PARSE_ERROR_EXPR = """CASE
    WHEN lines IS NULL THEN 'no_body'
    WHEN size(lines) < 2 THEN 'no_header'
    WHEN exists(lines, cells -> cells IS NULL) THEN 'unclosed_quote'
    WHEN exists(lines, cells -> size(cells) <> size(get(lines, 0))) THEN 'uneven_lines'
    WHEN size(get(lines, 0)) < 2 THEN 'single_column' END"""


def flat_name(group: str, stat: str) -> str:
    """Return SQL that flattens a two-level header to snake case: ``(Standard, SoT%)`` becomes ``standard_sot_pct``.

    Blank and ``Unnamed`` levels are dropped, unless that would drop both.
    """
    named_levels = rf"filter(array({group}, {stat}), level -> NOT level RLIKE r'(?iU)\A\s*+(unnamed|\z)')"
    joined = f"array_join(if(size({named_levels}) > 0, {named_levels}, array({group}, {stat})), ' ')"
    normalized = f"lower(translate(replace(replace({joined}, '%', ' pct'), '+', ' plus '), '/-', '  '))"
    return rf"array_join(regexp_extract_all({normalized}, r'(?U)\S+', 0), '_')"


def parse_sheets(files: DataFrame) -> DataFrame:
    """Parse each file, replacing ``body`` with an ``error`` column and, where that is null, the sheet's content.

    ``headers`` holds the ``header_group``, ``header_stat`` and ``flat_name`` of each of the ``n_columns`` columns, and
    ``players`` holds the cells of each data row.
    """
    header_expr = f"struct(top AS header_group, low AS header_stat, {flat_name('top', 'low')} AS flat_name)"
    return (
        spread(files)
        # explode() blocks predicate pushdown, which would parse the body again for every downstream filter.
        .selectExpr(
            "* EXCEPT (body)",
            f"explode(array(transform({_LINES_EXPR}, line -> {_CELLS_EXPR}))) AS lines",
        )
        .selectExpr("*", f"{_PARSE_ERROR_EXPR} AS error")
        .selectExpr(
            "* EXCEPT (lines)",
            "if(error IS NULL, size(get(lines, 0)), NULL) AS n_columns",
            f"if(error IS NULL, zip_with(get(lines, 0), get(lines, 1), (top, low) -> {header_expr}), NULL) AS headers",
            "if(error IS NULL, slice(lines, 3, size(lines)), NULL) AS players",
        )
    )
