"""Validate the stat provider's sheets, report their coverage and merge them into one player table.

All functions take the output of :func:`peerpitch.sources.sheets.parse_sheets`.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from peerpitch.functions.numbers import typed
from peerpitch.functions.sql import aliased_columns, literal, literal_list, quoted
from peerpitch.keys import CLUB_SEASON_KEYS, LEAGUE_SEASON_KEYS
from peerpitch.operators.groups import over_clause
from peerpitch.staging import materialize

# Sheet types to merge, in order of precedence, and the advanced stats required in the first (primary) sheet.
MERGED_SHEETS = ("standard", "shooting", "misc")
ADVANCED_STATS = ("xG", "npxG", "xAG", "PrgC", "PrgP", "PrgR")

# Maps each target metric to its accepted stat headers and an optional keyword that the header group must contain.
WANTED_METRICS = {
    "goals": (("Gls",), ""),
    "pens_made": (("PK",), ""),
    "npxg": (("npxG",), ""),
    "assists": (("Ast",), ""),
    "xg_assist": (("xAG", "xA", "xg_assist"), ""),
    "shots": (("Sh",), ""),
    "progressive_carries": (("PrgC",), ""),
    "progressive_passes": (("PrgP",), ""),
    "take_ons_won": (("Succ", "Successful"), "take"),
    "passes_pct": (("Cmp%", "passes_pct"), ""),
    "touches": (("Touches",), ""),
    "tackles_won": (("TklW",), ""),
    "interceptions": (("Int",), ""),
    "blocks": (("Blocks",), ""),
    "aerials_won": (("Won",), "aerial"),
}

# Fixed schema of the merged table. These columns exist even if no sheet has them; extra columns remain strings.
COLUMN_TYPES = {
    "nation": "string",
    "pos": "string",
    "playing_time_min": "int",
    "performance_gls": "int",
    "performance_g_plus_a": "int",
    "performance_crdy": "int",
    "expected_npxg": "double",
    "progression_prgp": "int",
    "per_90_minutes_g_plus_a_pk": "double",
    "standard_sh": "int",
    "standard_sot_pct": "double",
    "performance_tklw": "int",
    "performance_int": "int",
    "take_ons_succ": "int",
    "aerial_duels_won_pct": "double",
}

_SHEET_KEY = [*CLUB_SEASON_KEYS, "stat_type"]
_FETCH_ORDER = "struct(fetched_at, sheet_id)"
_IS_PRIMARY_SHEET = f"stat_type = {literal(MERGED_SHEETS[0])}"
_MISSING_ADVANCED_STATS = (
    f"array_except(array({literal_list(ADVANCED_STATS)}), headers.header_stat)"
)


def cast_cell(cell: str, data_type: str) -> str:
    """Return SQL that casts a cell to ``data_type``. Empty cells become null, and thousands separators are allowed."""
    return (
        f"nullif({cell}, '')"
        if data_type == "string"
        else typed(f"replace({cell}, ',', '')", data_type)
    )


def get_cell_by_name(name: str, data_type: str) -> str:
    """Return SQL for the typed cell in ``line`` at the first occurrence of ``name`` in ``names``, or null if absent."""
    return cast_cell(
        f"get(line, int(array_position(names, {literal(name)})) - 1)", data_type
    )


def get_sheet_status(sheets: DataFrame) -> DataFrame:
    """Return each fetched sheet's ``error`` or size, and whether it is the latest readable fetch for its sheet key."""
    status = materialize(
        sheets.selectExpr(
            "sheet_id",
            *_SHEET_KEY,
            "fetched_at",
            "error",
            "error IS NULL AS readable",
            "n_columns",
            "bigint(array_size(players)) AS n_rows",
        )
    )
    latest = (
        status.filter("readable")
        .groupBy(*_SHEET_KEY)
        .agg(*aliased_columns(newest=f"max({_FETCH_ORDER})"))
    )
    return status.join(
        latest.selectExpr("newest.sheet_id", "true AS is_current"), "sheet_id", "left"
    ).selectExpr("* EXCEPT (is_current)", "is_current IS NOT NULL AS is_current")


def get_latest_sheets(sheets: DataFrame) -> DataFrame:
    """Return the latest readable sheet for each club season and stat type."""
    return (
        sheets.filter("error IS NULL")
        .groupBy(*_SHEET_KEY)
        .agg(
            *aliased_columns(
                headers=f"max_by(headers, {_FETCH_ORDER})",
                players=f"max_by(players, {_FETCH_ORDER})",
            )
        )
    )


def flatten_headers(sheets: DataFrame) -> DataFrame:
    """Return one row per column of each readable sheet. ``kept`` flags the first occurrence of each flat name."""
    is_first = "array_position(names, header.flat_name) = place + 1"
    return (
        sheets.selectExpr(
            "sheet_id",
            "headers.flat_name AS names",
            "posexplode_outer(headers) AS (place, header)",
        )
        .filter("place IS NOT NULL")
        .selectExpr(
            "sheet_id", "place + 1 AS column_no", "header.*", f"{is_first} AS kept"
        )
    )


def compute_metric_coverage(latest_sheets: DataFrame) -> DataFrame:
    """For each league season and wanted metric: how many clubs have it, and in which sheets and columns."""
    metric_rules = ", ".join(
        f"if(header_stat IN ({literal_list(stats)}) AND contains(lower(header_group), '{keyword}'), '{metric}', NULL)"
        for metric, (stats, keyword) in WANTED_METRICS.items()
    )
    coverage = (
        latest_sheets.selectExpr(*_SHEET_KEY, "inline_outer(headers)")
        .selectExpr(*_SHEET_KEY, "flat_name", f"coalesce({metric_rules}) AS metric")
        .groupBy(*LEAGUE_SEASON_KEYS, "metric")
        .agg(
            *aliased_columns(
                n_teams="count(DISTINCT team)",
                sources="sort_array(collect_set(if(metric IS NULL, NULL, concat(stat_type, '.', flat_name))))",
            )
        )
        .groupBy(*LEAGUE_SEASON_KEYS)
        .agg(
            *aliased_columns(
                found="collect_list(if(metric IS NULL, NULL, struct(metric, struct(n_teams, sources))))"
            )
        )
    )
    return (
        coverage.selectExpr(
            "*", f"explode(array({literal_list(WANTED_METRICS)})) AS metric"
        )
        .selectExpr(
            *LEAGUE_SEASON_KEYS,
            "metric",
            "try_element_at(map_from_entries(found), metric) AS held",
        )
        .selectExpr(
            "* EXCEPT (held)",
            "held IS NOT NULL AS present",
            "coalesce(held.n_teams, 0) AS n_teams",
            "coalesce(held.sources, array()) AS sources",
        )
    )


def clubs_lacking_stats(sheets: DataFrame) -> DataFrame:
    """Return club seasons that cannot be merged, with the ``missing_stats`` of their latest standard sheet, if any."""
    primary_fetch_order = (
        f"if(error IS NULL AND {_IS_PRIMARY_SHEET}, {_FETCH_ORDER}, NULL)"
    )
    return (
        sheets.groupBy(*CLUB_SEASON_KEYS)
        .agg(
            *aliased_columns(
                lacking=f"max_by({_MISSING_ADVANCED_STATS}, {primary_fetch_order})"
            )
        )
        .selectExpr(
            *CLUB_SEASON_KEYS,
            "lacking IS NOT NULL AS has_standard_sheet",
            f"coalesce(lacking, array({literal_list(ADVANCED_STATS)})) AS missing_stats",
        )
        .filter("size(missing_stats) > 0")
    )


def merge_sheets(latest_sheets: DataFrame) -> DataFrame:
    """Merge sheets into one row per player for club seasons with advanced stats, with ``cells`` keyed by flat name.

    Each column comes from the first sheet that has it and is never filled from a later one. Duplicate player names
    yield every combination of their rows, as a join would. A club season has at most three sheets.
    """
    precedence = f"array_position(array({literal_list(MERGED_SHEETS)}), stat_type)"
    preceding_window = over_clause(
        CLUB_SEASON_KEYS,
        [precedence],
        "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING",
    )
    player_rows = (
        latest_sheets.filter(f"stat_type IN ({literal_list(MERGED_SHEETS)})")
        .selectExpr(
            *_SHEET_KEY,
            "players",
            "headers.flat_name AS names",
            f"flatten(collect_list(headers.flat_name) {preceding_window}) AS claimed",
            f"max({_IS_PRIMARY_SHEET} AND size({_MISSING_ADVANCED_STATS}) = 0) {over_clause(CLUB_SEASON_KEYS)} AS qualifies",
        )
        .filter("qualifies")
        .selectExpr("*", "array_except(names, claimed) AS owned")
        .selectExpr(
            *_SHEET_KEY,
            "players",
            "owned",
            "transform(owned, name -> int(array_position(names, name))) AS places",
        )
        .selectExpr(*_SHEET_KEY, "owned", "places", "explode(players) AS line")
        .selectExpr(
            *_SHEET_KEY,
            "get(line, 0) AS player",
            "map_from_arrays(owned, transform(places, place -> element_at(line, place))) AS cells",
        )
    )
    merged = player_rows.groupBy(*CLUB_SEASON_KEYS, "player").agg(
        *aliased_columns(
            **{
                stat_type: f"collect_list(if(stat_type = '{stat_type}', cells, NULL))"
                for stat_type in MERGED_SHEETS
            }
        )
    )
    for stat_type in MERGED_SHEETS:
        merged = merged.selectExpr(
            f"* EXCEPT ({stat_type})", f"explode_outer({stat_type}) AS {stat_type}"
        )
    cell_maps = ", ".join(
        f"coalesce({stat_type}, map())" for stat_type in MERGED_SHEETS
    )
    return merged.selectExpr(
        *CLUB_SEASON_KEYS,
        "nullif(player, '') AS player",
        f"map_concat({cell_maps}) AS cells",
    )


def cells_to_columns(merged: DataFrame, extra_columns: Iterable[str] = ()) -> DataFrame:
    """Expand the ``cells`` map from :func:`merge_sheets` into the fixed columns plus ``extra_columns``.

    All remaining cells are kept in the ``other_cells`` map.
    """
    column_types = {
        **COLUMN_TYPES,
        **{name: "string" for name in extra_columns if name not in COLUMN_TYPES},
    }
    return merged.selectExpr(
        "* EXCEPT (cells)",
        *(
            f"try_element_at(cells, {literal(name)}) AS {quoted(name)}"
            for name in column_types
        ),
        f"map_filter(cells, (_name, _cell) -> _name NOT IN ({literal_list(['player', *column_types])})) AS other_cells",
    ).selectExpr(
        *CLUB_SEASON_KEYS,
        "player",
        *(
            f"{cast_cell(quoted(name), data_type)} AS {quoted(name)}"
            for name, data_type in column_types.items()
        ),
        "other_cells",
    )
