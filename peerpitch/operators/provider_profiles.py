"""Peer percentiles for players without event data, computed only from the external providers' season tables."""

from pyspark.sql import DataFrame

from peerpitch.chart import MIN_MINUTES
from peerpitch.functions.numbers import to_decimal, ratio
from peerpitch.functions.sql import aliased_columns, map_lookup
from peerpitch.keys import CLUB_SEASON_KEYS, LEAGUE_SEASON_KEYS
from peerpitch.operators import ranking
from peerpitch.operators.groups import Groups
from peerpitch.operators.sheet_partners import SPELL, match_spells_to_sheets
from peerpitch.operators.stat_tables import get_cell_by_name
from peerpitch.staging import materialize

# Map each rate to its source column in the expected-goals table (attacking) or the flattened misc sheet (defending).
ATTACKING_METRICS = {
    "np_goals_per90": "np_goals",
    "npxg_per90": "np_xg",
    "shots_per90": "shots",
    "assists_per90": "assists",
    "key_passes_per90": "key_passes",
}
DEFENDING_METRICS = {
    "tackles_won_per90": "performance_tklw",
    "interceptions_per90": "performance_int",
}

# Position groups keyed by the first letter of the expected-goals provider's position.
POSITION_GROUPS = {
    "F": "Forward",
    "M": "Midfielder",
    "D": "Defender",
    "G": "Goalkeeper",
}

_POOL_KEY = [*LEAGUE_SEASON_KEYS, "position_group"]

# Scales the numerator and denominator to integers, so that equal rates produce identical doubles and rank as ties.
_SCALE = 10**9


def _per90(stat_expr: str, minutes_expr: str) -> str:
    """Return an aggregate expression for the per-90 rate over rows where both inputs are finite numbers."""
    stat_expr = to_decimal(stat_expr)
    minutes_expr = to_decimal(minutes_expr)
    return ratio(
        f"double(sum(if({minutes_expr} IS NULL, NULL, {stat_expr})) * {90 * _SCALE})",
        f"double(sum(if({stat_expr} IS NULL, NULL, {minutes_expr})) * {_SCALE})",
    )


def _extract_defending_stats(current_sheets: DataFrame) -> DataFrame:
    """Extract defending counts and ``sheet_minutes`` from the first row for each player name in a misc sheet.

    ``is_shared`` is true if the rows for a name have different birth years.
    """
    stat_exprs = {
        name: get_cell_by_name(name, "double") for name in DEFENDING_METRICS.values()
    }
    stat_exprs["sheet_minutes"] = (
        f"90 * {to_decimal(get_cell_by_name('90s', 'double'))}"
    )
    birth_year = get_cell_by_name("born", "int")
    # Group by the full sheet key to reuse the partitioning from selecting the current sheet and avoid a shuffle.
    return (
        current_sheets.filter("stat_type = 'misc'")
        .selectExpr(
            *CLUB_SEASON_KEYS,
            "stat_type",
            "headers.flat_name AS names",
            "posexplode(players) AS (line_no, line)",
        )
        .groupBy(
            *LEAGUE_SEASON_KEYS,
            "stat_type",
            *aliased_columns(sheet_team="team", sheet_player="get(line, 0)"),
        )
        .agg(
            *aliased_columns(
                **{
                    name: f"min_by({expr}, line_no)"
                    for name, expr in stat_exprs.items()
                }
            ),
            *aliased_columns(
                is_shared=f"coalesce(min({birth_year}) < max({birth_year}), false)"
            ),
        )
        .drop("stat_type")
    )


def build_provider_seasons(
    xg_players: DataFrame, current_sheets: DataFrame
) -> DataFrame:
    """Each player's minutes, position group and rates in a league season, across their teams.

    Defending rates come from each spell's partner on the ``current`` sheets and go by the sheet's own minutes. A spell
    without a partner, or whose partner's name two people share, adds nothing to them. The position is that of the
    longest spell.
    """
    xg_cols = [
        "player",
        "position",
        "bigint(minutes) AS minutes",
        *ATTACKING_METRICS.values(),
    ]
    spells = xg_players.selectExpr(*SPELL, *xg_cols).distinct()
    sheet_stats = materialize(_extract_defending_stats(current_sheets))
    defending_stats = match_spells_to_sheets(xg_players, sheet_stats).filter(
        "NOT is_shared"
    )
    primary_position = "min_by(position, struct(minutes IS NULL, -minutes, team))"
    return (
        spells.join(defending_stats, SPELL, "left")
        .groupBy(*LEAGUE_SEASON_KEYS, "xg_player_id")
        .agg(
            *aliased_columns(
                position_group=map_lookup(
                    f"left({primary_position}, 1)", POSITION_GROUPS
                ),
                minutes="sum(minutes)",
                **{
                    rate: _per90(stat_col, "minutes")
                    for rate, stat_col in ATTACKING_METRICS.items()
                },
                **{
                    rate: _per90(stat_col, "sheet_minutes")
                    for rate, stat_col in DEFENDING_METRICS.items()
                },
            )
        )
    )


def provider_percentiles(
    seasons: DataFrame, min_minutes: float = MIN_MINUTES
) -> DataFrame:
    """One row per regular of :func:`provider_seasons` and rate, ranked in their league season and position group."""
    pools = Groups.measure(
        ranking.regulars(seasons, min_minutes).filter("position_group IS NOT NULL"),
        _POOL_KEY,
    )
    metric_values = pools.rows.unpivot(
        [*_POOL_KEY, "xg_player_id", "minutes"],
        [*ATTACKING_METRICS, *DEFENDING_METRICS],
        "metric",
        "value",
    )
    return ranking.with_percentile(pools.refine(metric_values, "metric")).select(
        *LEAGUE_SEASON_KEYS,
        "xg_player_id",
        "metric",
        "position_group",
        "minutes",
        "value",
        "percentile",
        "n_ranked",
    )
