"""Per-match Elo ratings, computed independently for each competition."""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from peerpitch import settings
from peerpitch.functions.sql import aliased_columns, literal
from peerpitch.operators.groups import Groups, over_clause
from peerpitch.operators.teams import filter_played_matches
from peerpitch.staging import lookup, spill

INITIAL_RATING = 1500.0
K_FACTOR = 20.0

# Rating difference at which a team's expected score is ten times its opponent's.
_ELO_SCALE = 400.0

_SIDES = ("home", "away")
_FIXTURE_COLUMNS = ["match_id", "competition_id", "home_team_id", "away_team_id"]
_SEGMENT_KEY = ["competition_id", "stretch"]
_INPUT_COLUMNS = [*_FIXTURE_COLUMNS, "stretch", "kick_off", "result"]
_RATING_COLUMNS = [
    "home_before",
    "away_before",
    "home_expected",
    "home_after",
    "away_after",
]


def _rate_segments(matches: DataFrame, k_factor: float) -> DataFrame:
    """Rate each segment's matches chronologically, starting from the ``home_entry`` and ``away_entry`` ratings.

    An entry rating that is not yet known is NaN, which propagates to every rating that depends on it.
    """

    def rate_segment(segment: pa.Table) -> pa.Table:
        segment = segment.sort_by(
            [("kick_off", "ascending"), ("match_id", "ascending")]
        )
        team_ratings, rating_rows = {}, []
        for match in segment.drop_columns("kick_off").to_pylist():
            home = match["home_team_id"]
            away = match["away_team_id"]
            home_before = team_ratings.get(home, match["home_entry"])
            away_before = team_ratings.get(away, match["away_entry"])
            expected = 1 / (1 + 10 ** ((away_before - home_before) / _ELO_SCALE))
            delta = k_factor * (match["result"] - expected)
            team_ratings[home], team_ratings[away] = (
                home_before + delta,
                away_before - delta,
            )
            rating_rows.append(
                (
                    home_before,
                    away_before,
                    expected,
                    team_ratings[home],
                    team_ratings[away],
                )
            )
        columns = {name: segment[name] for name in _INPUT_COLUMNS} | dict(
            zip(_RATING_COLUMNS, np.transpose(rating_rows), strict=True)
        )
        return pa.table(
            {
                **columns,
                "settled": np.full(len(rating_rows), not np.isnan(rating_rows).any()),
            }
        )

    rating_fields = ", ".join(f"{name} double" for name in _RATING_COLUMNS)
    schema = f"{matches.select(*_INPUT_COLUMNS).schema.toNullable().toDDL()}, {rating_fields}, settled boolean"
    return matches.groupBy(*_SEGMENT_KEY).applyInArrow(rate_segment, schema)


def _unpivot_team_ratings(matches: DataFrame, rating_template: str) -> DataFrame:
    stack_args = ", ".join(
        f"{side}_team_id, {rating_template.format(side=side)}" for side in _SIDES
    )
    return matches.selectExpr(
        *_SEGMENT_KEY,
        "kick_off",
        "match_id",
        f"stack(2, {stack_args}) AS (team_id, rating)",
    )


def _rate_iteratively(
    matches: DataFrame, initial_rating: float, k_factor: float
) -> DataFrame:
    """Rate segments in parallel, propagating each team's rating to its next segment until all ratings are known.

    Each iteration rates only the segments that just received a new entry rating. It resolves at least one segment of
    a competition and one more match in every chain of dependent fixtures, so the match schedule bounds the number of
    iterations.
    """
    team_segment_key = [*_SEGMENT_KEY, "team_id"]
    team_window = over_clause(["competition_id", "team_id"], ["stretch"])
    team_segments = spill(
        _unpivot_team_ratings(matches, "NULL")
        .select(*team_segment_key)
        .distinct()
        .selectExpr(
            "*",
            f"lag(stretch) {team_window} IS NULL AS is_first",
            f"lead(stretch) {team_window} AS following",
        )
    )
    entries = new_entries = team_segments.filter("is_first").selectExpr(
        *team_segment_key, f"{literal(initial_rating)} AS entry"
    )
    completed_dfs = []
    while not new_entries.isEmpty():
        active_segments = lookup(new_entries.select(*_SEGMENT_KEY).distinct())
        active_matches, active_entries, active_teams = (
            df.join(active_segments, _SEGMENT_KEY, "left_semi")
            for df in (matches, entries, team_segments)
        )
        for side in _SIDES:
            side_entries = active_entries.selectExpr(
                *_SEGMENT_KEY, f"team_id AS {side}_team_id", f"entry AS {side}_entry"
            )
            active_matches = active_matches.join(
                side_entries, [*_SEGMENT_KEY, f"{side}_team_id"], "left"
            ).fillna(np.nan, [f"{side}_entry"])
        rated_matches = spill(_rate_segments(active_matches, k_factor))
        completed_dfs.append(rated_matches.filter("settled"))
        new_entries = spill(
            _unpivot_team_ratings(rated_matches, "{side}_after")
            .groupBy(*team_segment_key)
            .agg(*aliased_columns(entry="max_by(rating, struct(kick_off, match_id))"))
            .join(active_teams, team_segment_key)
            .filter("NOT isnan(entry) AND following IS NOT NULL")
            .selectExpr("competition_id", "following AS stretch", "team_id", "entry")
            .join(entries, team_segment_key, "left_anti")
        )
        entries = entries.unionByName(new_entries)
    return reduce(DataFrame.unionByName, completed_dfs)


def compute_elo_ratings(
    match_list: DataFrame,
    initial_rating: float = INITIAL_RATING,
    k_factor: float = K_FACTOR,
) -> DataFrame:
    """Compute both teams' ratings before and after each played match, carried across a competition's seasons.

    Home advantage and margin of victory are ignored. A competition that fits in one task is a single segment (the
    ``stretch`` column); a larger one is split into task-sized segments in kick-off order.
    """
    matches = (
        filter_played_matches(match_list)
        .filter("home_team_id <> away_team_id")
        .selectExpr(
            *_FIXTURE_COLUMNS,
            "kick_off",
            "(sign(bigint(home_score) - away_score) + 1) / 2 AS result",
        )
    )
    competitions = Groups.measure(matches, ["competition_id"])
    if competitions.oversized:
        segment_expr = f"(match_no - 1) div {settings.GROUP_ROWS.of(match_list.sparkSession)} AS stretch"
        segmented_matches = spill(
            competitions.numbered(["kick_off", "match_id"], "match_no").selectExpr(
                "*", segment_expr
            )
        )
        rated_matches = _rate_iteratively(
            segmented_matches, float(initial_rating), k_factor
        )
    else:
        entry_exprs = (
            f"{literal(float(initial_rating))} AS {side}_entry" for side in _SIDES
        )
        rated_matches = _rate_segments(
            competitions.rows.selectExpr("*", "0 AS stretch", *entry_exprs), k_factor
        )
    return rated_matches.selectExpr(*_FIXTURE_COLUMNS, *_RATING_COLUMNS)
