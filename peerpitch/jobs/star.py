"""Build the team and league warehouse: a star schema with five dimension tables and three fact tables."""

from pyspark.sql import DataFrame

from peerpitch import metrics
from peerpitch.functions import pitch
from peerpitch.functions.clock import minutes
from peerpitch.functions.numbers import nan_to_null
from peerpitch.functions.sql import aliased_columns, sum_exprs
from peerpitch.jobs.holdings import known_events
from peerpitch.keys import LEAGUE_SEASON_KEYS, SCOPE_KEYS
from peerpitch.operators import playtime
from peerpitch.operators.events import deduplicate_events, aggregate_totals
from peerpitch.operators.filters import Scopes, within
from peerpitch.sources.tables import Tables
from peerpitch.sources.warehouse import Warehouse
from peerpitch.staging import lookup, materialize, run_concurrently

_TEAM_MATCH_KEYS = ["match_id", "team_id"]
_UNPIVOT_SIDES_EXPR = """stack(2, 'home', home_team_id, home_team, away_team_id, home_score, away_score,
    'away', away_team_id, away_team, home_team_id, away_score, home_score)
    AS (side, team_id, team, opponent_id, goals_for, goals_against)"""


def _build_team_match_facts(
    sides: DataFrame, totals: DataFrame, appearances: DataFrame
) -> DataFrame:
    """Return one row per team and match with its measures, which are null if the match has no events."""
    squad_totals = appearances.groupBy(*_TEAM_MATCH_KEYS).agg(
        *aliased_columns(n_players="count(1)", **sum_exprs(["played_ms"]))
    )
    measure_exprs = {
        **{name: f"coalesce({name}, 0)" for name in metrics.TOTALS},
        "npxg": "double(coalesce(npxg, 0))",
        "npxg_against": "double(coalesce(conceded, 0))",
        "n_players": "coalesce(n_players, 0)",
        "player_minutes": minutes("coalesce(played_ms, 0)"),
    }
    opponent_npxg = totals.selectExpr(
        "match_id", "team_id AS opponent_id", "npxg AS conceded"
    )
    return (
        sides.join(
            totals.selectExpr("match_id", "true AS covered").distinct(),
            "match_id",
            "left",
        )
        .join(totals, _TEAM_MATCH_KEYS, "left")
        .join(squad_totals, _TEAM_MATCH_KEYS, "left")
        .join(opponent_npxg, ["match_id", "opponent_id"], "left")
        .selectExpr(
            *sides.columns,
            "covered IS NOT NULL AS has_events",
            *(
                f"if(covered, {sql}, NULL) AS {name}"
                for name, sql in measure_exprs.items()
            ),
        )
    )


def _build_shot_facts(events: DataFrame) -> DataFrame:
    return deduplicate_events(
        events.filter(metrics.SHOT),
        *SCOPE_KEYS,
        *(
            "team_id",
            "player_id",
            "player",
            "period",
            "timestamp",
            "shot_type",
            "shot_body_part",
            "shot_outcome",
        ),
        f"{nan_to_null(pitch.x_coord('location'))} AS x",
        f"{nan_to_null(pitch.y_coord('location'))} AS y",
        f"{nan_to_null('shot_xg')} AS xg",
    )


def _build_player_dimension(warehouse: Warehouse) -> DataFrame:
    """Return one row per player id in the stored fact tables, with the name from the player's latest match."""
    appearances, shots = (
        warehouse.table(name).read() for name in ("fact_player_minutes", "fact_shot")
    )
    player_names = appearances.select("player_id", "match_id", "player").union(
        shots.select("player_id", "match_id", "player")
    )
    latest_name_expr = "max(if(player IS NULL, NULL, struct(match_id, player))).player"
    return (
        player_names.filter("player_id IS NOT NULL")
        .groupBy("player_id")
        .agg(*aliased_columns(player=latest_name_expr))
    )


def build_star_schema(
    tables: Tables, warehouse: Warehouse, scopes: Scopes = None
) -> None:
    """Rebuild the ``dim_`` tables from the full match list and overwrite the ``fact_`` rows of the given scopes.

    Events whose match is not listed, or whose team is neither the home nor the away side, are excluded from the fact
    tables and written to ``stray_events``.
    """
    matches = tables.match_list
    events = known_events(tables, warehouse, scopes)
    all_sides = matches.selectExpr(
        "match_id", *SCOPE_KEYS, "kick_off", _UNPIVOT_SIDES_EXPR
    )
    sides = within(all_sides, scopes).drop("kick_off", "team")
    totals, appearances = run_concurrently(
        warehouse.spark,
        lambda: materialize(aggregate_totals(events, [*_TEAM_MATCH_KEYS, *SCOPE_KEYS])),
        lambda: materialize(playtime.compute_appearances_with_team(events)),
    )
    unmatched_keys = lookup(
        totals.join(sides, _TEAM_MATCH_KEYS, "left_anti").select(*_TEAM_MATCH_KEYS)
    )
    affected_scopes = materialize(
        sides.select(*SCOPE_KEYS).union(totals.select(*SCOPE_KEYS)).distinct()
    )
    dimensions = {
        "dim_league": matches.groupBy("competition_id").agg(
            *aliased_columns(league="max_by(league, (kick_off, match_id))")
        ),
        "dim_season": matches.select(*SCOPE_KEYS, *LEAGUE_SEASON_KEYS).distinct(),
        "dim_team": all_sides.groupBy("team_id").agg(
            *aliased_columns(team="max_by(team, (kick_off, match_id, side))")
        ),
        "dim_match": matches.drop(*LEAGUE_SEASON_KEYS, "home_team", "away_team"),
    }
    facts = {
        "fact_team_match": _build_team_match_facts(
            sides, totals.drop(*SCOPE_KEYS), appearances
        ),
        "fact_player_minutes": appearances.join(
            unmatched_keys, _TEAM_MATCH_KEYS, "left_anti"
        ).selectExpr(
            *_TEAM_MATCH_KEYS,
            *SCOPE_KEYS,
            "team",
            "player_id",
            "player",
            f"{minutes('played_ms')} AS minutes",
            "sent_off",
        ),
        "fact_shot": _build_shot_facts(events).join(
            unmatched_keys, _TEAM_MATCH_KEYS, "left_anti"
        ),
        "stray_events": events.join(unmatched_keys, _TEAM_MATCH_KEYS, "left_semi"),
    }
    run_concurrently(
        warehouse.spark,
        *(lambda item=item: warehouse.save(*item) for item in dimensions.items()),
        *(
            lambda name=name: warehouse.table(name).replace(
                facts[name], affected_scopes, prune=True
            )
            for name in facts
        ),
    )
    warehouse.save("dim_player", _build_player_dimension(warehouse))


def read_team_matches(warehouse: Warehouse) -> DataFrame:
    """Return the team-match facts joined to the match, season and team dimensions."""
    facts, matches, seasons, teams = (
        warehouse.table(name).read()
        for name in ("fact_team_match", "dim_match", "dim_season", "dim_team")
    )
    return (
        facts.join(matches.select("match_id", "kick_off"), "match_id")
        .join(seasons, SCOPE_KEYS)
        .join(teams, "team_id")
    )
